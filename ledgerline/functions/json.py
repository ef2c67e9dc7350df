"""JSON payload helpers built on Spark's variant type.

``try_parse_json`` keeps JSON numbers exact (no detour through a double) and
returns null for text that is not valid JSON, such as a cut-off upload.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: str | Column) -> Column:
    """The text as a variant, or null when it is not valid JSON."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(c)


def as_array(variant: Column) -> Column:
    """The variant's elements as ``array<variant>``; null unless it is an array."""
    return F.try_variant_get(variant, "$", "array<variant>")


def field(variant: Column, key: str, type_: str) -> Column:
    """``j ->> key`` cast to ``type_``; null when missing, null or not castable.

    A numeric string casts to a number, so ``"12.50"`` and ``12.5`` agree.
    """
    return F.try_variant_get(variant, f"$.{key}", type_)
