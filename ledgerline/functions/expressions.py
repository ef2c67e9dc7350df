"""Column expressions with the bank's SQL semantics.

All helpers return ``Column`` objects that Spark evaluates itself; none of them
is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero (``ROUND`` on exact numbers; not banker's)."""
    return F.round(col(c), places)


def to_whole(c: str | Column) -> Column:
    """Store an exact number in an integer column: round first, then cast.

    A plain cast truncates (45.50 -> 45); assignment to an integer column
    rounds (45.50 -> 46, -45.50 -> -46).
    """
    return F.round(col(c), 0).cast("int")


def person_name(first: str | Column = "first_name",
                last: str | Column = "last_name") -> Column:
    """``first || ' ' || last``: null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def concat_skip_null(*parts: str | Column) -> Column:
    """``CONCAT`` that treats a null part as empty text, so never null."""
    return F.concat_ws("", *[col(p) for p in parts])


def trimmed(column: str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def is_blank(c: str | Column) -> Column:
    """Null, or empty after trimming U+0020 spaces (other white space is text)."""
    return col(c).isNull() | (F.trim(col(c), F.lit(" ")) == F.lit(""))


def normalised_text(c: str | Column) -> Column:
    """Trimmed of surrounding spaces and lower-cased; null stays null."""
    return F.lower(F.trim(col(c)))


def completed_years(start: str | Column, as_of: str | Column) -> Column:
    """Whole years from ``start`` to ``as_of`` (anniversaries on or before it).

    A 29 February start reaches its anniversary on 1 March in other years,
    which is what comparing (month, day) as ``month * 100 + day`` gives, since
    1 March follows 28 February directly when there is no 29th.  Negative
    spans give 0.
    """
    s, a = col(start), col(as_of)
    years = F.year(a) - F.year(s)
    before = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(s) * 100 + F.dayofmonth(s))
    return F.greatest(years - F.when(before, 1).otherwise(0), F.lit(0)).cast("int")


def false_if_null(predicate: Column) -> Column:
    """A predicate where unknown counts as false (SQL ``WHERE`` semantics)."""
    return F.coalesce(predicate, F.lit(False))


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast ``df`` to the declared output columns, in order."""
    schema = StructType.fromDDL(ddl)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values as an exact decimal quotient.

    ``avg`` on decimals rounds to a fixed scale first, so rounding its
    result again to 2 places can round twice; ``sum / count`` keeps at
    least 18 places.  Null when there are no values.
    """
    return F.try_divide(F.sum(col(c)), F.count(col(c)))


def format_skip_null(template: str, *parts: str | Column) -> Column:
    """``FORMAT(template, ..)`` with ``%s`` slots, printing a null as empty text."""
    return F.format_string(template, *[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


# Exactly twelve ASCII digits.  \A and \z anchor the whole text (Java's "$"
# would also accept a trailing line break).
IIN_PATTERN = r"\A[0-9]{12}\z"


def ratio_half_up(num: str | Column, num_scale: int, den: str | Column, den_scale: int,
                  places: int) -> Column:
    """``round(num / den, places)``, half away from zero, computed exactly.

    Dividing wide decimals makes Spark cut the quotient's scale (down to 6
    places), and rounding that again can round twice (-35.9949999 becomes
    -35.995000, then -36.00).  Here both operands become integers (decimal
    with scale 0) and the quotient is an exact integral division (``div``):
    ``sign * ((2|A| + |B|) div (2|B|))`` with ``A = num * 10^(num_scale +
    den_scale + places)`` and ``B = den * 10^(den_scale + num_scale)``.
    ``num_scale`` and ``den_scale`` are the operands' decimal scales.  Null
    when ``den`` is null or 0.
    """
    def integer(c: Column, scale: int, extra: int) -> Column:
        whole = (col(c) * F.lit(10 ** scale)).cast("decimal(38,0)")
        return whole * F.lit(10 ** extra).cast("decimal(38,0)")

    a = integer(num, num_scale, den_scale + places)
    b = integer(den, den_scale, num_scale)
    b = F.when(b != 0, b)
    half_up = F.call_function("div", F.lit(2) * F.abs(a) + F.abs(b), F.lit(2) * F.abs(b))
    quotient = (F.signum(a) * F.signum(b)).cast("long") * half_up
    return (quotient.cast("decimal(38,0)") / F.lit(10 ** places)).cast(f"decimal(38,{places})")


def ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session and system time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def estimated_distinct(c: str | Column, rsd: float) -> Column:
    """Aggregate: about how many different non-null values a group has, with relative standard deviation ``rsd``.

    For many groups with few values each.  The HyperLogLog sketch starts as a
    short list of values, while ``approx_count_distinct`` gives every group
    all its registers at once (3 KB at 0.02).
    """
    bits = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return F.hll_sketch_estimate(F.hll_sketch_agg(col(c), bits))
