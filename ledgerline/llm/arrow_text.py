"""Texts of Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut batches where their texts exceed ``limit`` bytes; a longer text stands alone.

    Yields the rows with their texts as UTF-8 bytes (None for null).
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        start, size = 0, 0
        for i, length in enumerate(pc.binary_length(texts).to_pylist()):
            if size and size + (length or 0) > limit:
                yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
                start, size = i, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start), texts.slice(start).to_pylist()
