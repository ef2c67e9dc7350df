"""Pack documents into sequences of bounded length, by best fit in a tree.

Pieces of documents are dealt to groups of bounded size.  Each group fills
sequences by best fit, longest piece first, and closes those that are nearly
full.  The others go up the tree as single items: the groups of several
branches merge and pack them again, until one group is left or merging no
longer helps.  A task thus never holds more than one group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.arrow_text import text_slices
from ledgerline.llm.storage import documents, stored
from ledgerline.llm.tokens import encoder, tokenizer_spec

GROUP_ITEMS = 50_000
BRANCHES = 8
#: A sequence with at most this share of its length free is closed.
NEARLY_FULL = 1 / 256
PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


def token_pieces(docs: DataFrame, spec: str, longest: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut only where longer than ``longest``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids``.  A null or empty text is its end id
    alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            ids, counts = encoder(spec).encode_documents(texts, end_id)
            ids, ends = ids.astype(np.int32), np.cumsum(counts)
            pieces = -(-counts // longest)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * longest
            length = np.minimum(longest, counts[row] - start)
            at = (ends - counts)[row] + start
            spans = [ids[a:b] for a, b in zip(at.tolist(), (at + length).tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                "start": start, "length": length, "ids": pa.array(spans, pa.list_(pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bin of each item, its offset there, free space of each bin)``.

    The longest item comes first and goes to the bin with the least space
    that suffices.  Bins are kept by free space, and one bit for each space
    tells whether such a bin is open.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_spaces, free = 0, []
    ordered = np.argsort(-sizes, kind="stable")
    for item, size in zip(ordered.tolist(), sizes[ordered].tolist()):
        fitting = open_spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                open_spaces ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        bins[item], offsets[item] = chosen, capacity - space
        free[chosen] = left = space - size
        if left:
            by_space[left].append(chosen)
            open_spaces |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def pack_items(items: DataFrame, capacity: int) -> DataFrame:
    """``(item, sequence_id, offset)`` for ``items`` of ``item`` (unique long) and ``length``.

    Lengths are from 1 to ``capacity``.  Items of a sequence lie side by side
    from offset 0.
    """
    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "item"], ascending=[False, True])
        bins, offsets, free = best_fit(group["length"].to_numpy(), capacity)
        # A sequence is named for the item at its start, which is unique.
        first = np.zeros(len(free), np.int64)
        first[bins[offsets == 0]] = group["item"].to_numpy()[offsets == 0]
        return pd.DataFrame({"item": group["item"].to_numpy(), "bin": first[bins], "offset": offsets,
                             "filled": capacity - free[bins]})

    groups = max(1, -(-items.count() // GROUP_ITEMS))
    level, placed = items.select("item", "length"), None
    while True:
        packed = stored(level.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups)))
                        .groupBy("group").applyInPandas(fill, "item long, bin long, offset long, filled long"),
                        "packed-level")
        if placed is None:
            placed = packed.select("item", "bin", "offset")
        else:
            moved = packed.select(F.col("item").alias("bin"), F.col("bin").alias("_into"), F.col("offset").alias("_by"))
            placed = (placed.join(moved, "bin", "left")
                      .select("item", F.coalesce("_into", "bin").alias("bin"),
                              (F.col("offset") + F.coalesce("_by", F.lit(0))).alias("offset")))
        level = (packed.where((F.col("offset") == 0) & (F.col("filled") < capacity * (1 - NEARLY_FULL)))
                 .select(F.col("bin").alias("item"), F.col("filled").alias("length")))
        merged = max(-(-groups // BRANCHES), -(-level.count() // GROUP_ITEMS)) if groups > 1 else groups
        if merged >= groups:
            return placed.withColumnRenamed("bin", "sequence_id")
        groups = merged


def with_checksums(packed: DataFrame) -> DataFrame:
    """``packed`` with ``ids_crc32``, the checksum of its ``ids`` as little-endian 32-bit numbers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("ids")
            values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_pylist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield rows.append_column("ids_crc32", pa.array(sums, pa.int64()))

    return packed.mapInArrow(add, StructType([*packed.schema, StructField("ids_crc32", LongType())]))


def pack_documents(docs: DataFrame, spec: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of ``token_pieces`` with ``sequence_id``, ``offset`` and ``ids_crc32``.

    A sequence is the ``ids`` of its pieces in the order of ``offset``.  Every
    row is packed, also those that repeat a ``doc_id`` or have none.  An empty
    table gives no rows.
    """
    pieces = stored(token_pieces(docs, spec, capacity, end_id)
                    .withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    return with_checksums(pieces.join(pack_items(pieces, capacity), "item").drop("item"))


def document_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of each document in sequences of 2048 tokens, with checksums of the packed ids."""
    return pack_documents(documents(spark, data_dir), tokenizer_spec(tokenizer)).drop("ids")
