"""Remove passages that an earlier document has already.

A passage is a window of ``length`` words, and its node is the 64-bit hash of
these words.  Windows are compared by node; suffixes aren't ordered, so a longer
repeat shows only as a run of windows.

Windows are dealt by prefix to groups that fit in memory.  The groups'
boundaries are quantiles of word codes, four words deep, so a frequent first
word is split by the words that follow it.  Each slice of documents sends a
node once, with the smallest document that has it; a passage found everywhere
thus costs a group one entry for each slice.  Groups answer to buckets of
documents, not to single ones: a document's passages lie in many groups, and
the number of groups grows with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrow_text import text_slices
from ledgerline.llm.storage import documents
from ledgerline.llm.word_hashes import WordHashes, window_hashes, window_starts

LENGTH = 13
SLICE_BYTES = 8 << 20
#: Text per group, about 2 million windows.
GROUP_BYTES = 12 << 20
#: Text per bucket of documents, which one task holds while it removes passages.
BUCKET_BYTES = 4 << 20
#: Documents from which the groups' boundaries are estimated; they only balance the groups.
SAMPLED = 5_000
NO_ID = (1 << 63) - 1
NODES = "group long, doc_ids binary, counts binary, nodes binary"
REPEATS = "of_bucket long, doc_ids binary, counts binary, nodes binary"
KEPT = "doc_id long, n_words long, n_removed long, text string"


def _prefixes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first four words of windows as one number that sorts like them, 15 or 16 bits for each word."""
    codes = hashes >> np.uint64(48)
    out = codes[starts] >> np.uint64(1)
    for k in (1, 2, 3):
        out = (out << np.uint64(16)) | codes[starts + k]
    return out.astype(np.int64)


def bucket_of(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each document, as ``with_bucket`` gives it."""
    return (ids ^ (ids >> 13) ^ (ids >> 29)) % buckets


def with_bucket(texts: DataFrame, buckets: int) -> DataFrame:
    """``texts`` with their ``bucket``; equal ids share one."""
    doc_id = F.col("doc_id")
    mixed = doc_id.bitwiseXOR(F.shiftright(doc_id, 13)).bitwiseXOR(F.shiftright(doc_id, 29))
    return texts.withColumn("bucket", F.pmod(mixed, F.lit(buckets)))


def group_bounds(texts: DataFrame, length: int, size: int, rows: int) -> np.ndarray:
    """Prefixes that part the windows into groups of about ``GROUP_BYTES`` of text."""
    groups = max(1, -(-size // GROUP_BYTES))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for _, found in text_slices(batches):
            hashes, counts = words.of_texts(found)
            yield pa.RecordBatch.from_pydict({"prefix": _prefixes(hashes, window_starts(counts, length)[0])})

    sample = (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rows // SAMPLED))) == 0)
              .select("text").mapInArrow(prefixes, "prefix long"))
    shares = [k / groups for k in range(1, groups)]
    bounds = sample.agg(F.percentile_approx("prefix", shares, 100 * groups)).first()[0] if shares else []
    return np.array(bounds or [], np.int64)


def _packed(ids: np.ndarray, nodes: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Runs of equal ids with their lengths, and the nodes."""
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    return (ids[first].tobytes(), np.diff(np.append(first, len(ids))).astype(np.int32).tobytes(), nodes.tobytes())


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and nodes of all packed rows, one id for each node."""
    ids = [np.repeat(np.frombuffer(i, np.int64), np.frombuffer(c, np.int32))
           for i, c in zip(table["doc_ids"].to_pylist(), table["counts"].to_pylist())]
    nodes = [np.frombuffer(n, np.uint64) for n in table["nodes"].to_pylist()]
    return np.concatenate([*ids, np.zeros(0, np.int64)]), np.concatenate([*nodes, np.zeros(0, np.uint64)])


def slice_nodes(texts: DataFrame, length: int, bounds: Sequence[int] = ()) -> DataFrame:
    """What each slice of documents sends to the groups.

    Repeats within a slice are settled there.  They need no comparison, so each
    slice has a negative group of its own for them, however many slices hold
    the same text.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for rows, found in text_slices(batches, limit=SLICE_BYTES):
            ids = rows.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            hashes, counts = words.of_texts([found[i] for i in order.tolist()])
            starts, text = window_starts(counts, length)
            if not len(starts):
                continue
            nodes, owner = window_hashes(hashes, length)[starts], ids[order][text]
            distinct, first, which = np.unique(nodes, return_index=True, return_inverse=True)
            again = np.flatnonzero(owner > owner[first[which]])
            sent = np.sort(first)
            group = np.searchsorted(bounds, _prefixes(hashes, starts[sent]), side="right")
            for g in np.unique(group).tolist():
                chosen = sent[group == g]
                yield _row(g, owner[chosen], nodes[chosen])
            if len(again):
                yield _row(-1, owner[again], nodes[again])

    def _row(group: int, ids: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([group], pa.int64()), *([x] for x in _packed(ids, nodes))],
                                          ["group", "doc_ids", "counts", "nodes"])

    own = -1 - F.monotonically_increasing_id()
    return (texts.mapInArrow(windows, NODES)
            .withColumn("group", F.when(F.col("group") < 0, own).otherwise(F.col("group"))))


def repeated_nodes(texts: DataFrame, length: int, bounds: np.ndarray, buckets: int) -> DataFrame:
    """Passages that a document with a smaller id has too, packed in one row for each group and bucket."""
    def shared(table: pa.Table) -> pa.Table:
        """The nodes of one group that several documents reach, for all but the first of these."""
        ids, nodes = _unpacked(table)
        if table["group"][0].as_py() >= 0:
            order = np.lexsort((ids, nodes))
            ids, nodes = ids[order], nodes[order]
            top = np.concatenate(([True], nodes[1:] != nodes[:-1]))
            repeated = ids > ids[top][np.cumsum(top) - 1]
            ids, nodes = ids[repeated], nodes[repeated]
        bucket = bucket_of(ids, buckets)
        order = np.lexsort((ids, bucket))
        ids, nodes, bucket = ids[order], nodes[order], bucket[order]
        found, first = np.unique(bucket, return_index=True)
        packed = [_packed(i, n) for i, n in zip(np.split(ids, first[1:]), np.split(nodes, first[1:]))] if len(ids) else []
        return pa.table({"of_bucket": pa.array(found, pa.int64()), **{
            name: pa.array([row[k] for row in packed], pa.binary()) for k, name in enumerate(("doc_ids", "counts", "nodes"))}})

    return slice_nodes(texts, length, bounds).groupBy("group").applyInArrow(shared, REPEATS)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` without words in repeated passages.

    A word goes if it lies in ``length`` consecutive words that also occur in a
    document with a smaller ``doc_id``, as the texts are before any removal.
    Words are split at ASCII white space and joined by one space.  A null
    text has no words; a null ``doc_id`` counts as the largest; rows that
    repeat a ``doc_id`` don't count against each other.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    size, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
    buckets = -(-size // BUCKET_BYTES) | 1  # odd, so that evenly spaced ids meet all of them
    repeats = repeated_nodes(texts, length, group_bounds(texts, length, size, rows), buckets)

    def remove(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        words = WordHashes()
        ids, nodes = _unpacked(repeats)
        order = np.argsort(ids, kind="stable")
        ids, nodes = ids[order], nodes[order]

        def kept(doc_id: int, text: bytes | None) -> tuple[int, int, bytes]:
            found = (text or b"").split()
            own = nodes[np.searchsorted(ids, doc_id):np.searchsorted(ids, doc_id, "right")]
            if not len(own):
                return len(found), 0, b" ".join(found)
            hashes, _ = words.of_texts([text])
            hit = np.isin(window_hashes(hashes, length), own)
            edges = np.zeros(len(found) + 1, np.int64)
            edges[:len(hit)] += hit
            edges[length:length + len(hit)] -= hit
            stays = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
            return len(found), len(found) - len(stays), b" ".join([found[i] for i in stays])

        done = list(map(kept, texts["doc_id"].to_pylist(), texts["text"].cast(pa.large_binary()).to_pylist()))
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array([d[0] for d in done], pa.int64()),
                         "n_removed": pa.array([d[1] for d in done], pa.int64()),
                         "text": pa.array([d[2] for d in done], pa.binary()).cast(pa.string())})

    return (with_bucket(texts, buckets).groupBy("bucket")
            .cogroup(repeats.groupBy("of_bucket")).applyInArrow(remove, KEPT)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    return (remove_repeats(documents(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
