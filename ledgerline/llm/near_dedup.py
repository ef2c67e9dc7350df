"""Find near-duplicate documents by MinHash bands and Bayesian verification.

Two documents are linked if their sets of word shingles have a Jaccard similarity
of at least ``SIMILAR``.  Documents with equal sets count as one.

1. Every set gets a MinHash signature.  Documents that agree in a band of it are
   candidates: a linked pair shares none with a probability of 5 in a million.
2. The signatures of candidates are compared batch by batch.  After each batch, a
   pair whose agreement leaves a posterior probability below ``MISSED`` of being
   similar enough is dropped.
3. What is left forms regions of possibly similar documents.  Within a region,
   the whole sets of all documents are compared exactly.

Large buckets and regions are cut into blocks, and each task compares two blocks.
Tasks pass on who belongs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrow_text import text_slices
from ledgerline.llm.storage import documents, stored
from ledgerline.llm.word_hashes import WordHashes, scramble, window_hashes, window_starts
from ledgerline.operators.graph import connected_components

SHINGLE = 5
SIMILAR = 75  # percent
HASHES, BANDS = 128, 32
BATCH = 16
MISSED = 1e-6
#: Documents of a bucket, or shingles of a region, in one block.
BUCKET_BLOCK, REGION_BLOCK = 256, 1 << 17
#: Least weight of a document in a region's block, which bounds their number.
LEAST_WEIGHT = 128
SKETCHES = "doc_id long, n_shingles long, key1 long, key2 long, signature binary"
_FACTORS = np.random.default_rng(5).integers(1 << 20, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(words: WordHashes, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in a row, in order within each text, and their numbers.

    A text with fewer words than a shingle has one, of all its words.
    """
    hashes, counts = words.of_texts(texts, lower=True)
    starts, owner = window_starts(counts, SHINGLE)
    found = window_hashes(hashes, SHINGLE)[starts] if len(starts) else np.zeros(0, np.uint64)
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = [window_hashes(hashes[first[i]:first[i] + counts[i]], int(counts[i]))[0] for i in short.tolist()]
    found = np.concatenate((found, np.array(whole, np.uint64)))
    owner = np.concatenate((owner, short))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(texts))


def sketch(docs: DataFrame) -> DataFrame:
    """For each document the size of its shingle set, a 128-bit key of the set, and its signature."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for rows, texts in text_slices(batches, limit=1 << 20):
            shingles, sizes = shingle_sets(words, texts)
            filled = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[filled]
            keys, signature = np.zeros((2, len(texts)), np.uint64), np.zeros((len(texts), HASHES), np.uint32)
            if len(filled):
                low = (shingles >> np.uint64(32)).astype(np.uint32)
                for k in range(HASHES):
                    signature[filled, k] = np.minimum.reduceat(low * _FACTORS[k], starts)
                keys[0, filled] = np.add.reduceat(scramble(shingles), starts)
                keys[1, filled] = np.add.reduceat(scramble(~shingles), starts)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(k.view(np.int64)) for k in keys),
                pa.array([s.tobytes() if n else None for s, n in zip(signature, sizes.tolist())], pa.binary())],
                ["doc_id", "n_shingles", "key1", "key2", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketches, SKETCHES)


def least_agreement(compared: int) -> int:
    """The fewest equal hashes among ``compared`` that may still belong to a similar pair.

    With a uniform prior, the posterior probability of a similarity of at
    least t after m equal hashes of n is that of at most m successes in n + 1
    trials of probability t.
    """
    total, t = 0.0, SIMILAR / 100
    for m in range(compared + 1):
        total += comb(compared + 1, m) * t ** m * (1 - t) ** (compared + 1 - m)
        if total >= MISSED:
            return m
    return compared


def _together(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links is connected to."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels, len(labels)).min(axis=1))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def maybe_similar(signatures: np.ndarray) -> np.ndarray:
    """Which pairs of signatures survive the comparison in batches."""
    left, right = np.triu_indices(len(signatures), 1)
    equal = np.zeros(len(left), np.int64)
    for start in range(0, HASHES, BATCH):
        part = np.ascontiguousarray(signatures[:, start:start + BATCH])
        for a in range(0, len(left), 1 << 16):
            rows = slice(a, a + (1 << 16))
            equal[rows] += (part[left[rows]] == part[right[rows]]).sum(axis=1)
        stays = equal >= least_agreement(start + BATCH)
        left, right, equal = left[stays], right[stays], equal[stays]
    linked = np.zeros((len(signatures), len(signatures)), bool)
    linked[left, right] = linked[right, left] = True
    return linked


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of shingle sets are similar enough, by exact counts of what they share."""
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = uses[column] > 1
    row, column = row[common], (np.cumsum(uses > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [first, first + 2048])
        present = np.zeros((len(sets), 2048), np.float32)
        present[row[a:b], column[a:b] - first] = 1
        shared += present @ present.T
    return 100 * shared >= SIMILAR * (sizes[:, None] + sizes[None, :] - shared)


def _block_pairs(members: DataFrame, group: str, blocks: Column, value: Column) -> DataFrame:
    """One row for each two blocks of each group, with the ``members`` of both."""
    dealt = (members.withColumn("_blocks", blocks.cast("int"))
             .withColumn("_own", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (dealt.groupBy(group, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
            .agg(F.sort_array(F.collect_list(value)).alias("members")).where(F.size("members") > 1))


def _links(pairs: DataFrame, compare) -> DataFrame:
    """``(src, dst)``: each member with the first one that ``compare`` connects it to."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            for i in range(len(column)):
                members = column[i].values
                ids, content = members.field("id").to_numpy(), members.field("content").to_pylist()
                first = _together(compare(content))
                moved = first != np.arange(len(first))
                if moved.any():
                    yield pa.RecordBatch.from_pydict({"src": ids[moved], "dst": ids[first[moved]]})

    return pairs.select("members").mapInArrow(link, "src long, dst long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row for each document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and the
    document with that id is kept.  A null or empty text has no shingles and no
    links.  Rows that repeat a ``doc_id`` are one document in links; a row
    without one gets the component of its text's other copies, if any.
    """
    sketches = stored(sketch(docs), "near-sketches")
    key = ["key1", "key2", "n_shingles"]
    sets = stored(sketches.where("n_shingles > 0").groupBy(*key)
                  .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "near-sets")

    width = 4 * HASHES // BANDS
    bands = sets.where("id is not null").select("id", F.explode(F.expr(
        f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, substring(signature, b * {width} + 1, {width})))"))
        .alias("band"))
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # The same documents often meet in many bands; they are compared once.
    buckets = (_block_pairs(bands.join(sizes, "band"), "band", F.ceil(F.col("size") / BUCKET_BLOCK), F.col("id"))
               .select("members").distinct().select(F.xxhash64("members").alias("bucket"), F.explode("members").alias("id")))
    signed = (buckets.join(sets.select("id", "signature"), "id").groupBy("bucket")
              .agg(F.sort_array(F.collect_list(F.struct("id", F.col("signature").alias("content")))).alias("members")))
    candidates = stored(_links(signed, lambda found: maybe_similar(
        np.frombuffer(b"".join(found), np.uint32).reshape(-1, HASHES))), "near-candidates")
    regions = connected_components(candidates)

    whole = (docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(regions, "node"))
    weighed = stored(whole.mapInArrow(_region_sets, "id long, region long, weight long, content binary"), "near-regions")
    blocks = weighed.groupBy("region").agg(F.ceil(F.sum("weight") / REGION_BLOCK).alias("blocks"))
    pairs = _block_pairs(weighed.join(blocks, "region"), "region", F.col("blocks"), F.struct("id", "content"))
    verified = connected_components(stored(_links(
        pairs, lambda found: similar([np.frombuffer(f, np.uint64) for f in found])), "near-links"))

    components = (sets.select(*key, "id").join(verified, F.col("id") == F.col("node"), "left")
                  .select(*key, F.coalesce("component", "id").alias("component")))
    return (sketches.select("doc_id", *key).join(components, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _region_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for rows, texts in text_slices(batches):
        shingles, sizes = shingle_sets(words, texts)
        ends = np.cumsum(sizes)
        yield pa.RecordBatch.from_arrays([
            rows.column("node"), rows.column("component"), pa.array(np.maximum(sizes, LEAST_WEIGHT), pa.int64()),
            pa.array([s.tobytes() for s in np.split(shingles, ends[:-1])], pa.binary())],
            ["id", "region", "weight", "content"])


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and which one stays."""
    return similar_documents(documents(spark, data_dir))
