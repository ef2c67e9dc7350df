"""Find documents with equal text by merging sorted runs of digests.

Every partition of the documents is reduced to a run: its distinct digests in
order, each with its count and best document.  In every round, ``FAN_IN``
neighbouring runs merge into one, keyed by run and digest, so the work of a
round is spread over all tasks while a text that fills much of the corpus
costs one row per run.  The answer of the last run goes back to the first
runs, and from there to the documents, over the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import documents, stored

FAN_IN = 8
#: The digest, with a second hash and the length that verify it.
KEY = ["digest", "check", "letters"]


def _bare(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", "")


def equal_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row for each document.

    Texts are equal if they are once ASCII white space is deleted; null
    counts as empty.  Of equal texts the longest as written stays, then the
    one with the smallest ``doc_id`` (null first).  Rows that repeat a
    ``doc_id`` count in ``group_size``, and stay or go together.
    """
    rows = stored(
        docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("written"),
                    _bare(F.col("text")).alias("bare"))
        .select("doc_id", "written", F.unhex(F.sha2("bare", 256)).alias("digest"),
                F.xxhash64("bare").alias("check"), F.length("bare").alias("letters"),
                F.spark_partition_id().alias("run")), "text-digests")
    first = stored(rows.groupBy("run", *KEY).agg(
        F.count(F.lit(1)).alias("members"),
        F.min(F.struct((-F.col("written")).alias("order"), "doc_id")).alias("best")), "digest-runs")
    merged, runs = first, (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = (merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                  .groupBy("run", *KEY)
                  .agg(F.sum("members").alias("members"), F.min("best").alias("best")))
        runs = -(-runs // FAN_IN)
    by_run = (first.select("run", *KEY)
              .join(merged.select(*KEY, "members", F.col("best.doc_id").alias("keep_id")), KEY))
    return (rows.join(by_run, ["run", *KEY])
            .select("doc_id", "keep_id", F.col("members").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: exactly one for each different text.

    It is a row that ``equal_texts`` keeps.  Where rows repeat both its
    ``doc_id`` and its text, the longest stays, then the greatest by its columns.
    """
    stays = equal_texts(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    rows = docs.select(F.struct("*").alias("row")).withColumn("digest", F.sha2(_bare(F.col("row.text")), 256))
    return (rows.join(stays, (F.col("digest") == F.col("kept_text")) & F.col("row.doc_id").eqNullSafe(F.col("kept_id")),
                      "left_semi")
            .groupBy("digest").agg(F.max(F.struct(F.coalesce(F.length("row.text"), F.lit(0)), "row"))["row"].alias("row"))
            .select("row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return equal_texts(documents(spark, data_dir))
