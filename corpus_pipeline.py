"""Prepare a corpus for training: filter, deduplicate, mix and pack documents.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written as
Parquet, and the next stage reads it as its ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_dedup import drop_copies
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_dedup import similar_documents
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import rate_quality
from ledgerline.llm.storage import documents, stored
from ledgerline.llm.tokens import tokenizer_spec


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that ``verdicts`` keeps; rows that share a ``doc_id`` stay or go together."""
    stays = verdicts.where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(stays, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts have too few words to pass."""
    return _kept(docs, rate_quality(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row for each different text, also where rows repeat a ``doc_id``; null counts as empty."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates."""
    return _kept(docs, similar_documents(docs))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    takes = (mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("_mix_id"))
             .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times")))
    return (docs.join(takes, F.col("doc_id").eqNullSafe(F.col("_mix_id")))
            .withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, with their place in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_spec())


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of an extract."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
