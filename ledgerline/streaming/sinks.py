"""Exactly-once result tables for ``foreachBatch`` sinks.

Plain Parquet cannot MERGE, so a keyed result table is kept as an *upsert
log*: every micro-batch writes its rows into its own ``micro_batch=N``
partition (below optional partition columns) with dynamic partition
overwrite.  Replaying batch N after a
restart rewrites exactly that partition, so nothing is applied twice, and a
reader takes the newest version of each key (merge on read).  ``compact``
folds the log into a single version when it grows long.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.writers import grouped_for_partitions


def read_feed(spark: SparkSession, source: str, schema: str, base_path: str | None = None,
              files_per_trigger: int | None = None) -> DataFrame:
    """A file feed (folder or glob of Parquet files) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


class UpsertLog:
    def __init__(self, path: str, keys: list[str], partition_by: list[str] | None = None):
        self.path, self.keys = path.rstrip("/"), keys
        self.partition_by = list(partition_by or [])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if self.partition_by:
            rows = grouped_for_partitions(rows, self.partition_by)
        (rows.withColumn("micro_batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, "micro_batch").parquet(self.path))

    def history(self, spark: SparkSession, before_batch: int | None = None,
                upto_batch: int | None = None) -> DataFrame:
        """All logged rows (with ``micro_batch``), optionally limited by batch."""
        log = spark.read.parquet(self.path)
        if before_batch is not None:
            log = log.where(F.col("micro_batch") < before_batch)
        if upto_batch is not None:
            log = log.where(F.col("micro_batch") <= upto_batch)
        return log

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest row of every key (rows of one batch never repeat a key)."""
        newest = Window.partitionBy(*self.keys).orderBy(F.col("micro_batch").desc())
        return (self.history(spark).withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
                .drop("_rn", "micro_batch"))

    def exists(self, spark: SparkSession) -> bool:
        try:
            spark.read.parquet(self.path).limit(0).collect()
            return True
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
                return False
            raise
