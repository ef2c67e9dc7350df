"""Writing and re-reading tables.

Jobs write Parquet below a folder they are given (by default a fresh run
folder under ``spark.checkpoint.dir``).  Returning the re-read table instead
of the in-memory plan cuts the lineage, so a lost executor recomputes from
the written files rather than from the raw extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def grouped_for_partitions(df: DataFrame, by: list[str]) -> DataFrame:
    """Arrange rows so a partitioned write makes few files per folder.

    Range partitioning on the folder columns puts each folder's rows into one
    or a few neighbouring tasks (so each task writes few folders), and a row
    hash as the last range key lets a very large folder span several tasks
    instead of one.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *[F.col(c) for c in by], F.xxhash64(*df.columns))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    if partition_by:
        df = grouped_for_partitions(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
