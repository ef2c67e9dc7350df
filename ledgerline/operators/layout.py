"""Physical layouts that serve lookups, in place of database indexes.

- clustered: range-partitioned and sorted on the lookup columns, so Parquet
  min/max statistics let a range lookup skip files and row groups;
- bucketed: hash-bucketed on an equality key in a catalog table, so a lookup
  by one value reads one bucket;
- partitioned: one folder per value of a derived or flag column, so a lookup
  on it prunes folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.writers import grouped_for_partitions


def write_clustered(df: DataFrame, path: str, by: list[str], files: int | None = None) -> str:
    """Write ``df`` range-partitioned and sorted by ``by`` (rows unchanged)."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by])
     .sortWithinPartitions(*by)
     .write.mode("overwrite").parquet(path))
    return path


def write_bucketed(df: DataFrame, table: str, path: str, column: str, buckets: int) -> str:
    """Save ``df`` as catalog table ``table`` at ``path``, bucketed by ``column``."""
    (df.write.mode("overwrite").bucketBy(buckets, column).sortBy(column)
     .option("path", path).saveAsTable(table))
    return table


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> str:
    """Write ``df`` with one folder per value of ``by``."""
    grouped_for_partitions(df, by).write.mode("overwrite").partitionBy(*by).parquet(path)
    return path
