"""Stored query results refreshed in full (materialized views).

A stored result is a catalog table whose location is a version folder.  A
refresh computes the query into a *new* folder and then moves the table to
it with one catalog operation, so a reader sees the old or the new version,
never a mix.  A result that was created but never filled reads as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class StoredResult:
    def __init__(self, spark: SparkSession, table: str, location: str, ddl: str):
        self.spark, self.table, self.location, self.ddl = spark, table, location.rstrip("/"), ddl

    def _version_path(self) -> str:
        return f"{self.location}/v-{uuid.uuid4().hex[:12]}"

    def create(self) -> "StoredResult":
        """``CREATE MATERIALIZED VIEW .. WITH NO DATA``: an empty table."""
        empty = self.spark.createDataFrame([], self.ddl)
        path = self._version_path()
        empty.write.mode("overwrite").parquet(path)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({self.ddl}) USING parquet "
                       f"LOCATION '{path}'")
        return self

    def refresh(self, query: DataFrame) -> DataFrame:
        """Recompute in full into a new version, then switch the table to it."""
        path = self._version_path()
        query.write.mode("overwrite").parquet(path)
        # The table may be of an earlier run and stay under its name.
        self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.table)
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.table(self.table)
