"""Tables that grow run by run, where a run counts as a whole or not at all.

Every run writes its rows of each table into a folder of its own and then adds
one line to the list of finished runs.  Readers only see runs on that list.  A
run that stops between two writes leaves folders that nobody reads, and the next
run starts from the same state as the stopped one did.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CommittedRuns:
    """The finished runs below ``folder``, and one new run.

    One run writes at a time; the list of runs has a row for each, so it stays
    small.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.run = uuid.uuid4().hex[:12]
        try:
            rows = spark.read.schema("run STRING").parquet(f"{self.folder}/finished_runs").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # else no run has finished yet
                raise
            rows = []
        self.finished = [r.run for r in rows]

    def read(self, table: str, ddl: str) -> DataFrame:
        """The rows of all finished runs (of no run yet: none)."""
        if not self.finished:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(*[f"{self.folder}/{table}/run={run}" for run in self.finished])

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Store this run's rows of a table; returns them as stored."""
        path = f"{self.folder}/{table}/run={self.run}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self) -> None:
        """Make everything that this run has written count, in one step."""
        (self.spark.createDataFrame([(self.run,)], "run STRING").coalesce(1)
         .select(F.col("run")).write.mode("append").parquet(f"{self.folder}/finished_runs"))
        self.finished.append(self.run)
