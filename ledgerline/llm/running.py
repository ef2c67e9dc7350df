"""Running totals that no single task has to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, groups: list[str], place: Column, ties: list[str],
                  value: str, out: str, slices: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to this one.

    Rows are ordered by ``place`` (a double, about evenly spread from 0 up)
    and ``ties``.  The range of ``place`` is cut into slices of width
    ``1 / slices``; each slice sums its own rows, and the small table of slice
    totals gives every slice what came before it.  A group that holds most
    of the rows is thus spread over many tasks.
    """
    cut = df.withColumn("_place", place).withColumn("_slice", F.floor(F.col("_place") * slices))
    totals = cut.groupBy(*groups, "_slice").agg(F.sum(value).alias("_sum"))
    before = (Window.partitionBy(*groups).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*[F.col(g).alias(f"_o_{g}") for g in groups],
                            F.col("_slice").alias("_o_slice"),
                            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = F.col("_slice") == F.col("_o_slice")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    within = (Window.partitionBy(*groups, "_slice").orderBy("_place", *ties)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cut.withColumn("_within", F.sum(value).over(within))
            .join(offsets, same)
            .withColumn(out, F.col("_before") + F.col("_within"))
            .drop("_place", "_slice", "_within", "_before", "_o_slice", *[f"_o_{g}" for g in groups]))
