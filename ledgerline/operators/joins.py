"""Join helpers: null-aware membership, and joins in which the rows of a key multiply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 256


def not_in_non_null(left: DataFrame, left_col: str, right: DataFrame,
                    right_col: str) -> DataFrame:
    """Rows of ``left`` whose value is absent from the non-null ``right`` values.

    This is ``NOT IN (SELECT c FROM r WHERE c IS NOT NULL)``: nulls on the
    right are removed first so they cannot make every test unknown, and a
    null on the left is kept (it equals nothing).  Written as an anti join,
    which Spark runs as a hash or sort-merge join, not a nested loop.
    """
    keys = right.where(F.col(right_col).isNotNull()).select(F.col(right_col).alias("_k")).distinct()
    return left.join(keys, left[left_col] == keys["_k"], "left_anti")


def semi(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """``EXISTS`` / ``IN (subquery)`` as a left semi join."""
    return left.join(right, on, "left_semi")


def _in_blocks(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` as lists of about ``BLOCK_ROWS`` rows of one ``key``: the columns ``key``, ``name_block``, ``name``."""
    sizes = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks"))
    others = [c for c in rows.columns if c != key]
    return (rows.join(sizes, key)
            .groupBy(key, F.pmod(F.xxhash64(*others), "_blocks").alias(f"{name}_block"))
            .agg(F.collect_list(F.struct(*others)).alias(name)))


def left_join_products(base: DataFrame, key: str, *sides: DataFrame) -> DataFrame:
    """``base`` left-joined with each of ``sides`` on ``key``, where one key has many rows on several sides.

    A plain join makes all rows of a key in one task, and holds the matches of
    one row in memory until the last is found.  Here blocks of rows are joined,
    the combinations of blocks are dealt over all tasks, and only then do
    their rows multiply.
    """
    tasks = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    names = [f"_side{i}" for i in range(len(sides))]
    out, dealt_by = base, [key]
    for name, side in zip(names, sides, strict=True):
        dealt_by.append(f"{name}_block")
        out = out.join(_in_blocks(side, key, name), key, "left").repartition(tasks, *dealt_by)
    for name in names:
        out = out.select("*", F.inline_outer(name)).drop(name, f"{name}_block")
    return out
