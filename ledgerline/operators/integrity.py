"""Integrity rules as data-quality jobs returning ``(table_name, rule, row_key)``.

Parquet tables enforce no keys or checks, so each rule becomes a query for
the rows that break it.  Check rules follow SQL: only a FALSE result fails,
so a rule whose test is unknown (null) passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_violations(df: DataFrame, table: str, key: str,
                    rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows of ``df`` for which a rule's *violation* predicate is true.

    All rules are evaluated in one pass over ``df``: every row yields the
    array of the names of the rules it breaks, which is then exploded.
    """
    names = F.array_compact(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in rules]))
    return (df.select(F.col(key).alias("row_key"), F.explode(names).alias("rule"))
            .select(F.lit(table).alias("table_name"), "rule", "row_key"))


def shared_value_violations(df: DataFrame, table: str, key: str, column: str,
                            rule: str) -> DataFrame:
    """Rows whose non-null ``column`` value is held by more than one ``key``.

    A value is shared when the smallest and largest key holding it differ,
    which needs no distinct count (see ``with_shared_flag``).
    """
    return (with_shared_flag(df, column, key, "_shared").where("_shared")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col(key).alias("row_key")))


def duplicate_key_violations(df: DataFrame, table: str, key: str, rule: str) -> DataFrame:
    """Key values held by more than one row (a primary key's uniqueness)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col(key).alias("row_key")))


def orphan_references(child: DataFrame, table: str, key: str, ref: str, parent: DataFrame,
                      parent_key: str, rule: str) -> DataFrame:
    """Child rows whose non-null reference names no parent row (foreign key)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return (child.where(F.col(ref).isNotNull())
            .join(parents, F.col(ref) == F.col("_pk"), "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col(key).alias("row_key")))


def with_shared_flag(df: DataFrame, column: str, key: str, out: str) -> DataFrame:
    """Add boolean ``out``: the row's non-null ``column`` value is held by more
    than one ``key``.

    A partial/final aggregate of the smallest and largest key per value is
    joined back on the value, so a value held by a large share of the rows is
    combined map-side rather than gathered into one window partition.
    """
    spread = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg((F.min(key) != F.max(key)).alias(out))
              .withColumnRenamed(column, f"_v_{column}"))
    return (df.join(spread, F.col(column) == F.col(f"_v_{column}"), "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(False))).drop(f"_v_{column}"))


def counted_violations(df: DataFrame, table: str, row_key: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    """``(table_name, rule, row_key, violations)``: how many rows of each ``row_key`` break a rule.

    As in ``rule_violations``, a rule is broken where its predicate is true, and
    all rules are judged in one pass.
    """
    keyed = df.withColumn("_row_key", row_key)
    return (rule_violations(keyed, table, "_row_key", rules)
            .groupBy("table_name", "rule", "row_key").agg(F.count(F.lit(1)).alias("violations")))


def with_repeat_flag(df: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Add boolean ``out``: another stored row has the same values in all of ``columns``.

    Exact copies of a row count as other rows.  As in a UNIQUE constraint, a
    null in any of the columns makes a row differ from all others.
    """
    names = {c: f"_r_{c}" for c in columns}
    repeated = (df.dropna(subset=columns).groupBy(*[F.col(c).alias(n) for c, n in names.items()])
                .agg(F.count(F.lit(1)).alias("_times")).where("_times > 1"))
    same = [F.col(c) == F.col(n) for c, n in names.items()]
    return (df.join(repeated, same, "left").withColumn(out, F.col("_times").isNotNull())
            .drop("_times", *names.values()))


def with_missing_flag(df: DataFrame, column: str, parent: DataFrame, parent_key: str, out: str) -> DataFrame:
    """Add boolean ``out``: the non-null ``column`` names no row of ``parent``."""
    keys = parent.select(F.col(parent_key).alias("_parent")).where("_parent is not null").distinct()
    return (df.join(keys, F.col(column) == F.col("_parent"), "left")
            .withColumn(out, F.col(column).isNotNull() & F.col("_parent").isNull()).drop("_parent"))
