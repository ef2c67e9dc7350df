"""Table changes as transformations that return the next state of a table.

Plain Parquet has no UPDATE, DELETE or MERGE, so each change computes the new
rows (and, where useful, the removed or changed ones) from the old ones; the
caller writes the result to a new location.  Predicates follow SQL ``WHERE``:
a row whose condition is unknown (null) is not touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerline.functions.expressions import false_if_null


def split_where(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """``DELETE .. WHERE p RETURNING *``: (kept rows, deleted rows).

    Rows whose predicate is null are kept; kept plus deleted equals ``df``.
    """
    hit = false_if_null(predicate)
    return df.where(~hit), df.where(hit)


def update_columns(df: DataFrame, assignments: dict[str, Column],
                   predicate: Column | None = None) -> DataFrame:
    """``UPDATE t SET c1 = e1, c2 = e2 .. [WHERE p]`` in one projection.

    Every expression reads the *old* row (chained ``withColumn`` would let a
    later assignment see an earlier one).  Column order is preserved.
    """
    hit = F.lit(True) if predicate is None else false_if_null(predicate)
    cols = []
    for name in df.columns:
        if name in assignments:
            cols.append(F.when(hit, assignments[name]).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(cols)


def set_null_where_in(df: DataFrame, column: str, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``ON DELETE SET NULL``: null ``column`` where it names a deleted ``key``.

    Returns (updated table, changed rows with the old value in ``old_<column>``).
    """
    marked = df.join(keys.select(F.col(key).alias("_deleted_key")).distinct(),
                     F.col(column) == F.col("_deleted_key"), "left")
    hit = F.col("_deleted_key").isNotNull()
    changed = marked.where(hit).withColumn(f"old_{column}", F.col(column)).drop("_deleted_key")
    updated = marked.select([F.when(hit, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                             if c == column else F.col(c) for c in df.columns])
    return updated, changed


def update_by_key(df: DataFrame, patch: DataFrame, key: str, column: str) -> DataFrame:
    """Set ``column`` from ``patch`` (``key``, ``column``) for matching keys.

    Matched rows take the patch value, even a null; the rest keep theirs.
    Applying the same patch twice gives the same table.
    """
    p = patch.select(F.col(key).alias("_pk"), F.col(column).alias("_pv"), F.lit(True).alias("_hit"))
    joined = df.join(p, F.col(key) == F.col("_pk"), "left")
    return joined.select([F.when(F.col("_hit"), F.col("_pv")).otherwise(F.col(c)).alias(c)
                          if c == column else F.col(c) for c in df.columns])


def insert_if_absent(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``INSERT .. WHERE NOT EXISTS``: append rows whose keys are new; idempotent."""
    return table.unionByName(rows.join(table.select(*keys), keys, "left_anti"))


def replace_slice(table: DataFrame, in_slice: Column, replacement: DataFrame) -> DataFrame:
    """Delete the rows of one slice and insert its replacement."""
    kept, _ = split_where(table, in_slice)
    return kept.unionByName(replacement)


def insert_with_defaults(table: DataFrame, rows: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """``INSERT`` of ``rows`` naming only some columns.

    A column absent from ``rows`` takes its default (or null when it has
    none); a column present keeps its value, an explicit null included.
    """
    filled = []
    for field in table.schema.fields:
        if field.name in rows.columns:
            filled.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name, F.lit(None))
            filled.append(value.cast(field.dataType).alias(field.name))
    return table.unionByName(rows.select(filled))


def update_through_view(base: DataFrame, view_predicate: Column, assignments: dict[str, Column],
                        predicate: Column | None = None) -> DataFrame:
    """``UPDATE view SET .. WHERE p`` on a one-table view: the base rows visible
    in the view and matching ``p`` change; every other base row is kept."""
    visible = false_if_null(view_predicate)
    return update_columns(base, assignments, visible if predicate is None else visible & predicate)


def check_option(rows: DataFrame, view_predicate: Column) -> tuple[DataFrame, DataFrame]:
    """``WITH CHECK OPTION``: (accepted, rejected) new rows.  Unlike a table
    check, an unknown result is rejected: a row must be visible in the view."""
    ok = false_if_null(view_predicate)
    return rows.where(ok), rows.where(~ok)


def add_column(schema: StructType, name: str, kind: str, default: str) -> StructType:
    """``ALTER TABLE .. ADD COLUMN .. DEFAULT``: a table's schema with one more column.

    ``default`` is an SQL literal.  It is kept with the column, and Parquet files
    that lack the column read as if they held it; a null that a file does hold
    stays null.  A column that is there already is left as it is.
    """
    if name in schema.names:
        return schema
    added = StructField(name, StructType.fromDDL(f"{name} {kind}")[name].dataType, True,
                        {"CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default})
    return StructType([*schema.fields, added])
