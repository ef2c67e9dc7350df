"""Compare a Spark result with DuckDB running the reference SQL, exactly.

Values are compared after putting both sides into the Spark column's form:
decimals quantised to the column's scale (half away from zero), timestamps
as ISO text, structs by field name.  Row order does not matter.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import duckdb
from pyspark.sql.types import ArrayType, DecimalType, StructType

from ledgerline.sources.tables import TABLES, table_path


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v, t=None):
    if v is None:
        return None
    if isinstance(t, DecimalType):
        return str(Decimal(str(v)).quantize(Decimal(1).scaleb(-t.scale), rounding=ROUND_HALF_UP))
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict) or hasattr(v, "asDict"):
        items = v.items() if isinstance(v, dict) else v.asDict(recursive=False).items()
        fields = {f.name: f.dataType for f in t.fields} if isinstance(t, StructType) else {}
        return tuple(sorted((k, _canon(x, fields.get(k))) for k, x in items))
    if isinstance(v, (list, tuple)):
        inner = t.elementType if isinstance(t, ArrayType) else None
        return tuple(_canon(x, inner) for x in v)
    if isinstance(v, (int, Decimal)):
        return str(v)
    return v


def assert_same_rows(spark_df, sql: str, data_dir: str):
    cols, drows = duck_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    types = [f.dataType for f in spark_df.schema.fields]
    srows = Counter(tuple(_canon(v, t) for v, t in zip(r, types)) for r in spark_df.collect())
    drows = Counter(tuple(_canon(v, t) for v, t in zip(r, types)) for r in drows)
    assert sum(srows.values()) == sum(drows.values()), "row counts differ"
    only_spark, only_sql = srows - drows, drows - srows
    assert not only_spark and not only_sql, f"spark only {list(only_spark)[:3]}, sql only {list(only_sql)[:3]}"
