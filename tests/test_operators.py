"""Operators on small tables built here, against hand-worked or brute-force results.

All names, ids and amounts below are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    completed_years,
    ratio_half_up,
    concat_skip_null,
    format_skip_null,
    is_blank,
    to_whole,
)
from ledgerline.operators.changes import (
    check_option,
    insert_if_absent,
    insert_with_defaults,
    replace_slice,
    split_where,
    update_columns,
    update_through_view,
)
from ledgerline.operators.integrity import (
    duplicate_key_violations,
    orphan_references,
    rule_violations,
    shared_value_violations,
)
from ledgerline.operators.ordering import global_order, global_rank
from ledgerline.operators.windows import activity_flags


def test_assignment_to_integer_rounds(spark):
    df = spark.createDataFrame([(Decimal("15.00"),), (Decimal("45.50"),), (Decimal("32.00"),),
                                (Decimal("28.75"),), (Decimal("-45.50"),)], "x DECIMAL(10,2)")
    assert [r[0] for r in df.select(to_whole("x")).collect()] == [15, 46, 32, 29, -46]
    assert spark.range(1).select(F.lit(True).cast("string")).first()[0] == "true"


def test_text_helpers(spark):
    df = spark.createDataFrame([("a", None, " "), ("b", "x", "\t")], "s STRING, t STRING, u STRING")
    rows = df.select(concat_skip_null("s", F.lit(" - "), "t"), format_skip_null("%s/%s", "s", "t"),
                     is_blank("u"), is_blank("t")).collect()
    assert [tuple(r) for r in rows] == [("a - ", "a/", True, True), ("b - x", "b/x", False, False)]


@pytest.mark.parametrize("hire,as_of,years", [
    (dt.date(2020, 2, 29), dt.date(2021, 2, 28), 0),
    (dt.date(2020, 2, 29), dt.date(2021, 3, 1), 1),
    (dt.date(2020, 2, 29), dt.date(2024, 2, 29), 4),
    (dt.date(2015, 6, 15), dt.date(2026, 1, 1), 10),
    (dt.date(2027, 1, 1), dt.date(2026, 1, 1), 0),
])
def test_completed_years(spark, hire, as_of, years):
    got = spark.range(1).select(completed_years(F.lit(hire), F.lit(as_of))).first()[0]
    assert got == years


def _brute_flags(rows, span=3600, gap=60, over=10):
    out = {}
    for tid, acct, ts in rows:
        if acct is None or ts is None:
            out[tid] = (False, False)
            continue
        same = [(t2, ts2) for t2, a2, ts2 in rows if a2 == acct and ts2 is not None]
        busy = sum(1 for _, ts2 in same if ts - dt.timedelta(seconds=span) <= ts2 <= ts) > over
        rapid = any((ts2, t2) < (ts, tid) and ts2 > ts - dt.timedelta(seconds=gap) for t2, ts2 in same)
        out[tid] = (busy, rapid)
    return out


def test_activity_flags_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 5, 1, 22, 30)
    rows = []
    for tid in range(1, 401):
        acct = rnd.choice([1, 1, 1, 2, 3, None])
        ts = None if rnd.random() < 0.03 else base + dt.timedelta(seconds=rnd.randint(0, 4 * 3600) // 20 * 20)
        rows.append((tid, acct, ts))
    repeats = [rnd.choice(rows) for _ in range(40)]  # redelivered copies
    df = spark.createDataFrame(rows + repeats,
                               "transaction_id BIGINT, from_account_id BIGINT, created_at TIMESTAMP_NTZ")
    out = activity_flags(df, busy_over=10).collect()
    got = {r.transaction_id: (r.busy, r.rapid) for r in out}
    assert len(out) == len(rows)
    assert got == _brute_flags(rows)


@pytest.mark.parametrize("method", ["row_number", "rank"])
def test_global_order_matches_single_window(spark, method):
    rnd = random.Random(9)
    rows = [(i, rnd.choice([None, 1, 2, 3]), rnd.choice([None] + list(range(20)))) for i in range(500)]
    df = spark.createDataFrame(rows, "id BIGINT, g INT, v INT")
    order = [F.col("v").desc_nulls_first(), F.col("id")] if method == "row_number" else [F.col("v").desc_nulls_first()]
    fn = F.row_number() if method == "row_number" else F.rank()
    for groups in ([], ["g"]):
        got = {r.id: r.pos for r in global_order(df, order, out="pos", method=method, partition_by=groups,
                                                  buckets=7).collect()}
        want = {r.id: r.pos for r in df.select("id", fn.over(Window.partitionBy(*groups).orderBy(*order))
                                               .alias("pos")).collect()}
        assert got == want


def test_split_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, "Terminated"), (2, None), (3, "Active")], "id INT, status STRING")
    kept, deleted = split_where(df, F.col("status") == "Terminated")
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    assert [r.id for r in deleted.collect()] == [1]


def test_update_reads_old_row(spark):
    df = spark.createDataFrame([(1, Decimal("70000.00"), "Active")], "id INT, salary DECIMAL(10,2), status STRING")
    out = update_columns(df, {"salary": F.col("salary") * 2,
                              "status": F.when(F.col("salary") > 100000, "Rich").otherwise("Plain")}).first()
    assert (out.salary, out.status) == (Decimal("140000.00"), "Plain")


def test_inserts(spark):
    table = spark.createDataFrame([(1, "a", "Active")], "id INT, name STRING, status STRING")
    rows = spark.createDataFrame([(2, "b"), (3, None)], "id INT, name STRING")
    filled = insert_with_defaults(table, rows, {"status": F.lit("Active")}).orderBy("id").collect()
    assert [tuple(r) for r in filled] == [(1, "a", "Active"), (2, "b", "Active"), (3, None, "Active")]
    once = insert_if_absent(table, spark.createDataFrame([(1, "a", "X"), (4, "d", "Y")], table.schema), ["id"])
    twice = insert_if_absent(once, spark.createDataFrame([(1, "a", "X"), (4, "d", "Y")], table.schema), ["id"])
    assert sorted(r.id for r in once.collect()) == [1, 4] == sorted(r.id for r in twice.collect())


def test_replace_slice_and_views(spark):
    sells = spark.createDataFrame([("Joe's", "x", 10), ("Joe's", "y", 20), ("Ann", "z", 30)],
                                  "shop STRING, product STRING, price INT")
    new = spark.createDataFrame([("Joe's", "w", 99)], sells.schema)
    out = replace_slice(sells, F.col("shop") == "Joe's", new)
    assert sorted(tuple(r) for r in out.collect()) == [("Ann", "z", 30), ("Joe's", "w", 99)]
    raised = update_through_view(sells, F.col("price") > 15, {"price": F.col("price") + 1})
    assert sorted(r.price for r in raised.collect()) == [10, 21, 31]
    ok, bad = check_option(spark.createDataFrame([(1, 60000), (2, None), (3, 10)], "id INT, s INT"),
                           F.col("s") > 55000)
    assert [r.id for r in ok.collect()] == [1] and sorted(r.id for r in bad.collect()) == [2, 3]


def test_rules_null_passes(spark):
    df = spark.createDataFrame([(1, 16, Decimal("10")), (2, None, Decimal("0")), (3, 30, None)],
                               "id INT, age INT, salary DECIMAL(18,6)")
    got = rule_violations(df, "employees", "id", [("age_range", ~F.col("age").between(18, 65)),
                                                  ("salary_positive", ~(F.col("salary") > 0))])
    assert sorted((r.rule, r.row_key) for r in got.collect()) == [("age_range", 1), ("salary_positive", 2)]
    keys = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id INT")
    assert [r.row_key for r in duplicate_key_violations(keys, "t", "id", "pk").collect()] == [1]


def test_global_rank_counts_ties(spark):
    rnd = random.Random(4)
    # a third of the rows share one value, as a hot key would
    rows = [(i, rnd.choice([None, 1, 2]), 7 if i % 3 == 0 else rnd.choice([None] + list(range(30))))
            for i in range(600)]
    df = spark.createDataFrame(rows, "id BIGINT, g INT, v INT")
    for groups in ([], ["g"]):
        got = {r.id: r.rank for r in global_rank(df, ["v"], descending=[True], nulls_first=[True],
                                                 partition_by=groups, buckets=5).collect()}
        want = {r.id: r.rank for r in df.select("id", F.rank().over(
            Window.partitionBy(*groups).orderBy(F.col("v").desc_nulls_first())).alias("rank")).collect()}
        assert got == want


@pytest.mark.parametrize("num,den,places,want", [
    ("-125135363.00", "3476465.18", 2, "-35.99"),   # -35.99499997: rounding twice would give -36.00
    ("161300.77", "2", 2, "80650.39"),              # an exact half goes away from zero
    ("-161300.77", "2", 2, "-80650.39"),
    ("1", "3", 6, "0.333333"),
    ("5", "0", 2, None),
])
def test_ratio_half_up(spark, num, den, places, want):
    row = spark.range(1).select(ratio_half_up(F.lit(Decimal(num)).cast("decimal(20,2)"), 2,
                                              F.lit(Decimal(den)).cast("decimal(20,2)"), 2, places)).first()
    assert (None if row[0] is None else str(row[0])) == want


def test_keys_and_references(spark):
    parents = spark.createDataFrame([(1,), (2,)], "id INT")
    children = spark.createDataFrame([(10, 1, "a"), (11, 3, "a"), (12, None, "b"), (13, 2, None)],
                                     "cid INT, pid INT, code STRING")
    orphans = orphan_references(children, "child", "cid", "pid", parents, "id", "fk")
    assert [r.row_key for r in orphans.collect()] == [11]
    shared = shared_value_violations(children, "child", "cid", "code", "unique_code")
    assert sorted(r.row_key for r in shared.collect()) == [10, 11]
