"""Results that must not depend on how rows are partitioned, sampled or repeated."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.graph import connected_components, reachable
from ledgerline.operators.ordering import global_order
from ledgerline.plans.maintenance import timesheet_month_replace
from ledgerline.plans.payroll import money


def test_positions_beyond_the_range_sample(spark):
    n = 500_000
    rows = spark.range(0, n, numPartitions=8).select(
        ((F.col("id") * 7919) % n).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    wrong = global_order(rows, [F.col("key").asc()], buckets=40).where(F.col("position") != F.col("key") + 1)
    assert wrong.count() == 0


def test_a_long_path_is_one_component(spark):
    path = spark.range(1, 1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    shifted = path.select((1001 - F.col("src")).alias("src"), (1001 - F.col("dst")).alias("dst"))
    found = connected_components(shifted.union(spark.createDataFrame([(5000, 5000), (6000, None)], "src long, dst long")))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(1, 1000), (5000, 1)}


def test_a_deep_chain_of_roles_is_followed_to_its_end(spark):
    chain = spark.range(0, 100).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = reachable(chain)
    assert found.count() == 100 * 101 // 2 and found.where("src = 0 and dst = 100").count() == 1


def test_amounts_are_numbers_and_rounded_once(spark):
    texts = ["12.5", "1.00499999999999", "1.005", "-1.005", " 7 ", "1e3", "true", "abc", "", None, '{"a":1}', "2.0049999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(money(F.col("t"))).collect()
    want = ["12.50", "1.00", "1.01", "-1.01", "7.00", "1000.00", None, None, None, None, None, "2.00"]
    assert [r[0] for r in rows] == [w and Decimal(w) for w in want]


def test_a_month_without_valid_lines_is_emptied(spark):
    folder = tempfile.mkdtemp(prefix="timesheet-")
    spark.createDataFrame([(1, 1, None, dt.date(2025, 6, 3)), (2, 1, Decimal("4"), dt.date(2025, 7, 1))],
                          "employee_id long, project_id long, hours_worked decimal(10,2), logged_on date"
                          ).write.parquet(f"{folder}/assignments.parquet")
    for _ in (1, 2):
        assert [r.employee_id for r in timesheet_month_replace(spark, folder, f"{folder}/out").collect()] == [2]
