"""One question asked several ways gives one answer (staff and departments)."""

from pyspark.sql import functions as F

from ledgerline.operators.joins import left_join_products
from ledgerline.plans.staff import department_staff_projects_fanout
from ledgerline.sources.tables import load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def test_right_join_is_swapped_left(spark, odd_dir):
    staff, dept = load(spark, odd_dir, "staff"), load(spark, odd_dir, "departments")
    right = staff.join(dept, staff.dept_id == dept.dept_id, "right").select(staff.emp_id, dept.dept_id)
    left = dept.join(staff, staff.dept_id == dept.dept_id, "left").select(staff.emp_id, dept.dept_id)
    assert _rows(right) == _rows(left)


def test_using_natural_and_on_agree(spark, odd_dir):
    staff, dept = load(spark, odd_dir, "staff"), load(spark, odd_dir, "departments")
    staff.createOrReplaceTempView("s")
    dept.select("dept_id", "dept_name").createOrReplaceTempView("d")
    natural = spark.sql("SELECT emp_id, dept_id, dept_name FROM s NATURAL JOIN d")
    using = staff.join(dept, ["dept_id"]).select("emp_id", "dept_id", "dept_name")
    on = staff.join(dept, staff.dept_id == dept.dept_id).select("emp_id", staff.dept_id, "dept_name")
    assert _rows(natural) == _rows(using) == _rows(on)


def test_inner_join_filter_in_on_or_where(spark, odd_dir):
    staff, dept = load(spark, odd_dir, "staff"), load(spark, odd_dir, "departments")
    cond = staff.dept_id == dept.dept_id
    in_on = staff.join(dept, cond & (dept.location == "Qaratal"), "inner").select("emp_id")
    in_where = staff.join(dept, cond, "inner").where(dept.location == "Qaratal").select("emp_id")
    assert _rows(in_on) == _rows(in_where)
    kept = staff.join(dept, cond & (dept.location == "Qaratal"), "left")
    assert kept.count() == staff.count()


def test_anti_join_equals_outer_join_null_test(spark, odd_dir):
    staff, dept = load(spark, odd_dir, "staff"), load(spark, odd_dir, "departments")
    anti = staff.join(dept, staff.dept_id == dept.dept_id, "left_anti").select("emp_id")
    outer = (staff.join(dept.select(F.col("dept_id").alias("d")), staff.dept_id == F.col("d"), "left")
             .where(F.col("d").isNull()).select("emp_id"))
    assert _rows(anti) == _rows(outer)


def test_left_join_products_equal_plain_left_joins(spark):
    # Key 1 has many rows on both sides; 2 and 3 miss one side, 4 both; rows repeat and values are null.
    base = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,), (None,)], "k int")
    left = (spark.range(600).select(F.lit(1).alias("k"), F.col("id").alias("a"))
            .union(spark.createDataFrame([(1, 5), (1, None), (2, 7), (2, 7), (9, 1), (None, 2)], "k int, a long")))
    right = (spark.range(300).select(F.lit(1).alias("k"), F.col("id").alias("b"), F.lit("x").alias("c"))
             .union(spark.createDataFrame([(1, None, None), (3, 8, None), (3, 8, None), (None, 2, "y")],
                                          "k int, b long, c string")))
    got = left_join_products(base, "k", left, right)
    want = base.join(left, "k", "left").join(right, "k", "left")
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_pairs_of_one_large_department_are_made_by_many_tasks(spark, tmp_path):
    spark.createDataFrame([(1, "Audit")], "dept_id int, dept_name string").write.parquet(f"{tmp_path}/departments.parquet")
    for table, key, n in (("staff", "emp_id", 4000), ("projects", "project_id", 2000)):
        spark.range(n).select(F.col("id").alias(key), F.lit(1).alias("dept_id")).write.parquet(f"{tmp_path}/{table}.parquet")
    by_task = [r["count"] for r in department_staff_projects_fanout(spark, str(tmp_path))
               .groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 4000 * 2000
    assert max(by_task) < sum(by_task) / 2
