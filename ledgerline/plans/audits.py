"""Audits of stored tables: keys and references of the staff schema, and declared lengths and ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import conform
from ledgerline.functions.json import field
from ledgerline.operators.integrity import counted_violations, with_missing_flag, with_repeat_flag
from ledgerline.plans.payroll import parse_uploads
from ledgerline.sources.tables import load, load_distinct


def staff_violations(staff: DataFrame, departments: DataFrame, projects: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of the staff schema that break its keys, checks and references."""
    people = with_missing_flag(staff, "dept_id", departments, "dept_id", "_no_dept")
    people = with_repeat_flag(with_repeat_flag(people, ["email"], "_email"), ["phone"], "_phone")
    work = with_missing_flag(lines, "employee_id", staff, "emp_id", "_no_staff")
    work = with_missing_flag(work, "project_id", projects, "project_id", "_no_project")
    work = with_repeat_flag(work, ["employee_id", "project_id", "logged_on"], "_line")
    line_key = F.concat_ws("/", "employee_id", "project_id", F.date_format("logged_on", "yyyy-MM-dd"))
    found = [
        counted_violations(people, "staff", F.col("emp_id").cast("string"), [
            ("salary_check", F.col("salary") <= 0), ("email_unique", F.col("_email")),
            ("phone_unique", F.col("_phone")), ("dept_fk", F.col("_no_dept"))]),
        counted_violations(with_missing_flag(projects, "dept_id", departments, "dept_id", "_no_dept"), "projects",
                           F.col("project_id").cast("string"), [("dept_fk", F.col("_no_dept"))]),
        counted_violations(work, "assignments", line_key, [
            ("line_unique", F.col("_line")), ("employee_fk", F.col("_no_staff")), ("project_fk", F.col("_no_project"))]),
    ]
    return conform(reduce(DataFrame.unionByName, found),
                   "table_name STRING, rule STRING, row_key STRING, violations BIGINT")


def staff_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation in staff, projects and timesheet lines, counted per row key."""
    return staff_violations(*(load(spark, data_dir, n) for n in ("staff", "departments", "projects", "assignments")))


STAFF_INTEGRITY_CHECK_SQL = """
WITH line AS (SELECT *, concat_ws('/', employee_id, project_id, strftime(logged_on, '%Y-%m-%d')) AS k FROM assignments),
v AS (
  SELECT 'staff' AS table_name, 'salary_check' AS rule, CAST(emp_id AS VARCHAR) AS row_key FROM staff WHERE salary <= 0
  UNION ALL SELECT 'staff', 'email_unique', emp_id FROM staff
    WHERE email IN (SELECT email FROM staff WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'staff', 'phone_unique', emp_id FROM staff
    WHERE phone IN (SELECT phone FROM staff WHERE phone IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'staff', 'dept_fk', emp_id FROM staff WHERE dept_id NOT IN (SELECT dept_id FROM departments)
  UNION ALL SELECT 'projects', 'dept_fk', project_id FROM projects WHERE dept_id NOT IN (SELECT dept_id FROM departments)
  UNION ALL SELECT 'assignments', 'line_unique', k FROM line WHERE k IN (SELECT k FROM line GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'assignments', 'employee_fk', k FROM line WHERE employee_id NOT IN (SELECT emp_id FROM staff)
  UNION ALL SELECT 'assignments', 'project_fk', k FROM line WHERE project_id NOT IN (SELECT project_id FROM projects))
SELECT table_name, rule, row_key, COUNT(*) AS violations FROM v GROUP BY ALL
"""


#: Longest text (a whole number) or largest number (in quotes) of each column, as the schemas declare them.
#: The first name of each table is its key.
LIMITS: dict[str, tuple[str, dict[str, int | str]]] = {
    "bank_customers": ("customer_id", {"iin": 12, "status": 10}),
    "bank_accounts": ("account_id", {"currency": 3}),
    "bank_transactions": ("transaction_id", {"currency": 3, "type": 20, "status": 20}),
    "fx_rates": ("rate_id", {"from_currency": 3, "to_currency": 3}),
    "staff": ("emp_id", {"first_name": 50, "last_name": 50, "email": 100, "phone": 20, "status": 20}),
    "departments": ("dept_id", {"dept_name": 50, "location": 50, "budget": "2147483647"}),
    "projects": ("project_id", {"project_name": 50, "budget": "99999999.99"}),
    "salary_batches": ("batch_id", {"iin": 12, "amount": "9999999999999999.99"}),
}
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def over_limit(column: Column, limit: int | str) -> Column:
    """Whether a text is longer than ``limit``, or a number larger once rounded to the limit's places.

    Trailing spaces and signs don't count.  Numbers may come as text; text that
    is no number passes.
    """
    if isinstance(limit, int):
        return F.length(F.rtrim(column)) > limit
    places = len(limit.partition(".")[2])
    text = F.when(column.cast("string").rlike(NUMBER), F.trim(column.cast("string")))
    # Cut behind the place that decides, so that it isn't rounded twice.
    short = F.regexp_replace(text, rf"^([+-]?\d*\.\d{{{places + 1}}})\d+$", "$1")
    exact = F.abs(F.round(short.try_cast("decimal(38,3)"), places))
    return F.coalesce(exact > F.lit(limit).cast("decimal(38,2)"), F.abs(text.try_cast("double")) > float(limit))


def limit_violations(df: DataFrame, table: str) -> DataFrame:
    """Values of ``df`` over the declared limits of ``table``, counted per key and column."""
    key, limits = LIMITS[table]
    return counted_violations(df, table, F.col(key), [(c, over_limit(F.col(c), limit)) for c, limit in limits.items()])


def declared_limits_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that is too long or too large for its column, items of payroll uploads included."""
    tables = {name: load_distinct(spark, data_dir, name, key, *limits)
              for name, (key, limits) in LIMITS.items() if name != "salary_batches"}
    items = (parse_uploads(load(spark, data_dir, "salary_batches")).select("batch_id", F.explode("items").alias("item"))
             .select("batch_id", *[field(F.col("item"), c, "string").alias(c) for c in LIMITS["salary_batches"][1]]))
    found = [limit_violations(df, name) for name, df in (tables | {"salary_batches": items}).items()]
    return conform(reduce(DataFrame.unionByName, found).withColumnRenamed("rule", "column_name"),
                   "table_name STRING, column_name STRING, row_key BIGINT, violations BIGINT")
