"""Inserts, views and new columns whose missing values take declared defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.expressions import conform, ntz
from ledgerline.operators.changes import add_column, insert_with_defaults, update_through_view
from ledgerline.operators.ordering import global_order
from ledgerline.session import run_dir
from ledgerline.sources.tables import SCHEMA_DDL, load, load_distinct, schema
from ledgerline.sources.writers import read_table, write_table

#: Numbers of accounts opened here: this mark and the account's id.
OPENED = "FIRST-"


def open_first_accounts(customers: DataFrame, accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``accounts`` with one more for each eligible customer who has none.

    Eligible are customers whose status is exactly 'active' or unknown.  Ids rise
    with the customer's.  They start above all ids in use, also above those in
    the numbers of accounts opened earlier, so every number is new.
    """
    eligible = (customers.where("status is null or status = 'active'")
                .join(accounts.select("customer_id"), "customer_id", "left_anti"))
    used = F.regexp_extract("account_number", rf"^{OPENED}(\d{{1,18}})$", 1).try_cast("bigint")
    top = accounts.agg(F.greatest(F.max("account_id"), F.max(used), F.lit(0))).first()[0]
    new = (global_order(eligible, [F.col("customer_id").asc()], out="_place")
           .withColumn("account_id", F.lit(top) + F.col("_place"))
           .withColumn("account_number", F.concat(F.lit(OPENED), "account_id")).withColumn("currency", F.lit("KZT")))
    defaults = {"balance": F.lit(0), "is_active": F.lit(True), "opened_at": ntz(as_of)}
    named = ["account_id", "customer_id", "account_number", "currency"]
    # An unknown status makes an explicit null; for active customers the column is left out.
    active = new.where("status is not null").select(*named)
    unknown = new.where("status is null").select(*named, F.lit(None).alias("is_active"))
    return insert_with_defaults(insert_with_defaults(accounts, active, defaults), unknown, defaults)


def first_account_opening(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Open a first KZT account for every eligible customer; writes all ``accounts`` and returns the new ones."""
    out = (out_dir or run_dir(spark, "first_account_opening")).rstrip("/")
    accounts = load(spark, data_dir, "bank_accounts")
    enlarged = open_first_accounts(load_distinct(spark, data_dir, "bank_customers", "status"), accounts,
                                   as_of or dt.datetime.now().replace(microsecond=0))
    stored = read_table(spark, write_table(enlarged, f"{out}/accounts"), schema("bank_accounts"))
    return stored.join(accounts.select("account_id"), "account_id", "left_anti")


def with_created_date(projects: StructType, added: dt.datetime) -> StructType:
    """The projects table's schema after ``created_date`` was added; adding it again changes nothing."""
    return add_column(projects, "created_date", "TIMESTAMP_NTZ", f"TIMESTAMP_NTZ '{added:%Y-%m-%d %H:%M:%S}'")


def project_created_date(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         added: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Projects stored before and after a column was added, read as one table.

    Projects that started before ``added`` are stored without ``created_date``,
    and read its default, the time when the column was added.  All others are
    stored with the start of their first day, or null.
    """
    out = (out_dir or run_dir(spark, "project_created_date")).rstrip("/")
    projects = load(spark, data_dir, "projects")
    old = F.coalesce(F.col("start_date") < F.lit(added.date()), F.lit(False))
    folders = [write_table(projects.where(old), f"{out}/projects/before"),
               write_table(projects.where(~old).withColumn("created_date", F.col("start_date").cast("timestamp_ntz")),
                           f"{out}/projects/after")]
    both = spark.read.schema(with_created_date(schema("projects"), added)).parquet(*folders)
    return both.select("project_id", "project_name", "budget", "created_date")


PROJECT_CREATED_DATE_SQL = """
SELECT project_id, project_name, budget,
  CASE WHEN start_date < DATE '2025-01-01' THEN TIMESTAMP '2025-01-01' ELSE CAST(start_date AS TIMESTAMP) END AS created_date
FROM projects
"""


def department_pay_floor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         department: int = 1, floor: int = 52000, salary: int = 58000) -> DataFrame:
    """Raise low pay and enter a new hire through the view of one department.

    The view shows name, department and salary.  What it hides stays as it is in
    changed rows, and takes its default in the new one.  Writes the whole
    ``staff`` table.
    """
    out = (out_dir or run_dir(spark, "department_pay_floor")).rstrip("/")
    staff = load(spark, data_dir, "staff")
    raised = update_through_view(staff, F.col("dept_id") == department, {"salary": F.lit(floor)}, F.col("salary") < floor)
    hire = staff.agg((F.coalesce(F.max("emp_id"), F.lit(0)) + 1).alias("emp_id")).select(
        "emp_id", F.lit("New").alias("first_name"), F.lit("Hire").alias("last_name"),
        F.lit(department).alias("dept_id"), F.lit(salary).alias("salary"))
    changed = insert_with_defaults(raised, hire, {"status": F.lit("Active")})
    stored = read_table(spark, write_table(conform(changed, SCHEMA_DDL["staff"]), f"{out}/staff"), schema("staff"))
    return stored.select("emp_id", "first_name", "last_name", "dept_id", "salary", "hire_date", "status")


DEPARTMENT_PAY_FLOOR_SQL = """
SELECT emp_id, first_name, last_name, dept_id,
  CASE WHEN dept_id = 1 AND salary < 52000 THEN 52000 ELSE salary END AS salary, hire_date, status FROM staff
UNION ALL SELECT MAX(emp_id) + 1, 'New', 'Hire', 1, 58000, NULL, 'Active' FROM staff
"""
