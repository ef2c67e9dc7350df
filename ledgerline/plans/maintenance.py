"""Jobs that change or lay out stored tables: ingest with quarantine, deletes,
cascades, archives, slice replacement, pay review, backfills, layouts and
stored summaries.

Each job takes an optional ``out_dir``; by default it writes below a fresh
run folder under ``spark.checkpoint.dir``.  It returns the rows its contract
describes, read back from what it wrote where that is the table itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    IIN_PATTERN,
    conform,
    false_if_null,
    normalised_text,
    ntz,
    round_half_up,
    trimmed,
)
from ledgerline.operators.changes import set_null_where_in, split_where, update_by_key, update_columns
from ledgerline.operators.integrity import with_shared_flag
from ledgerline.operators.layout import write_bucketed, write_clustered, write_partitioned
from ledgerline.operators.materialize import StoredResult
from ledgerline.plans.staff import DEPARTMENT_SUMMARY_SQL, department_summary
from ledgerline.session import run_dir
from ledgerline.sources.tables import SCHEMA_DDL, load, load_distinct, schema
from ledgerline.sources.writers import grouped_for_partitions, read_table, write_table


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or run_dir(spark, job)).rstrip("/")


def _first_reason(reasons: list[tuple[str, object]]):
    """The name of the first rule (in list order) whose violation test is true."""
    expr = F.lit(None).cast("string")
    for name, broken in reversed(reasons):
        expr = F.when(false_if_null(broken), F.lit(name)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- ingest

VALID_CUSTOMER_STATUSES = ["active", "blocked", "frozen"]
VALID_CURRENCIES = ["KZT", "USD", "EUR", "RUB"]
VALID_TYPES = ["transfer", "payment", "salary", "deposit", "withdrawal", "fee"]
VALID_STATUSES = ["completed", "pending", "failed", "reversed"]


def ingest_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean customers, quarantine with ``reason``) from the raw extract.

    Reasons, first failing wins: ``iin_format`` (not exactly 12 digits),
    ``iin_shared`` (another customer_id has the same iin; all of them are
    bad), ``status_check`` (status present but not a known value).
    """
    customers = with_shared_flag(customers, "iin", "customer_id", "_iin_shared")
    reasons = [("iin_format", ~F.coalesce(F.col("iin").rlike(IIN_PATTERN), F.lit(False))),
               ("iin_shared", F.col("_iin_shared")),
               ("status_check", F.col("status").isNotNull() & ~F.col("status").isin(*VALID_CUSTOMER_STATUSES))]
    judged = customers.withColumn("reason", _first_reason(reasons)).drop("_iin_shared")
    clean = (judged.where(F.col("reason").isNull()).drop("reason")
             .withColumn("full_name", trimmed("full_name"))
             .withColumn("email", F.lower(trimmed("email"))))
    return clean, judged.where(F.col("reason").isNotNull())


def customer_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load customers under the declared schema, collapse repeats, validate, write clean + quarantine."""
    out = _out(spark, "customer_ingest", out_dir)
    clean, quarantine = ingest_customers(load_distinct(spark, data_dir, "bank_customers"))
    write_table(quarantine, f"{out}/quarantine")
    write_table(clean, f"{out}/customers")
    return conform(read_table(spark, f"{out}/customers", SCHEMA_DDL["bank_customers"]),
                   SCHEMA_DDL["bank_customers"])


CUSTOMER_INGEST_SQL = """
WITH c AS (SELECT DISTINCT * FROM bank_customers),
shared AS (SELECT iin FROM c GROUP BY iin HAVING COUNT(DISTINCT customer_id) > 1)
SELECT customer_id, iin, trim(full_name) AS full_name, phone, lower(trim(email)) AS email, status,
       created_at, daily_limit_kzt
FROM c WHERE regexp_full_match(iin, '[0-9]{12}') AND iin NOT IN (SELECT iin FROM shared)
  AND (status IS NULL OR status IN ('active', 'blocked', 'frozen'))
"""


def ingest_ledger(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean ledger with normalised type, quarantine with ``reason``).

    Reasons, first failing wins: ``amount_null``, ``currency_check`` (not
    exactly a known code), ``type_check`` (unknown after trim and lower-case),
    ``no_account`` (both account ids null).
    """
    norm_type = F.lower(F.trim("type"))
    reasons = [("amount_null", F.col("amount").isNull()),
               ("currency_check", ~F.coalesce(F.col("currency").isin(*VALID_CURRENCIES), F.lit(False))),
               ("type_check", ~F.coalesce(norm_type.isin(*VALID_TYPES), F.lit(False))),
               ("no_account", F.col("from_account_id").isNull() & F.col("to_account_id").isNull())]
    judged = tx.withColumn("reason", _first_reason(reasons))
    clean = judged.where(F.col("reason").isNull()).drop("reason").withColumn("type", norm_type)
    return clean, judged.where(F.col("reason").isNotNull())


def ledger_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the ledger under the declared schema, drop copies, validate, write clean + quarantine."""
    out = _out(spark, "ledger_ingest", out_dir)
    clean, quarantine = ingest_ledger(load_distinct(spark, data_dir, "bank_transactions"))
    write_table(quarantine, f"{out}/quarantine")
    write_clustered(clean, f"{out}/ledger", ["created_at", "transaction_id"])
    ddl = SCHEMA_DDL["bank_transactions"]
    return conform(read_table(spark, f"{out}/ledger", ddl), ddl)


LEDGER_INGEST_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT transaction_id, from_account_id, to_account_id, amount, currency, exchange_rate, amount_kzt,
       lower(trim(type)) AS type, status, created_at, completed_at, description
FROM t WHERE amount IS NOT NULL AND currency IN ('KZT', 'USD', 'EUR', 'RUB')
  AND lower(trim(type)) IN ('transfer', 'payment', 'salary', 'deposit', 'withdrawal', 'fee')
  AND NOT (from_account_id IS NULL AND to_account_id IS NULL)
"""


def judge_daily_batches(tx: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with per-rule flags and ``date``, one verdict row per date)."""
    ids = accounts.select(F.col("account_id").alias("_id")).distinct()
    src = ids.select(F.col("_id").alias("_src"))
    dst = ids.select(F.col("_id").alias("_dst"))
    rows = (tx.join(src, F.col("from_account_id") == F.col("_src"), "left")
            .join(dst, F.col("to_account_id") == F.col("_dst"), "left")
            .withColumn("date", F.to_date("created_at")))
    flags = {
        "account_fk": (F.col("from_account_id").isNotNull() & F.col("_src").isNull())
        | (F.col("to_account_id").isNotNull() & F.col("_dst").isNull()),
        "amount_check": F.col("amount").isNull() | (F.col("amount") < 0),
        "currency_check": ~F.coalesce(F.col("currency").isin(*VALID_CURRENCIES), F.lit(False)),
        "status_check": F.col("status").isNotNull() & ~F.col("status").isin(*VALID_STATUSES),
    }
    flagged = rows.select("*", *[false_if_null(p).alias(n) for n, p in flags.items()]).drop("_src", "_dst")
    bad = F.lit(False)
    for n in flags:
        bad = bad | F.col(n)
    flagged = flagged.withColumn("bad", bad)
    verdict = flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("bad").alias("bad_rows"),
        *[F.count_if(n).alias(f"n_{n}") for n in flags])
    first = F.lit(None).cast("string")
    for n in sorted(flags, reverse=True):
        first = F.when(F.col(f"n_{n}") > 0, F.lit(n)).otherwise(first)
    verdict = verdict.withColumn("accepted", F.col("bad_rows") == 0).withColumn("first_rule", first)
    return flagged, verdict


def validated_daily_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the ledger one creation day at a time; one bad row rejects its day.

    ``loaded_ledger`` reads the result.
    """
    out = _out(spark, "validated_daily_load", out_dir)
    flagged, verdict = judge_daily_batches(load_distinct(spark, data_dir, "bank_transactions"),
                                           load(spark, data_dir, "bank_accounts"))
    verdict = read_table(spark, write_table(verdict, f"{out}/verdicts"))
    accepted_days = verdict.where("accepted").select("date")
    ledger_cols = [c for c in load(spark, data_dir, "bank_transactions").columns]
    loaded = flagged.join(accepted_days, "date", "left_semi")
    # Each day is one partition, replaced as a whole: loading the same days
    # again (a rerun, or a retried job) rewrites them instead of adding copies.
    _overwrite_partitions(loaded.select(*ledger_cols, "date"), f"{out}/loaded", ["date"])
    _overwrite_partitions(verdict.where(~F.col("accepted")), f"{out}/rejects", ["date"])
    return conform(verdict, "date DATE, rows BIGINT, bad_rows BIGINT, accepted BOOLEAN, first_rule STRING")


VALIDATED_DAILY_LOAD_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
f AS (SELECT CAST(created_at AS DATE) AS date,
  COALESCE((from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT account_id FROM bank_accounts))
   OR (to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT account_id FROM bank_accounts)), FALSE) AS account_fk,
  COALESCE(amount IS NULL OR amount < 0, FALSE) AS amount_check,
  NOT COALESCE(currency IN ('KZT', 'USD', 'EUR', 'RUB'), FALSE) AS currency_check,
  COALESCE(status IS NOT NULL AND status NOT IN ('completed', 'pending', 'failed', 'reversed'), FALSE) AS status_check
  FROM t)
SELECT date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE account_fk OR amount_check OR currency_check OR status_check) AS bad_rows,
  COUNT(*) FILTER (WHERE account_fk OR amount_check OR currency_check OR status_check) = 0 AS accepted,
  CASE WHEN bool_or(account_fk) THEN 'account_fk' WHEN bool_or(amount_check) THEN 'amount_check'
       WHEN bool_or(currency_check) THEN 'currency_check' WHEN bool_or(status_check) THEN 'status_check' END AS first_rule
FROM f GROUP BY date
"""


def loaded_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ledger as ``validated_daily_load`` has loaded it into ``out_dir``.

    The newest verdicts decide which days count.  A day that was accepted once
    and has since turned bad is no longer read, although its files stay.
    """
    ddl = f"{SCHEMA_DDL['bank_transactions']}, date DATE"
    accepted = read_table(spark, f"{out_dir.rstrip('/')}/verdicts").where("accepted").select("date")
    return read_table(spark, f"{out_dir.rstrip('/')}/loaded", ddl).join(accepted, "date", "left_semi").drop("date")


def _overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds (dynamic overwrite)."""
    (grouped_for_partitions(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


# ---------------------------------------------------------------- deletes

def department_unreferenced_delete(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete departments no staff row refers to; write and return the remaining ones."""
    out = _out(spark, "department_unreferenced_delete", out_dir)
    departments, staff = load(spark, data_dir, "departments"), load(spark, data_dir, "staff")
    used = staff.where(F.col("dept_id").isNotNull()).select("dept_id")
    remaining = departments.join(used, "dept_id", "left_semi")
    write_table(remaining, f"{out}/departments")
    return conform(read_table(spark, f"{out}/departments", SCHEMA_DDL["departments"]), SCHEMA_DDL["departments"])


DEPARTMENT_UNREFERENCED_DELETE_SQL = """
SELECT * FROM departments WHERE dept_id IN (SELECT dept_id FROM staff WHERE dept_id IS NOT NULL)
"""


def staff_purge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                before: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Delete terminated staff hired before ``before``; return the deleted rows."""
    out = _out(spark, "staff_purge", out_dir)
    staff = load(spark, data_dir, "staff")
    kept, deleted = split_where(staff, (F.col("status") == "Terminated") & (F.col("hire_date") < F.lit(before)))
    write_table(kept, f"{out}/staff")
    return conform(deleted, SCHEMA_DDL["staff"])


STAFF_PURGE_SQL = """
SELECT * FROM staff WHERE status = 'Terminated' AND hire_date < DATE '2015-01-01'
"""


def project_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    before: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Move completed projects that ended before ``before`` into an archive table."""
    out = _out(spark, "project_archive", out_dir)
    projects = load(spark, data_dir, "projects")
    kept, moved = split_where(projects, (F.col("status") == "Completed") & (F.col("end_date") < F.lit(before)))
    archive = f"{out}/projects_archive"
    # CREATE TABLE archive AS TABLE projects WITH NO DATA, unless it exists.
    projects.limit(0).write.mode("ignore").parquet(archive)
    moved = read_table(spark, write_table(moved, f"{out}/moved-{uuid.uuid4().hex[:8]}"), SCHEMA_DDL["projects"])
    # INSERT .. WHERE NOT EXISTS: a rerun archives nothing twice.
    present = read_table(spark, archive, SCHEMA_DDL["projects"]).select("project_id")
    write_table(moved.join(present, "project_id", "left_anti"), archive, mode="append")
    write_table(kept, f"{out}/projects")
    return conform(moved, SCHEMA_DDL["projects"])


PROJECT_ARCHIVE_SQL = """
SELECT * FROM projects WHERE status = 'Completed' AND end_date < DATE '2023-01-01'
"""


def project_delete_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           before: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Delete projects that ended before ``before`` and, by cascade, their timesheet lines."""
    out = _out(spark, "project_delete_cascade", out_dir)
    projects, assignments = load(spark, data_dir, "projects"), load(spark, data_dir, "assignments")
    kept, deleted = split_where(projects, F.col("end_date") < F.lit(before))
    gone = deleted.select("project_id")
    cascaded = assignments.join(gone, "project_id", "left_semi")
    write_table(kept, f"{out}/projects")
    write_table(assignments.join(gone, "project_id", "left_anti"), f"{out}/assignments")
    return conform(cascaded, SCHEMA_DDL["assignments"])


PROJECT_DELETE_CASCADE_SQL = """
SELECT * FROM assignments WHERE project_id IN (SELECT project_id FROM projects WHERE end_date < DATE '2020-01-01')
"""


def department_delete_set_null(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete departments without a location; null the references of staff and projects."""
    out = _out(spark, "department_delete_set_null", out_dir)
    departments, staff, projects = (load(spark, data_dir, n) for n in ("departments", "staff", "projects"))
    kept, deleted = split_where(departments, F.col("location").isNull())
    staff_new, staff_changed = set_null_where_in(staff, "dept_id", deleted, "dept_id")
    proj_new, proj_changed = set_null_where_in(projects, "dept_id", deleted, "dept_id")
    write_table(kept, f"{out}/departments")
    write_table(staff_new, f"{out}/staff")
    write_table(proj_new, f"{out}/projects")
    changes = (staff_changed.select(F.lit("staff").alias("table_name"), F.col("emp_id").alias("row_id"),
                                    "old_dept_id")
               .unionByName(proj_changed.select(F.lit("projects").alias("table_name"),
                                                F.col("project_id").alias("row_id"), "old_dept_id")))
    return conform(changes, "table_name STRING, row_id BIGINT, old_dept_id INT")


DEPARTMENT_DELETE_SET_NULL_SQL = """
SELECT 'staff' AS table_name, emp_id AS row_id, dept_id AS old_dept_id FROM staff
 WHERE dept_id IN (SELECT dept_id FROM departments WHERE location IS NULL)
UNION ALL
SELECT 'projects', project_id, dept_id FROM projects
 WHERE dept_id IN (SELECT dept_id FROM departments WHERE location IS NULL)
"""


# ---------------------------------------------------------------- updates

def timesheet_month_replace(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            month: str = "2025-06") -> DataFrame:
    """Replace one month's timesheet lines with a corrected batch.

    The table is stored partitioned by month when ``out_dir`` has none yet.  The
    batch is then written over that month's folder alone, and all others keep
    their files.  An empty batch empties the month.
    """
    out = _out(spark, "timesheet_month_replace", out_dir)
    path = f"{out}/assignments"
    assignments = load(spark, data_dir, "assignments").withColumn("month", F.date_format("logged_on", "yyyy-MM"))
    try:
        read_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # else the table isn't stored yet
            raise
        write_table(assignments, path, partition_by=["month"])
    batch = (assignments.where(F.col("month") == month).select(*_columns("assignments")).dropDuplicates()
             .where(F.col("hours_worked").isNotNull() & (F.col("hours_worked") >= 0)))
    write_table(batch, f"{path}/month={month}")
    return conform(read_table(spark, path), SCHEMA_DDL["assignments"])


def _columns(name: str) -> list[str]:
    return schema(name).fieldNames()


TIMESHEET_MONTH_REPLACE_SQL = """
SELECT * FROM assignments WHERE strftime(logged_on, '%Y-%m') <> '2025-06'
UNION ALL
SELECT DISTINCT * FROM assignments WHERE strftime(logged_on, '%Y-%m') = '2025-06'
  AND hours_worked IS NOT NULL AND hours_worked >= 0
"""


def salary_review(staff: DataFrame, raise_factor: str = "1.10", senior_over: float = 60000,
                  senior_before: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """The pay review in one pass; every assignment reads the old row."""
    return update_columns(staff, {
        "salary": round_half_up(F.col("salary") * F.lit(raise_factor).cast("decimal(4,2)"), 2)
        .cast("decimal(10,2)"),
        "status": F.when(false_if_null((F.col("salary") > F.lit(senior_over))
                                       & (F.col("hire_date") < F.lit(senior_before))), F.lit("Senior"))
        .otherwise(F.col("status")),
        "dept_id": F.when(false_if_null(F.col("status") == "Inactive"), F.lit(None).cast("int"))
        .otherwise(F.col("dept_id")),
    })


def staff_salary_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the pay review and write the reviewed staff table."""
    out = _out(spark, "staff_salary_review", out_dir)
    reviewed = salary_review(load(spark, data_dir, "staff"))
    write_table(reviewed, f"{out}/staff")
    stored = read_table(spark, f"{out}/staff", SCHEMA_DDL["staff"])
    return conform(stored, "emp_id BIGINT, salary DECIMAL(10,2), status STRING, dept_id INT")


STAFF_SALARY_REVIEW_SQL = """
SELECT emp_id, CAST(ROUND(salary * 1.10, 2) AS DECIMAL(10,2)) AS salary,
  CASE WHEN salary > 60000 AND hire_date < DATE '2020-01-01' THEN 'Senior' ELSE status END AS status,
  CASE WHEN status = 'Inactive' THEN NULL ELSE dept_id END AS dept_id
FROM staff
"""

AUDIT_VALUES = "struct<salary:decimal(10,2),status:string,dept_id:int>"


def salary_review_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Old and new values of every staff row the pay review changes, as audit-log rows."""
    out = _out(spark, "salary_review_audit", out_dir)
    staff = load(spark, data_dir, "staff")
    reviewed = salary_review(staff).select("emp_id", F.struct("salary", "status", "dept_id").alias("new_values"))
    before = staff.select("emp_id", F.struct("salary", "status", "dept_id").alias("old_values"))
    # The review is a projection of each row, so old and new pair up by key.
    pairs = before.join(reviewed, "emp_id")
    changed = pairs.where(~F.col("old_values").eqNullSafe(F.col("new_values")))
    rows = changed.select(F.lit("staff").alias("table_name"), F.col("emp_id").alias("record_id"),
                          F.lit("UPDATE").alias("action"), "old_values", "new_values")
    stamp = as_of or dt.datetime.now().replace(microsecond=0)
    write_table(rows.withColumn("changed_at", ntz(stamp)), f"{out}/audit_log", mode="append")
    return conform(rows, f"table_name STRING, record_id BIGINT, action STRING, old_values {AUDIT_VALUES}, "
                         f"new_values {AUDIT_VALUES}")


SALARY_REVIEW_AUDIT_SQL = """
WITH r AS (
  SELECT emp_id, {'salary': salary, 'status': status, 'dept_id': dept_id} AS old_values,
    {'salary': CAST(ROUND(salary * 1.10, 2) AS DECIMAL(10,2)),
     'status': CASE WHEN salary > 60000 AND hire_date < DATE '2020-01-01' THEN 'Senior' ELSE status END,
     'dept_id': CASE WHEN status = 'Inactive' THEN NULL ELSE dept_id END} AS new_values
  FROM staff)
SELECT 'staff' AS table_name, emp_id AS record_id, 'UPDATE' AS action, old_values, new_values
FROM r WHERE old_values IS DISTINCT FROM new_values
"""


def staff_contact_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add ``work_email`` to the staff table and fill it per key from a patch table."""
    out = _out(spark, "staff_contact_backfill", out_dir)
    staff = load(spark, data_dir, "staff")
    path = f"{out}/staff"
    write_table(staff, path)                               # the table before the change
    wider = f"{SCHEMA_DDL['staff']}, work_email STRING"    # ADD COLUMN work_email: old files read as null
    current = read_table(spark, path, wider)
    patch = staff.where(F.col("email").isNotNull()).select("emp_id", normalised_text("email").alias("work_email"))
    updated = update_by_key(current, patch, "emp_id", "work_email")
    write_table(updated, f"{out}/staff_v2")
    return conform(read_table(spark, f"{out}/staff_v2", wider), "emp_id BIGINT, work_email STRING")


STAFF_CONTACT_BACKFILL_SQL = """
SELECT emp_id, CASE WHEN email IS NULL THEN NULL ELSE lower(trim(email)) END AS work_email FROM staff
"""


# ---------------------------------------------------------------- layouts

def ledger_clustered_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the ledger ordered by (from_account_id, created_at); rows unchanged."""
    out = _out(spark, "ledger_clustered_layout", out_dir)
    path = write_clustered(load(spark, data_dir, "bank_transactions"), f"{out}/ledger",
                           ["from_account_id", "created_at"])
    ddl = SCHEMA_DDL["bank_transactions"]
    return conform(read_table(spark, path, ddl), ddl)


LEDGER_CLUSTERED_LAYOUT_SQL = "SELECT * FROM bank_transactions"


def customer_bucketed_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             buckets: int = 16) -> DataFrame:
    """Rewrite customers bucketed by iin as a catalog table; rows unchanged."""
    out = _out(spark, "customer_bucketed_layout", out_dir)
    table = f"customers_by_iin_{uuid.uuid4().hex[:8]}"
    write_bucketed(load(spark, data_dir, "bank_customers"), table, f"{out}/customers", "iin", buckets)
    return conform(spark.table(table), SCHEMA_DDL["bank_customers"])


CUSTOMER_BUCKETED_LAYOUT_SQL = "SELECT * FROM bank_customers"


def staff_derived_key_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staff with stored hire year and normalised e-mail, partitioned by hire year."""
    out = _out(spark, "staff_derived_key_layout", out_dir)
    staff = (load(spark, data_dir, "staff")
             .withColumn("hire_year", F.year("hire_date"))
             .withColumn("email_key", normalised_text("email")))
    path = write_partitioned(staff, f"{out}/staff", ["hire_year"])
    return conform(read_table(spark, path), f"{SCHEMA_DDL['staff']}, hire_year INT, email_key STRING")


STAFF_DERIVED_KEY_LAYOUT_SQL = """
SELECT *, CAST(year(hire_date) AS INTEGER) AS hire_year, lower(trim(email)) AS email_key FROM staff
"""


def active_account_subset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all accounts with the active ones in their own partition; return those."""
    out = _out(spark, "active_account_subset", out_dir)
    accounts = load(spark, data_dir, "bank_accounts").withColumn(
        "subset", F.when(false_if_null(F.col("is_active")), F.lit("active")).otherwise(F.lit("other")))
    path = write_partitioned(accounts, f"{out}/accounts", ["subset"])
    active = read_table(spark, path).where(F.col("subset") == "active")
    return conform(active, SCHEMA_DDL["bank_accounts"])


ACTIVE_ACCOUNT_SUBSET_SQL = "SELECT * FROM bank_accounts WHERE is_active"


# ---------------------------------------------------------------- stored summaries

def department_summary_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               table: str = "department_summary") -> DataFrame:
    """Stored per-department summary, refreshed in full under its lasting ``table`` name."""
    out = _out(spark, "department_summary_refresh", out_dir)
    ddl = ("dept_id INT, dept_name STRING, total_employees BIGINT, total_salaries DECIMAL(20,2), "
           "total_projects BIGINT, total_project_budget DECIMAL(22,2)")
    stored = StoredResult(spark, table, f"{out}/summary", ddl).create()
    query = department_summary(*(load(spark, data_dir, n) for n in ("departments", "staff", "projects")))
    return conform(stored.refresh(query), ddl)


DEPARTMENT_SUMMARY_REFRESH_SQL = DEPARTMENT_SUMMARY_SQL


def salary_summary(tx: DataFrame, salary_type: str = "salary") -> DataFrame:
    """Per completion day: salary rows and their KZT total; days without salary stay."""
    is_salary = F.col("type") == salary_type
    out = (tx.groupBy(F.date_trunc("day", "completed_at").alias("day"))
           .agg(F.count_if(false_if_null(is_salary)).alias("salary_count"),
                F.sum(F.when(is_salary, F.col("amount_kzt"))).alias("total_salary_kzt")))
    return conform(out, "day TIMESTAMP_NTZ, salary_count BIGINT, total_salary_kzt DECIMAL(28,2)")


def salary_batch_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         table: str = "salary_summary") -> DataFrame:
    """Stored daily salary summary over the ledger, refreshed in full under its lasting ``table`` name."""
    out = _out(spark, "salary_batch_summary", out_dir)
    ddl = "day TIMESTAMP_NTZ, salary_count BIGINT, total_salary_kzt DECIMAL(28,2)"
    stored = StoredResult(spark, table, f"{out}/summary", ddl).create()
    return conform(stored.refresh(salary_summary(load_distinct(
        spark, data_dir, "bank_transactions", "completed_at", "type", "amount_kzt"))), ddl)


SALARY_BATCH_SUMMARY_SQL = """
SELECT CAST(date_trunc('day', completed_at) AS TIMESTAMP) AS day,
  COUNT(*) FILTER (WHERE type = 'salary') AS salary_count,
  CAST(SUM(amount_kzt) FILTER (WHERE type = 'salary') AS DECIMAL(28,2)) AS total_salary_kzt
FROM (SELECT DISTINCT * FROM bank_transactions) t GROUP BY 1
"""
