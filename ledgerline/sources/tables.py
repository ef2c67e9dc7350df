"""Declared schemas of the raw extracts and the readers that apply them.

Every table is read with its declared schema rather than an inferred one, so a
file with a drifted type fails loudly and the Parquet scan only decodes the
columns a job selects (column pruning) and evaluates pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column lists of the extracts, in file order.
SCHEMA_DDL = {
    "bank_customers": (
        "customer_id BIGINT, iin STRING, full_name STRING, phone STRING, "
        "email STRING, status STRING, created_at TIMESTAMP_NTZ, "
        "daily_limit_kzt DECIMAL(18,2)"),
    "bank_accounts": (
        "account_id BIGINT, customer_id BIGINT, account_number STRING, "
        "currency STRING, balance DECIMAL(18,2), is_active BOOLEAN, "
        "opened_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ"),
    "bank_transactions": (
        "transaction_id BIGINT, from_account_id BIGINT, to_account_id BIGINT, "
        "amount DECIMAL(18,2), currency STRING, exchange_rate DECIMAL(18,6), "
        "amount_kzt DECIMAL(18,2), type STRING, status STRING, "
        "created_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, "
        "description STRING"),
    "ledger_reversals": (
        "reversal_id BIGINT, transaction_id BIGINT, reversal_of BIGINT, "
        "reversed_at TIMESTAMP_NTZ, reason STRING"),
    "transfer_requests": (
        "request_id BIGINT, from_account STRING, to_account STRING, "
        "amount DECIMAL(18,2), currency STRING, description STRING, "
        "created_at TIMESTAMP_NTZ"),
    "salary_batches": (
        "batch_id BIGINT, company_account STRING, submitted_at TIMESTAMP_NTZ, "
        "payments STRING"),
    "fx_rates": (
        "rate_id BIGINT, from_currency STRING, to_currency STRING, "
        "rate DECIMAL(18,6), valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"),
    "txn_journal": (
        "entry_id BIGINT, txn_id BIGINT, seq INT, op STRING, savepoint STRING, "
        "account_id BIGINT, delta DECIMAL(18,2), logged_at TIMESTAMP_NTZ"),
    "access_events": (
        "event_id BIGINT, event_at TIMESTAMP_NTZ, action STRING, grantee STRING, "
        "privilege STRING, object_name STRING, member_of STRING"),
    "staff": (
        "emp_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "phone STRING, dept_id INT, manager_id BIGINT, salary DECIMAL(10,2), "
        "hire_date DATE, status STRING"),
    "departments": (
        "dept_id INT, dept_name STRING, location STRING, budget DECIMAL(12,2)"),
    "projects": (
        "project_id BIGINT, project_name STRING, dept_id INT, "
        "budget DECIMAL(12,2), start_date DATE, end_date DATE, status STRING"),
    "assignments": (
        "employee_id BIGINT, project_id BIGINT, hours_worked DECIMAL(10,2), "
        "logged_on DATE"),
}

# Key whose equal values mark exact redelivered copies of one row.
COPY_KEYS = {
    "bank_customers": ["customer_id"],
    "bank_transactions": ["transaction_id"],
    "transfer_requests": ["request_id"],
    "txn_journal": ["entry_id"],
}

TABLES = tuple(SCHEMA_DDL)


def schema(name: str) -> StructType:
    """The declared schema of one extract (parsed by the active session)."""
    return StructType.fromDDL(SCHEMA_DDL[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract under its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(data_dir, name))


def distinct_copies(df: DataFrame, name: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Collapse exact repeated rows of an extract, keeping ``columns``.

    Copies of one row are equal in every column, so ``distinct`` over the
    key plus the columns a job needs leaves one row per key.  It runs as a
    hash aggregate on those columns only (map-side partial, then one shuffle),
    so wide text columns the job never reads are neither read nor shuffled;
    ``dropDuplicates(key)`` would instead sort both sides to keep ``first``
    of every other column.  The shuffle is on a near-unique key set, so it
    stays balanced even when one account owns a large share of the rows.
    """
    keys = COPY_KEYS.get(name, [])
    if not columns:
        return df.distinct()
    wanted = list(dict.fromkeys([*keys, *columns]))
    return df.select(*wanted).distinct()


def load_distinct(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read an extract and collapse its exact repeats (keeping ``columns``, or all)."""
    return distinct_copies(load(spark, data_dir, name), name, tuple(columns))
