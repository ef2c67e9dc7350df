"""Payroll uploads: one JSON array of payments per batch.

Batch checks, first failure wins, apply to every item of a batch:
``Invalid amount`` (an amount missing, null or not numeric), ``Company
account not found`` (no account with that exact number, active or not) and
``Insufficient company balance for batch`` (balance below the sum of the
amounts; a null balance passes).  Otherwise each item is paid into the
lowest-numbered active account of the customers with exactly that iin, or
fails with ``Account not found``.  Each batch is judged on its own against
the stored balances.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import conform, ntz
from ledgerline.functions.json import as_array, field, parse
from ledgerline.operators.ordering import global_order
from ledgerline.session import run_dir
from ledgerline.sources.tables import SCHEMA_DDL, load, load_distinct
from ledgerline.sources.writers import read_table, write_table

ITEM_COLUMNS = ("batch_id BIGINT, position INT, iin STRING, amount DECIMAL(18,2), status STRING, "
                "to_account_id BIGINT")
RESULT_COLUMNS = ("batch_id BIGINT, batch_error STRING, successful INT, failed INT, "
                  "failed_details ARRAY<STRUCT<iin: STRING, error: STRING>>")


def parse_uploads(batches: DataFrame) -> DataFrame:
    """Batches with ``items`` (array of variants), null when not a JSON array."""
    return batches.withColumn("items", as_array(parse("payments")))


def money(text: Column) -> Column:
    """A number's text to 2 places, half away from zero; null if it isn't a number.

    The third place alone decides, so longer fractions are cut after it rather
    than rounded twice.
    """
    short = F.regexp_replace(F.trim(text), r"^([+-]?\d*\.\d{3})\d+$", "$1")
    return F.round(short.try_cast("decimal(38,3)"), 2).try_cast("decimal(18,2)")


def explode_items(parsed: DataFrame) -> DataFrame:
    """One row per payment item, with its 1-based ``position`` in the array."""
    return (parsed.where(F.col("items").isNotNull())
            .select("batch_id", "company_account", F.posexplode("items").alias("pos", "item"))
            .select("batch_id", "company_account", (F.col("pos") + 1).alias("position"),
                    field(F.col("item"), "iin", "string").alias("iin"),
                    money(field(F.col("item"), "amount", "string")).alias("amount"),
                    field(F.col("item"), "description", "string").alias("description")))


def pay_items(items: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per item: batch-level verdict, else the payee account or ``Account not found``."""
    company = accounts.select(F.col("account_number").alias("company_account"),
                              F.col("account_id").alias("company_id"), F.col("balance").alias("company_balance"))
    per_batch = (items.groupBy("batch_id")
                 .agg(F.max(F.col("amount").isNull()).alias("bad_amount"), F.sum("amount").alias("total")))
    payees = (customers.where(F.col("iin").isNotNull()).select("customer_id", "iin").distinct()
              .join(accounts.where(F.col("is_active")).select("customer_id", "account_id"), "customer_id")
              .groupBy("iin").agg(F.min("account_id").alias("payee_id")))
    batch_status = (F.when(F.col("bad_amount"), "Invalid amount")
                    .when(F.col("company_id").isNull(), "Company account not found")
                    .when(F.col("company_balance").isNotNull() & (F.col("company_balance") < F.col("total")),
                          "Insufficient company balance for batch"))
    judged = (items.join(per_batch, "batch_id").join(company, "company_account", "left")
              .withColumn("batch_status", batch_status)
              .join(payees, "iin", "left"))
    status = (F.when(F.col("batch_status").isNotNull(), F.col("batch_status"))
              .when(F.col("payee_id").isNull(), "Account not found").otherwise("OK"))
    return (judged.withColumn("status", status)
            .withColumn("to_account_id", F.when(F.col("status") == "OK", F.col("payee_id"))))


def _judged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    parsed = parse_uploads(load(spark, data_dir, "salary_batches"))
    paid = pay_items(explode_items(parsed), load(spark, data_dir, "bank_accounts"),
                     load_distinct(spark, data_dir, "bank_customers", "iin"))
    return parsed, paid


def batch_results(parsed: DataFrame, paid: DataFrame) -> DataFrame:
    """Per upload: paid and failed counts and failed payees in array order,
    or the reason the whole upload was refused."""
    per_batch = paid.groupBy("batch_id").agg(
        F.first("batch_status", ignorenulls=True).alias("batch_status"),
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.count_if(F.col("status") != "OK").alias("ko"),
        F.sort_array(F.collect_list(F.when(F.col("status") != "OK", F.struct(
            "position", "iin", F.col("status").alias("error"))))).alias("details"))
    joined = parsed.select("batch_id", F.col("items").isNull().alias("invalid")).join(per_batch, "batch_id", "left")
    error = F.when(F.col("invalid"), "Invalid payload").otherwise(F.col("batch_status"))
    accepted = error.isNull()
    empty = F.array().cast("array<struct<iin:string,error:string>>")
    out = joined.select(
        "batch_id", error.alias("batch_error"),
        F.when(accepted, F.coalesce("ok", F.lit(0))).alias("successful"),
        F.when(accepted, F.coalesce("ko", F.lit(0))).alias("failed"),
        F.when(accepted, F.coalesce(F.transform("details", lambda d: F.struct(
            d["iin"].alias("iin"), d["error"].alias("error"))), empty)).alias("failed_details"))
    return conform(out, RESULT_COLUMNS)


def salary_batch_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payroll upload: paid and failed item counts with the failed payees, or the refusal."""
    return batch_results(*_judged(spark, data_dir))


def salary_batch_items(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Pay each item into the payee's account or fail it; write postings and balances.

    Writes the quarantine of unparseable uploads, one completed ``salary``
    ledger row per paid item (new ids above the ledger's maximum, in batch and
    position order) and the accounts with the company debited and the payees
    credited, all from the same judged items.  A rerun in the same folder
    replaces all of them, so nothing is paid twice.
    """
    out = (out_dir or run_dir(spark, "salary_batch_items")).rstrip("/")
    stamp = as_of or dt.datetime.now().replace(microsecond=0)
    parsed, paid = _judged(spark, data_dir)
    write_table(parsed.where(F.col("items").isNull()).drop("items"), f"{out}/quarantine")
    paid = read_table(spark, write_table(paid.drop("item"), f"{out}/items"))
    ok = paid.where(F.col("status") == "OK")
    tx = load(spark, data_dir, "bank_transactions")
    top = tx.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).scalar()
    numbered = global_order(ok, [F.col("batch_id").asc(), F.col("position").asc()], out="seqno")
    ledger_rows = numbered.select(
        (top + F.col("seqno")).alias("transaction_id"), F.col("company_id").alias("from_account_id"),
        F.col("to_account_id"), "amount", F.lit("KZT").alias("currency"),
        F.lit(None).cast("decimal(18,6)").alias("exchange_rate"), F.col("amount").alias("amount_kzt"),
        F.lit("salary").alias("type"), F.lit("completed").alias("status"),
        ntz(stamp).alias("created_at"),
        ntz(stamp).alias("completed_at"), "description")
    write_table(conform(ledger_rows, SCHEMA_DDL["bank_transactions"]), f"{out}/ledger")
    legs = ok.select(F.explode(F.array(
        F.struct(F.col("company_id").alias("account_id"), (-F.col("amount")).alias("delta")),
        F.struct(F.col("to_account_id").alias("account_id"), F.col("amount").alias("delta")))).alias("leg")) \
        .select("leg.*").groupBy("account_id").agg(F.sum("delta").alias("delta"))
    accounts = load(spark, data_dir, "bank_accounts")
    updated = (accounts.join(legs, "account_id", "left")
               .withColumn("balance", F.when(F.col("delta").isNotNull(), F.col("balance") + F.col("delta"))
                           .otherwise(F.col("balance"))))
    write_table(conform(updated, SCHEMA_DDL["bank_accounts"]), f"{out}/accounts")
    return conform(paid, ITEM_COLUMNS)


# Items of the uploads that parse as JSON arrays, in DuckDB's JSON dialect.
PAYROLL_ITEMS_CTE = """
b AS (SELECT batch_id, company_account, try_cast(payments AS JSON) AS j FROM salary_batches),
arr AS (SELECT * FROM b WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'),
items AS (
  SELECT batch_id, company_account, CAST(r.idx AS INTEGER) AS position,
    json_extract_string(i.item, '$.iin') AS iin,
    CAST(ROUND(try_cast(json_extract_string(i.item, '$.amount') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount
  FROM arr, LATERAL (SELECT unnest(range(1, CAST(json_array_length(j) AS BIGINT) + 1)) AS idx) r,
       LATERAL (SELECT json_extract(j, '$[' || (r.idx - 1) || ']') AS item) i),
per_batch AS (SELECT batch_id, bool_or(amount IS NULL) AS bad, SUM(amount) AS total FROM items GROUP BY 1),
payee AS (SELECT c.iin, MIN(a.account_id) AS payee_id FROM (SELECT DISTINCT customer_id, iin FROM bank_customers) c
          JOIN bank_accounts a ON a.customer_id = c.customer_id AND a.is_active GROUP BY c.iin),
judged AS (
  SELECT i.*, CASE WHEN p.bad THEN 'Invalid amount' WHEN a.account_id IS NULL THEN 'Company account not found'
    WHEN a.balance IS NOT NULL AND a.balance < p.total THEN 'Insufficient company balance for batch' END AS batch_status,
    y.payee_id
  FROM items i JOIN per_batch p USING (batch_id) LEFT JOIN bank_accounts a ON a.account_number = i.company_account
  LEFT JOIN payee y ON y.iin = i.iin),
final AS (
  SELECT *, COALESCE(batch_status, CASE WHEN payee_id IS NULL THEN 'Account not found' ELSE 'OK' END) AS status
  FROM judged)
"""

SALARY_BATCH_ITEMS_SQL = f"""
WITH {PAYROLL_ITEMS_CTE}
SELECT batch_id, position, iin, amount, status, CASE WHEN status = 'OK' THEN payee_id END AS to_account_id FROM final
"""

SALARY_BATCH_RESULT_SQL = f"""
WITH {PAYROLL_ITEMS_CTE},
agg AS (SELECT batch_id, MAX(batch_status) AS batch_status,
          CAST(COUNT(*) FILTER (WHERE status = 'OK') AS INTEGER) AS ok,
          CAST(COUNT(*) FILTER (WHERE status <> 'OK') AS INTEGER) AS ko,
          list({{'iin': iin, 'error': status}} ORDER BY position) FILTER (WHERE status <> 'OK') AS details
        FROM final GROUP BY batch_id)
SELECT s.batch_id,
  CASE WHEN arr.batch_id IS NULL THEN 'Invalid payload' ELSE agg.batch_status END AS batch_error,
  CASE WHEN arr.batch_id IS NOT NULL AND agg.batch_status IS NULL THEN COALESCE(agg.ok, 0) END AS successful,
  CASE WHEN arr.batch_id IS NOT NULL AND agg.batch_status IS NULL THEN COALESCE(agg.ko, 0) END AS failed,
  CASE WHEN arr.batch_id IS NOT NULL AND agg.batch_status IS NULL
       THEN COALESCE(agg.details, []) END AS failed_details
FROM salary_batches s LEFT JOIN arr USING (batch_id) LEFT JOIN agg USING (batch_id)
"""


def payroll_repeat_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payees whom a company paid more than once on one day, within one upload or by several."""
    parsed, paid = _judged(spark, data_dir)
    days = parsed.select("batch_id", F.to_date("submitted_at").alias("day"))
    per_upload = (paid.where("status = 'OK'").groupBy("batch_id", "company_account", "iin")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    return (per_upload.join(days, "batch_id").groupBy("company_account", "day", "iin")
            .agg(F.sum("n").alias("payments"), F.count(F.lit(1)).alias("uploads"),
                 (F.max("n") > 1).alias("within_upload"), F.sum("total").cast("decimal(28,2)").alias("total_amount"))
            .where("payments > 1"))
