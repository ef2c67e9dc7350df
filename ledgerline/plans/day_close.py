"""Close the bank's day: transfer requests and payroll uploads that draw on the same balances.

Requests and uploads of one source account are taken in one order of time.  An
accepted request lowers the account's available balance by its amount, an
accepted upload by the sum of its paid items, and both add to the KZT sent that
day, which later requests' limits see.  An upload is refused as a whole or
accepted; single items of an accepted upload may still find no payee.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import conform, ntz
from ledgerline.operators.ordering import global_order
from ledgerline.operators.runs import CommittedRuns
from ledgerline.operators.settlement import UPLOAD, request_events, settle_events
from ledgerline.plans.ledger import daily_report
from ledgerline.plans.maintenance import salary_summary
from ledgerline.plans.payroll import explode_items, parse_uploads, pay_items
from ledgerline.plans.transfers import prepare_requests, with_postings
from ledgerline.session import run_dir
from ledgerline.sources.tables import SCHEMA_DDL, load, load_distinct

REQUESTS = "request_id BIGINT, status STRING, amount_kzt DECIMAL(18,2)"
UPLOADS = "batch_id BIGINT, status STRING"
ITEMS = ("batch_id BIGINT, position INT, iin STRING, amount DECIMAL(18,2), status STRING, "
         "to_account_id BIGINT")
#: Ledger rows with what caused them: a request, or an item of an upload.
POSTINGS = SCHEMA_DDL["bank_transactions"] + ", request_id BIGINT, batch_id BIGINT, position INT"
AUDIT = ("table_name STRING, record_id BIGINT, action STRING, old_values STRUCT<balance: DECIMAL(18,2)>, "
         "new_values STRUCT<balance: DECIMAL(18,2)>, changed_at TIMESTAMP_NTZ")
#: What the checks and reports need of a ledger row.
BOOKED = ["transaction_id", "from_account_id", "amount_kzt", "type", "created_at", "completed_at"]
CHANGES = ("account_id BIGINT, old_balance DECIMAL(18,2), transfers_sent DECIMAL(28,2), payroll_sent DECIMAL(28,2), "
           "received DECIMAL(28,2), new_balance DECIMAL(28,2)")


def judge_items(uploads: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Payroll items with every verdict that doesn't depend on the company's balance."""
    # A null balance passes the balance check, which is made later and in order.
    unlimited = accounts.withColumn("balance", F.lit(None).cast("decimal(18,2)"))
    return pay_items(explode_items(uploads), unlimited, customers).drop("item", "company_balance")


def upload_events(items: DataFrame, uploads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Uploads as events for ``settle_events``: all amounts must be there, the paid ones are spent."""
    paid = F.coalesce(F.sum(F.when(F.col("status") == "OK", F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    per_upload = items.groupBy("batch_id").agg(
        F.first("company_id").alias("source_id"), F.first("batch_status").alias("static_status"),
        F.sum("amount").cast("decimal(28,2)").alias("needed"), paid.alias("spent"))
    return (per_upload.where("source_id is not null").join(uploads.select("batch_id", "submitted_at"), "batch_id")
            .join(accounts.select(F.col("account_id").alias("source_id"), "balance"), "source_id")
            .select("source_id", F.col("submitted_at").alias("at"), F.lit(UPLOAD).alias("kind"),
                    F.col("batch_id").alias("event_id"), "static_status", "needed", "spent",
                    F.col("spent").alias("spent_kzt"), F.lit(True).alias("rate_found"), "balance",
                    F.lit(None).cast("decimal(18,2)").alias("daily_limit_kzt"),
                    F.to_date("submitted_at").alias("day"), F.lit(0).alias("ledger_sent_kzt")))


def changed_balances(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """What each account sent and received in ``postings``, and its balance before and after."""
    amount, nothing = F.col("amount"), F.lit(0).cast("decimal(18,2)")
    payroll = F.col("batch_id").isNotNull()
    sides = postings.select(F.explode(F.array(
        F.struct(F.col("from_account_id").alias("account_id"), F.when(payroll, nothing).otherwise(amount).alias("transfers"),
                 F.when(payroll, amount).otherwise(nothing).alias("payroll"), nothing.alias("received")),
        F.struct(F.col("to_account_id").alias("account_id"), nothing.alias("transfers"), nothing.alias("payroll"),
                 amount.alias("received")))).alias("side")).select("side.*")
    sums = sides.groupBy("account_id").agg(F.sum("transfers").alias("transfers_sent"),
                                           F.sum("payroll").alias("payroll_sent"), F.sum("received").alias("received"))
    return conform(sums.join(accounts.select("account_id", F.col("balance").alias("old_balance")), "account_id")
                   .withColumn("new_balance", F.col("old_balance") - F.col("transfers_sent") - F.col("payroll_sent")
                               + F.col("received")), CHANGES)


def decide_and_post(runs: CommittedRuns, requests: DataFrame, uploads: DataFrame, items: DataFrame, accounts: DataFrame,
                    booked: DataFrame, stamp: Column) -> None:
    """Settle requests and uploads in order, and write all tables of the run."""
    events = request_events(requests.where("source_id is not null")).unionByName(upload_events(items, uploads, accounts))
    # Statuses are stored once: all later tables follow from the same decisions.
    settled = runs.write("settled", settle_events(events))
    of_requests = settled.where(F.col("kind") != UPLOAD).select(F.col("event_id").alias("request_id"), "status")
    of_uploads = settled.where(F.col("kind") == UPLOAD).select(F.col("event_id").alias("batch_id"),
                                                               F.col("status").alias("upload_status"))
    columns = ["request_id", "source_id", "dest_id", "amount", "currency", "rate", "amount_kzt", "created_at", "description"]
    decided = (requests.select(*columns, "static_status").join(of_requests, "request_id", "left")
               .withColumn("status", F.coalesce("status", "static_status")))
    paid = (items.join(of_uploads, "batch_id", "left")
            .withColumn("refused", F.coalesce(F.nullif("upload_status", F.lit("OK")), "batch_status"))
            .withColumn("status", F.coalesce("refused", "status"))
            .withColumn("to_account_id", F.when(F.col("status") == "OK", F.col("to_account_id"))))
    runs.write("requests", conform(decided, REQUESTS))
    runs.write("items", conform(paid, ITEMS))
    verdicts = paid.groupBy("batch_id").agg(F.first("refused", ignorenulls=True).alias("refused"))
    runs.write("uploads", conform(uploads.join(verdicts, "batch_id", "left").withColumn(
        "status", F.when(F.col("items").isNull(), "Invalid payload").otherwise(F.coalesce("refused", F.lit("OK")))), UPLOADS))

    foreign = F.when(F.col("currency") != "KZT", F.col("rate"))
    transfers = decided.where("status = 'OK'").select(
        F.col("source_id").alias("from_account_id"), F.col("dest_id").alias("to_account_id"), "amount", "currency",
        foreign.alias("exchange_rate"), "amount_kzt", F.lit("transfer").alias("type"), "created_at", "description",
        "request_id", F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("int").alias("position"))
    salaries = paid.where("status = 'OK'").join(uploads.select("batch_id", "submitted_at"), "batch_id").select(
        F.col("company_id").alias("from_account_id"), "to_account_id", "amount", F.lit("KZT").alias("currency"),
        F.lit(None).cast("decimal(18,6)").alias("exchange_rate"), F.col("amount").alias("amount_kzt"),
        F.lit("salary").alias("type"), F.col("submitted_at").alias("created_at"), "description",
        F.lit(None).cast("bigint").alias("request_id"), "batch_id", "position")
    numbered = global_order(transfers.unionByName(salaries), [
        F.col("created_at").asc(), F.col("request_id").asc_nulls_last(), F.col("batch_id").asc(), F.col("position").asc()],
        out="seqno")
    top = booked.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0]
    new = runs.write("postings", conform(
        numbered.withColumn("transaction_id", top + F.col("seqno")).withColumn("status", F.lit("completed"))
        .withColumn("completed_at", stamp), POSTINGS))

    runs.write("accounts", with_postings(accounts, new))
    runs.write("audit_log", conform(changed_balances(new, accounts).select(
        F.lit("bank_accounts").alias("table_name"), F.col("account_id").alias("record_id"), F.lit("UPDATE").alias("action"),
        F.struct(F.col("old_balance").alias("balance")).alias("old_values"),
        F.struct(F.col("new_balance").alias("balance")).alias("new_values"), stamp.alias("changed_at")), AUDIT))
    enlarged = booked.unionByName(new.select(*booked.columns))
    runs.write("daily_report", daily_report(enlarged))
    runs.write("salary_summary", salary_summary(enlarged))
    runs.finish()


def bank_day_close(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Decide new requests and uploads together, post what is accepted, and report.

    Each run adds to these tables below ``out_dir``: ``requests``, ``uploads``
    and ``items`` (all with their status, refused ones too), ``postings``
    (completed ledger rows with their cause), ``accounts`` (all accounts after
    the run), ``audit_log`` (old and new balance of each account that the run
    changed), and ``daily_report`` and ``salary_summary`` over the enlarged
    ledger.  They count together once the run has finished, and a run that
    stops earlier changes nothing.  What a finished run has decided is not
    decided again, so a rerun posts nothing twice.

    Returns a row per account that any finished run has posted to.
    """
    runs = CommittedRuns(spark, out_dir or run_dir(spark, "bank_day_close"))
    stamp = ntz(as_of or dt.datetime.now().replace(microsecond=0))
    opening, ledger = load(spark, data_dir, "bank_accounts"), load_distinct(spark, data_dir, "bank_transactions")
    customers = load_distinct(spark, data_dir, "bank_customers", "iin", "status", "daily_limit_kzt")
    earlier = runs.read("postings", POSTINGS)
    # Every table of the run draws on these four, so each is computed once and kept until the run has
    # finished: on disk, as the ledger may be larger than memory.
    accounts = with_postings(opening, earlier).persist(StorageLevel.DISK_ONLY)
    booked = ledger.unionByName(earlier.select(*ledger.columns)).select(*BOOKED).persist(StorageLevel.DISK_ONLY)

    requests = prepare_requests(
        load_distinct(spark, data_dir, "transfer_requests")
        .join(runs.read("requests", REQUESTS).select("request_id"), "request_id", "left_anti"),
        accounts, customers, load(spark, data_dir, "fx_rates"), booked).persist(StorageLevel.DISK_ONLY)
    uploads = parse_uploads(load(spark, data_dir, "salary_batches").join(
        runs.read("uploads", UPLOADS).select("batch_id"), "batch_id", "left_anti"))
    items = judge_items(uploads, accounts, customers).persist(StorageLevel.DISK_ONLY)
    try:
        decide_and_post(runs, requests, uploads, items, accounts, booked, stamp)
    finally:
        for kept in (items, requests, booked, accounts):
            kept.unpersist()
    return changed_balances(runs.read("postings", POSTINGS), opening)
