"""Streaming jobs over the ledger feed and payroll uploads.

Every job reads its feed as a file stream under the declared schema, keeps
its progress in a checkpoint folder (restarts resume without repeating or
losing rows) and writes an exactly-once result table.  The ``(spark,
data_dir)`` functions run the stream over everything available
(``availableNow``) and return the final result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import conform
from ledgerline.operators.windows import activity_flags
from ledgerline.plans.ledger import SUSPICIOUS_ACTIVITY_SQL
from ledgerline.plans.payroll import (
    RESULT_COLUMNS,
    SALARY_BATCH_RESULT_SQL,
    batch_results,
    explode_items,
    parse_uploads,
    pay_items,
)
from ledgerline.session import run_dir
from ledgerline.sources.tables import SCHEMA_DDL, load, load_distinct, table_path
from ledgerline.sources.writers import read_table
from ledgerline.streaming.sinks import UpsertLog, read_feed

LEDGER = "bank_transactions"


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The extract ``name`` of ``data_dir`` as a file stream.

    ``name`` may be one Parquet file or a folder of files that keep arriving;
    ``spark.ledgerline.stream.filesPerTrigger`` caps the files per micro-batch.
    """
    per_trigger = spark.conf.get("spark.ledgerline.stream.filesPerTrigger", None)
    return read_feed(spark, table_path(data_dir, name) + "*", SCHEMA_DDL[name], base_path=data_dir,
                     files_per_trigger=int(per_trigger) if per_trigger else None)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- intake

class LedgerIntake:
    """Stores each transaction of the feed once, whenever its copies arrive.

    Per micro-batch: copies are collapsed with ``distinct`` (a map-side
    partial aggregate, so even a row repeated a million times costs one row
    after the first stage), ids already stored are dropped by an anti join
    that reads only the creation days present in the batch (a redelivered
    copy has the same creation day), and the new rows are written into their
    (day, micro-batch) partitions.  No streaming state grows with the number
    of transactions, and a replayed micro-batch rewrites exactly its own
    partitions from the same inputs.
    """

    def __init__(self, out: str):
        self.rows = UpsertLog(f"{out}/clean", ["transaction_id"], partition_by=["day"])

    def take(self, batch: DataFrame, batch_id: int, use: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Store the batch's new transactions and return them (read back).

        ``use`` gets the same rows before they are stored, from the copy kept for
        the write.  Afterwards that copy is gone: Spark drops it once files that
        it was computed from, the stored rows, have changed.
        """
        spark = batch.sparkSession
        fresh = batch.distinct().withColumn("day", F.to_date("created_at"))
        if self.rows.exists(spark):
            seen = (self.rows.history(spark, before_batch=batch_id)
                    .join(fresh.select("day").distinct(), "day", "left_semi").select("transaction_id"))
            fresh = fresh.join(seen, "transaction_id", "left_anti")
        # The write samples its input for range partitioning, then writes it:
        # keep the collapsed batch for the two passes instead of reading twice.
        fresh = fresh.persist()
        try:
            if use:
                use(fresh)
            self.rows.write(fresh, batch_id)
        finally:
            fresh.unpersist()
        return (self.rows.history(spark).where(F.col("micro_batch") == batch_id)
                .drop("micro_batch"))

    def stored(self, spark: SparkSession, upto_batch: int | None = None) -> DataFrame:
        return self.rows.history(spark, upto_batch=upto_batch).drop("micro_batch")


def ledger_stream_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger feed passed through once per transaction id."""
    out = (out_dir or run_dir(spark, "ledger_stream_dedup")).rstrip("/")
    intake = LedgerIntake(out)
    _run(_feed(spark, data_dir, LEDGER).writeStream.foreachBatch(intake.take), f"{out}/_checkpoint")
    return conform(intake.stored(spark), SCHEMA_DDL[LEDGER])


LEDGER_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM bank_transactions"


# ---------------------------------------------------------------- keyed totals

def ledger_stream_daily_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count and KZT volume per creation day and type, maintained as rows arrive.

    Each micro-batch recomputes the totals of the (day, type) pairs its new
    rows touch from the stored rows of those days, and upserts them.
    """
    out = (out_dir or run_dir(spark, "ledger_stream_daily_volume")).rstrip("/")
    intake = LedgerIntake(out)
    totals = UpsertLog(f"{out}/daily_volume", ["date", "type"])

    def update(batch: DataFrame, batch_id: int) -> None:
        new = intake.take(batch, batch_id)
        touched = new.select("day", "type").distinct()
        stored = intake.stored(batch.sparkSession, upto_batch=batch_id)
        pairs = touched.withColumnRenamed("day", "_d").withColumnRenamed("type", "_ty")
        recomputed = stored.join(pairs, (F.col("day") == F.col("_d")) & F.col("type").eqNullSafe(F.col("_ty")),
                                 "left_semi")
        totals.write(recomputed.groupBy(F.col("day").alias("date"), "type")
                     .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_kzt").alias("total_kzt")), batch_id)

    _run(_feed(spark, data_dir, LEDGER).writeStream.foreachBatch(update), f"{out}/_checkpoint")
    return conform(totals.read(spark), "date DATE, type STRING, tx_count BIGINT, total_kzt DECIMAL(28,2)")


LEDGER_STREAM_DAILY_VOLUME_SQL = """
SELECT CAST(created_at AS DATE) AS date, type, COUNT(*) AS tx_count,
       CAST(SUM(amount_kzt) AS DECIMAL(28,2)) AS total_kzt
FROM (SELECT DISTINCT * FROM bank_transactions) t GROUP BY 1, 2
"""


def account_balance_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-account inflow, outflow and net of completed rows, upserted as rows arrive.

    Each micro-batch adds its new completed rows to the totals stored before
    it (read for the touched accounts only) and upserts the sums; replaying a
    batch starts again from the same earlier rows and totals.
    """
    out = (out_dir or run_dir(spark, "account_balance_stream")).rstrip("/")
    intake = LedgerIntake(out)
    totals = UpsertLog(f"{out}/balances", ["account_id"])
    zero = F.lit(0).cast("decimal(28,2)")

    def add(new: DataFrame, batch_id: int) -> None:
        spark_ = new.sparkSession
        completed = new.where((F.col("status") == "completed") & F.col("amount").isNotNull())
        legs = completed.select(F.explode(F.array(
            F.struct(F.col("to_account_id").alias("account_id"), F.col("amount").alias("inflow"),
                     F.lit(0).cast("decimal(18,2)").alias("outflow")),
            F.struct(F.col("from_account_id").alias("account_id"), F.lit(0).cast("decimal(18,2)").alias("inflow"),
                     F.col("amount").alias("outflow")))).alias("leg")).select("leg.*") \
            .where(F.col("account_id").isNotNull())
        added = legs.groupBy("account_id").agg(F.sum("inflow").alias("d_in"), F.sum("outflow").alias("d_out"))
        if totals.exists(spark_) and totals.history(spark_, before_batch=batch_id).limit(1).count():
            newest = Window.partitionBy("account_id").orderBy(F.col("micro_batch").desc())
            before = (totals.history(spark_, before_batch=batch_id)
                      .join(added.select("account_id"), "account_id", "left_semi")
                      .withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
                      .select("account_id", "inflow", "outflow"))
            merged = added.join(before, "account_id", "left")
        else:
            merged = added.withColumn("inflow", zero).withColumn("outflow", zero)
        totals.write(merged.select("account_id",
                                   (F.coalesce("inflow", zero) + F.col("d_in")).cast("decimal(28,2)").alias("inflow"),
                                   (F.coalesce("outflow", zero) + F.col("d_out")).cast("decimal(28,2)")
                                   .alias("outflow")), batch_id)

    def update(batch: DataFrame, batch_id: int) -> None:
        intake.take(batch, batch_id, lambda new: add(new, batch_id))

    _run(_feed(spark, data_dir, LEDGER).writeStream.foreachBatch(update), f"{out}/_checkpoint")
    result = totals.read(spark).withColumn("net", F.col("inflow") - F.col("outflow"))
    return conform(result, "account_id BIGINT, inflow DECIMAL(28,2), outflow DECIMAL(28,2), net DECIMAL(28,2)")


ACCOUNT_BALANCE_STREAM_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE status = 'completed' AND amount IS NOT NULL),
legs AS (SELECT to_account_id AS account_id, amount AS inflow, 0 AS outflow FROM t WHERE to_account_id IS NOT NULL
         UNION ALL SELECT from_account_id, 0, amount FROM t WHERE from_account_id IS NOT NULL)
SELECT account_id, CAST(SUM(inflow) AS DECIMAL(28,2)) AS inflow, CAST(SUM(outflow) AS DECIMAL(28,2)) AS outflow,
       CAST(SUM(inflow) - SUM(outflow) AS DECIMAL(28,2)) AS net
FROM legs GROUP BY account_id
"""


# ---------------------------------------------------------------- screening

SCREEN_COLUMNS = ("transaction_id BIGINT, from_account_id BIGINT, created_at TIMESTAMP_NTZ, "
                  "amount_kzt DECIMAL(18,2), large BOOLEAN, busy BOOLEAN, rapid BOOLEAN")


class IncrementalScreen:
    """Alerts kept current as ledger rows arrive, late rows included.

    Each micro-batch: drop rows already stored (a redelivered copy has the
    same creation day, so only those days' partitions are read), append the
    new rows to a day-partitioned copy of the feed, and re-screen only the
    account-days the new rows touch plus the following day, whose first hour
    looks back across midnight.  The flags of every re-screened row are
    upserted, so a late row can raise or clear its neighbours' alerts.
    """

    def __init__(self, out: str, large_over: float = 5_000_000, busy_over: int = 10):
        self.rows = UpsertLog(f"{out}/ledger_rows", ["transaction_id"], partition_by=["day"])
        self.alerts = UpsertLog(f"{out}/alerts", ["transaction_id"])
        self.large_over, self.busy_over = large_over, busy_over

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (batch.select("transaction_id", "from_account_id", "created_at", "amount_kzt")
                 .distinct().withColumn("day", F.to_date("created_at")))
        if self.rows.exists(spark):
            seen = (self.rows.history(spark, before_batch=batch_id)
                    .join(fresh.select("day").distinct(), "day", "left_semi").select("transaction_id"))
            fresh = fresh.join(seen, "transaction_id", "left_anti")
        self.rows.write(fresh, batch_id)
        keyed = fresh.where(F.col("from_account_id").isNotNull() & F.col("day").isNotNull())
        touched = keyed.select("from_account_id", F.explode(F.array("day", F.date_add("day", 1))).alias("day")) \
            .distinct()
        context = touched.select("from_account_id", F.explode(F.array("day", F.date_sub("day", 1))).alias("day")) \
            .distinct()
        around = (self.rows.history(spark, upto_batch=batch_id).drop("micro_batch")
                  .join(context, ["from_account_id", "day"], "left_semi").drop("day"))
        flags = (activity_flags(around, busy_over=self.busy_over)
                 .withColumn("day", F.to_date("created_at"))
                 .join(touched, ["from_account_id", "day"], "left_semi").drop("day"))
        unkeyed = (fresh.where(F.col("from_account_id").isNull() | F.col("created_at").isNull()).drop("day")
                   .withColumn("busy", F.lit(False)).withColumn("rapid", F.lit(False)))
        judged = (flags.unionByName(unkeyed)
                  .withColumn("large", F.coalesce(F.col("amount_kzt") > F.lit(self.large_over), F.lit(False))))
        self.alerts.write(conform(judged, SCREEN_COLUMNS), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        alerts = self.alerts.read(spark)
        return conform(alerts.where(F.col("large") | F.col("busy") | F.col("rapid")), SCREEN_COLUMNS)


def suspicious_activity_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for large amounts, hourly bursts and sub-minute repeats as the feed arrives."""
    out = (out_dir or run_dir(spark, "suspicious_activity_stream")).rstrip("/")
    screen = IncrementalScreen(out)
    _run(_feed(spark, data_dir, LEDGER).writeStream.foreachBatch(screen), f"{out}/_checkpoint")
    return screen.result(spark)


# ---------------------------------------------------------------- payroll

def salary_batch_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payroll uploads processed once each as they arrive, against the stored balances."""
    out = (out_dir or run_dir(spark, "salary_batch_stream")).rstrip("/")
    accounts = load(spark, data_dir, "bank_accounts")
    customers = load_distinct(spark, data_dir, "bank_customers", "iin")
    results = UpsertLog(f"{out}/results", ["batch_id"])
    quarantine = UpsertLog(f"{out}/quarantine", ["batch_id"])

    def judge(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_uploads(batch)
        quarantine.write(parsed.where(F.col("items").isNull()).drop("items"), batch_id)
        results.write(batch_results(parsed, pay_items(explode_items(parsed), accounts, customers)), batch_id)

    _run(_feed(spark, data_dir, "salary_batches").writeStream.foreachBatch(judge), f"{out}/_checkpoint")
    return conform(results.read(spark), RESULT_COLUMNS)


# The streams must end with the same rows as their batch counterparts.
SUSPICIOUS_ACTIVITY_STREAM_SQL = SUSPICIOUS_ACTIVITY_SQL
SALARY_BATCH_STREAM_SQL = SALARY_BATCH_RESULT_SQL
