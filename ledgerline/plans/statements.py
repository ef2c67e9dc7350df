"""Account statements, and an audit of the exchange rates booked in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import conform, ratio_half_up, round_half_up
from ledgerline.functions.sqltext import exact_div_round
from ledgerline.operators.rates import BASE_CURRENCY, with_rate_at
from ledgerline.sources.tables import load, load_distinct


def rate_audit(tx: DataFrame, fx: DataFrame) -> DataFrame:
    """Foreign-currency rows beside the rate that was in force when they were created."""
    foreign = with_rate_at(tx.where(F.col("currency") != BASE_CURRENCY), "currency", "created_at", fx, "due_rate")
    deviation = ratio_half_up((F.col("exchange_rate") - F.col("due_rate")) * F.lit(100), 6, F.col("due_rate"), 6, 2)
    return conform(foreign.withColumn("deviation_percent", deviation)
                   .withColumn("due_kzt", round_half_up(F.col("amount") * F.col("due_rate"), 2)),
                   "transaction_id BIGINT, currency STRING, exchange_rate DECIMAL(18,6), due_rate DECIMAL(18,6), "
                   "deviation_percent DECIMAL(38,2), amount_kzt DECIMAL(18,2), due_kzt DECIMAL(38,2)")


def ledger_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked against due exchange rate and KZT value of each foreign-currency ledger row.

    The due rate is the last one published at or before the row's creation; a
    correction published for the same time replaces it.
    """
    return rate_audit(load_distinct(spark, data_dir, "bank_transactions", "currency", "exchange_rate", "amount",
                                    "amount_kzt", "created_at"), load(spark, data_dir, "fx_rates"))


LEDGER_RATE_AUDIT_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE currency <> 'KZT'),
j AS (SELECT t.*, (SELECT rate FROM fx_rates f WHERE f.from_currency = t.currency AND f.to_currency = 'KZT'
                   AND rate IS NOT NULL AND f.valid_from <= t.created_at
                   ORDER BY valid_from DESC, rate_id DESC LIMIT 1) AS due_rate FROM t)
SELECT transaction_id, currency, exchange_rate, due_rate,
  CAST({exact_div_round("(exchange_rate - due_rate) * 100", 6, "due_rate", 6, 2)} AS DECIMAL(38,2)) AS deviation_percent,
  amount_kzt, CAST(ROUND(CAST(amount AS DECIMAL(30,2)) * due_rate, 2) AS DECIMAL(38,2)) AS due_kzt
FROM j
"""


def monthly_statements(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Opening balance, money in and out, and closing balance per account and month.

    The ledger is first added up per account and month.  Running totals then
    only see an account's months, and go backwards from the stored balance.
    """
    counted = tx.where((F.col("status") == "completed") & F.col("amount").isNotNull() & F.col("completed_at").isNotNull())
    amount, nothing = F.col("amount"), F.lit(0).cast("decimal(18,2)")
    sender, receiver = F.col("from_account_id"), F.col("to_account_id")
    to_itself = F.coalesce(sender == receiver, F.lit(False))
    # A transfer to itself is one row of the statement, but adds to both sums.
    sides = F.array(
        F.struct(sender.alias("account_id"), amount.alias("debit"), F.when(to_itself, amount).otherwise(nothing).alias("credit")),
        F.struct(F.when(~to_itself, receiver).alias("account_id"), nothing.alias("debit"), amount.alias("credit")))
    months = (counted.select(F.trunc("completed_at", "month").alias("month"), F.explode(sides).alias("side"))
              .where("side.account_id is not null").groupBy("side.account_id", "month")
              .agg(F.sum("side.credit").alias("credits"), F.sum("side.debit").alias("debits"),
                   F.count(F.lit(1)).alias("tx_count")))
    later = Window.partitionBy("account_id").orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("credits") - F.col("debits")
    out = (months.withColumn("_later", F.coalesce(F.sum(change).over(later), F.lit(0)))
           .join(accounts.select("account_id", "balance"), "account_id")
           .withColumn("closing_balance", F.col("balance") - F.col("_later"))
           .withColumn("opening_balance", F.col("closing_balance") - change))
    return conform(out, "account_id BIGINT, month DATE, opening_balance DECIMAL(28,2), credits DECIMAL(28,2), "
                        "debits DECIMAL(28,2), closing_balance DECIMAL(28,2), tx_count BIGINT")


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statements of every account, worked back from its stored balance."""
    return monthly_statements(load(spark, data_dir, "bank_accounts"), load_distinct(
        spark, data_dir, "bank_transactions", "from_account_id", "to_account_id", "amount", "status", "completed_at"))


ACCOUNT_MONTHLY_STATEMENTS_SQL = """
WITH t AS (SELECT DISTINCT *, CAST(date_trunc('month', completed_at) AS DATE) AS month FROM bank_transactions
           WHERE status = 'completed' AND amount IS NOT NULL AND completed_at IS NOT NULL),
m AS (SELECT a.account_id, a.balance, t.month,
        COALESCE(SUM(t.amount) FILTER (WHERE t.to_account_id = a.account_id), 0) AS credits,
        COALESCE(SUM(t.amount) FILTER (WHERE t.from_account_id = a.account_id), 0) AS debits, COUNT(*) AS tx_count
      FROM bank_accounts a JOIN t ON a.account_id = t.from_account_id OR a.account_id = t.to_account_id GROUP BY ALL),
c AS (SELECT x.*, x.balance - COALESCE((SELECT SUM(y.credits - y.debits) FROM m y
              WHERE y.account_id = x.account_id AND y.month > x.month), 0) AS closing FROM m x)
SELECT account_id, month, CAST(closing - credits + debits AS DECIMAL(28,2)) AS opening_balance,
  CAST(credits AS DECIMAL(28,2)) AS credits, CAST(debits AS DECIMAL(28,2)) AS debits,
  CAST(closing AS DECIMAL(28,2)) AS closing_balance, tx_count FROM c
"""
