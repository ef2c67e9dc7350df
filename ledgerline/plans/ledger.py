"""Reports over the ledger feed (``bank_transactions``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    conform, estimated_distinct, is_blank, ntz, ratio_half_up, round_half_up,
)
from ledgerline.functions.sqltext import exact_div_round, exact_mean_round
from ledgerline.operators.rates import latest_rates as _latest_rates
from ledgerline.operators.rates import with_rate
from ledgerline.operators.windows import activity_flags
from ledgerline.operators.ordering import global_order
from ledgerline.sources.tables import load, load_distinct

# ---------------------------------------------------------------- daily report

DAILY_TRANSACTION_REPORT_COLUMNS = (
    "date DATE, type STRING, tx_count BIGINT, total_volume DECIMAL(28,2), "
    "avg_amount DECIMAL(22,6), running_total DECIMAL(38,2), "
    "prev_day DECIMAL(28,2), growth DECIMAL(38,2)")


def daily_report(tx: DataFrame) -> DataFrame:
    """Per (creation date, type): count, KZT volume, average, running total
    across all types, the type's previous active day's volume and growth.

    The ledger is reduced by a partial/final aggregate to one row per day and
    type before any window runs, so the windows only see days x types rows.
    """
    daily = (tx.groupBy(F.to_date("created_at").alias("date"), "type")
             .agg(F.count(F.lit(1)).alias("tx_count"),
                  F.sum("amount_kzt").alias("total_volume"),
                  ratio_half_up(F.sum("amount_kzt"), 2, F.count("amount_kzt"), 0, 6).alias("avg_amount")))
    # Running total over all types: a range frame ordered by date includes every
    # row (of any type) dated on or before this one.  It runs over the
    # aggregated days x types rows only, so one partition is enough.
    upto = Window.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_type = Window.partitionBy("type").orderBy("date")
    prev = F.lag("total_volume").over(by_type)
    out = (daily.withColumn("running_total", F.sum("total_volume").over(upto))
           .withColumn("prev_day", prev)
           .withColumn("growth", ratio_half_up((F.col("total_volume") - F.col("prev_day")) * F.lit(100), 2,
                                               F.col("prev_day"), 2, 2)))
    return conform(out, DAILY_TRANSACTION_REPORT_COLUMNS)


def daily_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume per transaction type with running total and growth."""
    return daily_report(load_distinct(spark, data_dir, "bank_transactions", "created_at", "type", "amount_kzt"))


DAILY_TRANSACTION_REPORT_SQL = f"""
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
daily AS (
  SELECT CAST(created_at AS DATE) AS date, type, COUNT(*) AS tx_count,
         SUM(amount_kzt) AS total_volume,
         {exact_mean_round("amount_kzt", 2, 6)} AS avg_amount
  FROM tx GROUP BY 1, 2),
d AS (
  SELECT d1.*,
    (SELECT SUM(d2.total_volume) FROM daily d2 WHERE d2.date <= d1.date) AS running_total,
    (SELECT d3.total_volume FROM daily d3 WHERE d3.type IS NOT DISTINCT FROM d1.type
       AND d3.date < d1.date ORDER BY d3.date DESC LIMIT 1) AS prev_day
  FROM daily d1)
SELECT date, type, tx_count, CAST(total_volume AS DECIMAL(28,2)) AS total_volume,
  CAST(avg_amount AS DECIMAL(22,6)) AS avg_amount,
  CAST(running_total AS DECIMAL(38,2)) AS running_total,
  CAST(prev_day AS DECIMAL(28,2)) AS prev_day,
  CAST({exact_div_round("(total_volume - prev_day) * 100", 2, "prev_day", 2, 2)} AS DECIMAL(38,2)) AS growth
FROM d
"""


# ---------------------------------------------------------------- totals, filters

def ledger_totals_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed outgoing rows and KZT volume per source account."""
    tx = load_distinct(spark, data_dir, "bank_transactions", "status", "from_account_id", "amount_kzt")
    out = (tx.where((F.col("status") == "completed") & F.col("from_account_id").isNotNull())
           .groupBy("from_account_id")
           .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_kzt").alias("total_kzt")))
    return conform(out, "from_account_id BIGINT, tx_count BIGINT, total_kzt DECIMAL(28,2)")


LEDGER_TOTALS_BY_ACCOUNT_SQL = """
SELECT from_account_id, COUNT(*) AS tx_count, CAST(SUM(amount_kzt) AS DECIMAL(28,2)) AS total_kzt
FROM (SELECT DISTINCT * FROM bank_transactions) t
WHERE status = 'completed' AND from_account_id IS NOT NULL GROUP BY from_account_id
"""


def blank_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose description is null or only U+0020 spaces."""
    tx = load(spark, data_dir, "bank_transactions").where(is_blank("description"))
    out = tx.select("transaction_id", "description").dropDuplicates(["transaction_id"])
    return conform(out, "transaction_id BIGINT, description STRING")


BLANK_DESCRIPTIONS_SQL = """
SELECT DISTINCT transaction_id, description FROM bank_transactions
WHERE description IS NULL OR trim(description, ' ') = ''
"""


def ledger_distinct_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (type, currency, status) combinations; nulls equal each other."""
    out = load(spark, data_dir, "bank_transactions").select("type", "currency", "status").distinct()
    return conform(out, "type STRING, currency STRING, status STRING")


LEDGER_DISTINCT_KINDS_SQL = """
SELECT DISTINCT type, currency, status FROM bank_transactions
"""


def ledger_compound_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mid-size withdrawals and payments in KZT or still pending.

    Written as one predicate so the comparison, range and list parts reach
    the Parquet scan as pushed filters; unknown results drop the row.
    """
    tx = load(spark, data_dir, "bank_transactions")
    predicate = (F.col("type").isin("withdrawal", "payment")
                 & F.col("amount").between(500, 5000)
                 & (F.col("created_at") >= ntz(dt.datetime(2025, 1, 1)))
                 & ((F.col("currency") == "KZT") | (F.col("status") == "pending")))
    out = tx.where(predicate).select("transaction_id", "type", "amount", "currency", "status") \
        .dropDuplicates(["transaction_id"])
    return conform(out, "transaction_id BIGINT, type STRING, amount DECIMAL(18,2), currency STRING, "
                        "status STRING")


LEDGER_COMPOUND_FILTER_SQL = """
SELECT DISTINCT transaction_id, type, amount, currency, status FROM bank_transactions
WHERE type IN ('withdrawal', 'payment') AND amount BETWEEN 500 AND 5000
  AND created_at >= TIMESTAMP '2025-01-01 00:00:00' AND (currency = 'KZT' OR status = 'pending')
"""


def account_history_lookup(spark: SparkSession, data_dir: str, account_id: int = 1,
                           start: dt.datetime = dt.datetime(2025, 3, 1),
                           end: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    """Rows sent by ``account_id`` in ``[start, end)``, numbered in time order.

    The account and time predicates are pushed to the scan (row groups are
    skipped by their min/max statistics, which a clustered layout makes
    selective); numbering uses range buckets rather than one task.
    """
    tx = load(spark, data_dir, "bank_transactions").where(
        (F.col("from_account_id") == account_id)
        & (F.col("created_at") >= ntz(start))
        & (F.col("created_at") < ntz(end)))
    rows = tx.select("transaction_id", "to_account_id", "amount_kzt", "created_at") \
        .dropDuplicates(["transaction_id"])
    out = global_order(rows, [F.col("created_at").asc(), F.col("transaction_id").asc()])
    return conform(out, "transaction_id BIGINT, to_account_id BIGINT, amount_kzt DECIMAL(18,2), "
                        "created_at TIMESTAMP_NTZ, position INT")


ACCOUNT_HISTORY_LOOKUP_SQL = """
SELECT transaction_id, to_account_id, amount_kzt, created_at,
  CAST(ROW_NUMBER() OVER (ORDER BY created_at, transaction_id) AS INTEGER) AS position
FROM (SELECT DISTINCT * FROM bank_transactions) t
WHERE from_account_id = 1 AND created_at >= TIMESTAMP '2025-03-01' AND created_at < TIMESTAMP '2025-04-01'
"""


# ---------------------------------------------------------------- currency

def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest published rate of each currency pair (later correction wins ties)."""
    out = _latest_rates(load(spark, data_dir, "fx_rates"))
    return conform(out, "from_currency STRING, to_currency STRING, rate_id BIGINT, rate DECIMAL(18,6), "
                        "valid_from TIMESTAMP_NTZ")


LATEST_RATES_SQL = """
SELECT from_currency, to_currency, rate_id, rate, valid_from FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY from_currency, to_currency ORDER BY valid_from DESC, rate_id DESC) AS rn
  FROM fx_rates WHERE rate IS NOT NULL) WHERE rn = 1
"""

# Newest rate of each currency into KZT, with KZT itself at 1 (reference SQL).
KZT_RATES_CTE = """
kzt_rates AS (
  SELECT from_currency AS currency, rate FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY from_currency, to_currency ORDER BY valid_from DESC, rate_id DESC) AS rn
    FROM fx_rates WHERE rate IS NOT NULL AND to_currency = 'KZT' AND from_currency <> 'KZT') WHERE rn = 1
  UNION ALL SELECT 'KZT', CAST(1 AS DECIMAL(18,6)))
"""


def convert_to_kzt(tx: DataFrame, fx: DataFrame) -> DataFrame:
    """Ledger rows with the newest rate into KZT and the amount revalued."""
    out = (with_rate(tx, "currency", fx, out="rate_kzt")
           .withColumn("value_kzt", round_half_up(F.col("amount") * F.col("rate_kzt"), 2)))
    return conform(out, "transaction_id BIGINT, currency STRING, amount DECIMAL(18,2), "
                        "rate_kzt DECIMAL(18,6), value_kzt DECIMAL(18,2)")


def currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row revalued into KZT at the newest published rate."""
    return convert_to_kzt(load_distinct(spark, data_dir, "bank_transactions", "currency", "amount"),
                          load(spark, data_dir, "fx_rates"))


CURRENCY_CONVERSION_SQL = f"""
WITH {KZT_RATES_CTE}
SELECT t.transaction_id, t.currency, t.amount, r.rate AS rate_kzt,
  CAST(ROUND(t.amount * r.rate, 2) AS DECIMAL(18,2)) AS value_kzt
FROM (SELECT DISTINCT * FROM bank_transactions) t LEFT JOIN kzt_rates r ON t.currency = r.currency
"""


# ---------------------------------------------------------------- screening

def screen(tx: DataFrame, large_over: float = 5_000_000, busy_over: int = 10) -> DataFrame:
    """Rows flagged large, busy (hourly burst) or rapid (sub-minute repeat).

    Exact copies of a transaction in ``tx`` count and appear once.
    """
    flagged = activity_flags(tx.select("transaction_id", "from_account_id", "created_at", "amount_kzt"),
                             busy_over=busy_over)
    out = (flagged.withColumn("large", F.coalesce(F.col("amount_kzt") > F.lit(large_over), F.lit(False)))
           .where(F.col("large") | F.col("busy") | F.col("rapid")))
    return conform(out, "transaction_id BIGINT, from_account_id BIGINT, created_at TIMESTAMP_NTZ, "
                        "amount_kzt DECIMAL(18,2), large BOOLEAN, busy BOOLEAN, rapid BOOLEAN")


def suspicious_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large amounts, hourly bursts and sub-minute repeats per source account.

    Copies are collapsed first by a ``distinct`` whose map-side partial
    aggregate shrinks any group of copies before it is shuffled, however
    many there are; the screening windows then shuffle distinct rows only.
    """
    return screen(load_distinct(spark, data_dir, "bank_transactions", "from_account_id", "created_at",
                                "amount_kzt"))


SUSPICIOUS_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
f AS (
  SELECT t.transaction_id, t.from_account_id, t.created_at, t.amount_kzt,
    COALESCE(t.amount_kzt > 5000000, FALSE) AS large,
    CASE WHEN t.from_account_id IS NULL OR t.created_at IS NULL THEN FALSE ELSE
      (SELECT COUNT(*) FROM t u WHERE u.from_account_id = t.from_account_id
         AND u.created_at BETWEEN t.created_at - INTERVAL 1 HOUR AND t.created_at) > 10 END AS busy,
    CASE WHEN t.from_account_id IS NULL OR t.created_at IS NULL THEN FALSE ELSE
      EXISTS (SELECT 1 FROM t u WHERE u.from_account_id = t.from_account_id
         AND (u.created_at < t.created_at OR (u.created_at = t.created_at AND u.transaction_id < t.transaction_id))
         AND u.created_at > t.created_at - INTERVAL 1 MINUTE) END AS rapid
  FROM t)
SELECT * FROM f WHERE large OR busy OR rapid
"""


# ---------------------------------------------------------------- limits

def limit_usage(tx: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """KZT sent per source account and day against the owning customer's limit."""
    sent = (tx.where(F.col("from_account_id").isNotNull())
            .groupBy("from_account_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.coalesce(F.sum("amount_kzt"), F.lit(0)).alias("sent_kzt")))
    owners = accounts.select(F.col("account_id").alias("from_account_id"), "customer_id") \
        .join(customers.select("customer_id", "daily_limit_kzt"), "customer_id", "left")
    out = (sent.join(owners, "from_account_id", "left")
           .withColumn("over_limit", F.col("sent_kzt") > F.col("daily_limit_kzt")))
    return conform(out, "from_account_id BIGINT, day DATE, tx_count BIGINT, sent_kzt DECIMAL(28,2), "
                        "daily_limit_kzt DECIMAL(18,2), over_limit BOOLEAN")


def daily_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """KZT sent per source account and calendar day versus the daily limit."""
    return limit_usage(load_distinct(spark, data_dir, "bank_transactions", "from_account_id", "created_at",
                                     "amount_kzt"),
                       load(spark, data_dir, "bank_accounts"),
                       load_distinct(spark, data_dir, "bank_customers", "daily_limit_kzt"))


DAILY_LIMIT_USAGE_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions), c AS (SELECT DISTINCT * FROM bank_customers),
s AS (SELECT from_account_id, CAST(created_at AS DATE) AS day, COUNT(*) AS tx_count,
             COALESCE(SUM(amount_kzt), 0) AS sent_kzt FROM t WHERE from_account_id IS NOT NULL GROUP BY 1, 2)
SELECT s.from_account_id, s.day, s.tx_count, CAST(s.sent_kzt AS DECIMAL(28,2)) AS sent_kzt,
  c.daily_limit_kzt, s.sent_kzt > c.daily_limit_kzt AS over_limit
FROM s LEFT JOIN bank_accounts a ON a.account_id = s.from_account_id LEFT JOIN c ON c.customer_id = a.customer_id
"""


# ---------------------------------------------------------------- sketches

def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of KZT amounts per type (rank error 1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per group, so the ledger is
    combined map-side and only sketches are shuffled.
    """
    tx = load_distinct(spark, data_dir, "bank_transactions", "type", "amount_kzt") \
        .where(F.col("amount_kzt").isNotNull())
    q = F.percentile_approx("amount_kzt", [0.5, 0.9, 0.99], accuracy)
    out = (tx.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
           .select("type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                   F.col("q")[2].alias("p99")))
    return conform(out, "type STRING, n BIGINT, p50 DECIMAL(18,2), p90 DECIMAL(18,2), p99 DECIMAL(18,2)")


def approx_distinct_counterparties(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Rows and approximate distinct recipients per sending account (HyperLogLog)."""
    tx = load_distinct(spark, data_dir, "bank_transactions", "from_account_id", "to_account_id") \
        .where(F.col("from_account_id").isNotNull())
    out = (tx.groupBy("from_account_id")
           .agg(F.count(F.lit(1)).alias("tx_count"),
                estimated_distinct("to_account_id", rsd).alias("est"))
           .withColumn("est_recipients", F.least("est", "tx_count")))
    return conform(out, "from_account_id BIGINT, tx_count BIGINT, est_recipients BIGINT")


def approx_daily_active_accounts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sending accounts per creation date (HyperLogLog++)."""
    tx = load(spark, data_dir, "bank_transactions").where(F.col("from_account_id").isNotNull())
    out = tx.groupBy(F.to_date("created_at").alias("date")).agg(
        F.approx_count_distinct("from_account_id", rsd).alias("est_active"))
    return conform(out, "date DATE, est_active BIGINT")


# ---------------------------------------------------------------- added reports

def customer_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose KZT sent across all their accounts on one day exceeds their limit.

    The daily limit belongs to the customer while the transfer checks count
    spending per account, so a customer with several accounts can send more
    than the limit in total.  All types and statuses count, as in the checks.
    The ledger is reduced per (account, day) before joining the owners.
    """
    tx = load_distinct(spark, data_dir, "bank_transactions", "from_account_id", "created_at", "amount_kzt")
    accounts = load(spark, data_dir, "bank_accounts").select(F.col("account_id").alias("from_account_id"),
                                                             "customer_id")
    customers = load_distinct(spark, data_dir, "bank_customers", "daily_limit_kzt")
    per_account = (tx.where(F.col("from_account_id").isNotNull())
                   .groupBy("from_account_id", F.to_date("created_at").alias("day"))
                   .agg(F.sum("amount_kzt").alias("sent")))
    out = (per_account.join(accounts, "from_account_id")
           .groupBy("customer_id", "day")
           .agg(F.count(F.lit(1)).alias("accounts_used"),
                F.coalesce(F.sum("sent"), F.lit(0)).alias("sent_kzt"))
           .join(customers, "customer_id")
           .where(F.col("sent_kzt") > F.col("daily_limit_kzt")))
    return conform(out, "customer_id BIGINT, day DATE, accounts_used BIGINT, sent_kzt DECIMAL(38,2), "
                        "daily_limit_kzt DECIMAL(18,2)")


CUSTOMER_LIMIT_BREACHES_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions), c AS (SELECT DISTINCT * FROM bank_customers),
a AS (SELECT t.from_account_id, CAST(t.created_at AS DATE) AS day, SUM(t.amount_kzt) AS sent
      FROM t WHERE t.from_account_id IS NOT NULL GROUP BY 1, 2)
SELECT b.customer_id, a.day, COUNT(*) AS accounts_used, CAST(COALESCE(SUM(a.sent), 0) AS DECIMAL(38,2)) AS sent_kzt,
       c.daily_limit_kzt
FROM a JOIN bank_accounts b ON b.account_id = a.from_account_id JOIN c ON c.customer_id = b.customer_id
GROUP BY b.customer_id, a.day, c.daily_limit_kzt
HAVING COALESCE(SUM(a.sent), 0) > c.daily_limit_kzt
"""


def dormant_accounts(spark: SparkSession, data_dir: str, days: int = 90,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Active accounts opened before, and without a ledger row in, the ``days`` up to ``as_of``.

    Without ``as_of`` the newest creation time in the ledger is used (one
    scalar aggregate).  ``last_activity`` is the account's latest row at or
    before ``as_of``, null if it never appears.
    """
    tx = load(spark, data_dir, "bank_transactions")
    edge = ntz(as_of) if as_of else tx.agg(F.max("created_at")).scalar()
    touched = (tx.where(F.col("created_at") <= edge)
               .select(F.explode(F.array("from_account_id", "to_account_id")).alias("account_id"), "created_at")
               .where(F.col("account_id").isNotNull())
               .groupBy("account_id").agg(F.max("created_at").alias("last_activity")))
    accounts = load(spark, data_dir, "bank_accounts").where(F.col("is_active"))
    out = (accounts.join(touched, "account_id", "left")
           .withColumn("_since", F.greatest("last_activity", "opened_at"))
           .where(F.col("_since").isNull() | (F.col("_since") < edge - F.expr(f"INTERVAL {int(days)} DAYS"))))
    return conform(out, "account_id BIGINT, customer_id BIGINT, currency STRING, balance DECIMAL(18,2), "
                        "last_activity TIMESTAMP_NTZ")


DORMANT_ACCOUNTS_SQL = """
WITH edge AS (SELECT MAX(created_at) AS e FROM bank_transactions),
legs AS (SELECT from_account_id AS account_id, created_at FROM bank_transactions
         UNION ALL SELECT to_account_id, created_at FROM bank_transactions),
last AS (SELECT account_id, MAX(created_at) AS last_activity FROM legs, edge
         WHERE account_id IS NOT NULL AND created_at <= edge.e GROUP BY account_id)
SELECT a.account_id, a.customer_id, a.currency, a.balance, l.last_activity
FROM bank_accounts a LEFT JOIN last l ON l.account_id = a.account_id, edge
WHERE a.is_active AND (l.last_activity IS NULL OR l.last_activity < edge.e - INTERVAL 90 DAY)
  AND (a.opened_at IS NULL OR a.opened_at < edge.e - INTERVAL 90 DAY)
"""


def fx_publication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working days on which a currency pair has no rate, and rates corrected on their day.

    ``finding`` is ``missing`` or ``superseded``; the latter names the last rate
    of the day in ``replaced_by``.  Days run from the first to the last
    publication in the table.
    """
    rates = load(spark, data_dir, "fx_rates").withColumn("day", F.to_date("valid_from"))
    pair = ["from_currency", "to_currency"]
    published = rates.where("rate is not null")
    days = (rates.agg(F.min("day").alias("first"), F.max("day").alias("last"))
            .select(F.explode(F.sequence("first", "last")).alias("day")).where(F.weekday("day") < 5))
    missing = (rates.select(*pair).distinct().crossJoin(days).join(published, [*pair, "day"], "left_anti")
               .select(*pair, "day", F.lit("missing").alias("finding"), F.lit(None).cast("long").alias("rate_id"),
                       F.lit(None).cast("decimal(18,6)").alias("rate"), F.lit(None).cast("long").alias("replaced_by")))
    last = F.max(F.struct("valid_from", "rate_id")).over(Window.partitionBy(*pair, "day"))["rate_id"]
    superseded = (published.withColumn("replaced_by", last).where("rate_id <> replaced_by")
                  .select(*pair, "day", F.lit("superseded").alias("finding"), "rate_id", "rate", "replaced_by"))
    return missing.union(superseded)


FX_PUBLICATION_GAPS_SQL = """
WITH r AS (SELECT *, CAST(valid_from AS DATE) AS day FROM fx_rates), p AS (SELECT * FROM r WHERE rate IS NOT NULL),
d AS (SELECT CAST(UNNEST(generate_series((SELECT MIN(day) FROM r), (SELECT MAX(day) FROM r), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT k.from_currency, k.to_currency, d.day, 'missing' AS finding, NULL AS rate_id, NULL AS rate, NULL AS replaced_by
FROM (SELECT DISTINCT from_currency, to_currency FROM r) k, d
WHERE isodow(d.day) < 6 AND NOT EXISTS (SELECT 1 FROM p WHERE p.day = d.day
  AND p.from_currency = k.from_currency AND p.to_currency = k.to_currency)
UNION ALL
SELECT from_currency, to_currency, day, 'superseded', rate_id, rate,
  (SELECT q.rate_id FROM p q WHERE q.day = p.day AND q.from_currency = p.from_currency AND q.to_currency = p.to_currency
   ORDER BY q.valid_from DESC, q.rate_id DESC LIMIT 1)
FROM p WHERE EXISTS (SELECT 1 FROM p q WHERE q.day = p.day AND q.from_currency = p.from_currency
  AND q.to_currency = p.to_currency AND (q.valid_from, q.rate_id) > (p.valid_from, p.rate_id))
"""
