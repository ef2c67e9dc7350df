"""Transfer requests: validation, ordered settlement and posting.

A request names its accounts by number.  Only active accounts exist for
transfers.  The checks, first failure wins, are: ``Invalid amount`` (null),
``Account not found`` (source), ``Customer is not active`` (owner status not
exactly 'active'; a null status or a missing owner passes), ``Destination
account not found``, ``Insufficient balance`` (a null balance passes),
``Rate not found`` and ``Daily limit exceeded`` (ledger KZT sent by the
source that day plus this amount in KZT above the owner's limit; a null
limit passes, equality passes).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import conform, ntz, round_half_up
from ledgerline.operators.ordering import global_order
from ledgerline.operators.rates import with_rate
from ledgerline.operators.runs import CommittedRuns
from ledgerline.operators.settlement import settle_in_order
from ledgerline.plans.ledger import KZT_RATES_CTE
from ledgerline.session import run_dir
from ledgerline.sources.tables import SCHEMA_DDL, load, load_distinct


def prepare_requests(requests: DataFrame, accounts: DataFrame, customers: DataFrame,
                     fx: DataFrame, tx: DataFrame) -> DataFrame:
    """Requests joined with everything the checks need, plus the state-free verdict."""
    active = accounts.where(F.col("is_active"))
    src = active.select(F.col("account_number").alias("_src_no"), F.col("account_id").alias("source_id"),
                        "balance", F.col("customer_id").alias("_owner"))
    dst = active.select(F.col("account_number").alias("_dst_no"), F.col("account_id").alias("dest_id"))
    owners = customers.select(F.col("customer_id").alias("_owner"), F.col("status").alias("_owner_status"),
                              "daily_limit_kzt")
    sent = (tx.where(F.col("from_account_id").isNotNull())
            .groupBy(F.col("from_account_id").alias("source_id"), F.to_date("created_at").alias("day"))
            .agg(F.coalesce(F.sum("amount_kzt"), F.lit(0)).alias("ledger_sent_kzt")))
    r = (requests
         .join(src, F.col("from_account") == F.col("_src_no"), "left")
         .join(owners, "_owner", "left")
         .join(dst, F.col("to_account") == F.col("_dst_no"), "left")
         .transform(lambda d: with_rate(d, "currency", fx, out="rate"))
         .withColumn("day", F.to_date("created_at"))
         .join(sent, ["source_id", "day"], "left")
         .withColumn("ledger_sent_kzt", F.coalesce("ledger_sent_kzt", F.lit(0)))
         .withColumn("amount_kzt_exact", F.col("amount") * F.col("rate"))
         .withColumn("amount_kzt", round_half_up("amount_kzt_exact", 2))
         .withColumn("rate_found", F.col("rate").isNotNull()))
    static = (F.when(F.col("amount").isNull(), "Invalid amount")
              .when(F.col("source_id").isNull(), "Account not found")
              .when(F.col("_owner_status").isNotNull() & (F.col("_owner_status") != "active"),
                    "Customer is not active")
              .when(F.col("dest_id").isNull(), "Destination account not found"))
    return r.withColumn("static_status", static)


def validate(prepared: DataFrame) -> DataFrame:
    """Each request alone against the opening state."""
    status = (F.when(F.col("static_status").isNotNull(), F.col("static_status"))
              .when(F.col("balance").isNotNull() & (F.col("balance") < F.col("amount")), "Insufficient balance")
              .when(~F.col("rate_found"), "Rate not found")
              .when(F.col("daily_limit_kzt").isNotNull()
                    & (F.col("ledger_sent_kzt") + F.col("amount_kzt_exact") > F.col("daily_limit_kzt")),
                    "Daily limit exceeded")
              .otherwise("OK"))
    return conform(prepared.withColumn("status", status),
                   "request_id BIGINT, status STRING, amount_kzt DECIMAL(18,2)")


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_requests(load_distinct(spark, data_dir, "transfer_requests"),
                            load(spark, data_dir, "bank_accounts"),
                            load_distinct(spark, data_dir, "bank_customers", "status", "daily_limit_kzt"),
                            load(spark, data_dir, "fx_rates"),
                            load_distinct(spark, data_dir, "bank_transactions", "from_account_id",
                                          "created_at", "amount_kzt"))


def transfer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first failing check of each request on its own, or OK."""
    return validate(_inputs(spark, data_dir))


TRANSFER_VALIDATION_SQL = f"""
WITH {KZT_RATES_CTE},
r AS (SELECT DISTINCT * FROM transfer_requests), c AS (SELECT DISTINCT * FROM bank_customers),
t AS (SELECT DISTINCT * FROM bank_transactions),
a AS (SELECT * FROM bank_accounts WHERE is_active),
sent AS (SELECT from_account_id, CAST(created_at AS DATE) AS day, COALESCE(SUM(amount_kzt), 0) AS s
         FROM t WHERE from_account_id IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT r.request_id, r.amount, src.account_id AS source_id, src.balance, c.status AS owner_status,
         c.daily_limit_kzt, dst.account_id AS dest_id, k.rate, COALESCE(sent.s, 0) AS ledger_sent
  FROM r LEFT JOIN a src ON r.from_account = src.account_number
  LEFT JOIN c ON c.customer_id = src.customer_id
  LEFT JOIN a dst ON r.to_account = dst.account_number
  LEFT JOIN kzt_rates k ON r.currency = k.currency
  LEFT JOIN sent ON sent.from_account_id = src.account_id AND sent.day = CAST(r.created_at AS DATE))
SELECT request_id,
  CASE WHEN amount IS NULL THEN 'Invalid amount'
       WHEN source_id IS NULL THEN 'Account not found'
       WHEN owner_status IS NOT NULL AND owner_status <> 'active' THEN 'Customer is not active'
       WHEN dest_id IS NULL THEN 'Destination account not found'
       WHEN balance IS NOT NULL AND balance < amount THEN 'Insufficient balance'
       WHEN rate IS NULL THEN 'Rate not found'
       WHEN daily_limit_kzt IS NOT NULL AND ledger_sent + CAST(amount AS DECIMAL(38,2)) * rate > daily_limit_kzt
         THEN 'Daily limit exceeded'
       ELSE 'OK' END AS status,
  CAST(ROUND(CAST(amount AS DECIMAL(38,2)) * rate, 2) AS DECIMAL(18,2)) AS amount_kzt
FROM j
"""


SETTLED_COLUMNS = "request_id BIGINT, status STRING, amount_kzt DECIMAL(18,2), balance_after DECIMAL(18,2)"
POSTING_COLUMNS = ["source_id", "dest_id", "amount", "currency", "rate", "created_at", "description"]


def settle(prepared: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Requests settled in order per source account (see ``settle_in_order``).

    ``keep`` names extra columns of ``prepared`` to carry along, so a caller
    that stores the result needs nothing else from the inputs.
    """
    extra = list(keep or [])
    with_source = prepared.where(F.col("source_id").isNotNull())
    folded = settle_in_order(with_source)
    sourced = with_source.select("request_id", "amount_kzt", *extra).join(folded, "request_id")
    orphan = (prepared.where(F.col("source_id").isNull())
              .select("request_id", F.col("static_status").alias("status"), "amount_kzt",
                      F.lit(None).cast("decimal(18,2)").alias("balance_after"), *extra))
    out = sourced.unionByName(orphan)
    return conform(out, SETTLED_COLUMNS) if not extra else out


def transfer_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests settled in (created_at, request_id) order per source account."""
    return settle(_inputs(spark, data_dir))


def _net(legs: DataFrame) -> DataFrame:
    """``(account_id, delta)``: what ``source_id`` and ``dest_id`` lose and gain by ``amount``."""
    return (legs.select(F.explode(F.array(
        F.struct(F.col("source_id").alias("account_id"), (-F.col("amount")).alias("delta")),
        F.struct(F.col("dest_id").alias("account_id"), F.col("amount").alias("delta")))).alias("leg"))
        .select("leg.*").groupBy("account_id").agg(F.sum("delta").alias("delta")))


def post(settled: DataFrame, accounts: DataFrame, top: int,
         as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(changed account balances, new ledger rows) for the accepted requests.

    ``settled`` is the output of ``settle(prepared, keep=POSTING_COLUMNS)``;
    new rows get ids above ``top``.
    """
    accepted = (settled.where(F.col("status") == "OK")
                .select("request_id", "source_id", "dest_id", "amount", "currency", "rate", "amount_kzt",
                        "created_at", "description"))
    balances = (_net(accepted).join(accounts.select("account_id", F.col("balance").alias("old_balance")), "account_id")
                .withColumn("new_balance", F.col("old_balance") + F.col("delta")))
    numbered = global_order(accepted, [F.col("created_at").asc(), F.col("request_id").asc()], out="seqno")
    rows = numbered.select(
        (top + F.col("seqno")).alias("transaction_id"),
        F.col("source_id").alias("from_account_id"), F.col("dest_id").alias("to_account_id"),
        "amount", "currency",
        F.when(F.col("currency") != "KZT", F.col("rate")).alias("exchange_rate"), "amount_kzt",
        F.lit("transfer").alias("type"), F.lit("completed").alias("status"), "created_at",
        ntz(as_of).alias("completed_at"), "description", "request_id")
    return (conform(balances, "account_id BIGINT, old_balance DECIMAL(18,2), new_balance DECIMAL(18,2)"),
            rows)


POSTED = SCHEMA_DDL["bank_transactions"] + ", request_id BIGINT"
DECIDED = SETTLED_COLUMNS + ", source_id BIGINT, dest_id BIGINT, amount DECIMAL(18,2), currency STRING, " \
    "rate DECIMAL(18,6), created_at TIMESTAMP_NTZ, description STRING"


def with_postings(accounts: DataFrame, posted: DataFrame) -> DataFrame:
    """``accounts`` after the ledger rows in ``posted``; a null balance stays null."""
    legs = posted.select(F.col("from_account_id").alias("source_id"), F.col("to_account_id").alias("dest_id"), "amount")
    return conform(accounts.join(_net(legs), "account_id", "left")
                   .withColumn("balance", F.col("balance") + F.coalesce("delta", F.lit(0))), SCHEMA_DDL["bank_accounts"])


def transfer_posting(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Decide new transfer requests, post the accepted ones, and return all changed balances.

    The first run that sees a request decides it for good.  Later runs start
    from the balances and daily totals that its postings left, so a request
    that arrives late can't spend the same money again, whatever its time.
    Below ``out_dir`` each run adds to ``decisions`` (every request with its
    status), ``postings`` (ledger rows with their request) and ``accounts``
    (all accounts after the run).  The three count together, once the run has
    finished; a run that stops before that changes nothing.

    Returns a row per account that any finished run has posted to, with its
    balance before all postings and after them.
    """
    runs = CommittedRuns(spark, out_dir or run_dir(spark, "transfer_posting"))
    accounts = load(spark, data_dir, "bank_accounts")
    ledger = load_distinct(spark, data_dir, "bank_transactions", "from_account_id", "created_at", "amount_kzt")
    earlier, decided = runs.read("postings", POSTED), runs.read("decisions", DECIDED)
    new = load_distinct(spark, data_dir, "transfer_requests").join(decided.select("request_id"), "request_id", "left_anti")
    sent = ledger.select("transaction_id", "from_account_id", "created_at", "amount_kzt").unionByName(
        earlier.select("transaction_id", "from_account_id", "created_at", "amount_kzt"))
    prepared = prepare_requests(new, with_postings(accounts, earlier),
                                load_distinct(spark, data_dir, "bank_customers", "status", "daily_limit_kzt"),
                                load(spark, data_dir, "fx_rates"), sent)
    settled = runs.write("decisions", conform(settle(prepared, keep=POSTING_COLUMNS), DECIDED))
    top = sent.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0]
    _, rows = post(settled, accounts, top, as_of or dt.datetime.now().replace(microsecond=0))
    posted = earlier.unionByName(runs.write("postings", conform(rows, POSTED)))
    after = runs.write("accounts", with_postings(accounts, posted))
    runs.finish()
    touched = posted.select(F.explode(F.array("from_account_id", "to_account_id")).alias("account_id")).distinct()
    return conform(accounts.select("account_id", F.col("balance").alias("old_balance")).join(touched, "account_id")
                   .join(after.select("account_id", F.col("balance").alias("new_balance")), "account_id"),
                   "account_id BIGINT, old_balance DECIMAL(18,2), new_balance DECIMAL(18,2)")


TRANSFER_SETTLEMENT_SQL = f"""
WITH RECURSIVE {KZT_RATES_CTE},
r AS (SELECT DISTINCT * FROM transfer_requests), c AS (SELECT DISTINCT * FROM bank_customers),
t AS (SELECT DISTINCT * FROM bank_transactions),
a AS (SELECT * FROM bank_accounts WHERE is_active),
sent AS (SELECT from_account_id, CAST(created_at AS DATE) AS day, COALESCE(SUM(amount_kzt), 0) AS s
         FROM t WHERE from_account_id IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT r.request_id, r.created_at, CAST(r.created_at AS DATE) AS day, r.amount,
         src.account_id AS source_id, src.balance, c.daily_limit_kzt, k.rate,
         COALESCE(sent.s, 0) AS ledger_sent, CAST(r.amount AS DECIMAL(38,2)) * k.rate AS kzt,
         CAST(ROUND(CAST(r.amount AS DECIMAL(38,2)) * k.rate, 2) AS DECIMAL(18,2)) AS amount_kzt,
         CASE WHEN r.amount IS NULL THEN 'Invalid amount'
              WHEN src.account_id IS NULL THEN 'Account not found'
              WHEN c.status IS NOT NULL AND c.status <> 'active' THEN 'Customer is not active'
              WHEN dst.account_id IS NULL THEN 'Destination account not found' END AS static_status
  FROM r LEFT JOIN a src ON r.from_account = src.account_number
  LEFT JOIN c ON c.customer_id = src.customer_id
  LEFT JOIN a dst ON r.to_account = dst.account_number
  LEFT JOIN kzt_rates k ON r.currency = k.currency
  LEFT JOIN sent ON sent.from_account_id = src.account_id AND sent.day = CAST(r.created_at AS DATE)),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_id ORDER BY created_at, request_id) AS rn
      FROM j WHERE source_id IS NOT NULL),
step AS (
  SELECT o.*, CAST(o.balance AS DECIMAL(38,2)) AS prev_avail, CAST(0 AS DECIMAL(38,8)) AS prev_spent
  FROM o WHERE rn = 1),
judged AS (
  SELECT *, CASE WHEN static_status IS NOT NULL THEN static_status
                 WHEN prev_avail IS NOT NULL AND prev_avail < amount THEN 'Insufficient balance'
                 WHEN rate IS NULL THEN 'Rate not found'
                 WHEN daily_limit_kzt IS NOT NULL AND ledger_sent + prev_spent + kzt > daily_limit_kzt
                   THEN 'Daily limit exceeded'
                 ELSE 'OK' END AS status
  FROM step),
fold(source_id, rn, request_id, status, amount_kzt, avail, day, spent) AS (
  SELECT source_id, rn, request_id, status, amount_kzt,
         CASE WHEN status = 'OK' AND prev_avail IS NOT NULL THEN prev_avail - amount ELSE prev_avail END,
         day, prev_spent + CASE WHEN status = 'OK' THEN kzt ELSE 0 END
  FROM judged
  UNION ALL
  SELECT x.source_id, x.rn, x.request_id, x.status, x.amount_kzt,
         CASE WHEN x.status = 'OK' AND x.prev_avail IS NOT NULL THEN x.prev_avail - x.amount ELSE x.prev_avail END,
         x.day, x.prev_spent + CASE WHEN x.status = 'OK' THEN x.kzt ELSE 0 END
  FROM (
    SELECT y.*, CASE WHEN y.static_status IS NOT NULL THEN y.static_status
                     WHEN y.prev_avail IS NOT NULL AND y.prev_avail < y.amount THEN 'Insufficient balance'
                     WHEN y.rate IS NULL THEN 'Rate not found'
                     WHEN y.daily_limit_kzt IS NOT NULL AND y.ledger_sent + y.prev_spent + y.kzt > y.daily_limit_kzt
                       THEN 'Daily limit exceeded'
                     ELSE 'OK' END AS status
    FROM (
      SELECT o.*, f.avail AS prev_avail,
             CASE WHEN o.day = f.day THEN f.spent ELSE CAST(0 AS DECIMAL(38,8)) END AS prev_spent
      FROM fold f JOIN o ON o.source_id = f.source_id AND o.rn = f.rn + 1) y) x)
SELECT request_id, status, amount_kzt, CAST(avail AS DECIMAL(18,2)) AS balance_after FROM fold
UNION ALL
SELECT request_id, static_status, amount_kzt, CAST(NULL AS DECIMAL(18,2)) FROM j WHERE source_id IS NULL
"""
