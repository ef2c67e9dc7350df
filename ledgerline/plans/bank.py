"""Customer and account reports, and the bank schema's integrity rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import IIN_PATTERN, concat_skip_null, conform, ratio_half_up, round_half_up
from ledgerline.functions.sqltext import exact_div_round
from ledgerline.operators.integrity import rule_violations, with_shared_flag
from ledgerline.operators.ordering import global_order, global_rank
from ledgerline.operators.rates import with_rate
from ledgerline.plans.ledger import KZT_RATES_CTE
from ledgerline.sources.tables import load, load_distinct


def account_balance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account labelled High, Medium or Low Value by balance (currency ignored)."""
    accounts = load(spark, data_dir, "bank_accounts")
    band = (F.when(F.col("balance") > 100000, "High Value")
            .when(F.col("balance") >= 10000, "Medium Value").otherwise("Low Value"))
    out = accounts.withColumn("balance_category", band)
    return conform(out, "account_id BIGINT, balance DECIMAL(18,2), balance_category STRING")


ACCOUNT_BALANCE_BANDS_SQL = """
SELECT account_id, balance, CASE WHEN balance > 100000 THEN 'High Value'
  WHEN balance BETWEEN 10000 AND 100000 THEN 'Medium Value' ELSE 'Low Value' END AS balance_category
FROM bank_accounts
"""


def accounts_above_average_balance(spark: SparkSession, data_dir: str,
                                   currency: str = "KZT") -> DataFrame:
    """Accounts in ``currency`` above that currency's average balance (scalar subquery)."""
    accounts = load(spark, data_dir, "bank_accounts").where(F.col("currency") == currency)
    # balance > sum / n, compared exactly as balance * n > sum (a rounded
    # average could misplace a balance equal to it in the last place).
    total = accounts.agg(F.sum("balance")).scalar()
    n = accounts.agg(F.count("balance")).scalar()
    out = accounts.where(F.col("balance") * n > total)
    return conform(out, "account_id BIGINT, balance DECIMAL(18,2)")


ACCOUNTS_ABOVE_AVERAGE_BALANCE_SQL = """
SELECT account_id, balance FROM bank_accounts
WHERE currency = 'KZT' AND balance * (SELECT COUNT(balance) FROM bank_accounts WHERE currency = 'KZT')
    > (SELECT SUM(balance) FROM bank_accounts WHERE currency = 'KZT')
"""


def top_balances(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest KZT value (ties to the smaller id).

    ``orderBy().limit()`` runs as a per-partition top-k merged once, so no
    stage sorts the whole table.
    """
    accounts = load(spark, data_dir, "bank_accounts")
    valued = (with_rate(accounts, "currency", load(spark, data_dir, "fx_rates"), out="rate")
              .withColumn("balance_kzt", round_half_up(F.col("balance") * F.col("rate"), 2))
              .where(F.col("balance_kzt").isNotNull()))
    top = valued.orderBy(F.col("balance_kzt").desc(), F.col("account_id").asc()).limit(k)
    out = global_order(top, [F.col("balance_kzt").desc(), F.col("account_id").asc()], buckets=1)
    return conform(out, "position INT, account_id BIGINT, balance_kzt DECIMAL(38,2)")


TOP_BALANCES_SQL = f"""
WITH {KZT_RATES_CTE},
v AS (SELECT a.account_id, ROUND(CAST(a.balance AS DECIMAL(38,2)) * r.rate, 2) AS balance_kzt
      FROM bank_accounts a JOIN kzt_rates r ON a.currency = r.currency WHERE a.balance IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY balance_kzt DESC, account_id) AS INTEGER) AS position,
       account_id, CAST(balance_kzt AS DECIMAL(38,2)) AS balance_kzt
FROM v ORDER BY balance_kzt DESC, account_id LIMIT 10
"""


def balance_summary(customers: DataFrame, accounts: DataFrame, fx: DataFrame) -> DataFrame:
    """One row per account of a known customer: KZT value, customer total,
    total as a share of the daily limit, and a rank over account rows.
    """
    owned = (accounts.join(customers.select("customer_id", "full_name", "daily_limit_kzt"), "customer_id")
             .transform(lambda d: with_rate(d, "currency", fx, out="rate"))
             .withColumn("balance_kzt", F.col("balance") * F.col("rate")))
    totals = owned.groupBy("customer_id").agg(F.sum("balance_kzt").alias("total_balance_kzt"))
    share = ratio_half_up(F.col("total_balance_kzt") * F.lit(100), 8, F.col("daily_limit_kzt"), 2, 2)
    with_totals = owned.join(totals, "customer_id").withColumn("daily_limit_percent", share)
    out = global_rank(with_totals, ["total_balance_kzt"], descending=[True], nulls_first=[True], out="rank")
    return conform(out, "customer_id BIGINT, full_name STRING, account_number STRING, currency STRING, "
                        "balance DECIMAL(18,2), balance_kzt DECIMAL(38,8), "
                        "total_balance_kzt DECIMAL(38,8), daily_limit_percent DECIMAL(38,2), rank INT")


def customer_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: KZT value, customer total, share of the daily limit and rank."""
    return balance_summary(load_distinct(spark, data_dir, "bank_customers", "full_name", "daily_limit_kzt"),
                           load(spark, data_dir, "bank_accounts"),
                           load(spark, data_dir, "fx_rates"))


CUSTOMER_BALANCE_SUMMARY_SQL = f"""
WITH {KZT_RATES_CTE},
c AS (SELECT DISTINCT * FROM bank_customers),
o AS (SELECT c.customer_id, c.full_name, c.daily_limit_kzt, a.account_number, a.currency, a.balance,
             CAST(a.balance AS DECIMAL(38,2)) * r.rate AS balance_kzt
      FROM bank_accounts a JOIN c ON a.customer_id = c.customer_id LEFT JOIN kzt_rates r ON a.currency = r.currency),
t AS (SELECT o.*, SUM(balance_kzt) OVER (PARTITION BY customer_id) AS total FROM o)
SELECT customer_id, full_name, account_number, currency, balance,
  CAST(balance_kzt AS DECIMAL(38,8)) AS balance_kzt, CAST(total AS DECIMAL(38,8)) AS total_balance_kzt,
  CAST({exact_div_round("total * 100", 8, "daily_limit_kzt", 2, 2)} AS DECIMAL(38,2)) AS daily_limit_percent,
  CAST(RANK() OVER (ORDER BY total DESC NULLS FIRST) AS INTEGER) AS rank
FROM t
"""


def customer_display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased name, its length, iin prefix, a null-tolerant label and a strict contact line."""
    customers = load_distinct(spark, data_dir, "bank_customers", "full_name", "iin", "status", "phone", "email")
    out = customers.select(
        "customer_id",
        F.upper("full_name").alias("name_upper"),
        F.length("full_name").alias("name_length"),
        F.substring("iin", 1, 6).alias("iin_prefix"),
        concat_skip_null("status", F.lit(" - "), "phone").alias("label"),
        F.concat("full_name", F.lit(" <"), "email", F.lit(">")).alias("contact_line"))
    return conform(out, "customer_id BIGINT, name_upper STRING, name_length INT, iin_prefix STRING, "
                        "label STRING, contact_line STRING")


CUSTOMER_DISPLAY_FIELDS_SQL = """
SELECT DISTINCT customer_id, upper(full_name) AS name_upper, CAST(length(full_name) AS INTEGER) AS name_length,
  substring(iin, 1, 6) AS iin_prefix, concat(status, ' - ', phone) AS label,
  full_name || ' <' || email || '>' AS contact_line
FROM bank_customers
"""


def customer_email_lookup(spark: SparkSession, data_dir: str, address: str | None = None) -> DataFrame:
    """Customers whose lower-cased e-mail equals ``address`` (padding is not removed).

    Without an ``address`` the job looks up the address of the customer with
    the smallest id that has one, lower-cased, as a self-contained example.
    """
    customers = load_distinct(spark, data_dir, "bank_customers", "email")
    if address is None:
        target = (customers.where(F.col("email").isNotNull())
                  .agg(F.min_by(F.lower("email"), "customer_id")).scalar())
    else:
        target = F.lit(address)
    out = customers.where(F.lower("email") == target)
    return conform(out, "customer_id BIGINT, email STRING")


CUSTOMER_EMAIL_LOOKUP_SQL = """
WITH c AS (SELECT DISTINCT * FROM bank_customers)
SELECT customer_id, email FROM c
WHERE lower(email) = (SELECT lower(email) FROM c WHERE email IS NOT NULL ORDER BY customer_id LIMIT 1)
"""


def customer_delete_restrict(spark: SparkSession, data_dir: str, status: str = "closed") -> DataFrame:
    """Try to delete customers with ``status``; one referencing account blocks all.

    ``deleted`` is the outcome of the whole statement, so it is a single
    scalar (any candidate referenced?) applied to every candidate.
    """
    customers = load_distinct(spark, data_dir, "bank_customers", "status")
    accounts = load(spark, data_dir, "bank_accounts")
    refs = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("account_count"))
    candidates = (customers.where(F.col("status") == status).select("customer_id")
                  .join(refs, "customer_id", "left")
                  .withColumn("account_count", F.coalesce("account_count", F.lit(0))))
    blocked = candidates.agg(F.max(F.col("account_count") > 0)).scalar()
    out = candidates.withColumn("deleted", ~F.coalesce(blocked, F.lit(False)))
    return conform(out, "customer_id BIGINT, account_count BIGINT, deleted BOOLEAN")


CUSTOMER_DELETE_RESTRICT_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM bank_customers WHERE status = 'closed'),
n AS (SELECT c.customer_id, (SELECT COUNT(*) FROM bank_accounts a WHERE a.customer_id = c.customer_id) AS account_count FROM c)
SELECT customer_id, account_count, NOT EXISTS (SELECT 1 FROM n WHERE account_count > 0) AS deleted FROM n
"""


# ---------------------------------------------------------------- integrity

VALID_CUSTOMER_STATUSES = ["active", "blocked", "frozen"]
VALID_CURRENCIES = ["KZT", "USD", "EUR", "RUB"]


def integrity_violations(customers: DataFrame, accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """``(table_name, rule, row_key)`` for every broken key, check, reference
    and type limit of the bank schema.  A null passes a check.

    Each table is judged in one pass: uniqueness as an aggregate per value
    joined back, references as left joins to the distinct parent keys, then
    all of the table's rules in a single ``rule_violations`` projection.
    """
    cust = with_shared_flag(customers, "iin", "customer_id", "_iin_shared")
    cust_rules = rule_violations(cust, "bank_customers", "customer_id", [
        ("iin_unique", F.col("_iin_shared")),
        ("iin_format", ~F.col("iin").rlike(IIN_PATTERN)),
        ("status_check", ~F.col("status").isin(*VALID_CUSTOMER_STATUSES)),
        ("name_not_null", F.col("full_name").isNull()),
    ])
    owners = customers.select(F.col("customer_id").alias("_owner")).distinct()
    acct = with_shared_flag(accounts.join(owners, F.col("customer_id") == F.col("_owner"), "left"),
                            "account_number", "account_id", "_number_shared")
    acct_rules = rule_violations(acct, "bank_accounts", "account_id", [
        ("currency_check", ~F.col("currency").isin(*VALID_CURRENCIES)),
        ("customer_fk", F.col("customer_id").isNotNull() & F.col("_owner").isNull()),
        ("number_unique", F.col("_number_shared")),
    ])
    ids = accounts.select("account_id").distinct()
    ledger = (tx.join(ids.select(F.col("account_id").alias("_src")), F.col("from_account_id") == F.col("_src"), "left")
              .join(ids.select(F.col("account_id").alias("_dst")), F.col("to_account_id") == F.col("_dst"), "left"))
    ledger_rules = rule_violations(ledger, "bank_transactions", "transaction_id", [
        ("from_fk", F.col("from_account_id").isNotNull() & F.col("_src").isNull()),
        ("to_fk", F.col("to_account_id").isNotNull() & F.col("_dst").isNull()),
        ("currency_length", F.length("currency") > 3),
    ])
    out = cust_rules.unionByName(acct_rules).unionByName(ledger_rules).distinct()
    return conform(out, "table_name STRING, rule STRING, row_key BIGINT")


def bank_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the bank schema's rules in the three extracts."""
    return integrity_violations(
        load_distinct(spark, data_dir, "bank_customers", "iin", "status", "full_name"),
        load(spark, data_dir, "bank_accounts"),
        load_distinct(spark, data_dir, "bank_transactions", "from_account_id", "to_account_id", "currency"))


BANK_INTEGRITY_CHECK_SQL = """
WITH c AS (SELECT DISTINCT * FROM bank_customers), t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT DISTINCT * FROM (
  SELECT 'bank_customers' AS table_name, 'iin_unique' AS rule, customer_id AS row_key FROM c
   WHERE iin IN (SELECT iin FROM c GROUP BY iin HAVING COUNT(DISTINCT customer_id) > 1)
  UNION ALL SELECT 'bank_customers', 'iin_format', customer_id FROM c WHERE NOT regexp_full_match(iin, '[0-9]{12}')
  UNION ALL SELECT 'bank_customers', 'status_check', customer_id FROM c WHERE status NOT IN ('active', 'blocked', 'frozen')
  UNION ALL SELECT 'bank_customers', 'name_not_null', customer_id FROM c WHERE full_name IS NULL
  UNION ALL SELECT 'bank_accounts', 'currency_check', account_id FROM bank_accounts WHERE currency NOT IN ('KZT', 'USD', 'EUR', 'RUB')
  UNION ALL SELECT 'bank_accounts', 'customer_fk', account_id FROM bank_accounts a
   WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = a.customer_id)
  UNION ALL SELECT 'bank_accounts', 'number_unique', account_id FROM bank_accounts
   WHERE account_number IN (SELECT account_number FROM bank_accounts GROUP BY 1 HAVING COUNT(DISTINCT account_id) > 1)
  UNION ALL SELECT 'bank_transactions', 'from_fk', transaction_id FROM t
   WHERE from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT account_id FROM bank_accounts)
  UNION ALL SELECT 'bank_transactions', 'to_fk', transaction_id FROM t
   WHERE to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT account_id FROM bank_accounts)
  UNION ALL SELECT 'bank_transactions', 'currency_length', transaction_id FROM t WHERE length(currency) > 3)
"""
