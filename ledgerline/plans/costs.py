"""What projects cost in pay, and what foreign balances are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import conform, round_half_up
from ledgerline.operators.rates import BASE_CURRENCY
from ledgerline.sources.tables import load, load_distinct

FOREIGN = ["USD", "EUR", "RUB"]


def labour_shares(staff: DataFrame, lines: DataFrame) -> DataFrame:
    """``(employee_id, project_id, month, hours, cost)``: each month's pay shared out by hours.

    Shares are worked out in whole hundredths.  What is cut off goes, one
    hundredth each, to the projects with the largest cut-off parts (ties: the
    smaller ``project_id``), so the shares of a month add up to its pay.
    """
    hours = (lines.where("employee_id is not null and project_id is not null and logged_on is not null")
             .groupBy("employee_id", "project_id", F.trunc("logged_on", "month").alias("month"))
             .agg(F.sum("hours_worked").cast("decimal(20,2)").alias("hours")).where("hours > 0"))
    pay = (staff.where("salary > 0")
           .select(F.col("emp_id").alias("employee_id"),
                   (round_half_up(F.col("salary") / 12, 2) * 100).cast("decimal(12,0)").alias("_pay")))
    month = Window.partitionBy("employee_id", "month")
    parts = (hours.join(pay, "employee_id").withColumn("_part", (F.col("hours") * 100).cast("decimal(18,0)"))
             .withColumn("_all", F.sum("_part").over(month).cast("decimal(20,0)"))
             .withColumn("_due", (F.col("_pay") * F.col("_part")).cast("decimal(31,0)"))
             .withColumn("_share", F.expr("_due div _all")).withColumn("_cut", F.col("_due") % F.col("_all"))
             .withColumn("_left", F.col("_pay") - F.sum("_share").over(month))
             .withColumn("_turn", F.row_number().over(month.orderBy(F.desc("_cut"), "project_id"))))
    cents = F.col("_share") + (F.col("_turn") <= F.col("_left")).cast("long")
    return parts.select("employee_id", "project_id", "month", "hours",
                        (cents.cast("decimal(18,0)") / 100).cast("decimal(20,2)").alias("cost"))


def project_labour_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay that went into each project per month, its running total, and the budget left.

    Timesheet lines have no key, so repeated ones count as work.
    """
    to_date = Window.partitionBy("project_id").orderBy("month")
    budgets = load(spark, data_dir, "projects").select("project_id", "budget")
    out = (labour_shares(load(spark, data_dir, "staff"), load(spark, data_dir, "assignments"))
           .groupBy("project_id", "month")
           .agg(F.count(F.lit(1)).alias("people"), F.sum("hours").alias("hours"), F.sum("cost").alias("cost"))
           .withColumn("cost_to_date", F.sum("cost").over(to_date))
           .join(budgets, "project_id", "left").withColumn("budget_left", F.col("budget") - F.col("cost_to_date")))
    return conform(out, "project_id BIGINT, month DATE, people BIGINT, hours DECIMAL(20,2), cost DECIMAL(20,2), "
                        "cost_to_date DECIMAL(20,2), budget_left DECIMAL(20,2)")


def revaluation(accounts: DataFrame, tx: DataFrame, fx: DataFrame) -> DataFrame:
    """Foreign holdings at each day's end, their KZT value, and the part of its change due to the rate.

    Days are worked out backwards from the stored balances.  The ledger is
    reduced to one row per account side and day before anything is sorted, and
    the windows run over one row per currency and day.
    """
    held = accounts.where(F.col("currency").isin(FOREIGN) & F.col("balance").isNotNull())
    moves = (tx.where("status = 'completed' and amount is not null and completed_at is not null")
             .select(F.to_date("completed_at").alias("date"), "amount", "from_account_id", "to_account_id"))
    flows = (moves.select("date", F.explode(F.array(
        F.struct(F.col("from_account_id").alias("account_id"), (-F.col("amount")).alias("change")),
        F.struct(F.col("to_account_id").alias("account_id"), F.col("amount").alias("change")))).alias("side"))
        .groupBy("date", "side.account_id").agg(F.sum("side.change").alias("change"))
        .join(held.select("account_id", "currency"), "account_id")
        .groupBy("currency", "date").agg(F.sum("change").alias("change")))
    days = (moves.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
            .select("_first", F.explode(F.sequence("_first", "_last")).alias("date")))
    totals = held.groupBy("currency").agg(F.sum("balance").alias("balance"))
    later = Window.partitionBy("currency").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    holdings = (totals.crossJoin(days).join(flows, ["currency", "date"], "left")
                .withColumn("holdings", F.col("balance") - F.coalesce(F.sum("change").over(later), F.lit(0))))
    published = (fx.where((F.col("to_currency") == BASE_CURRENCY) & F.col("rate").isNotNull() & F.col("valid_from").isNotNull())
                 .groupBy(F.col("from_currency").alias("currency"), F.to_date("valid_from").alias("date"))
                 .agg(F.max(F.struct("valid_from", "rate_id", "rate"))["rate"].alias("rate")))
    in_order = Window.partitionBy("currency").orderBy("date")
    rated = (holdings.join(published, ["currency", "date"], "full")
             .withColumn("rate", F.last("rate", ignorenulls=True).over(in_order)).where("holdings is not null"))
    # These types leave a product all its 8 places; wider ones would round it before it is rounded to 2.
    amount, rate = F.col("holdings").cast("decimal(22,2)"), F.col("rate").cast("decimal(15,6)")
    change = (rate - F.lag(rate).over(in_order)).cast("decimal(15,6)")
    out = (rated.withColumn("value_kzt", round_half_up(amount * rate, 2))
           .withColumn("rate_effect_kzt", round_half_up(F.lag(amount).over(in_order) * change, 2)))
    return conform(out, "currency STRING, date DATE, holdings DECIMAL(28,2), rate DECIMAL(18,6), "
                        "value_kzt DECIMAL(38,2), rate_effect_kzt DECIMAL(38,2)")


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers hold in each foreign currency at the end of every day, in KZT too."""
    return revaluation(load(spark, data_dir, "bank_accounts"),
                       load_distinct(spark, data_dir, "bank_transactions", "from_account_id", "to_account_id", "amount",
                                     "status", "completed_at"), load(spark, data_dir, "fx_rates"))
