"""Per-account screening windows that stay balanced for hot accounts.

A trailing-hour count and a previous-row gap per source account are plain
windows partitioned by account.  One busy account would then put all of its
rows into one task, so rows are partitioned by (account, day) instead.  Each
day's partition also receives, as context, the previous day's rows from its
last hour; those rows are counted but not emitted.  That makes both the
trailing-hour count and the previous-row test exact across midnight while no
partition holds more than one account-day plus one hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def epoch_micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, zone-free."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def activity_flags(df: DataFrame, key: str = "from_account_id", ts: str = "created_at",
                   tie: str = "transaction_id", span_seconds: int = 3600,
                   gap_seconds: int = 60, busy_over: int = 10) -> DataFrame:
    """Add ``busy`` and ``rapid`` to every distinct row of ``df``.

    busy:  more than ``busy_over`` rows of the same key have ``ts`` in
           ``[ts - span, ts]``, the row itself and ties included.
    rapid: another row of the key, earlier by ``(ts, tie)``, has a ``ts``
           less than ``gap`` before this one.
    Rows with a null key or time get false for both.  Exact copies of a row
    (equal ``tie``) count once and are returned once.

    One scan and one shuffle: every row is exploded into its own copy plus,
    if it lies in the last ``span`` of its day, a context copy for the next
    day; rows are partitioned by (key, day).  Copies of a row meet in the
    same partition next to each other in (ts, tie) order, so they are dropped
    there instead of in a separate de-duplication shuffle.  Rows without a
    key or time are spread over partitions by their own ``tie``.
    """
    span_us = span_seconds * MICROS_PER_SECOND
    context_us = max(span_seconds, gap_seconds) * MICROS_PER_SECOND
    valid = F.col(key).isNotNull() & F.col(ts).isNotNull()
    t = epoch_micros(ts)
    next_day_start_us = epoch_micros(f"CAST(date_add(to_date({ts}), 1) AS TIMESTAMP_NTZ)")
    carried = valid & (next_day_start_us - t <= F.lit(context_us))
    copies = F.when(carried, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    key_type = df.schema[key].dataType
    rows = (df.withColumn("_own", F.explode(copies))
            .withColumn("_valid", valid)
            .withColumn("_pk", F.when(valid, F.col(key)).otherwise(F.col(tie).cast(key_type)))
            .withColumn("_day", F.when(F.col("_own"), F.to_date(F.col(ts)))
                        .otherwise(F.date_add(F.to_date(F.col(ts)), 1)))
            .withColumn("_t", t))
    part = Window.partitionBy("_valid", "_pk", "_day")
    in_order = part.orderBy(F.col("_t"), F.col(tie))
    trailing = part.orderBy("_t").rangeBetween(-span_us, 0)
    distinct_rows = (rows.withColumn("_copy", F.coalesce(F.lag(tie).over(in_order) == F.col(tie), F.lit(False)))
                     .where(~F.col("_copy")))
    prev_t = F.lag("_t").over(in_order)
    flagged = (distinct_rows
               .withColumn("busy", F.col("_valid") & (F.count(F.lit(1)).over(trailing) > F.lit(busy_over)))
               .withColumn("rapid", F.col("_valid") & F.coalesce(
                   prev_t > F.col("_t") - F.lit(gap_seconds * MICROS_PER_SECOND), F.lit(False))))
    return flagged.where("_own").drop("_own", "_valid", "_pk", "_day", "_t", "_copy")
