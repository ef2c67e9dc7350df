"""Transfers that were undone, and the disputes that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import conform, normalised_text
from ledgerline.operators.graph import walk_to_root
from ledgerline.sources.tables import load_distinct


def chains(tx: DataFrame, reversals: DataFrame) -> DataFrame:
    """Every reversal that leads back to a completed transfer, with its step from there.

    A link counts if the reversal isn't dated before what it undoes.  Chains
    are followed by doubling distances, so long disputes take few rounds, and
    reversals that only lead to each other never arrive.
    """
    transfers = (tx.where((normalised_text("type") == "transfer") & F.col("completed_at").isNotNull())
                 .select(F.col("transaction_id").alias("_undone"), F.col("completed_at").alias("since")))
    entries = reversals.select("reversal_id", "transaction_id", "reversal_of", "reversed_at")
    earlier = entries.select(F.col("reversal_id").alias("_undone"), F.col("reversed_at").alias("since"))
    in_time = F.col("reversed_at") >= F.col("since")
    first = (entries.where("reversal_of is null")
             .join(transfers, (F.col("transaction_id") == F.col("_undone")) & in_time))
    later = (entries.where("reversal_of is not null").withColumn("transaction_id", F.lit(None).cast("long"))
             .join(earlier, (F.col("reversal_of") == F.col("_undone")) & in_time))
    links = first.unionByName(later).drop("_undone")
    tops = first.select(F.col("reversal_id").alias("top"), F.col("transaction_id").alias("_transfer"))
    placed = walk_to_root(links, "reversal_id", "reversal_of").join(tops, "top")
    out = (links.drop("transaction_id").join(placed, "reversal_id")
           .withColumn("transaction_id", F.col("_transfer")).withColumn("step", F.col("depth") + 1)
           .withColumn("seconds_between", F.expr("timestampdiff(SECOND, since, reversed_at)")))
    return conform(out, "reversal_id BIGINT, transaction_id BIGINT, step INT, reversed_at TIMESTAMP_NTZ, "
                        "seconds_between BIGINT")


def reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversals of completed transfers, reversals of those, and the time between them."""
    return chains(load_distinct(spark, data_dir, "bank_transactions", "type", "completed_at"),
                  load_distinct(spark, data_dir, "ledger_reversals"))


REVERSAL_CHAINS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT * FROM ledger_reversals),
c AS (
  SELECT r.reversal_id, t.transaction_id, 1 AS step, r.reversed_at, t.completed_at AS since
  FROM r JOIN (SELECT DISTINCT * FROM bank_transactions) t ON t.transaction_id = r.transaction_id
  WHERE r.reversal_of IS NULL AND lower(trim(t.type)) = 'transfer' AND r.reversed_at >= t.completed_at
  UNION ALL
  SELECT r.reversal_id, c.transaction_id, c.step + 1, r.reversed_at, c.reversed_at
  FROM c JOIN r ON r.reversal_of = c.reversal_id AND r.reversed_at >= c.reversed_at)
SELECT reversal_id, transaction_id, step, reversed_at, date_sub('second', since, reversed_at) AS seconds_between FROM c
"""
