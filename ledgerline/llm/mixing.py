"""Mix sources to target weights by weighted fair queueing.

Sizes are counted in words.  Each source gets a target, its weighted share of
the mix.  Its documents queue in a shuffled order, up to three times in all,
and a document's virtual finish time is what its source has sent by then,
divided by the source's target.  Taking documents of all sources by finish
time therefore serves every source in proportion to its target at any moment;
the queue is cut where the mix reaches its budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.running import running_total
from ledgerline.llm.storage import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 5_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_passes: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code point order, null last, take the weights in turn.
    Targets share out the total size by weight, but stop at ``most_passes``
    times the source's size; what is above goes to the other sources by weight.

    A source is capped if its limit per unit of weight lies below the level
    that the others reach.  Taking sources by that limit, the level is what
    the capped ones leave, shared among the rest; the first source that it
    does not exceed ends the capped ones.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    limits = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
              .withColumn("most", F.col("source_size") * most_passes)
              .withColumn("per_weight", F.col("most") / F.col("weight")))
    order = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = limits.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("per_weight"),
                           F.struct("per_weight", "level"))).over(everything)["level"]
    return levels.select("source", "source_size",
                         F.least(F.col("most").cast("double"),
                                 F.coalesce(reached * F.col("weight"), F.lit(0.0))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3,
                seed: int = 17) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``, one row for each document.

    ``taken`` counts the words that the mix takes, a multiple of ``size`` up
    to ``most_passes``.  Null texts and texts of white space have size 0 and
    are not taken; null is a source of its own.  Rows that repeat a
    ``doc_id`` are documents of their own.  The result depends on the rows
    alone, not on how they are partitioned.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw")), "mix-sizes")
    slices = max(1, sized.count() // ROWS_PER_SLICE)
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, most_passes), "mix-targets")
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]

    queued = running_total(sized, ["source"], F.col("draw") / 2.0 ** 64 + 0.5,
                           ["draw", "doc_id", "size"], "size", "sent", slices)
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    queued = stored(queued.join(known, F.col("source").eqNullSafe(F.col("_source")))
                    .select("doc_id", "draw", "size", "sent", "source_size", "target")
                    .withColumn("row", F.monotonically_increasing_id()), "mix-queue")
    turns = (queued.where((F.col("size") > 0) & (F.col("target") > 0))
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
             .withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("sent")) / F.col("target"))
             # A source gets at most one document beyond its target.
             .where(F.col("turn") * F.col("source_size") + F.col("sent") - F.col("size") < F.col("target"))
             .select("row", "doc_id", "draw", "size", "turn", "finish"))
    served = running_total(turns, [], F.col("finish"), ["draw", "doc_id", "size", "turn"],
                           "size", "served", slices)
    taken = (served.where(F.col("served") <= budget + 0.5)
             .groupBy(F.col("row").alias("_row")).agg(F.sum("size").alias("taken")))
    return (queued.join(taken, F.col("row") == F.col("_row"), "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(documents(spark, data_dir))
