"""Remove lines that many sites share.

How many distinct sites show a line is first estimated: every line hash gets a
HyperLogLog sketch of its sites, built in parts and merged by aggregation.
The estimate settles lines far from the limit.  The sites of lines near it are
then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import documents, stored

MOST_SITES = 9
SKETCH_BITS = 12
#: Six standard errors of a sketch of 2^12 registers.
UNSURE = 0.1


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\x0b\f\r")))


def widespread_lines(lines: DataFrame, most_sites: int = MOST_SITES) -> DataFrame:
    """The ``line`` hashes found on more than ``most_sites`` sites; ``lines`` has ``line`` and ``site``."""
    estimates = stored(lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
                       .select("line", F.hll_sketch_estimate("sites").alias("sites"))
                       .where(F.col("sites") > most_sites * (1 - UNSURE)), "line-spread")
    near = F.col("sites") <= (most_sites + 1) * (1 + UNSURE)
    counted = (lines.join(estimates.where(near).select("line"), "line", "left_semi")
               .distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites")))
    return estimates.where(~near).select("line").union(counted.where(F.col("sites") > most_sites).select("line"))


def remove_boilerplate(docs: DataFrame, most_sites: int = MOST_SITES) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)`` without lines that over ``most_sites`` sources share.

    Lines are compared without white space at their ends; lines of white
    space alone stay and aren't counted.  A null source is a site of its own.
    A null text stays null and has no lines.
    """
    found = stored(docs.select("doc_id", F.coalesce(F.xxhash64("source"), F.lit(0)).alias("site"),
                               F.explode(F.split("text", "\n")).alias("line"))
                   .where(F.col("line").rlike(r"\S"))
                   .select("doc_id", "site", _line_hash(F.col("line")).alias("line")), "site-lines")
    shared = widespread_lines(found.select("line", "site"), most_sites)
    removed = (found.select("doc_id", "line").distinct().join(shared, "line")
               .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("line").alias("_shared")))
    whole = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    left = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(r"\S")
                    | ~F.coalesce(F.array_contains("_shared", _line_hash(line)), F.lit(False)))
    return (docs.select("doc_id", "text").join(removed, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "text", F.coalesce(F.size(whole), F.lit(0)).alias("n_lines"), left.alias("left"))
            .select("doc_id", F.array_join("left", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.coalesce(
                        F.size(F.filter("left", lambda line: line.rlike(r"\S"))), F.lit(0))).alias("n_removed")))


def document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of each document without lines that most sources share."""
    return remove_boilerplate(documents(spark, data_dir))
