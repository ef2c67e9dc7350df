"""Global positions and ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into one task.  Here rows are range-partitioned on the order instead; every
range bucket numbers its own rows, and a tiny table of bucket sizes (one row
per bucket, so its size is bounded by the bucket count) supplies each
bucket's offset.  Equal sort keys always fall into the same bucket, so ranks
with ties are exact too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpointed


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_order(df: DataFrame, order: list[Column], out: str = "position",
                 method: str = "row_number", partition_by: list[str] | None = None,
                 buckets: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based place of each row in ``order``.

    Places count over all rows, or within each group of ``partition_by``.
    ``method`` is ``row_number`` (places without gaps; ``order`` must be a
    total order for a repeatable result) or ``rank`` (ties share a place,
    later places skip).  A large group spans several range buckets, so it is
    numbered by several tasks; the offset of a (bucket, group) is the number
    of the group's rows in earlier buckets.

    The range-partitioned rows are stored once in the shared folder.
    ``row_number`` needs one shuffle: each range partition is sorted locally
    and numbered in that order.  ``rank`` needs a second one, since rows with
    equal keys must meet in one window partition.
    """
    groups = list(partition_by or [])
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(_buckets(df, buckets), *keys)
    if method == "row_number":
        # Sorted within the partition, the generated id counts rows in order.
        ranged = (ranged.sortWithinPartitions(*keys)
                  .withColumn("_bucket", F.spark_partition_id())
                  .withColumn("_local", F.monotonically_increasing_id()
                              - F.shiftleft(F.col("_bucket").cast("long"), 33)))
    else:
        ranged = ranged.withColumn("_bucket", F.spark_partition_id())
    # Boundaries come from a sample, and another evaluation may draw others, so
    # the rows and the bucket sizes must come from one stored copy.
    ranged = checkpointed(ranged)
    sizes = ranged.groupBy("_bucket", *groups).agg(
        F.count(F.lit(1)).alias("_size"),
        (F.min("_local") if method == "row_number" else F.lit(0)).alias("_first"))
    before = (Window.partitionBy(*groups).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(
        F.col("_bucket").alias("_o_bucket"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"), "_first")
    join_on = F.col("_bucket") == F.col("_o_bucket")
    for g in groups:
        join_on = join_on & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    if not groups:
        # One offset row per bucket: bounded by the bucket count.
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, join_on).drop("_o_bucket", *[f"_o_{g}" for g in groups])
    if method == "row_number":
        place = F.col("_local") - F.col("_first") + 1
    else:
        place = F.rank().over(Window.partitionBy("_bucket", *groups).orderBy(*order))
    return (joined.withColumn(out, (F.col("_offset") + place).cast("long"))
            .drop("_bucket", "_offset", "_local", "_first"))


def global_rank(df: DataFrame, keys: list[str], descending: list[bool] | None = None,
                nulls_first: list[bool] | None = None, out: str = "rank",
                partition_by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``out``: 1 + the number of rows (of the same group) ordered before
    this row's key, so equal keys share a rank and later ranks skip.

    Ties are counted, not sorted: each distinct (group, key) is counted with a
    map-side partial aggregate, the small table of distinct keys is placed by
    the cumulative counts of earlier keys (range buckets plus offsets, as in
    ``global_order``), and ranks are joined back on the key.  A key shared by
    a large share of the rows therefore costs one count, and the join back is
    split across tasks by adaptive skew handling.
    """
    groups = list(partition_by or [])
    desc = list(descending or [False] * len(keys))
    nfirst = list(nulls_first or [not d for d in desc])
    order = []
    for k, d, nf in zip(keys, desc, nfirst):
        c = F.col(k)
        order.append((c.desc_nulls_first() if nf else c.desc_nulls_last()) if d
                     else (c.asc_nulls_first() if nf else c.asc_nulls_last()))
    counts = df.groupBy(*groups, *keys).agg(F.count(F.lit(1)).alias("_n"))
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + order
    ranged = checkpointed(counts.repartitionByRange(_buckets(df, buckets), *sort_keys)
                          .withColumn("_bucket", F.spark_partition_id()))
    sizes = ranged.groupBy("_bucket", *groups).agg(F.sum("_n").alias("_size"))
    before_bucket = (Window.partitionBy(*groups).orderBy("_bucket")
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(F.col("_bucket").alias("_o_bucket"), *[F.col(g).alias(f"_o_{g}") for g in groups],
                           F.coalesce(F.sum("_size").over(before_bucket), F.lit(0)).alias("_offset"))
    join_on = F.col("_bucket") == F.col("_o_bucket")
    for g in groups:
        join_on = join_on & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    offsets = offsets if groups else F.broadcast(offsets)
    before_key = (Window.partitionBy("_bucket", *groups).orderBy(*order)
                  .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (ranged.join(offsets, join_on)
             .withColumn(out, (F.col("_offset") + F.coalesce(F.sum("_n").over(before_key), F.lit(0)) + 1)
                         .cast("long"))
             .select(*[F.col(c).alias(f"_r_{c}") for c in groups + keys], out))
    match = F.lit(True)
    for c in groups + keys:
        match = match & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return df.join(ranks, match).drop(*[f"_r_{c}" for c in groups + keys])
