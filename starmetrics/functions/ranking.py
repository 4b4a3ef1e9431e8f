"""Distributed exact order statistics: global positions and medians.

No helper gathers its input into one task.  A global position is the
classic range-partition-and-offset scheme: rows are range-partitioned on the
sort key, numbered in place inside each partition, stored, and shifted by the
row counts of the partitions before them (one small row per partition).  The exact median
brackets the middle ranks with an approximate quantile sketch, then counts
exactly inside the bracket, so only the values near the middle are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.session import scratch_path


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (add a unique tiebreaker) for positions
    to be deterministic.  Rows are range-partitioned and sorted inside their
    partition; ``monotonically_increasing_id`` then numbers them in place
    (partition index in the upper bits, row index in the lower 33), so no
    second shuffle is needed.  Only the per-partition row counts (one row
    per partition) are combined into offsets.

    The numbered rows are stored before they are counted: range bounds come
    from a sample, so computing the partitions a second time could cut them
    elsewhere, and positions would repeat.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    path = scratch_path(df.sparkSession, "positions")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1
    sizes = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )


def exact_median(values: DataFrame, col: str, accuracy: int = 100_000) -> DataFrame:
    """One row with column ``median``: the exact median of non-NULL ``col``.

    The mean of the two middle values when the count is even, NULL when there
    are none.  ``percentile_approx`` ranks are within ``n / accuracy`` of the
    target, so quantiles 0.5 -+ 4 / accuracy bracket both middle ranks.  A
    second pass counts the values below the bracket as one group and every
    distinct value inside it, so only values near the middle are grouped.
    The bracket is verified and the job fails rather than return a wrong value.
    """
    x = F.col("x")
    v = values.select(F.col(col).cast("double").alias("x")).where(x.isNotNull())
    margin = 4.0 / accuracy
    stats = v.agg(
        F.struct(
            F.count("*").alias("n"),
            F.percentile_approx("x", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("b"),
        ).alias("s")
    ).scalar()
    n, lo, hi = stats["n"], stats["b"][0], stats["b"][1]
    k1 = F.floor((n + 1) / 2)
    k2 = F.ceil((n + 1) / 2)
    # Key NULL holds every value below the bracket; it sorts first.
    keyed = v.where(x <= hi).groupBy(F.when(x >= lo, x).alias("k")).agg(F.count("*").alias("c"))
    upto = Window.orderBy(F.col("k").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = keyed.select("k", F.sum("c").over(upto).alias("cum"))
    found = ranked.agg(
        F.min(F.when(F.col("k").isNotNull() & (F.col("cum") >= k1), F.col("k"))).alias("v1"),
        F.min(F.when(F.col("k").isNotNull() & (F.col("cum") >= k2), F.col("k"))).alias("v2"),
        F.coalesce(F.max(F.when(F.col("k").isNull(), F.col("cum"))), F.lit(0)).alias("below"),
    )
    contained = (n == 0) | ((F.col("below") < k1) & F.col("v2").isNotNull())
    return found.select(
        F.when(contained, (F.col("v1") + F.col("v2")) / 2)
        .otherwise(F.raise_error(F.lit("median bracket does not contain the middle ranks")))
        .cast("double")
        .alias("median")
    )


#: How many low bits of a value each pass of a selection leaves open; passes see at most 2^20 buckets of 64-bit values near zero.
PASSES = (37, 18, 0)


def exact_medians(values: DataFrame, group: str, value: str, n: str, extra: Column) -> DataFrame:
    """(group, count, median, and the aggregate ``extra``) of whole numbers that occur ``n`` times each.

    A selection over all groups at once: every pass counts the values of a group by their leading
    bits and goes on with the bucket that holds the middle.  So no group is ever sorted or buffered;
    a task sees one group's buckets at most.
    """
    totals = values.groupBy(group).agg(F.sum(n).alias("count"), extra)
    middles = F.array(F.floor((F.col("count") + 1) / 2), F.floor(F.col("count") / 2) + 1)
    sought = totals.select(group, F.posexplode(middles).alias("which", "rank"), F.lit(0).cast("bigint").alias("bucket"))
    before = 63
    for open_bits in PASSES:
        inside = values.join(sought, group)
        if before < 63:
            inside = inside.where(F.shiftright(value, before) == F.col("bucket"))
        counts = inside.groupBy(group, "which", "rank", F.shiftright(value, open_bits).alias("bucket")).agg(F.sum(n).alias("c"))
        upto = F.sum("c").over(Window.partitionBy(group, "which").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
        placed = counts.withColumn("upto", upto).where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("c") < F.col("rank")))
        sought = placed.select(group, "which", (F.col("rank") - F.col("upto") + F.col("c")).alias("rank"), "bucket")
        before = open_bits
    return totals.join(sought.groupBy(group).agg(F.avg("bucket").alias("median")), group)
