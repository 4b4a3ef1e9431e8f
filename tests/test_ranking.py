"""Global positions against a local sort, with a hot value across partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmetrics.functions.ranking import with_position


def test_positions_follow_the_total_order(spark):
    # A third of the rows share one key value; the id breaks ties.
    df = spark.range(0, 30000, numPartitions=7).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("k%05d", F.col("id") % 997)).alias("k")
    )
    got = with_position(df, [F.col("k").asc(), F.col("id").desc()]).select("position", "k", "id").collect()
    expected = sorted(((r["k"], -r["id"]) for r in df.collect()))
    ordered = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, 30001))
    assert [(r["k"], -r["id"]) for r in ordered] == expected


def test_positions_of_empty_input(spark):
    df = spark.range(0).select("id")
    assert with_position(df, [F.col("id").asc()]).count() == 0


def test_positions_stay_unique_on_many_rows_with_further_columns(spark):
    df = spark.range(2_000_000).select((F.xxhash64("id") % 1000).alias("k"), "id", F.rand().alias("other"))
    got = with_position(df, [F.col("k").asc(), F.col("id").asc()]).unionByName(
        with_position(df, [F.col("id").asc()]).withColumn("position", F.col("position") + 2_000_000))
    found = got.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(found) == (1, 4_000_000, 4_000_000)
