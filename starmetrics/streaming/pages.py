"""Streaming page ingest: star rows of each source once its fetch run is complete.

Landed responses arrive as a stream.  Each micro-batch

1. lands its responses under ``landed/epoch=<id>`` (overwritten on replay),
2. re-judges only the (run, source) pairs the batch touched, over everything
   landed so far for them, with the same rules as the batch run status,
3. writes the star rows of the touched pairs that are complete under
   ``rows/epoch=<id>``, and then the touched pairs under ``judged/epoch=<id>``
   (both overwritten on replay).

The rows of a pair's last judging are the ones in force.  A source thus has no
rows before its run is complete, a response that lands late takes the place of
the earlier one, and a source that is no longer complete loses its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.schemas import PAGE_SCHEMA, STAR_SCHEMA
from starmetrics.sources import pages as P
from starmetrics.sources.tables import configured_only
from starmetrics.streaming.changelog import EPOCH

INGESTED = T.StructType([T.StructField("run_id", T.LongType()), *STAR_SCHEMA.fields])
JUDGED = T.StructType().add("run_id", "long").add("repo", "string")


def page_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int = 100) -> DataFrame:
    """Landed page responses from Parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])


def stream_page_ingest(stream: DataFrame, sources: DataFrame, root: str) -> DataFrame:
    """Run the ingest over ``stream`` with state under ``root``; return the rows in force."""
    spark = stream.sparkSession
    landed_path, rows_path, judged_path = f"{root}/landed", f"{root}/rows", f"{root}/judged"
    spark.createDataFrame([], PAGE_SCHEMA).write.mode("overwrite").partitionBy("run_id").parquet(
        f"{landed_path}/{EPOCH}=-1"
    )
    spark.createDataFrame([], INGESTED).write.mode("overwrite").parquet(f"{rows_path}/{EPOCH}=-1")
    spark.createDataFrame([], JUDGED).write.mode("overwrite").parquet(f"{judged_path}/{EPOCH}=-1")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Landed rows are partitioned by run, so re-judging the touched runs
        # reads only those runs' folders.
        batch.select(*PAGE_SCHEMA.names).write.mode("overwrite").partitionBy("run_id").parquet(
            f"{landed_path}/{EPOCH}={batch_id}"
        )
        touched = batch.select("run_id", "repo").distinct()
        runs = [r["run_id"] for r in touched.select("run_id").distinct().collect()]
        landed = (
            session.read.schema(_with_epoch(PAGE_SCHEMA)).parquet(landed_path)
            .where((F.col(EPOCH) <= batch_id) & F.col("run_id").isin(runs))
        )
        judged_runs = configured_only(landed.drop(EPOCH), sources).join(touched, ["run_id", "repo"], "left_semi")
        P.star_rows(judged_runs).select(*INGESTED.names).write.mode("overwrite").parquet(f"{rows_path}/{EPOCH}={batch_id}")
        touched.write.mode("overwrite").parquet(f"{judged_path}/{EPOCH}={batch_id}")

    query = (
        stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(ingest_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    judged = spark.read.schema(_with_epoch(JUDGED)).parquet(judged_path)
    last = judged.groupBy("run_id", "repo").agg(F.max(EPOCH).alias(EPOCH))
    rows = spark.read.schema(_with_epoch(INGESTED)).parquet(rows_path)
    return rows.join(last, ["run_id", "repo", EPOCH], "left_semi").select(*INGESTED.names)
