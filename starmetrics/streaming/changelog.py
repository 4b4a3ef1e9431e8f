"""An exactly-once changelog sink for streaming aggregates, and its read-out.

Each micro-batch's updated rows are written to their own folder
``epoch=<batch id>``, overwriting it, so a batch replayed after a stop (the
checkpoint had not committed it) rewrites the same folder instead of adding
rows twice.  The current value of every key is its row from the greatest
epoch, which a batch read-out selects with one window per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch"


def run_to_changelog(
    stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    output_mode: str = "update",
    available_now: bool = True,
    per_batch: Callable[[DataFrame, int], DataFrame] | None = None,
) -> None:
    """Run ``stream`` into the changelog at ``sink_path`` with a checkpoint.

    ``per_batch(batch, batch_id)`` turns each micro-batch's updated rows into
    changelog rows with ordinary batch operators; it must give the same rows
    when a batch is replayed.  With ``available_now`` the query
    processes everything available and stops; restarting with the same
    checkpoint resumes where it stopped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = per_batch(batch, batch_id) if per_batch is not None else batch
        rows.write.mode("overwrite").parquet(f"{sink_path}/{EPOCH}={batch_id}")

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def latest_rows(spark: SparkSession, sink_path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row of every key in a changelog (empty when nothing ran)."""
    with_epoch = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    log = spark.read.schema(with_epoch).parquet(sink_path)
    newest = Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc())
    return log.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select(*schema.names)


def ensure_changelog(spark: SparkSession, sink_path: str, schema: T.StructType) -> None:
    """Create an empty changelog so a read-out works before the first batch."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{sink_path}/{EPOCH}=-1")
