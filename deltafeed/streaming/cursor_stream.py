"""Feed cursors maintained continuously from a stream of delivery receipts.

Receipts are read as a file stream with a declared schema. A streaming
aggregation keeps, per source, the newest counted update time of each feed;
its state holds one row per source and is checkpointed with the stream's
offsets. Every micro-batch writes the complete cursor table, so a batch
that is replayed after a failure rewrites the same table, and taking a
maximum means a late or out-of-order receipt never moves a cursor back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deltafeed.operators.cursors import latest_per_source, with_defaults
from deltafeed.schemas import SCHEMAS
from deltafeed.session import run_dir
from deltafeed.sources.tables import stream_files


def read_receipt_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["sync_receipts"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def cursor_stream(receipts: DataFrame, target: str, checkpoint: str):
    """Start the stream that keeps ``target`` equal to the feed cursors of every receipt seen so far.

    Returns the StreamingQuery; it processes what is available and stops.
    """

    def write_cursors(batch: DataFrame, _epoch: int) -> None:
        with_defaults(batch).coalesce(1).write.mode("overwrite").parquet(target)

    return (
        latest_per_source(receipts)
        .writeStream.outputMode("complete")
        .foreachBatch(write_cursors)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_cursor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "cursor_stream")
    receipts = read_receipt_stream(spark, *stream_files(spark, tables_dir, "sync_receipts"))
    query = cursor_stream(receipts, f"{out}/cursors", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/cursors")
