"""Tables that grow by whole batches of appended rows.

Every write of a batch goes to a folder of its own and counts only once a
single small file in the table's log names it. A write that stops halfway is
never seen, and earlier batches are never touched. A batch that is written
again replaces its earlier rows, so a job may repeat its last batch after a
failure. Now and then, a batch may hold the complete content so far; readers
then start from it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.sources.sinks import path_exists

LOG = "batch bigint, write string, complete boolean, written_at timestamp_ntz"


def append_batch(rows: DataFrame, table: str, batch: int, complete: bool = False) -> None:
    """Add ``rows`` to ``table`` as ``batch``; batch numbers ascend.

    ``complete`` says that the rows stand for this and all earlier batches.
    """
    write = uuid.uuid4().hex
    rows.write.parquet(f"{table}/rows/write={write}")
    entry = (batch, write, complete, datetime.now(timezone.utc).replace(tzinfo=None))
    rows.sparkSession.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{table}/log")


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows of ``table`` with their ``batch``, or None if nothing was written yet.

    The names of the writes since the last complete batch pass through the
    Spark driver, which lets it list only their folders.
    """
    if not path_exists(spark, f"{table}/log"):
        return None
    log = spark.read.schema(LOG).parquet(f"{table}/log")
    newest = log.groupBy("batch").agg(F.max_by(F.struct("write", "complete"), "written_at").alias("w")).select("batch", "w.*")
    complete = newest.where("complete").agg(F.max("batch").alias("b")).first()["b"]
    if complete is not None:
        newest = newest.where(F.col("batch") >= complete)
    parts = {r["write"]: r["batch"] for r in newest.collect()}
    rows = spark.read.option("basePath", f"{table}/rows").parquet(*[f"{table}/rows/write={w}" for w in parts])
    batches = spark.createDataFrame(list(parts.items()), "write string, batch bigint")
    return rows.join(batches, "write", "inner").drop("write")
