"""The data feed published continuously from a stream of landed report versions.

Each micro-batch is reduced to the newest version per report, joined to the
static child tables as the data feed does, and published as a delivery with
the batch's number, which is then recorded. A version is only sent if it is
newer than the one sent for its report before, so a version that lands late
never undoes a newer one at the receiver. The versions sent are kept as a
narrow table of their own.

A batch that is replayed after a failure ignores what it recorded itself and
sends the same envelopes again; the receiver can drop them by their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.operators.versions import version_order
from deltafeed.plans.incident_feed import FeedSources, feed_rows, finish
from deltafeed.plans.publish import publish_data
from deltafeed.presets import ENDPOINTS, INCIDENT_CAP, SOURCE_NAME
from deltafeed.session import ensure_checkpoint_dir, run_dir
from deltafeed.sources.batches import append_batch, read_batches
from deltafeed.sources.sinks import read_envelopes
from deltafeed.sources.tables import Tables, stream_files
from deltafeed.streaming.incident_stream import COMPACT_EVERY, newest_versions, read_change_stream

def last_sent(spark: SparkSession, sent: str, before: int | None = None) -> DataFrame | None:
    """(id, _sent): the newest version sent of each report, optionally only by batches ``before`` one."""
    versions = read_batches(spark, sent)
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    return versions.groupBy("id").agg(F.max(version_order("updated_at", "landed_at")).alias("_sent"))


def publish_batch(
    batch: DataFrame, src: FeedSources, target, log_path: str, sent: str, number: int,
    name: str = SOURCE_NAME, max_records: int = INCIDENT_CAP, compact_every: int = COMPACT_EVERY,
) -> dict:
    """Publish the feed rows of the batch's versions that are newer than the ones sent before."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    versions = newest_versions(batch)
    known = last_sent(spark, sent, number)
    if known is not None:
        if number % compact_every == 0:
            newest = known.select("id", F.col("_sent._ts").alias("updated_at"), F.col("_sent._o0").alias("landed_at"))
            append_batch(newest, sent, number - 1, complete=True)
        newer = F.col("_sent").isNull() | (version_order("updated_at", "landed_at") > F.col("_sent"))
        versions = versions.join(known, "id", "left").where(newer).drop("_sent")
    versions = versions.checkpoint()
    result = publish_data(finish(feed_rows(versions, src)), target, log_path, name, max_records, delivery=str(number))
    append_batch(versions.select("id", "updated_at", "landed_at"), sent, number)
    return result


def feed_stream(
    changes: DataFrame, src: FeedSources, target, log_path: str, sent: str, checkpoint: str,
    name: str = SOURCE_NAME, max_records: int = INCIDENT_CAP,
):
    """Start the publishing stream; it processes what is available and stops.

    ``target`` is a folder or a transport; ``sent`` is the table of versions sent.
    """

    def apply(batch: DataFrame, number: int) -> None:
        publish_batch(batch, src, target, log_path, sent, number, name, max_records)

    return (
        changes.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """(batch, envelope_id, body) of every published envelope."""
    envelopes = read_envelopes(spark, f"{target}/{ENDPOINTS['data']}")
    return envelopes.select(F.col("delivery").cast("int").alias("batch"), "envelope_id", "body")


def run_incremental_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "incremental_stream")
    src = FeedSources.from_tables(Tables(spark, tables_dir))
    changes = read_change_stream(spark, *stream_files(spark, tables_dir, "incident_report_changes"))
    feed_stream(changes, src, f"{out}/envelopes", f"{out}/deliveries", f"{out}/sent", f"{out}/checkpoint").awaitTermination()
    return read_published(spark, f"{out}/envelopes")
