"""A target of data-feed rows kept current from a stream of landed report versions.

Each micro-batch reduces its versions to the newest per report (exact
repeats count once), builds their feed rows against the static child tables,
and appends them to the target; it reads and writes nothing about other
reports. Reading the target picks each report's newest version, so a version
that lands late never replaces a newer one. Every so many batches, the
resolved target is stored as a complete batch, from which readers then start.

Appended batches count once they are complete, and a batch that is replayed
after a failure replaces its own rows, so a stop at any point neither loses
nor doubles rows. Progress is the file offset of the landing, not an
update-time cursor, so a version that lands late is still delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.operators.versions import version_order
from deltafeed.plans.incident_feed import FeedSources, feed_rows, finish
from deltafeed.presets import FEED_COLUMNS, REPORT_COLUMNS
from deltafeed.schemas import SCHEMAS
from deltafeed.session import ensure_checkpoint_dir, run_dir
from deltafeed.sources.batches import append_batch, read_batches
from deltafeed.sources.tables import Tables, stream_files

TARGET_COLUMNS = FEED_COLUMNS + ["landed_at"]


def read_change_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["incident_report_changes"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Newest version per report in a batch: greatest updated_at (NULL lowest), then latest landed_at."""
    columns = REPORT_COLUMNS + ["landed_at"]
    return (
        versions.select(*columns)
        .distinct()
        .groupBy("id")
        .agg(F.max_by(F.struct(*columns), version_order("updated_at", "landed_at")).alias("_v"))
        .select("_v.*")
    )


# Batches after which the resolved target is stored whole.
COMPACT_EVERY = 100


def write_batch(batch: DataFrame, src: FeedSources, target: str, number: int, compact_every: int = COMPACT_EVERY) -> None:
    """Append the feed rows of one batch's newest versions to the target."""
    ensure_checkpoint_dir(batch.sparkSession)
    newest = newest_versions(batch).checkpoint()
    append_batch(finish(feed_rows(newest, src), ["landed_at"]), target, number)
    if (number + 1) % compact_every == 0:
        append_batch(read_target(batch.sparkSession, target), target, number, complete=True)


def incident_stream(changes: DataFrame, src: FeedSources, target: str, checkpoint: str, compact_every: int = COMPACT_EVERY):
    """Start the stream into ``target``; it processes what is available and stops."""

    def apply(batch: DataFrame, number: int) -> None:
        write_batch(batch, src, target, number, compact_every)

    return (
        changes.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The target's current rows: those of each report's newest version."""
    rows = read_batches(spark, target)
    order = F.struct(version_order("updated_at", "landed_at"), "batch")
    newest = rows.groupBy("id").agg(F.max(order).alias("_newest"))
    return rows.join(newest, "id", "inner").where(order == F.col("_newest")).select(*TARGET_COLUMNS)


def run_incident_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "incident_stream")
    src = FeedSources.from_tables(Tables(spark, tables_dir))
    changes = read_change_stream(spark, *stream_files(spark, tables_dir, "incident_report_changes"))
    query = incident_stream(changes, src, f"{out}/target", f"{out}/checkpoint")
    query.awaitTermination()
    return read_target(spark, f"{out}/target")
