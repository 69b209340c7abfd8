"""Streaming jobs: restart from a checkpoint without losing or doubling rows, and newest-version rules."""

from __future__ import annotations

import glob
import json
import os
import shutil
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from deltafeed.operators.cursors import feed_cursors
from deltafeed.plans.incident_feed import FeedSources
from deltafeed.schemas import SCHEMAS
from deltafeed.sources.tables import Tables
from deltafeed.streaming.cursor_stream import cursor_stream, read_receipt_stream, run_cursor_stream
from deltafeed.streaming.feed_stream import feed_stream, publish_batch, read_published
from deltafeed.streaming.incident_stream import incident_stream, read_change_stream, read_target, write_batch
from tests.builders import frame, report
from tests.conftest import assert_same_rows, sf_dir, spark_rows


def land(df, landing, name):
    """Write ``df`` as one Parquet file named ``name`` in ``landing``."""
    staging = f"{os.path.dirname(landing)}/staging-{name}"
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = glob.glob(f"{staging}/part-*.parquet")
    os.makedirs(landing, exist_ok=True)
    shutil.copy(part, f"{landing}/{name}.parquet")


def split_by(df, column, parts):
    """Split ``df`` into ``parts`` by quantile ranges of ``column`` (earlier values first)."""
    key = F.unix_micros(F.col(column).cast("timestamp")) if dict(df.dtypes)[column].startswith("timestamp") else F.col(column)
    keyed = df.withColumn("_k", key.cast("double"))
    edges = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0)
    out, lo = [], None
    for hi in edges + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_k") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("_k") <= F.lit(hi))
        out.append(keyed.where(cond).drop("_k"))
        lo = hi
    return out


def test_cursor_stream_restarts_and_equals_batch_cursors(spark, scratch):
    receipts = Tables(spark, sf_dir("sf0.01"))["sync_receipts"]
    parts = split_by(receipts, "receipt_id", 3)
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/cursors", f"{scratch}/ckpt"
    land(parts[0], landing, "r1")
    land(parts[1], landing, "r2")
    cursor_stream(read_receipt_stream(spark, landing), target, ckpt).awaitTermination()
    land(parts[2], landing, "r3")
    cursor_stream(read_receipt_stream(spark, landing), target, ckpt).awaitTermination()
    cursor_stream(read_receipt_stream(spark, landing), target, ckpt).awaitTermination()
    assert_same_rows(spark_rows(spark.read.parquet(target)), spark_rows(feed_cursors(receipts)))


def test_older_version_landing_later_never_replaces_newer(spark, scratch):
    t = datetime(2024, 3, 1)
    schema = SCHEMAS["incident_report_changes"]

    def version(id, updated_at, landed_at, status):
        row = report(id, updated_at, status=status)
        row["landed_at"] = landed_at
        return row

    newer = frame(spark, "incident_report_changes", [version(1, t + timedelta(days=2), t + timedelta(days=2), "new")])
    older = frame(spark, "incident_report_changes", [version(1, t, t + timedelta(days=9), "old"),
                                                     version(2, None, t + timedelta(days=9), "only")])
    empty = lambda name: spark.createDataFrame([], SCHEMAS[name])
    src = FeedSources(
        reports=empty("gbv_incident_reports"),
        natures=empty("gbv_nature_of_violences"),
        statuses=empty("gbv_survivor_statuses"),
        survivors=empty("gbv_survivors_datas"),
    )
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    land(newer, landing, "v1")
    incident_stream(read_change_stream(spark, landing), src, target, ckpt, compact_every=1).awaitTermination()
    land(older, landing, "v2")
    incident_stream(read_change_stream(spark, landing), src, target, ckpt, compact_every=1).awaitTermination()
    got = sorted((r["id"], r["status"]) for r in read_target(spark, target).collect())
    assert got == [(1, "new"), (2, "only")]
    assert schema is not None


def test_a_write_that_stopped_is_not_seen_and_a_replay_adds_nothing(spark, scratch):
    src = FeedSources.from_tables(Tables(spark, sf_dir("sf0.001")))
    changes = Tables(spark, sf_dir("sf0.001"))["incident_report_changes"]
    parts = split_by(changes, "landed_at", 3)
    target = f"{scratch}/target"
    for number, part in enumerate(parts):
        write_batch(part, src, target, number, compact_every=2)
    expected = spark_rows(read_target(spark, target))
    read_target(spark, target).limit(50).write.parquet(f"{target}/rows/write=stopped")
    for number in (1, 2):
        write_batch(parts[number], src, target, number, compact_every=2)
        assert_same_rows(spark_rows(read_target(spark, target)), expected)


def test_feed_stream_sends_each_report_only_newer_versions(spark, scratch):
    tables = Tables(spark, sf_dir("sf0.01"))
    # Later versions land first in some parts, so that old ones arrive late.
    parts = split_by(tables["incident_report_changes"].withColumn("shuffled", F.abs(F.hash("id", "landed_at")) % 1000), "shuffled", 3)
    parts = [part.drop("shuffled") for part in parts]
    landing, target, log, sent, ckpt = (f"{scratch}/{name}" for name in ("landing", "out", "log", "sent", "ckpt"))
    src = FeedSources.from_tables(tables)
    for name, part in zip("abc", parts):
        land(part, landing, name)
        feed_stream(read_change_stream(spark, landing), src, target, log, sent, ckpt).awaitTermination()
    feed_stream(read_change_stream(spark, landing), src, target, log, sent, ckpt).awaitTermination()
    published = read_published(spark, target).collect()
    assert {r["batch"] for r in published} == {0, 1, 2}
    got = {(r["batch"], rec["id"], rec["updated_at"]) for r in published for rec in json.loads(r["body"])["data"]}

    expected, known, late = set(), {}, 0
    for batch, part in enumerate(parts):
        newest = {}
        for r in part.collect():
            version = (r["updated_at"] or datetime.min, r["landed_at"])
            newest[r["id"]] = max(newest.get(r["id"], version), version)
        for id, version in newest.items():
            if id in known and version <= known[id]:
                late += 1
                continue
            known[id] = version
            stamp = None if version[0] == datetime.min else version[0].strftime("%Y-%m-%dT%H:%M:%S.000Z")
            expected.add((batch, id, stamp))
    assert late > 0
    assert got == expected
    receipts = spark.read.parquet(log).collect()
    assert len(receipts) == 3
    assert sum(r["row_count"] for r in receipts) == sum(len(json.loads(r["body"])["data"]) for r in published)


def test_a_replayed_batch_sends_the_same_envelopes(spark, scratch):
    tables = Tables(spark, sf_dir("sf0.001"))
    src = FeedSources.from_tables(tables)
    parts = split_by(tables["incident_report_changes"], "landed_at", 3)
    target, log, sent = f"{scratch}/out", f"{scratch}/log", f"{scratch}/sent"
    for number, part in enumerate(parts):
        publish_batch(part, src, target, log, sent, number, compact_every=2)
    before = spark_rows(read_published(spark, target))
    publish_batch(parts[2], src, target, log, sent, 2, compact_every=2)
    assert_same_rows(spark_rows(read_published(spark, target)), before)


def test_a_table_streams_the_same_from_one_file_and_from_a_folder(spark, scratch):
    receipts = spark.read.parquet(f"{sf_dir('sf0.001')}/sync_receipts.parquet")
    receipts.repartition(3).write.parquet(f"{scratch}/sync_receipts.parquet")
    one, many = (spark_rows(run_cursor_stream(spark, folder)) for folder in (sf_dir("sf0.001"), scratch))
    assert_same_rows(many, one)
