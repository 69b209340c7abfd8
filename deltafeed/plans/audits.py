"""Audits of what the cursor-based feeds miss, repeat or expose.

Each audit is a plain aggregate or anti-join over the landed tables. Child
tables are reduced per key before they meet the reports, so the joins move
one row per distinct key instead of every child row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.functions.flags import yes_flag
from deltafeed.functions.time import as_cursor, ntz_literal
from deltafeed.operators.cursors import cursor_of
from deltafeed.operators.incremental import changed_since, oldest_first, page_boundary
from deltafeed.operators.versions import late_arrivals
from deltafeed.plans.incident_feed import (
    FEED_ORDER,
    FeedSources,
    changed_reports,
    feed_rows,
    page_rows,
    report_fanout,
)
from deltafeed.presets import (
    DATA_CURSOR,
    FLAG_COLUMNS,
    GEOGRAPHY_CAP,
    INCIDENT_CAP,
    LOOKUP_CAP,
    LOOKUP_REFERENCES,
    NATURE_ID,
    PLAIN_LOOKUPS,
    SOURCE_NAME,
    SPECIAL_LOOKUPS,
    STATUS_ID,
)
from deltafeed.sources.tables import Tables

CHILD_TABLES = ["gbv_nature_of_violences", "gbv_survivor_statuses", "gbv_survivors_datas"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def missed_child_edits(tables: Tables, cursor=DATA_CURSOR) -> DataFrame:
    """Reports at or before the cursor (or without update time) that have a child row changed after it."""
    edits = _union(
        [
            changed_since(tables[name], cursor)
            .where(F.col("case_id").isNotNull())
            .groupBy("case_id")
            .agg(F.max("updated_at").alias("latest"))
            .select(F.col("case_id").alias("id"), F.lit(name).alias("table_name"), "latest")
            for name in CHILD_TABLES
        ]
    )
    per_report = edits.groupBy("id").agg(
        F.max("latest").alias("latest_child_updated_at"),
        F.array_sort(F.collect_set("table_name")).alias("child_tables"),
    )
    stale = tables["gbv_incident_reports"].where(
        F.col("updated_at").isNull() | (F.col("updated_at") <= ntz_literal(cursor))
    )
    return stale.select("id", "updated_at").join(per_report, "id", "inner")


def page_tie_loss(src: FeedSources, cursor=DATA_CURSOR, limit: int = INCIDENT_CAP) -> DataFrame:
    """How many rows a hard cap leaves behind inside the last update time of the page."""
    spark = src.reports.sparkSession
    rows = page_rows(src, cursor, limit)
    last = page_boundary(rows, limit, FEED_ORDER)
    kept = lost = 0
    if last is not None:
        at_last = F.col("updated_at") == ntz_literal(last)
        kept = oldest_first(rows, limit, FEED_ORDER).where(at_last).count()
        total = feed_rows(src.reports.where(at_last), src).count()
        lost = total - kept
    schema = "cursor timestamp_ntz, last_updated_at timestamp_ntz, kept_at_last bigint, lost_at_last bigint"
    return spark.createDataFrame([(as_cursor(cursor), last, kept, lost)], schema)


def _meta_update_times(tables: Tables) -> DataFrame:
    frames = [tables["lookup_entries"].where(F.col("table_name").isin(PLAIN_LOOKUPS)).select("table_name", "updated_at")]
    for name in [n for n in SPECIAL_LOOKUPS if n in tables] + ["counties", "sub_counties"]:
        frames.append(tables[name].select(F.lit(name).alias("table_name"), "updated_at"))
    return _union(frames)


def feed_lag(tables: Tables, source: str = SOURCE_NAME) -> DataFrame:
    """Per feed table: rows waiting beyond the source's cursor, their time span, and whether one extract carries them."""
    spark = tables.spark
    receipts = tables["sync_receipts"]
    data_cursor = cursor_of(receipts, source, "data")
    meta_cursor = cursor_of(receipts, source, "meta")
    caps = [("data", "gbv_incident_reports", data_cursor, INCIDENT_CAP)]
    meta_names = PLAIN_LOOKUPS + [n for n in SPECIAL_LOOKUPS if n in tables]
    caps += [("meta", n, meta_cursor, LOOKUP_CAP) for n in meta_names]
    caps += [("meta", n, meta_cursor, GEOGRAPHY_CAP) for n in ("counties", "sub_counties")]
    targets = spark.createDataFrame(
        caps, "feed string, table_name string, cursor timestamp_ntz, cap int"
    )
    pending = _union(
        [
            changed_since(tables["gbv_incident_reports"], data_cursor).select(
                F.lit("data").alias("feed"), F.lit("gbv_incident_reports").alias("table_name"), "updated_at"
            ),
            changed_since(_meta_update_times(tables), meta_cursor).select(
                F.lit("meta").alias("feed"), "table_name", "updated_at"
            ),
        ]
    )
    stats = pending.groupBy("feed", "table_name").agg(
        F.count(F.lit(1)).alias("pending_rows"),
        F.min("updated_at").alias("oldest_pending"),
        F.max("updated_at").alias("newest_pending"),
    )
    joined = targets.join(stats, ["feed", "table_name"], "left")
    rows = F.coalesce(F.col("pending_rows"), F.lit(0))
    return joined.select(
        "feed",
        "table_name",
        "cursor",
        rows.alias("pending_rows"),
        "oldest_pending",
        "newest_pending",
        "cap",
        (rows > F.col("cap")).alias("over_cap"),
    )


def never_sent_rows(tables: Tables) -> DataFrame:
    """Feed-source rows without an update time, which no cursor can ever select."""
    frames = [
        tables["lookup_entries"].where(F.col("updated_at").isNull()).select("table_name", "id"),
    ]
    for name in ["gbv_incident_reports", "counties", "sub_counties"] + [n for n in SPECIAL_LOOKUPS if n in tables]:
        frames.append(tables[name].where(F.col("updated_at").isNull()).select(F.lit(name).alias("table_name"), "id"))
    return _union(frames)


def dangling_lookup_ids(tables: Tables) -> DataFrame:
    """Ids in reports and survivor rows that match no row of the lookup they refer to.

    Each referring table is read once: its reference columns are unpivoted
    into (column, target, value) and counted per distinct value, so the
    anti-join compares one row per (column, value) with the lookup keys.
    """
    refs = []
    for table in ("gbv_incident_reports", "gbv_survivors_datas"):
        columns = [(column, target) for t, column, target in LOOKUP_REFERENCES if t == table]
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(g).alias("target"), F.col(c).alias("missing_id"))
                for c, g in columns
            ]
        )
        refs.append(
            tables[table]
            .select(F.inline(entries))
            .where(F.col("missing_id").isNotNull())
            .groupBy("column_name", "target", "missing_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(table))
        )
    keys = [tables["lookup_entries"].select(F.col("table_name").alias("target"), F.col("id").alias("missing_id"))]
    for name in ["case_sub_categories", "counties", "sub_counties"]:
        keys.append(tables[name].select(F.lit(name).alias("target"), F.col("id").alias("missing_id")))
    targets = _union(keys).distinct()
    return (
        _union(refs)
        .join(targets, ["target", "missing_id"], "left_anti")
        .select("table_name", "column_name", "missing_id", "rows")
    )


def duplicate_link_rows(tables: Tables) -> DataFrame:
    """Link rows repeated for the same (case_id, linked id), times ignored, with their number of copies."""
    frames = []
    for name, column in (("gbv_nature_of_violences", NATURE_ID), ("gbv_survivor_statuses", STATUS_ID)):
        frames.append(
            tables[name]
            .groupBy("case_id", F.col(column).alias("linked_id"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), "case_id", "linked_id", "copies")
        )
    return _union(frames)


def flag_spelling_profile(reports: DataFrame) -> DataFrame:
    """Rows per raw spelling of each yes/no flag and the boolean it becomes."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in FLAG_COLUMNS])
    return (
        reports.select(F.inline(entries))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("as_boolean", yes_flag("raw_value"))
    )


def consent_exposure(src: FeedSources, cursor=DATA_CURSOR) -> DataFrame:
    """Reports and feed rows per raw consent value among changed reports.

    Feed rows per report come from child value counts, without building the feed.
    """
    changed = changed_reports(src.reports, cursor).select("id", "client_consent_share_data")
    fanout = report_fanout(changed, src)
    return fanout.groupBy(F.col("client_consent_share_data").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("feed_rows").cast("bigint").alias("rows")
    )


def orphan_child_rows(tables: Tables) -> DataFrame:
    """Child rows whose report does not exist, counted per table and case_id."""
    reports = tables["gbv_incident_reports"].select(F.col("id").alias("case_id"))
    frames = []
    for name in CHILD_TABLES:
        counted = (
            tables[name]
            .where(F.col("case_id").isNotNull())
            .groupBy("case_id")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        frames.append(
            counted.join(reports, "case_id", "left_anti").select(F.lit(name).alias("table_name"), "case_id", "rows")
        )
    return _union(frames)


def fanout_top_reports(src: FeedSources, k: int = 100) -> DataFrame:
    """The ``k`` reports whose child links multiply into the most joined rows (ties by smaller id)."""
    fanout = report_fanout(src.reports.select("id"), src)
    return oldest_first(fanout, k, [F.col("joined_rows").desc(), F.col("id").asc()]).select(
        "id", F.col("joined_rows").cast("bigint"), F.col("feed_rows").cast("bigint")
    )


def run_missed_child_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_child_edits(Tables(spark, tables_dir))


def run_page_tie_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_tie_loss(FeedSources.from_tables(Tables(spark, tables_dir)))


def run_feed_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_lag(Tables(spark, tables_dir))


def run_never_sent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return never_sent_rows(Tables(spark, tables_dir))


def run_late_arriving_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(Tables(spark, tables_dir)["incident_report_changes"])


def run_dangling_lookup_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_lookup_ids(Tables(spark, tables_dir))


def run_duplicate_link_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_link_rows(Tables(spark, tables_dir))


def run_flag_spelling_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_spelling_profile(Tables(spark, tables_dir)["gbv_incident_reports"])


def run_consent_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consent_exposure(FeedSources.from_tables(Tables(spark, tables_dir)))


def run_orphan_child_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_child_rows(Tables(spark, tables_dir))


def run_fanout_top_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fanout_top_reports(FeedSources.from_tables(Tables(spark, tables_dir)))
