"""Report-level extracts: cursor selection, pages, projections, flags and child id arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.functions.arrays import repeat_counts
from deltafeed.functions.flags import yes_flag
from deltafeed.operators.columns import project
from deltafeed.operators.cursors import feed_cursors
from deltafeed.operators.incremental import changed_since, oldest_first, page_with_ties
from deltafeed.operators.reshape import value_counts
from deltafeed.presets import DATA_CURSOR, FLAG_COLUMNS, INCIDENT_CAP, NATURE_ID, STATUS_ID, SURVIVOR_COLUMNS
from deltafeed.schemas import SCHEMAS
from deltafeed.sources.scan import read_in_key_ranges
from deltafeed.sources.tables import Tables

PAGE_ORDER = ["updated_at", "id"]


def oldest_first_page(reports: DataFrame, cursor=DATA_CURSOR, limit: int = INCIDENT_CAP) -> DataFrame:
    """The ``limit`` oldest changed reports in (updated_at, id) order."""
    return oldest_first(changed_since(reports, cursor), limit, PAGE_ORDER)


def oldest_first_page_with_ties(reports: DataFrame, cursor=DATA_CURSOR, limit: int = INCIDENT_CAP) -> DataFrame:
    """The ``limit`` oldest changed reports plus every further one sharing the last update time."""
    return page_with_ties(changed_since(reports, cursor), limit, PAGE_ORDER)


def survivor_allowlist(survivors: DataFrame) -> DataFrame:
    """Survivor rows with only the exported columns."""
    return project(survivors, ["case_id", *SURVIVOR_COLUMNS])


def report_flags(reports: DataFrame) -> DataFrame:
    """Each report's id and its seven flags as booleans."""
    return reports.select("id", *[yes_flag(c).alias(c) for c in FLAG_COLUMNS])


def compact_child_ids(natures: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per case_id in either link table: its nature and status ids without 0 and NULL, repeats kept, ascending."""
    nat = value_counts(natures, "case_id", [NATURE_ID], "nature_groups")
    sta = value_counts(statuses, "case_id", [STATUS_ID], "status_groups")
    joined = nat.join(sta, "case_id", "full_outer")
    return joined.select(
        "case_id",
        repeat_counts(F.col("nature_groups"), NATURE_ID, "n").alias("nature_ids"),
        repeat_counts(F.col("status_groups"), STATUS_ID, "n").alias("status_ids"),
    )


def collect_child_ids(natures: DataFrame) -> DataFrame:
    """Per case_id: every nature id of its link rows, repeats, 0 and NULL kept, ascending with NULL first."""
    nat = value_counts(natures, "case_id", [NATURE_ID], "nature_groups")
    return nat.select("case_id", repeat_counts(F.col("nature_groups"), NATURE_ID, "n", drop_falsy=False).alias("nature_ids"))


def run_changed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changed_since(Tables(spark, tables_dir)["gbv_incident_reports"], DATA_CURSOR)


def run_oldest_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oldest_first_page(Tables(spark, tables_dir)["gbv_incident_reports"])


def run_oldest_first_page_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oldest_first_page_with_ties(Tables(spark, tables_dir)["gbv_incident_reports"])


def run_project_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survivor_allowlist(Tables(spark, tables_dir)["gbv_survivors_datas"])


def run_yes_to_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_flags(Tables(spark, tables_dir)["gbv_incident_reports"])


def run_compact_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return compact_child_ids(t["gbv_nature_of_violences"], t["gbv_survivor_statuses"])


def run_collect_child_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collect_child_ids(Tables(spark, tables_dir)["gbv_nature_of_violences"])


def run_source_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return read_in_key_ranges(spark, t.path("gbv_incident_reports"), SCHEMAS["gbv_incident_reports"], "id", 8)


def run_feed_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_cursors(Tables(spark, tables_dir)["sync_receipts"])
