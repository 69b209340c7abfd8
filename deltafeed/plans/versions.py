"""Landed report versions: newest per report, upsert into the current table, dated history, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.functions.time import ntz_literal
from deltafeed.operators.versions import compare_with_source, dated_versions, latest_versions, merge_versions
from deltafeed.presets import REPORT_COLUMNS
from deltafeed.session import run_dir
from deltafeed.sources.tables import Tables


def latest_incident_versions(changes: DataFrame) -> DataFrame:
    """One newest version per report with ``landed_at`` and the number of distinct versions."""
    return latest_versions(changes, "id", REPORT_COLUMNS + ["landed_at"])


def snapshot_merge(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The report table after upserting every landed version."""
    return merge_versions(current, changes, "id", REPORT_COLUMNS)


def write_snapshot(merged: DataFrame, target: str) -> DataFrame:
    """Write the merged table to ``target`` (replacing it) and read it back.

    Rows are clustered by id before writing, so reruns over the same inputs
    write the same rows in the same files' order of keys.
    """
    merged.repartitionByRange("id").sortWithinPartitions("id").write.mode("overwrite").parquet(target)
    return merged.sparkSession.read.parquet(target)


def report_history(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every report with the time until which it was valid."""
    return dated_versions(current, changes, "id", REPORT_COLUMNS)


def reports_as_of(history: DataFrame, moment) -> DataFrame:
    """The reports as they stood at ``moment``: at most one row per report."""
    at = ntz_literal(moment)
    valid = (F.col("updated_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).drop("valid_to")


def landing_reconciliation(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Reports on which the source table and the landed copy disagree, with the columns that differ."""
    return compare_with_source(current, changes, "id", REPORT_COLUMNS)


def run_latest_incident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_incident_versions(Tables(spark, tables_dir)["incident_report_changes"])


def run_incident_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    merged = snapshot_merge(t["gbv_incident_reports"], t["incident_report_changes"])
    return write_snapshot(merged, f"{run_dir(spark, 'incident_snapshot_merge')}/gbv_incident_reports")


def run_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    target = f"{run_dir(spark, 'report_history')}/report_history"
    report_history(t["gbv_incident_reports"], t["incident_report_changes"]).write.parquet(target)
    return spark.read.parquet(target)


def run_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return landing_reconciliation(t["gbv_incident_reports"], t["incident_report_changes"])
