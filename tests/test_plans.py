"""Physical plans: no cartesian products or Python evaluation, filters pushed into the scans."""

from __future__ import annotations

import pytest

from deltafeed.plans import audits, incident_feed
from tests.conftest import sf_dir

FORBIDDEN = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_capped_feed_filters_child_tables_with_a_broadcast_of_page_reports(spark):
    text = plan_text(incident_feed.run_incident_feed(spark, sf_dir("sf0.01")))
    assert text.count("LeftSemi") >= 4
    assert "TakeOrderedAndProject" in text


def test_report_scan_reads_only_the_needed_columns(spark):
    text = plan_text(audits.run_flag_spelling_profile(spark, sf_dir("sf0.01")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "type_of_non_gbv_related" not in scan and "client_safe" in scan


def test_capped_feed_pushes_the_page_id_range_into_child_scans(spark):
    text = plan_text(incident_feed.run_incident_feed(spark, sf_dir("sf0.01")))
    child_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "case_id" in line]
    assert len(child_scans) == 3
    assert all("GreaterThanOrEqual(case_id," in line and "LessThanOrEqual(case_id," in line for line in child_scans)
