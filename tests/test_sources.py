"""Readers: declared schemas, key-range scans of files, and JDBC on an in-memory Derby database."""

from __future__ import annotations

import pytest

from deltafeed.schemas import SCHEMAS
from deltafeed.sources.tables import SchemaMismatch, Tables, read_landed
from tests.conftest import sf_dir


def test_declared_schema_mismatch_is_refused(spark, scratch):
    wrong = spark.createDataFrame([(1, "x")], "id string, name string")
    wrong.write.parquet(f"{scratch}/counties.parquet")
    with pytest.raises(SchemaMismatch):
        read_landed(spark, f"{scratch}/counties.parquet", SCHEMAS["counties"])


def test_landed_tables_have_declared_types(spark):
    tables = Tables(spark, sf_dir("sf0.01"))
    for name in ["gbv_incident_reports", "incident_report_changes", "counties", "lookup_entries", "sync_receipts"]:
        assert tables[name].schema == SCHEMAS[name]
