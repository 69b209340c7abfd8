"""Every query with reference SQL returns what its DuckDB statement returns, on sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from deltafeed.jobs import JOBS
from deltafeed.plans import reference_sql, reference_sql_names, versions
from tests.conftest import assert_same_rows, data_root, duck, duck_rows, spark_rows

# Every query whose expected result is stated as reference SQL beside its code.
NAMES = reference_sql_names()


FOLDERS = ["sf0.01", "odd"]

# Versions tied on both update and landing time are interchangeable, so for
# these queries only the columns that the tie rule determines are compared;
# the chosen rows themselves are checked against the candidates separately.
DETERMINED = {
    "latest_incident_versions": ["id", "updated_at", "landed_at", "versions"],
    "incident_snapshot_merge": ["id", "updated_at"],
    "incident_stream": [
        "id", "updated_at", "landed_at", "age_estimate", "gender", "county_id", "sub_county_id", "ward_id",
        "nature_of_violence_id", "nature_of_violences", "survivor_statuses",
    ],
}


def test_every_reference_statement_names_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    sql = reference_sql(name).rstrip().rstrip(";")
    df = JOBS[name](spark, path)
    if name in DETERMINED:
        cols = DETERMINED[name]
        sql = f"SELECT {', '.join(cols)} FROM ({sql})"
        df = df.select(*cols)
    assert_same_rows(spark_rows(df), duck_rows(duck(path), sql))


@pytest.mark.parametrize("folder", FOLDERS)
def test_chosen_versions_are_landed_rows(spark, folder):
    path = os.path.join(data_root(), folder)
    chosen = spark_rows(versions.run_latest_incident_versions(spark, path).drop("versions"))
    landed = set(duck_rows(duck(path), "SELECT * FROM incident_report_changes"))
    assert all(row in landed for row in chosen)
    merged = spark_rows(versions.run_incident_snapshot_merge(spark, path))
    candidates = set(
        duck_rows(duck(path), "SELECT * FROM gbv_incident_reports")
        + [r[:-1] for r in landed]
    )
    assert all(row in candidates for row in merged)
