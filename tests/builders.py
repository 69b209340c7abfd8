"""Hand-made source rows for tests. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from deltafeed.schemas import SCHEMAS

T0 = datetime(2024, 1, 1)


def report(id, updated_at=T0, **values):
    row = {f.name: None for f in SCHEMAS["gbv_incident_reports"].fields}
    row.update(id=id, created_at=datetime(2023, 1, 1), updated_at=updated_at, **values)
    return row


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def survivor(id, case_id, county_id=None, created_at=T0, **values):
    row = {f.name: None for f in SCHEMAS["gbv_survivors_datas"].fields}
    row.update(id=id, case_id=case_id, county_id=county_id, created_at=created_at, updated_at=created_at, **values)
    return row


def link(case_id, value, column, updated_at=T0):
    return {"case_id": case_id, column: value, "created_at": updated_at, "updated_at": updated_at}
