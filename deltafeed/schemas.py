"""Declared schemas of the landed source tables.

Timestamps are TIMESTAMP_NTZ: wall-clock values in UTC, never shifted by a
session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()


def _fields(spec: str) -> T.StructType:
    names = {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "string": T.StringType(),
        "double": T.DoubleType(),
        "date": T.DateType(),
        "ts": _TS,
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, names[kind], True))
    return T.StructType(fields)


_REPORT = (
    "id bigint, client_referred string, survivor_access_justice string, survivor_status_id bigint,"
    " crisis_related_survivor_status_id bigint, health_state_id bigint, gbv_related_case string,"
    " type_of_non_gbv_related string, non_intervention string, incident_date date, category_id bigint,"
    " sub_category_id bigint, gbv_crisis_id bigint, place_of_incident_id bigint,"
    " details_of_incident_id bigint, has_vulnerability string, survivor_emotional_state_start_id bigint,"
    " survivor_emotional_state_end_id bigint, client_safe string, explained_possible_consequence string,"
    " client_consent_share_data string, tlc_id bigint, status string, created_at ts, updated_at ts"
)

SCHEMAS: dict[str, T.StructType] = {
    "gbv_incident_reports": _fields(_REPORT),
    "incident_report_changes": _fields(_REPORT + ", landed_at ts"),
    "gbv_nature_of_violences": _fields("case_id bigint, nature_of_violence_id bigint, created_at ts, updated_at ts"),
    "gbv_survivor_statuses": _fields("case_id bigint, survivor_status_id bigint, created_at ts, updated_at ts"),
    "gbv_survivors_datas": _fields(
        "id bigint, case_id bigint, age_estimate int, gender string, county_id bigint,"
        " sub_county_id bigint, ward_id bigint, created_at ts, updated_at ts"
    ),
    "counties": _fields("id bigint, name string, latitude double, longitude double, created_at ts, updated_at ts"),
    "sub_counties": _fields(
        "id bigint, subcounty string, county_id bigint, latitude double, longitude double, created_at ts, updated_at ts"
    ),
    "age_brackets": _fields("id bigint, name string, min int, max int, created_at ts, updated_at ts"),
    "case_sub_categories": _fields(
        "id bigint, name string, sub_category_name string, case_category_id bigint, created_at ts, updated_at ts"
    ),
    "health_centers_contacts": _fields(
        "id bigint, name string, center_name string, county_id bigint, phone_number_1 string,"
        " phone_number_2 string, email_address string, created_at ts, updated_at ts"
    ),
    "gbvrc_contacts": _fields(
        "id bigint, name string, gbv_name string, phone_number_1 string, phone_number_2 string,"
        " email_address string, created_at ts, updated_at ts"
    ),
    "lookup_entries": _fields("table_name string, id bigint, name string, created_at ts, updated_at ts"),
    "sync_receipts": _fields(
        "receipt_id bigint, source string, feed string, max_updated_at ts, row_count int, received_at ts, status string"
    ),
}

# Deliveries recorded by this library: receipts whose row count may exceed 32 bits.
DELIVERY_LOG = T.StructType(
    [T.StructField(f.name, T.LongType() if f.name == "row_count" else f.dataType) for f in SCHEMAS["sync_receipts"].fields]
)

_FLAGS = {
    "client_referred",
    "survivor_access_justice",
    "gbv_related_case",
    "has_vulnerability",
    "client_safe",
    "explained_possible_consequence",
    "client_consent_share_data",
}

# Schema of the incident feed rows: report columns with the flags as booleans,
# survivor attributes, the nature id and the two child id arrays.
FEED_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.BooleanType(), False) if f.name in _FLAGS else f
        for f in SCHEMAS["gbv_incident_reports"].fields
    ]
    + [
        f
        for f in SCHEMAS["gbv_survivors_datas"].fields
        if f.name in ("age_estimate", "gender", "county_id", "sub_county_id", "ward_id")
    ]
    + [
        T.StructField("nature_of_violence_id", T.LongType(), True),
        T.StructField("nature_of_violences", T.ArrayType(T.LongType(), True), False),
        T.StructField("survivor_statuses", T.ArrayType(T.LongType(), True), False),
    ]
)
