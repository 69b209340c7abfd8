"""Version merges, the dated history and the comparison with the source table, on hand-made and random versions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from deltafeed.plans.versions import (
    landing_reconciliation,
    report_history,
    reports_as_of,
    snapshot_merge,
    write_snapshot,
)
from deltafeed.sources.tables import Tables
from tests.builders import T0, frame, report
from tests.conftest import sf_dir, spark_rows


def test_rerun_leaves_the_merged_table_unchanged(spark, scratch):
    tables = Tables(spark, sf_dir("sf0.01"))
    target = f"{scratch}/gbv_incident_reports"
    first = Counter(spark_rows(write_snapshot(snapshot_merge(tables["gbv_incident_reports"], tables["incident_report_changes"]), target)))
    second = Counter(spark_rows(write_snapshot(snapshot_merge(tables["gbv_incident_reports"], tables["incident_report_changes"]), target)))
    assert first == second
    assert sum(first.values()) == len({r[0] for r in first})


def test_landed_version_wins_a_tie_and_null_update_time_loses(spark):
    t = datetime(2024, 5, 1)

    def version(id, updated_at, landed_at, status):
        row = report(id, updated_at, status=status)
        row["landed_at"] = landed_at
        return row

    current = frame(spark, "gbv_incident_reports", [report(1, t, status="current"), report(2, t, status="current"),
                                                    report(3, None, status="current")])
    changes = frame(
        spark,
        "incident_report_changes",
        [
            version(1, t, t + timedelta(hours=1), "landed"),
            version(2, None, t + timedelta(hours=2), "null-time"),
            version(3, t - timedelta(days=1), t, "older-but-timed"),
            version(4, t, t, "new-report"),
        ],
    )
    got = {r["id"]: r["status"] for r in snapshot_merge(current, changes).collect()}
    assert got == {1: "landed", 2: "current", 3: "older-but-timed", 4: "new-report"}


def test_late_arrivals_across_landing_days_match_brute_force(spark):
    import random

    from deltafeed.operators.versions import late_arrivals

    rng = random.Random(11)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        rid = 1 if rng.random() < 0.5 else rng.randint(2, 6)
        updated = None if rng.random() < 0.05 else base + timedelta(hours=rng.randint(0, 200))
        landed = base + timedelta(hours=rng.randint(0, 300), minutes=rng.choice([0, 30]))
        rows.append((rid, updated, landed))
    df = spark.createDataFrame(rows, "id bigint, updated_at timestamp_ntz, landed_at timestamp_ntz")
    got = {(r["id"], r["updated_at"], r["landed_at"]): r["newer_updated_at"] for r in late_arrivals(df).collect()}
    expected = {}
    for rid, updated, landed in set(rows):
        if updated is None:
            continue
        newer = [u for r2, u, l2 in rows if r2 == rid and l2 < landed and u is not None and u > updated]
        if newer:
            expected[(rid, updated, landed)] = max(newer)
    assert got == expected


def landed(id, updated_at, landed_at, **values):
    return report(id, updated_at, **values) | {"landed_at": landed_at}


def test_every_moment_has_one_valid_version_whatever_the_order_of_arrival(spark):
    rng = random.Random(3)
    current = [report(i, T0 + timedelta(days=rng.randint(0, 90)), status="current") for i in range(8)]
    changes = [
        landed(rng.choice([0, 0, 0, *range(10)]), rng.choice([None, T0 + timedelta(days=rng.randint(0, 90))]),
               T0 + timedelta(hours=rng.randint(0, 50)), status=rng.choice(["a", "b", None]))
        for _ in range(150)
    ]
    results = []
    for rows in (changes, changes[::-1] + changes[:40]):
        history = report_history(frame(spark, "gbv_incident_reports", current), frame(spark, "incident_report_changes", rows))
        results.append(sorted(((r["id"], r["updated_at"], r["status"], r["valid_to"]) for r in history.collect()), key=str))
    assert results[0] == results[1]
    versions = current + changes
    for id in range(10):
        times = sorted({v["updated_at"] for v in versions if v["id"] == id and v["updated_at"]})
        spans = sorted((r[1], r[3]) for r in results[0] if r[0] == id)
        assert spans == list(zip(times, times[1:] + [None]))
    moment = T0 + timedelta(days=45)
    valid = reports_as_of(history, moment).collect()
    assert len({r["id"] for r in valid}) == len(valid)
    assert {r["id"] for r in valid} == {v["id"] for v in versions if v["updated_at"] and v["updated_at"] <= moment}


def test_versions_at_one_time_keep_the_latest_landing_then_the_greatest_row(spark):
    current = [report(1, T0, status="zz"), report(2, T0, status="only")]
    changes = [
        landed(1, T0, T0, status="z"),
        landed(1, T0, T0 + timedelta(hours=1), status=None),
        landed(1, T0, T0 + timedelta(hours=1), status="B"),
        landed(1, T0, T0 + timedelta(hours=1), status="A"),
    ]
    history = report_history(frame(spark, "gbv_incident_reports", current), frame(spark, "incident_report_changes", changes))
    assert sorted((r["id"], r["status"], r["valid_to"]) for r in history.collect()) == [(1, "B", None), (2, "only", None)]


def test_reconciliation_names_each_state(spark):
    day = timedelta(days=1)
    current = [
        report(1, T0), report(3, T0), report(4, T0), report(5, T0, status="open", tlc_id=7), report(6, T0, status="open "),
        report(7, None, status="a"), report(8, T0), report(9, T0, status="a", tlc_id=1), report(10, None),
    ]
    changes = [
        landed(2, T0, T0),
        landed(3, T0 - day, T0),
        landed(4, T0 + day, T0), landed(4, T0, T0 + day),
        landed(5, T0, T0, status="shut", tlc_id=7), landed(5, T0, T0 - day, status="open", tlc_id=7),
        landed(6, T0, T0, status="open"),
        landed(7, None, T0, status="a"), landed(7, None, T0, status="a"),
        landed(8, None, T0),
        landed(9, T0, T0, status="a", tlc_id=2), landed(9, T0, T0, status="b", tlc_id=1),
        landed(10, T0, T0),
    ]
    got = landing_reconciliation(frame(spark, "gbv_incident_reports", current), frame(spark, "incident_report_changes", changes))
    assert {r["id"]: (r["state"], r["source_updated_at"], r["landed_updated_at"], r["differing_columns"]) for r in got.collect()} == {
        1: ("not_landed", T0, None, []),
        2: ("not_in_source", None, T0, []),
        3: ("landed_older", T0, T0 - day, ["updated_at"]),
        4: ("landed_newer", T0, T0 + day, ["updated_at"]),
        5: ("values_differ", T0, T0, ["status"]),
        6: ("values_differ", T0, T0, ["status"]),
        8: ("landed_older", T0, None, ["updated_at"]),
        10: ("landed_newer", None, T0, ["updated_at"]),
    }
