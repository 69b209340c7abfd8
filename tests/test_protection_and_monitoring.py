"""Erasure notices, the anonymous release, status stays and weekly surges on hand-made and random rows."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from deltafeed.operators.timelines import medians, runs
from deltafeed.plans.monitoring import status_stay_times, weekly_surges
from deltafeed.plans.protection import anonymous_cases, erasure_notices, write_release
from tests.builders import T0, frame, link, report, survivor
from tests.conftest import spark_rows


def days(n):
    return T0 + timedelta(days=n)


def landed(spark, rows):
    return frame(spark, "incident_report_changes", [row | {"landed_at": days(900 - i)} for i, row in enumerate(rows)])


def test_medians_equal_sorted_lists(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b"]), rng.choice([None, 1]), rng.randrange(60)) for _ in range(400)] + [("lone", 1, 7)]
    groups = defaultdict(list)
    for a, b, value in rows:
        groups[a, b].append(value)
    got = medians(spark.createDataFrame(rows, "a string, b int, v bigint"), ["a", "b"], "v", 10).collect()
    assert {(r["a"], r["b"]): r["median"] for r in got} == {k: statistics.median(v) for k, v in groups.items()}
    assert len(got) == len(groups)


def test_runs_cross_months_and_treat_null_as_a_value(spark):
    values = ["x", "x", None, None, "x", "y", "y", "y", None]
    rows = [(1, days(20 * i), v) for i, v in enumerate(values)] + [(2, days(3), None)]
    got = runs(spark.createDataFrame(rows, "id int, at timestamp_ntz, v string"), "id", "at", "v").collect()
    assert sorted((r["id"], r["at"], r["v"], r["ends"]) for r in got if r["id"] == 1) == [
        (1, days(0), "x", days(40)), (1, days(40), None, days(80)), (1, days(80), "x", days(100)),
        (1, days(100), "y", days(160)), (1, days(160), None, None),
    ]
    assert [(r["at"], r["ends"]) for r in got if r["id"] == 2] == [(days(3), None)]


def test_stays_ignore_order_repeats_and_spelling(spark):
    versions = [
        report(1, days(0), status="Open", tlc_id=7), report(1, days(10), status=" open", tlc_id=8),
        report(1, days(40), status="closed", tlc_id=8), report(1, days(41), status="OPEN ", tlc_id=8),
        report(1, None, status="lost", tlc_id=8),
    ]
    current = frame(spark, "gbv_incident_reports", [report(1, days(60), status="", tlc_id=None)])
    expected = {
        (7, "open", 1, 0, 0, 40.0), (8, "closed", 1, 0, 0, 1.0), (8, "open", 1, 0, 1, 19.0), (None, None, 0, 1, 0, None),
    }
    assert set(spark_rows(status_stay_times(current, landed(spark, versions)))) == expected
    assert set(spark_rows(status_stay_times(current, landed(spark, versions[::-1] + versions)))) == expected
    assert status_stay_times(current.limit(0), landed(spark, [])).collect() == []


def test_surges_compare_with_calendar_weeks(spark):
    monday = date(2024, 1, 1)
    counts = {0: 4, 3: 4, 8: 5, 9: 3, 20: 5}
    dates = [monday + timedelta(weeks=week, days=i % 7) for week, n in counts.items() for i in range(n)]
    reports = frame(spark, "gbv_incident_reports", [report(i, incident_date=day) for i, day in enumerate([*dates, None])])
    people = [survivor(2 * i + twice, i, county_id=3) for i in range(len(dates) + 5) for twice in (0, 1)]
    got = {r["week"]: tuple(r)[2:] for r in weekly_surges(reports, frame(spark, "gbv_survivors_datas", people)).collect()}
    weeks = {week: monday + timedelta(weeks=week) for week in counts}
    assert got == {
        weeks[0]: (4, None, False), weeks[3]: (4, None, False), weeks[8]: (5, 1.0, True),
        weeks[9]: (3, 9 / 8, False), weeks[20]: (5, 0.0, True),
    }


def test_notices_name_the_first_reason_that_applies(spark):
    def version(id, day, consent):
        return report(id, days(day), client_consent_share_data=consent)

    current = frame(spark, "gbv_incident_reports", [
        version(1, 5, "yes"), version(2, 5, "no"), version(3, 5, "Yes"), version(4, 50, None), version(5, 1, "no"),
    ])
    changes = landed(spark, [
        version(1, 1, "no"), version(2, 1, "yes"), version(2, 3, None), version(2, 4, "yes"), version(3, 1, None),
        version(6, 2, "yes"), version(6, 70, "no"), version(7, 80, "no"),
    ])
    got = {r["id"]: tuple(r)[1:] for r in erasure_notices(current, changes, days(1), days(40)).collect()}
    assert got == {
        2: ("withdrawn", days(5), days(5)), 3: ("never_given", days(5), days(1)), 6: ("deleted", days(2), None),
    }


def released_by_hand(people, least):
    """Counter of (detail, period, county, age group, gender); ``people`` are (report, day, county, age, gender)."""
    rest, released = people, Counter()
    for detail in (1, 2, 3, 4):
        groups = defaultdict(list)
        for person in rest:
            _, day, county, age, gender = person
            period = day and day.replace(day=1, month=day.month if detail == 1 else 1)
            age_group = None if age is None else age // 10 * 10
            groups[period, None if detail == 4 else county, age_group if detail < 3 else None, gender].append(person)
        rest = []
        for key, members in groups.items():
            if len({m[0] for m in members}) >= least:
                released[(detail, *key)] += len(members)
            else:
                rest += members
    return released


def test_release_equals_a_release_by_hand(spark, scratch):
    rng = random.Random(5)
    reports = {i: rng.choice([None, date(2023, 5, 4), date(2024, 1, 5), date(2024, 2, 1)]) for i in range(120)}
    people = [
        (rng.randrange(130), rng.choice([None, 1, 1, 1, 2, 30]), rng.choice([None, -1, 15, 19, 23]), rng.choice([None, "f", "f", "m"]))
        for _ in range(260)
    ]
    consent = {i: "yes" if i % 6 else rng.choice([None, "Yes", "no"]) for i in reports}
    cases = anonymous_cases(
        frame(spark, "gbv_incident_reports", [
            report(i, incident_date=day, client_consent_share_data=consent[i]) for i, day in reports.items()
        ]),
        frame(spark, "gbv_survivors_datas", [
            survivor(n, i, county_id=county, age_estimate=age, gender=gender and f" {gender.upper()}")
            for n, (i, county, age, gender) in enumerate(people)
        ]),
        frame(spark, "gbv_nature_of_violences", [link(i, v, "nature_of_violence_id") for i in reports for v in (3, 0, 2, 3)]),
        min_reports=6,
    )
    rows = write_release(cases, f"{scratch}/cases").collect()
    consented = [(i, reports[i], *rest) for i, *rest in people if consent.get(i) == "yes"]
    expected = released_by_hand(consented, 6)
    assert {key[0] for key in expected} == {1, 2, 3, 4} and expected.total() < len(consented)
    assert Counter(tuple(r)[:5] for r in rows) == expected
    assert {tuple(r["nature_of_violences"]) for r in rows} == {(2, 3)}


def test_nothing_to_release(spark, scratch):
    empty = [frame(spark, name, []) for name in ("gbv_incident_reports", "gbv_survivors_datas", "gbv_nature_of_violences")]
    assert write_release(anonymous_cases(*empty), f"{scratch}/cases").collect() == []
