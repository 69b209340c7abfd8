"""The report mart and the statistics on hand-made rows, and against plain Python on random ones."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from deltafeed.operators.ranges import ranges_holding
from deltafeed.plans.mart import report_mart, violence_statistics
from deltafeed.schemas import SCHEMAS
from deltafeed.sources.tables import Tables
from tests.builders import frame, link, report, survivor
from tests.conftest import data_root

BRACKETS = "id bigint, min int, max int"


class MadeUpTables(Tables):
    """Tables given as DataFrames; a table that is not given is empty."""

    def __init__(self, spark, **frames):
        super().__init__(spark, "")
        self._frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()} | frames


def test_overlapping_and_open_ranges(spark):
    brackets = spark.createDataFrame(
        [(1, 0, 17), (2, 13, 24), (3, 24, 60), (4, 60, None), (5, None, 5), (6, None, None), (7, 30, 20)], BRACKETS
    )
    ages = [-1, 0, 5, 13, 17, 24, 60, 61, 999, None, 24]
    points = spark.createDataFrame([(a,) for a in ages], "age int")
    got = {r["age"]: r["held"] for r in ranges_holding(points, "age", brackets, "min", "max", "id", "held").collect()}
    bounds = [(r["id"], r["min"], r["max"]) for r in brackets.collect()]
    assert got == {
        a: [i for i, lo, hi in bounds if (lo is None or lo <= a) and (hi is None or a <= hi)] for a in ages if a is not None
    }


def test_ranges_over_a_wide_span_and_without_points(spark):
    brackets = spark.createDataFrame([(1, 0, 1_000_000_000), (2, 5, 5), (3, 900_000_000, None)], BRACKETS)
    points = spark.createDataFrame([(5,), (6,), (1_900_000_000,)], "age int")
    got = {r["age"]: r["held"] for r in ranges_holding(points, "age", brackets, "min", "max", "id", "held").collect()}
    assert got == {5: [1, 2], 6: [1], 1_900_000_000: [3]}
    assert ranges_holding(points.limit(0), "age", brackets, "min", "max", "id", "held").collect() == []


def test_mart_keeps_reports_without_survivors_and_ids_without_lookup(spark):
    tables = MadeUpTables(
        spark,
        gbv_incident_reports=frame(spark, "gbv_incident_reports", [
            report(1, category_id=7, health_state_id=1, sub_category_id=4, client_safe="yes", gbv_related_case="Yes"),
            report(2, category_id=8),
        ]),
        gbv_survivors_datas=frame(spark, "gbv_survivors_datas", [
            survivor(10, 1, county_id=3, sub_county_id=5, age_estimate=70),
            survivor(11, 1, county_id=99),
            survivor(12, 77, county_id=3),
            survivor(13, None, county_id=3),
        ]),
        gbv_nature_of_violences=frame(spark, "gbv_nature_of_violences", [
            link(1, v, "nature_of_violence_id") for v in (5, 2, 5, 0, None)
        ]),
        lookup_entries=spark.createDataFrame(
            [("case_categories", 7, " Assault ", None, None), ("health_states", 7, "wrong table", None, None)],
            SCHEMAS["lookup_entries"],
        ),
        case_sub_categories=spark.createDataFrame([(4, None, "sub", 7, None, None)], SCHEMAS["case_sub_categories"]),
        counties=spark.createDataFrame([(3, "NORTH ", None, None, None, None)], SCHEMAS["counties"]),
        sub_counties=spark.createDataFrame([(5, "hill", 3, None, None, None, None)], SCHEMAS["sub_counties"]),
        age_brackets=spark.createDataFrame([(9, "60+", 60, None, None, None)], SCHEMAS["age_brackets"]),
    )
    rows = {(r["id"], r["survivor_id"]): r for r in report_mart(tables).collect()}
    assert set(rows) == {(1, 10), (1, 11), (2, None)}
    first, second, none = rows[1, 10], rows[1, 11], rows[2, None]
    assert (first["category"], first["health_state"], first["sub_category"]) == (" Assault ", None, "sub")
    assert (first["county"], first["sub_county"], first["age_bracket_ids"]) == ("NORTH ", "hill", [9])
    assert (second["county"], second["age_bracket_ids"], second["nature_of_violences"]) == (None, [], [2, 5])
    assert (none["category"], none["nature_of_violences"], none["age_bracket_ids"]) == (None, [], [])
    assert (first["client_safe"], first["gbv_related_case"], none["client_safe"]) == (True, False, False)


def count_by_hand(reports, survivors, natures):
    """{(month, county, nature, all_months, all_counties, all_natures): (reports, survivors)}"""
    people, kinds = defaultdict(set), defaultdict(set)
    for survivor_id, case, county in survivors:
        people[case].add((survivor_id, county))
    for case, nature in natures:
        kinds[case].add(nature or None)
    seen = defaultdict(lambda: (set(), set()))
    for case, day in reports:
        month = day and day.replace(day=1)
        for survivor_id, county in people[case] or {(None, None)}:
            for nature in kinds[case] or {None}:
                for ways in range(8):
                    every = [bool(ways & bit) for bit in (1, 2, 4)]
                    key = tuple(None if e else v for e, v in zip(every, (month, county, nature))) + tuple(every)
                    seen[key][0].add(case)
                    if survivor_id is not None:
                        seen[key][1].add(survivor_id)
    return {key: (len(cases), len(ids)) for key, (cases, ids) in seen.items()}


def counted(df):
    rows = df.collect()
    result = {
        (r["month"], r["county_id"], r["nature_of_violence_id"], r["all_months"], r["all_counties"], r["all_natures"]):
            (r["reports"], r["survivors"]) for r in rows
    }
    assert len(result) == len(rows)
    return result


def test_statistics_equal_a_count_by_hand(spark):
    rng = random.Random(11)
    reports = [(i, rng.choice([None, date(2024, 1, 5), date(2024, 1, 31), date(2024, 2, 1)])) for i in range(60)]
    survivors = [(i, rng.choice([3, 3, 3, None, *range(70)]), rng.choice([None, 1, 2, 30])) for i in range(150)]
    natures = [(rng.choice([3, None, *range(70)]), rng.choice([None, 0, 1, 2])) for _ in range(150)]
    got = violence_statistics(
        frame(spark, "gbv_incident_reports", [report(i, incident_date=day) for i, day in reports]),
        frame(spark, "gbv_survivors_datas", [survivor(i, case, county) for i, case, county in survivors]),
        frame(spark, "gbv_nature_of_violences", [link(case, v, "nature_of_violence_id") for case, v in natures]),
    )
    assert counted(got) == count_by_hand(reports, survivors, natures)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_statistics_of_landed_tables_equal_a_count_by_hand(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    reports, survivors, natures = t["gbv_incident_reports"], t["gbv_survivors_datas"], t["gbv_nature_of_violences"]
    expected = count_by_hand(
        [tuple(r) for r in reports.select("id", "incident_date").collect()],
        [tuple(r) for r in survivors.where(F.col("case_id").isNotNull()).select("id", "case_id", "county_id").collect()],
        [tuple(r) for r in natures.select("case_id", "nature_of_violence_id").collect()],
    )
    assert counted(violence_statistics(reports, survivors, natures)) == expected
