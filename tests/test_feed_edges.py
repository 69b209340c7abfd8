"""The data feed on hand-made rows: grain, multiplicity, compaction, flags, cursor and paging."""

from __future__ import annotations

from datetime import datetime, timedelta

from deltafeed.plans.incident_feed import FeedSources, incident_feed, incident_feed_parent_grain
from deltafeed.plans.audits import missed_child_edits
from tests.builders import T0, frame, link, report, survivor

CURSOR = datetime(2023, 6, 1)


def sources(spark, reports, natures, statuses, survivors):
    return FeedSources(
        reports=frame(spark, "gbv_incident_reports", reports),
        natures=frame(spark, "gbv_nature_of_violences", [link(c, v, "nature_of_violence_id") for c, v in natures]),
        statuses=frame(spark, "gbv_survivor_statuses", [link(c, v, "survivor_status_id") for c, v in statuses]),
        survivors=frame(spark, "gbv_survivors_datas", survivors),
    )


def edge_sources(spark):
    reports = [
        report(1, client_safe="yes"),
        report(2, client_safe=None),
        report(3, client_safe="Yes"),
        report(4, client_safe="no"),
    ]
    natures = [(1, 10), (1, 20), (3, 0), (4, 30), (4, 30)]
    statuses = [(1, 7), (1, 8), (3, 0), (3, None), (3, 9), (4, 7)]
    survivors = [survivor(100, 1, 5), survivor(101, 3, 5), survivor(102, 3, 6)]
    return sources(spark, reports, natures, statuses, survivors)


def test_grain_multiplicity_and_compaction(spark):
    rows = incident_feed(edge_sources(spark), CURSOR, limit=None).collect()
    got = sorted(
        (r.id, r.client_safe, r.county_id, r.nature_of_violence_id, tuple(r.nature_of_violences), tuple(r.survivor_statuses))
        for r in rows
    )
    assert got == sorted(
        [
            (1, True, 5, 10, (10, 10), (7, 8)),
            (1, True, 5, 20, (20, 20), (7, 8)),
            (2, False, None, None, (), ()),
            (3, False, 5, 0, (), (9,)),
            (3, False, 6, 0, (), (9,)),
            (4, False, None, 30, (30, 30), (7, 7)),
        ],
        key=repr,
    )


def test_flags_are_never_null(spark):
    rows = incident_feed(edge_sources(spark), CURSOR, limit=None).collect()
    flags = ["client_referred", "survivor_access_justice", "gbv_related_case", "has_vulnerability", "client_safe",
             "explained_possible_consequence", "client_consent_share_data"]
    assert all(r[f] in (True, False) for r in rows for f in flags)


def test_cursor_is_strict_and_null_never_passes(spark):
    reports = [
        report(1, CURSOR - timedelta(microseconds=1)),
        report(2, CURSOR),
        report(3, CURSOR + timedelta(microseconds=1)),
        report(4, None),
    ]
    src = sources(spark, reports, [], [], [])
    assert [r.id for r in incident_feed(src, CURSOR, limit=None).collect()] == [3]


def test_hidden_survivor_times_give_identical_rows(spark):
    survivors = [survivor(100, 1, 5, created_at=T0), survivor(101, 1, 5, created_at=T0 + timedelta(days=1))]
    src = sources(spark, [report(1)], [], [], survivors)
    rows = incident_feed(src, CURSOR, limit=None).collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_old_report_with_new_child_is_missed_and_listed(spark, scratch):
    old = CURSOR - timedelta(days=30)
    src = sources(spark, [report(1, old)], [], [], [survivor(100, 1, 5, created_at=CURSOR + timedelta(days=1))])
    assert incident_feed(src, CURSOR, limit=None).count() == 0

    class Landing(dict):
        spark = None

    tables = Landing(
        gbv_incident_reports=src.reports,
        gbv_nature_of_violences=src.natures,
        gbv_survivor_statuses=src.statuses,
        gbv_survivors_datas=src.survivors,
    )
    missed = missed_child_edits(tables, CURSOR).collect()
    assert [(r.id, r.child_tables) for r in missed] == [(1, ["gbv_survivors_datas"])]


def test_cap_splits_a_tie_and_with_ties_keeps_it(spark):
    stamps = [T0, T0 + timedelta(hours=1), T0 + timedelta(hours=1), T0 + timedelta(hours=2)]
    src = sources(spark, [report(i + 1, ts) for i, ts in enumerate(stamps)], [], [], [])
    assert [r.id for r in incident_feed(src, CURSOR, limit=2).collect()] == [1, 2]
    assert sorted(r.id for r in incident_feed(src, CURSOR, limit=2, with_ties=True).collect()) == [1, 2, 3]
    assert sorted(r.id for r in incident_feed(src, CURSOR, limit=10, with_ties=True).collect()) == [1, 2, 3, 4]


def test_consent_filter_applies_before_the_cap(spark):
    from pyspark.sql import functions as F

    reports = [report(1, T0, client_consent_share_data="no"), report(2, T0 + timedelta(hours=1), client_consent_share_data="yes")]
    src = sources(spark, reports, [], [], [])
    rows = incident_feed(src, CURSOR, limit=1, where=F.col("client_consent_share_data") == "yes").collect()
    assert [(r.id, r.client_consent_share_data) for r in rows] == [(2, True)]


def test_parent_grain_has_full_lists_per_report(spark):
    rows = incident_feed_parent_grain(edge_sources(spark), CURSOR).collect()
    got = sorted((r.id, r.county_id, tuple(r.nature_of_violences), tuple(r.survivor_statuses)) for r in rows)
    assert got == sorted(
        [
            (1, 5, (10, 20), (7, 8)),
            (2, None, (), ()),
            (3, 5, (), (9,)),
            (3, 6, (), (9,)),
            (4, None, (30, 30), (7,)),
        ],
        key=repr,
    )


def test_large_page_uses_the_shuffle_path_with_the_same_rows(spark):
    src = edge_sources(spark)
    small = incident_feed(src, CURSOR, limit=4, max_broadcast_keys=100).collect()
    large = incident_feed(src, CURSOR, limit=4, max_broadcast_keys=2).collect()
    assert small == large and len(small) == 4
    assert incident_feed(src, CURSOR, limit=3, with_ties=True, until="2030-01-01").count() == 6


def test_tie_page_reuse_and_rebuild_give_the_same_rows(spark):
    # Reports 1-3 at T0 (report 1 has two rows), 4 at T0+1h, 5-6 at T0+2h. Pages of 1 or 3 rows end
    # inside the T0 tie with the last candidate at T0 (rebuilt); pages of 4 or 5 rows end before a
    # newer candidate (reused); a page of 6 ends inside the T0+2h tie.
    stamps = [T0, T0, T0, T0 + timedelta(hours=1), T0 + timedelta(hours=2), T0 + timedelta(hours=2)]
    src = sources(spark, [report(i + 1, ts) for i, ts in enumerate(stamps)], [(1, 5), (1, 6)], [], [])
    for limit, expected in [
        (1, [1, 1, 2, 3]),
        (3, [1, 1, 2, 3]),
        (4, [1, 1, 2, 3]),
        (5, [1, 1, 2, 3, 4]),
        (6, [1, 1, 2, 3, 4, 5, 6]),
    ]:
        rebuilt = sorted(r.id for r in incident_feed(src, CURSOR, limit=limit, with_ties=True, max_broadcast_keys=0).collect())
        reused = sorted(r.id for r in incident_feed(src, CURSOR, limit=limit, with_ties=True).collect())
        assert rebuilt == reused == expected, limit
