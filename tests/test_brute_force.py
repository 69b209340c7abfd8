"""The feed and the salted top-k against plain Python versions, on random rows with a hot report.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from deltafeed.operators.incremental import top_k_per_group
from deltafeed.plans.incident_feed import FeedSources, incident_feed
from deltafeed.presets import FLAG_COLUMNS
from tests.builders import frame, link, report, survivor

CURSOR = datetime(2024, 1, 1)


def random_sources(seed: int):
    rng = random.Random(seed)
    reports, natures, statuses, survivors = [], [], [], []
    spellings = ["yes", "Yes", "no", "", None, " yes"]
    for rid in range(1, 41):
        ts = None if rid % 13 == 0 else CURSOR + timedelta(hours=rng.randint(-5, 20))
        reports.append(report(rid, ts, **{f: rng.choice(spellings) for f in FLAG_COLUMNS}))
    hot = 7
    for _ in range(150):
        natures.append((rng.choice([hot] * 5 + list(range(1, 45))), rng.choice([0, 1, 2, 3, None])))
        statuses.append((rng.choice([hot] * 3 + list(range(1, 45)) + [None]), rng.choice([0, 4, 5, None])))
    sid = 0
    for _ in range(120):
        sid += 1
        case = rng.choice([hot] * 6 + list(range(1, 45)))
        survivors.append(survivor(sid, case, rng.choice([1, 2, None]), created_at=CURSOR + timedelta(days=rng.randint(0, 1)),
                                  gender=rng.choice(["F", "M", None])))
    return reports, natures, statuses, survivors


def brute_feed(reports, natures, statuses, survivors):
    """Join every report to all its child rows, then group as the feed does."""
    by_case = defaultdict(lambda: {"n": [], "s": [], "v": []})
    for c, v in natures:
        by_case[c]["n"].append(v)
    for c, v in statuses:
        by_case[c]["s"].append(v)
    for row in survivors:
        by_case[row["case_id"]]["v"].append(row)
    out = Counter()
    for r in reports:
        if r["updated_at"] is None or r["updated_at"] <= CURSOR:
            continue
        kids = by_case[r["id"]]
        groups = defaultdict(lambda: ([], []))
        for n in kids["n"] or [None]:
            for s in kids["s"] or [None]:
                for v in kids["v"] or [None]:
                    attrs = (None,) * 7 if v is None else (
                        v["age_estimate"], v["gender"], v["county_id"], v["sub_county_id"], v["ward_id"],
                        v["created_at"], v["updated_at"],
                    )
                    g = groups[(attrs, n)]
                    g[0].append(n)
                    g[1].append(s)
        for (attrs, n), (ns, ss) in groups.items():
            flags = tuple(r[f] == "yes" for f in FLAG_COLUMNS)
            out[(r["id"], flags, attrs[:5], n, tuple(sorted(x for x in ns if x)), tuple(sorted(x for x in ss if x)))] += 1
    return out


def test_feed_matches_brute_force_on_random_rows(spark):
    for seed in (1, 2, 3):
        reports, natures, statuses, survivors = random_sources(seed)
        src = FeedSources(
            reports=frame(spark, "gbv_incident_reports", reports),
            natures=frame(spark, "gbv_nature_of_violences", [link(c, v, "nature_of_violence_id") for c, v in natures]),
            statuses=frame(spark, "gbv_survivor_statuses", [link(c, v, "survivor_status_id") for c, v in statuses]),
            survivors=frame(spark, "gbv_survivors_datas", survivors),
        )
        for bound in (None, 0):
            rows = incident_feed(src, CURSOR, limit=None, max_broadcast_keys=bound).collect()
            got = Counter(
                (
                    r.id,
                    tuple(r[f] for f in FLAG_COLUMNS),
                    (r.age_estimate, r.gender, r.county_id, r.sub_county_id, r.ward_id),
                    r.nature_of_violence_id,
                    tuple(r.nature_of_violences),
                    tuple(r.survivor_statuses),
                )
                for r in rows
            )
            assert got == brute_feed(reports, natures, statuses, survivors), (seed, bound)


def test_salted_top_k_equals_a_plain_sort_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(1, 5)}", rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, ts int, id int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["grp"], ["ts", "id"], 100, salt_buckets=7, salt_on=["id"]).collect())
    expected = []
    for g in {r[0] for r in rows}:
        expected += sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))[:100]
    assert got == sorted(expected)
    assert df.where(F.col("grp") == "hot").count() > 1000
