"""The data feed: changed case reports with survivor attributes, child id arrays and boolean flags.

Grain. Each changed report is left-joined to all its nature links, status
links and survivor rows, and the join is grouped by the report, the
survivor's attributes and times, and the nature id. One output row per group;
both arrays hold one element per joined row of the group, without 0 and
NULL, ascending. Survivor times are grouped on but not published, so equal
rows can repeat.

Plan. The join is never materialised. For a report with nature value counts
c(v), survivor tuple counts d(t) and s status rows, group (t, v) holds
c(v) * d(t) * max(s, 1) joined rows, so each child table is reduced to value
counts per report first (map-side partial aggregation, one shuffle on the
report id), the three reduced sides meet the reports in co-partitioned joins
on the id, and the arrays are produced from the counts with array_repeat.
The work per report is proportional to its output rows, not to the product
of its child rows.

Paging. A capped page of N rows only needs the N oldest changed reports (each
yields at least one row), so those ids are found with a top-k, broadcast
with that proven bound, and used to filter the child tables where they are
read. A tie-complete page is then widened to every row sharing the last
row's update time.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.functions.arrays import empty_ids, is_truthy_id, repeat_counts
from deltafeed.functions.flags import cast_flags
from deltafeed.functions.json import json_object
from deltafeed.functions.time import as_cursor, ntz_literal
from deltafeed.operators.incremental import changed_since, count_at_most, oldest_first, page_boundary
from deltafeed.operators.reshape import key_range, restrict_to_keys, value_counts
from deltafeed.presets import (
    DATA_CURSOR,
    FEED_COLUMNS,
    INCIDENT_CAP,
    NATURE_ID,
    REPORT_COLUMNS,
    STATUS_ID,
    SURVIVOR_COLUMNS,
)
from deltafeed.session import ensure_checkpoint_dir
from deltafeed.sources.tables import Tables

# Survivor times: grouped on, never published.
HIDDEN_SURVIVOR = ["survivor_created_at", "survivor_updated_at"]

# Total order of feed rows for paging. The published order is followed by the
# hidden survivor times, so rows that differ only in those still page
# deterministically.
FEED_ORDER = [
    "updated_at",
    "id",
    NATURE_ID,
    "county_id",
    "sub_county_id",
    "ward_id",
    "age_estimate",
    "gender",
    *HIDDEN_SURVIVOR,
]

# Largest set of report ids broadcast to filter child tables where they are read.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class FeedSources:
    """The four tables the data feed reads."""

    reports: DataFrame
    natures: DataFrame
    statuses: DataFrame
    survivors: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> "FeedSources":
        return cls(
            reports=tables["gbv_incident_reports"],
            natures=tables["gbv_nature_of_violences"],
            statuses=tables["gbv_survivor_statuses"],
            survivors=tables["gbv_survivors_datas"],
        )

    def with_reports(self, reports: DataFrame) -> "FeedSources":
        return replace(self, reports=reports)


def changed_reports(reports: DataFrame, cursor=DATA_CURSOR, until=None, where: Column | None = None) -> DataFrame:
    """Reports changed after ``cursor`` (and at or before ``until``), optionally filtered by ``where``."""
    changed = reports if cursor is None and until is None else changed_since(reports, cursor, "updated_at", until)
    return changed if where is None else changed.where(where)


def child_profiles(src: FeedSources, keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per report id: nature value counts, status value counts and survivor tuple counts.

    ``keys`` (a DataFrame with column ``id`` of proven small size) restricts
    the child tables to those reports before anything is shuffled.
    """
    nat = src.natures.select("case_id", NATURE_ID)
    sta = src.statuses.select("case_id", STATUS_ID)
    sur = src.survivors.select(
        "case_id",
        *SURVIVOR_COLUMNS,
        F.col("created_at").alias(HIDDEN_SURVIVOR[0]),
        F.col("updated_at").alias(HIDDEN_SURVIVOR[1]),
    )
    if keys is not None:
        bounds = key_range(keys, "id")
        nat, sta, sur = (restrict_to_keys(d, "case_id", keys, "id", bounds) for d in (nat, sta, sur))
    natures = value_counts(nat, "case_id", [NATURE_ID], "nature_groups", sort=False)
    statuses = value_counts(sta, "case_id", [STATUS_ID], "status_groups")
    survivors = value_counts(sur, "case_id", SURVIVOR_COLUMNS + HIDDEN_SURVIVOR, "survivor_groups", count="d", sort=False)
    return tuple(d.withColumnRenamed("case_id", "id") for d in (natures, statuses, survivors))


def feed_groups(parents: DataFrame, src: FeedSources, keys: DataFrame | None = None) -> DataFrame:
    """Feed rows before flag casting: parent columns, survivor attributes and times, nature id, arrays, joined_rows."""
    natures, statuses, survivors = child_profiles(src, keys)
    joined = (
        parents.join(natures, "id", "left")
        .join(statuses, "id", "left")
        .join(survivors, "id", "left")
        .withColumn("_n", F.explode_outer("nature_groups"))
        .withColumn("_s", F.explode_outer("survivor_groups"))
    )
    n = F.coalesce(F.col("_n.n"), F.lit(1))
    d = F.coalesce(F.col("_s.d"), F.lit(1))
    s = F.greatest(F.coalesce(F.col("status_groups_rows"), F.lit(0)), F.lit(1))
    nature = F.col(f"_n.{NATURE_ID}")
    natures_arr = F.when(is_truthy_id(nature), F.array_repeat(nature, (n * d * s).cast("int"))).otherwise(empty_ids())
    statuses_arr = repeat_counts(F.col("status_groups"), STATUS_ID, "n", n * d)
    return joined.select(
        *[F.col(c) for c in parents.columns],
        *[F.col(f"_s.{c}").alias(c) for c in SURVIVOR_COLUMNS + HIDDEN_SURVIVOR],
        nature.alias(NATURE_ID),
        natures_arr.alias("nature_of_violences"),
        statuses_arr.alias("survivor_statuses"),
        (n * d * s).alias("joined_rows"),
    )


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Compute a small key set once: checkpointed under the shared folder, so every child table
    restricted by it reads the stored keys instead of recomputing them."""
    ensure_checkpoint_dir(keys.sparkSession)
    return keys.checkpoint(eager=True)


def bounded_keys(parents: DataFrame, bound: int | None = None) -> DataFrame | None:
    """The parents' ids, materialised, when there are at most ``bound`` of them (default
    ``MAX_BROADCAST_KEYS``); else None."""
    limit = MAX_BROADCAST_KEYS if bound is None else bound
    if limit <= 0:
        return None
    keys = parents.select("id")
    return materialize_keys(keys) if count_at_most(keys, limit) is not None else None


def finish(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cast the flags and keep the published columns."""
    return cast_flags(rows).select(*FEED_COLUMNS, *(extra or []))


def feed_rows(parents: DataFrame, src: FeedSources, max_broadcast_keys: int | None = None) -> DataFrame:
    """Uncapped feed rows (flags still raw) of ``parents``.

    A parent set of at most ``max_broadcast_keys`` ids (default
    ``MAX_BROADCAST_KEYS``) is broadcast to filter the children where they
    are read; a larger one joins them through the shuffle on the report id.
    """
    return feed_groups(parents, src, bounded_keys(parents, max_broadcast_keys))


def _page_candidates(
    src: FeedSources, cursor, limit: int, until, where: Column | None, max_broadcast_keys: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Changed reports and, when ``limit`` is within the broadcast bound, the ``limit`` oldest of
    them as materialised (id, updated_at)."""
    parents = changed_reports(src.reports, cursor, until, where)
    bound = MAX_BROADCAST_KEYS if max_broadcast_keys is None else max_broadcast_keys
    if limit > bound:
        return parents, None
    return parents, materialize_keys(oldest_first(parents.select("id", "updated_at"), limit, ["updated_at", "id"]))


def _rows_of(src: FeedSources, parents: DataFrame, candidates: DataFrame | None) -> DataFrame:
    if candidates is None:
        return feed_groups(parents, src)
    keys = candidates.select("id")
    return feed_groups(restrict_to_keys(parents, "id", keys, "id", key_range(keys, "id")), src, keys)


def page_rows(
    src: FeedSources,
    cursor=DATA_CURSOR,
    limit: int = INCIDENT_CAP,
    until=None,
    where: Column | None = None,
    max_broadcast_keys: int | None = None,
) -> DataFrame:
    """Feed rows (flags still raw) of every report that can reach the first ``limit`` rows.

    Each report yields at least one row, so only the ``limit`` oldest
    changed reports can; their ids come from one top-k, are checkpointed,
    and restrict the child tables where they are read. A ``limit`` above the
    broadcast bound joins all changed reports through the shuffle instead.
    """
    return _rows_of(src, *_page_candidates(src, cursor, limit, until, where, max_broadcast_keys))


def incident_feed(
    src: FeedSources,
    cursor=DATA_CURSOR,
    limit: int | None = INCIDENT_CAP,
    with_ties: bool = False,
    until=None,
    where: Column | None = None,
    extra: list[str] | None = None,
    max_broadcast_keys: int | None = None,
) -> DataFrame:
    """The data feed of reports changed after ``cursor``.

    ``limit`` caps the page to the oldest rows in feed order (None: every
    row); ``with_ties`` widens a full page to every row sharing its last
    update time; ``until`` bounds update times from above; ``where`` filters
    reports before the cap (e.g. on consent); ``max_broadcast_keys`` bounds
    the report set that may be broadcast into the child scans.

    A widened page reuses the page's own rows when every report at or before
    the last update time is already among the page's candidate reports (the
    last candidate is newer, or there are fewer candidates than ``limit``);
    otherwise it is rebuilt for all reports up to that time.
    """
    if limit is None:
        parents = changed_reports(src.reports, cursor, until, where)
        return finish(feed_rows(parents, src, max_broadcast_keys), extra)
    parents, candidates = _page_candidates(src, cursor, limit, until, where, max_broadcast_keys)
    rows = _rows_of(src, parents, candidates)
    if with_ties:
        last = page_boundary(rows, limit, FEED_ORDER)
        if last is not None:
            if candidates is not None:
                seen = candidates.agg(F.count(F.lit(1)).alias("n"), F.max("updated_at").alias("m")).first()
                if seen["n"] < limit or seen["m"] > last:
                    return finish(rows.where(F.col("updated_at") <= ntz_literal(last)), extra)
            bound = last if until is None else min(last, as_cursor(until))
            return incident_feed(src, cursor, None, False, bound, where, extra, max_broadcast_keys)
    return finish(oldest_first(rows, limit, FEED_ORDER), extra)


def child_edited_reports(src: FeedSources, cursor=DATA_CURSOR) -> DataFrame:
    """Reports at or before ``cursor`` (or without an update time) with a child row changed after it.

    The cursor-based feed never selects these reports, although the rows it
    published for them are out of date.
    """
    edited = (
        changed_since(src.natures, cursor).select("case_id")
        .unionByName(changed_since(src.statuses, cursor).select("case_id"))
        .unionByName(changed_since(src.survivors, cursor).select("case_id"))
        .where(F.col("case_id").isNotNull())
        .distinct()
        .select(F.col("case_id").alias("id"))
    )
    stale = src.reports.where(F.col("updated_at").isNull() | (F.col("updated_at") <= ntz_literal(cursor)))
    return stale.join(edited, "id", "left_semi")


def child_edit_feed(src: FeedSources, cursor=DATA_CURSOR, max_broadcast_keys: int | None = None) -> DataFrame:
    """The current feed rows of every report that only a child-row edit after ``cursor`` changed."""
    return finish(feed_rows(child_edited_reports(src, cursor), src, max_broadcast_keys))


def incident_feed_parent_grain(
    src: FeedSources, cursor=DATA_CURSOR, until=None, max_broadcast_keys: int | None = None
) -> DataFrame:
    """One row per changed report and distinct survivor tuple, with each report's full child id lists.

    A report without survivors gives one row with NULL attributes. The
    arrays hold one element per link row (repeats kept), without 0 and NULL,
    ascending, and are the same on every row of a report.
    """
    parents = changed_reports(src.reports, cursor, until)
    keys = bounded_keys(parents, max_broadcast_keys)
    nat = src.natures.select("case_id", NATURE_ID)
    sta = src.statuses.select("case_id", STATUS_ID)
    sur = src.survivors.select("case_id", *SURVIVOR_COLUMNS)
    if keys is not None:
        bounds = key_range(keys, "id")
        nat, sta, sur = (restrict_to_keys(d, "case_id", keys, "id", bounds) for d in (nat, sta, sur))
    natures = value_counts(nat, "case_id", [NATURE_ID], "nature_groups").withColumnRenamed("case_id", "id")
    statuses = value_counts(sta, "case_id", [STATUS_ID], "status_groups").withColumnRenamed("case_id", "id")
    survivors = value_counts(sur, "case_id", SURVIVOR_COLUMNS, "survivor_groups", count="d", sort=False)
    joined = (
        parents.join(natures, "id", "left")
        .join(statuses, "id", "left")
        .join(survivors.withColumnRenamed("case_id", "id"), "id", "left")
        .withColumn("_s", F.explode_outer("survivor_groups"))
    )
    out = joined.select(
        *REPORT_COLUMNS,
        *[F.col(f"_s.{c}").alias(c) for c in SURVIVOR_COLUMNS],
        repeat_counts(F.col("nature_groups"), NATURE_ID, "n").alias("nature_of_violences"),
        repeat_counts(F.col("status_groups"), STATUS_ID, "n").alias("survivor_statuses"),
    )
    return cast_flags(out)


def group_to_grain(src: FeedSources, cursor=DATA_CURSOR) -> DataFrame:
    """Feed groups of changed reports with the number of joined rows in each."""
    rows = feed_rows(changed_reports(src.reports, cursor), src)
    return rows.select("id", *SURVIVOR_COLUMNS, NATURE_ID, "joined_rows")


def report_fanout(reports: DataFrame, src: FeedSources) -> DataFrame:
    """Per report: joined_rows = max(n,1)*max(s,1)*max(v,1) and feed_rows = its number of feed groups.

    n, s and v count nature links, status links and survivor rows; feed
    groups are distinct nature values times distinct survivor tuples (times
    included), each at least one. Only counts are computed, no arrays.
    """
    nat = (
        src.natures.where(F.col("case_id").isNotNull())
        .groupBy("case_id", NATURE_ID)
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("case_id")
        .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
    )
    sta = src.statuses.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(F.count(F.lit(1)).alias("s_rows"))
    sur = (
        src.survivors.where(F.col("case_id").isNotNull())
        .groupBy("case_id", *SURVIVOR_COLUMNS, "created_at", "updated_at")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("case_id")
        .agg(F.sum("c").alias("v_rows"), F.count(F.lit(1)).alias("v_tuples"))
    )
    joined = (
        reports.join(nat.withColumnRenamed("case_id", "id"), "id", "left")
        .join(sta.withColumnRenamed("case_id", "id"), "id", "left")
        .join(sur.withColumnRenamed("case_id", "id"), "id", "left")
    )

    def at_least_one(c: str) -> Column:
        return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1))

    return joined.withColumns(
        {
            "joined_rows": at_least_one("n_rows") * at_least_one("s_rows") * at_least_one("v_rows"),
            "feed_rows": at_least_one("n_values") * at_least_one("v_tuples"),
        }
    ).drop("n_rows", "n_values", "s_rows", "v_rows", "v_tuples")


def left_join_attributes(reports: DataFrame, survivors: DataFrame) -> DataFrame:
    """Every report with each of its survivor rows; a report without survivors keeps one NULL row."""
    attrs = survivors.where(F.col("case_id").isNotNull()).select(
        F.col("case_id").alias("id"), F.col("id").alias("survivor_id"), *SURVIVOR_COLUMNS
    )
    return reports.select("id", "updated_at").join(attrs, "id", "left")


def left_join_fanout(reports: DataFrame, natures: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per report, every pairing of a nature link with a status link; a side without rows gives one NULL.

    Both joins are on the report id, so all three inputs are shuffled once
    on it and the second join reuses the first one's partitioning.
    """
    nat = natures.where(F.col("case_id").isNotNull()).select(F.col("case_id").alias("id"), NATURE_ID)
    sta = statuses.where(F.col("case_id").isNotNull()).select(F.col("case_id").alias("id"), STATUS_ID)
    return reports.select("id").join(nat, "id", "left").join(sta, "id", "left")


def feed_records(rows: DataFrame) -> DataFrame:
    """Each feed row as one JSON record, keyed by id and nature id."""
    return rows.select("id", NATURE_ID, json_object(*FEED_COLUMNS).alias("record"))


# Jobs over a landing folder, with the feed's default parameters.


def run_incident_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_feed(FeedSources.from_tables(Tables(spark, tables_dir)))


def run_incident_feed_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_feed(FeedSources.from_tables(Tables(spark, tables_dir)), limit=None)


def run_incident_feed_consented(spark: SparkSession, tables_dir: str) -> DataFrame:
    consent = F.col("client_consent_share_data").eqNullSafe(F.lit("yes"))
    return incident_feed(FeedSources.from_tables(Tables(spark, tables_dir)), where=consent)


def run_incident_feed_backfill(spark: SparkSession, tables_dir: str, start="2022-01-01", end="2022-07-01") -> DataFrame:
    return incident_feed(FeedSources.from_tables(Tables(spark, tables_dir)), cursor=start, until=end, limit=None)


def run_child_edit_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return child_edit_feed(FeedSources.from_tables(Tables(spark, tables_dir)))


def run_incident_feed_parent_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_feed_parent_grain(FeedSources.from_tables(Tables(spark, tables_dir)))


def run_incident_feed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_records(incident_feed(FeedSources.from_tables(Tables(spark, tables_dir)), limit=None))


def run_group_to_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_to_grain(FeedSources.from_tables(Tables(spark, tables_dir)))


def run_left_join_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return left_join_attributes(t["gbv_incident_reports"], t["gbv_survivors_datas"])


def run_left_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return left_join_fanout(t["gbv_incident_reports"], t["gbv_nature_of_violences"], t["gbv_survivor_statuses"])
