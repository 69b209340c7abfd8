"""Versions of a keyed row: newest per key, upserts, dated history, comparison with the source, late arrivals.

Newest means greatest update time with NULL lowest, then the later landing,
then the greater row, so that the choice never depends on the input's order.
Picking the newest is one aggregation per key with ``max_by``; its partial
aggregation runs map-side, so a key with very many versions is reduced
before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(updated_at: str = "updated_at", *later: str | Column) -> Column:
    """Ordering key of a version: updated time (NULL lowest), then each of ``later``."""
    ts = F.col(updated_at)
    parts = [ts.isNotNull().alias("_has_ts"), ts.alias("_ts")]
    parts += [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(later)]
    return F.struct(*parts)


def newest_per_key(df: DataFrame, key: str, order: Column, columns: list[str]) -> DataFrame:
    """One row per ``key``: ``columns`` of the row with the greatest ``order``."""
    return df.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct(order, F.struct(*columns))).alias("_v")).select("_v.*")


def latest_versions(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Newest landed version per key plus ``versions``, the number of distinct rows of the key.

    Exact repeats are removed first (they count once); the newest is the
    greatest (updated_at, landed_at).
    """
    distinct = changes.select(*columns).distinct()
    order = version_order("updated_at", "landed_at")
    return (
        distinct.groupBy(key)
        .agg(F.max_by(F.struct(*columns), F.struct(order, F.struct(*columns))).alias("_v"), F.count(F.lit(1)).cast("int").alias("versions"))
        .select("_v.*", "versions")
    )


def _all_versions(current: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Current rows and landed versions together; the current rows have no landing time."""
    base = current.select(*columns, F.lit(False).alias("_landed"), F.lit(None).cast("timestamp_ntz").alias("_landed_at"))
    landed = changes.select(*columns, F.lit(True).alias("_landed"), F.col("landed_at").alias("_landed_at"))
    return base.unionByName(landed)


def merge_versions(current: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Upsert: per key, the newest of the current row and every landed version.

    On equal update times a landed version beats the current row, and the
    later landing beats the earlier.
    """
    order = version_order("updated_at", "_landed", "_landed_at")
    return newest_per_key(_all_versions(current, changes, columns), key, order, columns)


def _one_per_time(versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    order = F.struct("_landed", "_landed_at", F.struct(*columns))
    return versions.groupBy(key, "updated_at").agg(F.max_by(F.struct(*columns), order).alias("_v")).select("_v.*")


def distinct_versions(current: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The versions of ``dated_versions``, without the time until which they were valid."""
    return _one_per_time(_all_versions(current, changes, columns).where(F.col("updated_at").isNotNull()), key, columns)


def dated_versions(current: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every version of every key with ``valid_to``, the update time of the version after it.

    ``columns`` include ``updated_at``. Versions without an update time have no
    place in time and are left out. Of versions that share their update time,
    one is kept: a landed one before the current row, then the latest landing,
    then the greatest row. ``valid_to`` is NULL for the newest version.

    A key's history is split into months. The next version is looked up inside
    a month, and only the first update time of each month is compared across
    months, so a key with very many versions is spread over many tasks.
    """
    month = F.trunc(F.col("updated_at").cast("date"), "month")
    versions = _all_versions(current, changes, columns).where(F.col("updated_at").isNotNull())
    kept = _one_per_time(versions, key, columns).withColumn("_month", month)
    later = Window.partitionBy(key).orderBy("_month")
    months = (
        versions.groupBy(key, month.alias("_month"))
        .agg(F.min("updated_at").alias("_first"))
        .select(key, "_month", F.lead("_first").over(later).alias("_next_month"))
    )
    following = F.lead("updated_at").over(Window.partitionBy(key, "_month").orderBy("updated_at"))
    return (
        kept.withColumn("_following", following)
        .join(months, [key, "_month"], "inner")
        .select(*columns, F.coalesce("_following", "_next_month").alias("valid_to"))
    )


def compare_with_source(source: DataFrame, landed: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys on which a source table and the newest landed versions disagree.

    ``source`` has one row per ``key``. A key's landed copy is its version with
    the greatest (updated_at, landed_at), NULL lowest; several can tie, and a
    column only counts as differing if none of them holds the source's value.
    Returns (key, state, source_updated_at, landed_updated_at,
    differing_columns), where state is not_landed, not_in_source, landed_older,
    landed_newer or values_differ.

    The tied versions are compared column by column and reduced to one flag
    per column before the flags of a key meet.
    """
    order = version_order("updated_at", "landed_at")
    newest = landed.groupBy(key).agg(F.max(order).alias("_newest"))
    copies = landed.join(newest, key, "inner").where(order == F.col("_newest"))
    here = source.select(F.struct(*columns).alias("_source"), F.col(key))
    there = copies.select(F.struct(*columns).alias("_landed"), F.col(key))
    same = [F.max(F.col(f"_source.{c}").eqNullSafe(F.col(f"_landed.{c}"))).alias(f"_same{i}") for i, c in enumerate(columns)]
    compared = (
        here.join(there, key, "full_outer")
        .groupBy(key)
        .agg(
            F.max(F.col("_source").isNotNull()).alias("_in_source"),
            F.max(F.col("_landed").isNotNull()).alias("_in_landed"),
            F.max("_source.updated_at").alias("source_updated_at"),
            F.max("_landed.updated_at").alias("landed_updated_at"),
            *same,
        )
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_same{i}"), F.lit(c)) for i, c in enumerate(columns)]))
    both = F.col("_in_source") & F.col("_in_landed")
    source_at, landed_at = F.col("source_updated_at"), F.col("landed_updated_at")
    state = (
        F.when(~F.col("_in_landed"), "not_landed")
        .when(~F.col("_in_source"), "not_in_source")
        .when(source_at.eqNullSafe(landed_at), "values_differ")
        .when(landed_at.isNull() | (landed_at < source_at), "landed_older")
        .otherwise("landed_newer")
    )
    return compared.select(
        key,
        state.alias("state"),
        "source_updated_at",
        "landed_updated_at",
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("differing_columns"),
    ).where(~both | (F.size("differing_columns") > 0))


def late_arrivals(changes: DataFrame, key: str = "id", bucket: str = "day") -> DataFrame:
    """Versions that landed after a newer version of the same key.

    For each distinct (key, updated_at, landed_at) with an update time, the
    greatest update time among rows of the key that landed strictly earlier;
    kept when it is strictly greater. Rows are reduced to one per
    (key, landed_at) first. A key's history is then split into landing
    ``bucket``s (``date_trunc`` units): a window per (key, bucket) takes the
    running maximum inside a bucket, and a window over the key's bucket
    maxima carries the earlier buckets forward. A key with very many
    versions is therefore spread over many tasks, and its second window
    only sees one row per bucket.
    """
    per_landing = (
        changes.groupBy(key, "landed_at")
        .agg(F.max("updated_at").alias("_landed_max"))
        .withColumn("_bucket", F.date_trunc(bucket, F.col("landed_at").cast("timestamp")))
    )
    inside = Window.partitionBy(key, "_bucket").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    bucket_max = per_landing.groupBy(key, "_bucket").agg(F.max("_landed_max").alias("_bucket_max"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.withColumn("_carried", F.max("_bucket_max").over(before)).select(key, "_bucket", "_carried")
    prior = (
        per_landing.withColumn("_inside", F.max("_landed_max").over(inside))
        .join(carried, [key, "_bucket"], "inner")
        .select(key, "landed_at", F.greatest("_inside", "_carried").alias("newer_updated_at"))
    )
    versions = changes.where(F.col("updated_at").isNotNull()).select(key, "updated_at", "landed_at").distinct()
    return (
        versions.join(prior, [key, "landed_at"], "inner")
        .where(F.col("newer_updated_at") > F.col("updated_at"))
        .select(key, "updated_at", "landed_at", "newer_updated_at")
    )
