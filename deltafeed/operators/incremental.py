"""Change selection and paging.

A cursor selects rows whose update time is strictly after it; a NULL update
time never qualifies. Pages take the oldest changes first in a total order.
The boundary of a tie-complete page is found with a distributed top-k and
applied as a literal, so it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deltafeed.functions.time import ntz_literal


def changed_since(df: DataFrame, cursor, ts: str = "updated_at", until=None) -> DataFrame:
    """Rows with ``cursor < ts`` (and ``ts <= until`` when given)."""
    cond = F.col(ts).isNotNull() if cursor is None else F.col(ts) > ntz_literal(cursor)
    if until is not None:
        cond = cond & (F.col(ts) <= ntz_literal(until))
    return df.where(cond)


def _order(columns: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in columns]


def oldest_first(df: DataFrame, limit: int | None, order: list[str | Column]) -> DataFrame:
    """The first ``limit`` rows in ``order`` (all rows, unsorted, when ``limit`` is None).

    Spark plans this as a TakeOrderedAndProject: each partition keeps its own
    top ``limit`` rows and a single task merges those, so the work is bounded
    by partitions times ``limit`` whatever the table size.
    """
    return df if limit is None else df.orderBy(*_order(order)).limit(limit)


def page_boundary(df: DataFrame, limit: int, order: list[str | Column], ts: str = "updated_at") -> datetime | None:
    """The ``ts`` of the ``limit``-th row in ``order``, or None when fewer rows exist.

    ``order`` must start with ``ts``. Only the bounded top-k reaches the
    driver, as one aggregated row.
    """
    top = oldest_first(df, limit, order)
    row = top.agg(F.count(F.lit(1)).alias("n"), F.max(ts).alias("last")).first()
    return row["last"] if row["n"] >= limit else None


def page_with_ties(df: DataFrame, limit: int, order: list[str | Column], ts: str = "updated_at") -> DataFrame:
    """The first ``limit`` rows plus every further row sharing the last row's ``ts``.

    No qualifying row outside the page has ``ts`` at or before the page's
    greatest, so a cursor set to that value loses nothing.
    """
    last = page_boundary(df, limit, order, ts)
    return df if last is None else df.where(F.col(ts) <= ntz_literal(last))


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[str | Column],
    k: int,
    salt_buckets: int = 16,
    salt_on: list[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``; ``order`` must be total.

    A single hot group is first split over ``salt_buckets`` salted
    sub-groups, each keeping its own top ``k``; the final ranking per group
    then sees at most ``salt_buckets * k`` rows, however large the group.
    """
    salt_cols = salt_on or [c for c in order if isinstance(c, str)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*_order(order))
    local = salted.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= k)
    final = Window.partitionBy(*group).orderBy(*_order(order))
    return (
        local.withColumn("_rank", F.row_number().over(final))
        .where(F.col("_rank") <= k)
        .drop("_salt", "_rank")
    )


def count_at_most(df: DataFrame, bound: int) -> int | None:
    """Row count of ``df`` when it is at most ``bound``, else None.

    A plain count: every partition counts its own rows and only those
    partial counts meet in one task, so the check costs one pruned scan and
    never funnels rows through a single partition. It proves a size bound
    before anything is broadcast.
    """
    n = df.count()
    return n if n <= bound else None
