"""Feed cursors from the log of completed deliveries.

A delivery counts toward a cursor only when its feed name is exactly the
feed's and its status is exactly 'ok'; the cursor is the greatest update
time such deliveries carried. A source with no counting delivery starts from
the feed's first-run default. Taking a maximum means a receipt that arrives
late or out of order never moves a cursor backwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deltafeed.functions.time import ntz_literal
from deltafeed.presets import DEFAULT_CURSORS, FEEDS


def _latest(feed: str) -> F.Column:
    counts = (F.col("feed") == F.lit(feed)) & (F.col("status") == F.lit("ok"))
    return F.max(F.when(counts, F.col("max_updated_at")))


def latest_per_source(receipts: DataFrame, feeds=FEEDS) -> DataFrame:
    """One row per source with the newest counted update time of each feed (NULL when none).

    A single aggregation on the source with map-side partial maxima.
    """
    return receipts.groupBy("source").agg(*[_latest(f).alias(f) for f in feeds])


def with_defaults(latest: DataFrame, defaults: dict = DEFAULT_CURSORS, feeds=FEEDS) -> DataFrame:
    """Unpivot per-source maxima into (source, feed, cursor, is_default)."""
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feed"),
                F.coalesce(F.col(f), ntz_literal(defaults[f])).alias("cursor"),
                F.col(f).isNull().alias("is_default"),
            )
            for f in feeds
        ]
    )
    return latest.select("source", F.inline(entries))


def feed_cursors(receipts: DataFrame, defaults: dict = DEFAULT_CURSORS, feeds=FEEDS) -> DataFrame:
    """(source, feed, cursor, is_default) for every source seen in ``receipts`` and every feed."""
    return with_defaults(latest_per_source(receipts, feeds), defaults, feeds)


def cursor_of(receipts: DataFrame, source: str, feed: str, defaults: dict = DEFAULT_CURSORS) -> datetime:
    """The cursor of one source and feed, as a driver value for use as a literal."""
    row = receipts.where(F.col("source") == F.lit(source)).agg(_latest(feed).alias("c")).first()
    return row["c"] if row and row["c"] is not None else defaults[feed]
