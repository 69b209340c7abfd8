"""Child id arrays built from value counts.

Arrays are built from (value, count) pairs rather than by collecting every
row, so a report with many repeated links costs one pair per distinct value
in the aggregation and the repeats are produced only in the output row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_ids() -> Column:
    return F.array().cast("array<bigint>")


def is_truthy_id(x: Column) -> Column:
    """An id survives compaction unless it is NULL or 0."""
    return x.isNotNull() & (x != 0)


def compact(arr: Column) -> Column:
    """Drop NULL and 0 elements from an id array."""
    return F.filter(arr, is_truthy_id)


def repeat_counts(groups: Column, value: str, count: str, times: Column | int = 1, drop_falsy: bool = True) -> Column:
    """Array holding each group's ``value`` ``count * times`` times, in group order.

    ``groups`` is an array of structs with fields ``value`` and ``count``;
    sorted groups give a sorted array. A NULL ``groups`` gives [].
    """
    factor = F.lit(times) if isinstance(times, int) else times
    kept = F.filter(groups, lambda g: is_truthy_id(g[value])) if drop_falsy else groups
    repeated = F.transform(kept, lambda g: F.array_repeat(g[value], (g[count] * factor).cast("int")))
    return F.coalesce(F.flatten(repeated), empty_ids())
