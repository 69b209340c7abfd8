"""Joins, roll-ups and nesting of child rows.

Children are pre-aggregated to one row per parent key before they meet the
parent: a two-level aggregation first counts each distinct child value per
key (partial aggregation runs map-side, so a hot key is combined before the
shuffle), then gathers the few distinct values of a key into one array. The
result is hash-partitioned on the key, which is what the join with the
parent needs, so the join adds no further shuffle of the child side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, key: str, values: list[str], name: str, count: str = "n", sort: bool = True) -> DataFrame:
    """Per non-NULL ``key``: array ``name`` of structs (values..., count), one per distinct value tuple.

    NULL values form their own tuple. With ``sort`` the array is ascending by
    the value fields, NULL first. Also returns the total row count as
    ``{name}_rows``.
    """
    counted = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, *values)
        .agg(F.count(F.lit(1)).alias(count))
    )
    gathered = F.collect_list(F.struct(*values, count))
    return counted.groupBy(key).agg(
        (F.array_sort(gathered) if sort else gathered).alias(name),
        F.sum(count).alias(f"{name}_rows"),
    )


def key_range(keys: DataFrame, keys_col: str) -> tuple | None:
    """(min, max) of a small key set, or None when it is empty."""
    row = keys.agg(F.min(keys_col).alias("lo"), F.max(keys_col).alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def restrict_to_keys(df: DataFrame, key: str, keys: DataFrame, keys_col: str, bounds: tuple | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``; ``keys`` must have a proven small size.

    The keys are broadcast, so the large side is filtered where it is read
    and never shuffled for the filter. ``bounds`` (the keys' min and max)
    adds a literal range that the Parquet scan can use to skip row groups.
    """
    small = keys.select(F.col(keys_col).alias(key)).distinct()
    if bounds is not None:
        df = df.where(F.col(key).between(F.lit(bounds[0]), F.lit(bounds[1])))
    return df.join(F.broadcast(small), key, "left_semi")


def nest_children(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_key: str,
    name: str,
    fields: list[str | Column],
    order: list[str],
) -> DataFrame:
    """Each parent with ``name``: its matching child rows as structs of ``fields``, ordered by ``order``.

    A parent without children gets []; children without a parent are
    dropped. ``order`` lists child columns compared ascending, NULL first.
    """
    sort_key = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)])
    items = child.where(F.col(child_key).isNotNull()).select(
        F.col(child_key).alias("_parent"),
        F.struct(sort_key.alias("k"), F.struct(*fields).alias("v")).alias("_item"),
    )
    nested = items.groupBy("_parent").agg(F.array_sort(F.collect_list("_item")).alias("_items"))
    joined = parent.join(nested, parent[parent_key] == nested["_parent"], "left")
    child_type = items.schema["_item"].dataType["v"].dataType.simpleString()
    out = F.coalesce(F.transform("_items", lambda x: x["v"]), F.array().cast(f"array<{child_type}>"))
    return joined.select(*[parent[c] for c in parent.columns], out.alias(name))
