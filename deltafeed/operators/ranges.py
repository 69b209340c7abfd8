"""Points matched with the ranges that hold them.

Ranges may overlap and be open on either side. They are cut into bins of
equal width over the span of the points, so points and ranges meet in a
join on the bin instead of comparing every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bins that the points' span is cut into, and so the most copies of one range.
BINS = 1024


def ranges_holding(points: DataFrame, point: str, ranges: DataFrame, low: str, high: str, key: str, name: str) -> DataFrame:
    """(``point``, ``name``): the ascending ``key``s of all ranges with low <= point <= high.

    One row per distinct point that some range holds. Both bounds are
    inclusive whole numbers, and a NULL bound is open. A NULL point lies in no
    range.
    """
    distinct = points.select(F.col(point).cast("bigint").alias("_at")).where(F.col("_at").isNotNull()).distinct()
    span = distinct.agg(F.min("_at").alias("lo"), F.max("_at").alias("hi")).first()
    lo, hi = (0, 0) if span["lo"] is None else (span["lo"], span["hi"])
    width = (hi - lo) // BINS + 1

    def bin_of(value):
        return F.floor((value - F.lit(lo)) / F.lit(width)).cast("int")

    first, last = F.greatest(F.col(low), F.lit(lo)), F.least(F.col(high), F.lit(hi))
    pieces = ranges.where(first <= last).select(
        F.col(key).alias("_key"),
        first.alias("_first"),
        last.alias("_last"),
        F.explode(F.sequence(bin_of(first), bin_of(last))).alias("_bin"),
    )
    return (
        distinct.withColumn("_bin", bin_of(F.col("_at")))
        .join(pieces, "_bin", "inner")
        .where(F.col("_at").between(F.col("_first"), F.col("_last")))
        .groupBy("_at")
        .agg(F.array_sort(F.collect_list("_key")).alias(name))
        .select(F.col("_at").cast(points.schema[point].dataType).alias(point), name)
    )
