"""Neighbouring rows in a key's timeline, runs of equal values, and exact medians, none of them in one task per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, key: str, at: str, value: Column, name: str, following: bool = False) -> DataFrame:
    """``rows`` with ``name``: ``value`` of the row before it in the key's order of ``at``, or of the one ``following`` it.

    It is NULL at the end of the timeline. ``value`` must not be NULL (wrap it in
    a struct if it can be), and a key has one row per time ``at``.

    Neighbours are looked up inside a month. Only one row per month is compared
    across months, so a key with very many rows is spread over many tasks.
    """
    shift, nearest = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    dated = rows.withColumn("_month", F.trunc(F.col(at).cast("date"), "month")).withColumn("_value", value)
    months = dated.groupBy(key, "_month").agg(nearest("_value", at).alias("_edge"))
    months = months.select(key, "_month", shift("_edge").over(Window.partitionBy(key).orderBy("_month")).alias("_outside"))
    inside = shift("_value").over(Window.partitionBy(key, "_month").orderBy(at))
    return (
        dated.withColumn("_inside", inside)
        .join(months, [key, "_month"], "inner")
        .withColumn(name, F.coalesce("_inside", "_outside"))
        .drop("_month", "_value", "_inside", "_outside")
    )


def runs(rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """The first row of each longest run of rows of a key with equal ``value`` (NULL equals NULL).

    ``ends`` is the time ``at`` of the key's next run, NULL for its last one.
    """
    before = with_neighbour(rows, key, at, F.struct(F.col(value).alias("value")), "_before")
    firsts = before.where(F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col(value))).drop("_before")
    return with_neighbour(firsts, key, at, F.col(at), "ends", following=True)


def medians(rows: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """(*keys, median): the exact median of a whole number in each group, the mean of the middle two if there are two.

    Values are counted, and the counts are summed up by bins of ``width`` values.
    Only the bins that hold the middle are then looked into, so a task sees a
    group's bins or one bin's values, but never a group's rows. NULL keys form groups.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bin", F.floor(F.col(value) / F.lit(width)))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = (
        counts.groupBy(*keys, "_bin")
        .agg(F.sum("_n").alias("_size"))
        .select(*keys, "_bin", (F.sum("_size").over(upto) - F.col("_size")).alias("_before"), "_size", F.sum("_size").over(group).alias("_all"))
        .withColumn("_low", F.expr("(_all + 1) div 2"))
        .withColumn("_high", F.expr("_all div 2 + 1"))
        .where((F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_size") >= F.col("_low")))
    )
    names = [*keys, "_bin"]
    middle = bins.select(*[F.col(c).alias(f"_m{i}") for i, c in enumerate(names)], "_before", "_low", "_high")
    same = [F.col(c).eqNullSafe(F.col(f"_m{i}")) for i, c in enumerate(names)]
    here = Window.partitionBy(*names).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("_before") + F.sum("_n").over(here)
    placed = counts.join(middle, same, "inner").withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)

    def at_place(place: str) -> Column:
        return F.max(F.when(F.col(place).between(F.col("_first"), F.col("_last")), F.col(value)))

    return placed.groupBy(*keys).agg(((at_place("_low") + at_place("_high")) / 2).alias("median"))
