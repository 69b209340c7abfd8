"""Column functions and small helpers: flags, cursors, page boundaries."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deltafeed.functions.arrays import compact, repeat_counts
from deltafeed.functions.flags import yes_flag
from deltafeed.functions.time import as_cursor


def test_yes_flag_is_exact_and_never_null(spark):
    values = ["yes", "Yes", "YES", " yes", "yes ", "", "1", "no", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(yes_flag("v")).collect()]
    assert got == [True, False, False, False, False, False, False, False, False]


def test_cursor_parsing_keeps_microseconds_and_rejects_junk():
    assert as_cursor("2024-01-01T01:02:03.456789Z") == datetime(2024, 1, 1, 1, 2, 3, 456789)
    assert as_cursor("2021-01-01") == datetime(2021, 1, 1)
    with pytest.raises(ValueError):
        as_cursor("not a date")
    with pytest.raises(TypeError):
        as_cursor(None)


def test_compact_and_repeat_counts(spark):
    df = spark.createDataFrame(
        [([1, 0, None, 3],)], "a array<bigint>"
    ).withColumn("g", F.array(F.struct(F.lit(None).cast("bigint").alias("v"), F.lit(2).alias("n")),
                              F.struct(F.lit(0).cast("bigint").alias("v"), F.lit(1).alias("n")),
                              F.struct(F.lit(4).cast("bigint").alias("v"), F.lit(3).alias("n"))))
    row = df.select(
        compact(F.col("a")).alias("c"),
        repeat_counts(F.col("g"), "v", "n").alias("kept"),
        repeat_counts(F.col("g"), "v", "n", drop_falsy=False).alias("all"),
        repeat_counts(F.lit(None).cast("array<struct<v:bigint,n:int>>"), "v", "n").alias("none"),
    ).first()
    assert row["c"] == [1, 3]
    assert row["kept"] == [4, 4, 4]
    assert row["all"] == [None, None, 0, 4, 4, 4]
    assert row["none"] == []


def brute_pages(counts, cap):
    """The page of each timestamp, by walking the timestamps one at a time."""
    pages, page, fill = [], 1, 0
    for c in counts:
        pages.append(page)
        fill += c
        if fill >= cap:
            page, fill = page + 1, 0
    return pages
