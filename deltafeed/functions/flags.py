"""Yes/no flags published as booleans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deltafeed.presets import FLAG_COLUMNS


def yes_flag(column: str | Column) -> Column:
    """True exactly when the raw value is the string 'yes'; never NULL.

    'Yes', ' yes', '1', '' and NULL all give false. A null-safe comparison
    avoids both the NULL of ``==`` and the lenient parsing of a boolean cast.
    """
    col = F.col(column) if isinstance(column, str) else column
    return col.eqNullSafe(F.lit("yes"))


def cast_flags(df: DataFrame, columns: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Replace each flag column with its boolean, in place and in one projection."""
    return df.withColumns({c: yes_flag(c) for c in columns})
