"""Results that several later steps read, written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deltafeed.session import run_dir


def staged(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet under ``spark.checkpoint.dir`` and read them back.

    Later steps then start from the files, also after an executor is lost.
    """
    path = run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
