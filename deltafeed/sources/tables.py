"""Landed source tables, read with declared schemas.

A landing folder holds one Parquet file or folder per table, named after the
table. Each table is read with its declared schema; a file whose columns or
types differ is refused instead of being read with silent NULLs or casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deltafeed.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A landed file does not carry the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_landed(spark: SparkSession, path: str, schema: T.StructType, verify: bool = True) -> DataFrame:
    """Read one landed Parquet table with ``schema``, in declared column order."""
    if verify:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class Tables:
    """The landed tables of one site, read lazily and at most once each.

    A table's file listing is fixed when it is first read, so every query
    built from one ``Tables`` sees the same files: one snapshot of the
    landing for the whole job.
    """

    def __init__(self, spark: SparkSession, folder: str, verify: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.verify = verify
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_landed(self.spark, self.path(name), SCHEMAS[name], self.verify)
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self._frames or self.exists(name)


def stream_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """The folder and file-name pattern under which a file stream finds a landed table, be it one file or a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
    landed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if landed.getFileStatus(path).isDirectory():
        return path.toString(), "*.parquet"
    return folder, f"{table}.parquet"
