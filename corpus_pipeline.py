"""From raw documents to packed training windows.

Each stage takes the documents that the stage before it kept. All but the last
return documents with the same columns; results are written as Parquet between
the stages, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deltafeed.llm import near_duplicates, quality_rules, source_mixing, weak_labels, window_packing
from deltafeed.llm.staging import staged


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(spark, docs)


def classifier_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier calls bad."""
    return weak_labels.keep_good_documents(spark, docs)


def duplicates_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_duplicates(spark, docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its target weight."""
    return source_mixing.mix_documents(spark, docs)


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows."""
    return window_packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_stage),
    ("quality classifier", classifier_stage),
    ("near duplicates", duplicates_stage),
    ("source mixing", mixing_stage),
    ("window packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
