"""Survivors' consent and privacy: what a receiver must erase, and an anonymous release of consented cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.functions.arrays import empty_ids
from deltafeed.functions.time import ntz_literal
from deltafeed.operators.cursors import cursor_of
from deltafeed.plans.mart import linked_natures
from deltafeed.plans.versions import report_history
from deltafeed.presets import DEFAULT_CURSORS, SOURCE_NAME
from deltafeed.session import ensure_checkpoint_dir, run_dir
from deltafeed.sources.tables import Tables

CONSENT = "client_consent_share_data"

# Different reports that share the released values of a row, at least.
MIN_REPORTS = 10

# What a row tells, from most to least; a row is released at the first detail that enough reports share.
DETAILS = [
    ("month", ["county_id", "age_group", "gender"]),
    ("year", ["county_id", "age_group", "gender"]),
    ("year", ["county_id", "gender"]),
    ("year", ["gender"]),
]


def erasure_notices(current: DataFrame, changes: DataFrame, sent_after: datetime, sent_until: datetime) -> DataFrame:
    """(id, reason, last_sent_at, refused_since): reports that were sent and must be erased by the receiver.

    A version was sent if its update time lies after ``sent_after`` and not
    after ``sent_until``. Reasons, the first that applies: ``deleted`` at the
    source, consent ``withdrawn`` in the newest version, or ``never_given``.
    ``refused_since`` is the time of the first version after the last consenting
    one; it is NULL for deleted reports.

    One aggregation over the dated history decides everything, since a version's
    ``valid_to`` is the time of the version after it.
    """
    consents = F.coalesce(F.col(CONSENT) == "yes", F.lit(False))
    sent = (F.col("updated_at") > ntz_literal(sent_after)) & (F.col("updated_at") <= ntz_literal(sent_until))
    consented = F.max(F.when(consents, F.struct("updated_at", "valid_to")))
    reports = (
        report_history(current, changes)
        .groupBy("id")
        .agg(
            F.max(F.when(sent, F.col("updated_at"))).alias("last_sent_at"),
            F.min("updated_at").alias("_first"),
            consented.alias("_consented"),
        )
        .where(F.col("last_sent_at").isNotNull())
        .join(current.select("id", F.lit(True).alias("_exists")), "id", "left")
    )
    reason = (
        F.when(F.col("_exists").isNull(), "deleted")
        .when(F.col("_consented").isNull(), "never_given")
        .when(F.col("_consented.valid_to").isNotNull(), "withdrawn")
    )
    refused = F.when(F.col("_exists"), F.coalesce("_consented.valid_to", "_first"))
    return reports.select("id", reason.alias("reason"), "last_sent_at", refused.alias("refused_since")).where(F.col("reason").isNotNull())


def anonymous_cases(reports: DataFrame, survivors: DataFrame, natures: DataFrame, min_reports: int = MIN_REPORTS) -> DataFrame:
    """Survivors of consented reports, told in so little detail that ``min_reports`` reports share it.

    Rows are grouped by period, county, age group and gender. Groups with enough
    different reports are released; the others are grouped anew among themselves
    with less detail, and what is left at the end is withheld. Values that a
    row was not grouped by are NULL, and so are missing ones.
    """
    ensure_checkpoint_dir(reports.sparkSession)
    consented = reports.where(F.col(CONSENT) == "yes").select(F.col("id").alias("case_id"), "incident_date", "category_id")
    people = survivors.select(
        "case_id", "county_id", (F.floor(F.col("age_estimate") / 10) * 10).cast("int").alias("age_group"),
        F.nullif(F.lower(F.trim("gender")), F.lit("")).alias("gender"),
    )
    rest, released = consented.join(people, "case_id", "inner"), None
    for detail, (period, columns) in enumerate(DETAILS, 1):
        dated = rest.withColumn("period", F.trunc("incident_date", period))
        keys = ["period", *columns]
        sizes = dated.groupBy(*keys).agg(F.count_distinct("case_id").alias("_reports"))
        sizes = sizes.select("_reports", *[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)])
        same = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(keys)]
        grouped = dated.join(sizes, same, "inner").select(*dated.columns, "_reports").checkpoint()
        told = [F.col(c) if c in columns else F.lit(None).cast(people.schema[c].dataType).alias(c) for c in ("county_id", "age_group", "gender")]
        enough = grouped.where(F.col("_reports") >= min_reports).select("case_id", F.lit(detail).alias("detail"), "period", *told, "category_id")
        released = enough if released is None else released.unionByName(enough)
        rest = grouped.where(F.col("_reports") < min_reports).drop("period", "_reports")
    kinds = linked_natures(natures).withColumnRenamed("id", "case_id")
    return released.join(kinds, "case_id", "left").select(
        "detail", "period", "county_id", "age_group", "gender", "category_id",
        F.coalesce("nature_of_violences", empty_ids()).alias("nature_of_violences"),
    )


def write_release(cases: DataFrame, target: str) -> DataFrame:
    """Write the release to the new folder ``target`` and read it back.

    Rows are sorted by what they tell, so that their order does not give away
    which of them belong to one report or when they were entered.
    """
    cases.repartitionByRange(*cases.columns).sortWithinPartitions(*cases.columns).write.parquet(target)
    return cases.sparkSession.read.schema(cases.schema).parquet(target)


def run_erasure_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cursor = cursor_of(t["sync_receipts"], SOURCE_NAME, "data")
    return erasure_notices(t["gbv_incident_reports"], t["incident_report_changes"], DEFAULT_CURSORS["data"], cursor)


def run_anonymous_case_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cases = anonymous_cases(t["gbv_incident_reports"], t["gbv_survivors_datas"], t["gbv_nature_of_violences"])
    return write_release(cases, f"{run_dir(spark, 'anonymous_case_release')}/cases")
