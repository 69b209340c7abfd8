"""Where cases wait, and where incidents surge: status stays per desk and weekly counts per county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deltafeed.operators.timelines import medians, runs
from deltafeed.operators.versions import distinct_versions
from deltafeed.presets import REPORT_COLUMNS
from deltafeed.session import ensure_checkpoint_dir
from deltafeed.sources.tables import Tables

DAY_SECONDS = 86_400

# Weeks before a week whose mean is its baseline.
BASELINE_WEEKS = 8

# A surge has at least this many reports, and this many standard deviations (of a Poisson count) more than the baseline.
SURGE_REPORTS = 5
SURGE_DEVIATIONS = 3


def status_stays(current: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, tlc_id, status, updated_at, ends): each time a report entered a status, and when it left it.

    A stay belongs to the desk that the report had as it began. Spellings of a
    status that differ in case or outer spaces are one status.
    """
    status = F.nullif(F.lower(F.trim("status")), F.lit(""))
    versions = distinct_versions(current, changes, "id", REPORT_COLUMNS)
    return runs(versions.select("id", "tlc_id", "updated_at", status.alias("status")), "id", "updated_at", "status")


def status_stay_times(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Stays per desk and status: ended, still running and returned ones, and the median length of the ended in days.

    A stay is a return if its report had been in that status before, at any
    desk. Every stay that is not its report's first one in the status is
    therefore a return, and subtracting the first ones counts them.
    """
    ensure_checkpoint_dir(current.sparkSession)
    stays = status_stays(current, changes).checkpoint()
    firsts = stays.groupBy("id", "status").agg(F.min_by("tlc_id", "updated_at").alias("tlc_id"))
    seconds = F.unix_seconds(F.col("ends").cast("timestamp")) - F.unix_seconds(F.col("updated_at").cast("timestamp"))
    ended = stays.where(F.col("ends").isNotNull()).select("tlc_id", "status", seconds.alias("seconds"))
    group = ["tlc_id", "status"]
    counted = stays.groupBy(*group).agg(F.count("ends").alias("ended_stays"), F.count(F.lit(1)).alias("stays"))
    parts = (
        counted.unionByName(firsts.groupBy(*group).agg(F.count(F.lit(1)).alias("firsts")), allowMissingColumns=True)
        .unionByName(medians(ended, group, "seconds", DAY_SECONDS), allowMissingColumns=True)
    )
    total = {name: F.coalesce(F.sum(name), F.lit(0)) for name in ("ended_stays", "stays", "firsts")}
    return parts.groupBy(*group).agg(
        total["ended_stays"].alias("ended_stays"),
        (total["stays"] - total["ended_stays"]).alias("running_stays"),
        (total["stays"] - total["firsts"]).alias("returned_stays"),
        (F.max("median") / DAY_SECONDS).alias("median_days"),
    )


def weekly_surges(reports: DataFrame, survivors: DataFrame) -> DataFrame:
    """Reports per county and week, with the mean of the weeks before and whether the week is far above it.

    A report counts once in each county of its survivors, and under a NULL
    county if it has none. Weeks start on Monday; those without reports have no
    row but count as 0 in later baselines. The baseline is NULL until a county has
    been seen for ``BASELINE_WEEKS``. Later weeks never change earlier rows.

    Weeks are compared after counting, so a county is a few rows a year however
    many reports it has.
    """
    counties = survivors.where(F.col("case_id").isNotNull()).select(F.col("case_id").alias("id"), "county_id").distinct()
    week = F.trunc("incident_date", "week")
    weekly = (
        reports.where(F.col("incident_date").isNotNull())
        .select("id", week.alias("week"))
        .join(counties, "id", "left")
        .groupBy("county_id", "week")
        .agg(F.count(F.lit(1)).alias("reports"))
        .withColumn("_week", F.expr("datediff(week, DATE '1970-01-05') div 7"))
    )
    county = Window.partitionBy("county_id")
    recent = F.coalesce(F.sum("reports").over(county.orderBy("_week").rangeBetween(-BASELINE_WEEKS, -1)), F.lit(0))
    seen_long = F.col("_week") - F.min("_week").over(county) >= BASELINE_WEEKS
    baseline = F.col("baseline")
    surge = (F.col("reports") >= SURGE_REPORTS) & (F.col("reports") > baseline + SURGE_DEVIATIONS * F.sqrt(baseline))
    return weekly.withColumn("baseline", F.when(seen_long, recent / BASELINE_WEEKS)).select(
        "county_id", "week", "reports", "baseline", (baseline.isNotNull() & F.coalesce(surge, F.lit(False))).alias("surge")
    )


def run_status_stay_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status_stay_times(t["gbv_incident_reports"], t["incident_report_changes"])


def run_weekly_surge_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weekly_surges(t["gbv_incident_reports"], t["gbv_survivors_datas"])
