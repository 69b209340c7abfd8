"""Reports and survivors for analysts: one readable table, and counts with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.functions.arrays import empty_ids, is_truthy_id
from deltafeed.functions.flags import cast_flags
from deltafeed.operators.ranges import ranges_holding
from deltafeed.presets import FLAG_COLUMNS, LOOKUP_REFERENCES, NATURE_ID, SURVIVOR_COLUMNS
from deltafeed.sources.tables import Tables

# Lookup tables whose readable name is not in the column ``name``.
NAME_COLUMNS = {"case_sub_categories": "sub_category_name", "sub_counties": "subcounty"}

# Lookup tables that land as tables of their own; the others are in lookup_entries.
OWN_TABLES = {"case_sub_categories", "counties", "sub_counties"}


def lookup_names(tables: Tables, lookup: str) -> DataFrame:
    """(id, name) of one lookup table."""
    if lookup in OWN_TABLES:
        rows = tables[lookup]
    else:
        rows = tables["lookup_entries"].where(F.col("table_name") == lookup)
    return rows.select("id", F.col(NAME_COLUMNS.get(lookup, "name")).alias("name"))


def resolve_ids(rows: DataFrame, tables: Tables, references: dict[str, str]) -> DataFrame:
    """``rows`` with each id column X_id of ``references`` replaced by X, the name behind it.

    ``references`` maps the id column to its lookup table. The name is NULL if
    the id is NULL or has no lookup row. Each lookup is a plain join on its id,
    so Spark broadcasts those it measures to be small and shuffles the others.
    """
    for column, lookup in references.items():
        names = lookup_names(tables, lookup).select(
            F.col("id").alias(column), F.col("name").alias(column.removesuffix("_id"))
        )
        rows = rows.join(names, column, "left").drop(column)
    return rows


def linked_natures(natures: DataFrame) -> DataFrame:
    """(id, nature_of_violences): each report's linked ids, each once, without 0 and NULL, ascending."""
    return (
        natures.where(F.col("case_id").isNotNull() & is_truthy_id(F.col(NATURE_ID)))
        .select("case_id", NATURE_ID)
        .distinct()
        .groupBy(F.col("case_id").alias("id"))
        .agg(F.array_sort(F.collect_list(NATURE_ID)).alias("nature_of_violences"))
    )


def report_mart(tables: Tables) -> DataFrame:
    """One row per report and survivor, with names in place of ids.

    A report without survivors keeps one row. Reports, survivors and nature
    links meet on the report id first, while they only carry ids; the names
    are attached to the joined rows.
    """
    survivors = tables["gbv_survivors_datas"].where(F.col("case_id").isNotNull())
    brackets = ranges_holding(survivors, "age_estimate", tables["age_brackets"], "min", "max", "id", "age_bracket_ids")
    people = survivors.select(F.col("case_id").alias("id"), F.col("id").alias("survivor_id"), *SURVIVOR_COLUMNS)
    joined = (
        cast_flags(tables["gbv_incident_reports"])
        .join(people, "id", "left")
        .join(linked_natures(tables["gbv_nature_of_violences"]), "id", "left")
        .join(brackets, "age_estimate", "left")
        .withColumns({c: F.coalesce(c, empty_ids()) for c in ("nature_of_violences", "age_bracket_ids")})
    )
    references = {column: lookup for _, column, lookup in LOOKUP_REFERENCES}
    report_names = [c.removesuffix("_id") for table, c, _ in LOOKUP_REFERENCES if table == "gbv_incident_reports"]
    return resolve_ids(joined, tables, references).select(
        "id", "survivor_id", "incident_date", "status", "created_at", "updated_at", "tlc_id",
        *FLAG_COLUMNS, *report_names,
        "nature_of_violences", "age_estimate", "age_bracket_ids", "gender", "county", "sub_county", "ward_id",
    )


def _with_total(entries: Column, total: Column, none: Column) -> Column:
    """``entries``, or ``none`` if there are none, preceded by the entry that stands for all of them."""
    return F.concat(F.array(total), F.coalesce(entries, F.array(none)))


def violence_statistics(reports: DataFrame, survivors: DataFrame, natures: DataFrame) -> DataFrame:
    """Distinct reports and survivors by month, county and nature of violence, with every subtotal.

    A report belongs to each combination of its month, its survivors' counties
    and its natures of violence; missing values and nature 0 count under NULL.
    all_months, all_counties and all_natures mark rows that are not split by
    that column.

    Each report first gets its different counties and natures, plus one entry
    for all of them. Every combination then holds a report once, so plain sums
    replace distinct counts. Months are totalled last, from the few monthly
    rows, since a report has one month only. Report and survivor ids are keys.
    """
    counties = (
        survivors.where(F.col("case_id").isNotNull())
        .groupBy("case_id", "county_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("case_id").alias("id"))
        .agg(
            F.collect_list(F.struct("county_id", F.lit(False).alias("all_counties"), "n")).alias("_counties"),
            F.sum("n").alias("_survivors"),
        )
    )
    kinds = (
        natures.where(F.col("case_id").isNotNull())
        .select(F.col("case_id").alias("id"), F.nullif(F.col(NATURE_ID), F.lit(0)).alias(NATURE_ID))
        .distinct()
        .groupBy("id")
        .agg(F.collect_list(F.struct(NATURE_ID, F.lit(False).alias("all_natures"))).alias("_natures"))
    )
    nobody = F.lit(None).cast("bigint")

    def county(everywhere: bool, n: Column) -> Column:
        return F.struct(nobody.alias("county_id"), F.lit(everywhere).alias("all_counties"), n.alias("n"))

    def nature(every: bool) -> Column:
        return F.struct(nobody.alias(NATURE_ID), F.lit(every).alias("all_natures"))

    per_report = (
        reports.select("id", F.trunc("incident_date", "month").alias("month"))
        .join(counties, "id", "left")
        .join(kinds, "id", "left")
    )
    survivors_of_report = F.coalesce("_survivors", F.lit(0).cast("bigint"))
    combinations = per_report.select(
        "month",
        _with_total(F.col("_natures"), nature(True), nature(False)).alias("_natures"),
        F.inline(_with_total(F.col("_counties"), county(True, survivors_of_report), county(False, F.lit(0).cast("bigint")))),
    ).select("month", "county_id", "all_counties", "n", F.inline("_natures"))
    split = ["county_id", NATURE_ID, "all_counties", "all_natures"]
    monthly = combinations.groupBy("month", *split).agg(F.count(F.lit(1)).alias("reports"), F.sum("n").alias("survivors"))
    months = F.array(
        F.struct("month", F.lit(False).alias("all_months")),
        F.struct(F.lit(None).cast("date").alias("month"), F.lit(True).alias("all_months")),
    )
    return (
        monthly.select(*split, "reports", "survivors", F.inline(months))
        .groupBy("month", "county_id", NATURE_ID, "all_months", "all_counties", "all_natures")
        .agg(F.sum("reports").alias("reports"), F.sum("survivors").alias("survivors"))
    )


def run_report_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_mart(Tables(spark, tables_dir))


def run_violence_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return violence_statistics(t["gbv_incident_reports"], t["gbv_survivors_datas"], t["gbv_nature_of_violences"])
