"""Routine data quality checks for the raw zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, try_divide

from recordlake.functions.columns import ColumnOrName, as_column
from recordlake.functions.months import is_valid_month, year_text
from recordlake.functions.numbers import total
from recordlake.operators.frames import unpivot_columns, union_all
from recordlake.operators.outliers import outlier_summary
from recordlake.operators.periods import year_coverage
from recordlake.plans.lake import Lake
from recordlake.plans.schema import PRICE, SOURCE
from recordlake.sources.zones import write_and_read_back
from recordlake.workspace import pin

# Prices vary by year and increase with flat size, so they are compared within the same year and flat type.
PRICE_COHORT = ("year", "flat_type")


def with_year_text(raw: DataFrame) -> DataFrame:
    """Add ``year`` as the month's first four characters, so that unvalidated rows have a cohort too."""
    return raw.withColumn("year", year_text("month"))


def health_report(raw: DataFrame) -> DataFrame:
    """Return the checked and flagged counts for each ``section`` and ``item``.

    ``source`` flags rows without a valid month, ``year`` flags months with no rows, ``column`` flags nulls,
    and ``outlier`` flags prices outside their cohort's IQR fences. The first three sections share one scan.
    """
    null_aliases = {name: f"_nulls_{index}" for index, name in enumerate(raw.columns)}
    null_counts = (
        count_if(isnull(name)).alias(alias) for name, alias in null_aliases.items()
    )
    monthly = pin(
        raw.groupBy(SOURCE, "month").agg(count("*").alias("_n"), *null_counts)
    )
    sources = monthly.groupBy(SOURCE).agg(
        total("_n").alias("n"), total("_n", is_valid_month("month")).alias("n_good")
    )
    nulls = monthly.agg(
        total("_n").alias("_n"),
        *(total(alias).alias(name) for name, alias in null_aliases.items()),
    )
    years = year_coverage(monthly, "month")
    outliers = outlier_summary(
        with_year_text(raw), PRICE, PRICE_COHORT, ["year"]
    ).filter("is_total")
    sections = [
        _build_report_section("source", sources, SOURCE, "n", expr("n - n_good")),
        _build_report_section(
            "year",
            years,
            "year",
            "months_expected",
            expr("months_expected - months_present"),
        ),
        _build_report_section(
            "column",
            unpivot_columns(nulls, raw.columns, ["_n"]),
            "column_name",
            "_n",
            col("value"),
        ),
        _build_report_section("outlier", outliers, lit("all"), "n", col("n_outlier")),
    ]
    return union_all(sections).withColumn("share", try_divide("n_flagged", "n"))


def check_raw_zone(lake: Lake, output_folder: str) -> DataFrame:
    """Write the `health_report` for the raw zone without modifying the zone."""
    return write_and_read_back(health_report(lake.read("raw")), output_folder)


def _build_report_section(
    name: str, metrics: DataFrame, item: ColumnOrName, n: str, n_flagged: Column
) -> DataFrame:
    section = metrics.select(lit(name), as_column(item).cast("string"), n, n_flagged)
    return section.toDF("section", "item", "n", "n_flagged")
