"""Audits of the resale identifier: data loss from collisions, stability, and digest reversibility.

``identified_df`` arguments are the output of `recordlake.plans.identifiers.with_resale_identifier`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    when,
)

from recordlake.functions.columns import all_not_null, literal_array
from recordlake.functions.digests import sha256_hex
from recordlake.functions.months import Period, year_of, year_text
from recordlake.functions.numbers import rounded_mean
from recordlake.functions.text import leading_digits, zero_pad
from recordlake.operators.frames import filter_by_period
from recordlake.operators.groups import aggregate_by_wide_key
from recordlake.operators.joins import attach_columns, attach_summary, join_summary
from recordlake.operators.ordering import with_row_index
from recordlake.operators.quantiles import mean_of_values, quantile, value_distribution
from recordlake.operators.sampling import sample_whole_groups
from recordlake.operators.skew import transform_with_skew_split
from recordlake.plans.cleaning import price_rank
from recordlake.plans.identifiers import identifier_parts, resale_identifier
from recordlake.plans.schema import (
    GROUP_MEAN,
    IDENTIFIER,
    NOTICE_ID,
    PRICE,
    PRICE_GROUP,
    RECORD_ID,
    SALE_KEY,
)
from recordlake.workspace import pin_columnar

# Columns the identifier omits, ordered from coarsest to finest granularity.
EXTENSION_COLUMNS = ("year", "town", "flat_type", "street_name", "storey_range")


def identifier_collisions(identified_df: DataFrame) -> DataFrame:
    """Return the sale count, distinct value counts, price range and retained record for each colliding identifier."""
    sales = identified_df.filter(isnotnull(IDENTIFIER)).withColumn(
        "year", year_text("month")
    )
    agg_exprs = (
        count("*").alias("n_rows"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        min_by(RECORD_ID, price_rank()).alias("kept_record_id"),
    )
    distinct_cols = {
        "n_years": "year",
        "n_towns": "town",
        "n_streets": "street_name",
        "n_flat_types": "flat_type",
    }

    def aggregate_with_collect_set(df: DataFrame) -> DataFrame:
        counts = (
            size(collect_set(col)).cast("bigint").alias(alias)
            for alias, col in distinct_cols.items()
        )
        return df.groupBy(IDENTIFIER).agg(*agg_exprs, *counts)

    def aggregate_with_count_distinct(df: DataFrame) -> DataFrame:
        # Compute distinct counts separately so their expanded rows use hash aggregation instead of sort aggregation.
        counts = df.groupBy(IDENTIFIER).agg(
            *(count_distinct(col).alias(alias) for alias, col in distinct_cols.items())
        )
        return df.groupBy(IDENTIFIER).agg(*agg_exprs).join(counts, IDENTIFIER)

    collisions = transform_with_skew_split(
        sales, [IDENTIFIER], aggregate_with_collect_set, aggregate_with_count_distinct
    ).filter("n_rows > 1")
    return collisions.select(
        IDENTIFIER, "n_rows", *distinct_cols, "min_price", "max_price", "kept_record_id"
    )


def identifier_extensions(
    identified_df: DataFrame, extensions: Sequence[str] = EXTENSION_COLUMNS
) -> DataFrame:
    """Count the sales that would be published if the identifier included the first N ``extensions``, for each N."""
    sales = identified_df.filter(isnotnull(IDENTIFIER)).withColumn(
        "year", year_text("month")
    )

    def count_keys(df: DataFrame) -> DataFrame:
        # Unlike grouping sets, explode preserves partitioning by identifier, so the exploded rows are not shuffled.
        exploded = df.withColumn(
            "n_added", explode(sequence(lit(0), lit(len(extensions))))
        )
        parts = (
            when(F.col("n_added") > index, F.col(name)).alias(name)
            for index, name in enumerate(extensions)
        )
        return (
            exploded.groupBy(IDENTIFIER, "n_added", *parts)
            .agg(count("*").alias("n"))
            .select("n_added", "n")
        )

    key_counts = transform_with_skew_split(
        sales, [IDENTIFIER], count_keys, count_keys, growth=len(extensions) + 1
    )
    summary = key_counts.groupBy("n_added").agg(
        F.sum("n").alias("n_sales"),
        count("*").alias("n_published"),
        F.max("n").alias("most_sharing_one"),
    )
    added_cols = array_join(
        F.slice(literal_array(extensions, "string"), 1, "n_added"), ","
    )
    return summary.select(
        added_cols.alias("added_columns"),
        "*",
        expr("n_published / n_sales AS published_share"),
    )


def dedup_bias(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare sale count, mean price and median price per year and flat type, before and after rows are removed."""
    cohort = ["year", "flat_type"]

    def compute_stats(sales: DataFrame, suffix: str) -> DataFrame:
        return (
            value_distribution(
                sales.withColumn("year", year_of("month")), cohort, PRICE
            )
            .groupBy(*cohort)
            .agg(
                F.sum("n_rows").alias(f"n_{suffix}"),
                mean_of_values().alias(f"mean_{suffix}"),
                quantile(0.5).alias(f"median_{suffix}"),
            )
        )

    joined = attach_columns(
        compute_stats(before, "before"), compute_stats(after, "after"), cohort
    ).fillna({"n_after": 0})
    return joined.selectExpr(
        *cohort,
        "n_before",
        "n_after",
        "n_after / n_before AS kept_ratio",
        "mean_before",
        "mean_after",
        "median_before",
        "median_after",
    )


def build_review_sheet(identified_df: DataFrame) -> DataFrame:
    """Return every sale with its identifier parts as separate columns, sorted by price group."""
    parts = identifier_parts()
    sheet = identified_df.select(
        RECORD_ID,
        *PRICE_GROUP,
        "block",
        PRICE,
        GROUP_MEAN,
        *(part.alias(name) for name, part in parts.items()),
        resale_identifier("-").alias("resale_identifier_validate"),
    )
    indexed_df = with_row_index(
        sheet,
        [*PRICE_GROUP, RECORD_ID],
        "sort_no",
        start=1,
        n_rows=identified_df.count(),
    )
    return indexed_df.select("sort_no", *sheet.columns)


def sample_price_groups(
    sales: DataFrame, period: Period, seed: int, n_groups: int = 1
) -> DataFrame:
    """Return all sales in randomly sampled price groups, with group size and mean, to verify the mean manually."""
    eligible = filter_by_period(sales, "month", period).filter(
        all_not_null(*PRICE_GROUP)
    )
    sample = sample_whole_groups(
        eligible.select(RECORD_ID, *PRICE_GROUP, PRICE), PRICE_GROUP, n_groups, seed
    )
    stats = sample.groupBy(*PRICE_GROUP).agg(
        count("*").alias("group_size"), rounded_mean(PRICE).alias(GROUP_MEAN)
    )
    return attach_summary(sample, stats, PRICE_GROUP)


def remapped_identifiers(
    raw: DataFrame, notices: DataFrame, period: Period
) -> DataFrame:
    """Return the registry sales whose identifier changes because ``notices`` shift their group's mean price."""
    registry_sales = raw.select(*SALE_KEY, PRICE, RECORD_ID)
    combined = registry_sales.unionByName(
        notices.select(*SALE_KEY, PRICE, NOTICE_ID), allowMissingColumns=True
    )
    eligible = filter_by_period(combined, "month", period).filter(
        all_not_null("town", "block")
    )
    sales = aggregate_by_wide_key(
        eligible,
        SALE_KEY,
        F.min(RECORD_ID).alias(RECORD_ID),
        F.max(when(isnotnull(RECORD_ID), F.col(PRICE))).alias("old"),
        F.max(PRICE).alias("new"),
        spread_by=[RECORD_ID, NOTICE_ID],
    )
    sales = pin_columnar(sales.select(RECORD_ID, *PRICE_GROUP, "block", "old", "new"))
    versions = ("old", "new")
    digits = sales.groupBy(*PRICE_GROUP).agg(
        *(leading_digits(rounded_mean(v)).alias(f"{v}_digits") for v in versions)
    )
    changed_groups = digits.filter("NOT old_digits <=> new_digits")
    return join_summary(
        sales.filter(isnotnull(RECORD_ID)), changed_groups, PRICE_GROUP
    ).select(
        RECORD_ID,
        *PRICE_GROUP,
        *(
            resale_identifier(avg_price_digits=F.col(f"{v}_digits")).alias(
                f"{v}_identifier"
            )
            for v in versions
        ),
    )


def recover_identifiers(hashed_df: DataFrame) -> DataFrame:
    """Try to brute-force each digest using only its published row, as an attacker could.

    The row exposes every identifier part except the two price digits, leaving 100 candidates. They are tried
    in order of distance from the leading digits of the row's own price, and hashing stops at the first match.
    """
    known_parts = {
        name: part
        for name, part in identifier_parts().items()
        if name != "avg_price_digits"
    }
    price_digits = coalesce(
        leading_digits(F.col(PRICE).try_cast("bigint")).try_cast("int"), lit(0)
    )
    offsets = expr("transform(sequence(0, 99), i -> IF(i % 2 = 0, -i, i + 1) DIV 2)")

    def try_candidate(acc: Column, offset: Column) -> Column:
        digits = zero_pad(pmod(F.col("own_digits") + offset, lit(100)), 2)
        candidate = resale_identifier(
            avg_price_digits=digits, **{name: F.col(name) for name in known_parts}
        )
        return coalesce(
            acc, when(sha256_hex(candidate) == F.col(IDENTIFIER), candidate)
        )

    recovered = aggregate(offsets, lit(None).cast("string"), try_candidate)
    return (
        hashed_df.withColumns({**known_parts, "own_digits": price_digits})
        .select(RECORD_ID, IDENTIFIER, recovered.alias("recovered_identifier"))
        .withColumn("recovered", isnotnull("recovered_identifier"))
    )
