"""Counts, shares and descriptive statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, try_divide
from pyspark.sql.types import NumericType

from recordlake.functions.columns import ColumnOrName
from recordlake.functions.numbers import rounded_mean, total
from recordlake.operators.frames import other_columns, unpivot_columns, union_all
from recordlake.operators.joins import attach_summary
from recordlake.operators.ordering import with_running_totals
from recordlake.operators.quantiles import QUARTILES, quantile, value_distribution
from recordlake.workspace import pin


def count_by(df: DataFrame, keys: Sequence[ColumnOrName], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(name))


def with_grand_total(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append a row with null keys that sums all other columns, flagged by ``is_total``, even for empty input."""
    counts = pin(counts)
    grand_total = counts.agg(
        *(total(column).alias(column) for column in other_columns(counts, keys))
    )
    return counts.select(lit(False).alias("is_total"), "*").unionByName(
        grand_total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )


def with_share(
    counts: DataFrame, keys: Sequence[str], count_col: str, name: str = "share"
) -> DataFrame:
    """Add each row's ``count_col`` as a fraction of its group total, from 0 to 1."""
    counts = pin(counts)
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias(name))
    return attach_summary(counts, totals, keys).withColumn(
        name, try_divide(count_col, name)
    )


def with_group_mean(
    df: DataFrame, value_col: ColumnOrName, keys: Sequence[str], name: str
) -> DataFrame:
    """Add the group mean to each row, rounded to an integer with ties away from zero."""
    return attach_summary(
        df, df.groupBy(*keys).agg(rounded_mean(value_col).alias(name)), keys
    )


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n``, share ``pcnt`` and 1-based ``size_rank`` of each combination of values."""
    counts = count_by(df, columns).withColumn("_table", lit(0))
    return _with_cumulative_frequencies(counts, ["_table"]).select(
        *columns,
        "n",
        (col("n") / col("total_rows")).alias("pcnt"),
        (col("total_values") - col("running_values") + 1).alias("size_rank"),
    )


def long_tail(
    df: DataFrame, columns: Sequence[str], rare_threshold: int = 100
) -> DataFrame:
    """Return each non-null value's count ``n`` and the ``tail_share`` of rows with equally or less frequent values."""
    counts = count_by(
        unpivot_columns(df, columns).filter(isnotnull("value")),
        ["column_name", "value"],
    )
    return _with_cumulative_frequencies(counts, ["column_name"]).select(
        *counts.columns,
        (col("n") < rare_threshold).alias("is_rare"),
        (col("running_rows") / col("total_rows")).alias("tail_share"),
    )


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Return one row of counts, min and max, plus mean, sample standard deviation and quartiles if numeric."""
    values = df.select(col(column).alias("value"))
    agg_exprs = [
        "count(value) AS n",
        "count_if(value IS NULL) AS n_null",
        "min(value) AS min",
        "max(value) AS max",
    ]
    if not isinstance(values.schema["value"].dataType, NumericType):
        return values.selectExpr(*agg_exprs)
    distribution = value_distribution(
        values.withColumn("_table", lit(0)), ["_table"], "value"
    )
    quartiles = distribution.agg(
        struct(*(quantile(p).alias(name) for name, p in QUARTILES.items()))
    )
    stats = values.selectExpr(
        *agg_exprs, "avg(value) AS mean", "stddev_samp(value) AS stddev"
    )
    return stats.withColumn("quartiles", quartiles.scalar()).select(
        *stats.columns, "quartiles.*"
    )


def key_multiplicity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the key values (``n_keys``) that occur exactly ``nb_rows`` times. ``pcnt`` is a share of distinct keys."""
    return _multiplicity(count_by(df, keys, "nb_rows"))


def nested_key_multiplicity(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute `key_multiplicity` per ``key_name``. Each key must be a subset of the next longer one.

    The table is scanned once, for the longest key. Each shorter key is rolled up from the previous key's counts.
    """
    counts = df.withColumn("nb_rows", lit(1))
    reports = []
    for name in sorted(keys, key=lambda name: -len(keys[name])):
        counts = counts.groupBy(*keys[name]).agg(F.sum("nb_rows").alias("nb_rows"))
        reports.append(_multiplicity(counts).select(lit(name).alias("key_name"), "*"))
    return union_all(reports)


def _multiplicity(counts: DataFrame) -> DataFrame:
    histogram = count_by(counts, ["nb_rows"], "n_keys")
    # N rows have at most sqrt(2N) distinct group sizes, so this unpartitioned window stays small.
    global_window = Window.partitionBy()
    return histogram.withColumns(
        {
            "pcnt": col("n_keys") / F.sum("n_keys").over(global_window),
            "is_unique": F.max("nb_rows").over(global_window) == 1,
        }
    )


def _with_cumulative_frequencies(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative number of values and rows with a count ``n`` no greater than the current row's.

    Only distinct counts are sorted, and N rows have at most sqrt(2N) of them.
    """
    counts = pin(counts)
    histogram = counts.groupBy(*keys, "n").agg(
        count("*").alias("values"), F.sum("n").alias("rows")
    )
    return attach_summary(
        counts,
        with_running_totals(histogram, keys, ["n"], ["values", "rows"]),
        [*keys, "n"],
    )
