"""Generate the full profile of a table in one run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, expr, inline, lit

from recordlake.operators.frames import other_columns, union_all
from recordlake.profiling import pairs
from recordlake.profiling.alerts import profile_alerts
from recordlake.profiling.columns import profile_columns, profile_values
from recordlake.profiling.counts import count_values, numeric_columns, text_columns
from recordlake.profiling.numeric import profile_histogram, profile_numeric
from recordlake.profiling.rows import (
    profile_duplicates,
    profile_missing,
    profile_overview,
)
from recordlake.profiling.text import (
    audit_categoricals,
    profile_text_lengths,
    profile_text_tokens,
)
from recordlake.sources.zones import write_and_read_back

_PAIR_COLUMNS = ("column_a", "column_b")
# The key columns that identify a row in each report table.
REPORT_SUBJECTS = {
    "overview": (),
    "columns": ("column_name",),
    "values": ("column_name", "kind", "place"),
    "numeric": ("column_name",),
    "histograms": ("column_name", "bin"),
    "text_lengths": ("column_name",),
    "text_tokens": ("column_name", "kind", "token"),
    "categoricals": ("column_name",),
    "missing_patterns": ("missing_columns",),
    "rank_correlations": _PAIR_COLUMNS,
    "associations": _PAIR_COLUMNS,
    "interactions": (*_PAIR_COLUMNS, "bin_a", "bin_b"),
    "alerts": ("column_name", "alert"),
}


def write_profile(
    df: DataFrame, folder: str, id_column: str | None = None
) -> dict[str, DataFrame]:
    """Write each report as a Parquet table under ``folder``, and return the tables as read back.

    Single-column reports share one set of value counts. ``id_column`` names a surrogate key, which
    is excluded from duplicate detection, token counts and pairwise statistics.
    """
    tables: dict[str, DataFrame] = {}

    def write_report(name: str, report_df: DataFrame) -> None:
        tables[name] = write_and_read_back(report_df, f"{folder}/{name}")

    content_df = df.select(*other_columns(df, [id_column]))
    counts = count_values(df).pinned()
    content_counts = counts.only(content_df.columns)
    write_report("overview", profile_overview(df, [id_column]))
    write_report("columns", profile_columns(counts))
    write_report("values", profile_values(counts))
    write_report("numeric", profile_numeric(content_counts))
    write_report("histograms", profile_histogram(content_counts))
    write_report("text_lengths", profile_text_lengths(content_counts))
    write_report("text_tokens", profile_text_tokens(content_counts))
    write_report("categoricals", audit_categoricals(counts))
    write_report("missing_patterns", profile_missing(df, content_df.columns))
    write_report("duplicate_rows", profile_duplicates(df, id_column))
    if len(numeric_names := numeric_columns(content_df.schema)) > 1:
        write_report("rank_correlations", pairs.rank_correlations(df, numeric_names))
        write_report("interactions", pairs.interactions(df, numeric_names))
    if len(categorical_names := text_columns(content_df.schema)) > 1:
        write_report("associations", pairs.associations(df, categorical_names))
    write_report("alerts", profile_alerts(counts, tables.get("rank_correlations")))
    return tables


def unpivot_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the output of `write_profile` to long format: one row per ``report``, ``subject`` and ``measure``.

    The duplicate rows report is excluded because it contains records rather than statistics.
    """
    return union_all(
        _unpivot_report(name, df)
        for name, df in tables.items()
        if name in REPORT_SUBJECTS
    )


def _unpivot_report(report_name: str, report_df: DataFrame) -> DataFrame:
    key_columns = REPORT_SUBJECTS[report_name]
    numeric_names = numeric_columns(report_df.schema)

    def build_metric_struct(metric: str) -> Column:
        number_sql, text_sql = (
            (metric, "NULL") if metric in numeric_names else ("NULL", metric)
        )
        return expr(
            f"named_struct('measure', '{metric}', 'number', CAST({number_sql} AS DOUBLE), 'text', CAST({text_sql} AS STRING))"
        )

    metrics_df = report_df.select(
        lit(report_name).alias("report"),
        concat_ws(" / ", *key_columns).alias("subject"),
        inline(array(*map(build_metric_struct, other_columns(report_df, key_columns)))),
    )
    return metrics_df.filter("number IS NOT NULL OR text IS NOT NULL")
