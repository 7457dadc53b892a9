"""Statistics that apply to a column of any type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit

from recordlake.operators.frames import union_all
from recordlake.operators.groups import top_per_group
from recordlake.operators.schemas import describe_schema
from recordlake.profiling.counts import HAS_VALUE, ValueCounts
from recordlake.workspace import pin


def profile_columns(counts: ValueCounts) -> DataFrame:
    """Return each column's data type, null count and exact distinct count, plus the min and max of text values."""
    types_df = describe_schema(counts.frame.sparkSession, counts.schema)
    return (
        counts.frame.groupBy("column_name")
        .agg(
            expr(f"sum(IF({HAS_VALUE}, n, 0)) AS n_values"),
            expr(f"sum(IF({HAS_VALUE}, 0, n)) AS n_null"),
            expr(f"count_if({HAS_VALUE}) AS n_distinct"),
            expr(f"count_if({HAS_VALUE} AND n = 1) AS n_once"),
            F.min("text_value").alias("min_text"),
            F.max("text_value").alias("max_text"),
        )
        .join(broadcast(types_df), "column_name")
        .selectExpr(
            "column_name",
            "data_type",
            "n_values",
            "n_null",
            "try_divide(n_null, n_values + n_null) AS null_share",
            "n_distinct",
            "n_once",
            "try_divide(n_distinct, n_values) AS distinct_share",
            "min_text",
            "max_text",
        )
    )


def profile_values(counts: ValueCounts, k: int = 10) -> DataFrame:
    """Return the ``k`` most common, smallest and largest values of each column, labelled by ``kind``."""
    values_df = counts.pinned().frame.filter(HAS_VALUE)
    value_columns = ["text_value", "number_value"]

    def get_top_k(df: DataFrame, order_by: list, kind: str) -> DataFrame:
        return top_per_group(df, ["column_name"], order_by, k).withColumn(
            "kind", lit(kind)
        )

    smallest_df = pin(get_top_k(values_df, value_columns, "smallest"))
    # Ties are broken by value, so among values that occur once, only the k smallest can rank as common.
    # Pruning the rest avoids ranking every value of a unique key column again.
    candidates_df = values_df.filter("n > 1").unionByName(
        smallest_df.filter("n = 1").select(*values_df.columns)
    )
    common_df = get_top_k(candidates_df, [desc("n"), *value_columns], "common")
    largest_df = get_top_k(values_df, list(map(desc, value_columns)), "largest")
    return union_all([common_df, smallest_df, largest_df]).select(
        "column_name", "kind", "place", *value_columns, "n"
    )
