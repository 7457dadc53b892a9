"""Pairwise column statistics. Joint counts for all column pairs are computed in one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, stack, struct, when

from recordlake.functions.numbers import equal_width_bin, is_finite
from recordlake.operators.frames import create_literal_df
from recordlake.operators.joins import attach_summary
from recordlake.operators.ordering import with_running_totals
from recordlake.operators.summaries import count_by
from recordlake.workspace import pin


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact Spearman correlations over the ``n`` pairwise-complete rows, using average ranks for ties."""
    joint_df = pin(_joint_counts(_to_finite_doubles(df, columns)))
    cumulative_df = with_running_totals(
        _marginal_counts(joint_df), ["pair", "side"], ["value"], ["n"]
    )
    # Subtract the overall mean rank from each average rank. Centring keeps the sums below numerically stable.
    ranks_df = cumulative_df.selectExpr(
        "pair", "side", "value", "running_n - (n + total_n) / 2 AS figure"
    )
    spearman = "try_divide(sum(n * of_a * of_b), sqrt(sum(n * of_a * of_a) * sum(n * of_b * of_b)))"
    result_df = (
        _with_marginal_stats(joint_df, ranks_df)
        .groupBy("pair")
        .agg(F.sum("n").alias("n"), expr(spearman).alias("spearman"))
    )
    return _with_pair_names(result_df, columns).fillna({"n": 0})


def associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for categorical columns over the ``n`` pairwise-complete rows."""
    joint_df = pin(
        _joint_counts(df.select(*(col(column).cast("string") for column in columns)))
    )
    marginals_df = pin(_marginal_counts(joint_df))
    # Empty cells contribute nothing to this form of the statistic, so the full contingency table is never built.
    phi_square_df = (
        _with_marginal_stats(joint_df, marginals_df.withColumnRenamed("n", "figure"))
        .groupBy("pair")
        .agg(
            F.sum("n").alias("n"),
            expr("greatest(sum(n / of_a * n / of_b) - 1, 0)").alias("phi_square"),
        )
    )
    levels_df = marginals_df.groupBy("pair").agg(
        *(expr(f"count_if(side = '{s}') AS levels_{s}") for s in "ab")
    )
    min_dof = "(least(levels_a, levels_b) - 1)"
    result_df = phi_square_df.join(levels_df, "pair").selectExpr(
        "pair",
        "n",
        "levels_a",
        "levels_b",
        f"IF({min_dof} > 0, n * phi_square, NULL) AS chi_square",
        f"IF({min_dof} > 0, sqrt(phi_square / {min_dof}), NULL) AS cramers_v",
    )
    return _with_pair_names(result_df, columns).fillna(
        {"n": 0, "levels_a": 0, "levels_b": 0}
    )


def interactions(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Compute a 2D histogram for each column pair, using equal-width bins over each column's full range."""
    numeric_df = _to_finite_doubles(df, columns)
    ranges = numeric_df.agg(
        *(struct(F.min(column), F.max(column)).alias(column) for column in columns)
    ).first()

    def assign_bin(column: str) -> Column:
        low, high = (lit(bound).cast("double") for bound in ranges[column])
        return equal_width_bin(col(column), low, high, bins).alias(column)

    joint_df = _joint_counts(numeric_df.select(*map(assign_bin, columns))).toDF(
        "pair", "bin_a", "bin_b", "n"
    )
    return _with_pair_names(joint_df, columns).filter(isnotnull("n"))


def _to_finite_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(when(is_finite(c), col(c).cast("double")).alias(c) for c in columns)
    )


def _enumerate_column_pairs(columns: Sequence[str]) -> list[tuple[int, str, str]]:
    if len(columns) < 2:
        raise ValueError("at least two columns are needed to form a pair")
    return [
        (pair_id, a, b)
        for pair_id, (a, b) in enumerate(combinations(sorted(columns), 2))
    ]


def _joint_counts(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each column ``pair`` and combination of non-null values ``a`` and ``b``."""
    pairs = _enumerate_column_pairs(df.columns)
    stack_args = (
        arg for pair_id, a, b in pairs for arg in (lit(pair_id), col(a), col(b))
    )
    stacked_df = df.select(stack(lit(len(pairs)), *stack_args).alias("pair", "a", "b"))
    return count_by(
        stacked_df.filter("a IS NOT NULL AND b IS NOT NULL"), stacked_df.columns
    )


def _marginal_counts(joint_df: DataFrame) -> DataFrame:
    unpivoted_df = joint_df.unpivot(["pair", "n"], ["a", "b"], "side", "value")
    return unpivoted_df.groupBy("pair", "side", "value").agg(F.sum("n").alias("n"))


def _with_marginal_stats(joint_df: DataFrame, marginals_df: DataFrame) -> DataFrame:
    """Join each value's marginal statistic (``figure``) onto the joint counts as ``of_a`` and ``of_b``."""
    for side in "ab":
        stats_df = marginals_df.filter(col("side") == side).selectExpr(
            "pair", f"value AS {side}", f"figure AS of_{side}"
        )
        joint_df = attach_summary(joint_df, stats_df, ["pair", side])
    return joint_df


def _with_pair_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each pair ID with its two column names, keeping pairs that have no result."""
    types = {"pair": "int", "column_a": "string", "column_b": "string"}
    return (
        create_literal_df(df.sparkSession, _enumerate_column_pairs(columns), types)
        .join(df, "pair", "left")
        .drop("pair")
    )
