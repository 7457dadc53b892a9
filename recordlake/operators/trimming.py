"""Iterative outlier removal, repeated until the IQR fences converge.

Extreme values widen the fences and mask milder outliers. Each iteration removes the values outside a
cohort's fences, and the next recomputes the quartiles. Equal values are always removed together, so all
iterations run on value counts. The input table is read only to build the counts and label the removed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from recordlake.operators.frames import union_all
from recordlake.operators.joins import attach_summary, join_summary
from recordlake.operators.outliers import (
    IQR_MULTIPLIER,
    is_outlier,
    quartiles_from_counts,
    with_iqr_fences,
)
from recordlake.operators.quantiles import value_counts
from recordlake.operators.skew import transform_with_skew_split
from recordlake.workspace import pin

_TRIM_RESULT_TYPES = {
    "round_no": "int",
    "lower_fence": "double",
    "upper_fence": "double",
}


def trim_outliers(
    df: DataFrame, value_col: str, cohort: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the outlier rows, each with the iteration (``round_no``) and the fences that removed it."""
    outliers = transform_with_skew_split(
        pin(value_counts(df.filter(isnotnull(value_col)), cohort, value_col)),
        cohort,
        small=lambda counts: _trim_in_memory(counts, cohort, k),
        hot=lambda counts: _trim_distributed(counts, cohort, k),
    )
    return join_summary(
        df,
        outliers.drop("n_rows").withColumnRenamed("value", value_col),
        [*cohort, value_col],
    )


def _trim_distributed(counts: DataFrame, cohort: Sequence[str], k: float) -> DataFrame:
    """Find outliers in high-cardinality cohorts, using one distributed pass per iteration."""
    removed_dfs = []
    for iteration in count(1):
        with_fences = attach_summary(
            counts, with_iqr_fences(quartiles_from_counts(counts, cohort), k), cohort
        )
        outliers = with_fences.filter(is_outlier("value")).withColumn(
            "round_no", lit(iteration)
        )
        removed_dfs.append(pin(outliers.select(*counts.columns, *_TRIM_RESULT_TYPES)))
        if removed_dfs[-1].isEmpty():
            return union_all(removed_dfs)
        unconverged_cohorts = removed_dfs[-1].select(*cohort).distinct()
        inliers = with_fences.filter(~is_outlier("value")).select(*counts.columns)
        counts = pin(join_summary(inliers, unconverged_cohorts, cohort, "semi"))


def _trim_in_memory(counts: DataFrame, cohort: Sequence[str], k: float) -> DataFrame:
    """Run all iterations in memory, for cohorts whose value counts are known to fit in a single task."""

    def trim_cohort(table: pa.Table) -> pa.Table:
        table = table.sort_by("value")
        values = table["value"].to_numpy()
        offsets = np.concatenate([[0], np.cumsum(table["n_rows"].to_numpy())])
        iterations = np.zeros(len(values), np.int32)
        fences = np.zeros((len(values), 2))
        # Invariant: the remaining values are values[start:end].
        start, end = 0, len(values)
        for iteration in count(1):
            positions = np.array([0.25, 0.75]) * (offsets[end] - offsets[start] - 1)
            row_indices = offsets[start] + np.array(
                [np.floor(positions), np.ceil(positions)], np.int64
            )
            below, above = values[np.searchsorted(offsets, row_indices, "right") - 1]
            q1, q3 = np.where(
                below == above, below, below + (above - below) * (positions % 1)
            )
            lower = q1 - k * (q3 - q1)
            upper = q3 + k * (q3 - q1)
            next_start = max(start, np.searchsorted(values, lower, "left"))
            next_end = min(end, np.searchsorted(values, upper, "right"))
            for outlier_slice in (slice(start, next_start), slice(next_end, end)):
                iterations[outlier_slice], fences[outlier_slice] = iteration, (
                    lower,
                    upper,
                )
            if (next_start, next_end) == (start, end) or next_start >= next_end:
                break
            start, end = next_start, next_end
        for name, column in zip(
            _TRIM_RESULT_TYPES, (iterations, fences[:, 0], fences[:, 1])
        ):
            table = table.append_column(name, pa.array(column))
        return table.filter(pa.array(iterations > 0))

    result_cols = (
        lit(None).cast(dtype).alias(name) for name, dtype in _TRIM_RESULT_TYPES.items()
    )
    return counts.groupBy(*cohort).applyInArrow(
        trim_cohort, counts.select("*", *result_cols).schema
    )
