"""Exact-size sampling that is deterministic for a given seed, regardless of row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, conv, count, least, lit, substring

from recordlake.functions.digests import random_sort_key
from recordlake.functions.numbers import total
from recordlake.operators.frames import other_columns
from recordlake.operators.groups import top_per_group
from recordlake.operators.joins import attach_summary, join_summary
from recordlake.operators.ordering import top_rows
from recordlake.workspace import pin

# Number of hex digits of the random sort key that a double can represent exactly.
_TICKET_DIGITS = 13


def sample_n(df: DataFrame, n: int, seed: int, id_columns: Sequence[str]) -> DataFrame:
    """Sample ``n`` rows without replacement (all rows if there are fewer), numbered from 1 in ``draw_no``."""
    keyed = df.withColumn("_ticket", random_sort_key(seed, id_columns))
    return top_rows(keyed, ["_ticket", *id_columns], n, "draw_no").select(
        "draw_no", *df.columns
    )


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], n: int, seed: int, id_columns: Sequence[str]
) -> DataFrame:
    """Sample ``n`` rows per stratum (all if there are fewer), adding ``draw_no`` and the stratum's ``n_candidates``."""
    return _sample_strata(
        df, strata, pin(_stratum_sizes(df, strata)), n, seed, id_columns
    )


def sample_stratified(
    df: DataFrame,
    strata: Sequence[str],
    n_rows: int,
    seed: int,
    id_columns: Sequence[str],
) -> DataFrame:
    """Like `sample_per_stratum`, but allocate ``n_rows`` equally across the strata present in the data."""
    sizes = pin(_stratum_sizes(df, strata))
    return _sample_strata(
        df, strata, sizes, round(n_rows / max(sizes.count(), 1)), seed, id_columns
    )


def sample_whole_groups(
    df: DataFrame, keys: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Return all rows of ``n`` groups, sampled with equal probability regardless of group size."""
    sampled_keys = sample_n(df.select(*keys).distinct(), n, seed, keys).select(*keys)
    return join_summary(df, sampled_keys, keys, "semi")


def _stratum_sizes(df: DataFrame, strata: Sequence[str]) -> DataFrame:
    return df.groupBy(*strata).agg(count("*").alias("n_candidates"))


def _sample_strata(
    df: DataFrame,
    strata: Sequence[str],
    sizes: DataFrame,
    n: int,
    seed: int,
    id_columns: Sequence[str],
) -> DataFrame:
    """Return the ``n`` rows with the lowest random sort keys per stratum, prefiltering to avoid a full sort.

    Sort keys are uniformly distributed, so the cutoff is estimated from the stratum size. If too few rows pass,
    e.g. when many rows share an id, the cutoff is raised. The result always matches that of a full sort.
    """
    sort_key = random_sort_key(seed, id_columns)
    normalized_key = (
        conv(substring(sort_key, 1, _TICKET_DIGITS), 16, 10).cast("double")
        / 16**_TICKET_DIGITS
    )
    candidates = attach_summary(df, sizes, strata)
    n_expected, n_total = sizes.agg(
        total(least("n_candidates", lit(n))), total("n_candidates")
    ).first()
    oversample_size = 2 * n + 100
    while True:
        prefiltered = candidates.filter(
            normalized_key * col("n_candidates") <= oversample_size
        )
        sampled = pin(
            top_per_group(prefiltered, strata, [sort_key, *id_columns], n, "draw_no")
        )
        if oversample_size >= n_total or sampled.count() >= n_expected:
            return sampled.select(
                *other_columns(sampled, ["n_candidates"]), "n_candidates"
            )
        oversample_size *= 100
