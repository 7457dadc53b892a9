"""Reconciliation checks that detect missing or unexpected rows after a pipeline step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from recordlake.functions.columns import ColumnOrName, all_not_null
from recordlake.functions.digests import key_hash
from recordlake.functions.numbers import total
from recordlake.operators.frames import create_literal_df, unpivot_columns, union_all
from recordlake.operators.skew import repartition_by_keys
from recordlake.operators.summaries import count_by


def count_frames(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its key."""
    tagged = union_all(
        df.select(lit(index).alias("place")) for index, df in enumerate(dfs.values())
    )
    return tagged.agg(
        *(count_if(col("place") == index).alias(name) for index, name in enumerate(dfs))
    )


def row_ratio(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return both row counts and the ratio ``after / before``, which is null if ``before`` is empty."""
    counts = count_frames({"rows_before": before, "rows_after": after})
    return counts.withColumn("ratio", try_divide("rows_after", "rows_before"))


def reconcile_counts(
    source: DataFrame, kept: DataFrame, rejected: DataFrame | None = None
) -> DataFrame:
    """Check that the kept and rejected row counts sum to the source count. ``rejected`` defaults to empty."""
    rejected = source.limit(0) if rejected is None else rejected
    counts = count_frames(
        {"rows_in": source, "rows_kept": kept, "rows_rejected": rejected}
    )
    return counts.withColumn("balanced", expr("rows_kept + rows_rejected = rows_in"))


def reconcile_stages(
    source: DataFrame, stages: Mapping[str, DataFrame], id_column: str
) -> DataFrame:
    """Track row ids through consecutive stages and report the input, kept and removed counts per stage.

    Removed rows are identified by id rather than by subtracting counts, so a stage that duplicates or adds
    rows does not balance. The ids of all stages are processed in a single shuffle.
    """
    dfs = [source, *stages.values()]
    tagged_ids = union_all(
        df.select(id_column, lit(step).alias("_step")) for step, df in enumerate(dfs)
    )
    repartitioned = repartition_by_keys(tagged_ids, [id_column], source.count())
    counts_by_id = repartitioned.groupBy(id_column).agg(
        *(
            count_if(col("_step") == step).alias(f"_at_{step}")
            for step in range(len(dfs))
        )
    )

    def build_stage_metrics(step: int, stage: str) -> Column:
        before = col(f"_at_{step - 1}")
        after = col(f"_at_{step}")
        return struct(
            lit(stage).alias("stage"),
            lit(step).alias("stage_no"),
            total(before).alias("rows_in"),
            total(after).alias("rows_kept"),
            total(before, where=after == 0).alias("rows_removed"),
        )

    stage_metrics = array(
        *(
            build_stage_metrics(step, stage)
            for step, stage in enumerate(stages, start=1)
        )
    )
    return (
        counts_by_id.agg(stage_metrics.alias("accounts"))
        .select(inline("accounts"))
        .withColumn("kept_ratio", try_divide("rows_kept", "rows_in"))
        .withColumn("balanced", expr("rows_kept + rows_removed = rows_in"))
    )


def count_rows_and_keys(
    df: DataFrame, keys: Sequence[str], nullable: bool = True
) -> tuple[int, int]:
    """Return the exact row count and distinct key count, which are equal when the key is unique.

    Tries 64-bit and then 128-bit key hashes first: if all are distinct, that proves uniqueness with a much smaller
    shuffle. Otherwise falls back to counting the keys. Keys containing a null are excluded unless ``nullable``.
    Keys are assumed to be high-cardinality, so they are repartitioned before counting. ``df`` should be stored or pinned.
    """
    n_rows = df.count()
    keyed_df = df if nullable else df.filter(all_not_null(*keys))

    def count_distinct(columns: Sequence[ColumnOrName]) -> int:
        aliases = [f"_part_{index}" for index in range(len(columns))]
        return count_by(
            repartition_by_keys(
                keyed_df.select(*columns).toDF(*aliases), aliases, n_rows
            ),
            aliases,
        ).count()

    for seeds in ((0,), (0, 1)):
        if n_rows == count_distinct([key_hash(keys, seed) for seed in seeds]):
            return n_rows, n_rows
    return n_rows, count_distinct(keys)


def audit_hash_collisions(
    df: DataFrame, plaintext: str, hashed: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, distinct plaintext values and distinct digests, per group and overall (null ``group_by`` columns).

    ``is_sound`` is true when all three counts are equal.
    """
    unpivoted = unpivot_columns(df, [plaintext, hashed], group_by)
    value_keys = ["column_name", "value"]
    grouping_sets = [[*group_by, *value_keys], value_keys] if group_by else [value_keys]
    value_counts = unpivoted.groupingSets(grouping_sets, *group_by, *value_keys).agg(
        count("*").alias("n"), grouping_id().alias("_level")
    )
    is_overall = col("_level") > 0 if group_by else lit(True)
    total_placeholder = create_literal_df(
        df.sparkSession, [(True,)], {"_overall": "boolean"}
    )

    def is_value_of(column: str) -> Column:
        return (col("column_name") == column) & isnotnull("value")

    return (
        value_counts.withColumn("_overall", is_overall)
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(*group_by, "_overall")
        .agg(
            total("n", where=col("column_name") == plaintext).alias("n_rows"),
            count_if(is_value_of(plaintext)).alias("n_identifiers"),
            count_if(is_value_of(hashed)).alias("n_digests"),
        )
        .withColumn("is_sound", expr("n_rows = n_identifiers AND n_rows = n_digests"))
        .drop("_overall")
    )
