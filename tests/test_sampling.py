from collections import Counter

from recordlake.operators import sampling
from tests.builders import frame, values


def test_sample_is_deterministic_for_a_given_seed(spark):
    df = spark.range(500)
    sample = sampling.sample_n(df, 20, 1, ["id"]).collect()
    assert [row.draw_no for row in sample] == list(range(1, 21))
    assert len({row.id for row in sample}) == 20
    assert (
        sampling.sample_n(df.orderBy(-df.id).repartition(7), 20, 1, ["id"]).collect()
        == sample
    )
    assert sampling.sample_n(df, 20, 2, ["id"]).collect() != sample
    assert sampling.sample_n(df, 900, 1, ["id"]).count() == 500


def test_sample_is_approximately_uniform(spark):
    sample_df = sampling.sample_n(spark.range(20_000), 1_000, 5, ["id"])
    decile_counts = Counter(row_id // 2_000 for row_id in values(sample_df, "id"))
    assert all(60 < decile_counts[decile] < 140 for decile in range(10))


def test_stratified_sample_uses_equal_allocation_capped_at_stratum_size(either_spark):
    strata = [None] * 2 + ["b"] * 10 + ["c"] * 10
    df = frame(either_spark, "id int, stratum string", enumerate(strata))
    sample = sampling.sample_stratified(df, ["stratum"], 15, 4, ["id"]).collect()
    assert Counter((row.stratum, row.n_candidates) for row in sample) == {
        (None, 2): 2,
        ("b", 10): 5,
        ("c", 10): 5,
    }
    assert (
        sampling.sample_stratified(df.limit(0), ["stratum"], 15, 4, ["id"]).collect()
        == []
    )


def test_group_sampling_returns_whole_groups_regardless_of_size(spark):
    group_sizes = {None: 1, "small": 2, "large": 200}
    df = frame(
        spark,
        "k string",
        [(key,) for key, size in group_sizes.items() for _ in range(size)],
    )
    sample_counts = [
        Counter(values(sampling.sample_whole_groups(df, ["k"], 1, seed)))
        for seed in range(8)
    ]
    assert all(
        len(counts) == 1 and counts.items() <= group_sizes.items()
        for counts in sample_counts
    )
    assert set().union(*sample_counts) == set(group_sizes)
