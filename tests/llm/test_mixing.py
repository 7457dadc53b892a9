from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import lit, xxhash64

from recordlake.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
)
from recordlake.llm.queries import source_mix
from tests.builders import frame, collect_as_dict, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot"] * 150 + ["Tiny"] * 2 + ["élan"] * 18 + [None] * 30 + ["zed"] * 20
ROWS = [
    (n, random_text(n, 1 + n % 17).replace(" ", " \t\n"[n % 3]), source)
    for n, source in enumerate(SOURCES)
]


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        rate = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()),
            sum(uncapped_weights.values()),
        )
        if not (
            newly_capped := {
                s: 3 * sizes[s]
                for s, weight in uncapped_weights.items()
                if rate * weight > 3 * sizes[s]
            }
        ):
            return capped_targets | {
                source: float(rate * weight)
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_budgets_are_met(plan):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in plan:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 3 * row.size
        )


def build_mix_plan(docs, config=MixConfig()):
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), config)


def test_samples_each_source_in_hash_order_up_to_exact_budget(either_spark):
    docs = frame(either_spark, SCHEMA, ROWS)
    plan = build_mix_plan(docs).collect()
    assert_budgets_are_met(plan)
    sort_keys = collect_as_dict(
        docs.withColumn("key", xxhash64(lit(0), "doc_id", "text")), "doc_id", "key"
    )
    for source in set(SOURCES):
        sorted_rows = sorted(
            (row for row in plan if row.source == source),
            key=lambda row: sort_keys[row.doc_id],
        )
        remaining = int(sorted_rows[0].target + 0.5)
        expected = Counter()
        for row in sorted_rows * 3:
            expected[row.doc_id] += min(row.size, remaining)
            remaining -= min(row.size, remaining)
        assert {row.doc_id: row.taken for row in sorted_rows} == dict(expected)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = frame(spark, SCHEMA, ROWS)
    plans = (
        build_mix_plan(docs),
        build_mix_plan(docs.repartition(7)),
        build_mix_plan(docs, MixConfig(seed=1)),
    )
    baseline, repartitioned, reseeded = (
        collect_as_dict(plan, "doc_id", "taken") for plan in plans
    )
    assert baseline == repartitioned != reseeded


def test_output_word_counts_match_plan(either_spark):
    edge_cases = [
        (900, None, "hot"),
        (901, " \n", "blank"),
        (902, "no break\x0bhere", "Tiny"),
        (None, "no id", "Tiny"),
    ]
    docs = with_conflicting_columns(
        frame(
            either_spark,
            SCHEMA,
            [*ROWS, *edge_cases, (903, random_text(0, 200_000), "long")],
        )
    )
    plan = build_mix_plan(docs).collect()
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert_budgets_are_met(plan)
    originals = collect_as_dict(docs, "doc_id", "text")
    word_counts = defaultdict(int)
    for row in mixed_df.collect():
        assert originals[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(row.text.encode().split())
    assert word_counts == {row.doc_id: row.taken for row in plan if row.taken}
    assert_conflicting_columns_preserved(mixed_df)


def test_duplicate_rows_get_equal_allocations(spark):
    docs = frame(spark, SCHEMA, [(1, random_text(1, 10), "a")] * 4)
    assert values(build_mix_plan(docs, MixConfig(share=0.55)), "taken") == [5, 5, 5, 5]


def test_skips_unweighted_sources_and_caps_at_max_epochs(spark):
    docs = frame(
        spark,
        SCHEMA,
        [(n, random_text(n, 10), source) for n, source in enumerate("abcd")],
    )
    weights = frame(
        spark,
        "source string, weight int",
        [("a", 9), ("b", 1), ("c", None), ("absent", 5)],
    )
    sampled_sizes = collect_as_dict(
        plan_mix(docs, weights, MixConfig(share=10, max_epochs=2)), "source", "taken"
    )
    assert sampled_sizes == {"a": 20, "b": 20, "c": 0, "d": 0}


@pytest.mark.parametrize("rows", [[], [(0, None, None), (1, "", "a")]])
def test_corpus_without_words_yields_empty_mix(spark, rows):
    docs = frame(spark, SCHEMA, rows)
    assert [(row.target, row.taken) for row in build_mix_plan(docs).collect()] == [
        (0, 0)
    ] * len(rows)
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).collect() == []


def test_query_meets_all_source_budgets(spark, medium_tables):
    assert_budgets_are_met(source_mix(spark, medium_tables).collect())
