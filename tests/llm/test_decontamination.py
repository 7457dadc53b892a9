import random

from hypothesis import given, settings
from hypothesis import strategies as st

from recordlake.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from recordlake.llm.queries import document_contamination
from recordlake.llm.string_tiling import greedy_tiles
from recordlake.queries.inputs import table
from tests.builders import frame, values
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)

TOKENS = st.lists(st.integers(0, 2), max_size=30)


def benchmark_frame(spark, rows):
    return frame(spark, "item_id bigint, text string", rows)


def reference_tiles(item, text, min_match):
    def match_length(i, j):
        is_match = (
            i < len(item)
            and j < len(text)
            and item[i] is not None
            and item[i] == text[j]
        )
        return 1 + match_length(i + 1, j + 1) if is_match else 0

    item, text, tiles = list(item), list(text), []
    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(text))
        ]
        negative_length, i, j = min(matches, default=(0, 0, 0))
        if (length := -negative_length) < min_match:
            return tiles
        item[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))


@settings(deadline=None, max_examples=400)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_running_karp_rabin_matches_naive_greedy_tiling(item, text, min_match):
    assert greedy_tiles(item, text, min_match) == reference_tiles(item, text, min_match)


def test_flags_reordered_and_reformatted_passages_but_not_low_coverage_matches(spark):
    words = random_text(1, 24).split()
    a, b, c = (" ".join(words[start : start + 8]) for start in (0, 8, 16))
    texts = [
        f"{random_text(2, 5)} {c}. {random_text(3, 7)} {a.upper()},\n{random_text(4, 1)} {b}",
        " ".join(words[:12]),
        " ".join(words[:11]),
        f"{a} and {a} and {a}",
        " ".join(reversed(words)),
    ]
    flagged = collect_by_id(
        flag_contaminated(
            corpus(spark, texts), benchmark_frame(spark, [(7, " ".join(words))])
        )
    )
    assert [flagged[n].coverage for n in range(5)] == [1, 0.5, 0, 0, 0]
    assert flagged[0].tiles == [(0, 20, 8), (8, 29, 8), (16, 5, 8)]


def test_matches_brute_force_tiling_with_shared_template(either_spark):
    rng = random.Random(0)
    template = random_text(1, 7)
    items = [
        f"{template} {' '.join(rng.choices('abc', k=rng.randint(2, 14)))}"
        for _ in range(14)
    ]
    texts = [
        " ".join(rng.choices([*"abcabcd", template], k=rng.randint(0, 24)))
        for _ in range(30)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(str.split, items)):
            tiles = sorted(reference_tiles(item, text.split(), 3))
            if (coverage := sum(length for _, _, length in tiles) / len(item)) >= 0.6:
                expected.append((doc_id, item_id, coverage, tiles))
    matches_df = find_benchmark_items(
        corpus(either_spark, texts),
        benchmark_frame(either_spark, enumerate(items)),
        3,
        0.6,
    )
    assert 20 < len(expected) < 400 and sorted(matches_df.collect()) == expected


def test_handles_edge_case_rows(either_spark):
    item = random_text(1, 10)
    items = [
        (5, item),
        (5, item),
        (4, item),
        (1, None),
        (2, "a b"),
        (None, random_text(2, 6)),
    ]
    benchmark = benchmark_frame(either_spark, items)
    clean_rows = [
        (0, None),
        (1, ""),
        (2, "a b"),
        (2, "a b"),
        (3, "clean"),
        (None, "clean"),
    ]
    contaminated_rows = [
        (3, item),
        (None, item),
        (4, item),
        (4, item),
        (5, f"{random_text(3, 300_000)} {item}"),
        (6, random_text(2, 6)),
    ]
    docs = with_conflicting_columns(
        documents(either_spark, clean_rows + contaminated_rows)
    )
    flagged_df = flag_contaminated(docs, with_conflicting_columns(benchmark)).select(
        "doc_id", "n_items", "item_id"
    )
    expected = (
        [(n, 0, None) for n, _ in clean_rows]
        + [(n, 2, 4) for n, _ in contaminated_rows[:-1]]
        + [(6, 1, None)]
    )
    assert_same_rows(flagged_df.collect(), expected)
    clean_df = drop_contaminated(docs, benchmark)
    assert_same_rows(clean_df.select("doc_id", "text").collect(), clean_rows)
    assert_conflicting_columns_preserved(clean_df)


def test_repeated_word_text_yields_single_tile(spark):
    matches_df = find_benchmark_items(
        corpus(spark, ["la " * 200_000]), benchmark_frame(spark, [(0, "la " * 40)])
    )
    assert values(matches_df, "tiles") == [[(0, 0, 40)]]


def test_passage_shared_by_many_documents_and_items_avoids_pairwise_tiling(spark):
    passage, n_copies = random_text(1, 30), 3_000
    docs = corpus(
        spark, [f"{'filler ' * (n % 7)}{passage} end{n}" for n in range(n_copies)]
    )
    flagged_df = flag_contaminated(
        docs, benchmark_frame(spark, [(n + 5, passage) for n in range(n_copies)])
    )
    expected = [(n, n_copies, 5, [(0, n % 7, 30)]) for n in range(n_copies)]
    assert (
        sorted(flagged_df.select("doc_id", "n_items", "item_id", "tiles").collect())
        == expected
    )


def test_tiles_do_not_span_inserted_words(spark):
    a, b = random_text(1, 6), random_text(2, 6)
    docs = corpus(spark, [f"{a} {b}", f"{a} or else {b}"])
    benchmark = benchmark_frame(spark, [(0, f"{a} {b}")])
    flagged = collect_by_id(flag_contaminated(docs, benchmark))
    assert [flagged[n].tiles for n in range(2)] == [
        [(0, 0, 12)],
        [(0, 0, 6), (6, 8, 6)],
    ]


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            corpus(spark, []), benchmark_frame(spark, [(0, random_text(1, 9))])
        ).collect()
        == []
    )
    assert values(
        drop_contaminated(
            corpus(spark, [random_text(1, 9)]), benchmark_frame(spark, [])
        )
    ) == [0]


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    items = [
        " ".join(text.split())
        for text in values(table(spark, medium_tables, "benchmark"), "text")
    ]
    docs = table(spark, medium_tables, "documents").collect()
    exact_match_ids = {
        row.doc_id
        for row in docs
        if any(map(" ".join(row.text.split()).__contains__, items))
    }
    flagged_ids = set(
        values(document_contamination(spark, medium_tables).filter("contaminated"))
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
