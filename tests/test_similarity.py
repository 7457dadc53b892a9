"""Check clusters and suggestions against brute-force pairwise comparison. All misspellings are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

from recordlake.operators import domains, similarity
from recordlake.operators.components import connected_components
from recordlake.queries import duplicates, inputs, validation
from tests.builders import frame, values
from tests.comparison import assert_same_rows


def brute_force_clusters(items, is_match, block=lambda item: None):
    cluster_by_item = {item: {item} for item in items}
    blocks = defaultdict(list)
    for item in items:
        blocks[block(item)].append(item)
    for a, b in (
        pair for members in blocks.values() for pair in combinations(members, 2)
    ):
        if cluster_by_item[a] is not cluster_by_item[b] and is_match(a, b):
            merged = cluster_by_item[a] | cluster_by_item[b]
            cluster_by_item.update(dict.fromkeys(merged, merged))
    return cluster_by_item


def edit_distance(a, b):
    prev_row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
        prev_row = row
    return prev_row[-1]


def within_one_edit(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def normalize_text(text):
    return re.sub("[a-z]", lambda match: match[0].upper(), text.strip(" "))


def random_words(seed, n, alphabet, max_length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length))) for _ in range(n)
    ]


def test_connected_components_of_long_chain_star_and_pair(either_spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(100, 130)]
        + [(200, 201), (201, 200), (300, 300)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        frame(either_spark, "a int, b int", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(61)),
        set(range(100, 130)),
        {200, 201},
    ]


def test_connected_components_handles_empty_input(spark):
    assert connected_components(frame(spark, "a int, b int", [])).collect() == []


def expected_near_duplicates(rows, n_exact):
    def is_match(a, b):
        return sum(x != y for x, y in zip(a[1:], b[1:])) <= 1

    clusters = brute_force_clusters(
        rows, is_match, block=lambda row: row[1 : n_exact + 1]
    )
    return [
        (row[0], min(m[0] for m in cluster), len(cluster))
        for row, cluster in clusters.items()
        if len(cluster) > 1
    ]


def test_near_duplicates_cluster_transitively_and_distinguish_null_from_non_null(
    either_spark,
):
    rng = random.Random(4)
    rows = [
        (n, rng.randrange(4), *rng.choices([None, 0, 1, 2, 3], k=3)) for n in range(70)
    ]
    rows += [(n, 0, None, None, 1) for n in range(70, 100)]
    df = frame(either_spark, "id int, site int, a int, b int, c int", rows)
    clusters_df = similarity.near_duplicate_clusters(
        df, "id", ["site"], ["a", "b", "c"]
    )
    assert_same_rows(clusters_df.collect(), expected_near_duplicates(rows, 1))


def test_near_duplicates_match_brute_force_on_sample_tables(spark, small_tables):
    exact = ["town", "street_name", "block", "resale_price"]
    fuzzy = [
        "month",
        "flat_type",
        "storey_range",
        "floor_area_sqm",
        "flat_model",
        "lease_commence_date",
    ]
    rows = (
        inputs.read_raw_sales(spark, small_tables)
        .select("record_id", *exact, *fuzzy)
        .dropna(subset=exact)
        .collect()
    )
    clusters_df = duplicates.near_duplicate_clusters(spark, small_tables)
    assert_same_rows(clusters_df.collect(), expected_near_duplicates(rows, len(exact)))


def expected_spellings(rows):
    counts = Counter(row for row in map(tuple, rows) if None not in row)
    normalized = {row: re.sub(" +", " ", normalize_text(row[1])) for row in counts}
    clusters = brute_force_clusters(
        counts,
        lambda a, b: within_one_edit(normalized[a], normalized[b]),
        lambda row: (row[0], re.sub("[^0-9]", "", row[1])),
    )
    return [
        (
            *row,
            counts[row],
            min(cluster, key=lambda member: (-counts[member], member))[1],
            len(cluster),
        )
        for row, cluster in clusters.items()
    ]


def test_spelling_clusters_match_single_edit_at_any_position(spark):
    rng = random.Random(5)
    names = [
        "AVE 1",
        "AVE 2",
        " ave  1",
        "AVE1",
        None,
        *random_words(6, 150, "aAB1 é🏠", 6),
    ]
    # Edit a long name at each position. A unique numeric suffix prevents matches through any other pair.
    for pos in range(0, 130):
        stem = "".join(rng.choices("XYZ🏠", k=rng.choice([129, 143, 144])))
        replacement = rng.choice(["", "Q", "Q" + stem[pos : pos + 1], "QQ"])
        names += [f"{stem}{pos}", f"{stem[:pos]}{replacement}{stem[pos + 1 :]}{pos}"]
    long_text = "".join(rng.choices("ABCDEFG", k=5_000))
    names += [long_text + "X", long_text + "Y", long_text + "ZZZ"]
    rows = [("ALDER", name) for name in names] + [("BIRCH", "AVE 1")]
    clusters_df = similarity.spelling_clusters(
        frame(spark, "town string, name string", rows), "name", ["town"]
    )
    assert_same_rows(clusters_df.collect(), expected_spellings(rows))


def test_spelling_clusters_match_brute_force_on_sample_tables(
    either_spark, small_tables
):
    rows = (
        inputs.read_raw_sales(either_spark, small_tables)
        .select("town", "street_name")
        .collect()
    )
    clusters_df = duplicates.street_spelling_clusters(either_spark, small_tables)
    assert_same_rows(clusters_df.collect(), expected_spellings(rows))


def test_edit_distance_join_finds_all_pairs_within_max_distance(spark):
    texts, entries = (set(random_words(seed, 120, "ab🏠é", 8)) for seed in (7, 8))
    joined_df = similarity.edit_distance_join(
        frame(spark, "k int, text string", [(1, text) for text in texts]),
        frame(
            spark, "k int, entry string", [(1, entry) for entry in entries] + [(2, "a")]
        ),
        ["k"],
        max_distance=2,
    )
    pairs = (
        (1, entry, text, edit_distance(text, entry))
        for text in texts
        for entry in entries
    )
    assert_same_rows(joined_df.collect(), [pair for pair in pairs if pair[3] <= 2])


def test_dictionary_suggestions_match_brute_force_on_sample_tables(
    spark, medium_tables
):
    dictionary = inputs.dictionary(spark, medium_tables).collect()
    expected = []
    for column in ("town", "flat_type", "flat_model"):
        allowed = {
            entry.allowed_value for entry in dictionary if entry.field_name == column
        } - {None}
        for value, n_rows in (
            inputs.read_raw_sales(spark, medium_tables)
            .groupBy(column)
            .count()
            .dropna()
            .collect()
        ):
            if value not in allowed:
                ranked = sorted(
                    (edit_distance(normalize_text(value), normalize_text(entry)), entry)
                    for entry in allowed
                )
                nearest = [
                    entry for distance, entry in ranked if distance == ranked[0][0] <= 2
                ]
                best_match = (nearest[0], ranked[0][0]) if nearest else (None, None)
                expected.append((column, value, n_rows, *best_match, len(nearest)))
    assert_same_rows(
        validation.suggest_dictionary_fixes(spark, medium_tables).collect(), expected
    )


def test_normalize_case_uses_unicode_rules_without_trimming(spark):
    entries = [("model", "Véranda"), ("model", "véranda"), ("other", "Loft")]
    dictionary_df = frame(spark, "field_name string, allowed_value string", entries)
    df = frame(spark, "model string", [("VÉRANDA",), ("VÉRANDA ",), ("LOFT",), (None,)])
    assert values(domains.normalize_case(df, "model", dictionary_df)) == [
        "Véranda",
        "VÉRANDA ",
        "LOFT",
        None,
    ]
