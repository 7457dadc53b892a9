import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordlake.llm.line_dedup import (
    drop_repeated_lines,
    edit_distance,
    find_duplicate_lines,
    generate_variant_keys,
)
from recordlake.llm.queries import documents_without_repeated_lines
from recordlake.llm.text import code_points
from recordlake.queries.inputs import table
from tests.builders import collect_as_dict
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)

LINES = st.text("ab\0é😀", max_size=7)


def within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def reference_duplicate_lines(texts, max_edits):
    lines = [
        (n, i, line)
        for n in sorted(texts)
        for i, line in enumerate(texts[n].split("\n"))
        if line.strip()
    ]
    for index, (doc_id, line_no, line) in enumerate(lines):
        for first_doc_id, first_line_no, earlier_line in lines[:index]:
            if within_edit_distance(line, earlier_line, max_edits):
                edits = min(
                    edits
                    for edits in range(max_edits + 1)
                    if within_edit_distance(line, earlier_line, edits)
                )
                yield doc_id, line_no, first_doc_id, first_line_no, edits
                break


@settings(deadline=None, max_examples=300)
@given(LINES, LINES, st.integers(0, 3))
def test_lines_share_variant_key_iff_within_edit_distance(a, b, max_edits):
    encoded_lines = [code_points(line.encode()) for line in (a, b)]
    keys = [
        set(np.concatenate(list(generate_variant_keys(line, max_edits))))
        for line in encoded_lines
    ]
    assert (
        bool(keys[0] & keys[1])
        == (edit_distance(*encoded_lines, max_edits) <= max_edits)
        == within_edit_distance(a, b, max_edits)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_brute_force(either_spark, max_edits):
    rng = random.Random(max_edits)

    def apply_random_edits(line):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    originals = [
        "",
        "a",
        "aaaaaa",
        *(random_text(n, 1 + n % 5, "abé") for n in range(25)),
    ]
    texts = [
        "\n".join(apply_random_edits(rng.choice(originals)) for _ in range(8))
        for _ in range(40)
    ]
    duplicates_df = find_duplicate_lines(corpus(either_spark, texts), max_edits)
    assert_same_rows(
        duplicates_df.collect(),
        reference_duplicate_lines(dict(enumerate(texts)), max_edits),
    )


def test_handles_edge_case_rows(either_spark):
    long_line = random_text(1, 30_000)
    cases = [
        (None, "footer\nno id", "no id", [0]),
        (0, None, None, []),
        (1, "", "", []),
        (2, "footer\n\nown words\n \nfooters\n\n", "footer\n\nown words\n \n\n", [4]),
        (3, "fotoer\nfooterss", "fotoer", [1]),
        (4, "twice\nfooter", "twice", [1]),
        (4, "twice\nfooter", "twice", [1]),
        (5, long_line, long_line, []),
        (6, long_line[:-9] + "X" + long_line[-9:], "", [0]),
        (7, "footer\n" * 50_000 + "last", "last", list(range(50_000))),
    ]
    deduped_df = drop_repeated_lines(
        with_conflicting_columns(documents(either_spark, [case[:2] for case in cases]))
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines").collect(),
        [(c[0], *c[2:]) for c in cases],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert drop_repeated_lines(corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_tables):
    texts = collect_as_dict(table(spark, small_tables, "documents"), "doc_id", "text")
    removed = {duplicate[:2] for duplicate in reference_duplicate_lines(texts, 1)}
    expected = {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in removed
        )
        for doc_id, text in texts.items()
    }
    assert (
        collect_as_dict(
            documents_without_repeated_lines(spark, small_tables), "doc_id", "text"
        )
        == expected
    )
