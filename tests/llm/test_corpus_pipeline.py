from collections import Counter

import pytest

import corpus_pipeline
from recordlake.workspace import pin_columnar
from tests.builders import frame, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = random_text(1000, 30)
CLEAN = {n: random_text(n, 400 if n == 0 else 40) for n in range(100)}
# "zrutx" is a synthetic toxic word.
TOXIC = {
    n: f"{random_text(n, 20)} zrutx {random_text(-n - 5000, 20)}"
    for n in range(100, 120)
}
DUPLICATES = {120: CLEAN[1], 121: CLEAN[1].upper(), 122: CLEAN[0] + " more", 125: ""}
CONTAMINATED = {123: f"{random_text(123, 20)} {ITEM}"}
NULL_TEXTS = {124: None}


def write_tables(spark, folder, texts):
    rows = [
        (n, text, None, [None, "a", "b", "b"][(n or 0) % 4], len(text or ""))
        for n, text in texts
    ]
    with_conflicting_columns(frame(spark, SCHEMA, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC)) for n, _ in texts if n and n % 5]
    frame(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    items = [(0, ITEM)] if texts else []
    frame(spark, "item_id bigint, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    texts = [
        *(CLEAN | TOXIC | DUPLICATES | CONTAMINATED | NULL_TEXTS).items(),
        (2, CLEAN[2]),
        (None, random_text(2000, 40)),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_removes_only_expected_rows(spark, tables):
    results = [spark.read.parquet(f"{tables}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(pin_columnar(stage(spark, results[-1], tables)))
    raw, non_toxic, deduped, decontaminated, mixed, encoded = (
        Counter(values(result)) for result in results
    )
    assert raw - non_toxic == Counter(list(TOXIC))
    assert non_toxic - deduped == Counter([*DUPLICATES, 2])
    assert deduped - decontaminated == Counter(list(CONTAMINATED))
    assert (
        set(mixed) < set(decontaminated) - set(NULL_TEXTS)
        and 1 < max(mixed.values()) <= 3
    )
    assert encoded == mixed
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert results[-2].filter("n_chars <> length(text)").isEmpty()
    assert_conflicting_columns_preserved(results[-2])


def test_run_writes_contiguous_shards_to_output_dir(spark, tables, tmp_path):
    rows = sorted(
        corpus_pipeline.run(spark, tables, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    assert rows[0].start == 0 and all(
        a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:])
    )
    assert list(tmp_path.glob("*.tokens"))


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
