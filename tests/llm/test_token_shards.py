import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordlake.llm import tokenizer
from recordlake.llm.elias_fano import EliasFano
from recordlake.llm.queries import TOKENIZER_NAME, document_token_ids
from recordlake.llm.storage import open_file
from recordlake.llm.token_shards import (
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from recordlake.queries.inputs import table
from tests.builders import collect_as_dict, session_with
from tests.llm.corpora import corpus, documents, random_text, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ1é好😀\x85\xa0  　\x1c",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=4,
)


def tokenizer_file(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trip(numbers):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(numbers, np.uint64)).to_bytes()
    )
    assert encoded.select(0, len(numbers)).tolist() == numbers


def test_elias_fano_supports_random_access_in_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(0, 2000, 5000))
    encoded = EliasFano.encode(offsets)
    assert [encoded.select(n, n + 1)[0] for n in range(5000)] == offsets.tolist()
    assert encoded.select(255, 1025).tolist() == offsets[255:1025].tolist()
    assert 8 * len(encoded.to_bytes()) / 5000 < np.log2(offsets[-1] / 5000) + 2.2
    with pytest.raises(IndexError):
        encoded.select(5000, 5001)
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 2000)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokenizer.Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))

    @settings(deadline=None, max_examples=500)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected

    assert_matches_reference()


def test_edge_case_rows_round_trip_in_id_order_across_shards(
    spark, tmp_path, plain_ids
):
    session = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [
        (-(2**63), "lowest"),
        (0, None),
        (1, ""),
        (2, "same"),
        (2, "same"),
        (3, random_text(0, 100_000)),
    ]
    rows += [(n, random_text(n, n)) for n in range(4, 40)] + [
        (2**63 - 1, "highest é"),
        (None, "no id"),
        (None, "no id"),
    ]
    output_dir = f"{tmp_path}/with space %41"
    docs = with_conflicting_columns(documents(session, rows[::-1]))
    write_token_shards(docs, output_dir, tokenizer_file(), shard_tokens=200)
    assert len(list(Path(output_dir).glob("*.tokens"))) > 4
    start = 0
    for (doc_id, text), stored in zip(
        rows,
        read_token_shards(spark, output_dir).orderBy("start").collect(),
        strict=True,
    ):
        assert stored == (doc_id, start, len(plain_ids(text)), plain_ids(text))
        start += stored.n_tokens


def test_shard_supports_random_access_and_widens_dtype_for_large_ids(
    spark, tmp_path, plain_ids
):
    texts = [random_text(n, n % 9) for n in range(600)]
    write_token_shards(
        corpus(spark, texts), str(tmp_path), tokenizer_file(), end_id=70_000
    )
    (path,) = tmp_path.glob("*.tokens")
    with open_file(str(path)) as file:
        shard = TokenShard(file)
        assert len(shard) == 600 and shard[512].tolist() == [
            *plain_ids(texts[512])[:-1],
            70_000,
        ]
    # Deliberately corrupted copies of the shard.
    for corrupted in (path.read_bytes()[:-3], path.read_bytes()[4:], b""):
        with pytest.raises(ValueError):
            TokenShard(pa.BufferReader(corrupted))


def test_orphaned_shards_are_ignored_and_overwrite_is_rejected(spark, tmp_path):
    write_token_shards(corpus(spark, ["a", "b"]), str(tmp_path), tokenizer_file())
    (tmp_path / "0000000-000000-abandoned.tokens").write_bytes(
        next(tmp_path.glob("*.tokens")).read_bytes()
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        write_token_shards(corpus(spark, ["c"]), str(tmp_path), tokenizer_file())


def test_empty_table_round_trip(spark, tmp_path):
    write_token_shards(corpus(spark, []), str(tmp_path), tokenizer_file())
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_document_token_ids_matches_per_document_encoding(
    spark, small_tables, plain_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(
        collect_as_dict(
            table(spark, small_tables, "documents"), "doc_id", "text"
        ).items()
    ):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(document_token_ids(spark, small_tables).collect()) == expected
