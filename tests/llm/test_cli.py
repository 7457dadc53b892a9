import os

import pytest
from pyspark.errors import AnalysisException

from recordlake.llm.cli import main
from recordlake.llm.queries import TOKENIZER_NAME
from recordlake.llm.token_shards import read_token_shards
from tests.builders import frame, values
from tests.llm.corpora import corpus


def test_commands_chain_and_refuse_to_overwrite_output(spark, tmp_path):
    input_dir, deduped_dir, shard_dir = (
        str(tmp_path / name) for name in ("given", "distinct", "shards")
    )
    corpus(spark, ["one two three", "One two  three", "four five six"]).write.parquet(
        input_dir
    )
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    main(["drop-near-duplicates", "--input", input_dir, "--output", deduped_dir])
    main(
        [
            "encode",
            "--input",
            deduped_dir,
            "--output",
            shard_dir,
            "--tokenizer",
            tokenizer,
            "--end-id",
            "7",
        ]
    )
    assert sorted(
        (row.doc_id, row.ids[-1])
        for row in read_token_shards(spark, shard_dir).collect()
    ) == [(0, 7), (2, 7)]
    with pytest.raises(AnalysisException, match="already exists"):
        main(["drop-near-duplicates", "--input", input_dir, "--output", deduped_dir])


def test_filter_trains_on_examples_not_input(spark, tmp_path):
    input_dir, examples_dir, labels_dir, output_dir = (
        str(tmp_path / name) for name in ("given", "examples", "labels", "kept")
    )
    # "zrutx" is a synthetic toxic word.
    corpus(spark, ["a fine day", "a zrutx day"]).write.parquet(input_dir)
    corpus(spark, ["what a zrutx"] * 20 + ["what a day"] * 80).write.parquet(
        examples_dir
    )
    frame(
        spark, "doc_id bigint, toxic int", [(n, int(n < 20)) for n in range(100)]
    ).write.parquet(labels_dir)
    main(
        [
            "drop-toxic",
            "--input",
            input_dir,
            "--examples",
            examples_dir,
            "--labels",
            labels_dir,
            "--output",
            output_dir,
        ]
    )
    assert values(spark.read.parquet(output_dir)) == [0]
