"""Run a single corpus step, reading Parquet and writing to a new directory: ``python -m recordlake.llm --help``.

Filters preserve the input schema, so a scheduler can chain them in any order and retry a failed step.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from recordlake.llm.decontamination import drop_contaminated
from recordlake.llm.embedding_dedup import near_duplicate_vectors
from recordlake.llm.language import identify_languages, train_language_model
from recordlake.llm.line_dedup import drop_repeated_lines
from recordlake.llm.mixing import mix_sources
from recordlake.llm.quality import drop_low_quality, train_quality_model
from recordlake.llm.simhash import drop_near_duplicates
from recordlake.llm.tasks import configure_arrow_batch_size
from recordlake.llm.token_shards import write_token_shards
from recordlake.llm.toxicity import drop_toxic, train_toxicity_model
from recordlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session()
    configure_arrow_batch_size(spark)
    input_df = spark.read.parquet(options.input)
    if options.command == "encode":
        write_token_shards(input_df, options.output, options.tokenizer, options.end_id)
    else:
        tables = (spark.read.parquet(getattr(options, name)) for name in options.tables)
        options.step(input_df, *tables).write.parquet(options.output)


def _identify_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    return identify_languages(docs, train_language_model(examples))


def _drop_toxic(docs: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    return drop_toxic(docs, train_toxicity_model(examples, labels))


def _drop_low_quality(
    docs: DataFrame, examples: DataFrame, labels: DataFrame
) -> DataFrame:
    return drop_low_quality(docs, train_quality_model(examples, labels))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m recordlake.llm", description="Run one step on a corpus."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    paths = argparse.ArgumentParser(add_help=False)
    paths.add_argument("--input", required=True, help="a Parquet table")
    paths.add_argument("--output", required=True, help="a new folder")

    def add_step(
        name: str, step: Callable[..., DataFrame], help_text: str, **tables: str
    ) -> None:
        step_cmd = commands.add_parser(name, parents=[paths], help=help_text)
        for table, columns in tables.items():
            step_cmd.add_argument(
                f"--{table}", required=True, help=f"a Parquet table of {columns}"
            )
        step_cmd.set_defaults(step=step, tables=list(tables))

    training_tables = {
        "examples": "doc_id and text, to learn from",
        "labels": "doc_id and the examples' toxic or quality",
    }
    add_step(
        "languages",
        _identify_languages,
        "name each document's language",
        examples="doc_id, text and lang",
    )
    add_step("drop-toxic", _drop_toxic, "drop toxic documents", **training_tables)
    add_step(
        "drop-low-quality",
        _drop_low_quality,
        "drop documents with too many bad lines",
        **training_tables,
    )
    add_step(
        "drop-near-duplicates",
        drop_near_duplicates,
        "keep one of each group of near copies",
    )
    add_step(
        "drop-repeated-lines",
        drop_repeated_lines,
        "cut out lines that nearly repeat earlier ones",
    )
    add_step(
        "drop-contaminated",
        drop_contaminated,
        "drop documents that leak a test",
        benchmark="item_id and text",
    )
    add_step(
        "mix",
        mix_sources,
        "bring the sources to target weights",
        weights="source and weight",
    )
    add_step(
        "group-vectors",
        near_duplicate_vectors,
        "group the near copies among vec_id, embedding and label",
    )

    encode_cmd = commands.add_parser(
        "encode", parents=[paths], help="write token shards"
    )
    encode_cmd.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    encode_cmd.add_argument(
        "--end-id", type=int, default=0, help="the id that ends each document"
    )
    return parser
