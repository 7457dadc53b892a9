"""From raw documents to token shards: drop toxic, repeated and leaked documents, mix the sources, and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. Null or empty
texts pass the toxicity and decontamination filters; one such row survives deduplication and is dropped during
mixing. Duplicate rows are reduced to one. Null ids sort last, a null source is treated as a separate source, and
empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from recordlake.llm.decontamination import drop_contaminated
from recordlake.llm.mixing import mix_sources, assign_cyclic_weights
from recordlake.llm.queries import (
    SOURCE_WEIGHTS,
    documents,
    write_and_summarize_token_shards,
)
from recordlake.llm.simhash import drop_near_duplicates
from recordlake.llm.toxicity import drop_toxic, train_toxicity_model
from recordlake.queries.inputs import output_path, table
from recordlake.session import build_session
from recordlake.workspace import pin_columnar


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled ones. Each row is scored only on its full text.

    Null and empty texts score the same as a text with no toxicity cues. If there are no labels, all rows are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity_model(documents(spark, sf_dir), table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3).

    Null texts and texts with no words form one cluster. Null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, regardless of position or order.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Upsampled copies keep their id.

    A null source sorts last, and rows with no words are dropped. ``n_chars`` is recomputed to reflect truncation.
    """
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards, and return each stored document's ``start``, ``n_tokens`` and ``ids_crc32``.

    A null or empty text encodes to just the end-of-document id. Duplicates are all written, null ids sort last,
    and empty input produces no shards.
    """
    return write_and_summarize_token_shards(
        docs, folder or output_path(spark, "tokens")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each intermediate result as Parquet.

    Shards are written to ``folder``, which defaults to a temporary directory deleted when the application exits.
    """
    *filter_stages, (_, write_stage) = STAGES
    docs = documents(spark, sf_dir)
    for _, stage in filter_stages:
        docs = pin_columnar(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, folder)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token shards")
    args = parser.parse_args()
    summary_df = run(build_session(), args.tables, args.output)
    summary_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
