"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from recordlake.llm import quality, toxicity
from recordlake.llm.archive import read_archive, write_archive
from recordlake.llm.decontamination import flag_contaminated
from recordlake.llm.embedding_dedup import near_duplicate_vectors
from recordlake.llm.language import identify_languages, train_language_model
from recordlake.llm.line_dedup import drop_repeated_lines
from recordlake.llm.mixing import plan_mix, assign_cyclic_weights
from recordlake.llm.simhash import find_near_duplicate_groups
from recordlake.llm.tasks import configure_arrow_batch_size
from recordlake.llm.token_shards import read_token_shards, write_token_shards
from recordlake.llm.warc import PAGE_ID_FIELD, get_header_field, build_response_records
from recordlake.queries.inputs import output_path, table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "byte_bpe_50k.json"
# Use a fixed crawl time because the pages table has no timestamp.
CRAWL_TIME = datetime(2026, 7, 17, tzinfo=timezone.utc)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds and flagging the rest as ``held_out``."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    scored_df = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    predicted = col("language").alias("lang_pred")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), predicted, "score", "word_share"
    )


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and summarize each document."""
    return write_and_summarize_token_shards(
        documents(spark, data_dir), output_path(spark, "tokens")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    return find_near_duplicate_groups(documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, training on labels that are not ``held_out``."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = toxicity.train_toxicity_model(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_prediction(
        toxicity.score_toxicity(docs, model), held_out, toxicity.THRESHOLD, "sentences"
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, matching four-word runs in any order."""
    return flag_contaminated(
        documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and bad lines, training on labels that are not ``held_out``."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = quality.train_quality_model(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_prediction(
        quality.score_quality(docs, model), held_out, quality.THRESHOLD, "bad_lines"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    deduplicated_df = drop_repeated_lines(
        documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id", "text", size("removed_lines").alias("n_removed"), "removed_lines"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling 5, 2, 1 and at most three epochs."""
    docs = documents(spark, data_dir)
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, storing each payload under its highest page id, and summarize the reconstructed records."""
    folder = output_path(spark, "archive")
    write_archive(
        build_response_records(table(spark, data_dir, "pages"), CRAWL_TIME),
        folder,
        rank=_page_id("warc_head"),
    )
    return read_archive(spark, folder).select(
        _page_id("warc_head").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        col("stored_type").alias("record_type"),
        _page_id("response_head").alias("refers_to"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and component, linking same-label vectors with cosine similarity >= 0.98."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session's Arrow batch size for long texts and load the ``documents`` table."""
    configure_arrow_batch_size(spark)
    return table(spark, data_dir, "documents")


def write_and_summarize_token_shards(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards to ``folder`` and return each stored document's offset, token count and checksum."""
    write_token_shards(
        docs,
        folder,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
    )
    stored_df = read_token_shards(docs.sparkSession, folder, as_bytes=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_prediction(
    scored_df: DataFrame, held_out: Column, threshold: float, evidence_col: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        evidence_col,
    )


def _page_id(header_col: str) -> Column:
    return get_header_field(col(header_col), PAGE_ID_FIELD).cast("bigint")
