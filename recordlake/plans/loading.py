"""Ingestion of source data into the raw zone."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from recordlake.operators.domains import normalize_case
from recordlake.operators.frames import REJECT_REASON
from recordlake.operators.schemas import require_schema
from recordlake.operators.summaries import count_by
from recordlake.operators.unify import tag_source, union_diagonal, with_record_id
from recordlake.plans.lake import Lake, StageManifest
from recordlake.plans.schema import (
    CSV_TYPE_OVERRIDES,
    GROUP_MEAN,
    IDENTIFIED_SCHEMA,
    NOTICE_SCHEMA,
    ROW_POSITION,
    SALE_SCHEMA,
    SALE_TYPES,
    SOURCE,
)
from recordlake.plans.validation import OPTIONAL_COLUMNS
from recordlake.sources.csv_files import LINE_ORDER, load_csv
from recordlake.sources.csv_lines import ADDED_FIELDS
from recordlake.sources.landing import read_landing
from recordlake.sources.zones import overwrite_partitions, read_zone, write_zone

# Column names used by the pipeline stages. Extra source columns must not collide with them.
_RESERVED_NAMES = {
    *IDENTIFIED_SCHEMA.names,
    *NOTICE_SCHEMA.names,
    *(
        GROUP_MEAN,
        REJECT_REASON,
        "failed_columns",
        "passed",
        "kept",
        "draw_no",
        "n_candidates",
    ),
    *("block_digits", "price_total", "n_priced"),
}


def unify_sources(sources: Mapping[int, DataFrame]) -> DataFrame:
    """Union typed source DataFrames, each with a ``row_pos`` column, and add source tags and record ids."""
    union_df = union_diagonal(
        [tag_source(df, SOURCE, version) for version, df in sources.items()]
    )
    missing = {
        name: lit(None).cast(SALE_TYPES[name])
        for name in OPTIONAL_COLUMNS
        if name not in union_df.columns
    }
    return with_record_id(union_df.withColumns(missing), SOURCE, [ROW_POSITION]).drop(
        ROW_POSITION
    )


def load_rows(lake: Lake, raw: DataFrame) -> StageManifest:
    """Overwrite the raw zone with rows that already have record ids. Extra columns are preserved."""
    require_schema(raw, lake.zone("raw").schema)
    with lake.writing(
        "load", "raw", added=lake.zone("raw").undeclared(raw)
    ) as manifest:
        _write_raw(lake, raw, manifest)
    return manifest


def load_sources(lake: Lake, sources: Mapping[int, DataFrame]) -> StageManifest:
    """Overwrite the raw zone with typed source DataFrames, keyed by source version."""
    return load_rows(lake, unify_sources(sources))


def load_csv_folder(lake: Lake, folder: str) -> StageManifest:
    """Overwrite the raw zone with the CSV files in a landing folder, and quarantine malformed lines.

    Each header field outside the sale schema becomes a string column, null for files that lack it.
    """
    parsed = load_csv(read_landing(lake.spark, folder), SOURCE, SALE_SCHEMA)
    extra_cols = (
        col(ADDED_FIELDS)[header].alias(name)
        for header, name in _sanitize_column_names(parsed.added_names).items()
    )
    raw = with_record_id(parsed.rows, SOURCE, LINE_ORDER).select(
        *lake.zone("raw").schema.names, *extra_cols
    )
    with lake.writing(
        "load", "malformed_lines", "raw", added=lake.zone("raw").undeclared(raw)
    ) as manifest:
        _write_raw(lake, raw, manifest)
        manifest.counts.update(
            write_zone(
                parsed.malformed(), lake.zone("malformed_lines"), rejected=count("*")
            )
        )
    return manifest


def backfill_source(
    lake: Lake, legacy_df: DataFrame, version: int, dictionary: DataFrame
) -> None:
    """Backfill a legacy extract into the raw zone as source ``version``, leaving other partitions untouched.

    Legacy extracts use integers for columns that are now doubles or strings, and uppercase flat models.
    The backfill is idempotent: a rerun overwrites its own partition.
    """
    cast_df = legacy_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in CSV_TYPE_OVERRIDES.items()}
    )
    normalized_df = normalize_case(
        unify_sources({version: cast_df}), "flat_model", dictionary
    )
    require_schema(normalized_df, lake.zone("raw").schema, strict=True)
    lake.mark_changed("raw")
    overwrite_partitions(normalized_df, lake.zone("raw"))


def _sanitize_column_names(headers: Iterable[str]) -> dict[str, str]:
    """Map headers to names of letters, digits and underscores, prefixing ``added_`` if taken or not led by a letter."""
    names, used_names = {}, set(_RESERVED_NAMES)
    for header in headers:
        name = re.sub(r"\W+", "_", header)
        while name.lower() in used_names or not name[0].isalpha():
            name = f"added_{name}"
        names[header] = name
        used_names.add(name.lower())
    return names


def _write_raw(lake: Lake, raw: DataFrame, manifest: StageManifest) -> None:
    zone = lake.zone("raw").with_fields(*raw.schema)
    write_zone(raw, zone)
    row_counts = sorted(
        count_by(read_zone(lake.spark, zone), [SOURCE]).collect(), key=str
    )
    manifest.counts.update(
        {f"source_{version}": n for version, n in row_counts},
        kept=sum(n for _, n in row_counts),
    )
