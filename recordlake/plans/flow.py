"""Pipeline stages as DataFrames, for analysis and dry runs without writing to a lake."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from recordlake.operators.dedup import deduplicate_by_rank
from recordlake.operators.frames import (
    Split,
    drop_incomplete,
    other_columns,
    filter_by_period,
)
from recordlake.operators.hashing import pseudonymize
from recordlake.operators.rule_sets import build_rules
from recordlake.operators.rules import split_valid
from recordlake.operators.sampling import sample_per_stratum
from recordlake.plans.cleaning import (
    dedup_by_sale_key,
    prepare_sales,
    price_rank,
    sale_key,
)
from recordlake.plans.identifiers import (
    get_best_sale_per_identifier,
    dedup_by_identifier,
    with_resale_identifier,
)
from recordlake.plans.schema import (
    GROUP_MEAN,
    IDENTIFIER,
    RAW_SCHEMA,
    RECORD_ID,
    SOURCE,
)
from recordlake.plans.settings import RunSettings
from recordlake.plans.validation import OPTIONAL_COLUMNS
from recordlake.workspace import pin, pin_columnar


@dataclass(frozen=True, eq=False)
class ResaleFlow:
    """Lazily evaluated pipeline from raw rows to the hashed table.

    Each stage computes its retained rows by aggregation, without materializing the rejected ones. Set
    ``pin_stages`` when reading several stages, so that each is computed only once.
    """

    raw: DataFrame
    dictionary: DataFrame
    settings: RunSettings
    row_id: str = RECORD_ID
    pin_stages: bool = False

    @cached_property
    def validation(self) -> Split:
        return split_valid(
            self.raw, build_rules(self.settings.rule_set, self.dictionary)
        )

    @cached_property
    def prepared(self) -> DataFrame:
        """Valid rows in the run period, before deduplication."""
        return prepare_sales(self.validation.kept, self.settings)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Sales deduplicated by sale key."""
        return self._as_stage(
            deduplicate_by_rank(
                self.prepared, sale_key(self.prepared), price_rank(self.row_id)
            )
        )

    @cached_property
    def identified(self) -> DataFrame:
        """Cleaned sales with their group mean and identifier, which may be null or non-unique."""
        return with_resale_identifier(self._pinned_sales)

    @cached_property
    def transformed(self) -> DataFrame:
        """Sales deduplicated by identifier."""
        return self._as_stage(
            get_best_sale_per_identifier(self._pinned_sales, self.row_id)
        )

    @cached_property
    def hashed(self) -> DataFrame:
        return pseudonymize(self.transformed, IDENTIFIER, self.settings.salt)

    def datasets(self) -> dict[str, DataFrame]:
        """Return the eight datasets of a run, keyed by zone name."""
        return {
            "raw": self.raw,
            "validated": self.validation.kept,
            "failed_validation": self.validation.rejected,
            "cleaned": self.cleaned,
            "failed_sale_key": dedup_by_sale_key(self.prepared, self.row_id).rejected,
            "transformed": self.transformed,
            "failed_identifier": dedup_by_identifier(
                self.identified, self.row_id
            ).rejected.drop(GROUP_MEAN),
            "hashed": self.hashed,
        }

    @cached_property
    def _pinned_sales(self) -> DataFrame:
        return self.cleaned if self.pin_stages else pin_columnar(self.cleaned)

    def _as_stage(self, df: DataFrame) -> DataFrame:
        return pin_columnar(df) if self.pin_stages else df


def dry_run(
    valid_df: DataFrame, settings: RunSettings, rows_per_source: int, seed: int
) -> DataFrame:
    """Run cleaning and identification on a sample of complete rows per source, without writing to any zone.

    All sampled rows are returned. Rows rejected as sale key duplicates have a null identifier and are not ``kept``.
    """
    optional_cols = [*OPTIONAL_COLUMNS, *other_columns(valid_df, RAW_SCHEMA.names)]
    candidates = drop_incomplete(
        filter_by_period(valid_df, "month", settings.period), optional_cols
    )
    sample = pin(
        sample_per_stratum(candidates, [SOURCE], rows_per_source, seed, [RECORD_ID])
    )
    sale_key_split = dedup_by_sale_key(
        prepare_sales(sample.select(*valid_df.columns), settings)
    )
    identifier_split = dedup_by_identifier(with_resale_identifier(sale_key_split.kept))
    flagged_df = Split(
        identifier_split.rows.unionByName(
            sale_key_split.rejected, allowMissingColumns=True
        )
    ).flagged()
    return flagged_df.join(
        sample.select(RECORD_ID, *other_columns(sample, valid_df.columns)), RECORD_ID
    )
