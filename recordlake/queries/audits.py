"""Row count reconciliation, lineage, and identifier and hash audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlake.functions.digests import sha256_hex
from recordlake.operators import audits, hashing, joins
from recordlake.plans import identifier_audits, lineage
from recordlake.plans.schema import IDENTIFIER, RECORD_ID, SOURCE
from recordlake.queries import inputs
from recordlake.sources.zones import write_and_read_back

# Placeholder only. A real salt is a secret: pass it in at runtime and never persist it.
EXAMPLE_SALT = "example-salt"


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input, kept and removed row counts for each pipeline stage."""
    return lineage.stage_reconciliation(
        inputs.build_flow(spark, data_dir, pin_stages=True)
    )


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's outcome, the record that superseded it, and the published row it maps to."""
    return lineage.record_lineage(inputs.build_flow(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the valid and rejected row counts sum to the raw row count."""
    flow = inputs.build_flow(spark, data_dir)
    return audits.reconcile_counts(
        flow.raw, flow.validation.kept, flow.validation.rejected
    )


def row_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of cleaned sales retained after deduplicating by identifier."""
    flow = inputs.build_flow(spark, data_dir, pin_stages=True)
    return audits.row_ratio(flow.cleaned, flow.transformed)


def discarded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, in-period sales that are missing from the published table."""
    flow = inputs.build_flow(spark, data_dir)
    return joins.find_removed_rows(flow.prepared, flow.hashed, [RECORD_ID])


def restrict_to_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each published digest back to its unmodified raw row."""
    flow = inputs.build_flow(spark, data_dir)
    return joins.restrict_to_keys(
        flow.raw, flow.hashed.select(RECORD_ID, IDENTIFIER), [RECORD_ID]
    )


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many distinct sales collide on each identifier and which attributes differ."""
    return identifier_audits.identifier_collisions(
        inputs.build_flow(spark, data_dir).identified
    )


def identifier_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that would be published as year, town, type, street and storey are added to the identifier."""
    return identifier_audits.identifier_extensions(
        inputs.build_flow(spark, data_dir).identified
    )


def identifier_dedup_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how deduplicating by identifier biases the published counts and prices."""
    flow = inputs.build_flow(spark, data_dir, pin_stages=True)
    return identifier_audits.dedup_bias(flow.cleaned, flow.transformed)


def identifier_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all cleaned sales, sorted, with their identifier components for manual verification."""
    review_df = identifier_audits.build_review_sheet(
        inputs.build_flow(spark, data_dir).identified
    )
    return write_and_read_back(review_df, inputs.output_path(spark, "identifier_sheet"))


def identifier_remap_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose identifier changes because late or repriced notices shifted their group's mean price."""
    sales_df = inputs.read_raw_sales(spark, data_dir)
    notices_df = inputs.notices(spark, data_dir)
    return identifier_audits.remapped_identifiers(
        sales_df, notices_df, inputs.SETTINGS.period
    )


def hash_lookup(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Write a lookup table outside the lake that maps plaintext identifiers to unsalted and salted digests."""
    lookup_df = hashing.hash_lookup(
        inputs.build_flow(spark, data_dir).transformed, IDENTIFIER, salt
    )
    return write_and_read_back(
        lookup_df, inputs.output_path(spark, "restricted_lookup")
    )


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that hashing preserves every row and produces no collisions."""
    hashed_df = inputs.build_flow(spark, data_dir).transformed.withColumn(
        "digest", sha256_hex(IDENTIFIER)
    )
    return audits.audit_hash_collisions(hashed_df, IDENTIFIER, "digest", [SOURCE])


def digest_reversal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether digests can be reversed by trying to recover identifiers from the published columns."""
    return identifier_audits.recover_identifiers(
        inputs.build_flow(spark, data_dir).hashed
    )
