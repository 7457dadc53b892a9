"""DuckDB reference SQL for the queries in `recordlake.queries.audits`."""

from recordlake.queries.inputs_sql import (
    BLOCK_DIGITS,
    CLEANED_SALE_COLUMNS,
    IN_PERIOD,
    SALE_KEY_COLUMNS,
    YEAR,
    pipeline_ctes,
    identifier,
)

_STAGE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, {stage_no} AS stage_no, (SELECT count(*) FROM {input_table}) AS rows_in,
               (SELECT count(*) FROM {output_table}) AS rows_kept,
               (SELECT count(*) FROM {input_table} ANTI JOIN {output_table} USING (record_id)) AS rows_removed"""
    for stage_no, stage, input_table, output_table in [
        (1, "validate", "resale_raw", "valid"),
        (2, "scope", "valid", "cleaning"),
        (3, "sale_key", "cleaning", "identification"),
        (4, "identifier", "identification", "transformed"),
        (5, "hash", "transformed", "hashed"),
    ]
)

STAGE_RECONCILIATION_SQL = f"""
WITH {pipeline_ctes()}
SELECT *, rows_kept / nullif(rows_in, 0) AS kept_ratio, rows_kept + rows_removed = rows_in AS balanced
FROM ({_STAGE_COUNTS_SQL})
"""

RECORD_LINEAGE_SQL = f"""
WITH {pipeline_ctes()}
SELECT v.record_id,
       CASE WHEN v.failed_columns <> '' THEN 'invalid'
            WHEN c.record_id IS NULL THEN 'out_of_period'
            WHEN c.sale_winner <> v.record_id THEN 'sale_key_duplicate'
            WHEN i.resale_identifier IS NULL THEN 'no_identifier'
            WHEN i.winner <> v.record_id THEN 'identifier_duplicate'
            ELSE 'published' END AS fate,
       CASE fate WHEN 'sale_key_duplicate' THEN c.sale_winner WHEN 'identifier_duplicate' THEN i.winner END
           AS beaten_by,
       i.winner AS published_as
FROM validation v
LEFT JOIN cleaning c ON c.record_id = v.record_id
LEFT JOIN identification i ON i.record_id = c.sale_winner
"""

RECONCILE_COUNTS_SQL = f"""
WITH {pipeline_ctes()}
SELECT count(*) AS rows_in, count(*) FILTER (failed_columns = '') AS rows_kept,
       count(*) FILTER (failed_columns <> '') AS rows_rejected, rows_kept + rows_rejected = rows_in AS balanced
FROM validation
"""

ROW_RATIO_SQL = f"""
WITH {pipeline_ctes()}
SELECT count(*) AS rows_before, count(*) FILTER (winner = record_id) AS rows_after,
       rows_after / nullif(rows_before, 0) AS ratio
FROM identification
"""

DISCARDED_ROWS_SQL = f"""
WITH {pipeline_ctes()} SELECT record_id, tabling_version, {CLEANED_SALE_COLUMNS} FROM cleaning ANTI JOIN hashed USING (record_id)
"""

RESTRICT_TO_KEYS_SQL = f"""
WITH {pipeline_ctes()} SELECT resale_raw.*, resale_identifier FROM resale_raw RIGHT JOIN hashed USING (record_id)
"""

IDENTIFIER_COLLISIONS_SQL = f"""
WITH {pipeline_ctes()}
SELECT resale_identifier, count(*) AS n_rows, count(DISTINCT {YEAR}) AS n_years, count(DISTINCT town) AS n_towns,
       count(DISTINCT street_name) AS n_streets, count(DISTINCT flat_type) AS n_flat_types,
       min(resale_price) AS min_price, max(resale_price) AS max_price, min(winner) AS kept_record_id
FROM identification WHERE resale_identifier IS NOT NULL GROUP BY resale_identifier HAVING count(*) > 1
"""

_EXTENSION_COLUMNS = ("year", "town", "flat_type", "street_name", "storey_range")
_IDENTIFIER_VARIANTS_SQL = " UNION ALL ".join(
    f"""SELECT '{",".join(_EXTENSION_COLUMNS[:n_added])}' AS added_columns, {n_added} AS n_added, count(*) AS n FROM sales
        GROUP BY {", ".join(("resale_identifier", *_EXTENSION_COLUMNS[:n_added]))}"""
    for n_added in range(len(_EXTENSION_COLUMNS) + 1)
)

IDENTIFIER_EXTENSIONS_SQL = f"""
WITH {pipeline_ctes()}, sales AS (SELECT *, {YEAR} AS year FROM identification WHERE resale_identifier IS NOT NULL)
SELECT added_columns, n_added, sum(n)::BIGINT AS n_sales, count(*) AS n_published, max(n) AS most_sharing_one,
       n_published / n_sales AS published_share
FROM ({_IDENTIFIER_VARIANTS_SQL}) GROUP BY added_columns, n_added
"""

IDENTIFIER_DEDUP_BIAS_SQL = f"""
WITH {pipeline_ctes()}
SELECT year, flat_type, count(*) AS n_before, count(*) FILTER (kept) AS n_after, n_after / n_before AS kept_ratio,
       avg(resale_price) AS mean_before, avg(resale_price) FILTER (kept) AS mean_after,
       median(resale_price) AS median_before, median(resale_price) FILTER (kept) AS median_after
FROM (SELECT *, {YEAR} AS year, winner = record_id AS kept FROM identification) GROUP BY year, flat_type
"""

IDENTIFIER_REVIEW_EXPORT_SQL = f"""
WITH {pipeline_ctes()}
SELECT row_number() OVER (ORDER BY month, town, flat_type, record_id) AS sort_no, record_id, month, town, flat_type,
       block, resale_price, avg_price_group, {BLOCK_DIGITS} AS block_digits,
       left(avg_price_group::VARCHAR, 2) AS avg_price_digits, right(month, 2) AS month_digits,
       left(town, 1) AS town_initial,
       'S-' || block_digits || '-' || avg_price_digits || '-' || month_digits || '-' || town_initial
           AS resale_identifier_validate
FROM identification
"""

_USABLE_SALE_FILTER = f"town IS NOT NULL AND block IS NOT NULL AND {IN_PERIOD}"


def _group_means_sql(relation: str) -> str:
    return f"""(
        SELECT month, town, flat_type, round(avg(price))::BIGINT AS mean
        FROM (SELECT {SALE_KEY_COLUMNS}, max(resale_price) AS price FROM {relation} WHERE {_USABLE_SALE_FILTER} GROUP BY ALL) GROUP BY ALL)"""


IDENTIFIER_REMAP_AFTER_FEED_SQL = f"""
WITH sales AS (SELECT {SALE_KEY_COLUMNS}, min(record_id) AS record_id FROM resale_raw WHERE {_USABLE_SALE_FILTER} GROUP BY ALL),
    priced AS (
        SELECT s.*, a.mean AS old_mean, b.mean AS new_mean FROM sales s
        JOIN {_group_means_sql("resale_raw")} a
          ON s.month = a.month AND s.town = a.town AND s.flat_type IS NOT DISTINCT FROM a.flat_type
        JOIN {_group_means_sql("(FROM resale_raw UNION ALL BY NAME FROM resale_feed)")} b
          ON s.month = b.month AND s.town = b.town AND s.flat_type IS NOT DISTINCT FROM b.flat_type)
SELECT record_id, month, town, flat_type, {identifier("old_mean")} AS old_identifier,
       {identifier("new_mean")} AS new_identifier
FROM priced WHERE old_identifier IS DISTINCT FROM new_identifier
"""

HASH_LOOKUP_SQL = f"""
WITH {pipeline_ctes()}
SELECT DISTINCT resale_identifier, sha256(resale_identifier) AS identifier_hash,
       sha256('example-salt' || resale_identifier) AS salted_hash
FROM identification WHERE resale_identifier IS NOT NULL
"""

HASH_COLLISION_AUDIT_SQL = f"""
WITH {pipeline_ctes()}
SELECT tabling_version, count(*) AS n_rows, count(DISTINCT resale_identifier) AS n_identifiers,
       count(DISTINCT sha256(resale_identifier)) AS n_digests, n_rows = n_identifiers AND n_rows = n_digests AS is_sound
FROM transformed GROUP BY ROLLUP (tabling_version)
"""

# An identifier is in the candidate set if and only if its mean price component has two digits.
DIGEST_REVERSAL_AUDIT_SQL = f"""
WITH {pipeline_ctes()}
SELECT record_id, sha256(t.resale_identifier) AS resale_identifier,
       if(avg_price_group >= 10, t.resale_identifier, NULL) AS recovered_identifier, avg_price_group >= 10 AS recovered
FROM transformed t
"""
