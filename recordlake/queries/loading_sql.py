"""DuckDB SQL equivalents of the queries in `recordlake.queries.loading`."""

from recordlake.queries.inputs_sql import (
    CSV_ROWS,
    CSV_CTES,
    IS_VALID_MONTH,
    IN_PERIOD,
    SALE_KEY_COLUMNS,
    SALE_COLUMNS,
    unified_sources_sql,
    with_record_ids,
)

CSV_TO_RAW_ZONE_SQL = f"""
WITH {CSV_CTES} SELECT * FROM {with_record_ids(CSV_ROWS, "file_name, line_no")}
"""

CSV_REJECTED_LINES_SQL = f"""
WITH {CSV_CTES}
SELECT file_name, line_no, tabling_version, line_text, reason, bad_column FROM judged_lines WHERE reason IS NOT NULL
"""

CSV_TYPE_INFERENCE_SQL = f"""
WITH {CSV_CTES}
SELECT tabling_version, name AS column_name,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text,
       CASE WHEN n_text > 0 OR n_empty = count(*) THEN 'string'
            WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
       CASE WHEN name IN ('floor_area_sqm', 'resale_price') THEN 'double'
            WHEN name = 'block' THEN 'string' ELSE inferred_type END AS final_type
FROM fields GROUP BY tabling_version, name
"""

UNIFY_SOURCES_SQL = f"SELECT * FROM {unified_sources_sql()}"

STRICT_APPEND_SOURCES_SQL = """
SELECT 2 AS tabling_version, * FROM resale_source_2 UNION ALL SELECT 3, * FROM resale_source_3
"""

_COLUMN_TYPES = " UNION ALL ".join(
    f"SELECT {version} AS source, column_name, replace(lower(column_type), 'varchar', 'string') AS kind "
    f"FROM (DESCRIBE resale_source_{version})"
    for version in (1, 2, 3, 4)
)

SOURCE_SCHEMA_DIFF_SQL = f"""
SELECT column_name, max(kind) FILTER (source = 1) AS type_1, max(kind) FILTER (source = 2) AS type_2,
       max(kind) FILTER (source = 3) AS type_3, max(kind) FILTER (source = 4) AS type_4,
       count(*) = 4 AND count(DISTINCT kind) = 1 AS all_match
FROM ({_COLUMN_TYPES}) GROUP BY column_name
"""

_CAST_LEGACY_SOURCE = """(
    SELECT 1 AS tabling_version, NULL::BIGINT AS remaining_lease,
           * REPLACE (block::VARCHAR AS block, floor_area_sqm::DOUBLE AS floor_area_sqm,
                      resale_price::DOUBLE AS resale_price,
                      coalesce((SELECT min(allowed_value) FROM allowed_values
                                WHERE field_name = 'flat_model' AND lower(allowed_value) = lower(flat_model)),
                               flat_model) AS flat_model)
    FROM resale_source_1)"""

BACKFILL_LEGACY_SOURCE_SQL = f"""
SELECT * FROM resale_raw UNION ALL SELECT * FROM {with_record_ids(_CAST_LEGACY_SOURCE, "row_pos")}
"""

_ORIGINAL_AND_REISSUE = """(
    SELECT true AS is_old, * FROM resale_source_4 UNION ALL SELECT false, * FROM resale_source_4_reissue)"""

SOURCE_REISSUE_DIFF_SQL = f"""
WITH compared AS (
    SELECT {SALE_KEY_COLUMNS}, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new,
           max(resale_price) FILTER (is_old) AS old_price, max(resale_price) FILTER (NOT is_old) AS new_price
    FROM {_ORIGINAL_AND_REISSUE} GROUP BY ALL)
SELECT {SALE_KEY_COLUMNS},
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed'
            WHEN old_price IS DISTINCT FROM new_price THEN 'repriced'
            WHEN n_old <> n_new THEN 'recounted' END AS change,
       n_old, n_new, old_price, new_price
FROM compared WHERE change IS NOT NULL
"""

ROW_CROSSWALK_AFTER_REISSUE_SQL = f"""
WITH numbered AS (
    SELECT is_old, row_pos, month, dense_rank() OVER (ORDER BY {SALE_COLUMNS}) AS content,
           row_number() OVER (PARTITION BY is_old, {SALE_COLUMNS} ORDER BY row_pos) AS k
    FROM {_ORIGINAL_AND_REISSUE})
SELECT a.row_pos AS old_row_pos, b.row_pos AS new_row_pos, coalesce(a.month, b.month) AS month,
       CASE WHEN b.row_pos IS NULL THEN 'gone' WHEN a.row_pos IS NULL THEN 'new' ELSE 'matched' END AS status
FROM (FROM numbered WHERE is_old) a FULL JOIN (FROM numbered WHERE NOT is_old) b USING (content, k)
"""

REPLACE_CHANGED_MONTHS_SQL = f"""
WITH months AS (
    SELECT if({IS_VALID_MONTH}, month, 'invalid') AS month_key,
           count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after,
           list(content ORDER BY content) FILTER (is_old) = list(content ORDER BY content) FILTER (NOT is_old) AS same
    FROM (SELECT *, dense_rank() OVER (ORDER BY {SALE_COLUMNS}) AS content FROM {_ORIGINAL_AND_REISSUE}) GROUP BY 1)
SELECT month_key,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'dropped'
            WHEN same THEN 'unchanged' ELSE 'replaced' END AS action,
       rows_before, rows_after
FROM months
"""

UPSERT_FEED_INTO_SALES_SQL = f"""
WITH rivals AS (
    SELECT {SALE_KEY_COLUMNS}, resale_price, record_id, NULL::BIGINT AS notice_id FROM resale_raw WHERE {IN_PERIOD}
    QUALIFY row_number() OVER (PARTITION BY {SALE_KEY_COLUMNS} ORDER BY resale_price DESC NULLS LAST, record_id) = 1
    UNION ALL SELECT {SALE_KEY_COLUMNS}, resale_price, NULL, notice_id FROM resale_feed WHERE {IN_PERIOD}),
winners AS (
    SELECT {SALE_KEY_COLUMNS}, resale_price, max(record_id) OVER (PARTITION BY {SALE_KEY_COLUMNS}) AS record_id, notice_id FROM rivals
    QUALIFY row_number() OVER (PARTITION BY {SALE_KEY_COLUMNS} ORDER BY resale_price DESC NULLS LAST, notice_id NULLS FIRST) = 1)
SELECT *, CASE WHEN notice_id IS NULL THEN 'unchanged' WHEN record_id IS NULL THEN 'inserted'
               ELSE 'updated' END AS status
FROM winners
"""
