"""DuckDB reference SQL for the queries in `recordlake.queries.validation`."""

from recordlake.queries.inputs_sql import (
    IS_COMPLETE,
    SALE_KEY_COLUMNS,
    VALIDATION_PREDICATES,
    YEAR,
    pipeline_ctes,
    cells,
    sampling_hash_sql,
)

_CHECKS = " UNION ALL ".join(
    f"SELECT record_id, tabling_version, '{column}' AS column_name, {column} AS value, NOT {predicate} AS failed "
    "FROM resale_raw"
    for column, predicate in VALIDATION_PREDICATES.items()
)

VALIDATION_FAULT_DRILL_SQL = f"""
WITH judged AS (
        SELECT record_id, {VALIDATION_PREDICATES["month"]} AND {VALIDATION_PREDICATES["storey_range"]}
               AND town IS NOT NULL AND flat_type IS NOT NULL AND flat_model IS NOT NULL AS passed
        FROM resale_raw),
    drawn AS (
        SELECT record_id, row_number() OVER (ORDER BY {sampling_hash_sql(22345, "record_id")}) AS draw_no
        FROM judged WHERE passed QUALIFY count(*) OVER () >= 5),
    faults AS (
        SELECT 1 AS draw_no, 'month' AS column_name, '2025 January' AS bad_value, true AS caught
        UNION ALL SELECT 2, 'town', 'Taman Mount Austin', count_if(town = 'Taman Mount Austin') = 0 FROM resale_raw
        UNION ALL SELECT 3, 'flat_type', 'Maisonette', count_if(flat_type = 'Maisonette') = 0 FROM resale_raw
        UNION ALL SELECT 4, 'flat_model', 'Model-a', count_if(flat_model = 'Model-a') = 0 FROM resale_raw
        UNION ALL SELECT 5, 'storey_range', 'Higher Floor', true)
SELECT column_name, bad_value, record_id, caught,
       (SELECT count(*) FROM judged WHERE NOT passed) AS rejected_before,
       (SELECT count(*) FROM judged WHERE NOT passed) + (SELECT count(*) FROM faults WHERE caught) AS rejected_after
FROM faults JOIN drawn USING (draw_no)
"""

FAILURE_CASES_SQL = f"""
SELECT record_id, column_name,
       CASE WHEN value IS NULL THEN 'not_null' WHEN column_name IN ('month', 'storey_range') THEN 'pattern'
            ELSE 'membership' END AS check_name,
       value AS failure_value
FROM ({_CHECKS}) WHERE failed
"""

FAILURE_SUMMARY_SQL = f"""
SELECT tabling_version, coalesce(checks.column_name, 'all') AS column_name, count(DISTINCT record_id) AS n_rows,
       count(*) FILTER (failed) AS n_failures, count(*) FILTER (value IS NULL) AS n_null,
       count(DISTINCT record_id) FILTER (failed) AS n_failed_rows, n_failed_rows / n_rows AS failed_share
FROM ({_CHECKS}) checks GROUP BY tabling_version, ROLLUP (checks.column_name)
"""

COMPLETE_ROWS_SQL = f"SELECT * FROM resale_raw WHERE {IS_COMPLETE}"

LEARN_DOMAINS_SQL = f"""
WITH found AS (
        SELECT column_name, value, count(*) AS n FROM {cells(("town", "flat_type", "flat_model"), "VARCHAR")}
        WHERE value IS NOT NULL GROUP BY ALL),
    listed AS (
        SELECT DISTINCT field_name AS column_name, allowed_value AS value, true AS is_listed FROM allowed_values
        WHERE field_name IN ('town', 'flat_type', 'flat_model') AND allowed_value IS NOT NULL)
SELECT column_name, value, coalesce(n, 0) AS n_rows,
       CASE WHEN n IS NULL THEN 'unused' WHEN is_listed THEN 'listed' ELSE 'unlisted' END AS status,
       row_number() OVER (PARTITION BY column_name ORDER BY value) AS sort_no
FROM found FULL JOIN listed USING (column_name, value)
"""

REMAINING_LEASE_BY_CALENDAR_SQL = """
WITH leases AS (
    SELECT record_id, lease_commence_date, make_date(lease_commence_date + 99, 1, 1) AS lease_end FROM resale_raw)
SELECT record_id, lease_commence_date AS lease_commence_year,
       if(lease_end <= DATE '2026-07-17', 0, date_sub('month', DATE '2026-07-17', lease_end)) AS months_left,
       months_left // 12 || ' years, ' || months_left % 12 || ' months' AS remaining_lease,
       lease_end <= DATE '2026-07-17' AS expired
FROM leases
"""

REPORTED_LEASE_AUDIT_SQL = f"""
SELECT record_id, remaining_lease AS reported_years, lease_commence_date + 99 - {YEAR} AS expected_years,
       reported_years - expected_years AS difference,
       CASE WHEN expected_years IS NULL THEN 'unknown' WHEN expected_years > 99 THEN 'sold_before_lease'
            WHEN difference IN (-1, 0, 1) THEN 'consistent' ELSE 'mismatch' END AS verdict
FROM resale_raw WHERE remaining_lease IS NOT NULL
"""

BUILDING_LEASE_REGISTER_SQL = f"""
WITH {pipeline_ctes()},
    votes AS (
        SELECT *, count(lease_commence_date) OVER (PARTITION BY town, street_name, block) AS n_votes,
               count(lease_commence_date) OVER (PARTITION BY town, street_name, block, lease_commence_date) AS n_alike
        FROM (SELECT DISTINCT {SALE_KEY_COLUMNS} FROM resale_raw)),
    register AS (
        SELECT town, street_name, block, n_votes,
               max(lease_commence_date) FILTER (n_alike > n_votes / 2 AND n_alike > 1) AS agreed_year
        FROM votes GROUP BY ALL)
SELECT record_id, town, street_name, block, lease_commence_year, coalesce(n_votes, 0) AS n_votes, agreed_year,
       CASE WHEN town || street_name || block IS NULL THEN 'no_building' WHEN agreed_year IS NULL THEN 'unsettled'
            WHEN lease_commence_year IS NULL THEN 'missing' WHEN lease_commence_year <> agreed_year THEN 'conflict'
            ELSE 'agrees' END AS verdict,
       (agreed_year + 99 - 2027) || ' years, 4 months' AS agreed_remaining_lease
FROM priced LEFT JOIN register USING (town, street_name, block)
"""
