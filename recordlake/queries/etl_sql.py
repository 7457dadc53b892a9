"""DuckDB reference SQL for the queries in `recordlake.queries.etl`."""

from recordlake.queries.inputs_sql import (
    CLEANED_SALE_COLUMNS,
    CSV_ROWS,
    CSV_CTES,
    FAILED_COLUMNS,
    IN_PERIOD,
    IS_COMPLETE,
    SALE_KEY_COLUMNS,
    VALIDATION_PREDICATES,
    pipeline_ctes,
    cleaning_ctes,
    sampling_hash_sql,
    unified_sources_sql,
    with_record_ids,
)

RESALE_ETL_END_TO_END_SQL = f"""
WITH {CSV_CTES}, {pipeline_ctes(with_record_ids(CSV_ROWS, "file_name, line_no"))}
SELECT record_id, tabling_version, {CLEANED_SALE_COLUMNS}, resale_identifier FROM hashed
"""

VALIDATE_AND_QUARANTINE_SQL = f"""
SELECT *, failed_columns = '' AS passed FROM (SELECT *, {FAILED_COLUMNS} AS failed_columns FROM resale_raw)
"""

CLEAN_RESALES_SQL = f"""
WITH {pipeline_ctes()}
SELECT record_id, tabling_version, {CLEANED_SALE_COLUMNS}, sale_winner = record_id AS kept FROM cleaning
"""

IDENTIFY_RESALES_SQL = f"""
WITH {pipeline_ctes()}
SELECT record_id, tabling_version, month, town, flat_type, block, resale_price, avg_price_group, resale_identifier,
       coalesce(winner = record_id, false) AS kept
FROM identification
"""

HASH_IDENTIFIERS_SQL = f"""
WITH {pipeline_ctes()}
SELECT record_id, tabling_version, {CLEANED_SALE_COLUMNS}, resale_identifier FROM hashed
"""

PUBLISH_HASHED_TABLE_SQL = f"""
WITH {pipeline_ctes()}
SELECT tabling_version, month, count(*) AS n_sales, count(DISTINCT town) AS n_towns,
       min(resale_price) AS min_price, max(resale_price) AS max_price, avg(resale_price) AS avg_price
FROM hashed GROUP BY ALL
"""

RESALE_ETL_RESTART_SQL = f"""
WITH {pipeline_ctes()},
    zones AS (
        SELECT 'raw' AS zone, * FROM resale_raw
        UNION ALL BY NAME
        SELECT if(failed_columns = '', 'validated', 'failed_validation') AS zone, * FROM validation
        UNION ALL BY NAME
        SELECT if(sale_winner = record_id, 'cleaned', 'failed_sale_key') AS zone, * EXCLUDE (remaining_lease)
        FROM cleaning
        UNION ALL BY NAME
        SELECT if(winner = record_id, 'transformed', 'failed_identifier') AS zone, * EXCLUDE (remaining_lease)
        FROM identification
        UNION ALL BY NAME
        SELECT 'hashed' AS zone, * EXCLUDE (remaining_lease) FROM hashed)
SELECT zone, tabling_version, count(*) AS n_rows, count(DISTINCT record_id) AS n_record_ids,
       sum(resale_price) AS price_sum
FROM zones GROUP BY ALL
"""

_PARTITION_TOTALS = "SELECT tabling_version, month, count(*) AS n, sum(resale_price) AS total FROM hashed GROUP BY ALL"

SCHEDULED_FULL_REFRESH_SQL = f"""
WITH first_run AS (WITH {pipeline_ctes(unified_sources_sql())} {_PARTITION_TOTALS}),
     second_run AS (WITH {pipeline_ctes(unified_sources_sql("resale_source_4_reissue"))} {_PARTITION_TOTALS})
SELECT tabling_version, month, coalesce(a.n, 0) AS rows_before, coalesce(b.n, 0) AS rows_after,
       a.total AS price_sum_before, b.total AS price_sum_after
FROM first_run a FULL JOIN second_run b USING (tabling_version, month)
"""

SAMPLED_DRY_RUN_SQL = f"""
WITH drawn AS (
        SELECT *, row_number() OVER (PARTITION BY tabling_version ORDER BY {sampling_hash_sql(4, "record_id")})::INT AS draw_no,
               count(*) OVER (PARTITION BY tabling_version) AS n_candidates
        FROM resale_raw WHERE {FAILED_COLUMNS} = '' AND {IN_PERIOD} AND {IS_COMPLETE}
        QUALIFY draw_no <= 5),
    {cleaning_ctes("drawn")}
SELECT c.tabling_version, c.draw_no, c.n_candidates, record_id, c.remaining_lease, i.resale_identifier,
       coalesce(i.winner = record_id, false) AS kept
FROM cleaning c LEFT JOIN identification i USING (record_id)
"""


def _failed_checks_sql(required_cols: list[str]) -> str:
    def first_failed_check_sql(column: str) -> str:
        check = "pattern" if column in ("month", "storey_range") else "membership"
        return f"""CASE WHEN {column} IS NULL THEN '{column}:not_null'
                        WHEN NOT {VALIDATION_PREDICATES.get(column, "true")} THEN '{column}:{check}' END"""

    return f"concat_ws(',', {', '.join(map(first_failed_check_sql, sorted(required_cols)))})"


ROLL_OUT_RULE_SET_SQL = f"""
WITH judged AS (
        SELECT *, {_failed_checks_sql(list(VALIDATION_PREDICATES))} AS checks_before,
               {_failed_checks_sql([*SALE_KEY_COLUMNS.split(", "), "resale_price"])} AS checks_after
        FROM resale_raw),
    first_run AS (WITH {cleaning_ctes("(FROM judged WHERE checks_before = '')")} FROM hashed),
    second_run AS (WITH {cleaning_ctes("(FROM judged WHERE checks_after = '')")} FROM hashed)
SELECT record_id, j.tabling_version, j.checks_before, j.checks_after,
       a.resale_identifier AS digest_before, b.resale_identifier AS digest_after
FROM judged j LEFT JOIN first_run a USING (record_id) LEFT JOIN second_run b USING (record_id)
"""
