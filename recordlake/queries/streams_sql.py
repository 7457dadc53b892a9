"""DuckDB reference SQL for the final output of the jobs in `recordlake.queries.streams`."""

from recordlake.queries.inputs_sql import (
    CLEANED_SALE_COLUMNS,
    CSV_ROWS,
    CSV_CTES,
    DISTINCT_NOTICES,
    FAILED_COLUMNS,
    IS_VALID_MONTH,
    IN_PERIOD,
    SALE_KEY_COLUMNS,
    SALE_COLUMNS,
    YEAR,
    pipeline_ctes,
)

STREAM_CSV_INGEST_SQL = f"""
WITH {CSV_CTES}
SELECT file_name, l.tabling_version, count(r.tabling_version) AS n_loaded, count(*) - 1 - n_loaded AS n_malformed,
       sum(resale_price) AS price_sum
FROM resale_csv_lines l LEFT JOIN {CSV_ROWS} r USING (file_name, line_no) GROUP BY file_name, l.tabling_version
"""

STREAM_VALIDATE_SQL = f"""
SELECT *, failed_columns = '' AS passed
FROM (SELECT notice_id, {SALE_COLUMNS}, {FAILED_COLUMNS} AS failed_columns FROM {DISTINCT_NOTICES})
"""

STREAM_BEST_PRICE_UPSERT_SQL = f"""
SELECT {SALE_KEY_COLUMNS}, notice_id, resale_price, count(*) OVER (PARTITION BY {SALE_KEY_COLUMNS}) AS n_notices FROM {DISTINCT_NOTICES}
QUALIFY row_number() OVER (PARTITION BY {SALE_KEY_COLUMNS} ORDER BY resale_price DESC NULLS LAST, notice_id) = 1
"""

STREAM_GROUP_MEANS_SQL = f"""
SELECT month, town, flat_type, count(*) AS n_notices, count(resale_price) AS n_priced,
       round(avg(resale_price))::BIGINT AS avg_price_group, left(avg_price_group::VARCHAR, 2) AS avg_price_digits
FROM {DISTINCT_NOTICES} WHERE {IN_PERIOD} GROUP BY month, town, flat_type
"""

STREAM_HASHED_ZONE_SQL = f"""
WITH {pipeline_ctes(DISTINCT_NOTICES, "notice_id")} SELECT notice_id, {CLEANED_SALE_COLUMNS}, resale_identifier FROM hashed
"""

STREAM_PRICE_ALERTS_SQL = f"""
WITH cohorts AS (
    SELECT {YEAR} AS fence_year, flat_type, quantile_cont(resale_price, 0.25) AS q1,
           quantile_cont(resale_price, 0.75) AS q3
    FROM resale_raw WHERE {IS_VALID_MONTH} AND flat_type IS NOT NULL AND resale_price IS NOT NULL GROUP BY ALL)
SELECT notice_id, month, n.flat_type, resale_price, fence_year, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence, if(resale_price < lower_fence, 'low', 'high') AS side
FROM (SELECT *, {YEAR} AS year FROM {DISTINCT_NOTICES}) n
ASOF JOIN cohorts c ON n.flat_type = c.flat_type AND n.year >= c.fence_year
WHERE resale_price NOT BETWEEN lower_fence AND upper_fence
"""

STREAM_DAILY_FEED_HEALTH_SQL = f"""
WITH deliveries AS (
    SELECT notice_id, make_timestamp(epoch_us(published_at))::DATE AS day, {FAILED_COLUMNS} <> '' AS is_invalid,
           epoch_us(published_at) - epoch_us(registered_at) > 720 * 3600 * 1000000::BIGINT AS is_late
    FROM resale_feed)
SELECT day, count(*) AS n_deliveries, count(DISTINCT notice_id) AS n_notices,
       count(DISTINCT notice_id) FILTER (is_late) AS n_late, count(DISTINCT notice_id) FILTER (is_invalid) AS n_invalid,
       n_invalid / n_notices AS invalid_share, n_invalid * 5 > n_notices AS alert
FROM deliveries GROUP BY day
"""
