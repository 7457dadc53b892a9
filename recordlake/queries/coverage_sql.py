"""DuckDB reference SQL for the queries in `recordlake.queries.coverage`."""

from recordlake.queries.inputs_sql import (
    PRICES_WITH_FENCES,
    IS_VALID_MONTH,
    MONTH_DATE,
    NUMBER_COLUMNS,
    TEXT_COLUMNS,
    YEAR,
    cells,
    is_listed,
)

MONTH_GAPS_SQL = f"""
WITH present AS (SELECT {MONTH_DATE} AS monthdate, count(*) AS n FROM resale_raw WHERE {IS_VALID_MONTH} GROUP BY 1),
    spine AS (
        SELECT unnest(generate_series(min(monthdate), max(monthdate), INTERVAL 1 MONTH))::DATE AS monthdate
        FROM present)
SELECT monthdate, coalesce(n, 0) AS n_rows, CASE WHEN n > 0 THEN 1 END AS in_data
FROM spine LEFT JOIN present USING (monthdate)
"""

YEAR_COVERAGE_SQL = f"""
SELECT year(monthdate)::INT AS year, count(*) AS months_expected, count(in_data) AS months_present
FROM ({MONTH_GAPS_SQL}) GROUP BY 1
"""

PROFILE_RAW_ZONE_SQL = f"""
SELECT *, n_flagged / nullif(n, 0) AS share FROM (
    SELECT 'source' AS section, tabling_version::VARCHAR AS item, count(*) AS n,
           count(*) FILTER ({IS_VALID_MONTH} IS NOT TRUE) AS n_flagged
    FROM resale_raw GROUP BY tabling_version
    UNION ALL
    SELECT 'year', year::VARCHAR, months_expected, months_expected - months_present FROM ({YEAR_COVERAGE_SQL})
    UNION ALL
    SELECT 'column', column_name, count(one), count(one) - count(value)
    FROM (SELECT column_name FROM (DESCRIBE resale_raw))
    LEFT JOIN {cells(("record_id", "tabling_version", *TEXT_COLUMNS, *NUMBER_COLUMNS), "VARCHAR", "1 AS one")} USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'outlier', 'all', count(*), count(*) FILTER (resale_price NOT BETWEEN lower_fence AND upper_fence)
    FROM {PRICES_WITH_FENCES})
"""

SOURCE_SPANS_SQL = f"""
WITH dated AS (SELECT tabling_version, {MONTH_DATE} AS day FROM resale_raw),
    spans AS (
        SELECT tabling_version, count(*) AS n_rows, count(*) - count(day) AS n_bad_month, min(day) AS earliest,
               max(day) AS latest, lag(max(day)) OVER (ORDER BY tabling_version) AS previous
        FROM dated GROUP BY tabling_version)
SELECT tabling_version, n_rows, n_bad_month, strftime(earliest, '%Y-%m') AS first_month,
       strftime(latest, '%Y-%m') AS last_month, date_diff('month', previous, earliest)::INT AS months_after_previous,
       CASE WHEN previous IS NOT NULL AND earliest IS NOT NULL THEN (
           SELECT count(*) FROM dated WHERE dated.tabling_version = spans.tabling_version AND day <= previous)
       END AS n_overlap
FROM spans
"""

LATEST_MONTHS_SQL = f"""
SELECT tabling_version, month, count(*) AS number_of_sales,
       row_number() OVER (PARTITION BY tabling_version ORDER BY month DESC)::INT AS recency
FROM (SELECT 2 AS tabling_version, month FROM resale_source_2
      UNION ALL SELECT 3, month FROM resale_source_3
      UNION ALL SELECT 4, month FROM resale_source_4)
WHERE {IS_VALID_MONTH} GROUP BY tabling_version, month QUALIFY recency <= 12
"""

MONTHLY_VOLUME_STATS_SQL = f"""
SELECT count(*) AS n_months, avg(n) AS mean_rows, stddev_samp(n) AS stddev_rows, min(n) AS min_rows,
       quantile_cont(n, 0.25) AS q1_rows, quantile_cont(n, 0.5) AS median_rows, quantile_cont(n, 0.75) AS q3_rows,
       max(n) AS max_rows, first(month ORDER BY n, month) AS thinnest_month,
       first(month ORDER BY n DESC, month) AS fullest_month
FROM (SELECT month, count(*) AS n FROM resale_raw WHERE {IS_VALID_MONTH} GROUP BY month)
"""

TOWN_GAP_RUNS_SQL = f"""
WITH present AS (
        SELECT DISTINCT town, flat_type, {MONTH_DATE} AS day FROM resale_raw
        WHERE {IS_VALID_MONTH} AND {is_listed("town")} AND {is_listed("flat_type")}),
    steps AS (SELECT *, lag(day) OVER (PARTITION BY town, flat_type ORDER BY day) AS previous FROM present)
SELECT town, flat_type, strftime(previous + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
       strftime(day - INTERVAL 1 MONTH, '%Y-%m') AS gap_end, date_diff('month', previous, day)::INT - 1 AS n_months
FROM steps WHERE n_months > 0
"""

FREQUENCY_TABLE_SQL = """
SELECT *, n / sum(n) OVER () AS pcnt, rank() OVER (ORDER BY n DESC) AS size_rank
FROM (SELECT town, flat_type, flat_model, count(*) AS n FROM resale_raw GROUP BY ALL)
"""

RARE_CATEGORIES_SQL = f"""
SELECT *, n < 100 AS is_rare,
       sum(n) OVER (PARTITION BY column_name ORDER BY n) / sum(n) OVER (PARTITION BY column_name) AS tail_share
FROM (SELECT column_name, value, count(*) AS n FROM {cells(("flat_model", "storey_range"), "VARCHAR")}
      WHERE value IS NOT NULL GROUP BY ALL)
"""

CATEGORY_DRIFT_SQL = f"""
WITH dated AS (FROM {cells(("town", "flat_type", "flat_model", "storey_range"), "VARCHAR", f"{YEAR} AS year")}),
    shares AS (
        SELECT column_name, year, value, count(*) AS n, n / sum(n) OVER (PARTITION BY column_name, year) AS share
        FROM dated WHERE year IS NOT NULL GROUP BY column_name, year, value),
    compared AS (
        SELECT coalesce(a.column_name, b.column_name) AS column_name, coalesce(a.year, b.year + 1) AS year,
               a.n, a.share AS this_year, b.share AS last_year
        FROM shares a FULL JOIN shares b
          ON a.column_name = b.column_name AND a.year = b.year + 1 AND a.value IS NOT DISTINCT FROM b.value)
SELECT column_name, year, sum(n)::BIGINT AS n_rows,
       sum(abs(coalesce(this_year, 0) - coalesce(last_year, 0))) / 2 AS distance,
       count(*) FILTER (last_year IS NULL) AS n_new, count(*) FILTER (this_year IS NULL) AS n_gone
FROM compared GROUP BY ALL HAVING count(this_year) > 0 AND count(last_year) > 0
"""

NUMERIC_DRIFT_SQL = f"""
WITH dated AS (
        FROM {cells(("floor_area_sqm", "lease_commence_date", "resale_price"), "DOUBLE", f"{YEAR} AS year")}
        WHERE value IS NOT NULL AND year IS NOT NULL),
    pooled AS (
        SELECT column_name, year, value, true AS is_now FROM dated
        UNION ALL SELECT column_name, year + 1, value, false FROM dated),
    gaps AS (
        SELECT *, count(*) FILTER (is_now) OVER up_to / count(*) FILTER (is_now) OVER pool
                  - count(*) FILTER (NOT is_now) OVER up_to / count(*) FILTER (NOT is_now) OVER pool AS gap
        FROM pooled
        WINDOW pool AS (PARTITION BY column_name, year), up_to AS (PARTITION BY column_name, year ORDER BY value))
SELECT column_name, year, count(*) FILTER (is_now) AS n, count(*) FILTER (NOT is_now) AS n_previous,
       max(abs(gap)) AS ks_distance, median(value) FILTER (is_now) AS median,
       median(value) FILTER (NOT is_now) AS median_previous
FROM gaps GROUP BY ALL HAVING n > 0 AND n_previous > 0
"""
