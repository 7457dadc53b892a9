"""DuckDB SQL equivalents of the queries in `recordlake.queries.prices`."""

from recordlake.queries.inputs_sql import (
    PRICES_WITH_FENCES,
    IS_VALID_MONTH,
    MONTH_DATE,
    YEAR,
    pipeline_ctes,
)

FLAG_PRICE_OUTLIERS_SQL = f"""
SELECT *, resale_price < lower_fence OR resale_price > upper_fence AS is_outlier FROM {PRICES_WITH_FENCES}
"""

OUTLIER_SUMMARY_SQL = f"""
SELECT grouping(year) = 1 AS is_total, year, count(*) AS n, count(*) FILTER (resale_price < lower_fence) AS n_low,
       count(*) FILTER (resale_price > upper_fence) AS n_high, n_low + n_high AS n_outlier,
       n_outlier / nullif(n, 0) AS pcnt_outlier
FROM {PRICES_WITH_FENCES} GROUP BY ROLLUP (year)
"""

REPEATED_OUTLIER_TRIMMING_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT record_id, {YEAR} AS year, flat_type, resale_price, 0 AS round_no,
           '-infinity'::DOUBLE AS lower_fence, 'infinity'::DOUBLE AS upper_fence
    FROM resale_raw WHERE {IS_VALID_MONTH} AND flat_type IS NOT NULL AND resale_price IS NOT NULL
    UNION ALL
    SELECT record_id, year, flat_type, resale_price, round_no + 1,
           q1 - 1.5 * (q3 - q1) AS next_lower, q3 + 1.5 * (q3 - q1) AS next_upper
    FROM (SELECT *, quantile_cont(resale_price, 0.25) OVER cohort AS q1,
                 quantile_cont(resale_price, 0.75) OVER cohort AS q3
          FROM passes WHERE resale_price BETWEEN lower_fence AND upper_fence
          WINDOW cohort AS (PARTITION BY year, flat_type))
    QUALIFY bool_or(resale_price NOT BETWEEN next_lower AND next_upper) OVER (PARTITION BY year, flat_type))
FROM passes WHERE resale_price NOT BETWEEN lower_fence AND upper_fence
"""

COMPARABLE_SALES_CHECK_SQL = f"""
SELECT record_id, resale_price, count(*) OVER earlier AS n_comparables,
       floor_area_sqm * sum(resale_price) OVER earlier / sum(floor_area_sqm) OVER earlier AS expected_price,
       resale_price / expected_price AS price_ratio,
       n_comparables >= 5 AND round(price_ratio, 6) NOT BETWEEN 0.5 AND 1.5 AS is_suspect
FROM resale_raw
WHERE {IS_VALID_MONTH} AND town IS NOT NULL AND street_name IS NOT NULL AND flat_type IS NOT NULL
  AND resale_price > 0 AND floor_area_sqm > 0
WINDOW earlier AS (PARTITION BY town, street_name, flat_type ORDER BY {MONTH_DATE}
                   RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
"""

PRICE_DASHBOARD_TOTALS_SQL = f"""
WITH {pipeline_ctes()}
SELECT year, town, flat_type, count(*) AS n_sales, sum(resale_price) AS total_value,
       median(resale_price) AS median_price,
       median(resale_price / floor_area_sqm) FILTER (resale_price > 0 AND floor_area_sqm > 0) AS median_price_per_sqm
FROM (SELECT *, {YEAR} AS year FROM hashed) GROUP BY CUBE (year, town, flat_type)
"""

MONTHLY_PRICE_TREND_SQL = f"""
WITH months AS (
    SELECT town, flat_type, month, {MONTH_DATE} AS day, count(*) AS n, median(resale_price) AS middle,
           sum(resale_price) AS total
    FROM resale_raw WHERE {IS_VALID_MONTH} AND town IS NOT NULL AND flat_type IS NOT NULL AND resale_price > 0 GROUP BY ALL)
SELECT a.town, a.flat_type, a.month, a.n AS n_sales, a.middle AS median_price, a.middle / b.middle AS year_ratio,
       (sum(a.n) OVER recent)::BIGINT AS trailing_sales,
       sum(a.total) OVER recent / trailing_sales AS trailing_mean_price
FROM months a LEFT JOIN months b ON a.town = b.town AND a.flat_type = b.flat_type AND b.day = a.day - INTERVAL 12 MONTH
WINDOW recent AS (PARTITION BY a.town, a.flat_type ORDER BY a.day RANGE INTERVAL 11 MONTH PRECEDING)
"""

MERGE_MODEL_GROUPS_SQL = f"""
WITH sales AS (
    SELECT *, {YEAR} - lease_commence_date AS age,
           (SELECT coalesce(min(value_group), min(allowed_value), '(unlisted)') FROM allowed_values
            WHERE field_name = 'flat_model' AND allowed_value = flat_model) AS model_group
    FROM resale_raw WHERE resale_price > 0 AND floor_area_sqm > 0)
SELECT model_group, age // 10 * 10 AS age_band, count(*) AS n_sales, count(DISTINCT flat_model) AS n_models,
       median(resale_price / floor_area_sqm) AS median_price_per_sqm
FROM sales WHERE age >= 0 GROUP BY ALL
"""
