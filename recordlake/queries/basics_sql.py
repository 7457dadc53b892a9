"""DuckDB reference SQL for the queries in `recordlake.queries.basics`."""

from recordlake.queries.coverage_sql import MONTH_GAPS_SQL
from recordlake.queries.inputs_sql import (
    FLAT_COLUMNS,
    IN_PERIOD,
    MONTH_DATE,
    pipeline_ctes,
)

SCOPE_PERIOD_SQL = f"SELECT * FROM resale_raw WHERE {IN_PERIOD}"

RESHAPE_COLUMNS_SQL = f"""
SELECT record_id, tabling_version, {FLAT_COLUMNS}, lease_commence_date AS lease_commence_year, resale_price FROM resale_raw
"""

NON_NULL_VALUES_SQL = (
    "SELECT remaining_lease FROM resale_raw WHERE remaining_lease IS NOT NULL"
)

PERIOD_PARTS_SQL = f"""
SELECT record_id, month, {MONTH_DATE} AS monthdate, year(monthdate)::INT AS year,
       strftime(monthdate, '%m') AS month_digits
FROM resale_raw
"""

COUNT_BY_SQL = (
    "SELECT tabling_version, month, count(*) AS n FROM resale_raw GROUP BY ALL"
)

CALENDAR_SPINE_SQL = f"SELECT monthdate FROM ({MONTH_GAPS_SQL})"

WITH_ROW_INDEX_SQL = "SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS row_index FROM resale_raw"

WITH_GROUP_MEAN_SQL = """
SELECT record_id, month, town, flat_type, resale_price,
       round(avg(resale_price) OVER (PARTITION BY month, town, flat_type))::BIGINT AS avg_price_group
FROM resale_raw
"""

ATTACH_COLUMNS_SQL = f"""
WITH {pipeline_ctes()}
SELECT resale_raw.*, resale_identifier AS published_digest FROM resale_raw LEFT JOIN hashed USING (record_id)
"""
