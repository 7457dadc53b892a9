"""DuckDB SQL equivalents of the queries in `recordlake.queries.samples`."""

from recordlake.queries.inputs_sql import IN_PERIOD, IS_COMPLETE, sampling_hash_sql

TOP_PRICED_SALES_SQL = """
SELECT row_number() OVER (ORDER BY resale_price DESC, month DESC NULLS LAST, record_id)::INT AS place, *
FROM resale_raw WHERE resale_price IS NOT NULL QUALIFY place <= 100
"""

SAMPLE_EXACT_SQL = f"""
SELECT row_number() OVER (ORDER BY {sampling_hash_sql(22345, "record_id")})::INT AS draw_no, * FROM resale_raw
QUALIFY draw_no <= 1000
"""

SAMPLE_STRATIFIED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY tabling_version ORDER BY {sampling_hash_sql(4, "record_id")})::INT AS draw_no,
       count(*) OVER (PARTITION BY tabling_version) AS n_candidates
FROM resale_raw WHERE {IS_COMPLETE} QUALIFY draw_no <= round_even(300 / count(DISTINCT tabling_version) OVER (), 0)
"""

SPOT_CHECK_GROUP_SQL = f"""
WITH picked AS (
    FROM resale_raw WHERE town IS NOT NULL AND flat_type IS NOT NULL AND {IN_PERIOD}
    QUALIFY rank() OVER (ORDER BY {sampling_hash_sql(4, "month, town, flat_type")}) = 1)
SELECT record_id, month, town, flat_type, resale_price, count(*) OVER () AS group_size,
       round(avg(resale_price) OVER ())::BIGINT AS avg_price_group
FROM picked
"""
