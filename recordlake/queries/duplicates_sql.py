"""DuckDB reference SQL for the queries in `recordlake.queries.duplicates`."""

from recordlake.queries.inputs_sql import IN_PERIOD, SALE_KEY_COLUMNS

KEY_MULTIPLICITY_SQL = " UNION ALL ".join(
    f"""(SELECT '{key_name}' AS key_name, nb_rows, count(*) AS n_keys, n_keys / sum(n_keys) OVER () AS pcnt,
                max(nb_rows) OVER () = 1 AS is_unique
         FROM (SELECT count(*) AS nb_rows FROM resale_raw GROUP BY {key_cols}) GROUP BY nb_rows)"""
    for key_name, key_cols in {
        "sale": SALE_KEY_COLUMNS,
        "sale_and_price": f"{SALE_KEY_COLUMNS}, resale_price",
        "building_month": "month, town, street_name, block",
    }.items()
)

DUPLICATE_KEY_ROWS_SQL = f"""
SELECT *, count(*) OVER sale AS nb_rows, count(DISTINCT tabling_version) OVER sale AS n_sources
FROM resale_raw WINDOW sale AS (PARTITION BY {SALE_KEY_COLUMNS}) QUALIFY nb_rows > 1
"""

SOURCE_OVERLAP_SQL = f"""
WITH priced AS (SELECT *, max(resale_price) OVER (PARTITION BY {SALE_KEY_COLUMNS}, tabling_version) AS price FROM resale_raw),
    sales AS (
        SELECT array_to_string(list_sort(list(DISTINCT tabling_version)), ',') AS sources, count(*) AS n,
               count(DISTINCT price) AS prices, max(price) - min(price) AS gap
        FROM priced GROUP BY {SALE_KEY_COLUMNS})
SELECT sources, count(*) AS n_keys, sum(n)::BIGINT AS n_rows, count(*) FILTER (prices > 1) AS n_price_conflicts,
       max(gap) AS largest_price_gap
FROM sales GROUP BY sources
"""

KEEP_TOP_PRICE_TIES_SQL = f"""
WITH judged AS (
    SELECT *, max(resale_price) OVER (PARTITION BY {SALE_KEY_COLUMNS}) AS max_price_in_key,
           coalesce(resale_price = max_price_in_key, false) AS kept
    FROM resale_raw WHERE {IN_PERIOD})
SELECT record_id, resale_price, max_price_in_key, kept,
       count(*) FILTER (kept) OVER (PARTITION BY {SALE_KEY_COLUMNS}) AS n_kept_in_key
FROM judged
"""
