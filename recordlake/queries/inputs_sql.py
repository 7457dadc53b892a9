"""Shared DuckDB SQL fragments."""

from __future__ import annotations

FLAT_COLUMNS = "month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model"
SALE_KEY_COLUMNS = f"{FLAT_COLUMNS}, lease_commence_date"
SALE_COLUMNS = f"{SALE_KEY_COLUMNS}, remaining_lease, resale_price"
CLEANED_SALE_COLUMNS = (
    f"{FLAT_COLUMNS}, lease_commence_year, remaining_lease, resale_price"
)
TEXT_COLUMNS = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "flat_model",
)
NUMBER_COLUMNS = (
    "floor_area_sqm",
    "lease_commence_date",
    "remaining_lease",
    "resale_price",
)

IS_VALID_MONTH = "regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')"
IN_PERIOD = "regexp_full_match(month, '201[2-6]-(0[1-9]|1[0-2])')"
YEAR = f"CASE WHEN {IS_VALID_MONTH} THEN try_cast(left(month, 4) AS INT) END"
MONTH_DATE = f"CASE WHEN {IS_VALID_MONTH} THEN try_cast(month || '-01' AS DATE) END"
IS_COMPLETE = " AND ".join(
    f"{column} IS NOT NULL"
    for column in f"{SALE_KEY_COLUMNS}, resale_price".split(", ")
)
BLOCK_DIGITS = "left(lpad(regexp_replace(block, '[^0-9]', '', 'g'), 3, '0'), 3)"
DISTINCT_NOTICES = "(SELECT DISTINCT * FROM resale_feed)"


def is_listed(column: str) -> str:
    return f"coalesce({column} IN (SELECT allowed_value FROM allowed_values WHERE field_name = '{column}'), false)"


# Keep in alphabetical order to match the order in which failed columns are reported.
VALIDATION_PREDICATES = {
    "flat_model": is_listed("flat_model"),
    "flat_type": is_listed("flat_type"),
    "month": f"coalesce({IS_VALID_MONTH}, false)",
    "storey_range": "coalesce(regexp_full_match(storey_range, '[0-9]{2} TO [0-9]{2}'), false)",
    "town": is_listed("town"),
}
FAILED_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(
        f"CASE WHEN NOT {predicate} THEN '{column}' END"
        for column, predicate in VALIDATION_PREDICATES.items()
    )
)


def identifier(avg_price: str) -> str:
    return f"'S' || {BLOCK_DIGITS} || left({avg_price}::VARCHAR, 2) || substr(month, 6, 2) || left(town, 1)"


def sampling_hash_sql(seed: int, columns: str) -> str:
    return f"md5(concat_ws(chr(31), '{seed}', {columns}))"


def cells(
    columns: tuple[str, ...], dtype: str, extra_columns: str = "NULL AS nothing"
) -> str:
    """Build a subquery that unpivots the given raw table columns into ``column_name`` and ``value``."""
    selects = (
        f"SELECT '{c}' AS column_name, {c}::{dtype} AS value, {extra_columns} FROM resale_raw"
        for c in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def cleaning_ctes(
    valid_table: str, row_id: str = "record_id", key: str = SALE_KEY_COLUMNS
) -> str:
    """Build the CTEs that derive ``cleaning``, ``identification`` and ``hashed`` from valid rows."""
    return f"""
    cleaning AS (
        SELECT * EXCLUDE (lease_commence_date, remaining_lease), lease_commence_date AS lease_commence_year,
               (lease_commence_date + 99 - 2027) || ' years, 4 months' AS remaining_lease,
               first({row_id}) OVER (PARTITION BY {key} ORDER BY resale_price DESC NULLS LAST, {row_id}) AS sale_winner
        FROM {valid_table} WHERE {IN_PERIOD}),
    priced AS (
        SELECT *, round(avg(resale_price) OVER (PARTITION BY month, town, flat_type))::BIGINT AS avg_price_group
        FROM cleaning WHERE sale_winner = {row_id}),
    named AS (SELECT *, {identifier("avg_price_group")} AS resale_identifier FROM priced),
    identification AS (
        SELECT *, CASE WHEN resale_identifier IS NOT NULL THEN first({row_id}) OVER (
                      PARTITION BY resale_identifier ORDER BY resale_price DESC NULLS LAST, {row_id}) END AS winner
        FROM named),
    transformed AS (SELECT * FROM identification WHERE winner = {row_id}),
    hashed AS (SELECT * REPLACE (sha256(resale_identifier) AS resale_identifier) FROM transformed)"""


def pipeline_ctes(
    raw: str = "resale_raw", row_id: str = "record_id", key: str = SALE_KEY_COLUMNS
) -> str:
    """Build the ``validation`` and ``valid`` CTEs, followed by those from `cleaning_ctes`."""
    return f"""
    validation AS (SELECT *, {FAILED_COLUMNS} AS failed_columns FROM {raw}),
    valid AS (SELECT * EXCLUDE (failed_columns) FROM validation WHERE failed_columns = ''),
    {cleaning_ctes("valid", row_id, key)}"""


def with_record_ids(relation: str, order_by: str, columns: str = SALE_COLUMNS) -> str:
    return f"""(
        SELECT lpad(tabling_version::VARCHAR, 3, '0') || '-' || lpad(
                   (row_number() OVER (ORDER BY tabling_version, {order_by}) - 1)::VARCHAR,
                   length((count(*) OVER () - 1)::VARCHAR)::INT, '0') AS record_id,
               tabling_version, {columns}
        FROM {relation})"""


def unified_sources_sql(latest_source: str = "resale_source_4") -> str:
    union_sql = f"""(
        SELECT 2 AS tabling_version, * FROM resale_source_2
        UNION ALL BY NAME SELECT 3 AS tabling_version, * FROM resale_source_3
        UNION ALL BY NAME SELECT 4 AS tabling_version, * FROM {latest_source})"""
    return with_record_ids(union_sql, "row_pos")


# Parse archived CSV lines into ``fields`` (one row per field of each well-formed line)
# and ``judged_lines`` (each line with its rejection reason, if any).
CSV_CTES = r"""
    split AS (
        SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)*') AS closed,
               [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS parts
        FROM resale_csv_lines),
    shaped AS (
        SELECT l.*, h.parts AS names,
               CASE WHEN l.line_text = '' THEN 'blank'
                    WHEN l.line_text = h.line_text THEN 'header'
                    WHEN NOT l.closed OR len(l.parts) <> len(h.parts) THEN 'field_count' END AS flaw
        FROM split l JOIN split h ON l.file_name = h.file_name AND h.line_no = 1 WHERE l.line_no > 1),
    fields AS (
        SELECT *, CASE WHEN value IS NULL THEN 'empty'
                       WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN 'integer'
                       WHEN regexp_full_match(value, '-?[0-9]{1,18}\.[0-9]+') THEN 'decimal'
                       ELSE 'text' END AS kind
        FROM (SELECT line_id, tabling_version, unnest(names) AS name, unnest(parts) AS value,
                     generate_subscripts(names, 1) AS place
              FROM shaped WHERE flaw IS NULL)),
    bad_numbers AS (
        SELECT line_id, arg_min(name, place) AS bad_column FROM fields
        WHERE name IN ('lease_commence_date', 'remaining_lease') AND kind IN ('decimal', 'text')
           OR name IN ('floor_area_sqm', 'resale_price') AND kind = 'text'
        GROUP BY line_id),
    judged_lines AS (
        SELECT *, coalesce(flaw, CASE WHEN bad_column IS NOT NULL THEN 'bad_number' END) AS reason
        FROM shaped LEFT JOIN bad_numbers USING (line_id))"""

_CSV_TYPES = dict.fromkeys(TEXT_COLUMNS, "VARCHAR") | dict(
    zip(NUMBER_COLUMNS, ("DOUBLE", "BIGINT", "BIGINT", "DOUBLE"))
)
CSV_ROWS = "(SELECT tabling_version, file_name, line_no, {} FROM judged_lines WHERE reason IS NULL)".format(
    ", ".join(
        f"try_cast(parts[list_position(names, '{c}')] AS {dtype}) AS {c}"
        for c, dtype in _CSV_TYPES.items()
    )
)

# Each raw row with its cohort's price quartiles and IQR fences.
PRICES_WITH_FENCES = """(
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT record_id, left(month, 4) AS year, flat_type, resale_price,
                 count(*) OVER cohort AS group_samplesize,
                 quantile_cont(resale_price, 0.25) OVER cohort AS q1,
                 quantile_cont(resale_price, 0.5) OVER cohort AS group_median,
                 quantile_cont(resale_price, 0.75) OVER cohort AS q3
          FROM resale_raw WINDOW cohort AS (PARTITION BY left(month, 4), flat_type)))"""
