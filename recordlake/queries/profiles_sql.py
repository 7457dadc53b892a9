"""DuckDB SQL equivalents of the queries in `recordlake.queries.profiles`."""

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from recordlake.queries.inputs_sql import (
    NUMBER_COLUMNS,
    SALE_COLUMNS,
    TEXT_COLUMNS,
    cells,
)

_ALL_TEXTS = ("record_id", *TEXT_COLUMNS)
_ALL_NUMBERS = ("tabling_version", *NUMBER_COLUMNS)
_ALL_COLUMNS = (*_ALL_TEXTS, *_ALL_NUMBERS)


def _union_per_column(columns: tuple[str, ...], template: str) -> str:
    """Render ``template`` for each column, replacing ``$c`` with its name, and union the queries."""
    return " UNION ALL ".join(
        f"({template.replace('$c', column)})" for column in columns
    )


def _union_per_column_pair(columns: tuple[str, ...], template: str) -> str:
    """Render ``template`` for each column pair, replacing ``$a`` and ``$b`` with the names, and union the queries."""
    pairs = combinations(sorted(columns), 2)
    return " UNION ALL ".join(
        f"({template.replace('$a', a).replace('$b', b)})" for a, b in pairs
    )


_VALUE_COUNTS = f"""(
    SELECT column_name, value AS text_value, NULL::DOUBLE AS number_value, count(*) AS n
    FROM {cells(_ALL_TEXTS, "VARCHAR")} WHERE value IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, value, count(*)
    FROM {cells(_ALL_NUMBERS, "DOUBLE")} WHERE value IS NOT NULL GROUP BY ALL)"""

PROFILE_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows, 13 AS n_columns, 8 AS n_text_columns, 5 AS n_numeric_columns,
       13 * count(*) - ({" + ".join(f"count({column})" for column in _ALL_COLUMNS)}) AS missing_cells,
       missing_cells / nullif(13 * n_rows, 0) AS missing_share,
       count(*) - count(DISTINCT (tabling_version, {SALE_COLUMNS})) AS duplicate_rows,
       duplicate_rows / nullif(n_rows, 0) AS duplicate_share
FROM resale_raw
"""

PROFILE_COLUMNS_SQL = _union_per_column(
    _ALL_COLUMNS,
    """
    SELECT '$c' AS column_name, replace(replace(lower(typeof(min(v))), 'varchar', 'string'), 'integer', 'int')
               AS data_type,
           count(v) AS n_values, count(*) - count(v) AS n_null, n_null / nullif(count(*), 0) AS null_share,
           count(DISTINCT v) AS n_distinct, count(v) FILTER (copies = 1) AS n_once,
           n_distinct / nullif(n_values, 0) AS distinct_share,
           if(data_type = 'string', min(v)::VARCHAR, NULL) AS min_text,
           if(data_type = 'string', max(v)::VARCHAR, NULL) AS max_text
    FROM (SELECT $c AS v, count(*) OVER (PARTITION BY $c) AS copies FROM resale_raw)""",
)

PROFILE_VALUES_SQL = " UNION ALL ".join(
    f"""(SELECT column_name, '{kind}' AS kind,
                row_number() OVER (PARTITION BY column_name ORDER BY {order_by})::INT AS place, text_value, number_value, n
         FROM {_VALUE_COUNTS} QUALIFY place <= 10)"""
    for kind, order_by in {
        "common": "n DESC, text_value, number_value",
        "smallest": "text_value, number_value",
        "largest": "text_value DESC, number_value DESC",
    }.items()
)

_NUMBER_STATISTICS = """
    SELECT '$c' AS column_name, count(v) AS n, count(*) - count(v) AS n_missing,
           count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (v < 0) AS n_negative,
           min(v) AS min_value, max(v) AS max_value, sum(v) AS total, avg(v) AS mean,
           var_samp(v) AS variance, stddev_samp(v) AS stddev,
           quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, quantile_cont(v, 0.95) AS p95, q3 - q1 AS iqr, mad(v) AS mad,
           if(min(v) < max(v), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
           if(min(v) < max(v), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS kurtosis
    FROM (SELECT $c::DOUBLE AS v, $c - avg($c) OVER () AS d FROM resale_raw)"""

PROFILE_NUMERIC_SQL = _union_per_column(NUMBER_COLUMNS, _NUMBER_STATISTICS)
ALL_NUMBER_STATISTICS = _union_per_column(_ALL_NUMBERS, _NUMBER_STATISTICS)

PROFILE_HISTOGRAMS_SQL = f"""
WITH present AS (FROM {cells(NUMBER_COLUMNS, "DOUBLE")} WHERE value IS NOT NULL),
    ranges AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM present GROUP BY ALL),
    bins AS (SELECT *, unnest(range(if(lo = hi, 1, 50)))::INT AS bin FROM ranges),
    placed AS (
        SELECT column_name, if(lo = hi, 0, least(floor(50 * (value - lo) / (hi - lo)), 49))::INT AS bin, count(*) AS n
        FROM present JOIN ranges USING (column_name) GROUP BY ALL)
SELECT column_name, bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
       coalesce(n, 0) AS n
FROM bins LEFT JOIN placed USING (column_name, bin)
"""

PROFILE_TEXT_LENGTHS_SQL = _union_per_column(
    TEXT_COLUMNS,
    r"""
    SELECT '$c' AS column_name, count($c) AS n_values, min(length($c))::INT AS min_length,
           max(length($c))::INT AS max_length, avg(length($c)) AS mean_length, median(length($c)) AS median_length,
           count(*) FILTER ($c = '') AS n_empty,
           count(*) FILTER (trim($c, ' ' || chr(9) || chr(10) || chr(13)) <> $c) AS n_padded,
           count(*) FILTER (regexp_matches($c, '[^\x00-\x7F]')) AS n_non_ascii
    FROM resale_raw""",
)

PROFILE_TEXT_TOKENS_SQL = rf"""
WITH texts AS (FROM {cells(TEXT_COLUMNS, "VARCHAR", "record_id")}),
    tokens AS (
        SELECT column_name, record_id, 'word' AS kind, unnest(regexp_extract_all(value, '[^ \t\n\r]+')) AS token
        FROM texts
        UNION ALL SELECT column_name, record_id, 'char', unnest(regexp_extract_all(value, '(?s).')) FROM texts)
SELECT column_name, kind, token, count(*) AS n_occurrences, count(DISTINCT record_id) AS n_rows FROM tokens GROUP BY ALL
"""

AUDIT_CATEGORICALS_SQL = _union_per_column(
    _ALL_TEXTS,
    rf"""
    SELECT '$c' AS column_name, count(v) AS n_values, count(DISTINCT v) AS n_distinct,
           n_distinct * 10 > n_values * 9 AS near_key, count(DISTINCT folded) AS n_folded,
           count(DISTINCT folded) FILTER (v <> first_spelling) AS n_variant_groups,
           avg(regexp_full_match(folded, '-?[0-9]+(\.[0-9]+)?')::INT) AS numeric_share,
           avg(regexp_full_match(folded, '[0-9]{{4}}-(0[1-9]|1[0-2])(-[0-9]{{2}})?')::INT) AS date_share
    FROM (SELECT *, min(v) OVER (PARTITION BY folded) AS first_spelling
          FROM (SELECT $c AS v, translate(trim($c, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS folded
                FROM resale_raw))""",
)

FORMAT_SHAPES_SQL = f"""
SELECT column_name,
       value.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g').regexp_replace('[a-z]', 'a', 'g')
           AS shape,
       count(*) AS n_rows, count(DISTINCT value) AS n_distinct,
       n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share, min(value) AS example
FROM {cells(("month", "block", "storey_range"), "VARCHAR")} WHERE value IS NOT NULL GROUP BY column_name, shape
"""

_SPEARMAN = """
    SELECT '$a' AS column_a, '$b' AS column_b, count(*) AS n,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman
    FROM (SELECT rank() OVER (ORDER BY $a) + (count(*) OVER (PARTITION BY $a) - 1) / 2 AS x,
                 rank() OVER (ORDER BY $b) + (count(*) OVER (PARTITION BY $b) - 1) / 2 AS y
          FROM resale_raw WHERE $a IS NOT NULL AND $b IS NOT NULL)"""

PROFILE_RANK_CORRELATIONS_SQL = _union_per_column_pair(NUMBER_COLUMNS, _SPEARMAN)

# Each empty contingency table cell contributes its expected count to chi-square.
# Expected counts sum to n, so the empty cells together contribute n - sum(expected).
PROFILE_ASSOCIATIONS_SQL = _union_per_column_pair(
    (
        "flat_model",
        "flat_type",
        "price_band",
        "storey_range",
        "tabling_version",
        "town",
    ),
    """
    SELECT '$a' AS column_a, '$b' AS column_b, coalesce(sum(seen), 0)::BIGINT AS n,
           count(DISTINCT x) AS levels_a, count(DISTINCT y) AS levels_b,
           if(least(levels_a, levels_b) > 1, sum((seen - expected) ** 2 / expected) + n - sum(expected), NULL)
               AS chi_square,
           sqrt(abs(chi_square) / (n * (least(levels_a, levels_b) - 1))) AS cramers_v
    FROM (SELECT *, sum(seen) OVER (PARTITION BY x) * sum(seen) OVER (PARTITION BY y) / sum(seen) OVER () AS expected
          FROM (SELECT $a AS x, $b AS y, count(*) AS seen
                FROM (SELECT *, floor(resale_price / 100000)::BIGINT AS price_band FROM resale_raw)
                WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL))""",
)

_BINS = ", ".join(f"""CASE WHEN {c} IS NULL THEN NULL
             WHEN {c} = min({c}) OVER () THEN 0
             ELSE least(floor(20 * ({c}::DOUBLE - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ())), 19)
        END::INT AS bin_of_{c}""" for c in NUMBER_COLUMNS)
_PAIR_BIN_COUNTS = """
    SELECT '$a' AS column_a, '$b' AS column_b, bin_of_$a AS bin_a, bin_of_$b AS bin_b, count(*) AS n
    FROM binned WHERE bin_a IS NOT NULL AND bin_b IS NOT NULL GROUP BY ALL"""

PROFILE_INTERACTIONS_SQL = f"WITH binned AS (SELECT {_BINS} FROM resale_raw) {_union_per_column_pair(NUMBER_COLUMNS, _PAIR_BIN_COUNTS)}"

_MISSING = ", ".join(
    f"if({column} IS NULL, '{column}', NULL)"
    for column in sorted((*TEXT_COLUMNS, *NUMBER_COLUMNS))
)

PROFILE_MISSING_PATTERNS_SQL = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY tabling_version) AS share
FROM (SELECT tabling_version, concat_ws(',', {_MISSING}) AS missing_columns, list_count([{_MISSING}])::INT AS n_missing,
             count(*) AS n_rows
      FROM resale_raw GROUP BY ALL)
"""

PROFILE_DUPLICATE_ROWS_SQL = f"""
SELECT min(record_id) AS first_record_id, tabling_version, {SALE_COLUMNS}, count(*) AS n_copies
FROM resale_raw GROUP BY ALL HAVING count(*) > 1
"""

PROFILE_ALERTS_SQL = f"""
WITH described AS ({PROFILE_COLUMNS_SQL}),
    numbers AS ({ALL_NUMBER_STATISTICS}),
    correlations AS ({_union_per_column_pair(_ALL_NUMBERS, _SPEARMAN)})
SELECT column_name, 'constant' AS alert, n_distinct::DOUBLE AS measure FROM described WHERE n_distinct = 1
UNION ALL SELECT column_name, 'unique', n_distinct FROM described WHERE n_distinct = n_values + n_null
UNION ALL SELECT column_name, 'high_cardinality', n_distinct FROM described
          WHERE data_type = 'string' AND n_distinct > 50
UNION ALL SELECT column_name, 'missing', null_share FROM described WHERE null_share > 0.01
UNION ALL SELECT column_name, 'zeros', n_zero / nullif(n + n_missing, 0) AS share FROM numbers WHERE share > 0.01
UNION ALL SELECT column_name, 'skewed', abs(skewness) FROM numbers WHERE abs(skewness) > 20
UNION ALL SELECT column_name, 'imbalanced', 1 - entropy(value) / log2(greatest(count(DISTINCT value), 2)) AS imbalance
          FROM {cells(_ALL_TEXTS, "VARCHAR")} GROUP BY column_name HAVING count(DISTINCT value) > 1 AND imbalance > 0.5
UNION ALL SELECT column_name, 'correlated', max(abs(spearman)) AS strength
          FROM (SELECT unnest([column_a, column_b]) AS column_name, spearman FROM correlations)
          GROUP BY column_name HAVING strength > 0.5
"""

DESCRIBE_COLUMN_SQL = """
SELECT count(v) AS n, count(*) - count(v) AS n_null, min(v) AS min, max(v) AS max, avg(v) AS mean,
       stddev_samp(v) AS stddev, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3
FROM (SELECT resale_price AS v FROM resale_raw)
"""
