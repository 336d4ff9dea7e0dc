"""DuckDB SQL fragments shared by several query modules."""

VALID_SALES_CTE = """
sales AS (
    SELECT *, quantity * unit_price AS total_price
    FROM invoice_lines
    WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
      AND quantity > 0 AND isfinite(unit_price) AND unit_price >= 0
)"""

PURCHASES_CTE = """
purchases AS (
    SELECT *
    FROM invoice_lines
    WHERE invoice_no IS NOT NULL AND description IS NOT NULL AND customer_id IS NOT NULL
      AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0
)"""


def rfm_sql(sales_relation: str, group_key: str = "true") -> str:
    """Build SQL that computes RFM metrics separately for each ``group_key`` value, returned as ``part``."""
    return f"""
    SELECT {group_key} AS part, customer_id, max(invoice_date) AS last_purchase,
           1 + (epoch_us(max(max(invoice_date)) OVER (PARTITION BY {group_key})) - epoch_us(max(invoice_date)))
               // 86400000000 AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(total_price) AS monetary
    FROM {sales_relation}
    GROUP BY 1, 2"""


def segments_sql(rfm_relation: str) -> str:
    """Build SQL that adds each customer's scaled RFM features (x, y, z) and segment under the standard model."""
    return f"""
    SELECT *, list_position(distances, list_min(distances)) - 1 AS segment, list_min(distances) AS squared_distance
    FROM (
        SELECT *, [(x - c[1]) ** 2 + (y - c[2]) ** 2 + (z - c[3]) ** 2
                   FOR c IN [[0.4, 4, 4], [0.6, 1.2, 1], [2, 0.4, 0.4], [5, 0.5, 0.3]]] AS distances
        FROM (SELECT *, recency / 100 AS x, frequency / 5 AS y, monetary / 5000 AS z FROM {rfm_relation})
    )"""


RFM_CTE = f"{VALID_SALES_CTE}, rfm AS ({rfm_sql('sales')})"
SEGMENTED_CTE = f"{RFM_CTE}, segmented AS ({segments_sql('rfm')})"


def z_score_sql(value: str, window: str = "") -> str:
    """Build SQL for the z-score over a window, using the population standard deviation; 0 if constant."""
    over = f"({value}) OVER ({window})"
    return f"CASE WHEN min{over} = max{over} THEN 0 ELSE ({value} - avg{over}) / stddev_pop{over} END"


def min_max_sql(value: str, window: str = "") -> str:
    """Build SQL that min-max scales a value to [0, 1] over a window; 0 if constant."""
    over = f"({value}) OVER ({window})"
    return f"CASE WHEN min{over} = max{over} THEN 0 ELSE ({value} - min{over}) / (max{over} - min{over}) END"


def finite_or_null_sql(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def missing(text: str) -> str:
    """Build a SQL predicate that checks whether a string is null, blank or a missing-value marker."""
    return f"coalesce(trim({text}, ' ') IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'None'), true)"


def present(text: str) -> str:
    """Build SQL that replaces blank strings and missing-value markers with null."""
    return f"CASE WHEN NOT {missing(text)} THEN {text} END"


def number(text: str) -> str:
    """Build SQL that parses a string as a finite double."""
    is_numeric = rf"regexp_full_match(trim({text}, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} THEN {finite_or_null_sql(f'try_cast({text} AS DOUBLE)')} END"


def parse_identifier_sql(text: str) -> str:
    """Build SQL that parses a numeric string and truncates it to BIGINT; exact for up to 18 decimal places."""
    truncated = f"try_cast(trunc(try_cast({text} AS DECIMAL(38, 18))) AS BIGINT)"
    return f"CASE WHEN {number(text)} IS NOT NULL THEN {truncated} END"


def date(text: str) -> str:
    """Build SQL that parses a date string with an optional time as a timestamp."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    is_valid_format = f"regexp_full_match(trim({text}, ' '), '{pattern}') AND trim({text}, ' ') >= '0001'"
    return (
        f"CASE WHEN {is_valid_format} THEN try_cast(trim({text}, ' ') AS TIMESTAMP) END"
    )


def sheets_cte(files_relation: str) -> str:
    """Build CSV parsing CTEs: ``headers`` (one row per file) and ``data`` (one per record, null fields if malformed)."""
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    return rf"""
raw_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT file_id, regexp_replace(content, '^\x{{FEFF}}', '') AS body,
               [l FOR l IN regexp_split_to_array(body, '\r?\n') IF l <> ''] AS lines
        FROM {files_relation}
    )
),
split_lines AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(line, '{field_pattern}(,{field_pattern})*') THEN
               [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(',' || line, ',{field_pattern}', 1)]
           END AS fields
    FROM raw_lines
),
headers AS (
    SELECT f.file_id, s.file_id IS NOT NULL AS has_lines, coalesce(s.fields, []) AS header
    FROM {files_relation} f LEFT JOIN split_lines s ON s.file_id = f.file_id AND s.line_no = 0
),
data AS (
    SELECT file_id, line_no, header, CASE WHEN len(fields) = len(header) THEN fields END AS fields
    FROM split_lines JOIN headers USING (file_id)
    WHERE line_no > 0
)"""


def exports_cte(files_relation: str) -> str:
    """Build the CTEs ``exported`` (typed rows of files with the required columns) and ``export_sales`` (valid rows)."""

    def field_sql(name: str) -> str:
        return f"fields[list_position(header, '{name}')]"

    return f"""{sheets_cte(files_relation)},
exported AS (
    SELECT file_id, line_no, trim({present(field_sql("InvoiceNo"))}, ' ') AS invoice_no,
           {present(field_sql("StockCode"))} AS stock_code, {present(field_sql("Description"))} AS description,
           CASE WHEN 'Quantity' IN header THEN {number(field_sql("Quantity"))} ELSE 1 END AS quantity,
           {date(field_sql("InvoiceDate"))} AS invoice_date,
           CASE WHEN 'UnitPrice' IN header THEN {number(field_sql("UnitPrice"))} ELSE 1 END AS unit_price,
           {parse_identifier_sql(field_sql("CustomerID"))} AS customer_id, {present(field_sql("Country"))} AS country,
           list_has_all(header, ['Quantity', 'UnitPrice']) AS priced,
           CASE WHEN priced THEN quantity * unit_price ELSE 1 END AS total_price
    FROM data
    WHERE fields IS NOT NULL AND list_has_all(header, ['InvoiceNo', 'InvoiceDate', 'CustomerID'])
),
export_sales AS (
    SELECT *
    FROM exported
    WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
      AND (NOT priced OR quantity > 0 AND unit_price >= 0)
)"""


def descriptive_stats_sql(value: str) -> str:
    """Build the SQL aggregates n, mean, median, mode (smallest value on ties), variance and std."""
    most_frequent = f"list_min([(-e.value::BIGINT, e.key) FOR e IN map_entries(histogram({value}))])[2]"
    return f"""count({value}) AS n, avg({value}) AS mean, median({value}) AS median, {most_frequent} AS mode,
           var_samp({value}) AS variance, stddev_samp({value}) AS std"""


def iqr_fences_sql(relation: str, group_keys: str) -> str:
    """Build SQL for the quartiles and 1.5 * IQR fences of the ``value`` column in each group."""
    return f"""
    SELECT {group_keys}, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM {relation}
    GROUP BY {group_keys}"""


OUTSIDE_FENCES = "(low_fence - value > 1e-9 OR value - high_fence > 1e-9)"
SIDE_AND_FENCE = "if(value < low_fence, 'low', 'high') AS side, if(value < low_fence, low_fence, high_fence) AS fence"

RULE_METRICS = """
    baskets / nullif(total, 0) AS support, baskets / nullif(antecedent_baskets, 0) AS confidence,
    confidence * total / nullif(consequent_baskets, 0) AS lift"""
IS_STRONG_RULE = """(
    10 * baskets >= antecedent_baskets AND baskets::HUGEINT * total > antecedent_baskets::HUGEINT * consequent_baskets
)"""


def pair_rules_ctes(relation: str, group_key: str) -> str:
    """Build the CTEs ``totals``, ``singles``, ``pairs`` and ``pair_rules``, grouped by ``group_key`` as ``part``."""
    return f"""
items AS (SELECT DISTINCT {group_key} AS part, invoice_no, description FROM {relation} WHERE ({group_key}) IS NOT NULL),
totals AS (SELECT part, count(DISTINCT invoice_no) AS total FROM items GROUP BY ALL),
singles AS (SELECT part, description, count(*) AS baskets FROM items GROUP BY ALL),
pairs AS (
    SELECT p.*, total, a.baskets AS antecedent_baskets, c.baskets AS consequent_baskets
    FROM (
        SELECT part, a.description AS antecedent, c.description AS consequent, count(*) AS baskets
        FROM items a JOIN items c USING (part, invoice_no)
        GROUP BY ALL
    ) p
    JOIN totals USING (part)
    JOIN singles a ON a.part = p.part AND a.description = antecedent
    JOIN singles c ON c.part = p.part AND c.description = consequent
),
pair_rules AS (
    SELECT part, antecedent, consequent, baskets, {RULE_METRICS}
    FROM pairs
    WHERE antecedent <> consequent AND 500 * baskets >= total AND {IS_STRONG_RULE}
)"""
