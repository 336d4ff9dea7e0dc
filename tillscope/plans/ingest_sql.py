"""DuckDB reference SQL for the ingestion queries."""

from tillscope.plans.shared_sql import (
    date,
    exports_cte,
    parse_identifier_sql,
    missing,
    number,
    present,
    sheets_cte,
)

_TYPED_UPLOADS_CTE = f"""
typed AS (
    SELECT upload_id, trim({present("u.invoice_no")}, ' ') AS invoice_no, {present("u.stock_code")} AS stock_code,
           {present("u.description")} AS description, {number("u.quantity")} AS quantity,
           {date("u.invoice_date")} AS invoice_date, {number("u.unit_price")} AS unit_price,
           {parse_identifier_sql("u.customer_id")} AS customer_id, {present("u.country")} AS country
    FROM invoice_uploads u
),
offences AS (
    SELECT upload_id, field, bad_text
    FROM (
        SELECT upload_id, unnest(['customer_id', 'invoice_date', 'quantity', 'unit_price']) AS field,
               unnest([u.customer_id, u.invoice_date, u.quantity, u.unit_price]) AS bad_text,
               unnest([t.customer_id IS NULL, t.invoice_date IS NULL, t.quantity IS NULL, t.unit_price IS NULL])
               AS failed
        FROM invoice_uploads u JOIN typed t USING (upload_id)
    )
    WHERE failed AND NOT {missing("bad_text")}
)"""

SEGMENTATION_CLEAN_LINES = f"""
WITH {_TYPED_UPLOADS_CTE}
SELECT * REPLACE (customer_id::VARCHAR AS customer_id), quantity * unit_price AS total_price
FROM typed
WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
  AND quantity > 0 AND unit_price >= 0
"""

UPLOAD_FIELD_COERCION = f"""
WITH {_TYPED_UPLOADS_CTE}
SELECT upload_id, invoice_date, quantity, unit_price, customer_id, coalesce(fields, []) AS unreadable_fields
FROM typed
LEFT JOIN (SELECT upload_id, list(field ORDER BY field) AS fields FROM offences GROUP BY 1) USING (upload_id)
"""

STRICT_PARSE_GATE = f"""
WITH {_TYPED_UPLOADS_CTE}
SELECT field, bad_text, count(*) AS occurrences, min(upload_id) AS first_upload_id FROM offences GROUP BY ALL
"""

BASKET_CLEAN_LINES = """
SELECT * EXCLUDE (loaded_at), quantity * unit_price AS total_price
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0
"""

CLEANING_FUNNEL = """
WITH outcomes AS (
    SELECT 'segmentation' AS rule_set,
           CASE WHEN invoice_date IS NULL THEN 'no_date'
                WHEN invoice_no IS NULL THEN 'no_invoice'
                WHEN customer_id IS NULL THEN 'no_customer'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                WHEN unit_price IS NULL OR NOT isfinite(unit_price) OR unit_price < 0 THEN 'bad_price'
                ELSE 'kept' END AS outcome,
           1 AS line
    FROM invoice_lines
    UNION ALL
    SELECT 'basket',
           CASE WHEN customer_id IS NULL THEN 'no_customer'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                WHEN unit_price IS NULL OR NOT isfinite(unit_price) OR unit_price <= 0 THEN 'bad_price'
                WHEN invoice_no IS NULL THEN 'no_invoice'
                WHEN description IS NULL THEN 'no_description'
                ELSE 'kept' END,
           1
    FROM invoice_lines
    UNION ALL
    SELECT 'segmentation', unnest(['no_date', 'no_invoice', 'no_customer', 'bad_quantity', 'bad_price', 'kept']), NULL
    UNION ALL
    SELECT 'basket', unnest(['no_customer', 'bad_quantity', 'bad_price', 'no_invoice', 'no_description', 'kept']), NULL
)
SELECT rule_set, outcome, count(line) AS lines, count(line) / (SELECT nullif(count(*), 0) FROM invoice_lines) AS share
FROM outcomes
GROUP BY rule_set, outcome
"""

INVOICE_FILE_CHECK = f"""
WITH {sheets_cte("invoice_files")},
counted AS (
    SELECT file_id, has_lines, h.header, count(line_no) AS data_lines, count(fields) AS well_formed,
           [name FOR name IN ['InvoiceNo', 'InvoiceDate', 'CustomerID'] IF NOT list_contains(h.header, name)] AS absent
    FROM headers h LEFT JOIN data USING (file_id)
    GROUP BY file_id, has_lines, h.header
)
SELECT file_id,
       CASE WHEN NOT has_lines THEN 'empty'
            WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN well_formed = 0 THEN 'no_rows'
            WHEN NOT list_has_all(header, ['Quantity', 'UnitPrice']) THEN 'proxy'
            ELSE 'ok' END AS status,
       absent AS missing_columns, data_lines, data_lines - well_formed AS malformed_lines
FROM counted
"""

INVOICE_FILE_INGEST = (
    f"WITH {exports_cte('invoice_files')} SELECT * EXCLUDE (priced) FROM exported"
)

INVOICE_FILE_TYPE_INFERENCE = f"""
WITH {sheets_cte("invoice_files")},
cells AS (
    SELECT file_id, position, column_name, fields[position] AS cell
    FROM (SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS position FROM headers)
    LEFT JOIN (SELECT * FROM data WHERE fields IS NOT NULL) USING (file_id)
)
SELECT file_id, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND try_cast(cell AS BIGINT) IS NOT NULL)
                THEN 'long'
            WHEN bool_and({missing("cell")} OR {number("cell")} IS NOT NULL) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) FILTER ({missing("cell")}) AS missing_values
FROM cells
GROUP BY ALL
"""

INVOICE_CSV_ROUND_TRIP = """
SELECT * EXCLUDE (loaded_at) REPLACE (CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price)
FROM invoice_lines
"""
