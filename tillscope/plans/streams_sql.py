"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from tillscope.plans.features_sql import chi2_ranks_sql
from tillscope.plans.shared_sql import (
    OUTSIDE_FENCES,
    PURCHASES_CTE,
    RFM_CTE,
    SEGMENTED_CTE,
    SIDE_AND_FENCE,
    VALID_SALES_CTE,
    descriptive_stats_sql,
    exports_cte,
    iqr_fences_sql,
    pair_rules_ctes,
)

STREAM_FILE_INGEST = f"""
WITH distinct_files AS (SELECT min(file_id) AS file_id, content FROM invoice_files GROUP BY file_name, content),
{exports_cte("distinct_files")}
SELECT invoice_date::DATE AS day, count(*) AS lines, sum(total_price) AS total_price FROM export_sales GROUP BY 1
"""

STREAM_CLEAN_DAILY_TOTALS = f"""
WITH {VALID_SALES_CTE}
SELECT invoice_date::DATE AS day, country, count(*) AS lines, sum(s.total_price) AS total_price,
       count(*) FILTER (late) AS late_lines, sum(if(late, s.total_price, 0)) AS late_total_price
FROM (SELECT *, epoch_us(loaded_at) - epoch_us(invoice_date) > 7 * 86400000000 AS late FROM sales) s
WHERE country IS NOT NULL
GROUP BY 1, 2
"""

STREAM_RFM = f"WITH {RFM_CTE} SELECT * EXCLUDE (part) FROM rfm"

STREAM_SEGMENT_SIZES = f"""
WITH {SEGMENTED_CTE}
SELECT segment, count(customer_id) AS customers, coalesce(sum(monetary), 0) AS total_monetary
FROM range(4) AS numbers(segment) LEFT JOIN segmented USING (segment)
GROUP BY 1
"""

STREAM_PAIR_RULES = f"WITH {PURCHASES_CTE}, {pair_rules_ctes('purchases', 'true')} SELECT * EXCLUDE (part) FROM pair_rules"

STREAM_DELIVERY_ALERTS = f"""
WITH deliveries AS (
    SELECT DISTINCT record_id, store_id, recorded_at, tiempo_entrega AS value FROM store_metrics WHERE isfinite(value)
)
SELECT record_id, store_id, recorded_at, value AS tiempo_entrega, {SIDE_AND_FENCE}
FROM deliveries JOIN ({iqr_fences_sql("deliveries WHERE recorded_at < '2025-01-01'", "store_id")}) USING (store_id)
WHERE recorded_at >= '2025-01-01' AND {OUTSIDE_FENCES}
"""

STREAM_ROLLING_AGE_STATISTICS = f"""
WITH ages AS (
    SELECT date_trunc('week', recorded_at)::DATE - unnest([0, 7, 14, 21]) AS period_start, trunc(edad) + 0 AS years
    FROM (SELECT DISTINCT ON (record_id) * FROM store_metrics)
    WHERE recorded_at IS NOT NULL AND isfinite(edad)
)
SELECT * EXCLUDE (std) FROM (SELECT period_start, {descriptive_stats_sql("years")} FROM ages GROUP BY 1)
"""

STREAM_CHI2_SCORES = f"""
SELECT part AS quarter, feature, n, score, selected FROM ({chi2_ranks_sql("date_trunc('quarter', submitted_at)::DATE")})
"""
