"""DuckDB reference SQL for the segment queries that do not require model fitting."""

from tillscope.plans.shared_sql import (
    SEGMENTED_CTE,
    finite_or_null_sql,
    rfm_sql,
    segments_sql,
    z_score_sql,
)

SEGMENT_ASSIGNMENT = f"""
WITH {SEGMENTED_CTE}
SELECT customer_id, segment, squared_distance, list_sort(distances)[2] - squared_distance AS margin FROM segmented
"""

SEGMENT_PROFILES = f"""
WITH {SEGMENTED_CTE}
SELECT *, {z_score_sql("mean_recency")} AS recency_z, {z_score_sql("mean_frequency")} AS frequency_z,
       {z_score_sql("mean_monetary")} AS monetary_z
FROM (
    SELECT segment, count(*) AS customers, sum(squared_distance) AS inertia, avg(recency) AS mean_recency,
           avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
    FROM segmented
    GROUP BY segment
)
"""

SEGMENT_MIGRATION = f"""
WITH {SEGMENTED_CTE},
earlier_rfm AS ({rfm_sql("sales WHERE invoice_date < '2025-07-01'")}),
earlier AS ({segments_sql("earlier_rfm")})
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share
FROM (
    SELECT coalesce(earlier.segment, -1) AS from_segment, segmented.segment AS to_segment, count(*) AS customers
    FROM segmented LEFT JOIN earlier USING (customer_id)
    GROUP BY ALL
)
"""

SEGMENT_DEMOGRAPHICS = f"""
WITH {SEGMENTED_CTE},
forms AS (SELECT * FROM people QUALIFY person_id = max(person_id) OVER (PARTITION BY customer_id))
SELECT segment,
       CASE WHEN ingresos > 0 AND ingresos <= 800 THEN 'Bajo'
            WHEN ingresos > 800 AND ingresos <= 1500 THEN 'Medio'
            WHEN ingresos > 1500 AND ingresos <= 3000 THEN 'Alto'
            ELSE 'none' END AS band,
       count(*) AS customers, avg({finite_or_null_sql("edad")}) AS mean_age, avg(monetary) AS mean_monetary
FROM segmented LEFT JOIN forms USING (customer_id)
GROUP BY ALL
"""
