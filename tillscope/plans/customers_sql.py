"""DuckDB reference SQL for the customer queries."""

from tillscope.plans.shared_sql import (
    RFM_CTE,
    VALID_SALES_CTE,
    exports_cte,
    rfm_sql,
    z_score_sql,
)

RFM_TABLE = f"WITH {RFM_CTE} SELECT customer_id, recency, frequency, monetary FROM rfm"

RFM_INCREMENTAL_UPSERT = f"WITH {RFM_CTE} SELECT * EXCLUDE (part) FROM rfm"

RFM_STANDARDIZED = f"""
WITH {RFM_CTE}
SELECT customer_id, {z_score_sql("recency")} AS recency_z, {z_score_sql("frequency")} AS frequency_z,
       {z_score_sql("monetary")} AS monetary_z
FROM rfm
"""

RFM_FROM_CSV_FILES = f"""
WITH {exports_cte("invoice_files")}
SELECT customer_id, recency, frequency, monetary, proxy_lines
FROM ({rfm_sql("export_sales")})
JOIN (SELECT customer_id, count(*) FILTER (NOT priced) AS proxy_lines FROM export_sales GROUP BY 1) USING (customer_id)
"""

RFM_FROM_ORDER_TABLES = f"""
WITH sales AS (
    SELECT o_custkey AS customer_id, o_orderkey AS invoice_no, o_orderdate AS invoice_date,
           l_quantity * p_retailprice AS total_price
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
      AND isfinite(l_quantity) AND l_quantity > 0 AND isfinite(p_retailprice) AND p_retailprice >= 0
)
SELECT customer_id, recency, frequency, monetary FROM ({rfm_sql("sales")})
"""

RFM_MONTHLY_SNAPSHOTS = f"""
WITH {VALID_SALES_CTE},
months AS (SELECT DISTINCT date_trunc('month', invoice_date)::DATE AS month FROM sales),
so_far AS (SELECT * FROM months JOIN sales ON date_trunc('month', invoice_date) <= month)
SELECT part AS month, customer_id, recency, frequency, monetary FROM ({rfm_sql("so_far", "month")})
"""

RFM_QUINTILE_SCORES = f"""
WITH {RFM_CTE}
SELECT customer_id,
       1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY round(monetary, 2)) - 1) // count(*) OVER () AS m_score,
       concat(r_score, f_score, m_score) AS rfm_code
FROM rfm
"""

COHORT_RETENTION = f"""
WITH {VALID_SALES_CTE},
dated AS (
    SELECT *, date_trunc('month', invoice_date)::DATE AS month, min(month) OVER (PARTITION BY customer_id) AS cohort
    FROM sales
),
grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', cohort, (SELECT max(month) FROM dated)) + 1))::INT AS months_since
    FROM dated GROUP BY cohort
),
activity AS (
    SELECT cohort, date_diff('month', cohort, month) AS months_since, count(DISTINCT customer_id) AS buyers,
           sum(total_price) AS spent
    FROM dated GROUP BY 1, 2
)
SELECT cohort, months_since, cohort_size, coalesce(buyers, 0) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(spent, 0) AS monetary,
       sum(spent) OVER (PARTITION BY cohort ORDER BY months_since) / cohort_size AS value_per_customer
FROM grid LEFT JOIN activity USING (cohort, months_since)
"""
