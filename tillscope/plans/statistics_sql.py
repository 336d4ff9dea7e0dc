"""DuckDB SQL equivalents of the exact statistics queries."""

from tillscope.operators.measures import MEASURE_ALIASES
from tillscope.plans.shared_sql import (
    OUTSIDE_FENCES,
    SIDE_AND_FENCE,
    VALID_SALES_CTE,
    descriptive_stats_sql,
    iqr_fences_sql,
    parse_identifier_sql,
    number,
    sheets_cte,
)
from tillscope.sources.tables import HEALTH_FEATURES

_BOX_PLOT_AGGREGATES = f"""
    count(*) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
    least(min(value) FILTER (NOT {OUTSIDE_FENCES}), any_value(q1)) AS whisker_low,
    greatest(max(value) FILTER (NOT {OUTSIDE_FENCES}), any_value(q3)) AS whisker_high,
    count(*) FILTER ({OUTSIDE_FENCES}) AS outliers"""

_DELIVERIES_CTE = """
deliveries AS (SELECT *, tiempo_entrega AS value, true AS part FROM store_metrics WHERE isfinite(value))"""
_AD_SALES_CTE = (
    "paired AS (SELECT * FROM store_metrics WHERE isfinite(ads) AND isfinite(ventas))"
)
_AGES_CTE = (
    "ages AS (SELECT trunc(edad) + 0 AS years FROM store_metrics WHERE isfinite(edad))"
)


def _column_position_sql(measure: str) -> str:
    positions = (
        f"list_position([lower(name) FOR name IN header], '{alias}')"
        for alias in MEASURE_ALIASES[measure]
    )
    return f"coalesce({', '.join(positions)})"


DESCRIPTIVE_REPORT_JOB = f"""
WITH {_DELIVERIES_CTE}, {_AD_SALES_CTE}, {_AGES_CTE},
box AS (SELECT {_BOX_PLOT_AGGREGATES} FROM deliveries JOIN ({iqr_fences_sql("deliveries", "part")}) USING (part)),
summary AS (SELECT {descriptive_stats_sql("years")} FROM ages)
SELECT 'delivery_' || name AS statistic, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM box) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
UNION ALL
SELECT 'pairs', count(*) FROM paired
UNION ALL
SELECT 'age_' || name, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM summary) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
"""

METRIC_ALIAS_EXTRACT = f"""
WITH {sheets_cte("metric_files")},
cells AS (
    SELECT file_id, line_no, {", ".join(f"fields[{_column_position_sql(name)}] AS {name}" for name in MEASURE_ALIASES)} FROM data
)
SELECT *
FROM (
    SELECT file_id, line_no, {number("c.delivery_time")} AS delivery_time, {number("c.advertising")} AS advertising,
           {number("c.takings")} AS takings, {parse_identifier_sql("c.age")} AS age
    FROM cells c
)
WHERE coalesce(delivery_time, advertising, takings, age) IS NOT NULL
"""

METRIC_FILE_REPORT = f"""
WITH {sheets_cte("metric_files")},
sources AS (
    SELECT file_id, header AS names, unnest({list(MEASURE_ALIASES)}) AS measure,
           unnest([{", ".join(map(_column_position_sql, MEASURE_ALIASES))}]) AS place
    FROM headers
),
readings AS (
    SELECT file_id, measure, names[place] AS source_column, {number("fields[place]")} AS reading,
           if(measure = 'age', trunc(reading), reading) + 0 AS amount
    FROM sources LEFT JOIN data USING (file_id)
)
SELECT * EXCLUDE (variance)
FROM (SELECT file_id, measure, source_column, {descriptive_stats_sql("amount")} FROM readings GROUP BY 1, 2, 3)
"""

SURVEY_COLUMN_STATISTICS = f"""
SELECT diagnostico, feature, {descriptive_stats_sql("answer")}
FROM health_survey UNPIVOT INCLUDE NULLS (answer FOR feature IN ({", ".join(HEALTH_FEATURES)}))
WHERE diagnostico IS NOT NULL
GROUP BY 1, 2
"""

AGE_FREQUENCY_TABLE = f"""
WITH {_AGES_CTE},
binned AS (SELECT (floor(years / 5) * 5)::BIGINT AS bin_start, years FROM ages),
bins AS (SELECT unnest(generate_series(min(bin_start), max(bin_start), 5)) AS bin_start FROM binned),
counted AS (SELECT bin_start, count(years) AS frequency FROM bins LEFT JOIN binned USING (bin_start) GROUP BY 1)
SELECT bin_start, bin_start || '–' || (bin_start + 4) AS label, frequency,
       round_even(10000 * frequency / sum(frequency) OVER (), 0) / 100 AS percent,
       (sum(frequency) OVER (ORDER BY bin_start))::BIGINT AS cumulative
FROM counted
"""

STORE_DELIVERY_BOXES = f"""
WITH {_DELIVERIES_CTE}
SELECT store_id, {_BOX_PLOT_AGGREGATES} FROM deliveries JOIN ({iqr_fences_sql("deliveries", "store_id")}) USING (store_id) GROUP BY 1
"""

DELIVERY_OUTLIERS = f"""
WITH {_DELIVERIES_CTE}
SELECT record_id, store_id, tiempo_entrega, {SIDE_AND_FENCE}, count(*) AS copies
FROM deliveries JOIN ({iqr_fences_sql("deliveries", "part")}) USING (part)
WHERE {OUTSIDE_FENCES}
GROUP BY ALL
"""

INVOICE_VALUE_BOXES = f"""
WITH {VALID_SALES_CTE},
invoices AS (
    SELECT country, invoice_no, round(sum(total_price), 2) AS value,
           date_trunc('month', min(invoice_date))::DATE AS month
    FROM sales
    GROUP BY 1, 2
)
SELECT country, month, {_BOX_PLOT_AGGREGATES}
FROM invoices JOIN ({iqr_fences_sql("invoices", "country, month")}) USING (country, month)
GROUP BY 1, 2
"""

AD_SALES_PAIRS = f"""
WITH {_AD_SALES_CTE} SELECT ads AS advertising, ventas AS takings, count(*) AS points FROM paired GROUP BY ALL
"""

AD_SALES_DENSITY = f"""
WITH {_AD_SALES_CTE}
SELECT *, points / sum(points) OVER () AS share, points / sum(points) OVER (PARTITION BY ads_from) AS column_share
FROM (
    SELECT floor(ads) AS ads_from, floor(ventas / 5) * 5 AS takings_from, count(*) AS points FROM paired GROUP BY ALL
)
"""

AD_SALES_TREND = f"""
WITH {_AD_SALES_CTE}
SELECT store_id, count(*) AS n,
       CASE WHEN min(ads) < max(ads) AND min(ventas) < max(ventas) THEN corr(ads, ventas) END AS correlation,
       CASE WHEN min(ads) < max(ads) THEN regr_slope(ventas, ads) END AS slope,
       CASE WHEN min(ads) < max(ads) THEN regr_intercept(ventas, ads) END AS intercept
FROM paired
WHERE store_id IS NOT NULL
GROUP BY 1
"""
