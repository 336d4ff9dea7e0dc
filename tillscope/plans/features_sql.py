"""DuckDB reference SQL for the feature queries that do not require eigendecomposition."""

from tillscope.plans.shared_sql import PURCHASES_CTE
from tillscope.sources.tables import HEALTH_FEATURES, HEALTH_LABEL

_ALL_ANSWERED = " AND ".join(f"{name} >= 0" for name in HEALTH_FEATURES)
_NULL_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in (*HEALTH_FEATURES, HEALTH_LABEL)
)
_NEGATIVE_NAMES = ", ".join(
    f"if({name} < 0, '{name}', NULL)" for name in HEALTH_FEATURES
)

_ANSWERS_CTE = f"""
usable AS (SELECT * FROM health_survey WHERE diagnostico IS NOT NULL AND {_ALL_ANSWERED}),
answers AS (
    SELECT response_id, diagnostico, submitted_at, unnest({list(HEALTH_FEATURES)}) AS feature,
           unnest(range({len(HEALTH_FEATURES)})) AS place, unnest([{", ".join(HEALTH_FEATURES)}]) AS answer
    FROM usable
)"""


def chi2_ranks_sql(group_expr: str) -> str:
    """Build SQL for chi-squared feature scores and ranks, grouped by ``group_expr`` (aliased as ``part``)."""
    return f"""
    WITH {_ANSWERS_CTE},
    classes AS (
        SELECT {group_expr} AS part, feature, place, diagnostico, count(*) AS members, sum(answer) AS observed
        FROM answers
        WHERE part IS NOT NULL
        GROUP BY ALL
    ),
    compared AS (
        SELECT *, sum(observed) OVER same * members / sum(members) OVER same AS expected
        FROM classes
        WINDOW same AS (PARTITION BY part, feature)
    )
    SELECT part, feature, sum(members)::BIGINT AS n, sum((observed - expected) ** 2 / nullif(expected, 0)) AS score,
           row_number() OVER (PARTITION BY part ORDER BY score DESC NULLS LAST, place DESC) AS rank,
           rank <= 2 AS selected
    FROM compared
    GROUP BY part, feature, place"""


CHI2_SCORES = f"""
SELECT *, rank <= 2 AS selected
FROM (
    SELECT feature, score, row_number() OVER (ORDER BY score DESC NULLS LAST, place DESC) AS rank
    FROM (SELECT unnest({list(HEALTH_FEATURES)}) AS feature, unnest(range({len(HEALTH_FEATURES)})) AS place)
    LEFT JOIN ({chi2_ranks_sql("true")}) USING (feature)
)
"""

CHI2_PRODUCTS_BY_COUNTRY = f"""
WITH {PURCHASES_CTE},
items AS (SELECT DISTINCT country, invoice_no, description FROM purchases WHERE country IS NOT NULL),
countries AS (
    SELECT country, count(DISTINCT invoice_no) / sum(count(DISTINCT invoice_no)) OVER () AS share FROM items GROUP BY 1
),
cells AS (
    SELECT *, unnest((SELECT list(country) FROM countries)) AS country
    FROM (SELECT description, count(*) AS baskets FROM items GROUP BY 1)
),
scores AS (
    SELECT description, baskets, sum((coalesce(observed, 0) - baskets * share) ** 2 / (baskets * share)) AS score
    FROM cells
    JOIN countries USING (country)
    LEFT JOIN (SELECT country, description, count(*) AS observed FROM items GROUP BY ALL) USING (country, description)
    GROUP BY ALL
)
SELECT *, score >= (SELECT min(score) FROM (FROM scores ORDER BY score DESC LIMIT 50)) - 1e-6 AS selected FROM scores
"""

CORRELATION_MATRIX = f"""
WITH {_ANSWERS_CTE},
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, covar_samp(a.answer, b.answer) AS covariance,
           if(min(a.answer) < max(a.answer) AND min(b.answer) < max(b.answer), corr(a.answer, b.answer), NULL)
           AS correlation
    FROM answers a JOIN answers b USING (response_id)
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(n, 0) AS n, covariance, correlation
FROM (SELECT *, unnest({list(HEALTH_FEATURES)}) AS feature_b FROM (SELECT unnest({list(HEALTH_FEATURES)}) AS feature_a))
LEFT JOIN measured USING (feature_a, feature_b)
"""

SURVEY_VALIDATION_REPORT = f"""
SELECT *, responses / sum(responses) OVER () AS share, null_columns = '' AND negative_columns = '' AS usable
FROM (
    SELECT concat_ws(',', {_NULL_NAMES}) AS null_columns, concat_ws(',', {_NEGATIVE_NAMES}) AS negative_columns,
           count(*) AS responses
    FROM health_survey
    GROUP BY ALL
)
"""
