"""DuckDB reference SQL for the preprocessing queries."""

from tillscope.plans.shared_sql import finite_or_null_sql, min_max_sql, z_score_sql
from tillscope.sources.tables import HEALTH_FEATURES

_STORE_MEASURES = ("tiempo_entrega", "ads", "ventas")

_PEOPLE_CTE = f"""
filled AS (
    SELECT person_id, nombre, coalesce({finite_or_null_sql("p.edad")}, avg({finite_or_null_sql("p.edad")}) OVER ()) AS edad, genero,
           coalesce({finite_or_null_sql("p.ingresos")}, avg({finite_or_null_sql("p.ingresos")}) OVER ()) AS ingresos,
           {finite_or_null_sql("p.ingresos")} IS NULL AS had_gap
    FROM people p
),
banded AS (
    SELECT *,
           CASE WHEN ingresos <= 0 THEN 0 WHEN ingresos <= 800 THEN 1 WHEN ingresos <= 1500 THEN 2
                WHEN ingresos <= 3000 THEN 3 ELSE 0 END AS band,
           CASE WHEN ingresos <= 0 THEN 0 WHEN ingresos <= 1000 THEN 1 WHEN ingresos <= 1800 THEN 2
                WHEN ingresos <= 3000 THEN 3 ELSE 0 END AS new_band,
           ['Bajo', 'Medio', 'Alto'][band] AS segmento, ['Básico', 'Avanzado', 'Premium'][new_band] AS nuevo_segmento
    FROM filled
)"""

PEOPLE_PREPROCESSING_JOB = f"""
WITH {_PEOPLE_CTE}
SELECT person_id, nombre, edad, genero, ingresos,
       CASE WHEN genero IS NOT NULL THEN dense_rank() OVER (ORDER BY genero NULLS LAST) - 1 END AS genero_code,
       segmento, nuevo_segmento, {min_max_sql("edad")} AS edad_norm, {min_max_sql("ingresos")} AS ingresos_norm,
       {z_score_sql("edad")} AS edad_std, {z_score_sql("ingresos")} AS ingresos_std
FROM banded
"""

INCOME_BAND_CROSSTAB = f"""
WITH {_PEOPLE_CTE}
SELECT band, new_band, segmento, nuevo_segmento, count(*) AS persons, count(ingresos) FILTER (had_gap) AS imputed
FROM banded
GROUP BY ALL
"""

SCALING_COMPARISON = f"""
WITH {_PEOPLE_CTE}
SELECT person_id, position, round_even(COLUMNS('^ingresos')::DECIMAL(38, 12), 2)::DOUBLE
FROM (
    SELECT person_id, row_number() OVER (ORDER BY person_id) - 1 AS position, ingresos,
           {min_max_sql("ingresos")} AS ingresos_norm, {z_score_sql("ingresos")} AS ingresos_std
    FROM filled
)
"""

_FILLED_ANSWERS = ", ".join(
    f"coalesce(h.{name}, avg(h.{name}) OVER ()) AS {name}" for name in HEALTH_FEATURES
)
_FILLED_COUNT = " + ".join(
    f"(h.{name} IS NULL AND f.{name} IS NOT NULL)::INT" for name in HEALTH_FEATURES
)

IMPUTE_SURVEY_MEANS = f"""
WITH filled AS (SELECT response_id, {_FILLED_ANSWERS}, diagnostico FROM health_survey h)
SELECT f.*, {_FILLED_COUNT} AS filled_cells FROM filled f JOIN health_survey h USING (response_id)
"""


def _impute_store_mean_sql(name: str) -> str:
    value = finite_or_null_sql(f"r.{name}")
    store_mean = f"CASE WHEN store_id IS NOT NULL THEN avg({value}) OVER (PARTITION BY store_id) END"
    return f"coalesce({value}, {store_mean}, avg({value}) OVER ()) AS {name}"


IMPUTE_STORE_MEANS = f"""
WITH records AS (SELECT DISTINCT ON (record_id) * FROM store_metrics),
filled AS (SELECT record_id, store_id, {", ".join(map(_impute_store_mean_sql, _STORE_MEASURES))} FROM records r)
SELECT f.*,
       {" + ".join(f"({finite_or_null_sql(f'r.{name}')} IS NULL AND f.{name} IS NOT NULL)::INT" for name in _STORE_MEASURES)}
       AS filled_cells
FROM filled f JOIN records r USING (record_id)
"""

ONE_HOT_GENDER = """
SELECT person_id, [genero IS NOT DISTINCT FROM category FOR category IN kept] AS dummies,
       CASE WHEN list_contains(kept, genero) THEN 'genero_' || genero END AS hot_column
FROM (SELECT *, (SELECT coalesce(list_sort(list_distinct(list(genero)))[2:], []) FROM people) AS kept FROM people)
"""

LABEL_ENCODE_PRODUCTS = """
SELECT description, row_number() OVER (ORDER BY description) - 1 AS code, count(*) AS lines
FROM invoice_lines
WHERE description IS NOT NULL
GROUP BY description
"""

PRICE_SCALING_PER_PRODUCT = f"""
SELECT description, unit_price, count(*) AS lines, any_value(norm) AS price_norm, any_value(z) AS price_z
FROM (
    SELECT description, unit_price, {min_max_sql("unit_price", "PARTITION BY description")} AS norm,
           {z_score_sql("unit_price", "PARTITION BY description")} AS z
    FROM invoice_lines
    WHERE description IS NOT NULL AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0
)
GROUP BY ALL
"""


def _training_stat_sql(name: str, agg_template: str) -> str:
    return f"(SELECT {agg_template.format(name)} FROM filled WHERE trains)"


def _scale_by_training_stats_sql(name: str, offset: str, scale: str) -> str:
    return f"({name} - {_training_stat_sql(name, offset)}) / {_training_stat_sql(name, f'if(min({{0}}) = max({{0}}), 1, {scale})')}"


PREPROCESS_FIT_APPLY = f"""
WITH sided AS (SELECT *, coalesce(registered_at < '2025-01-01', false) AS trains FROM people),
filled AS (
    SELECT person_id, genero, trains,
           coalesce({finite_or_null_sql("s.edad")}, avg({finite_or_null_sql("s.edad")}) FILTER (trains) OVER ()) AS edad,
           coalesce({finite_or_null_sql("s.ingresos")}, avg({finite_or_null_sql("s.ingresos")}) FILTER (trains) OVER ()) AS ingresos
    FROM sided s
),
codes AS (
    SELECT genero, row_number() OVER (ORDER BY genero) - 1 AS code
    FROM sided
    WHERE trains AND genero IS NOT NULL
    GROUP BY 1
)
SELECT person_id, edad, ingresos,
       {_scale_by_training_stats_sql("edad", "min({0})", "max({0}) - min({0})")} AS edad_norm,
       {_scale_by_training_stats_sql("ingresos", "min({0})", "max({0}) - min({0})")} AS ingresos_norm,
       {_scale_by_training_stats_sql("edad", "avg({0})", "stddev_pop({0})")} AS edad_std,
       {_scale_by_training_stats_sql("ingresos", "avg({0})", "stddev_pop({0})")} AS ingresos_std,
       CASE WHEN genero IS NOT NULL THEN coalesce(code, -1) END AS genero_code
FROM filled LEFT JOIN codes USING (genero)
WHERE NOT trains
"""
