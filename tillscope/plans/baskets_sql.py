"""DuckDB reference SQL for the market basket queries."""

from tillscope.plans.shared_sql import (
    IS_STRONG_RULE,
    PURCHASES_CTE,
    RULE_METRICS,
    SEGMENTED_CTE,
    pair_rules_ctes,
)

# `holdings` has one row for each frequent itemset and each invoice that contains it.
_ITEMSETS_CTE = f"""
WITH RECURSIVE {PURCHASES_CTE},
items AS (SELECT DISTINCT invoice_no, description FROM purchases),
overall AS (SELECT count(DISTINCT invoice_no) AS total FROM items),
holdings AS (
    SELECT invoice_no, [description] AS itemset
    FROM items
    QUALIFY 500 * count(*) OVER (PARTITION BY description) >= (FROM overall)
    UNION ALL
    SELECT invoice_no, list_append(h.itemset, description)
    FROM holdings h JOIN items USING (invoice_no)
    WHERE description > h.itemset[-1]
    QUALIFY 500 * count(*) OVER (PARTITION BY h.itemset, description) >= (FROM overall)
),
itemsets AS (SELECT itemset, count(*) AS baskets, (FROM overall) AS total FROM holdings GROUP BY itemset),
splits AS (
    SELECT s.*, a.itemset AS antecedents, c.itemset AS consequents,
           a.baskets AS antecedent_baskets, c.baskets AS consequent_baskets
    FROM itemsets s
    JOIN itemsets a ON list_has_all(s.itemset, a.itemset)
    JOIN itemsets c ON c.itemset = [item FOR item IN s.itemset IF NOT list_contains(a.itemset, item)]
),
rules AS (SELECT *, {RULE_METRICS} FROM splits WHERE {IS_STRONG_RULE})"""

BASKET_QUANTITIES = f"""
WITH {PURCHASES_CTE}
SELECT invoice_no, description, sum(quantity)::BIGINT AS quantity, count(*) AS lines FROM purchases GROUP BY 1, 2
"""

INVOICE_BASKETS = f"""
WITH {PURCHASES_CTE}
SELECT invoice_no, list_sort(list(DISTINCT description)) AS products, len(products) AS basket_size
FROM purchases
GROUP BY 1
"""

INCIDENCE_MATRIX = f"""
WITH {PURCHASES_CTE},
ranked AS (SELECT description, count(DISTINCT invoice_no) AS baskets FROM purchases GROUP BY 1),
held AS (
    SELECT invoice_no, list(DISTINCT description) AS products,
           (SELECT list(description ORDER BY baskets DESC, description)[:20] FROM ranked) AS leaders
    FROM purchases
    GROUP BY 1
)
SELECT invoice_no, [list_contains(products, leader) FOR leader IN leaders] AS flags,
       len(products) - len(list_intersect(products, leaders)) AS other_products
FROM held
"""

FREQUENT_ITEMSETS = f"""{_ITEMSETS_CTE}
SELECT itemset, len(itemset) AS itemset_size, baskets, baskets / total AS support FROM itemsets
"""

CLOSED_ITEMSETS = f"""{_ITEMSETS_CTE}
SELECT s.itemset, s.baskets, s.baskets / s.total AS support, count(wider.itemset) = 0 AS maximal
FROM itemsets s LEFT JOIN itemsets wider ON list_has_all(wider.itemset, s.itemset) AND wider.itemset <> s.itemset
GROUP BY s.itemset, s.baskets, s.total
HAVING coalesce(max(wider.baskets), 0) < s.baskets
"""

ASSOCIATION_RULES = f"""{_ITEMSETS_CTE}
SELECT antecedents, consequents, antecedent_baskets / total AS antecedent_support,
       consequent_baskets / total AS consequent_support, support, confidence, lift,
       support - antecedent_support * consequent_support AS leverage,
       if(confidence = 1, 'infinity'::DOUBLE, (1 - consequent_support) / (1 - confidence)) AS conviction
FROM rules
"""

MARKET_BASKET_JOB = f"""{_ITEMSETS_CTE}
SELECT row_number() OVER best_first AS rank, antecedents, consequents, support, confidence, lift,
       array_to_string(antecedents, ', ') || ' → ' || array_to_string(consequents, ', ') AS label,
       support * 2000 AS bubble_size
FROM rules
WINDOW best_first AS (ORDER BY baskets DESC, antecedent_baskets, consequent_baskets, antecedents, consequents)
QUALIFY rank <= 10
"""

RULE_THRESHOLD_SWEEP = f"""{_ITEMSETS_CTE},
grid AS (
    SELECT *, unnest([1, 2, 10]) AS lift_above
    FROM (SELECT *, unnest([1, 3, 5]) AS tenths FROM (SELECT unnest([2, 5, 10, 20]) AS thousandths))
)
SELECT thousandths / 1000 AS min_support, tenths / 10 AS min_conf, lift_above::DOUBLE AS min_lift,
       (SELECT count(*) FROM itemsets WHERE 1000 * baskets >= thousandths * total) AS itemsets,
       (SELECT count(*) FROM splits
        WHERE 1000 * baskets >= thousandths * total AND 10 * baskets >= tenths * antecedent_baskets
          AND baskets * total > lift_above * antecedent_baskets * consequent_baskets) AS rules
FROM grid
"""

RULE_MONTHLY_TREND = f"""{_ITEMSETS_CTE},
dated AS (SELECT invoice_no, date_trunc('month', min(invoice_date))::DATE AS month FROM purchases GROUP BY 1),
months AS (SELECT month, count(*) AS total FROM dated WHERE month IS NOT NULL GROUP BY 1),
monthly AS (SELECT itemset, month, count(*) AS baskets FROM holdings JOIN dated USING (invoice_no) GROUP BY ALL),
rule_months AS (SELECT itemset, antecedents, consequents, unnest((SELECT list(month) FROM months)) AS month FROM rules)
SELECT antecedents, consequents, month, baskets, {RULE_METRICS}
FROM (
    SELECT r.*, total, coalesce(s.baskets, 0) AS baskets,
           a.baskets AS antecedent_baskets, c.baskets AS consequent_baskets
    FROM rule_months r
    JOIN months USING (month)
    LEFT JOIN monthly s ON s.itemset = r.itemset AND s.month = r.month
    LEFT JOIN monthly a ON a.itemset = r.antecedents AND a.month = r.month
    LEFT JOIN monthly c ON c.itemset = r.consequents AND c.month = r.month
)
"""

RULE_RECOMMENDATIONS = f"""{_ITEMSETS_CTE},
owned AS (SELECT DISTINCT customer_id, description FROM purchases),
fired AS (
    SELECT customer_id, antecedents, consequents, confidence
    FROM (SELECT *, unnest(antecedents) AS description FROM rules) JOIN owned USING (description)
    GROUP BY customer_id, antecedents, consequents, confidence
    HAVING count(*) = len(antecedents)
),
candidates AS (
    SELECT customer_id, description, max(confidence) AS confidence
    FROM (SELECT *, unnest(consequents) AS description FROM fired) ANTI JOIN owned USING (customer_id, description)
    GROUP BY ALL
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, description) AS rank,
       description, confidence
FROM candidates
QUALIFY rank <= 3
"""

BOUGHT_TOGETHER = f"""
WITH {PURCHASES_CTE}, {pair_rules_ctes("purchases", "true")}
SELECT antecedent AS description,
       row_number() OVER (PARTITION BY antecedent ORDER BY baskets DESC, consequent_baskets, consequent) AS rank,
       consequent AS partner, baskets, baskets / antecedent_baskets AS confidence,
       confidence * total / consequent_baskets AS lift
FROM pairs
WHERE antecedent <> consequent
QUALIFY rank <= 5
"""

PAIR_COUNTS_INCREMENTAL_MERGE = f"""
WITH {PURCHASES_CTE}, {pair_rules_ctes("purchases", "true")}
SELECT antecedent AS first_product, consequent AS second_product, baskets, baskets / total AS support
FROM pairs
WHERE antecedent <= consequent
"""

PAIR_RULES_BY_COUNTRY = f"""
WITH {PURCHASES_CTE}, {pair_rules_ctes("purchases", "country")}
SELECT * RENAME (part AS country) FROM pair_rules WHERE baskets >= 3
"""

PAIR_RULES_BY_SEGMENT = f"""
WITH {SEGMENTED_CTE},
paid AS (SELECT * FROM sales JOIN segmented USING (customer_id) WHERE unit_price > 0 AND description IS NOT NULL),
{pair_rules_ctes("paid", "segment")}
SELECT * RENAME (part AS segment) FROM pair_rules WHERE baskets >= 3
"""

RULE_HOLDOUT_CHECK = f"""
WITH {PURCHASES_CTE},
sided AS (SELECT *, min(invoice_date) OVER (PARTITION BY invoice_no) >= '2025-07-01' AS is_test FROM purchases),
{pair_rules_ctes("sided", "is_test")},
tested AS (
    SELECT r.antecedent, r.consequent,
           r.support AS train_support, r.confidence AS train_confidence, r.lift AS train_lift,
           coalesce(p.baskets, 0) AS baskets, a.baskets AS antecedent_baskets, c.baskets AS consequent_baskets,
           (SELECT total FROM totals WHERE totals.part) AS total
    FROM pair_rules r
    LEFT JOIN pairs p ON p.part AND p.antecedent = r.antecedent AND p.consequent = r.consequent
    LEFT JOIN singles a ON a.part AND a.description = r.antecedent
    LEFT JOIN singles c ON c.part AND c.description = r.consequent
    WHERE NOT r.part
)
SELECT antecedent, consequent, train_support, train_confidence, train_lift, support AS test_support,
       confidence AS test_confidence, lift AS test_lift, coalesce({IS_STRONG_RULE}, false) AS holds
FROM (SELECT *, {RULE_METRICS} FROM tested)
"""

LATER_PURCHASE_RULES = f"""
WITH {PURCHASES_CTE},
spans AS (
    SELECT customer_id, description, min(invoice_date) AS earliest, max(invoice_date) AS latest,
           count(*) OVER (PARTITION BY description) AS buyers, count(DISTINCT customer_id) OVER () AS total
    FROM purchases WHERE invoice_date IS NOT NULL GROUP BY 1, 2
    QUALIFY 500 * buyers >= total
)
SELECT a.description AS antecedent, c.description AS consequent, count(*) AS customers, customers / a.total AS support,
       customers / a.buyers AS confidence, confidence * a.total / c.buyers AS lift
FROM spans a JOIN spans c ON a.customer_id = c.customer_id AND a.earliest < c.latest
GROUP BY 1, 2, a.total, a.buyers, c.buyers
HAVING 500 * customers >= a.total AND 10 * customers >= a.buyers AND customers * a.total > a.buyers * c.buyers
"""

PRODUCT_CATALOGUE_JOB = """
WITH chosen AS (
    SELECT stock_code, description AS name
    FROM invoice_lines WHERE stock_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY name IS NULL, count(*) DESC, name) = 1
)
SELECT stock_code, name AS description, count(*) AS lines, count(DISTINCT l.description) AS spellings,
       count(*) FILTER (l.description <> name) AS renamed_lines,
       count(name) FILTER (l.description IS NULL) AS filled_lines,
       count(name) OVER (PARTITION BY name) > 1 AS shared_name
FROM invoice_lines l JOIN chosen USING (stock_code)
GROUP BY stock_code, name
"""
