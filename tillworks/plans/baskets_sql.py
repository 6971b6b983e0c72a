"""Brute-force DuckDB reference queries for the market basket analysis jobs."""

from tillworks.plans.common_sql import sanitize_sql

_ORDER_ITEMS = """
SELECT DISTINCT orderid, itemcode FROM sales_history
WHERE orderid IS NOT NULL AND itemcode IS NOT NULL
"""
_ORDER_COUNT = "(SELECT count(DISTINCT orderid) FROM sales_history)"

ORDER_BASKETS = f"""
SELECT orderid, list(itemcode ORDER BY itemcode) AS items FROM ({_ORDER_ITEMS}) GROUP BY orderid
"""

ITEM_FREQUENCY = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, itemcode) AS INT) AS "position",
    itemcode, count(*) AS order_count
FROM ({_ORDER_ITEMS}) GROUP BY itemcode QUALIFY "position" <= 20
"""

ITEM_COOCCURRENCE = f"""
WITH item AS ({_ORDER_ITEMS})
SELECT a.itemcode,
    CAST(row_number() OVER (PARTITION BY a.itemcode ORDER BY count(*) DESC, b.itemcode) AS INT)
        AS "position",
    b.itemcode AS other_itemcode, count(*) AS order_count
FROM item a JOIN item b USING (orderid) GROUP BY a.itemcode, b.itemcode QUALIFY "position" <= 6
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE item AS (
    SELECT * FROM ({_ORDER_ITEMS}) QUALIFY 100 * count(*) OVER (PARTITION BY itemcode) >= {_ORDER_COUNT}
), held(orderid, itemset) AS (
    SELECT orderid, [itemcode] FROM item
    UNION ALL
    SELECT orderid, list_append(itemset, itemcode) FROM held JOIN item USING (orderid)
    WHERE itemcode > itemset[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY itemset, itemcode) >= {_ORDER_COUNT}
)
SELECT itemset, CAST(len(itemset) AS INT) AS item_count, count(*) AS order_count,
    count(*) / {_ORDER_COUNT} AS support
FROM held GROUP BY itemset
"""

ASSOCIATION_RULES = f"""
WITH frequent AS ({FREQUENT_ITEMSETS})
SELECT a.itemset AS antecedent, c.itemset AS consequent, whole.order_count, whole.support,
    whole.order_count / a.order_count AS confidence, confidence / c.support AS lift,
    whole.support - a.support * c.support AS leverage,
    (1 - c.support) / nullif(1 - confidence, 0) AS conviction
FROM frequent whole
JOIN frequent a ON list_has_all(whole.itemset, a.itemset)
JOIN frequent c ON list_sort(a.itemset || c.itemset) = whole.itemset
WHERE 5 * whole.order_count * {_ORDER_COUNT} >= 6 * a.order_count * c.order_count
"""

BASKET_RECOMMENDATIONS = f"""
WITH basket AS (
    SELECT orderid, list(DISTINCT itemcode) AS items
    FROM (SELECT orderid, {sanitize_sql("itemcode")} AS itemcode FROM raw_order_details)
    WHERE orderid IS NOT NULL AND itemcode IS NOT NULL GROUP BY orderid
), best AS (
    SELECT orderid, consequent[1] AS itemcode, antecedent, confidence, lift
    FROM basket JOIN ({ASSOCIATION_RULES}) ON list_has_all(items, antecedent)
    WHERE len(consequent) = 1 AND NOT list_has_any(items, consequent)
    QUALIFY row_number() OVER (
        PARTITION BY orderid, consequent ORDER BY confidence DESC, len(antecedent), antecedent) = 1
)
SELECT orderid, itemcode,
    CAST(row_number() OVER (PARTITION BY orderid ORDER BY confidence DESC, itemcode) AS INT)
        AS "position",
    antecedent, confidence, lift
FROM best
"""
