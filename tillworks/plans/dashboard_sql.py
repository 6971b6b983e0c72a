"""DuckDB SQL queries for the dashboard panels."""

from tillworks.plans.common_sql import AGE, IS_PROFIT, REVENUE


def _row_number_sql(order_by: str) -> str:
    return f'CAST(row_number() OVER (ORDER BY {order_by}) AS INT) AS "position"'


def _revenue_by_sql(label_expr: str, order_by: str = "revenue DESC, label") -> str:
    return f"""
    SELECT {_row_number_sql(order_by)}, label, revenue
    FROM (SELECT {label_expr} AS label, {REVENUE} AS revenue FROM sales_history GROUP BY 1)
    WHERE label IS NOT NULL
    """


def _bands_sql(edges: str, labels: str) -> str:
    bounds = edges.split()
    rows = (
        f"({position}, '{label}', {bounds[position - 1]}, {bounds[position]})"
        for position, label in enumerate(labels.split(), start=1)
    )
    return f'(VALUES {", ".join(rows)}) band("position", label, low, high)'


_AGE_GROUPS = _bands_sql(
    "0 18 25 35 45 55 65 100", "<18 18-25 26-35 36-45 46-55 56-65 65+"
)
_REVENUE_AGE_GROUPS = _bands_sql(
    "0 25 35 45 55 65 100", "<25 25-35 35-45 45-55 55-65 65+"
)
_BASKET_SIZES = _bands_sql(
    "0 50000 100000 150000 200000 300000 500000 1000000000000000",
    "0-50k 50k-100k 100k-150k 150k-200k 200k-300k 300k-500k 500k+",
)

OVERALL_STATS = f"""
SELECT {REVENUE} AS total_revenue, count(DISTINCT orderid) AS total_orders,
    count(DISTINCT userid) AS total_customers,
    if(total_orders = 0, 0, CAST(total_revenue AS DOUBLE) / total_orders) AS avg_order_value
FROM sales_history
"""

REVENUE_OVER_TIME = f"""
SELECT 'month' AS panel, * FROM ({_revenue_by_sql("strftime(date_, '%Y-%m')", "label")})
UNION ALL SELECT 'year', * FROM ({_revenue_by_sql("strftime(date_, '%Y')", "label")})
"""

REVENUE_BY_REGION = _revenue_by_sql("region")

TOP_REVENUE_RANKINGS = " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, * FROM ({_revenue_by_sql(label_expr)}) WHERE "position" <= 10"""
    for panel, label_expr in {
        "city": "city",
        "town": "town",
        "district": "district",
        "branch": "branch_id",
        "product": "'Product ' || itemcode",
    }.items()
)

REVENUE_SEASONALITY = f"""
SELECT 'weekday' AS panel, CAST(n AS INT) AS "position",
    dayname(make_date(2024, 1, n)) AS label, {REVENUE} AS revenue
FROM range(1, 8) days(n) LEFT JOIN sales_history ON isodow(date_) = n GROUP BY n
UNION ALL
SELECT 'month', CAST(n AS INT), monthname(make_date(2024, n, 1)), {REVENUE}
FROM range(1, 13) months(n) LEFT JOIN sales_history ON month(date_) = n GROUP BY n
"""

REVENUE_BY_AGE = f"""
SELECT "position", label, {REVENUE} AS revenue
FROM {_REVENUE_AGE_GROUPS} LEFT JOIN sales_history ON {AGE} >= low AND {AGE} < high
GROUP BY ALL
"""

CITY_PROFIT_RATE = f"""
SELECT {_row_number_sql("profit_rate DESC, label")}, *
FROM (
    SELECT city AS label, count(*) AS line_count, sum({IS_PROFIT}) / count(*) AS profit_rate
    FROM sales_history WHERE city IS NOT NULL GROUP BY city ORDER BY line_count DESC, city LIMIT 10
)
"""

PROFIT_DISTRIBUTION = f"""
SELECT {_row_number_sql("label")}, *, line_count / sum(line_count) OVER () AS share
FROM (
    SELECT if({IS_PROFIT} = 1, 'Profit', 'No Profit') AS label, count(*) AS line_count
    FROM sales_history GROUP BY 1
)
"""

DEMOGRAPHICS = f"""
SELECT 'gender' AS panel, {_row_number_sql("line_count DESC, label")}, *
FROM (
    SELECT CASE usergender WHEN 'K' THEN 'Female' WHEN 'E' THEN 'Male'
        ELSE coalesce(usergender, 'Unknown') END AS label, count(*) AS line_count
    FROM sales_history GROUP BY 1
)
UNION ALL
SELECT 'age', "position", label, count(orderdetailid)
FROM {_AGE_GROUPS} LEFT JOIN sales_history ON {AGE} > low AND {AGE} <= high GROUP BY ALL
"""

AGE_PYRAMID = f"""
SELECT "position", label,
    count(*) FILTER (upper(usergender) IN ('E', 'M', 'MALE')) AS male,
    count(*) FILTER (upper(usergender) IN ('K', 'F', 'FEMALE')) AS female
FROM {_AGE_GROUPS} LEFT JOIN sales_history ON {AGE} >= low AND {AGE} < high GROUP BY ALL
"""

BASKET_DISTRIBUTION = f"""
SELECT "position", label, count(orderdetailid) AS line_count
FROM {_BASKET_SIZES} LEFT JOIN sales_history ON totalbasket > low AND totalbasket <= high
GROUP BY ALL
"""

PARETO_CURVE = f"""
SELECT userid, row_number() OVER biggest_first AS "position", revenue,
    CAST(sum(revenue) OVER biggest_first AS DECIMAL(28,4)) AS cumulative_revenue,
    100 * CAST(sum(revenue) OVER biggest_first AS DOUBLE)
        / CAST(nullif(sum(revenue) OVER (), 0) AS DOUBLE) AS cumulative_pct
FROM (SELECT userid, {REVENUE} AS revenue FROM sales_history WHERE userid IS NOT NULL GROUP BY 1)
WINDOW biggest_first AS (ORDER BY revenue DESC, userid)
"""

PARETO_CUSTOMERS = f"""
WITH curve AS ({PARETO_CURVE}),
sized AS (SELECT *, count(*) OVER () AS n FROM curve)
SELECT CAST(sized."position" AS INT) AS "position", userid, revenue, cumulative_pct,
    n AS total_customers, CAST(sum(revenue) OVER () AS DECIMAL(28,4)) AS total_revenue,
    n // 5 AS top_fifth_count,
    if(n <= 5, 0, max(if(sized."position" = n // 5 + 1, cumulative_pct, NULL)) OVER ())
        AS top_fifth_pct,
    if(n <= 5, 0, max(if(sized."position" = n // 5, cumulative_pct, NULL)) OVER ())
        AS exact_fifth_pct
FROM sized QUALIFY sized."position" <= 50
"""

_CHARTS = {
    "revenue_over_time": (REVENUE_OVER_TIME, "panel", "revenue"),
    "revenue_by_region": (REVENUE_BY_REGION, "'all'", "revenue"),
    "top_revenue_rankings": (TOP_REVENUE_RANKINGS, "panel", "revenue"),
    "revenue_seasonality": (REVENUE_SEASONALITY, "panel", "revenue"),
    "revenue_by_age": (REVENUE_BY_AGE, "'all'", "revenue"),
    "profit_distribution": (PROFIT_DISTRIBUTION, "'all'", "line_count"),
    "demographics": (DEMOGRAPHICS, "panel", "line_count"),
    "basket_distribution": (BASKET_DISTRIBUTION, "'all'", "line_count"),
    "city_profit_rate": (CITY_PROFIT_RATE, "'all'", "profit_rate"),
}
_KPI_COLUMNS = ("total_revenue", "total_orders", "total_customers", "avg_order_value")

DASHBOARD = " UNION ALL ".join(
    [
        f"""SELECT '{report}' AS report, {panel_expr} AS panel, "position", label,
            CAST({value_col} AS DOUBLE) AS value FROM ({sql})"""
        for report, (sql, panel_expr, value_col) in _CHARTS.items()
    ]
    + [
        f"SELECT 'overall_stats', 'all', {position}, '{name}', {name} FROM ({OVERALL_STATS})"
        for position, name in enumerate(_KPI_COLUMNS, start=1)
    ]
)
