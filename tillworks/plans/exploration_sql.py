"""DuckDB SQL queries for data profiling and exploratory analysis."""

from tillworks.plans.common_sql import AGE, COST, IS_PROFIT, exact_quantile_sql

_NUMERIC_EXPRS = {
    "amount": "amount",
    "unitprice": "unitprice",
    "totalprice": "totalprice",
    "totalbasket": "totalbasket",
    "year": "year(date_)",
    "month": "month(date_)",
    "age": AGE,
    "profit": f"totalprice - {COST}",
}
_CORRELATION_COLUMNS = ("amount", "unitprice", "age", "totalprice", "profit")
_LINES_WITH_AGE = f"SELECT {AGE} AS age, {IS_PROFIT} AS is_profit FROM sales_history WHERE age IS NOT NULL"


def _iqr_bounds_sql(expr: str) -> str:
    q1 = exact_quantile_sql(expr, 0.25)
    q3 = exact_quantile_sql(expr, 0.75)
    return f"[{q1} - 1.5 * ({q3} - {q1}), {q3} + 1.5 * ({q3} - {q1})]"


MISSING_VALUES = """
WITH filled AS (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM sales_history)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE known
), counted AS (SELECT *, row_count - known AS null_count FROM filled)
SELECT column_name,
    CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INT) AS "position",
    row_count, null_count,
    CAST(round_even(10000 * null_count / greatest(row_count, 1), 0) / 100 AS DECIMAL(5,2)) null_pct
FROM counted
"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
        count(DISTINCT [{key}]) AS distinct_keys, row_count - distinct_keys AS repeated_rows
    FROM {table}
    """
    for table, key in (
        ("raw_orders", "orderid"),
        ("raw_order_details", "orderdetailid"),
        ("raw_customers", "userid"),
        ("sales_history", "orderdetailid"),
        ("sales_history", "orderid"),
        ("sales_history", "userid"),
    )
)

MOST_FREQUENT_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
        CAST(row_number() OVER (ORDER BY line_count DESC, value NULLS LAST) AS INT) AS "position",
        value, line_count, line_count / sum(line_count) OVER () AS share
    FROM (
        SELECT CAST({expr} AS TEXT) AS value, count(*) AS line_count FROM sales_history GROUP BY 1
    )
    QUALIFY "position" <= 10
    """
    for name, expr in {
        **{name: name for name in ("usergender", "status_", "region", "city")},
        "year": "year(date_)",
        "month": "month(date_)",
        "weekday": "dayname(date_)",
    }.items()
)

NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
        min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS maximum
    FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM sales_history)
    """ for name, expr in _NUMERIC_EXPRS.items() if name != "profit")

LINES_WITHOUT_OUTLIERS = f"""
WITH fence AS (
    SELECT {_iqr_bounds_sql("totalbasket")} AS basket, {_iqr_bounds_sql("totalprice")} AS line FROM sales_history
)
SELECT orderdetailid, orderid, totalbasket, totalprice FROM sales_history
WHERE totalbasket BETWEEN (SELECT basket[1] FROM fence) AND (SELECT basket[2] FROM fence)
    AND totalprice BETWEEN (SELECT line[1] FROM fence) AND (SELECT line[2] FROM fence)
"""

PROFIT_BY_PERIOD = " UNION ALL ".join(f"""
    SELECT '{period}' AS period, CAST({period}(date_) AS INT) AS period_no, count(*) AS line_count,
        CAST(coalesce(sum(totalprice - {COST}), 0) AS DOUBLE) AS total_profit,
        avg({IS_PROFIT}) AS profit_rate
    FROM sales_history WHERE date_ IS NOT NULL GROUP BY 2
    """ for period in ("month", "year"))

AGE_HISTOGRAM = f"""
WITH ages AS ({_LINES_WITH_AGE}),
span AS (
    SELECT min(age) - if(min(age) = max(age), 0.5, 0) AS low,
        greatest(max(age) - min(age), 1) AS width
    FROM ages HAVING count(*) > 0
),
bins AS (SELECT *, unnest([0, 1]) AS class FROM (SELECT *, unnest(range(30)) AS n FROM span))
SELECT class AS is_profit, CAST(n + 1 AS INT) AS bin_no, low + width * n / 30 AS bin_start,
    low + width * (n + 1) / 30 AS bin_end, count(age) AS line_count
FROM bins LEFT JOIN ages ON is_profit = class AND 30 * (age - low) >= width * n
    AND (30 * (age - low) < width * (n + 1) OR n = 29)
GROUP BY class, n, low, width
"""

AGE_DENSITY = f"""
WITH ages AS ({_LINES_WITH_AGE}),
grid AS (
    SELECT is_profit, stddev_samp(age) * count(*) ^ -0.2 AS h, unnest(range(200)) AS n
    FROM ages GROUP BY is_profit HAVING count(DISTINCT age) > 1
),
curve AS (
    SELECT is_profit, CAST(n + 1 AS INT) AS point_no, x AS grid_age,
        sum(lines * exp(-0.5 * ((x - age) / h) ^ 2) / (h * sqrt(2 * pi()))) / sum(lines) AS density
    FROM (
        SELECT *,
            (SELECT min(age) FROM ages) + n * (SELECT max(age) - min(age) FROM ages) / 199 AS x
        FROM grid
    ) JOIN (SELECT *, count(*) AS lines FROM ages GROUP BY ALL) USING (is_profit)
    GROUP BY is_profit, n, x
)
SELECT * REPLACE (if(density < 1e-100, 0, density) AS density) FROM curve
"""

CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS pair_count,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT {_NUMERIC_EXPRS[a]} AS x, {_NUMERIC_EXPRS[b]} AS y FROM sales_history)
    WHERE x IS NOT NULL AND y IS NOT NULL
    """ for a in _CORRELATION_COLUMNS for b in _CORRELATION_COLUMNS)

BOX_STATS = " UNION ALL ".join(f"""(
    WITH line AS (
        SELECT {_NUMERIC_EXPRS[name]} AS x, {IS_PROFIT} AS is_profit
        FROM sales_history WHERE x IS NOT NULL
    ), class AS (SELECT is_profit, {_iqr_bounds_sql("x")} AS fence FROM line GROUP BY 1)
    SELECT '{name}' AS feature, is_profit, count(*) AS value_count,
        quantile_cont(CAST(x AS DOUBLE), 0.25) AS q1, median(CAST(x AS DOUBLE)) AS median,
        quantile_cont(CAST(x AS DOUBLE), 0.75) AS q3,
        CAST(min(x) FILTER (x >= fence[1]) AS DOUBLE) AS low_whisker,
        CAST(max(x) FILTER (x <= fence[2]) AS DOUBLE) AS high_whisker,
        count(*) FILTER (x NOT BETWEEN fence[1] AND fence[2]) AS outlier_count
    FROM line JOIN class USING (is_profit) GROUP BY is_profit
    )""" for name in ("amount", "unitprice", "age"))
