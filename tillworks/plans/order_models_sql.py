"""DuckDB SQL for the order-level feature table."""

from tillworks.plans.common_sql import AGE, REVENUE, exact_quantile_sql

_FIRST_NON_NULL_COLUMNS = ", ".join(
    f"first({expr} ORDER BY orderdetailid, {expr}) FILTER ({expr} IS NOT NULL) AS {name}"
    for name, expr in {
        "userid": "userid",
        "totalbasket": "totalbasket",
        "month": "CAST(month(date_) AS INT)",
        "age": AGE,
        "usergender": "usergender",
        "region": "region",
    }.items()
)

ORDER_TABLE = f"""
WITH summary AS (
    SELECT orderid, {REVENUE} AS total_revenue,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_items,
        count(DISTINCT itemcode) AS unique_items, avg(unitprice) AS avg_unit_price, {_FIRST_NON_NULL_COLUMNS}
    FROM sales_history WHERE orderid IS NOT NULL GROUP BY orderid
)
SELECT *,
    CAST(dense_rank() OVER (ORDER BY coalesce(usergender, 'NA')) - 1 AS INT) AS gender_code,
    CAST(dense_rank() OVER (ORDER BY coalesce(region, 'NA')) - 1 AS INT) AS region_code,
    if(total_revenue > (SELECT {exact_quantile_sql("total_revenue", 0.5)} FROM summary), 1, 0)
        AS profitable
FROM summary
"""
