"""DuckDB SQL queries that reproduce the results of the ingest jobs."""

from tillworks.plans.common_sql import (
    AGE,
    COST,
    IS_PROFIT,
    date,
    exact_quantile_sql,
    parse_number_sql,
    sanitize_sql,
)


def _sanitized_columns_sql(*columns: str) -> str:
    return ", ".join(f"{sanitize_sql(column)} AS {column}" for column in columns)


_ADDRESS_COLUMNS = ("region", "city", "town", "district", "addresstext")
_MEASURES = f"""
    {parse_number_sql("amount", "DECIMAL(12,2)")} AS amount,
    {parse_number_sql("unitprice")} AS unitprice,
    {parse_number_sql("totalprice")} AS totalprice
"""

SALES_TABLE = f"""
WITH line AS (
    SELECT orderdetailid, orderid, {_MEASURES}, itemid, {_sanitized_columns_sql("itemcode")}
    FROM raw_order_details
), header AS (
    SELECT orderid, {_sanitized_columns_sql("branch_id")}, {date("date_")} AS date_, userid,
        {_sanitized_columns_sql("namesurname")}, {parse_number_sql("totalbasket")} AS totalbasket
    FROM raw_orders
), buyer AS (
    SELECT userid, {_sanitized_columns_sql("username_", "status_", "usergender")},
        {date("userbirthdate")} AS userbirthdate, {_sanitized_columns_sql(*_ADDRESS_COLUMNS)}
    FROM raw_customers
)
SELECT *, CAST(year(date_) AS INT) AS year, CAST(month(date_) AS INT) AS month, {AGE} AS age
FROM line LEFT JOIN header USING (orderid) LEFT JOIN buyer USING (userid)
"""

MERGED_HISTORY = f"""
WITH incoming AS (SELECT * EXCLUDE (year, month, age) FROM ({SALES_TABLE}))
SELECT *, 'kept' AS change
FROM sales_history WHERE orderdetailid NOT IN (SELECT orderdetailid FROM incoming)
UNION ALL
SELECT *, if(orderdetailid IN (SELECT orderdetailid FROM sales_history), 'replaced', 'inserted')
FROM incoming
"""

CLEAN_CUSTOMERS = f"""
SELECT userid,
    {_sanitized_columns_sql("username_", "namesurname", "status_", "usergender", "userbirthdate", *_ADDRESS_COLUMNS)}
FROM raw_customers
"""

CLEAN_NUMBERS = f"""
SELECT * EXCLUDE (texts),
    CAST(texts - list_count([amount, unitprice, totalprice]) AS INT) AS unreadable
FROM (
    SELECT orderdetailid, {_MEASURES}, list_count([d.amount, d.unitprice, d.totalprice]) AS texts
    FROM raw_order_details d
)
"""

ORDER_CALENDAR = f"""
SELECT *, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
    dayname(order_date) AS day_name, monthname(order_date) AS month_name,
    CAST(12 * (year(order_date) - min(year(order_date)) OVER ()) + month(order_date) AS INT)
        AS time_index
FROM (SELECT orderid, {date("date_")} AS order_date FROM raw_orders)
"""

LINE_PROFIT_LABELS = f"""
SELECT orderdetailid, CAST({COST} AS DECIMAL(38,7)) AS estimated_cost,
    CAST(totalprice - {COST} AS DECIMAL(38,7)) AS profit, {IS_PROFIT} AS is_profit,
    if(totalbasket > (SELECT {exact_quantile_sql("totalbasket", 0.5)} FROM sales_history), 1, 0)
        AS high_value
FROM sales_history
"""
