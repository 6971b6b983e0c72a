"""DuckDB reference queries for the streaming aggregates after all input has been processed."""

from tillworks.plans.common_sql import REVENUE
from tillworks.plans.customers_sql import order_rfm_sql

MONTHLY_REVENUE = f"""
SELECT region, CAST(date_trunc('month', date_) AS DATE) AS month_start, count(*) AS line_count,
    {REVENUE} AS revenue
FROM sales_history WHERE region IS NOT NULL AND date_ IS NOT NULL GROUP BY ALL
"""

CUSTOMER_RFM = order_rfm_sql("SELECT * FROM sales_history")
