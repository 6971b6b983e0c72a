"""DuckDB SQL queries for trend forecasts and lag features."""

from tillworks.plans.common_sql import REVENUE
from tillworks.plans.ingest_sql import MERGED_HISTORY


def _trend_forecast_sql(source: str) -> str:
    return f"""
    WITH monthly AS (
        SELECT region, 12 * (year(date_) - 2000) + month(date_) AS t,
            CAST({REVENUE} AS DOUBLE) AS revenue
        FROM {source} WHERE region IS NOT NULL AND date_ IS NOT NULL GROUP BY ALL
    ), fitted AS (
        SELECT region, CAST(count(*) AS INT) AS months, regr_slope(revenue, t) AS trend,
            regr_intercept(revenue, t) AS base, (SELECT max(t) FROM monthly) AS latest
        FROM monthly GROUP BY region HAVING count(*) > 1
    )
    SELECT region, months, trend,
        greatest(0, 3 * (base + trend * (latest + 2))) AS forecast_3m,
        greatest(0, 6 * (base + trend * (latest + 3.5))) AS forecast_6m
    FROM fitted
    """


REGIONAL_FORECAST = _trend_forecast_sql("sales_history")

REFRESHED_FORECAST = f"""
SELECT fresh.* EXCLUDE (months), previous.forecast_6m AS previous_6m
FROM ({_trend_forecast_sql(f"({MERGED_HISTORY})")}) fresh
LEFT JOIN ({REGIONAL_FORECAST}) previous USING (region)
"""

ITEM_MONTH_LAGS = f"""
WITH observed AS (
    SELECT region, itemcode, date_trunc('month', date_) AS month_start, {REVENUE} AS revenue
    FROM sales_history WHERE region IS NOT NULL AND itemcode IS NOT NULL AND date_ IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT region, itemcode,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM observed GROUP BY region, itemcode
), filled AS (
    SELECT region, itemcode, last_day(month_start) AS month_end, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN observed USING (region, itemcode, month_start)
)
SELECT *, lag(revenue, 1) OVER series AS lag_1, lag(revenue, 2) OVER series AS lag_2,
    CAST(revenue + lag_1 + lag_2 AS DOUBLE) / 3 AS rolling_mean_3
FROM filled WINDOW series AS (PARTITION BY region, itemcode ORDER BY month_end)
"""

MONTHLY_SERIES = f"""
WITH calendar AS (
    SELECT DISTINCT last_day(day) AS month_end
    FROM (
        SELECT unnest(generate_series(min(date_), max(date_), INTERVAL 1 DAY)) AS day
        FROM sales_history
    )
), filled AS (
    SELECT month_end, {REVENUE} AS revenue
    FROM calendar LEFT JOIN sales_history ON last_day(date_) = month_end GROUP BY month_end
)
SELECT *, lag(revenue, 1) OVER series AS lag_1, lag(revenue, 2) OVER series AS lag_2,
    CAST(revenue + lag_1 + lag_2 AS DOUBLE) / 3 AS rolling_mean_3
FROM filled WINDOW series AS (ORDER BY month_end)
"""
