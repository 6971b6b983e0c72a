"""DuckDB SQL for campaign backtests and retention lists."""

CAMPAIGN_BACKTEST = """
WITH score AS (
    SELECT *, row_number() OVER () AS score_no, exp(log_clv) - 1 AS f FROM campaign_scores
    WHERE isfinite(purchase_prob) AND isfinite(churn_prob) AND isfinite(log_clv)
), outcome AS (
    SELECT score.*, count(orderid) > 0 AS purchased,
        CAST(coalesce(sum(totalprice), 0) AS DOUBLE) AS a
    FROM score LEFT JOIN sales_history line
        ON line.userid = score.userid AND date_ - scored_on BETWEEN 1 AND 90
    GROUP BY ALL
)
SELECT scored_on, count(*) AS score_count,
    avg(if((purchase_prob >= 0.5) = purchased, 1, 0)) AS purchase_accuracy,
    avg(if((churn_prob >= 0.5) <> purchased, 1, 0)) AS churn_accuracy,
    avg(abs(f - a)) AS mae, sqrt(avg((f - a) ^ 2)) AS rmse,
    1 - avg((f - a) ^ 2) / nullif(var_pop(a), 0) AS r2,
    100 * avg(2 * abs(f - a) / (abs(a) + abs(f) + 1e-8)) AS smape,
    100 * avg(abs(f - a) / abs(a + 1e-6)) AS mape,
    sqrt(avg((log_clv - ln(1 + greatest(a, 0))) ^ 2)) AS log_rmse
FROM outcome GROUP BY scored_on
"""

RETENTION_LISTS = """
WITH best AS (
    SELECT * FROM (
        SELECT scored_on, userid, log_clv, if(isfinite(churn_prob), churn_prob, NULL) AS churn
        FROM campaign_scores WHERE isfinite(log_clv)
    )
    QUALIFY row_number() OVER (
        PARTITION BY scored_on, userid ORDER BY log_clv DESC, churn DESC NULLS LAST
    ) = 1
)
SELECT scored_on,
    CAST(row_number() OVER (
        PARTITION BY scored_on ORDER BY log_clv DESC, churn DESC NULLS LAST, userid
    ) AS INT) AS "position",
    userid, exp(log_clv) - 1 AS predicted_clv, churn AS churn_prob
FROM best QUALIFY "position" <= 10
"""
