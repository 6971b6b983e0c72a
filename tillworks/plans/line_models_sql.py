"""DuckDB SQL for encoded order line features and naive Bayes parameters."""

from tillworks.plans.common_sql import AGE, IS_PROFIT

_NUMERIC_FEATURES = ("amount", "unitprice", "age", "month")
_CATEGORICAL_PREFIXES = {
    "city": "city",
    "district": "district",
    "itemcode": "item",
    "branch_id": "branch",
}
_LINES = f"""
SELECT * REPLACE (CAST(amount AS DOUBLE) AS amount, CAST(unitprice AS DOUBLE) AS unitprice)
FROM (
    SELECT *, CAST({AGE} AS DOUBLE) AS age, CAST(month(date_) AS DOUBLE) AS month,
        {IS_PROFIT} AS is_profit
    FROM sales_history
)
"""

_IMPUTED_FEATURES = ", ".join(
    [
        f"coalesce({name}, (SELECT median({name}) FROM line)) AS {name}"
        for name in _NUMERIC_FEATURES
    ]
    + [f"""coalesce({name}, (
            SELECT {name} FROM line GROUP BY 1 ORDER BY count({name}) DESC, 1 LIMIT 1
        )) AS {name}""" for name in _CATEGORICAL_PREFIXES]
)
_STANDARDISED_FEATURES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) {name}_z"
    for name in _NUMERIC_FEATURES
)


def _one_hot_offset_sql(column_index: int) -> str:
    cardinality_terms = (
        f" + count(DISTINCT {name}) OVER ()"
        for name in list(_CATEGORICAL_PREFIXES)[:column_index]
    )
    return f"4{''.join(cardinality_terms)}"


_ONE_HOT_INDICES = ", ".join(
    f"""CASE WHEN {name} IS NOT NULL THEN
        CAST({_one_hot_offset_sql(index)} + dense_rank() OVER (ORDER BY {name}) - 1 AS INT)
    END AS {prefix}_slot"""
    for index, (name, prefix) in enumerate(_CATEGORICAL_PREFIXES.items())
)

ENCODED_LINES = f"""
WITH line AS ({_LINES})
SELECT orderdetailid, {_STANDARDISED_FEATURES}, {_ONE_HOT_INDICES}, CAST({_one_hot_offset_sql(4)} AS INT) AS slot_count
FROM (SELECT orderdetailid, {_IMPUTED_FEATURES} FROM line)
"""

NAIVE_BAYES_PARAMETERS = f"""
WITH complete AS (
    SELECT is_profit, {", ".join(_NUMERIC_FEATURES)} FROM ({_LINES})
    WHERE {" + ".join(_NUMERIC_FEATURES)} IS NOT NULL
), cell AS (UNPIVOT complete ON {", ".join(_NUMERIC_FEATURES)} INTO NAME feature VALUE x)
SELECT is_profit, feature, count(*) AS class_count,
    count(*) / (SELECT count(*) FROM complete) AS prior, avg(x) AS mean,
    var_pop(x) + 1e-9 * (SELECT var_pop(x) FROM cell GROUP BY feature ORDER BY 1 DESC LIMIT 1)
        AS variance
FROM cell GROUP BY is_profit, feature
"""
