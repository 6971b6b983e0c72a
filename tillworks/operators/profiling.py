"""Data quality profiling: null counts, duplicate keys, frequent values and approximate counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_index_to_label, month_index
from tillworks.functions.numeric import sum_money, zero_if_null, total
from tillworks.operators.ranking import top_k
from tillworks.runtime import create_summary_df

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls per column in a single aggregation, ranked by descending null count."""
    row_count = F.count("*")
    column_stats = (
        F.struct(F.count(name).alias("filled"), F.lit(name).alias("column_name"))
        for name in df.columns
    )
    null_count = F.col("row_count") - F.col("col.filled")
    null_pct = F.try_divide(null_count.cast("decimal(19,0)") * 100, "row_count")
    return (
        df.agg(
            row_count.alias("row_count"),
            F.sort_array(F.array(*column_stats)).alias("columns"),
        )
        .select("row_count", F.posexplode("columns"))
        .select(
            "col.column_name",
            (F.col("pos") + 1).alias("position"),
            "row_count",
            null_count.alias("null_count"),
            zero_if_null(F.bround(null_pct, 2)).cast("decimal(5,2)").alias("null_pct"),
        )
    )


def count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count distinct values and duplicate rows per key column.

    Null counts as a distinct value. Duplicates are the rows after a value's first occurrence.
    """
    grouped = df.unpivot([], list(key_cols), "column_name", "key").groupBy(
        "column_name", "key"
    )
    key_names_df = create_summary_df(
        df.sparkSession, zip(key_cols), "column_name string"
    )
    return (
        grouped.count()
        .unionByName(key_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(total("count").alias("row_count"), F.count("count").alias("distinct_keys"))
        .withColumn("repeated_rows", F.col("row_count") - F.col("distinct_keys"))
    )


def get_most_frequent_values(
    df: DataFrame, columns: Mapping[str, Column], k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent values of each named expression as strings, including null."""
    string_df = df.select(
        *(expr.cast("string").alias(name) for name, expr in columns.items())
    )
    counts = (
        string_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("line_count"))
    )
    top_values = top_k(
        counts, k, [F.desc("line_count"), F.asc_nulls_last("value")], by=["column_name"]
    )
    share = F.col("line_count") / df.agg(F.count("*")).scalar()
    return top_values.select(
        "column_name", "position", "value", "line_count", share.alias("share")
    )


def sketch_monthly_stats(sales: DataFrame) -> DataFrame:
    """Compute line count, revenue and approximate distinct orders and customers per month.

    The overall ``all`` row merges the monthly HyperLogLog sketches, so IDs are never shuffled.
    """
    sketch_cols = {"approx_orders": "orderid", "approx_customers": "userid"}
    monthly_df = sales.groupBy(month_index(F.col("date_")).alias("month")).agg(
        F.count("*").alias("line_count"),
        F.sum("totalprice").alias("revenue"),
        *(
            F.hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
            for name, column in sketch_cols.items()
        ),
    )
    periods = F.array_compact(
        F.array(month_index_to_label(F.col("month")), F.lit("all"))
    )
    overall_df = create_summary_df(sales.sparkSession, [("all",)], "period string")
    return (
        monthly_df.withColumn("period", F.explode(periods))
        .unionByName(overall_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total("line_count").alias("line_count"),
            sum_money("revenue").alias("revenue"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
    )
