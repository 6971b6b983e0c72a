"""Jobs for data quality profiling and exploratory analysis of order line profitability."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import retail
from tillworks.functions.dates import day_name
from tillworks.operators import distributions, exploration, profiling, reports
from tillworks.operators.sales import LINE_MEASURES
from tillworks.runtime import checkpoint, map_concurrently, run_concurrently
from tillworks.sources.output import Output, collect_summary_records
from tillworks.sources.schemas import (
    RAW_CUSTOMERS,
    RAW_DETAILS,
    RAW_ORDERS,
    SALES,
    TableSpec,
)
from tillworks.sources.tables import read_sales, read_table

MEASURES = (*LINE_MEASURES, "totalbasket")
EXPLORATION_INPUT_COLUMNS = (*LINE_MEASURES, "date_", "userbirthdate")

_KEYS_TO_CHECK = (
    (RAW_ORDERS, ["orderid"]),
    (RAW_DETAILS, ["orderdetailid"]),
    (RAW_CUSTOMERS, ["userid"]),
    (SALES, ["orderdetailid", "orderid", "userid"]),
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the sales table, ranked by descending null count."""
    return profiling.count_missing_values(read_sales(spark, data_dir))


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the raw exports and the sales table to catch join fan-out early."""

    def count_duplicates(check: tuple[TableSpec, list[str]]) -> DataFrame:
        table, keys = check
        counts = profiling.count_duplicate_keys(
            read_table(spark, data_dir, table, *keys), keys
        )
        return counts.select(F.lit(table.name).alias("table_name"), "*")

    return reduce(
        DataFrame.union, map_concurrently(spark, count_duplicates, _KEYS_TO_CHECK)
    )


def value_counts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the most frequent values of the categorical and calendar columns, including nulls."""
    categorical_cols = ("usergender", "status_", "region", "city")
    date = F.col("date_")
    columns = {name: F.col(name) for name in categorical_cols}
    columns |= {"year": F.year(date), "month": F.month(date), "weekday": day_name(date)}
    return profiling.get_most_frequent_values(
        read_sales(spark, data_dir, *categorical_cols, "date_"), columns, top
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the numeric sales columns."""
    derived_cols = {
        "year": F.year("date_"),
        "month": F.month("date_"),
        "age": retail.age(),
    }
    sales = read_sales(spark, data_dir, *MEASURES, "date_", "userbirthdate")
    return distributions.describe(
        sales.withColumns(derived_cols), [*MEASURES, *derived_cols]
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles and 99th percentile in a single scan."""
    sales = read_sales(spark, data_dir, *MEASURES)
    return distributions.sketch_percentiles(sales, MEASURES, (25, 50, 75, 99))


def approx_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly and overall line count, revenue and approximate order and customer counts."""
    sales = read_sales(spark, data_dir, "date_", "totalprice", "orderid", "userid")
    return profiling.sketch_monthly_stats(sales)


def iqr_outlier_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop lines whose basket total or line total is an IQR outlier, and write a removal summary."""
    total_cols = ("totalbasket", "totalprice")
    sales = read_sales(spark, data_dir, "orderdetailid", "orderid", *total_cols)
    writer = Output.open(spark, output_dir, data_dir)
    is_inlier = distributions.is_inlier(sales, total_cols)
    row_count, inlier_count = sales.agg(F.count("*"), F.count_if(is_inlier)).first()
    removed_pct = 100 * (row_count - inlier_count) / row_count if row_count else 0.0
    writer.document(
        "outliers",
        {"rows": row_count, "rows_kept": inlier_count, "percent_removed": removed_pct},
    )
    return sales.where(is_inlier)


def profit_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report estimated profit, share of profitable lines and line count by month of year and year."""
    return exploration.compute_profit_by_period(
        read_sales(spark, data_dir, "date_", *LINE_MEASURES)
    )


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute age histograms for profitable and unprofitable lines, using the same bins."""
    counts = distributions.histogram(
        _load_lines_with_age(spark, data_dir), "age", bins, by="is_profit"
    )
    return counts.withColumnRenamed("row_count", "line_count")


def age_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of age for profitable and unprofitable lines."""
    curves = distributions.density_curve(
        _load_lines_with_age(spark, data_dir), "age", by=["is_profit"]
    )
    return curves.withColumnRenamed("grid_value", "grid_age")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of quantity, unit price, age, line total and profit."""
    lines = _load_lines_with_age(spark, data_dir).withColumn("profit", retail.profit())
    return distributions.correlations(
        lines, ("amount", "unitprice", "age", "totalprice", "profit")
    )


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report line profitability: box plot statistics per class, class counts and profit trends."""
    sales = read_sales(spark, data_dir, *EXPLORATION_INPUT_COLUMNS)
    return write_exploration_reports(sales, Output.open(spark, output_dir, data_dir))


def write_exploration_reports(sales: DataFrame, writer: Output) -> DataFrame:
    """Write the four exploration reports and return the box plot statistics."""

    def write_box_stats() -> DataFrame:
        stats = checkpoint(exploration.compute_profit_box_stats(sales))
        writer.report("exploration/box_stats", stats, ["feature", "is_profit"])
        return stats

    def write_class_counts() -> None:
        counts = reports.profit_distribution(reports.build_line_facts(sales))
        writer.report("exploration/class_counts", counts, ["position"])

    def write_profit_trends() -> None:
        records = collect_summary_records(
            exploration.compute_profit_by_period(sales), ["period_no"]
        )
        for period in ("month", "year"):
            period_records = [
                record for record in records if record["period"] == period
            ]
            writer.document(f"exploration/profit_by_{period}", period_records)

    return run_concurrently(
        sales.sparkSession, write_box_stats, write_class_counts, write_profit_trends
    )[0]


def _load_lines_with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_sales(spark, data_dir, "userbirthdate", *LINE_MEASURES)
    return sales.withColumns({"age": retail.age(), "is_profit": retail.is_profit()})
