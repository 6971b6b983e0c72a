"""Build the denormalised sales table from the three raw exports."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillworks.functions import retail
from tillworks.functions.dates import day_name, month_name, month_index, time_index
from tillworks.functions.numeric import sum_columns, indicator
from tillworks.functions.parsing import parse_as, parse_date
from tillworks.functions.text import sanitized
from tillworks.operators.joins import (
    Counted,
    filter_by_keys,
    join_with_skew_handling,
    with_key_match_flag,
)
from tillworks.operators.quantiles import compute_quantile
from tillworks.runtime import checkpoint, materialize
from tillworks.sources.schemas import SALES

LINE_MEASURES = ("amount", "unitprice", "totalprice")
SALES_SCHEMA = (
    SALES.schema.add("year", "integer").add("month", "integer").add("age", "integer")
)


def sanitize_strings(df: DataFrame) -> DataFrame:
    """Sanitise every string column so it is safe to write in a single-line CSV record."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: sanitized(F.col(name)) for name in string_cols})


def clean_export(raw_df: DataFrame) -> DataFrame:
    """Parse a raw export's numeric and date columns, and sanitise the remaining string columns."""
    parsed_cols = {
        field.name: parse_as(F.col(field.name), SALES.columns[field.name])
        for field in raw_df.schema
        if field.dataType != SALES.columns[field.name]
    }
    return sanitize_strings(raw_df.withColumns(parsed_cols))


def build_order_headers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join cleaned orders to customers, keeping the order's column when names collide.

    Joining customers to orders rather than to lines limits a high-volume customer to one row per
    order, and keeps the long address columns out of one shuffle of the lines.
    """
    duplicate_cols = [
        name
        for name in customers.columns
        if name in orders.columns and name != "userid"
    ]
    cleaned_customers = clean_export(customers.drop(*duplicate_cols))
    return join_with_skew_handling(
        clean_export(orders), cleaned_customers, ["userid"], "left"
    )


def enrich_lines(
    details: DataFrame,
    headers: DataFrame | Counted,
    reporting_year: int = retail.REPORTING_YEAR,
) -> DataFrame:
    """Join raw order lines to their headers to build sales rows. Unmatched lines keep nulls."""
    return join_with_skew_handling(
        clean_export(details), headers, ["orderid"], "left"
    ).select(
        *SALES.columns,
        F.year("date_").alias("year"),
        F.month("date_").alias("month"),
        retail.age(reporting_year).alias("age"),
    )


def build_sales(
    details: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    reporting_year: int = retail.REPORTING_YEAR,
) -> DataFrame:
    """Join lines, orders and customers into typed sales rows. Duplicate join keys fan out."""
    return enrich_lines(
        details, materialize(build_order_headers(orders, customers)), reporting_year
    )


def find_corrected_ids(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct line ids present in both the incoming batch and the history."""
    key_cols = list(SALES.keys)
    corrected_ids = filter_by_keys(
        history.select(key_cols), checkpoint(incoming.select(key_cols).distinct())
    )
    return checkpoint(corrected_ids.distinct())


def with_change_type(incoming: DataFrame, corrected_ids: DataFrame) -> DataFrame:
    """Add ``change`` to a Parquet scan: "replaced" for ``corrected_ids``, otherwise "inserted"."""
    flagged_df = with_key_match_flag(incoming, corrected_ids, "change")
    return flagged_df.withColumn(
        "change", F.when(F.col("change"), "replaced").otherwise("inserted")
    )


def get_unchanged_lines(history: DataFrame, corrected_ids: DataFrame) -> DataFrame:
    """Return the rows of a Parquet scan not in ``corrected_ids``, with ``change`` set to "kept"."""
    flagged_df = with_key_match_flag(history, corrected_ids, "change")
    return flagged_df.where(~F.col("change")).withColumn("change", F.lit("kept"))


def clean_measures(details: DataFrame) -> DataFrame:
    """Parse each line's quantity and prices as decimals, counting failures in ``unreadable``."""
    non_null_count = sum_columns(
        indicator(F.col(name).isNotNull()) for name in LINE_MEASURES
    )
    parsed_cols = {
        name: parse_as(F.col(name), SALES.columns[name]) for name in LINE_MEASURES
    }
    parsed_df = details.withColumns({"texts": non_null_count, **parsed_cols})
    parse_failure_count = (F.col("texts") - non_null_count).alias("unreadable")
    return parsed_df.select("orderdetailid", *LINE_MEASURES, parse_failure_count)


def build_calendar_features(orders: DataFrame) -> DataFrame:
    """Parse each raw order's date and derive its calendar fields and monthly time index."""
    order_dates = orders.select(
        "orderid", parse_date(F.col("date_")).alias("order_date")
    )
    date = F.col("order_date")
    first_year = order_dates.agg(F.year(F.min(date))).scalar()
    return order_dates.withColumns(
        {
            "year": F.year(date),
            "month": F.month(date),
            "day_name": day_name(date),
            "month_name": month_name(date),
            "time_index": time_index(month_index(date), first_year),
        }
    )


def label_lines(sales: DataFrame, cost_ratio: Decimal = retail.COST_RATIO) -> DataFrame:
    """Add each line's cost, profit, ``is_profit`` and ``high_value`` (basket above the median)."""
    median_basket = compute_quantile(sales, "totalbasket", 0.5)
    return sales.withColumns(
        {
            "estimated_cost": retail.estimated_cost(cost_ratio).cast("decimal(38,7)"),
            "profit": retail.profit(cost_ratio).cast("decimal(38,7)"),
            "is_profit": retail.is_profit(cost_ratio),
            "high_value": indicator(F.col("totalbasket") > F.lit(median_basket)),
        }
    )
