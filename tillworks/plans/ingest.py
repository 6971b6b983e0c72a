"""Jobs that build the sales table from the raw exports, and copy, sample and update it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import OutputError
from tillworks.functions.retail import REPORTING_YEAR
from tillworks.operators import resampling, sales
from tillworks.operators.joins import filter_by_keys
from tillworks.operators.splitting import SEED
from tillworks.runtime import checkpoint, materialize, run_concurrently
from tillworks.sources import files
from tillworks.sources.csv import read_clean_csv
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.output import Output
from tillworks.sources.schemas import RAW_CUSTOMERS, RAW_DETAILS, RAW_ORDERS, SALES
from tillworks.sources.tables import (
    RAW_EXPORT_TABLES,
    MERGED_SALES,
    ROW_KEY,
    open_exports,
    open_table,
    parquet_path,
    read_exports,
    read_keyed_sales,
    read_sales,
    read_table,
)


def build_sales_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reporting_year: int = REPORTING_YEAR,
    multiline: bool = False,
) -> DataFrame:
    """Join and clean the three raw exports into one typed, denormalised sales table.

    Writes the table as Parquet partitioned by year and as semicolon-delimited CSV, along with input
    and output row counts and any CSV parse errors. Quoted CSV fields may contain line breaks only
    if ``multiline`` is set. ``output_dir`` can be the ``data_dir`` of any job that reads sales.
    """
    read_results = open_exports(spark, data_dir, multiline)
    exports = [result.rows for result in read_results]
    writer = Output.open(spark, output_dir, data_dir)
    sales_df = writer.table(
        SALES.name, sales.build_sales(*exports, reporting_year), ["year"]
    )
    _, *counts = run_concurrently(
        spark,
        lambda: writer.csv(SALES.name, sales_df),
        *(df.count for df in [*exports, sales_df]),
    )
    row_counts = {SALES.name: counts.pop()}
    parse_errors = {}
    for spec, result, count in zip(
        RAW_EXPORT_TABLES, read_results, counts, strict=True
    ):
        row_counts[spec.name] = count + result.skipped_rows
        parse_errors[spec.name] = {
            name: getattr(result, name) for name in result._fields[1:]
        }
    writer.document("row_counts", row_counts)
    writer.document("input_faults", parse_errors)
    return sales_df


def merge_export_into_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Upsert the latest exports into a persisted copy of the sales table, keyed by order line ID.

    The first run writes the history merged with the exports. Later runs write only the incoming
    lines, unless ``compact`` is set, which rewrites the whole table. Each step commits atomically,
    so an interrupted or repeated run neither loses nor duplicates rows. The ``change`` column marks
    each row as kept, replaced or inserted. ``output_dir`` can be the ``data_dir`` of any job that
    reads sales.
    """
    exports = read_exports(spark, data_dir, multiline)
    history = read_sales(spark, data_dir)
    writer = Output.open(spark, output_dir, data_dir)
    target = KeyedTable(spark, writer.path(MERGED_SALES), SALES.keys)

    def copy_history() -> None:
        if not target.exists() and not _can_merge_in_single_write(
            spark, data_dir, exports[0]
        ):
            target.upsert(history.withColumn("change", F.lit("kept")))

    _, incoming = run_concurrently(
        spark,
        copy_history,
        lambda: materialize(sales.build_sales(*exports).select(*SALES.columns)),
    )
    corrected_ids = sales.find_corrected_ids(incoming, history)
    upsert_df = sales.with_change_type(incoming, corrected_ids)
    if not target.exists():
        upsert_df = sales.get_unchanged_lines(history, corrected_ids).unionByName(
            upsert_df
        )
    target.upsert(upsert_df)
    if compact:
        target.compact()
    return target.read()


def _can_merge_in_single_write(
    spark: SparkSession, data_dir: str, details: DataFrame
) -> bool:
    """Return whether history and exports can be written together without copying history first.

    Dropping corrected lines without a shuffle requires their row positions in Parquet files.
    Incoming lines with a null ID must be written separately from the history, or a repeated merge
    would duplicate them.
    """
    is_parquet = files.exists(spark, parquet_path(data_dir, SALES))
    return is_parquet and details.where(F.isnull("orderdetailid")).isEmpty()


def sample_whole_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 12_000,
    seed: int = SEED,
    multiline: bool = False,
) -> DataFrame:
    """Sample ``size`` random orders from the raw exports, with all their lines and customers.

    Writes the three sampled exports and returns every order with a ``chosen`` flag.
    """
    details, orders, customers = read_exports(spark, data_dir, multiline)
    writer = Output.open(spark, output_dir, data_dir)
    flagged_orders = resampling.sample_orders(details, orders, customers, size, seed)
    sampled_order_ids = flagged_orders.where("chosen").select("orderid")

    def write_orders_and_customers() -> None:
        sampled_orders = writer.table(
            RAW_ORDERS.name, filter_by_keys(orders, sampled_order_ids)
        )
        customer_ids = checkpoint(sampled_orders.select("userid").distinct())
        writer.table(RAW_CUSTOMERS.name, filter_by_keys(customers, customer_ids))

    def write_details() -> None:
        writer.table(RAW_DETAILS.name, filter_by_keys(details, sampled_order_ids))

    run_concurrently(spark, write_orders_and_customers, write_details)
    return flagged_orders


def bootstrap_sales_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 150_000,
    seed: int = SEED,
    noise: float = 0.01,
    force: bool = False,
) -> DataFrame:
    """Resample the sales table with replacement to ``size`` rows, adding noise to its measures.

    Writes the new table with all columns. An existing table is overwritten only with ``force``.
    """
    history = read_keyed_sales(spark, data_dir)
    writer = Output.open(spark, output_dir, data_dir)
    if not force and files.exists(spark, writer.path(f"{SALES.name}.parquet")):
        raise OutputError(
            f"{writer.folder} already holds a sales table; force replaces it"
        )
    measures = (*sales.LINE_MEASURES, "totalbasket")
    resampled = resampling.bootstrap(history, ROW_KEY, size, seed)
    sales_df = writer.table(
        SALES.name,
        resampling.add_gaussian_noise(resampled, history, measures, noise, seed),
    )
    return sales_df.select(
        "draw_no", "orderdetailid", "orderid", "userid", "date_", *measures
    )


def export_clean_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Export the sanitised customers as semicolon-delimited CSV, then read back and return them."""
    customers = open_table(spark, data_dir, RAW_CUSTOMERS, multiline=multiline).rows
    customers = sales.sanitize_strings(customers)
    path = Output.open(spark, output_dir, data_dir).csv(RAW_CUSTOMERS.name, customers)
    return read_clean_csv(spark, path, RAW_CUSTOMERS.schema)


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order line quantities and prices as exact decimals, counting parse failures."""
    details = read_table(
        spark, data_dir, RAW_DETAILS, "orderdetailid", *sales.LINE_MEASURES
    )
    return sales.clean_measures(details)


def order_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw orders' mixed-format dates and derive calendar features."""
    return sales.build_calendar_features(
        read_table(spark, data_dir, RAW_ORDERS, "orderid", "date_")
    )


def line_profit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the estimated cost, profit and two training labels for each order line."""
    lines = read_sales(
        spark, data_dir, "orderdetailid", "totalbasket", *sales.LINE_MEASURES
    )
    return sales.label_lines(lines).select(
        "orderdetailid", "estimated_cost", "profit", "is_profit", "high_value"
    )
