"""Streaming jobs. Each returns its output table after processing all available input.

Checkpoints are stored in the output directory. Rerunning a job with the same directory processes
only new files, and a job can be interrupted at any point without losing or duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.ml.store import ModelStore
from tillworks.operators import customers, sales
from tillworks.operators.joins import Counted
from tillworks.operators.metrics import exceeds_threshold
from tillworks.plans.profitability import LOGISTIC_MODEL, load_or_train_model
from tillworks.runtime import cached, checkpoint
from tillworks.sources import uploads
from tillworks.sources.landing import LandingFolder
from tillworks.sources.output import Output
from tillworks.sources.schemas import (
    RAW_CUSTOMERS,
    RAW_DETAILS,
    RAW_ORDERS,
    SALES,
    SCORING_REQUESTS,
)
from tillworks.sources.tables import open_table
from tillworks.streaming import aggregates
from tillworks.streaming.feed import MicroBatchTable, StreamContext

_LEDGER_SCHEMA = """
    file_id bigint, status string, loaded_records bigint, skipped_records bigint,
    revenue decimal(28,4)
"""


def stream_sales_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    follow: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Clean incoming order lines, enrich them with order and customer data, and append them."""
    orders_df, customers_df = (
        open_table(spark, data_dir, table, multiline=multiline).rows
        for table in (RAW_ORDERS, RAW_CUSTOMERS)
    )
    ctx = StreamContext(
        data_dir, Output.open(spark, output_dir, data_dir), batches, follow
    )
    # Join, clean and count the order headers once rather than in every micro-batch.
    headers_df = ctx.output.table(
        "order_headers", sales.build_order_headers(orders_df, customers_df)
    )
    counted_headers = Counted.by(headers_df, ["orderid"])
    table = MicroBatchTable(ctx.output, SALES.name)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Unlike a stream, a micro-batch can be counted, so the join can handle skewed orders.
        table.write(sales.enrich_lines(batch_df, counted_headers), batch_id)

    ctx.run(SALES.name, ctx.rows(RAW_DETAILS).writeStream.foreachBatch(append_batch))
    return table.read(sales.SALES_SCHEMA)


def stream_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    follow: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Load each new upload exactly once, and record accepted and rejected files in a ledger."""
    ctx = StreamContext(
        data_dir, Output.open(spark, output_dir, data_dir), batches, follow
    )
    landing_folder = LandingFolder.of(spark, data_dir, numbered)
    records_table = MicroBatchTable(ctx.output, "uploaded_sales")
    ledger_table = MicroBatchTable(ctx.output, "upload_ledger")

    def load_files(files_df: DataFrame, batch_id: int) -> None:
        with cached(uploads.parse_uploads(files_df)) as parsed_df:
            records_table.write(uploads.loaded_records(parsed_df), batch_id)
            ledger_table.write(uploads.build_upload_ledger(parsed_df), batch_id)

    def load_unscanned_files() -> None:
        # The file source skips empty and hidden files, so record them from the directory listing.
        if landing_folder:
            load_files(landing_folder.unscanned(landing_folder.scan()), batch_id=-1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_files(batch_df, batch_id)
        if follow:
            load_unscanned_files()

    ctx.run(
        "uploads", ctx.uploads(landing_folder).writeStream.foreachBatch(process_batch)
    )
    load_unscanned_files()
    return ledger_table.read(StructType.fromDDL(_LEDGER_SCHEMA))


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update monthly revenue by region, including all late-arriving sales lines."""
    output = Output.open(spark, output_dir, data_dir)
    ctx = StreamContext(
        data_dir, output, batches, follow, aggregates.REGIONAL_MONTHLY_STATE_CONFIG
    )
    revenue_df = aggregates.aggregate_regional_monthly_revenue(
        ctx.rows(SALES, "region", "date_", "totalprice")
    )
    return ctx.upsert("monthly_revenue", revenue_df, ["region", "month_start"])


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each customer's recency, frequency, monetary value and churn status.

    Recency changes daily for every customer, so it is computed on read rather than stored.
    """
    output = Output.open(spark, output_dir, data_dir)
    ctx = StreamContext(
        data_dir, output, batches, follow, aggregates.CUSTOMER_ACTIVITY_STATE_CONFIG
    )
    sales_df = ctx.rows(SALES, "userid", "orderid", "date_", "totalprice")
    activity_df = aggregates.aggregate_customer_activity(sales_df)
    rfm_df = ctx.upsert("customer_rfm", activity_df, ["account"])
    return customers.with_recency_and_churn(
        checkpoint(rfm_df.select("account.userid", "*"))
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = LOGISTIC_MODEL,
    batches: int = 3,
    follow: bool = False,
) -> DataFrame:
    """Score incoming prediction requests with a saved customer profitability model.

    Without a ``model_dir``, the first run trains and saves the model, and later runs reuse it.
    """
    ctx = StreamContext(
        data_dir, Output.open(spark, output_dir, data_dir), batches, follow
    )
    model_store = ModelStore(spark, ctx.output.path("models"))
    if model_dir is None and model_name in model_store.names():
        model_dir = model_store.folder
    model = load_or_train_model(ctx.output, data_dir, model_dir, model_name)
    prediction = exceeds_threshold("probability")
    label = F.when(prediction == 1, "Profitable").when(
        prediction == 0, "Non-Profitable"
    )
    predictions_df = model.score(
        ctx.rows(SCORING_REQUESTS, *SCORING_REQUESTS.columns)
    ).select("request_id", "probability", label.otherwise("Invalid").alias("result"))
    return ctx.append("answers", predictions_df)
