"""Streaming aggregations over sales lines.

No watermark is set because lines can arrive months late and must still be counted.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import sum_money

# Monthly state is bounded by the number of months, so a few partitions suffice on any cluster.
REGIONAL_MONTHLY_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}
# Customer state grows with the number of orders, so use RocksDB to keep it on disk, off the heap.
CUSTOMER_ACTIVITY_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def aggregate_regional_monthly_revenue(sales_df: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by region and calendar month."""
    return (
        sales_df.dropna(subset=["region", "date_"])
        .groupBy("region", F.trunc("date_", "month").alias("month_start"))
        .agg(F.count("*").alias("line_count"), sum_money("totalprice").alias("revenue"))
    )


def aggregate_customer_activity(sales_df: DataFrame) -> DataFrame:
    """Aggregate last purchase date, exact distinct order count and total spend by ``account``.

    Streaming does not support distinct aggregations, so orders are deduplicated and then counted.
    The deduplication state is keyed by order, which avoids skew from large customers.
    Guest purchases are grouped under the account with a null ``userid``.
    """
    orders_df = _deduplicate_within_partition(
        sales_df.select("userid", "orderid").dropna()
    ).dropDuplicates()
    events_df = sales_df.select("userid", "date_", "totalprice").unionByName(
        orders_df, True
    )
    return events_df.groupBy(F.struct("userid").alias("account")).agg(
        F.max("date_").alias("last_purchase"),
        F.count("orderid").alias("frequency"),
        sum_money("totalprice").alias("monetary"),
    )


def _deduplicate_within_partition(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle; streaming deduplication does not do this."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
