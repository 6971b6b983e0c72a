"""Schema definitions for all input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillworks.functions.parsing import MONEY_TYPE, QUANTITY_TYPE

ID = LongType()
TEXT = StringType()
DATE = DateType()
DOUBLE = DoubleType()


@dataclass(frozen=True)
class TableSpec:
    """An input table definition. ``multiline`` means values can span lines in a CSV export."""

    name: str
    columns: dict[str, DataType]
    keys: tuple[str, ...]
    multiline: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


_ADDRESS_COLUMNS = dict.fromkeys(
    ("region", "city", "town", "district", "addresstext"), TEXT
)

SALES = TableSpec(
    "sales_history",
    {
        "orderdetailid": ID,
        "orderid": ID,
        "amount": QUANTITY_TYPE,
        "unitprice": MONEY_TYPE,
        "totalprice": MONEY_TYPE,
        "itemid": ID,
        "itemcode": TEXT,
        "branch_id": TEXT,
        "date_": DATE,
        "userid": ID,
        "namesurname": TEXT,
        "totalbasket": MONEY_TYPE,
        "username_": TEXT,
        "status_": TEXT,
        "usergender": TEXT,
        "userbirthdate": DATE,
        **_ADDRESS_COLUMNS,
    },
    keys=("orderdetailid",),
)

RAW_DETAILS = TableSpec(
    "raw_order_details",
    {
        "orderdetailid": ID,
        "orderid": ID,
        "amount": TEXT,
        "unitprice": TEXT,
        "totalprice": TEXT,
        "itemid": ID,
        "itemcode": TEXT,
    },
    keys=("orderdetailid", "orderid"),
)

RAW_ORDERS = TableSpec(
    "raw_orders",
    {
        "orderid": ID,
        "branch_id": TEXT,
        "date_": TEXT,
        "userid": ID,
        "namesurname": TEXT,
        "totalbasket": TEXT,
    },
    keys=("orderid", "userid"),
)

RAW_CUSTOMERS = TableSpec(
    "raw_customers",
    {
        "userid": ID,
        "username_": TEXT,
        "namesurname": TEXT,
        "status_": TEXT,
        "usergender": TEXT,
        "userbirthdate": TEXT,
        **_ADDRESS_COLUMNS,
    },
    keys=("userid",),
)

UPLOADS = TableSpec(
    "upload_files",
    {"file_id": ID, "file_name": TEXT, "content": BinaryType()},
    keys=("file_id",),
)

DAMAGED_LINES = TableSpec(
    "damaged_lines", {"line_no": ID, "line_text": TEXT}, keys=("line_no",)
)

METRIC_REPORTS = TableSpec(
    "metric_reports",
    {"report_id": ID, "body": TEXT},
    keys=("report_id",),
    multiline=True,
)

PREDICTION_LOG = TableSpec(
    "prediction_log",
    {"case_id": ID, "model_name": TEXT, "label": IntegerType(), "score": DOUBLE},
    keys=("case_id",),
)

CAMPAIGN_SCORES = TableSpec(
    "campaign_scores",
    {
        "userid": ID,
        "scored_on": DATE,
        "purchase_prob": DOUBLE,
        "churn_prob": DOUBLE,
        "log_clv": DOUBLE,
    },
    keys=("userid", "scored_on"),
)

SCORING_REQUESTS = TableSpec(
    "scoring_requests",
    {"request_id": ID, "recency": DOUBLE, "frequency": DOUBLE, "monetary": DOUBLE},
    keys=("request_id",),
)

# Column names of a flat sales file, in header order.
FLAT_FILE_FIELDS = tuple("""
    orderid orderdetailid amount unitprice totalprice itemid itemcode branch_id date_ userid
    namesurname totalbasket username_ status_ usergender userbirthdate region city town district
    addresstext year month age
    """.split())
