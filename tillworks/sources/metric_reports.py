"""Read and parse model comparison reports from earlier training runs, in two JSON formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import to_upper_case
from tillworks.sources import files
from tillworks.sources.schemas import METRIC_REPORTS
from tillworks.sources.tables import read_table

# Metric aliases, in order of precedence, for reports that are an object keyed by model.
KEYED_METRIC_ALIASES = {
    "accuracy": ("accuracy", "Accuracy"),
    "f1": ("f1", "F1-score", "precision"),
    "auc": ("auc", "ROC-AUC"),
}
# Metric aliases, in order of precedence, for reports that are a list of records.
LIST_METRIC_ALIASES = {
    "accuracy": ("Accuracy", "accuracy"),
    "f1": ("F1-score", "f1"),
    "auc": ("ROC-AUC", "auc"),
}

_METRICS_SCHEMA = "map<string, variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON files under ``metric_reports``, falling back to the table of that name."""
    reports_dir = f"{data_dir}/{METRIC_REPORTS.name}"
    if not files.exists(spark, reports_dir):
        return read_table(spark, data_dir, METRIC_REPORTS, *METRIC_REPORTS.columns)
    raw_df = spark.read.text(
        reports_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return raw_df.select(
        F.xxhash64("_metadata.file_path").alias("report_id"),
        F.col("value").alias("body"),
    )


def parse_reports(reports_df: DataFrame) -> DataFrame:
    """Add ``models``, an array of model names and metrics, or null if the body is malformed."""
    parsed_df = reports_df.withColumns(
        {
            "keyed": _parse_json_in_envelope(r"\{", f"map<string, {_METRICS_SCHEMA}>"),
            "listed": _parse_json_in_envelope(r"\[", f"array<{_METRICS_SCHEMA}>"),
        }
    )
    model_map = _unwrap_envelope(F.col("keyed"))
    model_list = _unwrap_envelope(F.col("listed"))
    from_map = F.transform(
        F.map_entries(model_map),
        lambda entry: _model(
            to_upper_case(entry["key"]), entry["value"], KEYED_METRIC_ALIASES
        ),
    )
    from_list = F.transform(
        model_list,
        lambda record: _model(_extract_model_name(record), record, LIST_METRIC_ALIASES),
    )
    models = F.when(F.forall(F.map_values(model_map), F.isnotnull), from_map).when(
        F.forall(model_list, F.isnotnull), from_list
    )
    return parsed_df.select("report_id", "body", models.alias("models"))


def explode_model_metrics(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select("report_id", F.inline("models"))


def filter_unreadable_reports(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("models").isNull()).drop("models")


def _parse_json_in_envelope(start_pattern: str, schema: str) -> Column:
    """Parse the body inside an envelope, because ``from_json`` ignores trailing text."""
    envelope = F.concat(
        F.lit('{"values":['), F.col("body"), F.lit('],"complete":true}')
    )
    parsed = F.from_json(
        envelope, f"values array<{schema}>, complete boolean", _STRICT_JSON_OPTIONS
    )
    return F.when(F.col("body").rlike(rf"^\s*{start_pattern}"), parsed)


def _unwrap_envelope(envelope: Column) -> Column:
    has_single_value = envelope["complete"] & (F.array_size(envelope["values"]) == 1)
    return F.when(has_single_value, F.get(envelope["values"], 0))


def _extract_model_name(record: Column) -> Column:
    return F.coalesce(record["Model"].try_cast("string"), F.lit("Unknown"))


def _model(name: Column, record: Column, aliases: dict[str, tuple[str, ...]]) -> Column:
    metrics = (
        _extract_metric(record, keys).alias(metric) for metric, keys in aliases.items()
    )
    return F.struct(name.alias("model"), *metrics)


def _extract_metric(record: Column, keys: tuple[str, ...]) -> Column:
    """Return the first matching key's value, null if it is non-numeric, or 0 if no key matches."""
    metric = F.lit(0.0)
    for key in reversed(keys):
        is_numeric = F.schema_of_variant(record[key]).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        value = F.when(is_numeric, record[key].try_cast("double"))
        metric = F.when(F.map_contains_key(record, key), value).otherwise(metric)
    return metric
