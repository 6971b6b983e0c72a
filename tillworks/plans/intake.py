"""Jobs that ingest user-submitted files: sales uploads, malformed sales files, metric reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import InputError
from tillworks.functions.numeric import total
from tillworks.operators import repair
from tillworks.runtime import cached, checkpoint, materialize, run_concurrently
from tillworks.sources import metric_reports, uploads
from tillworks.sources.damaged import read_damaged_lines, read_field_names
from tillworks.sources.landing import read_uploads
from tillworks.sources.output import Output, collect_summary_records
from tillworks.sources.schemas import FLAT_FILE_FIELDS


def profile_csv_dialects(
    spark: SparkSession, data_dir: str, numbered: bool = False
) -> DataFrame:
    """Profile each uploaded file's encoding, delimiter, columns and ragged records."""
    return uploads.profile_dialects(read_uploads(spark, data_dir, numbered))


def load_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Load uploaded sales files with any delimiter, encoding and header into one typed table.

    Files missing required columns are rejected, and records with too many fields are skipped.
    Writes an upload ledger and a summary, then writes the table, or fails if no file was loaded.
    Set ``numbered`` if each file name starts with a unique receipt number to use as the file's ID.
    """
    uploads_df = read_uploads(spark, data_dir, numbered)
    return store_uploads(uploads_df, Output.open(spark, output_dir, data_dir))


def store_uploads(uploads_df: DataFrame, writer: Output) -> DataFrame:
    """Parse the uploads once, write the ledger, summary and records, and return the records."""
    with cached(uploads.parse_uploads(uploads_df)) as parsed:
        ledger = writer.table("upload_ledger", uploads.build_upload_ledger(parsed))
        summary = ledger.agg(
            F.count_if(F.col("status") == "loaded").alias("loaded_files"),
            F.count_if(F.col("status") == "refused").alias("refused_files"),
            total("loaded_records").alias("loaded_records"),
            total("skipped_records").alias("skipped_records"),
        ).first()
        writer.document("upload_summary", summary.asDict())
        if not summary.loaded_files:
            required_cols = ", ".join(uploads.REQUIRED_HEADERS)
            raise InputError(f"no uploaded file has all of the columns {required_cols}")
        return writer.table("uploaded_sales", uploads.loaded_records(parsed))


def recover_ragged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover a malformed semicolon-delimited file without dropping any lines.

    Writes all recovered columns as CSV, and counts of missing IDs and dates before and after.
    """
    lines = _require_nonempty(read_damaged_lines(spark, data_dir))
    writer = Output.open(spark, output_dir, data_dir)
    recovered = materialize(repair.recover_lines(lines))
    _, summary = run_concurrently(
        spark,
        lambda: writer.csv("recovered_sales", recovered.select(*FLAT_FILE_FIELDS)),
        repair.summarize_recovery(recovered).first,
    )
    writer.document("recovery_report", summary.asDict(recursive=True))
    return recovered.select(
        "line_no",
        "field_count",
        *repair.ID_FIELDS,
        *repair.NUMBER_FIELDS,
        *repair.DATE_FIELDS,
        "addresstext",
        repair.get_raw_field(FLAT_FILE_FIELDS[-1]).alias("last_field"),
    )


def repair_rows_to_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header_path: str | None = None,
) -> DataFrame:
    """Conform the lines of a malformed sales file to a known schema and write them as CSV.

    Column names are read from the first line of ``header_path`` (e.g. an intact backup) and
    default to those of a flat sales file.
    """
    field_names = read_field_names(spark, header_path)
    lines = read_damaged_lines(spark, data_dir)
    writer = Output.open(spark, output_dir, data_dir)
    repaired = repair.enforce_field_count(lines, field_names)
    columns = (
        (
            F.col(name)
            if name in repair.MEASURE_FIELDS
            else repair.get_raw_field(name, field_names).alias(name)
        )
        for name in dict.fromkeys(field_names)
    )
    writer.csv("repaired_sales", repaired.select(*columns))
    return repaired


def repair_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair a flat sales file's numbers, IDs, dates and codes, and audit each column.

    Writes the repaired rows as CSV, and an audit report with each column's type before and after.
    """
    lines = read_damaged_lines(spark, data_dir)
    writer = Output.open(spark, output_dir, data_dir)
    repaired = materialize(repair.repair_lines(lines))
    _, audit = run_concurrently(
        spark,
        lambda: writer.csv("repaired_sales", repaired.select(*FLAT_FILE_FIELDS)),
        lambda: checkpoint(repair.audit_repairs(repaired)),
    )
    dtypes = dict(repaired.dtypes)
    writer.document(
        "repair_audit",
        [
            {
                **record,
                "type_before": "string",
                "type_after": dtypes[record["column_name"]],
            }
            for record in collect_summary_records(audit, ["column_name"])
        ],
    )
    return audit


def normalize_metric_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise model comparison reports from multiple runs, in either JSON schema, into one table.

    Writes the metrics and any unparseable report bodies as JSON Lines.
    """
    reports = metric_reports.read_metric_reports(spark, data_dir)
    writer = Output.open(spark, output_dir, data_dir)
    parsed = checkpoint(metric_reports.parse_reports(reports))
    metrics = metric_reports.explode_model_metrics(parsed)
    run_concurrently(
        spark,
        lambda: writer.json_lines("model_metrics", metrics),
        lambda: writer.json_lines(
            "unreadable_reports", metric_reports.filter_unreadable_reports(parsed)
        ),
    )
    return metrics


def _require_nonempty(lines: DataFrame) -> DataFrame:
    if lines.isEmpty():
        raise InputError("the damaged file has no lines")
    return lines
