"""Write a job's tables, reports and models to its output directory."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import OutputError
from tillworks.runtime import collect_summary, new_scratch_path
from tillworks.sources import files
from tillworks.sources.csv import write_clean_csv

_OUTPUT_MARKER = "_job_output.json"


@dataclass(frozen=True)
class Output:
    """Writes named outputs to one directory. Reusing a name overwrites only that output."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None, data_dir: str) -> Self:
        """Create a writer for ``output_dir``, defaulting to a new shared scratch directory.

        To ensure a job only overwrites earlier output, the directory must be new, empty or have
        a marker file from a previous run, and must not contain the input.
        """
        if output_dir is None:
            output_dir = new_scratch_path(spark, "output")
            logging.getLogger(__name__).info("storing the results in %s", output_dir)
            return cls(spark, output_dir)
        output_dir = files.qualify_path(spark, str(output_dir))
        if f"{files.qualify_path(spark, str(data_dir))}/".startswith(f"{output_dir}/"):
            raise OutputError(
                f"the output folder {output_dir} must not hold the input {data_dir}"
            )
        if not files.exists(spark, f"{output_dir}/{_OUTPUT_MARKER}"):
            if files.glob(spark, output_dir, "*"):
                raise OutputError(
                    f"{output_dir} holds files that no job wrote; choose another folder"
                )
            files.write_json(
                spark, f"{output_dir}/{_OUTPUT_MARKER}", {"written_by": "tillworks"}
            )
        return cls(spark, output_dir)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame of any size as Parquet and read it back."""
        path = self.path(f"{name}.parquet")
        df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def csv(self, name: str, df: DataFrame) -> str:
        """Write a DataFrame of any size as semicolon-delimited CSV and return its path."""
        path = self.path(f"{name}.csv")
        write_clean_csv(df, path)
        return path

    def json_lines(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame of any size as JSON Lines."""
        df.write.json(
            self.path(f"{name}.jsonl"), mode="overwrite", ignoreNullFields=False
        )

    def document(self, name: str, document: object) -> None:
        """Serialize a Python object to a single JSON file."""
        files.write_json(self.spark, self.path(f"{name}.json"), document)

    def report(
        self, name: str, summary_df: DataFrame, order_by: Sequence[str] = ()
    ) -> list[dict]:
        """Write a small DataFrame as a JSON array of records and return the records."""
        records = collect_summary_records(summary_df, order_by)
        self.document(name, records)
        return records


def collect_summary_records(
    summary_df: DataFrame, order_by: Sequence[str] = ()
) -> list[dict]:
    """Collect a small DataFrame as sorted dicts. The ``order_by`` columns must be non-null."""
    records = [row.asDict(recursive=True) for row in collect_summary(summary_df)]
    return sorted(records, key=lambda record: [record[name] for name in order_by])
