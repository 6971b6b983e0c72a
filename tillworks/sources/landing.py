"""Read uploaded files from a landing directory or an uploads table."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import InputError
from tillworks.runtime import get_shuffle_partitions
from tillworks.sources import files
from tillworks.sources.schemas import UPLOADS
from tillworks.sources.tables import read_table

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_SCHEME_AND_HOST = re.compile(r"^[^/]*:(//[^/]*)?")


@dataclass(frozen=True)
class LandingFolder:
    """A landing directory of uploaded files, each identified by a hash of its relative path.

    If ``numbered`` is set, the file ID is instead the receipt number that prefixes the file name,
    e.g. 17 for ``17_march.csv``. Subdirectories and files whose names indicate an in-progress
    transfer are not read, and are listed with ``is_ignored`` set.
    """

    spark: SparkSession
    path: str
    numbered: bool

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, numbered: bool = False
    ) -> Self | None:
        """Open the ``upload_files`` directory if it exists. Raises on duplicate receipt numbers."""
        path = f"{data_dir}/{UPLOADS.name}"
        if not files.exists(spark, path):
            return None
        landing = cls(spark, files.qualify_path(spark, path), numbered)
        if numbered:
            file_id_counts = (
                files.list_directory(spark, path).groupBy(landing._file_id()).count()
            )
            if duplicate := file_id_counts.where(F.col("count") > 1).first():
                raise InputError(
                    f"several files in {path} have the receipt number {duplicate[0]}"
                )
        return landing

    def scan(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(self.path)

    def uploads(self) -> DataFrame:
        # Coalesce because Spark plans one task per few dozen files, however small they are.
        scan_df = self.scan()
        num_partitions = 4 * get_shuffle_partitions(self.spark)
        return (
            self.identified(scan_df)
            .coalesce(num_partitions)
            .union(self.unscanned(scan_df))
        )

    def identified(self, files_df: DataFrame) -> DataFrame:
        """Map ``path`` and ``content`` to upload records. Null content marks an ignored entry."""
        return files_df.select(
            self._file_id().alias("file_id"),
            self._name().alias("file_name"),
            F.coalesce("content", F.lit(b"")).alias("content"),
            F.isnull("content").alias("is_ignored"),
        )

    def unscanned(self, scan_df: DataFrame) -> DataFrame:
        """Return upload records for entries Spark's scan skips: empty files and hidden paths."""
        input_files = files.list_input_files(scan_df)
        scanned_files = scan_df.coalesce(get_shuffle_partitions(self.spark))
        skipped_files = input_files.join(
            scanned_files, _is_same_file(input_files, scanned_files), "left_anti"
        )
        skipped_files = skipped_files.withColumn("content", F.lit(b""))
        entries = files.list_directory(self.spark, self.path)
        hidden_entries = entries.join(
            input_files, _is_same_file(entries, input_files), "left_anti"
        )
        if not hidden_entries.isEmpty():
            read_content_udf = F.arrow_udf(
                _make_underscore_file_reader(files.to_arrow_uri(self.spark, self.path)),
                "binary",
            )
            skipped_files = skipped_files.union(
                hidden_entries.withColumn("content", read_content_udf(self._name()))
            )
        return self.identified(skipped_files)

    def _name(self) -> Column:
        base_dir = _SCHEME_AND_HOST.sub("", self.path)
        return F.substr(_strip_scheme_and_host(F.col("path")), F.lit(len(base_dir) + 2))

    def _file_id(self) -> Column:
        receipt_number = F.regexp_extract(self._name(), r"^(-?\d+)_", 1).try_cast(
            "bigint"
        )
        return F.coalesce(
            receipt_number if self.numbered else F.lit(None), F.xxhash64(self._name())
        )


def read_uploads(
    spark: SparkSession, data_dir: str, numbered: bool = False
) -> DataFrame:
    """Read the ``upload_files`` landing directory, falling back to the table of the same name."""
    if landing := LandingFolder.of(spark, data_dir, numbered):
        return landing.uploads()
    return uploads_from_table(read_table(spark, data_dir, UPLOADS, *UPLOADS.columns))


def uploads_from_table(df: DataFrame) -> DataFrame:
    return df.withColumn("is_ignored", F.lit(False))


def _strip_scheme_and_host(path: Column) -> Column:
    """Strip the URI scheme and host, which Spark and Hadoop format inconsistently."""
    return F.regexp_replace(path, _SCHEME_AND_HOST.pattern, "")


def _is_same_file(left: DataFrame, right: DataFrame) -> Column:
    return _strip_scheme_and_host(left["path"]) == _strip_scheme_and_host(right["path"])


def _make_underscore_file_reader(uri: str) -> Callable[[pa.Array], pa.Array]:
    def read_files(file_names: pa.Array) -> pa.Array:
        fs, base_dir = FileSystem.from_uri(uri)

        def read_file(file_name: str) -> bytes | None:
            if not (
                file_name.startswith("_")
                and fs.get_file_info(f"{base_dir}/{file_name}").is_file
            ):
                return None
            with fs.open_input_stream(
                f"{base_dir}/{file_name}", compression=None
            ) as stream:
                return stream.read()

        return pa.array(map(read_file, file_names.to_pylist()), pa.binary())

    return read_files
