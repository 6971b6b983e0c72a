"""Streaming sources for the input tables, and sinks with exactly-once semantics."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillworks.errors import InputError
from tillworks.sources import files, landing
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.output import Output
from tillworks.sources.schemas import UPLOADS, TableSpec
from tillworks.sources.tables import (
    parquet_path,
    read_table,
    require_columns,
    resolve_source_path,
)

_FILES_PER_LIVE_BATCH = 1000
_ROWS_PER_REPLAY_FILE = 100_000

_active_queries: list[StreamingQuery] = []


def running_streams() -> list[StreamingQuery]:
    """Return the active queries, which ``spark.streams`` omits as they run in separate sessions."""
    return list(_active_queries)


@dataclass(frozen=True)
class MicroBatchTable:
    """A Parquet table partitioned by micro-batch ID, so that replaying a batch is idempotent."""

    output: Output
    name: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self._path}/batch={batch_id}", "overwrite")

    def read(self, schema: StructType) -> DataFrame:
        spark = self.output.spark
        if not files.exists(spark, self._path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self._path).select(schema.names)

    @property
    def _path(self) -> str:
        return self.output.path(f"{self.name}.parquet")


@dataclass(frozen=True)
class StreamContext:
    """Manages the sources, sinks and checkpoints of a streaming job.

    The backlog is processed in roughly ``batches`` micro-batches. Unless ``follow`` is set, the job
    then stops and can be resumed later with the same output directory. The stream runs in its own
    session so that its ``settings`` do not affect other jobs.
    """

    data_dir: str
    output: Output
    batches: int = 3
    follow: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.output.spark

    @cached_property
    def _session(self) -> SparkSession:
        session = self.spark.newSession()
        for key, value in (self.spark.conf.getAll | dict(self.settings)).items():
            if session.conf.get(key, None) != value:
                session.conf.set(key, value)
        return session

    def rows(self, table: TableSpec, *columns: str) -> DataFrame:
        """Read a table as a stream with its declared schema, optionally selecting ``columns``.

        A Parquet directory is read in place. A single-file or CSV table cannot grow or be read
        incrementally, so it is replayed from a one-time copy that is split into multiple files.
        """
        schema = StructType([table.schema[name] for name in columns or table.columns])
        source_dir = parquet_path(self.data_dir, table)
        if not files.is_directory(self.spark, source_dir):
            if self.follow:
                raise InputError(f"{source_dir} must be a folder to be followed")
            source_dir = self._copy_for_replay(table, columns)
        backlog_df = self.spark.read.schema(schema).parquet(source_dir)
        if files.count_input_files(backlog_df):
            source_columns = map(str.lower, self.spark.read.parquet(source_dir).columns)
            require_columns(source_columns, columns or table.keys, table.name)
        return (
            self._reader(backlog_df)
            .schema(schema)
            .parquet(source_dir)
            .select(schema.names)
        )

    def uploads(self, folder: landing.LandingFolder | None) -> DataFrame:
        """Stream uploaded files from the landing folder if given, else from the uploads table."""
        if folder is None:
            return landing.uploads_from_table(self.rows(UPLOADS))
        reader = (
            self._reader(folder.scan())
            .format("binaryFile")
            .schema(landing.BINARY_FILE_SCHEMA)
        )
        return folder.identified(reader.load(folder.path))

    def run(self, name: str, writer: DataStreamWriter) -> None:
        """Start a streaming query, resuming from its checkpoint, and wait for it to terminate."""
        trigger = (
            {"processingTime": "10 seconds"} if self.follow else {"availableNow": True}
        )
        writer.option(
            "checkpointLocation", self.output.path(f"progress/{name}")
        ).trigger(**trigger)
        _active_queries.append(query := writer.start())
        try:
            query.awaitTermination()
        finally:
            _active_queries.remove(query)

    def append(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append a stream to a Parquet table exactly once, and return that table."""
        path = self.output.path(f"{name}.parquet")
        self.run(name, stream_df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def upsert(self, name: str, agg_df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Upsert a streaming aggregate into a keyed table, and return that table."""
        table = KeyedTable(self.spark, self.output.path(name), key_cols)
        self.run(
            name, agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
        )
        return (
            table.read()
            if table.exists()
            else self.spark.createDataFrame([], agg_df.schema)
        )

    def _copy_for_replay(self, table: TableSpec, columns: Sequence[str]) -> str:
        replay_dir = self.output.path(f"replay/{table.name}")
        marker_path = f"{replay_dir}/_complete.json"
        fingerprint = files.compute_fingerprint(
            self.spark, resolve_source_path(self.spark, self.data_dir, table)
        )
        if not files.exists(self.spark, marker_path):
            source_df = read_table(self.spark, self.data_dir, table, *columns)
            row_count = source_df.count()
            num_files = self.batches * (
                row_count // (self.batches * _ROWS_PER_REPLAY_FILE) + 1
            )
            writer = source_df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / num_files)
            )
            writer.parquet(replay_dir, "overwrite")
            files.write_json(self.spark, marker_path, fingerprint)
        elif files.read_json(self.spark, marker_path) != fingerprint:
            raise InputError(
                f"{table.name} has changed since its replay; use a new output folder"
            )
        return replay_dir

    def _reader(self, backlog_df: DataFrame) -> DataStreamReader:
        files_per_batch = math.ceil(files.count_input_files(backlog_df) / self.batches)
        max_files = max(files_per_batch, _FILES_PER_LIVE_BATCH if self.follow else 1)
        return self._session.readStream.option("maxFilesPerTrigger", max_files)
