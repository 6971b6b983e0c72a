"""Spark runtime helpers for shared storage, checkpoints, bounded collects and concurrency."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.errors import OutputError, SummaryTooLargeError
from tillworks.sources import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_SUMMARY_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shared_dir_lock = threading.Lock()
_distribution_lock = threading.Lock()
_contexts_with_library = weakref.WeakSet()
_parent_dirs: dict[str, str] = {}
_scratch_tables: list[str] = []


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder. The
    application's checkpoints there are removed when it ends.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(
            SHARED_DIR_CONFIG_KEY, _parent_dirs.get(checkpoint_dir, checkpoint_dir)
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise OutputError(
                    f"set {SHARED_DIR_CONFIG_KEY} to a folder shared by the cluster"
                )
            shared_dir = Path(tempfile.mkdtemp(prefix="tillworks-")).as_uri()
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
            # setCheckpointDir creates a new subdirectory, so only that is deleted on exit.
            files.remove_at_exit(spark, sc.getCheckpointDir())
            _parent_dirs[sc.getCheckpointDir()] = shared_dir
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    This has more startup overhead than ``checkpoint`` but uses far less space for line-level data.
    The table is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    return _materialize(frame, _scratch_tables)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function for one operator's intermediate tables, deleted on exit.

    A materialized step no longer needs its shuffle files, so eager shuffle cleanup is enabled within
    the context instead of waiting for garbage collection. An explicit session setting is respected.
    """
    scratch_paths: list[str] = []
    is_cleanup_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY, None) is None
    if is_cleanup_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield lambda frame: _materialize(frame, scratch_paths)
    finally:
        if is_cleanup_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONFIG_KEY)
        for path in scratch_paths:
            files.remove_directory(spark, path)


def _materialize(frame: DataFrame, scratch_paths: list[str]) -> DataFrame:
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    scratch_paths.append(path)
    frame.write.parquet(path)
    files.remove_at_exit(spark, path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` wrote within this context when it exits.

    Results that depend on those tables must be written or collected inside the scope.
    """
    initial_count = len(_scratch_tables)
    try:
        yield
    finally:
        while len(_scratch_tables) > initial_count:
            files.remove_directory(spark, _scratch_tables.pop())


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installation."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = files.qualify_path(
            spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        files.remove_at_exit(spark, path)
        spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return a partition count for small, compute-heavy shuffles that AQE would otherwise coalesce."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a deterministic DataFrame for reuse across actions, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def collect_summary(frame: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small result to the driver, raising rather than truncating above ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise SummaryTooLargeError(f"expected at most {limit} rows of {frame.columns}")
    return rows


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted values, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run an independent Spark action per item concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
