"""Hadoop FileSystem helpers for paths, listings and small files like manifests and JSON reports."""

import json
import re
from contextlib import closing
from datetime import date
from decimal import Decimal
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Python workers can open with ``pyarrow.fs``."""
    return quote(re.sub("^s3a:", "s3:", qualify_path(spark, path)), safe=":/@")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern`` under ``directory``, which is treated literally."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count_input_files(scan_df: DataFrame) -> int:
    return len(scan_df._jdf.inputFiles())


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a scan. The listing stays in the JVM."""
    spark = scan_df.sparkSession
    uris = _to_paths_df(spark, _to_java_list(spark, scan_df._jdf.inputFiles()))
    return uris.select(
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path")
    )


def list_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path`` of each direct child of a directory, including those Spark scans skip."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    hadoop = spark._jvm.org.apache.hadoop
    paths = _to_java_list(
        spark, hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    )
    guava = hadoop.thirdparty.com.google.common
    to_string = guava.base.Functions.toStringFunction()
    return _to_paths_df(spark, guava.collect.Lists.transform(paths, to_string))


def _to_java_list(spark: SparkSession, java_array):
    scala = spark._jvm.scala
    scala_seq = scala.collection.immutable.ArraySeq.unsafeWrapArray(java_array)
    java_collection = scala.jdk.javaapi.CollectionConverters.asJavaCollection(scala_seq)
    return spark._jvm.java.util.ArrayList(java_collection)


def _to_paths_df(spark: SparkSession, java_strings) -> DataFrame:
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    java_dataset = spark._jsparkSession.createDataset(java_strings, encoder)
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def compute_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the file count at ``path`` and a checksum of file paths, sizes and modification times."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    checksum = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return list(files_df.agg(F.count("*"), checksum).first())


def remove_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark an existing file or directory for deletion on application exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to ``path``, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a JSON document to ``path``, overwriting any existing file."""
    text = (
        json.dumps(document, ensure_ascii=False, indent=2, default=_json_default) + "\n"
    )
    write_bytes(spark, path, text.encode())


def read_json(spark: SparkSession, path: str):
    return json.loads(read_bytes(spark, path))


def _json_default(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, range):
        return list(value)
    raise TypeError(f"cannot write a {type(value).__name__} as JSON")
