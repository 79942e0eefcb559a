"""Small-file I/O and directory listing for any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, split, url_decode


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names non-recursively; empty if the directory does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Dates are serialized as ISO strings."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} has already been written.")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def relative_path_segments(
    spark: SparkSession, base_dir: str, file_path: Column
) -> Column:
    """Split a file path into segments relative to ``base_dir``, ending with the file name."""
    fs, hadoop_path = _locate(spark, base_dir)
    depth = fs.makeQualified(hadoop_path).depth()
    prefix_pattern = rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{{depth}}}"
    return split(regexp_replace(file_path, prefix_pattern, ""), "/")


def percent_decode(uri_segment: Column) -> Column:
    """Decode percent escapes in a file URI segment, preserving literal plus signs."""
    return url_decode(replace(uri_segment, lit("+"), lit("%2B")))
