"""Path utilities for any file system accessible to the Spark session."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{},]")
_UNSAFE_IN_FOLDER_NAME = re.compile(r"[^\w.\-\x80-\U0010FFFF]")
_NOT_IN_A_PATH = "\0"


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a local temporary directory.
    """
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"{tempfile.gettempdir()}/topicferry-checkpoints"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that is deleted when the Spark application exits."""
    folder = f"{shared_dir(spark)}/topicferry-scratch/{label}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def passing_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a shared temporary directory that is deleted when the context exits."""
    folder = create_scratch_dir(spark, label)
    try:
        yield folder
    finally:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage so executor loss cannot change its contents.

    Unlike Spark's built-in checkpoints, this Parquet table is deleted when the application exits,
    supports column pruning, and gives the optimizer accurate size statistics.
    """
    folder = f"{create_scratch_dir(df.sparkSession, 'checkpoint')}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def topic_dir(root: str, topic: str) -> str:
    """Return a topic's directory, following Spark's partition directory naming."""
    escaped_topic = _UNSAFE_IN_FOLDER_NAME.sub(
        lambda match: f"%{ord(match.group()):02X}", topic
    )
    return f"{root}/topic={escaped_topic}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return _GLOB_SYNTAX.sub(lambda match: "\\" + match.group(), path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, relative to that folder."""
    file_system, path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    if not matches:
        return []
    joined = spark._jvm.scala.Predef.genericWrapArray(matches).mkString(_NOT_IN_A_PATH)
    return [
        "/".join(match.split("/")[-depth:]) for match in joined.split(_NOT_IN_A_PATH)
    ]


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def create_json(spark: SparkSession, location: str, value) -> None:
    """Atomically create a small JSON file if it does not already exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        return
    _, tmp_path = resolve_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    with closing(file_system.create(tmp_path)) as stream:
        stream.write(json.dumps(value).encode())
    if not file_system.rename(tmp_path, path) and not file_system.exists(path):
        raise OSError(f"Could not create {location}.")


def read_json(spark: SparkSession, location: str):
    """Read and parse a small JSON file."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path is a file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location; PySpark has no file system API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
