"""File-system checks through Hadoop's FileSystem, so they work on any
storage Spark can write to (local, HDFS, object stores)."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file unless ``path`` exists; false if it does. The
    file system decides between writers that try at once."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    try:
        stream = fs.create(p, False)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in str(error.java_exception.getClass().getName()):
            return False
        raise
    stream.write(bytearray(text.encode()))
    stream.close()
    return True


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def new_attempt(base: str) -> str:
    """A folder under ``base`` that no other write used. Writers never
    overwrite: a retried step writes a new attempt and readers take any
    complete one, so nothing an earlier run wrote is ever removed."""
    return os.path.join(base, f"attempt={uuid.uuid4().hex}")


def complete_attempt(spark: SparkSession, base: str) -> str | None:
    """A finished attempt under ``base`` (the first by name), if any."""
    for name in list_children(spark, base):
        if name.startswith("attempt=") and is_complete(spark, os.path.join(base, name)):
            return os.path.join(base, name)
    return None
