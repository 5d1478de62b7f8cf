"""Small files and folders on the cluster's file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

POINTER = "_CURRENT"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster file system, replacing it atomically where supported."""
    jvm, fs, target = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm, fs, target = _jvm_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, target = _jvm_fs(spark, path)
    return bool(fs.exists(target))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted."""
    _, fs, target = _jvm_fs(spark, pattern)
    return sorted(str(status.getPath()) for status in fs.globStatus(target) or [])


def is_file(spark: SparkSession, path: str) -> bool:
    _, fs, target = _jvm_fs(spark, path)
    return bool(fs.exists(target)) and bool(fs.getFileStatus(target).isFile())


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Callers pass only what they have written themselves."""
    _, fs, target = _jvm_fs(spark, path)
    fs.delete(target, True)
