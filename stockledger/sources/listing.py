"""Looking at folders through Hadoop's file systems, so any storage Spark reads works alike."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    path: str
    size: int
    modified_ms: int


def _open(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, folder: str) -> str:
    """The full address of a folder, the same for every way of writing it."""
    path, system = _open(spark, folder)
    return system.makeQualified(path).toString()


def is_folder(spark: SparkSession, folder: str) -> bool:
    path, system = _open(spark, folder)
    return system.exists(path) and system.getFileStatus(path).isDirectory()


def exists(spark: SparkSession, file: str) -> bool:
    path, system = _open(spark, file)
    return system.exists(path)


def list_files(spark: SparkSession, folder: str) -> list[StoredFile]:
    """Every file below a folder, nested ones included, by path."""
    path, system = _open(spark, folder)
    if not system.exists(path):
        return []
    found, files = [], system.listFiles(path, True)
    while files.hasNext():
        status = files.next()
        found.append(StoredFile(status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def first_line(spark: SparkSession, file: str) -> str:
    """The first line of a UTF-8 text file, without a byte order mark; compressed files are unpacked."""
    path, system = _open(spark, file)
    jvm = spark._jvm
    stream = system.open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return (jvm.java.io.BufferedReader(text).readLine() or "").removeprefix("\ufeff")
    finally:
        stream.close()


def delete_folder(spark: SparkSession, folder: str) -> None:
    path, system = _open(spark, folder)
    system.delete(path, True)
