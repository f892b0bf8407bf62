"""Files and folders in any store that Spark reads, by Spark's own file system layer."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    store, where = _located(spark, path)
    return store.exists(where)


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short name for a table as it is now: its place, size, number of files and time of change."""
    store, where = _located(spark, path)
    content, status = store.getContentSummary(where), store.getFileStatus(where)
    state = f"{status.getPath()}:{content.getLength()}:{content.getFileCount()}:{status.getModificationTime()}"
    return hashlib.sha256(state.encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it."""
    store, where = _located(spark, path)
    out = store.create(where, True)
    out.write(bytearray(text, "utf-8"))
    out.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that appears complete; False if there is one already."""
    store, where = _located(spark, path)
    draft = f"{path}.{uuid.uuid4().hex}.tmp"
    write_text(spark, draft, text)
    return not store.exists(where) and store.rename(_located(spark, draft)[1], where)


def file_names(spark: SparkSession, folder: str, ending: str) -> list[str]:
    """Names of the files in ``folder`` with this ending; none where there is no such folder."""
    store, where = _located(spark, folder)
    found = [status.getPath().getName() for status in store.listStatus(where)] if store.exists(where) else []
    return [name for name in found if name.endswith(ending)]


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def stream_table(spark: SparkSession, path: str, files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of part files, read as a stream.

    Micro-batches hold so many files or, if ``bytes_per_batch`` is given, files up to that size together.
    """
    name, most = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option(name, most)
    store, where = _located(spark, path)
    if store.getFileStatus(where).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def first_lines(spark: SparkSession, path: str) -> dict[str, str | None]:
    """The first line of each data file at or below ``path``; none for an empty file."""
    store, where = _located(spark, path)
    files, lines = store.listFiles(where, True), {}
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().startswith(("_", ".")):
            continue
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(store.open(file), "UTF-8"))
        lines[file.toString()] = reader.readLine()
        reader.close()
    return lines
