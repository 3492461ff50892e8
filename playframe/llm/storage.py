"""Intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from playframe.session import run_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back; the shuffle files of the write are freed at once."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def persisted(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage.

    What follows sees one fixed set of rows, whatever executor is lost meanwhile.
    """
    return write_table(df, run_dir(df.sparkSession, job))


class Workspace:
    """Intermediate tables of one job in the shared folder, each removed when it is done with.

    Only folders that the workspace wrote itself are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._tables = spark, run_dir(spark, job), {}

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{len(self._tables)}"
        table = write_table(df, path)
        self._tables[path] = table
        return table

    def drop(self, *tables: DataFrame) -> None:
        for path, table in self._tables.items():
            if table is not None and any(table is t for t in tables):
                where = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(where, True)
                self._tables[path] = None

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.drop(*self._tables.values())


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file named as Spark names it."""
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A file of its own for one task attempt: yields its path and an output stream.

    A repeated attempt writes another file.  Readers go by the list of files that
    the successful attempts return, so leftovers of a lost executor are never read.
    """
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out
