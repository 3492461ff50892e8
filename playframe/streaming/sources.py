"""Streaming reads of the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playframe import schemas
from playframe.sources.tables import table_path


def read_stream(
    spark: SparkSession, data_dir: str, table: str, schema=schemas.RESPONSES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over one stored table.

    A table stored as a folder of files is streamed as that folder; a table stored
    as a single file is streamed from its folder with a file-name filter.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
