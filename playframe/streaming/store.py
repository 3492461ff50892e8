"""A versioned Parquet table: every commit writes a new folder and appends one commit row.

Writers never delete or overwrite: each attempt writes to a folder of its own and
only a commit row makes it visible, so a job stopped mid-write leaves nothing a
reader would see, and rerunning a batch simply commits again.  The commit rows
also record which batches are done, which is what a restarted job resumes from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "version bigint, batch string, path string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.commits_path = f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def done_batches(self) -> set[str]:
        return {r["batch"] for r in self.commits().select("batch").distinct().collect()}

    def _latest_commit(self):
        return self.commits().orderBy(F.desc("version")).limit(1).collect()

    def latest(self) -> DataFrame | None:
        row = self._latest_commit()
        if not row:
            return None if self.schema is None else self.spark.createDataFrame([], self.schema)
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(row[0]["path"])

    def commit(self, df: DataFrame, batch: str, partition_by: tuple[str, ...] = ()) -> str:
        row = self._latest_commit()
        version = (row[0]["version"] + 1) if row else 0
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        self.spark.createDataFrame([(version, batch, path)], COMMIT_SCHEMA).write.mode("append").parquet(
            self.commits_path
        )
        return path


def publish(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Makes ``df`` the current content of the table at ``root`` and returns it as written.

    A rerun replaces what readers see and never adds to it; earlier versions stay on disk.
    """
    return df.sparkSession.read.parquet(VersionedTable(df.sparkSession, root).commit(df, "whole", partition_by))
