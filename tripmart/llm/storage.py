"""Folders for intermediate tables, shared by all machines of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.workspace import scratch_path
from tripmart.sources.files import hadoop_path


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the session's checkpoint folder, as a URI or absolute path."""
    return scratch_path(spark, label)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new scratch folder and read again, so that later steps don't compute it anew."""
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rewritten:
    """A table that every ``store`` writes anew from its last version, which is then deleted."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self._current = spark, label, None

    def store(self, df: DataFrame) -> DataFrame:
        last, self._current = self._current, scratch_folder(self.spark, self.label)
        df.write.parquet(self._current)
        if last is not None:
            files, path = hadoop_path(self.spark, last)
            files.delete(path, True)
        return self.spark.read.schema(df.schema).parquet(self._current)
