"""Layered storage: raw, silver and gold tables under one root URI.

``<root>/raw/<dataset>``, ``<root>/silver/<feed>``, ``<root>/gold/partial_sums``,
``<root>/gold/releases/<release>/<table>`` (see ``releases``) and
``<root>/quarantine/<table>``.  Silver tables and the gold partial sums are
partitioned by the raw dataset they came from (``dataset=<name>``), so one
landed month can be replaced without rewriting the others.  The root can be any Hadoop-compatible URI
(local path, HDFS, object store).  Tables are Parquet directories; writes
replace a table in full, and the row count comes from an ``Observation``
collected during the write, so no table is read a second time to count it.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Mapping, Optional

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schema import GOLD_SCHEMAS, PARTIAL_SUMS_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from tripmart.sources.files import exists
from tripmart.sources.raw import join_path
from tripmart.sources.releases import published_release


# Partition column naming the raw dataset a silver row or partial sum came from.
DATASET = "dataset"


@dataclass(frozen=True)
class Lake:
    root: str

    def raw(self, dataset: str) -> str:
        return join_path(self.root, "raw", dataset)

    @property
    def raw_root(self) -> str:
        return join_path(self.root, "raw")

    def silver(self, feed: str) -> str:
        return join_path(self.root, "silver", feed)

    def silver_dataset(self, feed: str, dataset: str) -> str:
        """Folder holding the silver rows cleaned from one raw dataset."""
        return join_path(self.silver(feed), f"{DATASET}={dataset}")

    @property
    def partial_sums(self) -> str:
        """Sums per raw dataset from which the gold tables are derived."""
        return join_path(self.root, "gold", "partial_sums")

    @property
    def gold_releases(self) -> str:
        return join_path(self.root, "gold", "releases")

    def quarantine(self, table: str) -> str:
        return join_path(self.root, "quarantine", table)


@contextmanager
def job_description(spark: SparkSession, text: str):
    """Label the Spark jobs started inside the block (shown in event logs and monitoring)."""
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(text)
    try:
        yield
    finally:
        sc.setJobDescription(previous)


def write_counted(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    only_written_partitions: bool = False,
    description: str | None = None,
) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is an ``Observation`` metric of the write job itself.  With
    ``only_written_partitions`` an overwrite replaces just the partitions
    ``df`` has rows for (dynamic partition overwrite) and keeps the others.
    The write's jobs carry ``description``, or "write <path>".
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Set in either case, so that the session's own setting doesn't change what a write replaces.
    writer = writer.option("partitionOverwriteMode", "dynamic" if only_written_partitions else "static")
    with job_description(df.sparkSession, description or f"write {path}"):
        writer.parquet(path)
    return int(obs.get["rows"])


def replace_by_dataset(spark: SparkSession, path: str, parts: Mapping[str, DataFrame], what: str) -> dict[str, int]:
    """Replace the table at ``path`` with one ``dataset=<name>`` folder per part; rows written of each.

    An existing table is first emptied by an overwrite with no rows, then
    each part is written to its own folder.  A single partitioned write would make
    Spark sort every task's rows by dataset before writing; one write per
    dataset needs no sort and each is still spread over all executors.
    """
    if not parts:
        raise ValueError(f"nothing to write to {path}")
    columns = next(iter(parts.values())).schema
    if exists(spark, path):
        fields = [f for f in columns.fields if f.name != DATASET]
        schema = T.StructType(fields + [T.StructField(DATASET, T.StringType())])
        write_counted(spark.createDataFrame([], schema), path, partition_by=[DATASET], description=f"empty {what}")
    return {
        name: write_counted(
            df.drop(DATASET), join_path(path, f"{DATASET}={name}"), description=f"write {name} into {what}"
        )
        for name, df in sorted(parts.items())
    }


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table read with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def read_silver(spark: SparkSession, lake: Lake, feed: str) -> DataFrame:
    """A feed's stored silver trips in the silver schema."""
    return read_table(spark, lake.silver(feed), SILVER_SCHEMA).select(*SILVER_COLUMNS)


def read_silver_by_dataset(spark: SparkSession, lake: Lake, feed: str) -> DataFrame:
    """A feed's stored silver trips with the ``dataset`` each came from."""
    schema = T.StructType([*SILVER_SCHEMA.fields, T.StructField(DATASET, T.StringType())])
    return read_table(spark, lake.silver(feed), schema).select(*SILVER_COLUMNS, DATASET)


def gold_release(spark: SparkSession, lake: Lake) -> str:
    """The gold release that readers find now; hand it to ``read_gold`` to read several tables of one build."""
    release = published_release(spark, lake.gold_releases)
    if release is None:
        raise FileNotFoundError(f"no gold tables are published in {lake.root}")
    return release


def read_gold(spark: SparkSession, lake: Lake, table: str, release: Optional[str] = None) -> DataFrame:
    """A gold table of the given release, or of the newest."""
    return read_table(spark, join_path(release or gold_release(spark, lake), table), GOLD_SCHEMAS[table])


def read_partial_sums(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.partial_sums, PARTIAL_SUMS_SCHEMA)
