"""Landing manifest datasets into the raw layer.

Each manifest dataset is copied into ``<raw root>/<name>`` as Parquet with
its rows, columns and types unchanged; executors move the data, and a
dataset is one Spark job.  A dataset counts as landed only when its folder
holds the ``_SUCCESS`` marker that Spark's file committer writes when a job
commits, so an interrupted write is landed again (replacing what it left)
and a finished one is skipped by name.  A dataset that cannot be read is
reported as failed and the others still land.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.sources.files import committed_children, exists
from tripmart.sources.lake import write_counted
from tripmart.sources.raw import join_path, resolve_uri

LANDED = "landed"
SKIPPED = "skipped"
FAILED = "failed"

LANDING_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def landed_names(spark: SparkSession, raw_root: str) -> list[str]:
    """Names of datasets whose landing committed; an absent raw layer has none.

    One glob over ``<raw root>/*/_SUCCESS``: a listing of the layer's
    folders, no data is read.
    """
    return committed_children(spark, raw_root)


def landed_frame(spark: SparkSession, raw_root: str) -> DataFrame:
    return spark.createDataFrame([(n,) for n in landed_names(spark, raw_root)], "name string")


def pending_datasets(spark: SparkSession, manifest: DataFrame, raw_root: str) -> DataFrame:
    """Manifest entries whose name has not been landed (exact, case-sensitive)."""
    return manifest.join(landed_frame(spark, raw_root), "name", "left_anti")


def _first_line(error: Exception) -> str:
    text = str(error).strip()
    return text.splitlines()[0] if text else type(error).__name__


def land_dataset(spark: SparkSession, name: str, uri: str, raw_root: str) -> tuple:
    """Copy one dataset into ``<raw root>/<name>``, replacing leftovers; a status row."""
    if not exists(spark, uri):
        return (name, FAILED, None, f"source not found: {uri}")
    try:
        rows = write_counted(
            spark.read.parquet(uri), join_path(raw_root, name), mode="overwrite", description=f"land {name}"
        )
    except Exception as error:
        return (name, FAILED, None, _first_line(error))
    return (name, LANDED, rows, None)


def land_raw(
    spark: SparkSession, manifest: DataFrame, source_dir: str, raw_root: str
) -> DataFrame:
    """Land every manifest dataset not yet landed; one status row per manifest entry.

    status is 'landed' (with the rows written), 'skipped' (already landed)
    or 'failed' (with the first line of the error).  The manifest is a list
    of files, so it is collected to plan one job per dataset.
    """
    done = set(landed_names(spark, raw_root))
    entries: Iterable = manifest.select("name", "uri").orderBy("name").collect()
    rows = []
    for entry in entries:
        if entry.name in done:
            rows.append((entry.name, SKIPPED, None, None))
        else:
            rows.append(land_dataset(spark, entry.name, resolve_uri(source_dir, entry.uri), raw_root))
    return spark.createDataFrame(rows, LANDING_STATUS_SCHEMA)
