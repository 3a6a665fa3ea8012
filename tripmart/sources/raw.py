"""Raw monthly trip files and the manifest that names them.

A source folder holds one Parquet file (or directory) per dataset, named
``<feed>_<year>_<month>``, plus a ``datasets`` manifest ``(name, feed, uri)``
whose ``uri`` is relative to that folder unless it carries a scheme or an
absolute path.

Monthly files of one feed may disagree on column types (the yellow passenger
count is bigint one month and double the next).  Reading them in one scan
fails, so every dataset is read on its own, cast to the feed's declared raw
schema, and the reads are stacked by column name.  Each read is a normal
distributed Parquet scan; only the needed columns are read.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import Feed
from tripmart.schema import conform

MANIFEST_TABLE = "datasets"


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def is_absolute(uri: str) -> bool:
    return uri.startswith("/") or "://" in uri or (":" in uri.split("/", 1)[0])


def resolve_uri(source_dir: str, uri: str) -> str:
    """Location of a manifest ``uri``, relative to ``source_dir`` unless absolute."""
    return uri if is_absolute(uri) else join_path(source_dir, uri)


def dataset_path(source_dir: str, name: str) -> str:
    """Location of the dataset called ``name`` in a source folder."""
    return join_path(source_dir, f"{name}.parquet")


def dataset_names(spark: SparkSession, source_dir: str, feed: str) -> list[str]:
    """Names of all monthly datasets of ``feed`` that a source folder holds, in order of their months."""
    pattern = dataset_path(source_dir, f"{feed}_[0-9][0-9][0-9][0-9]_[0-9][0-9]")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    names = sorted(str(f.getPath().getName()).removesuffix(".parquet") for f in found or [])
    if not names:
        raise FileNotFoundError(f"no monthly files of feed {feed!r} in {source_dir}")
    return names


def read_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest ``(name, feed, uri)`` of a source folder."""
    return spark.read.parquet(dataset_path(source_dir, MANIFEST_TABLE)).select("name", "feed", "uri")


def scan_dataset(spark: SparkSession, path: str, feed: Feed, dataset: str | None = None) -> DataFrame:
    """One raw file of ``feed``, cast to its declared raw schema.

    With ``dataset`` given, a ``_dataset`` column names the file of each row.
    """
    df = conform(spark.read.parquet(path), feed.raw_schema)
    if dataset is not None:
        df = df.withColumn("_dataset", F.lit(dataset))
    return df


def scan_feed(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    datasets: Iterable[str] | None = None,
    tag: bool = False,
) -> DataFrame:
    """All raw rows of ``feed``, stacked by name: of the given datasets, or of every month in the folder."""
    names = list(datasets) if datasets is not None else dataset_names(spark, source_dir, feed.name)
    parts = [
        scan_dataset(spark, dataset_path(source_dir, n), feed, n if tag else None) for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def scan_paths(spark: SparkSession, paths: Iterable[str], feed: Feed) -> DataFrame:
    """Raw rows of ``feed`` from explicit file or directory paths."""
    parts = [scan_dataset(spark, p, feed) for p in paths]
    if not parts:
        raise ValueError(f"no raw files given for feed {feed.name!r}")
    return reduce(lambda a, b: a.unionByName(b), parts)

