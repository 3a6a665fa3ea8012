"""Commit markers and folder listings on any Hadoop-compatible file system.

Spark's file committer writes ``_SUCCESS`` into a table folder when the
write job commits.  Jobs here treat a folder as complete only when that
marker is present, so output of an interrupted job is never taken for a
finished table.  Only listings are made; no data is read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripmart.sources.raw import join_path

COMMIT_MARKER = "_SUCCESS"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` and ``Path`` of ``path`` in this session's configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write job into ``folder`` committed."""
    fs, marker = hadoop_path(spark, join_path(folder, COMMIT_MARKER))
    return bool(fs.exists(marker))


def committed_children(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` whose write committed; none if ``root`` is absent."""
    fs, pattern = hadoop_path(spark, join_path(root, "*", COMMIT_MARKER))
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(str(s.getPath().getParent().getName()) for s in found)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (file or folder) exists."""
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def publish(spark: SparkSession, staging: str, final: str) -> None:
    """Move a finished folder into place with one rename.

    On file systems with atomic directory rename (HDFS, local disks) readers
    listing the parent see either none or all of the folder's files.  An
    existing ``final`` is an error: a rename would move the folder into it.
    """
    fs, src = hadoop_path(spark, staging)
    _, dst = hadoop_path(spark, final)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {final}")
