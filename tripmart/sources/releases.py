"""Releases of the gold tables: all tables of one build become visible together.

A build writes its tables into a new folder ``gold/releases/<number>`` and then
creates one empty file in it, ``_PUBLISHED``.  Readers take the newest folder
that has this file.  So they never see tables of two builds, a build that stops
halfway changes nothing for them, and a reader that has found its release keeps
it for all tables while later builds go on.  Creating a file is atomic on object
stores too, where renaming a folder is not.

Older releases are kept, as readers may still be at work on them; what no one
reads any more can be deleted by age.  Builds of one lake run one at a time.
"""

from __future__ import annotations

import uuid
from typing import Iterable, Optional

from pyspark.sql import SparkSession

from tripmart.sources.files import hadoop_path, is_committed
from tripmart.sources.raw import join_path

PUBLISHED = "_PUBLISHED"


def _numbered(spark: SparkSession, releases: str, *below: str) -> list[str]:
    """Release folders, oldest first: all, or those that hold the file named ``below``."""
    fs, pattern = hadoop_path(spark, join_path(releases, "*", *below))
    found = [s.getPath() for s in fs.globStatus(pattern) or []]
    return sorted(str((p.getParent() if below else p).getName()) for p in found)


def new_release(spark: SparkSession, releases: str) -> str:
    """Folder of a release that nobody sees until it is published."""
    last = _numbered(spark, releases)[-1:]
    number = int(last[0].split("-")[0]) + 1 if last else 1
    return join_path(releases, f"{number:010d}-{uuid.uuid4().hex[:8]}")


def publish_release(spark: SparkSession, release: str, tables: Iterable[str]) -> None:
    """Make a finished release the one that readers find; every table in it must be written to its end."""
    missing = [t for t in tables if not is_committed(spark, join_path(release, t))]
    if missing:
        raise ValueError(f"cannot publish {release}: {', '.join(missing)} not written")
    fs, marker = hadoop_path(spark, join_path(release, PUBLISHED))
    fs.create(marker, True).close()


def published_release(spark: SparkSession, releases: str) -> Optional[str]:
    """Folder of the newest published release, if there is any."""
    names = _numbered(spark, releases, PUBLISHED)
    return join_path(releases, names[-1]) if names else None
