"""Folders that become current as a whole.

Outputs that belong together are written to a folder of their own. An empty marker
file then publishes it: the marker's name holds a number and the folder's name, and the
highest number is current. A store creates one empty file at once or not at all, so
readers see the whole of one folder and never a mixture, however a writer ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    """A path and its file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in a folder; nothing if it isn't there."""
    p, fs = _path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def new_folder(root: str) -> str:
    """A folder below ``root`` that no one has written to."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def published(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The current number and folder below ``root``, or None before anything is published."""
    markers = [m for m in names(spark, f"{root}/published") if not m.startswith((".", "_"))]
    if not markers:
        return None
    number, _, name = max(markers).partition("-")
    return int(number), f"{root}/versions/{name}"


def publish(spark: SparkSession, root: str, folder: str, number: int | None = None) -> int:
    """Make ``folder``, from ``new_folder(root)``, the current one under the next number, or under ``number``."""
    if number is None:
        last = published(spark, root)
        number = last[0] + 1 if last else 0
    marker, fs = _path(spark, f"{root}/published/{number:019d}-{folder.rsplit('/', 1)[1]}")
    fs.create(marker, False).close()
    return number


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder. Only for those that the caller has written itself."""
    p, fs = _path(spark, folder)
    fs.delete(p, True)


def files(spark: SparkSession, folder: str) -> dict[tuple[str, int, int], str]:
    """Paths of the visible files in a folder by name (as in a URI), size and time of change in milliseconds."""
    p, fs = _path(spark, folder)
    found = [s for s in (fs.listStatus(p) if fs.exists(p) else []) if s.isFile() and not s.getPath().getName().startswith((".", "_"))]
    return {(s.getPath().toUri().toString().rsplit("/", 1)[1], s.getLen(), s.getModificationTime()): s.getPath().toString() for s in found}
