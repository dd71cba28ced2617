"""Small file-system calls through Hadoop's FileSystem, so that they work on
HDFS, object stores and local disks alike."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder; the target's parent is created first."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same call."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty if it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def parents_of(spark: SparkSession, root: str, part: str) -> Counter[str]:
    """How often each folder directly inside ``root`` holds a path ``part`` (a pattern), found in one listing."""
    fs, p = _fs_path(spark, f"{root.rstrip('/')}/*/{part}")
    above = range(part.count("/") + 1)
    found = [s.getPath() for s in fs.globStatus(p) or []]
    return Counter(reduce(lambda path, _: path.getParent(), above, path).getName() for path in found)
