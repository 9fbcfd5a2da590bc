"""A versioned table store that replaces tables without deleting anything.

Writing a table adds a new version folder ``<root>/<name>/version=<v>``;
reading a name returns its newest version.  "Replace" is therefore an
append of a newer version, earlier versions stay readable (they are the
backups), and a failed write never damages the current version because
the version folder only counts once Spark's commit marker is present.
Listing uses the Hadoop file system of the path, so it works on HDFS or an
object store as well as on a local disk.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from loadlens.session import work_dir

VERSION_PREFIX = "version="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed versions of a table, oldest first."""
    fs, jpath, jvm = _fs_and_path(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


class TableStore:
    """Named tables under one root folder, each a list of versions."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or work_dir(spark, "tables")).rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        return committed_versions(self.spark, self.table_dir(name))

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/{VERSION_PREFIX}{version}"

    def next_version(self, name: str, version: int | None = None) -> int:
        existing = self.versions(name)
        v = version if version is not None else time.time_ns() // 1000
        if existing and v <= existing[-1]:
            v = existing[-1] + 1
        return v

    def write(self, name: str, df: DataFrame, fmt: str = "parquet",
              version: int | None = None, partition_by: list[str] | None = None,
              **options) -> str:
        """Write ``df`` as the newest version of ``name``; returns its path."""
        v = self.next_version(name, version)
        path = self.version_path(name, v)
        writer = df.write.mode("errorifexists").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def latest_path(self, name: str, version: int | None = None) -> str:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        if version is None:
            return self.version_path(name, versions[-1])
        if version not in versions:
            raise FileNotFoundError(f"table {name!r} has no version {version}")
        return self.version_path(name, version)

    def read(self, name: str, fmt: str = "parquet", version: int | None = None,
             schema=None, **options) -> DataFrame:
        """Read the newest (or a given) version of ``name``."""
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.latest_path(name, version))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the size and modification time of every input file."""
    import hashlib
    parts = []
    for p in sorted(paths):
        fs, jpath, _ = _fs_and_path(spark, p)
        if not fs.exists(jpath):
            parts.append(f"{p}:missing")
            continue
        found, files = [], fs.listFiles(jpath, True)
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
        parts += sorted(found)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


def materialized(store: TableStore, name: str, key: str, build) -> DataFrame:
    """Read the table ``name`` built for ``key``, building and writing it first if absent.

    Expensive intermediate tables (such as example sets) are written once per
    distinct input and parameter set and then read by later jobs, which also
    cuts their lineage.  A build that failed half way leaves an uncommitted
    folder that is ignored; the next build writes a new one.
    """
    base = f"{store.table_dir(name)}/key={key}"
    done = committed_versions(store.spark, base)
    if not done:
        v = time.time_ns() // 1000
        build().write.mode("errorifexists").parquet(f"{base}/{VERSION_PREFIX}{v}")
        done = [v]
    return store.spark.read.parquet(f"{base}/{VERSION_PREFIX}{done[-1]}")
