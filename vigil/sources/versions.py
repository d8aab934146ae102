"""Immutable, versioned state folders on any Hadoop-compatible file system.

A version is a folder ``<root>/v=<n>`` holding one sub-folder per table and
a ``_COMMITTED`` marker written last, which records the last applied
``seq``.  Readers only see committed versions, so a version is published
atomically; writing version ``n`` again (a retried batch) rewrites the same
folder with the same content.

Versions of a growing state may hold only the rows that changed since the version
before; :func:`read_state` puts them together.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import scratch_path

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={int(version)}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
            out.append(int(name[2:]))
    return sorted(out)


def read_marker(spark: SparkSession, root: str, version: int) -> dict:
    fs, p = _fs(spark, f"{version_path(root, version)}/{MARKER}")
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()


def write_version(spark: SparkSession, root: str, version: int, tables: dict[str, DataFrame],
                  marker: dict) -> str:
    """Write every table, then the marker; returns the version folder."""
    base = version_path(root, version)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    fs, p = _fs(spark, f"{base}/{MARKER}")
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(marker), "utf-8"))
    finally:
        out.close()
    return base


def read_version_table(spark: SparkSession, root: str, version: int, name: str) -> DataFrame:
    return spark.read.parquet(f"{version_path(root, version)}/{name}")


def read_state(spark: SparkSession, root: str, version: int, name: str, key: list[str]) -> DataFrame:
    """A table as of ``version``, where each version holds only the rows that changed: the latest row per ``key``."""
    paths = [f"{version_path(root, v)}/{name}" for v in committed_versions(spark, root) if v <= version]
    return latest_rows(spark.read.option("basePath", root).parquet(*paths), key, "v")


def latest_rows(rows: DataFrame, key: list[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, without that column."""
    rest = [c for c in rows.columns if c not in (order, *key)]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rest), order).alias("row")).select(*key, "row.*")


def publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` as the next version of ``out_dir`` and return them as read back.

    Earlier versions and the input stay as they are.  Without ``out_dir`` the version
    goes to a new folder beside the checkpoints.
    """
    root = out_dir or scratch_path(spark, "published")
    version = (latest_version(spark, root) or 0) + 1
    write_version(spark, root, version, tables, {"tables": sorted(tables)})
    return {name: read_version_table(spark, root, version, name) for name in tables}


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = committed_versions(spark, root)
    return v[-1] if v else None
