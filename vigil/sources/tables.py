"""Named tables in a data folder, read with column pruning left to Catalyst.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Stored
timestamps are read as ``timestamp`` (UTC instants).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).deliveries`` reads one table.

    Opening a folder applies the session settings the jobs rely on (UTC
    session time zone, adaptive execution), whatever session is passed in.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        from vigil.session import configure
        configure(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
