"""Read the recorded input tables (one Parquet dataset per table name)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from restshred.session import configure


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the named input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
