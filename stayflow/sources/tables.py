"""Parquet readers with explicit schemas.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files). Passing the schema keeps reads free of inference and lets
Spark prune nested columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stayflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the raw tables of one export folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
