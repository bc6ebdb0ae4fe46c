"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmarket.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the project tables (``device_reports``, ``load_ledger``, ...) from a folder.

    The schema is fixed, so filters and column selections reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """A raw store written by this package, partitioned by ``_partition``."""
    return spark.read.parquet(store_path)
