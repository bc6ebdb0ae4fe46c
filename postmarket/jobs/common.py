"""Shared loading for the job entry points: the curated view of a tables folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from postmarket.operators.curate import Curated
from postmarket.sources.tables import read_table


def curated(spark: SparkSession, tables_dir: str) -> Curated:
    """The curated tables computed from ``device_reports`` in ``tables_dir``."""
    return Curated(read_table(spark, tables_dir, "device_reports"))
