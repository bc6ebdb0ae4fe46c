"""Intermediate tables in the shared checkpoint folder, so later steps survive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postmarket.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a folder of its own, and read back without its lineage."""
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
