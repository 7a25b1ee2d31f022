"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name: ``event_log`` (landed lines),
``shop_events`` (the typed event store), ``product_catalog`` and
``event_types``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_log")


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_events")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_catalog")


def event_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_types")
