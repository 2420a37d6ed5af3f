"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas, session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the project's tables (``firms``, ``bar_history``, ...) under ``root``."""
    session.plain_unions(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def firms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "firms")


def bar_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_history")


def feed_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_entries")


def cap_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cap_files")


def split_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "split_events")
