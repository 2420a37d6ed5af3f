"""Stored history laid out by company, so that work per company needs no shuffle.

The bars of a company lie in one bucket, in date order. Averages, signals and legs group
and sort by company, and then read their input as it lies. A load's bars are dealt the
same way when they are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas


def write_history(history: DataFrame, table: str, path: str, buckets: int = 200, append: bool = False) -> None:
    """Stores ``history`` as catalog table ``table`` under ``path``, or adds it to that table.

    Each task writes one bucket, so a write adds at most ``buckets`` files. Appended bars
    need the table's own number of buckets.
    """
    columns = [f.name for f in schemas.BAR_HISTORY.fields]
    (history.select(*columns).repartition(buckets, "company_id").write.mode("append" if append else "overwrite").format("parquet")
     .bucketBy(buckets, "company_id").sortBy("company_id", "price_date").option("path", path).saveAsTable(table))


def read_history(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)
