"""Tables kept as committed batches in plain Parquet folders.

Parquet has no UPDATE, MERGE or multi-table transaction, so each load writes its
own folders ``<table>/batch_id=<id>`` and then one row in ``commits``; readers
only see committed batches. A retried load overwrites its unfinished folders
and a load that already committed is skipped, so a batch is applied exactly
once. This is a write order over ordinary Spark writes, not a storage engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class BatchTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.option("basePath", self.path(table)).parquet(self.path(table))
        except AnalysisException:
            return None

    def write(self, df: DataFrame, table: str, batch_id: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")

    def replace(self, df: DataFrame, table: str, **options) -> None:
        """Overwrite a whole (non-batched) table, e.g. a derived table rebuilt each run."""
        writer = df.write.mode("overwrite")
        if "partition_by" in options:
            writer = writer.partitionBy(*options["partition_by"])
        writer.parquet(self.path(table))

    def commit(self, batch_id: str) -> None:
        ids = self.committed()
        number = ids.index(batch_id) if batch_id in ids else len(ids)
        self.spark.range(1).select(F.lit(number).alias("number")).write.mode("overwrite").parquet(
            f"{self.path('commits')}/batch_id={batch_id}")

    def committed(self) -> list[str]:
        """Committed batch ids in the order of their commits (a small control table)."""
        c = self.read("commits")
        if c is None:
            return []
        return [r[0] for r in c.select(F.col("batch_id").cast("string"), "number").orderBy("number", "batch_id").collect()]

    def rows(self, table: str, ids: list[str] | None = None) -> DataFrame | None:
        ids = self.committed() if ids is None else ids
        if not ids:
            return None
        df = self.read(table)
        return None if df is None else df.where(F.col("batch_id").cast("string").isin(ids)).drop("batch_id")

    def latest(self, table: str) -> DataFrame | None:
        """The version written by the last committed batch (whole-table tables)."""
        ids = self.committed()
        return self.rows(table, ids[-1:]) if ids else None
