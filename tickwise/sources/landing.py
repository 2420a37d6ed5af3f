"""Landed documents as sources: streams of landed rows and plain JSON files.

Landed files arrive as rows (one per price entry, one per cap body). For the
stream, both kinds are read with declared schemas from their landing folders and
unioned into one row shape so a single micro-batch sees both:

    kind, file_id, delivery_id, file_name, landed_at, entry_seq, day_key, text

Folders of plain JSON documents, as a downloader writes them
(``stock_data_{SYMBOL}.json`` and ``stock_data_MC_{SYMBOL}.json``), can be read
into the same price-entry and cap-file tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas
from tickwise.functions.symbols import CAP_PREFIX

LANDED = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("file_id", T.LongType(), False),
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("entry_seq", T.IntegerType()),
    T.StructField("day_key", T.StringType()),
    T.StructField("text", T.StringType(), False),
])


def _parquet_stream(spark: SparkSession, folder: str, schema, max_files: int | None,
                    glob: str | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def price_rows_as_landed(entries: DataFrame) -> DataFrame:
    return entries.select(F.lit("price").alias("kind"), "file_id", "delivery_id", "file_name", "landed_at",
                          "entry_seq", "day_key", F.col("entry").alias("text"))


def cap_rows_as_landed(caps: DataFrame) -> DataFrame:
    return caps.select(F.lit("cap").alias("kind"), "file_id", "delivery_id", "file_name", "landed_at",
                       F.lit(None).cast("int").alias("entry_seq"), F.lit(None).cast("string").alias("day_key"),
                       F.col("body").alias("text"))


def landed_stream(spark: SparkSession, price_folder: str, cap_folder: str, max_files: int | None = None,
                  price_glob: str | None = None, cap_glob: str | None = None) -> DataFrame:
    """One stream of landed price entries and cap bodies from two parquet landing folders.

    New parquet files appearing in the folders (optionally only those matching
    a glob) become new micro-batches; ``max_files`` caps files per micro-batch.
    """
    prices = price_rows_as_landed(_parquet_stream(spark, price_folder, schemas.FEED_ENTRIES, max_files, price_glob))
    caps = cap_rows_as_landed(_parquet_stream(spark, cap_folder, schemas.CAP_FILES, max_files, cap_glob))
    return prices.unionByName(caps)


def split_landed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Back to the two landed tables (price entries, cap files)."""
    entries = rows.where(F.col("kind") == "price").select(
        "file_id", "delivery_id", "file_name", "landed_at", "entry_seq", "day_key", F.col("text").alias("entry"))
    caps = rows.where(F.col("kind") == "cap").select(
        "file_id", "delivery_id", "file_name", "landed_at", F.col("text").alias("body"))
    return entries, caps


def read_price_documents(spark: SparkSession, folder: str, delivery_id: int = 0) -> DataFrame:
    """Read a folder of ``stock_data_{SYMBOL}.json`` price documents into price-entry rows.

    Each file is one multi-line JSON object, read with a declared schema; cap
    files in the same folder are skipped. Entries keep their document order as
    far as the map preserves it; the day key is the map key. A document without
    the series (an error note) becomes one row with a NULL day key holding the
    raw document, so validation can see it.
    """
    raw = (spark.read.schema(schemas.PRICE_DOCUMENT).option("multiLine", True)
           .option("columnNameOfCorruptRecord", "_corrupt_record")
           .json(folder)
           .withColumn("file_name", F.col("_metadata.file_name"))
           .withColumn("landed_at", F.col("_metadata.file_modification_time"))
           .where(~F.col("file_name").startswith(CAP_PREFIX) & F.col("file_name").endswith(".json")))
    series = F.col("`Time Series (Daily)`")
    rows = raw.select("file_name", "landed_at", series.alias("s"), "_corrupt_record")
    exploded = rows.select(
        "file_name", "landed_at",
        F.posexplode_outer(F.map_entries("s")).alias("entry_seq", "kv"), "_corrupt_record")
    entry_text = F.when(F.col("kv").isNotNull(), F.to_json(F.col("kv.value"))).otherwise(
        F.coalesce(F.col("_corrupt_record"), F.lit("{}")))
    return exploded.select(
        F.xxhash64("file_name", "landed_at").alias("file_id"),
        F.lit(delivery_id).cast("long").alias("delivery_id"),
        "file_name", "landed_at",
        F.coalesce(F.col("entry_seq"), F.lit(0)).cast("int").alias("entry_seq"),
        F.col("kv.key").alias("day_key"),
        entry_text.alias("entry"))


def read_cap_documents(spark: SparkSession, folder: str, delivery_id: int = 0) -> DataFrame:
    """Read a folder's ``stock_data_MC_{SYMBOL}.json`` documents whole, as cap-file rows."""
    raw = (spark.read.option("pathGlobFilter", CAP_PREFIX + "*.json").text(folder, wholetext=True)
           .withColumn("file_name", F.col("_metadata.file_name"))
           .withColumn("landed_at", F.col("_metadata.file_modification_time")))
    return raw.select(F.xxhash64("file_name", "landed_at").alias("file_id"),
                      F.lit(delivery_id).cast("long").alias("delivery_id"), "file_name", "landed_at",
                      F.col("value").alias("body"))
