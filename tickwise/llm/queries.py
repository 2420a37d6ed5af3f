"""Each operator applied to a whole table of a folder, with its production settings."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import session
from tickwise.llm import archive, collocations, interpolated_lm, language, near_duplicates, outliers, packing, periodic_runs, pieces, slot_shards, token_files, vectors, weak_quality


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2048 token ids beside lexically close ones; a row for each piece."""
    pieces = packing.pack(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, ends = np.asarray(ids.values).astype("<u4"), np.asarray(ids.offsets)
        sums = [crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written as Parquet, and each document's place and checksum as read back."""
    made = f"{session.run_dir(spark, 'token-files')}/tokens"
    token_files.write(_table(spark, folder, "documents"), made, _vocabulary("byte_bpe_50k.json"))
    return token_files.read(spark, made).mapInArrow(_id_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more, as groups with one kept representative."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"), 0.9)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives with a capture index; a row for each record read back."""
    made = session.run_dir(spark, "page-archives")
    archive.write(_table(spark, folder, "pages"), made)
    return archive.read(spark, made, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their runs of three words, as groups with one kept representative."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=3, percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model learned from nine tenths of them."""
    return interpolated_lm.score(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a fifth is left out of training."""
    docs = _table(spark, folder, "documents")
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5))
    model = language.fit(docs.where(fold != 0))
    return language.predict(docs.select("doc_id", (fold == 0).alias("held_out"), "text"), model)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, their number, and a digest of the text decoded from them."""
    model = _vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode(_table(spark, folder, "documents"), model)
    return pieces.decode(encoded, model).select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids", F.sha2(F.encode("text", "utf-8"), 256).alias("text_digest"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, and whether it is kept."""
    scored = weak_quality.with_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether they fit its language and source."""
    found = outliers.judged(_table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def run_digests(docs: DataFrame) -> DataFrame:
    """How much each document repeats itself: its runs, the one with most periods, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapsed(docs)
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda a, b: F.when(more(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written into 16 shards of near equal size, as read back from them."""
    made = session.run_dir(spark, "shards")
    slot_shards.write(_table(spark, folder, "documents"), made)
    return slot_shards.read(spark, made).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose two or three words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))
