"""From raw documents to training sequences, in four stages.

Each stage takes (spark, docs, folder) and works on all documents that the one before
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import near_duplicates, outliers, packing, weak_quality
from tickwise.llm.storage import staged


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality scorer, trained on these documents, calls bad; also those without text."""
    return docs.where(weak_quality.quality(weak_quality.fit(docs))("text") >= 0.5)


def fitting_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the base rules or whose statistics are far from those of their language and source."""
    # Other columns may be named like the counts that the rules add.
    others = {c: f"own_{k}" for k, c in enumerate(docs.columns) if c not in ("text", "lang", "source")}
    own = docs.withColumnsRenamed(others)
    kept = outliers.judged(own, own.columns).where("kept").select(own.columns)
    return kept.withColumnsRenamed({name: c for c, name in others.items()})


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its runs of five words."""
    return near_duplicates.deduplicated(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs documents into sequences of 2048 token ids, related ones together; a row for each piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", fitting_documents),
    ("near duplicates", distinct_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to ``documents`` in ``folder``; each result is stored and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
