"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base), where `docs` is what the stage before kept and `base` the folder of
the input tables. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm.exact_dedup import drop_exact_duplicates
from linepulse.llm.near_duplicates import near_duplicates
from linepulse.llm.quality import keep_quality
from linepulse.llm.queries import packed_documents, quality_model
from linepulse.llm.source_mix import mix_sources, mixed_documents
from linepulse.llm.text import word_count
from linepulse.session import scratch_path
from linepulse.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return keep_quality(docs, quality_model(spark, base), metadata=("n_chars",))


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the largest id of each text."""
    return drop_exact_duplicates(docs, keep="largest")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = near_duplicates(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take documents of each source up to its share; well-weighted sources repeat documents."""
    return mixed_documents(docs, mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))))


def training_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table `documents` below `base`; each result is stored before the next stage."""
    docs = read_table(spark, base, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
