"""Exact deduplication of texts by 128-bit content hash with a byte comparison inside hash groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.text import lower_ascii


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Group rows whose texts are byte-equal after lower-casing A-Z and choose the one that stays.

    Texts meet by MD5 (128 bits). The first aggregation also groups by the text itself, which compares
    the bytes inside a hash group, so texts that only share a hash stay apart. It combines copies before
    the shuffle, and the second step joins small fingerprint rows, a join whose large keys Spark can
    split; no group of copies is gathered anywhere.

    `keep` names the id that stays: "smallest" or "largest". Returns one row per input row: the id,
    `keep_id`, `group_size`, `kept`, `text_sha256`. A null text counts as empty. Rows with a null id
    belong to the group of their text but stay only if all ids of the group are null. Rows repeated
    with the same id are all marked kept when that id stays. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    norm = docs.select(F.col(id_col).alias("id"), lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("norm"))
    groups = (
        norm.select("id", "norm", F.unhex(F.md5("norm")).alias("content_hash"))
        .groupBy("content_hash", "norm").agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    prints = norm.select("id", F.unhex(F.md5("norm")).alias("content_hash"), F.sha2("norm", 256).alias("text_sha256"))
    return prints.join(groups, ["content_hash", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """The rows of `docs` that stay, with their own columns; of rows repeated under one id, one stays.

    Rows with a null id cannot be named by another row's `keep_id`, so they are compared only with each
    other, and one of each text stays.
    """
    kept = exact_duplicates(docs, id_col, text_col, keep).filter("kept").select(id_col)
    named = docs.filter(F.col(id_col).isNotNull()).join(kept, id_col, "left_semi").dropDuplicates([id_col])
    text_key = "__normal_text"
    unnamed = docs.filter(F.col(id_col).isNull()).withColumn(
        text_key, lower_ascii(F.coalesce(F.col(text_col), F.lit("")))).dropDuplicates([text_key]).drop(text_key)
    return named.select(docs.columns).unionByName(unnamed)
