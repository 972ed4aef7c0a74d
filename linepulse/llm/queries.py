"""The corpus operators applied to the tables of a folder: `documents`, `pages`, `labels`, `embeddings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm.exact_dedup import exact_duplicates
from linepulse.llm.line_dedup import drop_site_boilerplate, html_lines
from linepulse.llm.packing import pack_pieces, token_pieces
from linepulse.llm.quality import fit_quality_model, score_quality
from linepulse.llm.source_mix import mix_sources
from linepulse.llm.storage import stored
from linepulse.llm.text import word_count
from linepulse.llm.text_rules import fit_gram_weights, judge_texts
from linepulse.llm.token_alignment import align_tokens
from linepulse.llm.token_files import read_token_files, write_token_files
from linepulse.llm.tokens import tokenizer_file
from linepulse.llm.topk_search import top_products
from linepulse.llm.url_filter import Rule, judge_urls
from linepulse.llm.urls import url_host
from linepulse.llm.warc import normalise_archives, read_archives, warc_records, write_monolithic
from linepulse.session import scratch_path
from linepulse.sources.tables import read_table

URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all documents; the largest doc_id of each text stays."""
    return exact_duplicates(read_table(spark, base, "documents"), keep="largest")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block each page by its URL."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 1, 2, 3 takes."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def site_line_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Pages without the lines that more than one in twenty pages of their host share, three at least."""
    pages = read_table(spark, base, "pages").select("page_id", url_host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    return drop_site_boilerplate(stored(pages))


def held_out(doc_id):
    """One document in five, by the CRC-32 of its id as text, is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, base: str):
    """The quality model learned from the labelled documents that are not held out."""
    labels = read_table(spark, base, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    docs = read_table(spark, base, "documents").select("doc_id", "text", "n_chars")
    return fit_quality_model(docs.join(labels, "doc_id"), metadata=("n_chars",))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "n_chars")
    scored = score_quality(docs, quality_model(spark, base), metadata=("n_chars",))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    return top_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens; a CRC-32 stands for each piece's ids."""
    packed = packed_documents(read_table(spark, base, "documents"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_documents(docs: DataFrame) -> DataFrame:
    """The token ids of all documents in pieces, each with its place in a sequence of 2048 tokens."""
    return pack_pieces(token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def token_file_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token-id files, and what the files hold of each."""
    files = write_token_files(read_table(spark, base, "documents"), scratch_path(spark, "token-files"), tokenizer_file("word_bpe_49k.json"))
    return read_token_files(files).withColumnRenamed("id", "doc_id")


def page_archive_records(spark: SparkSession, base: str) -> DataFrame:
    """All pages as WARC archives, and what the archives hold of each."""
    folder = scratch_path(spark, "page-archives")
    write_monolithic(warc_records(read_table(spark, base, "pages")), f"{folder}/whole")
    return read_archives(normalise_archives(f"{folder}/whole", f"{folder}/members", spark))


def text_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and a verdict of every document, by rules and by its likeness to documents labelled as good."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    return judge_texts(docs, fit_gram_weights(docs, labels.filter("quality = 1")))


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in two vocabularies, with the links between their tokens."""
    return align_tokens(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
