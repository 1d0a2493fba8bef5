"""Runnable corpus jobs: each takes a session and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .collocations import collocations
from .contamination import find_contamination
from .language_profiles import identify, learn_profiles
from .merkle_manifest import checked_rows, record_hash
from .metric_search import top_products
from .near_duplicates import near_duplicate_groups
from .piece_encoding import encoding_digests, read_model
from .repeated_passages import without_repeated_passages
from .secret_scan import KINDS, labelled_samples, listed, scan_secrets, train_models
from .set_join import similar_document_groups
from .url_reputation import UrlRule, judge_urls

#: Addresses that are always allowed or blocked; the longest that fits wins.
URL_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and the decoded text."""
    return encoding_digests(read_table(spark, folder, "documents"), tokenizer_model())


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the known forms and all spans."""
    docs = read_table(spark, folder, "documents")
    found = scan_secrets(docs, train_models(labelled_samples(docs)))

    def spans_of(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [spans_of(kind) for kind in range(len(KINDS))]
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", *counts[:3], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[3])


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every 20th embedding, in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = vectors.where(~F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return top_products(finite.select("vec_id", F.transform("x", lambda x: F.floor(x * 64)).alias("vector")), "vec_id % 20 = 0")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    found = without_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is kept."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under links of at least 85 % similarity."""
    return similar_document_groups(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document, checked after some lost their line breaks."""
    docs = read_table(spark, folder, "documents")
    values = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = record_hash(*(values | {"text": F.replace("text", F.lit("\n"), F.lit(""))}).values())
    leaf = record_hash(*values.values())
    rows = docs.select(F.col("doc_id").alias("id"), F.col("source").alias("group"), leaf.alias("leaf"), F.when(tampered, changed).otherwise(leaf).alias("claim"))
    return checked_rows(rows).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address.

    Pages that a rule fits are the labelled outcomes from which the reputation
    of hosts is learned; it decides where no rule fits.
    """
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)
