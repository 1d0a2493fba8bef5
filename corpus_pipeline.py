"""Preparation of a document corpus for training, stage by stage.

Each stage reads what the one before it kept and writes Parquet:

1. language ID: documents whose language cannot be told (no letters) go;
2. near-duplicates: one document of each group stays;
3. benchmark decontamination: documents that hold a benchmark item go;
4. secret scan: secrets are replaced in the text, the documents stay;
5. SentencePiece encoding: the token ids of every remaining document.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.llm.contamination import find_contamination
from cytocohort.llm.corpus_jobs import tokenizer_model
from cytocohort.llm.language_profiles import UNDETERMINED, identify, learn_profiles
from cytocohort.llm.near_duplicates import near_duplicate_groups
from cytocohort.llm.piece_encoding import encode_texts
from cytocohort.llm.secret_scan import labelled_samples, redacted, scan_secrets, train_models
from cytocohort.session import shared_folder
from cytocohort.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text tells a language; null texts and texts without letters go."""
    rejected = identify(docs, learn_profiles(docs)).where(F.col("lang_pred") == UNDETERMINED).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    leaks = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def with_secrets_redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of secrets and n_chars brought up to date."""
    found = scan_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"), train_models(labelled_samples(docs)), "row")
    text = F.when(F.col("row.text").isNotNull(), redacted(F.col("text"), F.col("spans")))
    changed = {"text": text, "n_chars": F.when(F.size("spans") > 0, F.length(text)).otherwise(F.col("row.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"row.{c}")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token_ids of every document."""
    return encode_texts(docs, tokenizer_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", with_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("secret redaction", with_secrets_redacted),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a Parquet table
    in the shared folder, from which the next one reads."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
