"""Cleaning a text corpus for training.

Each stage takes the documents that the last one kept. Results are written to the work folder and read
back in between, so a lost executor repeats no earlier stage. Every stage takes an empty table, extra
columns and repeated rows; its docstring says what becomes of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.byte_pairs import encode_texts, vocabulary_path
from matchframe.llm.containment import find_items
from matchframe.llm.near_duplicates import near_duplicate_groups
from matchframe.llm.neighbour_quality import LEAST_SCORE, fit_voters, held_out, score_texts
from matchframe.llm.secret_ledger import redact_texts
from matchframe.session import checkpoint_table, new_run_dir
from matchframe.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each judged by its own text.

    A null text is judged like an empty one. Without labelled texts none reaches the least score.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    scored = score_texts(spark, docs, fit_voters(spark, docs, labels), score_col="_quality")
    return scored.filter(F.col("_quality") >= LEAST_SCORE).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows that share an id stay or go together. Rows with a null id, and texts without words, stay.
    """
    copies = near_duplicate_groups(spark, docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(checkpoint_table(spark, copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, whatever their id. Null texts hold none."""
    content = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_items(spark, content, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_leak")).distinct()
    leaks = checkpoint_table(spark, leaks, "leaks")
    return docs.join(leaks, F.xxhash64("text") == F.col("_leak"), "left_anti").select(docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in each text replaced by a mark and ``n_chars`` kept in step."""
    return redact_texts(spark, docs, new_run_dir(spark, "secret-ledger"), size_col="n_chars", new_ledger=True)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the token ids of their text; null and empty texts have none."""
    return encode_texts(spark, docs, vocabulary_path())


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", unleaked_documents),
    ("secrets", redacted_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
