"""Benchmark decontamination: short test items found inside long documents.

Items and documents are sets of five-word shingles. A document holds an item if it contains at least
``threshold`` of the item's shingles. Each item is represented by its smallest shingle hashes (a
MinHash sketch). Items are partitioned by size, and each partition keeps just enough minima that an
item above the threshold must share one with the document: with n shingles, a document that has
``threshold`` of them lacks at most ``(1 - threshold) n``. Sketches therefore find every match and
stay small, and candidates are confirmed on the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.words import shingle_hashes, words
from matchframe.session import checkpoint_table
from matchframe.sources.tables import read_table

#: Sketch rows (16 bytes each) up to which they are sent to every task instead of shuffled.
BROADCAST_ROWS = 1_000_000


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Item id, all distinct shingle hashes and the minima that its size partition needs.

    Partitions are powers of two of the shingle count; all items of one use the minima that its
    largest size needs.
    """
    n = F.size("item_shingles")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(n)))
    minima = F.floor(largest * (1 - threshold) + 1e-9).cast("int") + 1
    return items.filter(n > 0).select(
        "item_id", "item_shingles", F.slice(F.sort_array("item_shingles"), F.lit(1), minima).alias("minima")
    )


def find_items(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """One row per document id and item that it holds: the ids (``doc_id``, ``item_id``), n_shingles
    of the item, n_shared and containment.

    Case is ignored. Null ids are skipped; null texts and texts shorter than a shingle match
    nothing; repeated rows give one result; empty tables give no rows.
    """

    def shingles(frame: DataFrame, key: str, text: str, as_key: str) -> DataFrame:
        hashes = shingle_hashes(words(F.lower(text)), shingle_words)
        return frame.filter(F.col(key).isNotNull()).select(F.col(key).alias(as_key), hashes.alias("_hashes"))

    sets = shingles(items, item_id_col, item_text_col, "item_id").select(
        "item_id", F.array_distinct("_hashes").alias("item_shingles")
    )
    # explode_outer below: explode would add a filter on the hashes, which computes them twice
    sketches = checkpoint_table(spark, item_sketches(sets, threshold), "item-sketches")
    minima = sketches.select("item_id", F.explode("minima").alias("_hash"))
    if minima.count() <= BROADCAST_ROWS:
        minima = F.broadcast(minima)
    probes = shingles(docs, id_col, text_col, "doc_id")
    candidates = (
        probes.select("doc_id", F.explode_outer("_hashes").alias("_hash")).join(minima, "_hash").select("doc_id", "item_id").distinct()
    )
    candidates = checkpoint_table(spark, candidates, "item-candidates")

    wanted = candidates.select("doc_id").distinct()
    held = shingles(docs.join(wanted.withColumnRenamed("doc_id", id_col), id_col, "left_semi"), id_col, text_col, "doc_id")
    shared = F.size(F.array_intersect("item_shingles", "_hashes"))
    return (
        candidates.join(held, "doc_id")
        .join(sketches.select("item_id", "item_shingles"), "item_id")
        .select("doc_id", "item_id", F.size("item_shingles").alias("n_shingles"), shared.alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .filter(F.col("containment") >= threshold)
        .distinct()
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, one row per document and item."""
    return find_items(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
