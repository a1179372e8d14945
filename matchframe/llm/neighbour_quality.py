"""Text quality by nearest-neighbour voting over latent-semantic vectors.

A text becomes a vector of its terms, hashed and weighted by their rarity, and of its form: trigrams of
character classes (letters by case, digits, blanks, line ends, punctuation, symbols) and how often words
repeat. A truncated singular value decomposition reduces it to a few latent dimensions. A bounded sample of
labelled texts is kept as vectors and broadcast; every text is compared with all of them by exact cosine, in
blocks, and its nearest neighbours vote with their similarity as weight.

The sample (``SAMPLE`` texts of each label, at most) bounds the broadcast to a few megabytes whatever
the size of the corpus. Texts are scored where they are read, without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.batches import text_runs, word_hashes
from matchframe.session import checkpoint_table
from matchframe.sources.tables import read_table

SAMPLE = 3000
DIMENSIONS = 64
NEIGHBOURS = 15
#: Texts that are turned into vectors at once, about 18 KB each.
BLOCK_ROWS = 512
TERMS = 4096
#: Weight of the terms beside a text's form.
TERM_WEIGHT = 0.4

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
BLANK, SMALL, CAPITAL, DIGIT, LINE_END, PUNCTUATION, SYMBOL = range(7)
CLASSES = 7


def _class(char: int) -> int:
    if char >= 128:
        return SMALL  # letters outside ASCII, mostly small ones
    if chr(char).isalnum():
        return DIGIT if chr(char).isdigit() else CAPITAL if chr(char).isupper() else SMALL
    return LINE_END if char == 0x0A else BLANK if chr(char) in " \t\x0b\x0c\r" else PUNCTUATION if chr(char) in ".,;:!?'\"-()" else SYMBOL


_CLASS = np.array([_class(char) for char in range(256)], dtype=np.int32)
REPEATS = 3
FORM = CLASSES**3 + REPEATS
FEATURES = FORM + TERMS


def features(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Feature rows of the texts in ``flat`` between the offsets ``at``: form, then hashed terms."""
    n = len(at) - 1
    out = np.zeros((n, FEATURES), dtype=np.float32)
    kind = _CLASS[flat]
    code = kind[:-2] * CLASSES**2 + kind[1:-1] * CLASSES + kind[2:] if len(flat) > 2 else np.zeros(0, np.int32)
    hashes, _, _, words_at = word_hashes(LOWER[flat], at)
    terms = (hashes % np.uint64(TERMS)).astype(np.int64)
    for row in range(n):
        grams = code[at[row] : max(at[row], at[row + 1] - 2)]
        if len(grams):
            out[row, : CLASSES**3] = np.sqrt(np.bincount(grams, minlength=CLASSES**3) / len(grams))
        own = hashes[words_at[row] : words_at[row + 1]]
        if len(own):
            out[row, FORM:] = np.sqrt(np.bincount(terms[words_at[row] : words_at[row + 1]], minlength=TERMS) / len(own))
        if len(own) > 3:
            pairs = np.sort(own[1:] * np.uint64(3) + own[:-1])
            threes = np.sort(own[2:] * np.uint64(9) + own[1:-1] * np.uint64(3) + own[:-2])
            out[row, CLASSES**3 : FORM] = np.sqrt(
                [np.mean(own[1:] == own[:-1]), np.mean(pairs[1:] == pairs[:-1]), np.mean(threes[1:] == threes[:-1])]
            )
    return out


def latent_projection(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """Weights of the features times the first right singular vectors of the weighted ``rows``.

    Terms are weighted by the logarithm of how few rows hold them. The vectors come from a random
    projection with power steps, which needs no matrix of all pairs of features.
    """
    weights = np.ones(FEATURES, dtype=np.float32)
    weights[FORM:] = TERM_WEIGHT * np.log((len(rows) + 1) / (np.count_nonzero(rows[:, FORM:], axis=0) + 1))
    size = min(dimensions + 16, len(rows))
    basis = np.random.default_rng(0).standard_normal((FEATURES, size)).astype(np.float32)
    for _ in range(4):
        span, _ = np.linalg.qr(rows @ (weights[:, None] * basis))
        basis = weights[:, None] * (rows.T @ span)
    return weights[:, None] * np.linalg.svd(basis, full_matrices=False)[0][:, :dimensions]


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, size, out=rows, where=size > 0)


@dataclass
class Voters:
    """Labelled vectors with the projection that made them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's nearest neighbours, weighted by similarity."""
        out, near = np.full(len(rows), 0.5), min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(rows) if near else 0, BLOCK_ROWS):
            cosine = unit_rows(rows[start : start + BLOCK_ROWS] @ self.projection) @ self.vectors.T
            best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            # similarities lie close to 1; a distance weight tells them apart
            weight = 1 / (1e-3 + 1 - np.clip(np.take_along_axis(cosine, best, axis=1), -1, 1))
            out[start : start + BLOCK_ROWS] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return out


def fit_voters(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = SAMPLE,
    dimensions: int = DIMENSIONS,
) -> Voters:
    """Fit the projection and keep the vectors of at most ``sample`` labelled texts of each label.

    The sample is the labelled ids of smallest hash, so it does not depend on partitioning. Rows with
    a null id, or a label other than 0 and 1, are skipped. Without labelled texts every score is 0.5.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")
    )
    order = [F.xxhash64("_id"), "_id"]
    chosen = known.filter("_label = 0").orderBy(*order).limit(sample).unionByName(
        known.filter("_label = 1").orderBy(*order).limit(sample)
    )
    chosen = F.broadcast(checkpoint_table(spark, chosen, "labelled-sample"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(chosen, "_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, flat, at in text_runs(batch.column(1), rows=BLOCK_ROWS):
                found = features(flat, at).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(found)),
                        batch.column(2).slice(row, len(found)),
                        pa.array([x.tobytes() for x in found], type=pa.binary()),
                    ],
                    names=["_id", "_label", "_row"],
                )

    rows = texts.mapInArrow(vectors, texts.select("_id", "_label", F.lit(b"").alias("_row")).schema).toArrow()
    rows = rows.sort_by("_id")
    marks = np.array(rows["_label"].to_pylist(), dtype=np.float32)
    if not len(marks):
        return Voters(np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), marks)
    dense = np.frombuffer(b"".join(rows["_row"].to_pylist()), dtype=np.float16).reshape(-1, FEATURES)
    dense = dense.astype(np.float32)
    projection = latent_projection(dense, dimensions)
    return Voters(projection, unit_rows(dense @ projection), marks)


def score_texts(
    spark: SparkSession, docs: DataFrame, voters: Voters, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """All columns of ``docs`` and ``score_col``, 0 to 1, higher for label 1; a column of that name is replaced.

    Null and empty texts have no features; they score as the neighbours that are nearest to nothing.
    """
    shared = spark.sparkContext.broadcast(voters)
    kept = docs.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            found = [shared.value.scores(features(flat, at)) for _, flat, at in text_runs(texts, rows=BLOCK_ROWS)]
            values = pa.array(np.concatenate([np.zeros(0), *found]), type=pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, score_col])

    return kept.mapInArrow(score, kept.withColumn(score_col, F.lit(0.0)).schema)


#: Documents with a lower score count as bad.
LEAST_SCORE = 0.7


def held_out(id_col: str = "doc_id"):
    """The fourth of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ids outside the held-out fourth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = score_texts(spark, docs, fit_voters(spark, docs, labels)).drop("text")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
    )
