"""Long passages that repeat across documents, found through sampled anchors.

A document is a sequence of tokens, bytes or words. A window of ``window`` tokens is repeated if its
exact sequence also starts elsewhere. Comparing every window of a corpus is out of reach, so each one
is represented by its anchor: the run of ``seed`` tokens inside it with the smallest hash. The anchor
depends on the window's content alone, so equal windows have equal anchors, and successive windows
mostly share one. The windows of one anchor form a block, and only blocks are exchanged:

1. Blocks meet by the hash of their anchor. Anchors found once repeat nothing and are dropped, which
   leaves only documents with a chance of repeats.
2. A block whose whole content is found again is repeated as a whole.
3. Blocks that share an anchor but not all their content lie at the ends of repeats. There, matches
   are extended from the anchor in both directions, by comparing the windows of one document for each
   distinct block: first in groups, then one by one where a group agrees in part.

All groups are pre-aggregated before they are shuffled, and no pairs of documents are formed, so a
passage held by a large share of all documents costs one row for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.batches import BASE, BYTE_NUMBERS, mixed, text_buffers, text_runs, word_hashes
from matchframe.session import checkpoint_table
from matchframe.sources.tables import read_table

PIECE = 400_000
_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


@dataclass(frozen=True)
class Passages:
    """What repeats: ``window`` tokens, which are words or else bytes; anchors have ``seed`` tokens.

    With ``earlier``, a window counts only if it also starts in a document with a smaller id, so the
    first document keeps its copy; without, every copy counts.
    """

    window: int
    seed: int
    words: bool
    earlier: bool

    def tokens(self, flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit number for each token, and the tokens before each text."""
        if not self.words:
            return BYTE_NUMBERS[flat], at
        hashes, _, _, words_at = word_hashes(flat, at)
        return hashes, words_at

    def kept(self, data: bytes, gone: np.ndarray) -> bytes:
        """The tokens not marked in ``gone``; words are joined by one space."""
        if self.words:
            return b" ".join([w for w, g in zip(data.split(), gone.tolist(), strict=True) if not g])
        return np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()


BYTE_PASSAGES = Passages(window=200, seed=40, words=False, earlier=False)
WORD_PASSAGES = Passages(window=50, seed=8, words=True, earlier=True)


class Windows:
    """Hashes of any run of tokens in a piece, from running sums of its tokens times powers."""

    _table = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, tokens: np.ndarray) -> None:
        if len(Windows._table[0]) <= len(tokens):
            up, down = np.full(len(tokens) + 1, BASE), np.full(len(tokens) + 1, _INVERSE)
            up[0] = down[0] = 1
            Windows._table = (np.multiply.accumulate(up), np.multiply.accumulate(down))
        self.sums = np.zeros(len(tokens) + 1, dtype=np.uint64)
        np.cumsum(tokens * Windows._table[0][: len(tokens)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, sizes) -> np.ndarray:
        """Hash of ``sizes`` tokens from each of ``starts``."""
        return mixed((self.sums[starts + sizes] - self.sums[starts]) * Windows._table[1][starts] + np.uint64(1) * np.asarray(sizes, dtype=np.uint64))


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` successive values."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def anchor_blocks(tokens: np.ndarray, at: np.ndarray, kind: Passages) -> tuple[np.ndarray, ...]:
    """Blocks of the texts in one piece: text, first window (from the piece's start), number of
    windows, tokens before the anchor, hash of the anchor and hash of the content."""
    if len(tokens) < kind.window:
        return tuple(np.zeros(0, dtype) for dtype in [np.int64] * 4 + [np.uint64] * 2)
    hashed = Windows(tokens)
    grams = hashed.hashes(np.arange(len(tokens) - kind.seed + 1), kind.seed)
    bits = np.uint64(len(tokens).bit_length())
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_least(ranked, kind.window - kind.seed + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(anchor))
    text = np.searchsorted(at, starts, side="right") - 1
    whole = starts + kind.window <= at[text + 1]
    starts, text, anchor = starts[whole], text[whole], anchor[whole]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    count = np.diff(np.append(new, len(starts)))
    first = starts[new]
    return text[new], first, count, anchor[new] - first, grams[anchor[new]], hashed.hashes(first, count + kind.window - 1)


def pieces(tokens: np.ndarray, at: np.ndarray, kind: Passages) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The run of texts itself, or a single long text cut so that each window lies whole in one piece."""
    if len(tokens) <= PIECE or len(at) > 2:
        yield 0, tokens, at
        return
    for start in range(0, len(tokens), PIECE):
        part = tokens[start : start + PIECE + kind.window - 1]
        yield start, part, np.array([0, len(part)])


BLOCKS = "array<struct<start:int,windows:int,lead:int,seed:bigint,content:bigint>>"
#: How many successive windows are first compared as one.
GROUP = 16


def text_blocks(docs: DataFrame, kind: Passages) -> DataFrame:
    """From (_id, _text): _id, n_tokens, kept_sha256 of the text as it is, and its blocks."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, flat, at in text_runs(batch.column(1), PIECE):
                tokens, tokens_at = kind.tokens(flat, at)
                parts = []
                for start, part, part_at in pieces(tokens, tokens_at, kind):
                    text, first, *rest = anchor_blocks(part, part_at, kind)
                    parts.append((text, first + start - tokens_at[text], *rest))
                text, first, count, lead, seed, content = (np.concatenate(x) for x in zip(*parts, strict=True))
                ends = np.cumsum(np.bincount(text, minlength=len(at) - 1))
                struct = pa.StructArray.from_arrays(
                    [
                        pa.array(first.astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(lead.astype(np.int32)),
                        pa.array(seed.view(np.int64)),
                        pa.array(content.view(np.int64)),
                    ],
                    names=["start", "windows", "lead", "seed", "content"],
                )
                digests = []
                for a, b, n in zip(at[:-1], at[1:], np.diff(tokens_at), strict=True):
                    digests.append(hashlib.sha256(kind.kept(flat[a:b].tobytes(), np.zeros(n, dtype=bool))).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(at) - 1),
                        pa.array(np.diff(tokens_at)),
                        pa.array(digests),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), struct),
                    ],
                    names=["_id", "n_tokens", "kept_sha256", "blocks"],
                )

    return docs.mapInArrow(blocks, f"_id bigint, n_tokens bigint, kept_sha256 string, blocks {BLOCKS}")


def window_groups(texts: DataFrame, kind: Passages, size: int) -> DataFrame:
    """From (_id, _text, blocks): the windows of each block in groups of ``size`` successive ones.

    Groups are counted from the anchor, so equal windows lie at the same place of their groups. Columns:
    _id, start, windows, lead, weight, open, ``inner``, the hash of what all windows of the group have in
    common, and ``outer``, the hash of all they cover.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                tokens, _ = kind.tokens(*text_buffers(batch.column(1).slice(k, 1)))
                own = batch.column(2).slice(k, 1).flatten()
                start, count, lead, weight, open_ = (own.field(c).to_numpy(zero_copy_only=False) for c in range(5))
                ends = np.cumsum(count)
                block = np.repeat(np.arange(len(count)), count)
                anchor = (start + lead).astype(np.int64)[block]
                place = np.arange(ends[-1]) - (ends - count)[block] + start[block]
                group = (place - anchor) // size
                new = np.flatnonzero((np.diff(group, prepend=group[0] - 1) != 0) | (np.diff(block, prepend=-1) != 0))
                first, many, block = place[new], np.diff(np.append(new, len(place))), block[new]
                aligned = anchor[new] + group[new] * size
                hashed = Windows(tokens)
                inner = hashed.hashes(aligned + size - 1, kind.window - size + 1)
                outer = mixed(hashed.hashes(first, many + kind.window - 1) + (first - aligned).astype(np.uint64))
                columns = {
                    "_id": np.full(len(first), batch.column(0)[k].as_py()),
                    "start": first.astype(np.int32),
                    "windows": many.astype(np.int32),
                    "lead": (anchor[new] - first).astype(np.int32),
                    "weight": weight[block],
                    "open": open_[block],
                    "inner": inner.view(np.int64),
                    "outer": outer.view(np.int64),
                }
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))

    return texts.mapInArrow(
        groups, "_id bigint, start int, windows int, lead int, weight bigint, open boolean, inner bigint, outer bigint"
    )


def cut_texts(texts: DataFrame, kind: Passages) -> DataFrame:
    """From (_id, _text, runs of repeated windows): _id, spans of removed tokens and the rest's digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, digests = [], []
            for k in range(batch.num_rows):
                flat, at = text_buffers(batch.column(1).slice(k, 1))
                n = len(kind.tokens(flat, at)[0])
                runs = batch.column(2).slice(k, 1).flatten()
                start, count = (runs.field(c).to_numpy() for c in (0, 1))
                edge = np.zeros(n + 1, dtype=np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, np.minimum(start + count + kind.window - 1, n), -1)
                gone = np.cumsum(edge[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                spans.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
                digests.append(hashlib.sha256(kind.kept(flat.tobytes(), gone)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(spans, type=pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(digests, type=pa.string()),
                ],
                names=["_id", "spans", "cut_sha256"],
            )

    return texts.mapInArrow(cut, "_id bigint, spans array<struct<start:int,end:int>>, cut_sha256 string")


def repeated_passages(
    spark: SparkSession, docs: DataFrame, kind: Passages, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: the id, n_tokens, spans (start and end of every longest run of tokens
    covered by repeated windows) and kept_sha256 of what is left.

    Ids are whole numbers and should be unique; the spans of rows that repeat an id are shared. A null
    text is empty. A row with a null id is neither cut nor compared. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"))
    base = checkpoint_table(spark, text_blocks(texts, kind), "passage-blocks")
    blocks = base.filter("_id is not null").select("_id", F.inline("blocks"))
    seeds = (
        blocks.groupBy("seed")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differ"))
        .filter("n > 1")
    )
    seeds = checkpoint_table(spark, seeds, "passage-seeds")
    shared = checkpoint_table(spark, blocks.join(seeds.select("seed", "differ"), "seed"), "passage-shared")

    same = shared.groupBy("seed", "content").agg(
        F.count(F.lit(1)).alias("weight"), F.min(F.struct("_id", "start", "windows", "lead")).alias("first"), F.first("differ").alias("differ")
    )
    same = checkpoint_table(spark, same, "passage-contents")
    copied = same.filter("weight > 1").select("seed", "content", F.col("first._id").alias("owner"))
    whole = shared.join(copied, ["seed", "content"]).select("_id", "start", "windows", "owner")
    if kind.earlier:
        whole = whole.filter("owner < _id")

    # the ends of repeats: one document stands for all that hold the same block
    ends = same.filter("differ").select(
        "seed", "content", "first.*", "weight", (F.lit(True) if kind.earlier else F.col("weight") == 1).alias("open")
    )
    if kind.earlier:
        # with every place where it holds the block, since an earlier document may hold a part of it
        places = shared.select("seed", "content", "_id", "start", "windows", "lead")
        ends = ends.select("seed", "content", "_id", "weight", "open").join(places, ["seed", "content", "_id"])
    involved = shared.select("_id").distinct()
    held = checkpoint_table(spark, texts.join(involved, "_id", "left_semi").dropDuplicates(["_id"]), "passage-texts")
    runs = whole.select("_id", "start", "windows")
    for size in (GROUP, 1):
        listed = F.collect_list(F.struct("start", "windows", "lead", "weight", "open")).alias("blocks")
        groups = window_groups(held.join(ends.groupBy("_id").agg(listed), "_id"), kind, size)
        groups = checkpoint_table(spark, groups, "passage-groups")
        met = groups.groupBy("inner").agg(
            F.sum("weight").alias("n"), F.min("_id").alias("owner"), (F.min("outer") != F.max("outer")).alias("differ")
        )
        met = checkpoint_table(spark, met.filter("n > 1").drop("n"), "passage-met")
        found = groups.join(met, "inner")
        alike = found.filter("open and not differ")
        if kind.earlier:
            alike = alike.filter("owner < _id")
        runs = runs.unionByName(alike.select("_id", "start", "windows"))
        ends = found.filter("differ")
    runs = runs.groupBy("_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    cut = checkpoint_table(spark, cut_texts(held.join(runs, "_id"), kind), "passage-cuts")
    return base.select("_id", "n_tokens", "kept_sha256").join(cut, "_id", "left").select(
        F.col("_id").alias(id_col),
        "n_tokens",
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("cut_sha256", "kept_sha256").alias("kept_sha256"),
    )


def removed(spans: str):
    """Number of tokens in the spans."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = repeated_passages(spark, read_table(spark, data_dir, "documents"), BYTE_PASSAGES)
    return found.select(
        "doc_id",
        F.col("n_tokens").alias("n_bytes"),
        removed("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        "kept_sha256",
        "spans",
    )


def document_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document holds."""
    found = repeated_passages(spark, read_table(spark, data_dir, "documents"), WORD_PASSAGES)
    return found.select(
        "doc_id", F.col("n_tokens").alias("n_words"), removed("spans").alias("n_removed"), "kept_sha256", "spans"
    )
