"""Byte-level BPE encoding and decoding with a public vocabulary, as padded NumPy matrices.

Texts are split by the vocabulary's pattern, and each distinct piece is encoded once per task.
Pieces of like length form the rows of one matrix of token ids. In every round each row merges its
leftmost pair of lowest rank, found by a hashed pair lookup; finished rows leave the matrix. The few
pieces beyond ``LONGEST_ROW`` bytes use a priority queue, whose time does not grow with the square of
their length.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.batches import lists, text_runs
from matchframe.sources.tables import read_table

#: How the vocabulary files split texts into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters only, which the standard library splits faster.
ASCII_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"""
)
VOCABULARY = "byte_bpe_50k.tiktoken"
LONGEST_ROW = 256
#: Bytes of learned pieces that a process keeps, with what Python adds to each.
CACHE_BYTES = 32_000_000
PIECE_OVERHEAD = 200
#: Bytes of text that are encoded before their ids are handed on.
STEP_BYTES = 1_000_000
NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairCoder:
    """Encodes and decodes by a rank table that holds all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.split, self.split_ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._fill(np.array(list(pairs), dtype=np.uint64), np.array(list(pairs.values()), dtype=np.int32))
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_starts = np.concatenate([[0], np.cumsum(self.token_sizes)])[:-1]
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.cache: dict[str, bytes] = {}  # of 32-bit ids
        self.cached = 0

    def _fill(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing: a key lies in the first free slot from its hash on."""
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.slots = np.full(1 << self.bits, np.uint64(2**64 - 1))
        self.slot_ranks = np.full(1 << self.bits, NONE)
        place, left = self._home(keys), np.arange(len(keys))
        while len(left):
            free = self.slots[place] == np.uint64(2**64 - 1)
            _, first = np.unique(np.where(free, place, -1 - np.arange(len(place))), return_index=True)
            first = first[free[first]]
            self.slots[place[first]] = keys[left[first]]
            self.slot_ranks[place[first]] = ranks[left[first]]
            rest = np.ones(len(left), dtype=bool)
            rest[first] = False
            left, place = left[rest], (place[rest] + 1) & (len(self.slots) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of ids merges into, or ``NONE``; id -1 is padding."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        flat = keys.ravel()
        place = self._home(flat)
        out = np.full(len(flat), NONE)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        while len(open_):
            at = place[open_]
            held = self.slots[at]
            hit = held == flat[open_]
            out[open_[hit]] = self.slot_ranks[at[hit]]
            open_ = open_[~hit & (held != np.uint64(2**64 - 1))]
            place[open_] = (place[open_] + 1) & (len(self.slots) - 1)
        return out.reshape(left.shape)

    def merge_rows(self, ids: np.ndarray) -> list[bytes]:
        """Token ids of each row of byte ids, padded with -1 at the end, as 32-bit numbers."""
        done = [b""] * len(ids)
        rows = np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            over = best == NONE
            if over.any():
                ended = ids[over]
                data, ends = ended[ended >= 0].tobytes(), 4 * np.cumsum((ended >= 0).sum(axis=1))
                for row, start, end in zip(rows[over].tolist(), [0, *ends.tolist()], ends.tolist()):
                    done[row] = data[start:end]
            live = ~over
            rows, ids, at, best = rows[live], ids[live], at[live], best[live]
            if not len(rows):
                break
            # the merged id takes the left place; all ids after the right one move up
            n, width = np.arange(len(rows)), ids.shape[1]
            from_ = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
            ids = np.take_along_axis(ids, from_, axis=1)
            ids[n, at] = best
            ranks = np.take_along_axis(ranks[live], np.minimum(from_[:, :-1], width - 2), axis=1)
            right = at < width - 2
            ranks[n[right], at[right]] = self.pair_ranks(ids[n[right], at[right]], ids[n[right], at[right] + 1])
            left = at > 0
            ranks[n[left], at[left] - 1] = self.pair_ranks(ids[n[left], at[left] - 1], ids[n[left], at[left]])
        return done

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, through a priority queue of pairs."""
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.pair_ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        queue = [(rank, k) for k, rank in enumerate(first) if rank != NONE]
        heapq.heapify(queue)
        rank_at = [*first, NONE]

        def look(k: int) -> None:
            if k < 0:
                return
            n = after[k]
            rank_at[k] = int(self.pair_ranks(np.array([ids[k]]), np.array([ids[n]]))[0]) if n < len(ids) else int(NONE)
            if rank_at[k] != NONE:
                heapq.heappush(queue, (rank_at[k], k))

        while queue:
            rank, k = heapq.heappop(queue)
            if ids[k] < 0 or rank_at[k] != rank:
                continue
            gone = after[k]
            ids[k], ids[gone] = rank, -1
            after[k] = after[gone]
            if after[k] < len(ids):
                before[after[k]] = k
            look(k)
            look(before[k])
        return [x for x in ids if x >= 0]

    def learn(self, pieces: set[str]) -> None:
        """Encode and cache new pieces, grouped into matrices by length."""
        texts = list(pieces)
        data = [p.encode() for p in texts]
        self.cached += 5 * sum(map(len, data)) + PIECE_OVERHEAD * len(data)
        sizes = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        order = np.argsort(sizes, kind="stable")
        sizes, k = sizes[order], 0
        while k < len(order) and sizes[k] <= LONGEST_ROW:
            # one matrix: rows up to a quarter longer than the first, at most two million cells
            end = min(int(np.searchsorted(sizes, sizes[k] * 5 // 4, side="right")), k + 2_000_000 // int(sizes[k] + 2))
            rows, width = order[k:end].tolist(), int(sizes[end - 1])
            cells = np.full((end - k, width), -1, dtype=np.int32)
            joined = np.frombuffer(b"".join([data[r] for r in rows]), dtype=np.uint8)
            cells[np.arange(width) < sizes[k:end, None]] = self.byte_ids[joined]
            self.cache.update(zip([texts[r] for r in rows], self.merge_rows(cells), strict=True))
            k = end
        for r in order[k:].tolist():
            self.cache[texts[r]] = np.array(self.merge_long(data[r]), dtype=np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        held = [(self.split_ascii if text.isascii() else self.split)(text) for text in texts]
        if self.cached > CACHE_BYTES:
            self.cache.clear()
            self.cached = 0
        self.learn(set(chain.from_iterable(held)).difference(self.cache))
        get = self.cache.__getitem__
        return [np.frombuffer(b"".join(map(get, pieces)), dtype=np.int32) for pieces in held]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        sizes = self.token_sizes[ids]
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.token_starts[ids] - ends + sizes, sizes)
        return self.token_bytes[place].tobytes()


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``token_ids``. The driver reads the vocabulary file and sends out its pair table.

    A null text has no tokens, like an empty one. A column already named ``token_ids`` is replaced.
    """
    shared = spark.sparkContext.broadcast(PairCoder(read_ranks(vocabulary)))
    kept = docs.drop("token_ids")
    schema = kept.withColumn("token_ids", F.array().cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in batches:
            place = batch.schema.get_field_index(text_col)
            for row, _, at in text_runs(batch.column(place), STEP_BYTES):
                part = batch.slice(row, len(at) - 1)
                ids = coder.encode([t or "" for t in part.column(place).to_pylist()])
                counts = np.array([len(x) for x in ids], dtype=np.int64)
                tokens = lists(np.concatenate([np.zeros(0, np.int32), *ids]), counts, pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, tokens], names=[*part.schema.names, "token_ids"])

    return kept.mapInArrow(encode, schema)


def decode_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` and ``decoded``, the bytes of each row's token ids; null ids give none.

    A column already named ``decoded`` is replaced.
    """
    shared = spark.sparkContext.broadcast(PairCoder(read_ranks(vocabulary)))
    kept = docs.drop("decoded")
    schema = kept.withColumn("decoded", F.lit(b"")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids_col))
            column = column.fill_null([]) if column.null_count else column
            flat, at = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            data = [coder.decode(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(data, type=pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return kept.mapInArrow(decode, schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file in ``folder``, else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_texts(spark, docs, vocabulary_path()).drop("text")
    return decode_tokens(spark, coded, vocabulary_path()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
