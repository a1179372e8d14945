"""The best documents for each query text, by term weights and document length.

Documents become posting lists of the queries' terms, kept as one array per shard of documents. A sparse
table over that array answers which posting of a list has the greatest impact between two documents.
For each query the search holds intervals of documents, ordered by the sum of those greatest impacts,
which no document inside can exceed. It opens the best interval, scores the document with the greatest
single impact and splits the interval there. It ends when no interval can reach the documents found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.batches import lists, text_buffers, text_runs, word_hashes
from matchframe.session import checkpoint_table
from matchframe.sources.tables import read_table

#: A term is a longest run of ASCII letters and digits and of all characters beyond ASCII.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: Postings of one shard, which take about 70 bytes each with the sparse table.
SHARD_POSTINGS = 1_000_000
#: Intervals with fewer postings are scored whole.
SHORT_INTERVAL = 2_000
#: Characters of query text that are searched in one pass over the documents.
BLOCK_CHARS = 20_000_000
POSTINGS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"


def term_hashes(flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, and the number of terms before each text."""
    hashes, _, _, before = word_hashes(LOWER[flat], at, GAPS)
    return hashes, before


class Queries:
    """Distinct terms of a block of query texts, and each query's terms with their number of repeats."""

    def __init__(self, texts: list[str | None]) -> None:
        hashes, before = term_hashes(*text_buffers(pa.array(texts, type=pa.string())))
        self.vocabulary, places = np.unique(hashes, return_inverse=True)
        held = [np.unique(places[a:b], return_counts=True) for a, b in zip(before[:-1], before[1:], strict=True)]
        self.terms = [terms for terms, _ in held]
        self.repeats = [repeats for _, repeats in held]


def term_counts(docs: DataFrame, vocabulary) -> DataFrame:
    """Per document its number of terms, and the broadcast ``vocabulary``'s terms in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for row, flat, at in text_runs(batch.column(1)):
                hashes, before = term_hashes(flat, at)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = np.flatnonzero(known[place] == hashes)
                texts = np.searchsorted(before, hit, side="right") - 1
                keys, counts = np.unique(texts * len(known) + place[hit], return_counts=True)
                sizes = np.bincount(keys // len(known), minlength=len(at) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(at) - 1),
                        pa.array(np.diff(before), type=pa.int64()),
                        lists((keys % len(known)).astype(np.int32), sizes, pa.int32()),
                        lists(counts.astype(np.int32), sizes, pa.int32()),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(count, POSTINGS)


def document_frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each of the vocabulary's ``size`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "df"])

    out = np.zeros(size, dtype=np.int64)
    counted = postings.select("terms").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))
    for term, df in counted.collect():
        out[term] = df
    return out


class Best:
    """The ``k`` best (score, smallest id) pairs seen so far."""

    def __init__(self, k: int) -> None:
        self.k, self.held = k, []

    def offer(self, score: int, doc: int) -> None:
        if len(self.held) < self.k:
            heapq.heappush(self.held, (score, -doc))
        elif (score, -doc) > self.held[0]:
            heapq.heapreplace(self.held, (score, -doc))

    def beaten(self, bound: int, least_doc: int) -> bool:
        """Whether no document from ``least_doc`` on with at most ``bound`` points can enter."""
        return bound <= 0 or (len(self.held) == self.k and (bound, -least_doc) <= self.held[0])


class Shard:
    """Posting lists of some documents, and the place of the greatest impact in any part of a list."""

    def __init__(self, docs: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int) -> None:
        by_id = np.argsort(docs, kind="stable")
        self.docs, rank = docs[by_id], np.empty(len(docs), dtype=np.int64)
        rank[by_id] = np.arange(len(docs))
        keys = terms.astype(np.int64) * len(docs) + rank[rows]
        order = np.argsort(keys)
        self.keys, self.impacts = keys[order], impacts[order]
        self.starts = np.searchsorted(self.keys, np.arange(size + 1) * len(docs))
        longest = int(np.diff(self.starts).max(initial=1))
        self.best = np.empty((max(1, longest.bit_length()), len(keys)), dtype=np.int32)
        self.best[0] = np.arange(len(keys))
        for level in range(1, len(self.best)):
            half = 1 << (level - 1)
            self.best[level] = self.best[level - 1]
            left, right = self.best[level - 1, :-half], self.best[level - 1, half:]
            self.best[level, :-half] = np.where(self.impacts[right] > self.impacts[left], right, left)
        self.levels = np.frexp(np.arange(longest + 1))[1] - 1

    def search(self, terms: np.ndarray, repeats: np.ndarray, found: Best) -> None:
        """Offer every document to ``found`` that could belong to the best for a query."""
        n, queue = len(self.docs), []

        def add(first: int, terms: np.ndarray, repeats: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            """Bound the documents from number ``first`` on whose postings lie between ``low`` and ``high``."""
            some = low < high
            if not some.all():
                terms, repeats, low, high = terms[some], repeats[some], low[some], high[some]
            if not len(terms):
                return
            level = self.levels[high - low]
            left, right = self.best[level, low], self.best[level, high - (1 << level)]
            gain_left, gain_right = self.impacts[left], self.impacts[right]
            gains = np.maximum(gain_left, gain_right) * repeats
            bound = int(gains.sum())
            if not found.beaten(bound, int(self.docs[first])):
                k = int(gains.argmax())
                split = left[k] if gain_left[k] >= gain_right[k] else right[k]
                heapq.heappush(queue, (-bound, first, int(self.keys[split]) - int(terms[k]) * n, terms, repeats, low, high))

        add(0, terms, repeats, self.starts[terms], self.starts[terms + 1])
        while queue:
            bound, first, split, terms, repeats, low, high = heapq.heappop(queue)
            if found.beaten(-bound, int(self.docs[first])):
                continue
            sizes = high - low
            total = int(sizes.sum())
            if total <= SHORT_INTERVAL:
                self.score_all(terms, repeats, low, sizes, total, found)
                continue
            wanted = terms * n + split
            at = np.searchsorted(self.keys, wanted)
            held = (at < high) & (self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)
            found.offer(int((self.impacts[at[held]] * repeats[held]).sum()), int(self.docs[split]))
            add(first, terms, repeats, low, at)
            if split + 1 < n:
                add(split + 1, terms, repeats, at + held, high)

    def score_all(self, terms, repeats, low, sizes, total: int, found: Best) -> None:
        """Score all documents of a short interval."""
        at = np.arange(total) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        docs = self.keys[at] - np.repeat(terms * len(self.docs), sizes)
        first = int(docs.min())
        scores = np.zeros(int(docs.max()) - first + 1, dtype=np.int64)
        np.add.at(scores, docs - first, self.impacts[at] * np.repeat(repeats, sizes))
        if len(scores) > found.k:
            least = np.partition(scores, len(scores) - found.k)[len(scores) - found.k]
            picked = np.flatnonzero(scores >= max(1, least))
        else:
            picked = np.flatnonzero(scores)
        for doc in picked.tolist():
            found.offer(int(scores[doc]), int(self.docs[first + doc]))


def _weights(docs: int, df: np.ndarray) -> np.ndarray:
    return np.floor(1000 * np.log((2 * docs + 2) / (2 * df + 1))).astype(np.int64)


def search_block(spark: SparkSession, docs: DataFrame, items: list, k: int) -> DataFrame:
    """The ``k`` best documents of every task for each of ``items``, given as (number, text)."""
    queries = Queries([text for _, text in items])
    size = len(queries.vocabulary)
    if not size:
        return spark.createDataFrame([], "query int, doc_id bigint, score bigint")
    postings = checkpoint_table(spark, term_counts(docs, spark.sparkContext.broadcast(queries.vocabulary)), "postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = _weights(n_docs, document_frequencies(postings, size))
    shared = spark.sparkContext.broadcast(([number for number, _ in items], queries.terms, queries.repeats, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, terms, repeats, weights = shared.value
        found = [Best(k) for _ in numbers]
        for docs, rows, places, counts, n in shards(batches):
            length = 25 + 75 * n * n_docs // n_terms
            impacts = weights[places] * (10**9 * counts // (1000 * counts + 8 * length[rows]))
            shard = Shard(docs, rows, places, impacts, size)
            for best, wanted, times in zip(found, terms, repeats, strict=True):
                shard.search(wanted, times, best)
        out = [(number, -doc, score) for number, best in zip(numbers, found, strict=True) for score, doc in best.held]
        columns = zip(*out, strict=True) if out else ([], [], [])
        kinds = (pa.int32(), pa.int64(), pa.int64())
        arrays = [pa.array(list(column), type=kind) for column, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=["query", "doc_id", "score"])

    return postings.filter("n > 0 AND doc_id IS NOT NULL").mapInArrow(search, "query int, doc_id bigint, score bigint")


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, row of each posting, its term and count, and length of the documents, a shard at a time."""
    held, total = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            held.append(part)
            total += len(part.column(2).flatten())
            if total >= SHARD_POSTINGS:
                yield _joined(held)
                held, total = [], 0
    if total:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(parts).combine_chunks()
    ids, n, terms, counts = (table.column(k).combine_chunks() for k in range(4))
    sizes = np.diff(terms.offsets.to_numpy())
    flat = [column.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for column in (terms, counts)]
    return ids.to_numpy(), np.repeat(np.arange(len(ids)), sizes), *flat, n.to_numpy()


def best_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each item's text.

    With N documents that hold a term, L terms in all of them, n terms in a document and df documents with
    a given term, that term weighs w = floor(1000 ln((2N + 2) / (2 df + 1))). A document's score sums
    w (10^9 tf div (1000 tf + 8 m)) over the item's terms with repeats, where tf counts the term in the document and
    m = 25 + 75 n N div L. Documents without any of the terms are left out; equal scores go by id.

    A null or blank text has no terms. Rows of ``docs`` with one id are ranked as separate documents, those
    with a null id never; they still count in N, L and df. Rows of ``items`` that are equal in id and text
    are one item. Items are searched in blocks of bounded size, each with one pass over the documents.
    """
    items = checkpoint_table(spark, items.select("item_id", "text").distinct().withColumn("_size", F.length("text")), "items")
    chars = items.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    blocks = -(-chars // BLOCK_CHARS) or 1
    answers = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = search_block(spark, docs, [(k, row.text) for k, row in enumerate(rows)], k).join(F.broadcast(ids), "query")
        best = best.withColumn("_block", F.lit(block))
        answers = best if answers is None else answers.unionByName(best)
    order = (F.desc("score"), F.asc("doc_id"))
    # each task sends its best; they are thinned in parts before one task sees those of an item
    part = Window.partitionBy("_block", "query", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    whole = Window.partitionBy("_block", "query").orderBy(*order)
    thinned = answers.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= k)
    return thinned.withColumn("rank", F.row_number().over(whole)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, as a search engine would rank them."""
    return best_documents(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
