"""Near-duplicate documents through SetSketch registers.

A document is the set of its distinct five-word shingles. Each of ``BANDS * ROWS`` registers holds the
smallest hash of the set on an exponential scale, truncated to 16 bits; registers of a union are the
register-wise maxima, so sketches merge. Documents that agree on all registers of a band are
candidates. The likelihood of the registers that are larger, smaller and equal, with both set sizes
known, estimates the similarity, and pairs that pass are confirmed on their full sets.

Hot groups stay cheap. Documents with equal sets form one class and enter the search once. In a
bucket not all pairs are compared. First every member meets one hub, the document that collides most
often and so lies nearest to the middle of its group. Members that are then connected, over whatever
links, need no further comparison. What is left are strays outside the largest component of their
bucket. They meet a growing number of hubs until few comparisons are left for each member, and then
all documents of other components with which they share one of their rarest shingles. Linked
documents always share one, near misses around a common text do not. In the end every pair of a bucket
is compared, already connected, or ruled out.

Documents that merely share a passage also meet in buckets. Before any text is moved, most are told
apart by set sizes, by the number of shingles that no other candidate has, and by the lowest bit of
each register, which differs in half of all registers that disagree. No candidate that could be
linked is dropped.

With 50 bands of 5 registers a pair at similarity 0.75 is missed with probability 2e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.batches import mixed, text_buffers, text_runs, word_hashes
from matchframe.llm.components import components
from matchframe.session import checkpoint_table
from matchframe.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 50, 5
SPACING = 1.001
#: Estimates this far below the threshold are still confirmed: over five standard errors.
MARGIN = 0.15
#: All strays are compared at once if that makes at most so many comparisons of bits for each member of a bucket.
COMPARISONS_PER_ROW = 1000
#: Bytes of text whose shingles are held at once, beside a single longer text.
PIECE = 1_000_000
BITS = ["bits_0", "bits_1", "bits_2", "bits_3"]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TURNS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_ORDER = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def shingle_sets(flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, end to end, and the count per text.

    Letters A to Z are lower-cased. A text with fewer than five words has its whole sequence as one.
    """
    words, _, _, words_at = word_hashes(_LOWER[flat], at)
    spread = max(0, len(words) - SHINGLE_WORDS + 1)
    all_ = np.zeros(spread, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        all_ += words[k : k + spread] * _ORDER[k]
    all_ = mixed(all_)
    sets = []
    for a, b in zip(words_at[:-1].tolist(), words_at[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(all_[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            sets.append(mixed((words[a:b] * _ORDER[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    counts = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), counts


def registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Register rows of non-empty sets given end to end."""
    starts = np.cumsum(counts) - counts
    out = np.empty((len(counts), len(_TURNS)), dtype=np.uint16)
    for k, turn in enumerate(_TURNS):
        least = np.minimum.reduceat((hashes ^ (turn >> np.uint64(7))) * turn, starts)
        out[:, k] = (np.log(2.0**64) - np.log(least.astype(np.float64) + 1)) / np.log(SPACING)
    return out


def joint_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of register rows with known set sizes."""
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - larger - smaller
    grid = np.linspace(0.01, 1, 100)
    share = (1 + grid) / (n_a + n_b)[:, None]  # one over the size of the union
    log = lambda p: np.log(np.maximum(p, 1e-4))
    fit = larger * log(1 - n_b[:, None] * share) + smaller * log(1 - n_a[:, None] * share) + equal * log(grid)
    return grid[fit.argmax(axis=1)]


def sketch_texts(docs: DataFrame) -> DataFrame:
    """From (_id, _text): _id, n_shingles, two hashes of the set, its registers (null if empty) and their lowest bits."""
    schema = "_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary, " + ", ".join(f"{b} bigint" for b in BITS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, flat, at in text_runs(batch.column(1), PIECE // 2):
                hashes, counts = shingle_sets(flat, at)
                some = counts > 0
                sums = np.zeros((2, len(counts)), dtype=np.uint64)
                data = np.full(len(counts), None, dtype=object)
                bits = np.zeros((len(counts), 8 * len(BITS)), dtype=np.uint8)
                if some.any():
                    starts = (np.cumsum(counts) - counts)[some]
                    sums[0, some] = np.add.reduceat(hashes, starts)
                    sums[1, some] = np.add.reduceat(mixed(hashes), starts)
                    rows = registers(hashes, counts[some])
                    data[some] = [r.tobytes() for r in rows]
                    bits[some, : (rows.shape[1] + 7) // 8] = np.packbits((rows & 1).astype(np.uint8), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(counts)),
                        pa.array(counts),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        pa.array(data.tolist(), type=pa.binary()),
                        *[pa.array(b) for b in np.ascontiguousarray(bits.view(np.int64).T)],
                    ],
                    names=["_id", "n_shingles", "set_a", "set_b", "registers", *BITS],
                )

    return docs.mapInArrow(sketch, schema)


def document_shingles(texts: DataFrame) -> DataFrame:
    """From (_id, _text): _id and ``hash``, a row for each distinct shingle."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, flat, at in text_runs(batch.column(1), PIECE // 2):
                hashes, counts = shingle_sets(flat, at)
                owners = batch.column(0).take(pa.array(np.repeat(np.arange(row, row + len(counts)), counts)))
                yield pa.RecordBatch.from_arrays([owners, pa.array(hashes.view(np.int64))], names=["_id", "hash"])

    return texts.select("_id", "_text").mapInArrow(shingles, "_id bigint, hash bigint")


def lone_counts(texts: DataFrame) -> DataFrame:
    """From (_id, _text): _id and ``n_lone``, how many shingles no other document of ``texts`` has."""
    lone = document_shingles(texts).groupBy("hash").agg(F.min("_id").alias("_id"), F.max("_id").alias("last")).filter("_id = last")
    return lone.groupBy("_id").agg(F.count(F.lit(1)).alias("n_lone"))


def distinct_sets(ids: pa.Array, texts: pa.Array, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle sets of the texts at ``rows``, each document's once, and where the set of each row starts and ends."""
    _, first, own = np.unique(ids.to_numpy()[rows], return_index=True, return_inverse=True)
    hashes, counts = shingle_sets(*text_buffers(texts.take(pa.array(rows[first]))))
    ends = np.cumsum(counts)
    return hashes, np.stack([ends - counts, ends], axis=1)[own]


def confirm_pairs(pairs: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) whose sets share ``least_percent`` of their union; needs text, n and r of both."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = dict(zip(batch.schema.names, batch.columns, strict=True))
            n_a, n_b = column["n_a"].to_numpy(), column["n_b"].to_numpy()
            r_a, r_b = (text_buffers(column[c])[0].view(np.uint16).reshape(-1, len(_TURNS)) for c in ("r_a", "r_b"))
            near = np.flatnonzero(joint_similarity(r_a, r_b, n_a, n_b) >= least_percent / 100 - MARGIN)
            linked = np.zeros(batch.num_rows, dtype=bool)
            size = pc.add(pc.binary_length(column["t_a"]), pc.binary_length(column["t_b"])).to_numpy()[near]
            for rows in np.split(near, np.flatnonzero(np.diff(np.cumsum(size) // PIECE)) + 1):
                x, x_at = distinct_sets(column["a"], column["t_a"], rows)
                y, y_at = distinct_sets(column["b"], column["t_b"], rows)
                for row, (i, j), (k, m) in zip(rows, x_at, y_at, strict=True):
                    shared = len(np.intersect1d(x[i:j], y[k:m], assume_unique=True))
                    linked[row] = 100 * shared >= least_percent * (j - i + m - k - shared)
            yield pa.RecordBatch.from_arrays([column["a"], column["b"]], names=["a", "b"]).filter(pa.array(linked))

    return pairs.mapInArrow(confirm, "a bigint, b bigint")


def may_be_linked(least_percent: int):
    """Whether a pair can reach the similarity, by its set sizes (n_shingles, n_b), the shingles that
    others have too (n_held, held_b) and the lowest bits of both.

    The bound on differing bits lies six standard errors above what ``least_percent`` gives.
    """
    share = (1 - least_percent / 100) / 2
    most = int(len(_TURNS) * share + 6 * (len(_TURNS) * share * (1 - share)) ** 0.5 + 1)
    differ = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"{b}_b"))) for b in BITS), F.lit(0))
    shared = F.least("n_held", "held_b")  # at most
    return (shared * 100 >= (F.col("n_shingles") + F.col("n_b") - shared) * least_percent) & (differ <= most)


def stray_pairs(spark: SparkSession, texts: DataFrame, members: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (a, b) of a stray and a member of another component that can reach the similarity.

    Linked documents share so many shingles that one of them is among the rarest of the stray. Near
    misses around a common text share only the frequent ones, so they never become pairs.
    """
    facts = ["component", "n_shingles", "n_held", *BITS]
    open_ = members.groupBy("_id", *facts).agg(F.max("stray").alias("stray"))
    open_ = checkpoint_table(spark, open_, "stray-facts")
    held = checkpoint_table(spark, document_shingles(texts.join(open_.select("_id"), "_id", "left_semi")), "stray-shingles")
    holders = held.groupBy("hash").agg(F.count(F.lit(1)).alias("holders"))
    by_rarity = Window.partitionBy("_id").orderBy("holders", "hash")
    rare = held.join(open_.filter("stray").select("_id", "n_shingles"), "_id").join(holders, "hash")
    rare = rare.withColumn("after", F.col("n_shingles") - F.row_number().over(by_rarity) + 1)
    rare = rare.filter((F.col("after") * 100 >= F.col("n_shingles") * least_percent) & (F.col("holders") > 1))
    rare = rare.select("hash", "_id", "after").join(open_.drop("stray"), "_id")
    other = held.join(open_, "_id").select(
        "hash", F.col("_id").alias("b"), F.col("component").alias("of_b"), F.col("n_shingles").alias("n_b"), F.col("n_held").alias("held_b"),
        F.col("stray").alias("stray_b"), *[F.col(b).alias(f"{b}_b") for b in BITS],
    )
    # all shared shingles come at or after the first one, and there must be enough of them
    enough = F.col("after") * (100 + least_percent) >= (F.col("n_shingles") + F.col("n_b")) * least_percent
    pairs = rare.join(other, "hash").filter((F.col("component") != F.col("of_b")) & enough & may_be_linked(least_percent))
    return pairs.filter("not stray_b or _id < b").select(F.col("_id").alias("a"), "b").distinct()


def linked_sets(spark: SparkSession, texts: DataFrame, sketches: DataFrame, least_percent: int) -> DataFrame:
    """``node`` and ``component`` of the linked documents among ``sketches``, which have distinct sets."""
    band = lambda k: F.xxhash64(k, F.substring("registers", k * 2 * ROWS + 1, F.lit(2 * ROWS)))
    keys = sketches.select("_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = checkpoint_table(spark, keys.join(shared, "key"), "band-members")
    middle = checkpoint_table(spark, members.groupBy("_id").agg(F.sum("n").alias("met")), "band-meetings")
    involved = texts.join(middle.select("_id"), "_id", "left_semi")
    known = checkpoint_table(spark, involved.join(sketches.select("_id", "n_shingles", "registers"), "_id"), "band-texts")
    side = lambda s: known.select(
        F.col("_id").alias(s), F.col("_text").alias(f"t_{s}"), F.col("n_shingles").alias(f"n_{s}"), F.col("registers").alias(f"r_{s}")
    )
    held = F.col("n_shingles") - F.coalesce("n_lone", F.lit(0))
    able = middle.join(sketches.select("_id", "n_shingles", *BITS), "_id").join(lone_counts(known), "_id", "left")
    able = able.withColumn("n_held", held).drop("n_lone").filter(F.col("n_held") * 100 >= F.col("n_shingles") * least_percent)
    members = members.drop("n").join(able, "_id").withColumns({"component": F.col("_id"), "stray": F.lit(True)})
    members = checkpoint_table(spark, members, "band-open")
    found = spark.createDataFrame([], "node bigint, component bigint")
    hubs, last = 1, False
    while not members.isEmpty():
        if last:
            pairs = stray_pairs(spark, known, members, least_percent)
        else:
            by_middle = Window.partitionBy("key").orderBy(F.desc("met"), "_id")
            chosen = members.filter("stray").withColumn("place", F.row_number().over(by_middle)).filter(F.col("place") <= hubs)
            chosen = checkpoint_table(spark, chosen.drop("place"), "band-hubs")
            other = chosen.select(
                "key", F.col("_id").alias("b"), F.col("component").alias("of_b"), F.col("n_shingles").alias("n_b"),
                F.col("n_held").alias("held_b"), *[F.col(b).alias(f"{b}_b") for b in BITS],
            )
            pairs = members.join(other, "key").filter((F.col("component") != F.col("of_b")) & may_be_linked(least_percent))
            pairs = pairs.select(F.col("_id").alias("a"), "b").distinct()
        links = confirm_pairs(pairs.join(side("a"), "a").join(side("b"), "b"), least_percent)
        links = links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
        found = checkpoint_table(spark, components(spark, links), "near-components")
        if last:
            break
        # a hub has met its whole bucket and leaves it; buckets within one component are done
        left = members.join(chosen.select("key", "_id"), ["key", "_id"], "left_anti").drop("component", "stray")
        left = left.join(found.withColumnRenamed("node", "_id"), "_id", "left")
        left = checkpoint_table(spark, left.withColumn("component", F.coalesce("component", "_id")), "band-left")
        parts = left.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("key")
        parts = parts.agg(
            F.max(F.struct("size", "component"))["component"].alias("largest"), F.sum("size").alias("n"), F.count(F.lit(1)).alias("parts")
        )
        members = left.join(parts.filter("parts > 1"), "key").withColumn("stray", F.col("component") != F.col("largest"))
        members = checkpoint_table(spark, members.drop("largest", "parts"), "band-open")
        work = members.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("stray"), F.col("n"))).alias("pairs")).first()
        last = (work["pairs"] or 0) <= COMPARISONS_PER_ROW * work["rows"]
        members = members.drop("n")
        hubs *= 4
    return found


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_percent: int = 75
) -> DataFrame:
    """One row per input row: the id, n_shingles, component_id (the smallest id among all documents
    reachable over links) and kept (whether that is the document itself).

    Documents are linked if they share at least ``least_percent`` percent of their joint shingles.
    Ids are whole numbers and should be unique; rows that repeat an id share one component. A text
    without words, or a null one, is linked with nothing. A row with a null id has a null component and
    is kept. Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"))
    sketches = checkpoint_table(spark, sketch_texts(texts), "set-sketches")
    filled = sketches.filter("_id is not null and n_shingles > 0")
    classes = checkpoint_table(
        spark, filled.groupBy("set_a", "set_b").agg(F.min("_id").alias("first")), "set-classes"
    )
    single = filled.join(classes.select("set_a", "set_b", F.col("first").alias("_id")), ["set_a", "set_b", "_id"], "left_semi")
    found = linked_sets(spark, texts, single.dropDuplicates(["_id"]), least_percent)
    labels = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component")
    )
    labels = checkpoint_table(spark, labels, "set-labels")
    group = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("_id"))
    return (
        sketches.select("_id", "n_shingles", "set_a", "set_b")
        .join(labels, ["set_a", "set_b"], "left")
        .select(F.col("_id").alias(id_col), "n_shingles", F.when(F.col("_id").isNotNull(), group).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, of which the one with the smallest id is kept."""
    return near_duplicate_groups(spark, read_table(spark, data_dir, "documents"))
