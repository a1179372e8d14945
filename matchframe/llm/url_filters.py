"""Allow and block rules for addresses, from lists of any size.

A rule has a host and the start of a path. It fits its host, all subdomains, and every path that starts
like it. The listed rules are hashed into a blocked Bloom filter, where all bits of an entry lie in one
block of 512. Every task tests the parts of its addresses against it, hosts first, so that most addresses
of a long list end there. Only possible hits are joined with the list itself, which removes false ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchframe.llm.batches import BASE, BYTE_NUMBERS, mixed, powers, text_runs
from matchframe.session import checkpoint_table
from matchframe.sources.tables import read_table

BITS_PER_ENTRY = 16
PROBES = 6
WORDS = 8  # of 64 bits in a block
#: Blocks of the largest filter (64 MB). A longer list lets more false hits through to the join.
MOST_BLOCKS = 1 << 20
#: Lists up to this number of rules are sent to every task for the join.
BROADCAST_RULES = 200_000
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, start of the path, and verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, and then up to ``?``, ``#`` or the end.

    Letters A to Z of the host become lower case. Both are empty for null and for text without ``://``.
    """
    place = F.locate("://", url)
    rest = F.when(place > 0, F.substr(url, place + 3)).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


class BlockedBloomFilter:
    """Bits of hashed entries; every entry sets ``PROBES`` bits of one block."""

    def __init__(self, entries: int) -> None:
        wanted = max(1, entries * BITS_PER_ENTRY // (64 * WORDS))
        self.words = np.zeros((min(MOST_BLOCKS, 1 << int(wanted - 1).bit_length()), WORDS), dtype=np.uint64)

    def block(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.words) - 1)).astype(np.int64)

    @staticmethod
    def bits(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word and bit in its block of every probe."""
        spread = mixed(hashes)
        for k in range(PROBES):
            place = (spread >> np.uint64(9 * k)) & np.uint64(64 * WORDS - 1)
            yield (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False for hashes that were certainly not entered."""
        block, hit = self.block(hashes), np.ones(len(hashes), dtype=bool)
        for word, bit in self.bits(hashes):
            hit &= (self.words[block, word] & bit) != 0
        return hit


def part_hasher(flat: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the parts of ``flat`` between starts and ends, alike for equal bytes."""
    sums = np.zeros(len(flat) + 1, dtype=np.uint64)
    np.cumsum(BYTE_NUMBERS[flat] * powers(len(flat)), out=sums[1:])
    back = np.full(len(flat) + 1, INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return lambda start, end: mixed((sums[end] - sums[start]) * back[start])


def _pair(host: np.ndarray, path: np.ndarray) -> np.ndarray:
    return mixed(host * np.uint64(3) + path)


def build_filter(rules: DataFrame, entries: int) -> BlockedBloomFilter:
    """The filter over every rule's host and every rule. Blocks are put together by Spark, not by one task."""
    bloom = BlockedBloomFilter(2 * entries)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = (
                np.concatenate([np.zeros(0, np.uint64), *[part_hasher(flat)(at[:-1], at[1:]) for _, flat, at in text_runs(column)]])
                for column in batch.columns
            )
            hashes = np.concatenate([hosts, _pair(hosts, paths)])
            words = np.zeros((len(hashes), WORDS), dtype=np.uint64)
            for word, bit in bloom.bits(hashes):
                words[np.arange(len(hashes)), word] |= bit
            columns = [pa.array(bloom.block(hashes)), *[pa.array(words[:, k].view(np.int64)) for k in range(WORDS)]]
            yield pa.RecordBatch.from_arrays(columns, names=["block", *names])

    names = [f"w{k}" for k in range(WORDS)]
    placed = rules.select("host", "path").mapInArrow(place, ", ".join(f"{name} bigint" for name in ["block", *names]))
    for row in placed.groupBy("block").agg(*[F.bit_or(name).alias(name) for name in names]).toLocalIterator():
        bloom.words[row[0]] = np.array(row[1:], dtype=np.int64).view(np.uint64)
    return bloom


def possible_rules(urls: DataFrame, shared) -> DataFrame:
    """``urls`` with ``_hits``: lengths in bytes of the host and path of every rule that may fit."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom, host_sizes, path_sizes = shared.value
        for batch in batches:
            hits = [[] for _ in range(batch.num_rows)]
            hosts, paths = (batch.column(batch.schema.get_field_index(name)) for name in ("host", "path"))
            for row, flat, at in text_runs(hosts):
                hash_host, ends = part_hasher(flat), at[1:]
                _, path_flat, path_at = next(text_runs(paths.slice(row, len(ends)), most=2**62))
                hash_path = part_hasher(path_flat)
                for host_size in host_sizes:
                    start = ends - host_size
                    fits = np.flatnonzero(start >= at[:-1])
                    fits = fits[(start[fits] == at[fits]) | (flat[start[fits] - 1] == ord("."))]
                    hashes = hash_host(start[fits], ends[fits])
                    held = bloom.may_hold(hashes)
                    fits, hashes = fits[held], hashes[held]
                    for path_size in path_sizes if len(fits) else ():
                        long = path_at[fits + 1] - path_at[fits] >= path_size
                        begin = path_at[fits[long]]
                        both = _pair(hashes[long], hash_path(begin, begin + path_size))
                        for k in fits[long][bloom.may_hold(both)].tolist():
                            hits[row + k].append({"host_size": host_size, "path_size": path_size})
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(hits, type=pa.list_(pa.struct([("host_size", pa.int32()), ("path_size", pa.int32())])))],
                names=[*batch.schema.names, "_hits"],
            )

    size = T.StructType([T.StructField("host_size", T.IntegerType()), T.StructField("path_size", T.IntegerType())])
    return urls.mapInArrow(test, T.StructType([*urls.schema, T.StructField("_hits", T.ArrayType(size))]))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """All columns of ``pages``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (the start of a path) and ``verdict``. Of all that fit, the longest in characters wins,
    then the one with the longer host; ``rule`` is its host and path. An address without a rule isn't listed:
    its ``rule`` is null and its verdict is ``default``. The same goes for null, empty and unreadable addresses.
    Of several rules with one host and path, the one with the greatest verdict text counts. Rules with a null host or
    path are ignored. Columns of ``pages`` named like the new ones are replaced. Pass only the columns that are
    needed, since every row moves once.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict", "_row", "_hits")
    kept = urls.columns
    listed = rules.dropna(subset=["host", "path"]).withColumn("host", F.translate("host", UPPER, LOWER))
    listed = checkpoint_table(spark, listed.groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "url-rules")
    entries = listed.count()
    sizes = [[row[0] for row in listed.select(F.octet_length(name)).distinct().collect()] for name in ("host", "path")]
    shared = spark.sparkContext.broadcast((build_filter(listed, entries), *map(sorted, sizes)))

    tested = possible_rules(urls.withColumn("_row", F.monotonically_increasing_id()), shared)
    hits = tested.select("*", F.explode_outer("_hits").alias("_hit")).drop("_hits")
    binary_host, binary_path = F.encode("host", "UTF-8"), F.encode("path", "UTF-8")
    part_host = F.substring(binary_host, F.octet_length("host") - F.col("_hit.host_size") + 1, F.col("_hit.host_size"))
    part_path = F.substring(binary_path, F.lit(1), F.col("_hit.path_size"))
    hits = hits.withColumns({"_host": F.decode(part_host, "UTF-8"), "_path": F.decode(part_path, "UTF-8")})
    known = listed.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"))
    joined = hits.join(F.broadcast(known) if entries <= BROADCAST_RULES else known, ["_host", "_path"], "left")
    rule = F.concat("_host", "_path")
    found = F.when(F.col("_verdict").isNotNull(), F.struct(F.length(rule).alias("size"), F.length("_host"), rule.alias("rule"), F.col("_verdict").alias("verdict")))
    judged = joined.groupBy("_row").agg(F.first(F.struct(*kept)).alias("_kept"), F.max(found).alias("_found"))
    return judged.select("_kept.*", F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of each page is allowed by ``SITE_RULES``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(spark, pages, rules).drop("url")
