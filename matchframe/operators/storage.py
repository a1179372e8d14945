"""Table sinks: partitioned writes with a manifest, upserts by part and insert-if-absent.

Plain Parquet has no MERGE, so every write goes to a new folder; a path that is being read is never
overwritten. Written tables are read back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchframe.operators.prepare import latest_per_key


def write_partitioned(df: DataFrame, path: str, partition_by=("league", "season_id"), fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by league and season, so readers prune to the folders they need.

    Rows are clustered on the partition columns with a rebalance, so each task writes few files
    per folder; adaptive execution splits a folder that holds a large share of the rows over
    several tasks and merges small ones, so one hot league or season never lands in one task.
    """
    cols = list(partition_by)
    df.hint("rebalance", *cols).write.mode("errorifexists").partitionBy(*cols).format(fmt).save(path)


def manifest(df: DataFrame, match_col: str = "match_id", team_col: str = "team_id") -> DataFrame:
    """Row, column, match and team counts of a table, from one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).alias("columns"),
        F.count_distinct(match_col).alias("matches"),
        F.count_distinct(team_col).alias("teams"),
    )


def upsert(current: DataFrame | None, updates: DataFrame, keys, order_col: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Insert, or replace on key conflict; the latest row by ``order_col`` wins.

    Implemented as latest-per-key over the union of the current table and the new rows. Rows of equal
    time have a fixed order (see ``latest_per_key``), so applying the same updates twice, in another
    order or in several batches, gives the same table.
    """
    rows = updates if current is None else current.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(rows, keys, order_col, ties)


#: Batches that a part takes in as files of their own before it is rewritten as a whole.
LAYERS = 16
#: Keys of a batch that every task may hold to pick out the stored rows with them.
PROBE_KEYS = 2_000_000


@dataclass
class KeyedTable:
    """A table with one row per key, stored in parts that take in a batch one by one.

    A hash of the key places each row in one of ``parts`` parts. ``merge`` writes a batch's own rows only, in a
    new folder, as a further layer of the parts that they belong to; stored files stay as they are. Of a key's
    rows in several layers the latest counts, and a part with ``LAYERS`` layers is first rewritten as one. The
    version that ``merge`` returns (schema, number of parts and the folders of every part, as text) takes effect
    once the caller has stored it, so a batch that dies half-way changes nothing.
    """

    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    order_col: str
    ties: tuple[str, ...] = ()
    parts: int = 64

    def read(self, version: str | None, only: list[int] | None = None, among: DataFrame | None = None) -> DataFrame | None:
        """The table of a version, or only some of its parts or the keys ``among`` other rows; None if that holds nothing yet."""
        if version is None:
            return None
        stored = json.loads(version)
        schema = T.StructType.fromJson(stored["schema"])
        layers = {k: _layers(own) for k, own in stored["folders"].items() if only is None or int(k) in only}
        if not layers:
            return self.spark.createDataFrame([], schema) if only is None else None
        single = [f"{own[0]}/_part={k}" for k, own in layers.items() if len(own) == 1]
        several = [f"{folder}/_part={k}" for k, own in layers.items() if len(own) > 1 for folder in own]
        found = [self._with_keys(self.spark.read.schema(schema).parquet(*paths), among) if paths else None for paths in (single, several)]
        if found[1] is not None:
            found[1] = latest_per_key(found[1], self.keys, self.order_col, self.ties)
        return reduce(DataFrame.unionByName, [rows for rows in found if rows is not None])

    def _with_keys(self, rows: DataFrame, among: DataFrame | None) -> DataFrame:
        """The rows whose keys have the hash of a key in ``among``; few keys go to every task, so that no row is moved."""
        if among is None:
            return rows
        hashes = among.select(F.xxhash64(*self.keys).alias("_hash"))
        if among.count() <= PROBE_KEYS:
            hashes = F.broadcast(hashes)
        return rows.join(hashes, F.xxhash64(*self.keys) == F.col("_hash"), "left_semi")

    def _part(self, version: str | None) -> Column:
        parts = json.loads(version)["parts"] if version else self.parts
        return F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int")

    def touched(self, version: str | None, updates: DataFrame) -> list[int]:
        """The parts that ``updates`` has rows for."""
        return [row[0] for row in updates.select(self._part(version).alias("part")).distinct().collect()]

    def newest(self, version: str) -> DataFrame:
        """The rows that the last batch of a version brought, the latest of each key."""
        stored = json.loads(version)
        schema = T.StructType.fromJson(stored["schema"])
        return self.spark.read.schema(schema).parquet(stored["newest"]).select(*schema.names)

    def merge(self, version: str | None, updates: DataFrame) -> str:
        """Upsert ``updates`` into the table of ``version`` and return the new version."""
        stored = json.loads(version) if version else {"parts": self.parts, "folders": {}}
        if version:
            # columns that the batch lacks stay in the schema
            updates = self.spark.createDataFrame([], T.StructType.fromJson(stored["schema"])).unionByName(updates, allowMissingColumns=True)
        touched = self.touched(version, updates)
        folders = {k: _layers(own) for k, own in stored["folders"].items()}
        full = [k for k in touched if len(folders.get(str(k), ())) >= LAYERS]
        if full:
            folder = self._write(version, self.read(version, full))
            folders |= {str(k): [folder] for k in full}
        newest = self._write(version, latest_per_key(updates, self.keys, self.order_col, self.ties))
        folders |= {str(k): [*folders.get(str(k), ()), newest] for k in touched}
        return json.dumps({"schema": updates.schema.jsonValue(), "parts": stored["parts"], "folders": folders, "newest": newest})

    def _write(self, version: str | None, rows: DataFrame) -> str:
        folder = f"{self.root}/{uuid.uuid4().hex}"
        placed = rows.withColumn("_part", self._part(version))
        placed.hint("rebalance", "_part").write.mode("errorifexists").partitionBy("_part").parquet(folder)
        return folder


def _layers(folders: str | list[str]) -> list[str]:
    """A part's folders, oldest first; versions stored before parts had layers name a single one."""
    return [folders] if isinstance(folders, str) else folders


@dataclass
class InsertResult:
    table: DataFrame
    inserted: int
    skipped: int


def insert_if_absent(
    current: DataFrame | None, candidates: DataFrame, keys, order_col: str, ties: tuple[str, ...] = ()
) -> InsertResult:
    """``ON CONFLICT DO NOTHING``: keep the first candidate per key by ``order_col`` and append it
    only when the key is not yet in ``current``. Counts inserted and skipped rows."""
    first = latest_per_key(candidates, keys, order_col, ties, ascending=True)
    new = first if current is None else first.join(current.select(*keys), list(keys), "left_anti")
    inserted = new.count()
    skipped = candidates.count() - inserted
    table = new if current is None else current.unionByName(new, allowMissingColumns=True)
    return InsertResult(table=table, inserted=int(inserted), skipped=int(skipped))


def write_snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot folder and return a DataFrame reading it back."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
