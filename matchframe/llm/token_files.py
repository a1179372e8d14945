"""Document lengths from flat token files.

A token file is one run of token ids of fixed width with an end-of-document id after each document,
and no index. Files are cut into blocks, which tasks read and search for separators as arrays. A
document may span many blocks: a prefix scan over the blocks of a file, the last separator so far,
tells each block where its first document began.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.byte_pairs import encode_texts, vocabulary_path
from matchframe.session import checkpoint_table, new_run_dir
from matchframe.sources.tables import read_table

BLOCK_TOKENS = 1_000_000
#: The default vocabulary's id for the end of a text.
END_OF_TEXT = 50256
FOUND = "path string, block bigint, ends array<bigint>"


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, vocabulary: str, separator: int = END_OF_TEXT) -> None:
    """Write the 16-bit token ids of every text of ``docs`` to flat files, each text followed by ``separator``.

    Null and empty texts leave only their separator. A vocabulary with ids beyond 16 bits is refused. Spark's text
    writer puts the raw bytes into the files: the separator's two bytes are its line separator.
    """

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            ids = column.flatten().to_numpy(zero_copy_only=False)
            if ids.max(initial=0) > 0xFFFF:
                raise ValueError("token ids do not fit into 16 bits")
            offsets = (np.concatenate([[0], np.cumsum(np.diff(column.offsets.to_numpy()))]) * 2).astype(np.int32)
            data = pa.StringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u2")))
            yield pa.RecordBatch.from_arrays([data], names=["value"])

    tokens = encode_texts(spark, docs.select("text"), vocabulary).select("token_ids").mapInArrow(raw, "value string")
    ending = separator.to_bytes(2, "little").decode("latin-1")
    tokens.write.option("lineSep", ending).option("encoding", "ISO-8859-1").text(path)


def separator_positions(blocks: DataFrame, separator: int, dtype: str) -> DataFrame:
    """From (path, all, block, start, size), counted in tokens: where documents end in each block."""
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # Hadoop writes file:/a for what from_uri takes as file:///a
                uri = re.sub(r"^file:/(?!/)", "file:///", row["path"])
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as file:
                    data = file.read_at(row["size"] * width, row["start"] * width)
                ends = np.flatnonzero(np.frombuffer(data, dtype=dtype) == separator) + row["start"]
                if row["start"] + row["size"] == row["all"] != (ends[-1] + 1 if len(ends) else 0):
                    ends = np.append(ends, row["all"])  # the last document has no separator
                found = {"path": row["path"], "block": row["block"], "ends": ends}
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in found.values()], names=list(found))

    return blocks.mapInArrow(search, FOUND)


def document_lengths(
    spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document of the token files below ``path``: the file's ``path``, ``document`` (from
    0, in file order), ``start`` (its first token) and ``n_tokens``, the separator not counted.

    Two separators in a row enclose an empty document. Tokens after the last separator are a document
    without end and count too; bytes short of a whole token are ignored, and empty files have none.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.select("path", F.expr(f"length div {width}").alias("all")).filter("all > 0")
    blocks = files.select("path", "all", F.explode(F.expr(f"sequence(0, (all - 1) div {block_tokens})")).alias("block")).select(
        "path",
        "all",
        "block",
        (F.col("block") * block_tokens).alias("start"),
        F.least(F.lit(block_tokens), F.col("all") - F.col("block") * block_tokens).alias("size"),
    )
    found = checkpoint_table(spark, separator_positions(blocks.repartition("path", "block"), separator, dtype), "separators")
    # only one row per block goes through the scan of a file; the positions join it again
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "block", F.array_max("ends").alias("end"), F.size("ends").alias("n")).select(
        "path", "block", F.coalesce(F.max("end").over(before), F.lit(-1)).alias("last"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("count")
    )
    scanned = found.join(sums, ["path", "block"])
    one = scanned.select("path", "last", "count", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("last")).otherwise(F.get("ends", F.col("k") - 1)) + 1
    return one.select(
        "path", (F.col("count") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )


def document_token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and return the length of every document found in them."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark, read_table(spark, data_dir, "documents"), path, vocabulary_path())
    return document_lengths(spark, path, END_OF_TEXT)
