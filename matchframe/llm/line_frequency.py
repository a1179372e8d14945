"""Quality rules from line frequencies across documents.

Lines that many different documents of one host repeat (menus, notices, calls to subscribe) carry
no content of their own. Every line is normalised and hashed, distinct documents are counted per
host and line hash, lines above the limit are removed, and documents with too little left are
rejected. Documents with the same normalised lines in the same order are copies of one another; they
count once, so that copies, which deduplication handles, are not taken for boilerplate.

Everything is built-in column functions. A document leaves its task as counts and line hashes;
texts are never shuffled. Counting is pre-aggregated before the shuffle, so a host or a line that
holds a large share of all rows does not meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.words import SPACES, WORD_CHAR, words
from matchframe.session import checkpoint_table
from matchframe.sources.tables import read_table

POSITION_BITS = 26


def repeated_window_words(frame: DataFrame, word_col: str, out: str, size: int = 3) -> DataFrame:
    """Add ``out``: how many words lie in windows of ``size`` words that occur twice or more.

    Each window becomes one number, its hash above its position, so that a plain sort of numbers
    brings equal windows together. Neighbours with equal hashes are compared word by word. The last
    words start no whole window; nulls take the place of what is missing, and match nothing.
    """
    w, s, p = F.col(word_col), F.col("_numbers"), F.col("_starts")
    numbers = F.transform(
        w,
        lambda x, i: F.shiftleft(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]), POSITION_BITS).bitwiseOR(
            i.cast("bigint")
        ),
    )
    place = lambda i: F.get(s, i).bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    near = F.filter(
        F.transform(s, lambda x, i: F.when(F.shiftright(x.bitwiseXOR(F.get(s, i + 1)), POSITION_BITS) == 0, i)),
        lambda i: i.isNotNull(),
    )

    def equal(i: Column) -> Column:
        pairs = [F.get(w, place(i) + k) == F.get(w, place(i + 1) + k) for k in range(size)]
        return reduce(lambda a, b: a & b, pairs)

    covered = F.aggregate(
        # each start covers the words up to the next start, at most ``size``; least() skips the last null
        F.transform(p, lambda x, i: F.least(F.lit(size), F.get(p, i + 1) - x)),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    return (
        frame.withColumn("_numbers", F.sort_array(numbers))
        .withColumn("_near", F.filter(near, equal))
        .withColumn("_starts", F.sort_array(F.array_union(F.transform("_near", place), F.transform("_near", lambda i: place(i + 1)))))
        .withColumn(out, covered)
        .drop("_numbers", "_near", "_starts")
    )


def text_measures(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and, per text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and
    ``lines``, the hash and length of each line that has a word."""
    body = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD_CHAR))
    normal = lambda x: F.regexp_replace(F.lower(F.btrim(x, F.lit(SPACES))), "[0-9]+", "0")
    frame = docs.select(*keep, F.col(text).alias("_text")).select(
        *keep, "_text", words(body).alias("_words"), lines.alias("_lines")
    )
    frame = repeated_window_words(frame, "_words", "n_repeat_words")
    return frame.select(
        *keep,
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.transform(
            "_lines", lambda x: F.struct(F.xxhash64(normal(x)).alias("hash"), F.length(x).alias("chars"))
        ).alias("lines"),
    )


def line_frequency_rules(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    max_documents: int = 50,
    min_left: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """One row per input row: the measures of its text, the lines to remove and the verdict.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer
    than ``min_words`` words, or more than ``max_repeat_percent`` percent of them in repeated
    three-word windows), common_lines (numbers, from 0, of the lines with a word that more than
    ``max_documents`` different documents of the host hold), chars_left, and kept (neither failed nor
    left with less than ``min_left`` of its characters).

    A null or blank text has no words and fails; a null host is a host of its own; repeated rows each
    get their row; other columns are ignored.
    """
    base = text_measures(
        docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(host_col), F.lit("")).alias("_host"), F.col(text_col).alias("_body")),
        ["_id", "_host"],
        "_body",
    ).withColumn("_row", F.monotonically_increasing_id())
    base = checkpoint_table(spark, base, "line-measures").withColumn(
        "line_chars", F.aggregate("lines.chars", F.lit(0).cast("bigint"), lambda total, n: total + n)
    )

    held = base.select(
        "_host", F.xxhash64("lines.hash").alias("_content"), F.explode(F.array_distinct("lines.hash")).alias("_line")
    )
    common = (
        held.distinct().groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > max_documents)
    )
    common = checkpoint_table(spark, common.select("_host", "_line"), "common-lines")

    removed = (
        base.select("_row", "_host", F.posexplode("lines").alias("_at", "_item"))
        .select("_row", "_host", "_at", F.col("_item.hash").alias("_line"), F.col("_item.chars").alias("_n"))
        .join(common, ["_host", "_line"])
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list("_at")).alias("common_lines"), F.sum("_n").alias("_gone"))
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("line_chars") - F.coalesce("_gone", F.lit(0))
    return base.join(removed, "_row", "left").select(
        F.col("_id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= min_left * F.col("line_chars"))).alias("kept"),
        F.coalesce("common_lines", F.array().cast("array<int>")).alias("common_lines"),
        left.alias("chars_left"),
    )


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines whose numbers, counted over lines with a word, are given."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_CHAR))
    return F.array_join(F.filter(lines, lambda x, i: ~F.array_contains(numbers, i)), "\n")


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document by its own measures and the lines its host repeats."""
    return line_frequency_rules(spark, read_table(spark, data_dir, "documents"))
