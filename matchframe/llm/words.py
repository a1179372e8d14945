"""Word, line and shingle expressions shared by the corpus operators.

A word is a longest run of characters other than space and the controls 0x09 to 0x0D. All
functions return plain column expressions, so the work stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
WORD_CHAR = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; a null or blank text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def shingle_hashes(word_array: Column, size: int) -> Column:
    """64-bit hashes of every ``size`` consecutive words, in order; none for shorter texts.

    The outer ``transform`` over one element binds the words to a name. Without it the optimizer may
    copy the expression that splits the text into the inner loop, which then runs it once per word.
    """

    def hashes(bound: Column) -> Column:
        window = F.transform(
            F.sequence(F.lit(0), F.size(bound) - size), lambda i: F.xxhash64(*[F.get(bound, i + k) for k in range(size)])
        )
        return F.when(F.size(bound) >= size, window).otherwise(F.array().cast("array<bigint>"))

    return F.get(F.transform(F.array(word_array), hashes), F.lit(0))
