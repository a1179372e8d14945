"""Made-up documents for the corpus operators: words from a small generator, copies and odd rows."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, _id string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeiou bdklmnrst é".replace(" ", ""), k=pick.randint(2, 7))) for _ in range(words))


def corpus() -> dict:
    """Text by id: plain prose, copies, near copies, shared passages, nulls, empty and long texts."""
    docs = {k: prose(k, 60 + 7 * k) for k in range(20)}
    shared = prose(900, 70)
    docs |= {20: docs[3], 21: docs[3], 22: docs[5].replace(docs[5].split()[30], "changed", 1)}
    docs |= {23: prose(23, 40) + "\n" + shared, 24: shared + " " + prose(24, 90), 25: prose(25, 10) + "\t" + shared + "\n"}
    docs |= {26: None, 27: "", 28: " \n\t ", 29: "one two", 30: "One two", 31: "ha " * 400, 32: prose(32, 30000)}
    return docs


def frame(spark, docs: dict):
    """The documents table, with extra columns named like ones that operators add."""
    rows = [(k, t, None, None if k is None or k % 3 == 0 else "host", None, "x", None) for k, t in docs.items()]
    return spark.createDataFrame(rows, SCHEMA)


def words(text) -> list:
    return WORD.findall(text or "")


def shingles(text) -> set:
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
