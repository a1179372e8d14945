"""Corpus operators against direct computations on small made-up documents."""

import hashlib
import os
import re
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from texts import SCHEMA, corpus, frame, prose, shingles, words

from matchframe.llm.byte_pairs import PATTERN, decode_tokens, encode_texts, read_ranks, vocabulary_path
from matchframe.llm.containment import find_items
from matchframe.llm.line_frequency import line_frequency_rules
from matchframe.llm.near_duplicates import near_duplicate_groups
from matchframe.llm.neighbour_quality import fit_voters, score_texts
from matchframe.llm.repeats import BYTE_PASSAGES, PIECE, WORD_PASSAGES, repeated_passages
from matchframe.llm.secret_ledger import redact, scan_history, span_list


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("kind", [BYTE_PASSAGES, WORD_PASSAGES])
def test_repeated_passages(spark, kind):
    docs = corpus()
    tokens = {d: (t or "").encode().split() if kind.words else (t or "").encode() for d, t in docs.items()}
    starts = {d: [hash(bytes(x) if not kind.words else tuple(x)) for x in (s[k : k + kind.window] for k in range(len(s) - kind.window + 1))] for d, s in tokens.items()}
    count = Counter(h for own in starts.values() for h in own)
    first = {}
    for d in sorted(starts):
        for h in starts[d]:
            first.setdefault(h, d)
    found = by_id(repeated_passages(spark, frame(spark, docs), kind))
    for d, s in tokens.items():
        gone = set()
        for k, h in enumerate(starts[d]):
            if first[h] < d if kind.earlier else count[h] > 1:
                gone |= set(range(k, k + kind.window))
        left = [x for k, x in enumerate(s) if k not in gone]
        data = b" ".join(left) if kind.words else bytes(left)
        assert {k for a, b in found[d]["spans"] for k in range(a, b)} == gone
        assert found[d]["kept_sha256"] == hashlib.sha256(data).hexdigest()


def test_passage_twice_in_one_document_and_once_in_an_earlier_one(spark):
    shared, around = prose(901, 120), prose(902, 60)
    docs = {1: f"{prose(903, 70)} {shared} {prose(904, 70)}", 2: " ".join([around, shared, around, shared, around])}
    found = by_id(repeated_passages(spark, frame(spark, docs), WORD_PASSAGES))
    assert [tuple(s) for s in found[2]["spans"]] == [(60, 180), (240, 360)]
    assert found[1]["spans"] == []


@pytest.mark.parametrize("kind", [BYTE_PASSAGES, WORD_PASSAGES])
def test_passage_shared_with_a_text_just_over_one_piece(spark, kind):
    size = PIECE + 10
    long = prose(905, size if kind.words else size // 2)
    long = long if kind.words else long.replace("é", "e")[:size]
    shared = " ".join(long.split()[1000:1100])
    found = by_id(repeated_passages(spark, frame(spark, {1: long, 2: shared}), kind))
    assert found[1]["n_tokens"] == size
    assert [tuple(s) for s in found[2]["spans"]] == [(0, found[2]["n_tokens"])]


def test_near_duplicate_groups(spark):
    docs = corpus()
    # a group whose members all differ in places of their own from one text in the middle
    middle = prose(77, 200).split()
    docs |= {100 + k: " ".join([*middle[: 6 * k], f"x{k}", *middle[6 * k + 1 :]]) for k in range(30)}
    sets = {d: shingles(t) for d, t in docs.items()}
    group = {d: d for d in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = by_id(near_duplicate_groups(spark, frame(spark, docs | {None: docs[1]})))
    assert found.pop(None)["kept"]
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == {d: (len(sets[d]), group[d]) for d in docs}


def test_line_frequency_rules(spark):
    docs = corpus()
    menu = "Home | News | 2024"
    docs |= {k: f"{menu}\n{prose(k, 80)}\n{menu}" for k in range(200, 210)} | {300: f"{menu}\n" * 20 + prose(300, 52)}
    found = by_id(line_frequency_rules(spark, frame(spark, docs), max_documents=5, min_left=0.6))
    for d, text in docs.items():
        w = words(text)
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        r = found[d]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(w) < 50 or 2 * len(again) > len(w))
    assert found[200]["common_lines"] == [0, 2] and found[200]["kept"]
    assert not found[300]["kept"] and found[4]["kept"]


def test_a_notice_longer_than_all_other_lines_is_common_but_copies_count_once(spark):
    notice, menu = prose(910, 90), "Home | News"
    docs = {k: "\n".join([menu, notice, *(prose(1000 + 9 * k + j, 12) for j in range(6))]) for k in range(1, 9)}
    docs |= {k: f"{prose(911, 60)}\n{prose(912, 30)}" for k in range(10, 90, 10)}
    hosted = frame(spark, docs).withColumn("source", F.lit("host"))
    found = by_id(line_frequency_rules(spark, hosted, max_documents=5))
    assert all(found[k]["common_lines"] == ([0, 1] if k < 9 else []) for k in docs)


def test_find_items(spark):
    docs = corpus()
    texts = {1: " ".join(docs[32].split()[15000:15030]).upper(), 2: prose(5000, 30), 3: "one two", 4: None}
    texts[5] = " ".join(docs[7].split()[:50]) + " " + prose(5001, 5)
    items = spark.createDataFrame(list(texts.items()), "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_items(spark, frame(spark, docs), items).collect()}
    assert found == {(32, 1), (7, 5)}
    assert find_items(spark, frame(spark, docs).limit(0), items).count() == 0


def test_scan_history_scans_new_contents_only(spark, tmp_path):
    # all credentials here are made up for the test
    docs = {1: 'é token = "abcdef12345"', 2: "AKIA" + "Q7" * 8 + " x", 3: "0123456789abcdef" * 2, 4: None, 5: "password: short"}
    docs[6] = docs[2]
    ledger = str(tmp_path / "ledger")
    found = by_id(scan_history(spark, frame(spark, docs), ledger, new_ledger=True).withColumn("list", span_list("spans")))
    listed = {d: r["list"] for d, r in found.items()}
    assert listed == {1: "assign:2:22", 2: "access:0:20", 3: "hex:0:32", 4: "", 5: "", 6: "access:0:20"}
    later = scan_history(spark, frame(spark, docs | {7: docs[1], 8: "new"}), ledger)
    assert len(by_id(later)[7]["spans"]) == 1
    assert spark.read.parquet(ledger).count() == 6  # five contents, then one more
    marked = later.join(frame(spark, docs), "doc_id").select("doc_id", redact("text", "spans").alias("t"))
    assert by_id(marked)[2]["t"] == "[secret] x"


def test_whole_private_keys_and_long_passwords_are_redacted(spark, tmp_path):
    # all keys and credentials here are made up for the test
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIE" + "aB3/" * 15, "x+Z9" * 16, "Qk0="]
    key = "\n".join([begin, *lines])
    docs = {
        1: f"before\n{key}\n{end}\nafter",
        2: f"before\n{key}\n\nafter it, text goes on",
        3: f"before\n{key}\nafter it\n{key}\n{end}\nlast",
        4: f"the line {begin} starts a key",
        5: "before\n" + "\\n".join([begin, *lines, end]) + "\nafter",
        6: f"clone https://user:{'t0K-' * 30}@host.example/x",
        7: f"{begin}\n" + "Ab1/" * 200_000 + f"\n{end} after",
    }
    found = scan_history(spark, frame(spark, docs), str(tmp_path / "ledger"), new_ledger=True)
    marked = found.join(frame(spark, docs), "doc_id").select("doc_id", redact("text", "spans").alias("t"))
    assert {d: r["t"] for d, r in by_id(marked).items()} == {
        1: "before\n[secret]\nafter",
        2: "before\n[secret]\n\nafter it, text goes on",
        3: "before\n[secret]\nafter it\n[secret]\nlast",
        4: "the line [secret] starts a key",
        5: "before\n[secret]\nafter",
        6: "clone [secret]host.example/x",
        7: "[secret] after",
    }


def test_byte_pairs_round_trip_and_equal_the_public_encoder(spark):
    import tiktoken

    docs = corpus() | {50: "it's  12³ \x1c  日本 <|endoftext|>", 51: "a" * 3000 + "\n" * 700, 52: " " * 300 + "é" * 300}
    path = vocabulary_path()
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    found = by_id(decode_tokens(spark, encode_texts(spark, frame(spark, docs), path), path))
    for d, text in docs.items():
        assert found[d]["token_ids"] == public.encode_ordinary(text or "")
        assert bytes(found[d]["decoded"]) == (text or "").encode()


def test_neighbours_tell_junk_from_prose(spark):
    good = {k: prose(k, 80) for k in range(80)}
    junk = {100 + k: " ".join(w + "###" for w in prose(k + 500, 80).split()) for k in range(80)}
    docs = frame(spark, good | junk | {500: None, 501: ""})
    labels = spark.createDataFrame([(k, int(k < 100)) for k in [*good, *junk] if k % 2], "doc_id bigint, quality int")
    found = by_id(score_texts(spark, docs, fit_voters(spark, docs, labels)))
    assert all((found[k]["score"] >= 0.7) == (k < 100) for k in [*good, *junk])
    assert 0 <= found[500]["score"] <= 1
    unknown = score_texts(spark, docs, fit_voters(spark, docs, labels.limit(0)))
    assert by_id(unknown)[1]["score"] == 0.5


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(spark, none).count() == 0
    assert repeated_passages(spark, none, WORD_PASSAGES).count() == 0
    assert line_frequency_rules(spark, none).count() == 0
