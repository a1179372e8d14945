"""Ranked search and address rules against direct computations."""

import math
import re
from collections import Counter

import pytest
from texts import frame, prose

from matchframe.llm import ranked_search, url_filters

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, text, k):
    held = {i: terms(t) for i, t in docs.items() if terms(t)}
    n, total = len(held), sum(map(len, held.values()))
    df = Counter(term for words in held.values() for term in set(words))
    scores = []
    for doc, words in held.items():
        tf, m, score = Counter(words), 25 + 75 * len(words) * n // total, 0
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            score += weight * (10**9 * tf[term] // (1000 * tf[term] + 8 * m))
        if score > 0:
            scores.append((-score, doc))
    return [(rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("short,shard", [(0, 500), (2000, 10**6)])
def test_best_documents_equal_a_full_ranking(spark, monkeypatch, short, shard):
    monkeypatch.setattr(ranked_search, "SHORT_INTERVAL", short)
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    docs = {k: prose(k % 150, 20 + k % 40) + " " + " ".join(prose(7, 40).split()[k % 9 :: 3]) for k in range(400)}
    docs |= {400: None, 401: "", 402: " ;-) ", 403: "ÉA éa x_Y 9é\x00b", 404: docs[3] * 200}
    texts = {1: docs[3], 2: "X y éa b", 3: None, 4: "", 5: "absent", 6: prose(7, 30), 7: "x x x y"}
    items = spark.createDataFrame([*texts.items(), (1, docs[3])], "item_id string, text string")
    found = {}
    for row in ranked_search.best_documents(spark, frame(spark, docs).repartition(3), items, 7).collect():
        found.setdefault(int(row.item_id), []).append((row["rank"], row.doc_id, row.score))
    expected = {item: ranking(docs, text, 7) for item, text in texts.items()}
    assert {item: sorted(rows) for item, rows in found.items()} == {item: rows for item, rows in expected.items() if rows}


def test_searches_in_blocks_and_without_rows(spark, monkeypatch):
    docs = {k: prose(k, 30) for k in range(50)}
    items = spark.createDataFrame([(k, docs[k]) for k in range(9)], "item_id int, text string")
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 300)
    rows = ranked_search.best_documents(spark, frame(spark, docs), items, 1).collect()
    assert sorted((r.item_id, r.doc_id, r["rank"]) for r in rows) == [(k, k, 1) for k in range(9)]
    assert ranked_search.best_documents(spark, frame(spark, {}), items, 1).count() == 0
    assert ranked_search.best_documents(spark, frame(spark, docs), items.limit(0), 1).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/", "allow"), ("é.net", "/ü", "block")]
URLS = [
    "http://WWW.example.com/en/x?y#z",
    "https://example.com/en/",
    "https://example.com/en",
    "badexample.com/en/",
    "x://badexample.com/en/a",
    "x://a.b.example.com/en/http://c",
    "http://example.com",
    "http://example.com?/en/",
    "http://a.é.net/üx",
    "http://é.net/u",
    "://com/",
    "http:///",
    "com/",
    "",
    None,
    "x://" + "a." * 3000 + "com/" + "b" * 5000,
    "x://host\n.com/en\n/",
]


def verdict(url, rules, default):
    host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", url.split("://", 1)[1]).groups() if "://" in (url or "") else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, default))


@pytest.mark.parametrize("broadcast,blocks", [(10**6, 1 << 20), (0, 1)])
def test_verdicts_equal_a_search_over_all_rules(spark, monkeypatch, broadcast, blocks):
    # a filter of a single block lets nearly everything through to the join
    monkeypatch.setattr(url_filters, "BROADCAST_RULES", broadcast)
    monkeypatch.setattr(url_filters, "MOST_BLOCKS", blocks)
    many = [(f"h{k % 50}.example.org", f"/{k}/" + "d" * (k % 7), ("allow", "block")[k % 2]) for k in range(3000)]
    rules = spark.createDataFrame([*RULES, *many, (None, "/", "block"), ("com", None, "block")], "host string, path string, verdict string")
    urls = URLS + [f"http://www.h{k % 60}.example.org/{k}/{'d' * (k % 5)}" for k in range(0, 3000, 7)]
    pages = spark.createDataFrame([(k, url, "rule", "host") for k, url in enumerate([*urls, URLS[0]])], "id int, url string, rule string, host string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(spark, pages, rules, default="unknown").collect()}
    lower = [(h.lower(), p, v) for h, p, v in RULES + many]
    assert got == {k: verdict(url, lower, "unknown") for k, url in enumerate([*urls, URLS[0]])}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, URLS[0])], "id int, url string")
    assert [r.verdict for r in url_filters.judge_urls(spark, pages, rules.limit(0)).collect()] == ["allow"]
    assert url_filters.judge_urls(spark, pages.limit(0), rules).count() == 0
