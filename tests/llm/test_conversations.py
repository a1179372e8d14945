"""Repaired conversations against a search over whole edit texts."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from matchframe.llm import conversation_repair as cr

SOLID = re.compile(r"[^\x20\x09-\x0D]")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, audit string"
# made-up turns: ends of sentences, none, blanks and an unknown role
TEXTS = ["Yes.", "No!", "Why?", "and then", " \t", "", None, "Done. \n", "é.", "x" * 5000 + "."]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", "", None]


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        solid = SOLID.findall(text)
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, edits and repaired lines by trying edit texts in order of cost and alphabet."""
    found, marks = set(), faults(rows)
    queue = [(0, "", 0, "", ())]
    while True:
        cost, edits, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, lines
        if (at, roles[-1:], len(roles) > 0) in found:
            continue
        found.add((at, roles[-1:], len(roles) > 0))
        steps = [(3, "I", at, chosen, chosen + ":") for chosen in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at][1] or "", rows[at][2] or ""
            steps.append((4, "D", at + 1, None, None))
            if marks[at] not in ("blank", "duplicate"):
                more = 3 * (marks[at] == "truncated")
                steps.append((more, "K", at + 1, role, f"{role}:{text}"))
                steps += [(3 + more, "R", at + 1, chosen, f"{chosen}:{text}") for chosen in ("user", "assistant")]
        for price, edit, then, role, line in steps:
            after = roles if role is None else roles + (role[:1] or "-")
            if re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(queue, (cost + price, edits + edit, then, after, lines if line is None else (*lines, line)))


def expected(conv_id, rows):
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    marks, letters = faults(rows), [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(letters))
    cost, edits, lines = cheapest(rows)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return conv_id, gaps, *[marks.count(name) for name in cr.FAULTS], illegal, cost, edits, digest


@pytest.fixture(scope="module")
def conversations():
    pick, out = random.Random(5), {}
    for conv_id in range(300):
        size = pick.choice([1, 2, 3, 4, 5, 6, 7, 8, 20])
        turns = sorted(pick.sample(range(2 * size + 2), size)) if conv_id % 7 else [None] * size
        texts = [pick.choice(TEXTS) if pick.random() < 0.5 else f"Turn {k}." for k in range(size)]
        rows = list(zip(turns, [pick.choice(ROLES) for _ in turns], texts, strict=True))
        if conv_id % 5 == 0:
            rows.append(rows[-1])
        out[conv_id] = sorted(rows, key=lambda r: [(v is not None, v or (0 if k == 0 else "")) for k, v in enumerate(r)])
    out[None] = [(0, "user", "Hello."), (1, "assistant", "Hello!")]
    return out


def test_audits_equal_a_search_over_edit_texts(spark, conversations):
    rows = [(conv_id, *row, "x", "y") for conv_id, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    audits = cr.audit_conversations(turns).cache()
    got = {r[0]: (*r[:8], r.repaired_sha256) for r in audits.collect()}
    assert got == {conv_id: expected(conv_id, turns) for conv_id, turns in conversations.items()}

    lines = {}
    for row in cr.repaired_turns(turns, audits).orderBy("conv_id", "position").collect():
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert {k: tuple(v) for k, v in lines.items()} == {k: cheapest(v)[2] for k, v in conversations.items() if cheapest(v)[2]}


def test_long_conversation_and_empty_table(spark):
    rows = [(1, k, ("user", "assistant")[(k // 3) % 2], f"Line {k}" + "." * (k % 2)) for k in range(3000)]
    schema = "conv_id bigint, turn bigint, role string, text string"
    result = cr.audit_conversations(spark.createDataFrame(rows, schema)).collect()
    assert [(*r[:8], r.repaired_sha256) for r in result] == [expected(1, [r[1:] for r in rows])]
    assert cr.audit_conversations(spark.createDataFrame([], schema)).count() == 0


def test_edits_with_equal_hashes_are_told_apart(monkeypatch):
    # with this modulus all hashes are equal
    monkeypatch.setattr(cr, "MODULUS", 1)
    root = cr.Edits(None, "", "")

    def chain(text):
        node = root
        for letter in text:
            node = cr.Edits(node, letter, "u")
        return node

    words = ["".join(w) for n in range(5) for w in itertools.product("DK", repeat=n)]
    assert all(cr.comes_first(chain(a), chain(b)) == (a < b) for a in words for b in words)
