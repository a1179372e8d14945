"""Cheapest repairs of conversations whose turns don't alternate as training needs them.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. Turns may be kept (K), given the role that fits (R), deleted (D) or inserted empty (I).
A dynamic program over the turns holds, for each of four places in that form, the cheapest edits so far.

Edits are linked nodes that share their beginnings, so a turn adds a few nodes however long the
conversation is. Each node has the rolling hash of its edits and its ancestors at distances 1, 2, 4 and so on.
Of equally cheap edits the alphabetically least win: the hashes lead to the longest common beginning in a
logarithmic number of steps, and the shared nodes confirm it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3
SPACES = " \t\n\x0b\x0c\r"
#: Places in the form: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The place that a turn with a chosen role leads to, and that role.
CHOSEN = [(USER, "user"), (USER, "user"), (ASSISTANT, "assistant"), (USER, "user")]
LEGAL_PAIRS = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")
MODULUS, BASE = (1 << 61) - 1, 1_000_003
AUDIT = (
    "conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,"
    " audit string, roles string, repaired_sha256 string"
)


class Edits:
    """A sequence of edits: its last one and a link to the sequence before it."""

    __slots__ = ("edit", "role", "size", "hash", "up")

    def __init__(self, before: Edits | None, edit: str, role: str) -> None:
        self.edit, self.role = edit, role
        if before is None:
            self.size, self.hash, self.up = 0, 0, ()
            return
        self.size = before.size + 1
        self.hash = (before.hash * BASE + ord(edit)) % MODULUS
        up, k = [before], 0
        while k < len(up[k].up):
            up.append(up[k].up[k])
            k += 1
        self.up = tuple(up)

    def first(self, size: int) -> Edits:
        """The first ``size`` edits."""
        node = self
        while node.size > size:
            node = node.up[(node.size - size).bit_length() - 1]
        return node

    def text(self) -> tuple[str, str]:
        """All edits, and the first letter of the role that each leaves (``-`` for a deleted turn)."""
        edits, roles, node = [], [], self
        while node.up:
            edits.append(node.edit)
            roles.append(node.role)
            node = node.up[0]
        return "".join(reversed(edits)), "".join(reversed(roles))


def same(one: Edits, other: Edits) -> bool:
    """Whether two sequences of one length are equal. Unequal hashes tell at once; equal ones are checked."""
    if one.hash != other.hash:
        return False
    while one is not other:
        if one.edit != other.edit:
            return False
        one, other = one.up[0], other.up[0]
    return True


def comes_first(one: Edits, other: Edits) -> bool:
    """Whether ``one`` is alphabetically less, by the first edit after the longest common beginning."""
    size = min(one.size, other.size)
    a, b = one.first(size), other.first(size)
    if a is b or same(a, b):
        return one.size < other.size
    for k in reversed(range(len(a.up))):
        # the greatest step back that still ends on different beginnings
        if k < len(a.up) and not (a.up[k] is b.up[k] or same(a.up[k], b.up[k])):
            a, b = a.up[k], b.up[k]
    return a.edit < b.edit


class Conversation:
    """Reads the turns of one conversation in order and keeps the cheapest repairs of those read so far.

    Each repair carries the running digest of its text, so no text has to be held.
    """

    def __init__(self, conv_id) -> None:
        self.conv_id, self.counts, self.illegal = conv_id, dict.fromkeys(FAULTS, 0), 0
        self.turns, self.low, self.last_turn, self.last_role, self.seen = 0, None, None, None, set()
        self.best = [(0, Edits(None, "", ""), hashlib.sha256()), None, None, None]
        self._insert()

    def fault(self, role: str, text: str) -> str | None:
        """The first fault of a turn: blank, duplicate of an earlier one, or truncated."""
        bare = text.rstrip(SPACES)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        repeated = key in self.seen
        self.seen.add(key)
        if not bare:
            return "blank"
        return "duplicate" if repeated else None if bare[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.low = turn if self.low is None else self.low
            self.last_turn = turn
        initial = role[:1]
        if self.last_role is not None and self.last_role + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.last_role = initial
        fault = self.fault(role, text)
        if fault:
            self.counts[fault] += 1
        must_go, extra = fault in ("blank", "duplicate"), TRUNCATED_COST if fault == "truncated" else 0

        options = [[], [], [], []]
        for place, held in enumerate(self.best):
            if held is None:
                continue
            options[place].append((held[0] + DELETE_COST, place, "D", "-", None))
            if must_go:
                continue
            if initial in AFTER[place]:
                options[AFTER[place][initial]].append((held[0] + KEEP_COST + extra, place, "K", initial, role))
            after, chosen = CHOSEN[place]
            options[after].append((held[0] + ROLE_COST + extra, place, "R", chosen[0], chosen))
        self.best = [self._least(self.best, choices, text) for choices in options]
        self._insert()

    def _insert(self) -> None:
        """Let empty turns be inserted here, as long as that makes a place cheaper or its edits come first."""
        changed = True
        while changed:
            changed = False
            for place, (after, chosen) in enumerate(CHOSEN):
                held, there = self.best[place], self.best[after]
                if held is None or (there is not None and held[0] + INSERT_COST > there[0]):
                    continue
                step = Edits(held[1], "I", chosen[0])
                if there is None or held[0] + INSERT_COST < there[0] or comes_first(step, there[1]):
                    digest = held[2].copy()
                    digest.update(f"{'' if place == START else chr(10)}{chosen}:".encode())
                    self.best[after] = (held[0] + INSERT_COST, step, digest)
                    changed = True

    @staticmethod
    def _least(best: list, choices: list, text: str) -> tuple | None:
        if not choices:
            return None
        cost = min(choice[0] for choice in choices)
        picked = None
        for total, place, edit, initial, role in choices:
            if total == cost:
                step = Edits(best[place][1], edit, initial)
                if picked is None or comes_first(step, picked[0]):
                    picked = step, place, role
        step, place, role = picked
        digest = best[place][2]
        if role is not None:
            digest = digest.copy()
            digest.update(f"{'' if place == START else chr(10)}{role}:{text}".encode())
        return cost, step, digest

    def result(self) -> tuple:
        ends = [held for held in (self.best[START], self.best[ASSISTANT]) if held is not None]
        cost = min(held[0] for held in ends)
        ends = [held for held in ends if held[0] == cost]
        cost, edits, digest = ends[0] if len(ends) == 1 or comes_first(ends[0][1], ends[1][1]) else ends[1]
        gaps = self.last_turn - self.low + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), self.illegal, cost, *edits.text(), digest.hexdigest()


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and cheapest repair.

    Turns go by number, null first; equal numbers by role and text. A turn is blank, repeats the role and text of
    an earlier one, or is truncated (it ends without ``.``, ``!`` or ``?``); only its first fault counts. ``gaps`` counts missing
    turn numbers and ``illegal`` neighbours whose roles don't follow each other. Blank and repeated turns must be deleted, and
    keeping a truncated one costs extra. ``audit`` has the edits in order, ``roles`` the first letter of the role that each leaves,
    and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.

    A null role or text is empty. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    Turns are sorted by Spark and read as a stream, so of the longest conversation only edits and digests are in memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now is None or conv_id != now.conv_id:
                    if now is not None:
                        done.append(now.result())
                    now = Conversation(conv_id)
                now.add(*turn)
            if done:
                yield _batch(done, types)
                done = []
        if now is not None:
            yield _batch([now.result()], types)

    schema = AUDIT.format(kind=kind)
    types = [part.strip().split(" ") for part in schema.split(",")]
    parts = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text").repartition("conv_id")
    return parts.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(audit, schema)


def _batch(rows: list[tuple], types: list[list[str]]) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrays = [pa.array(column, type=kinds.get(kind)) for column, (_, kind) in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in types])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role``, ``text`` and the ``edit`` that made each turn.

    ``audits`` comes from ``audit_conversations`` on the same ``turns``.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(*[F.asc(name) for name in ("turn", "role", "text")])
    rows = turns.select("conv_id", "role", "text", F.row_number().over(by_turn).alias("_row"))
    letters = F.arrays_zip(F.split("audit", "").alias("edit"), F.split("roles", "").alias("initial"))
    edits = audits.filter("audit <> ''").select("conv_id", F.posexplode(letters).alias("_at", "_step")).select("conv_id", "_at", "_step.*")
    in_order = Window.partitionBy("conv_id").orderBy("_at")
    edits = edits.withColumn("_row", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(in_order)))
    edits = edits.filter("edit <> 'D'").withColumn("position", F.row_number().over(in_order) - 1)
    given = F.when(F.col("initial") == "u", "user").otherwise("assistant")
    joined = edits.withColumnRenamed("conv_id", "_conv").join(rows, F.col("_conv").eqNullSafe(F.col("conv_id")) & (edits["_row"] == rows["_row"]), "left")
    return joined.select(
        F.col("_conv").alias("conv_id"),
        "position",
        F.when(F.col("edit") == "K", F.coalesce("role", F.lit(""))).otherwise(given).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "edit",
    )
