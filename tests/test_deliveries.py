"""Deliveries into a stored table, and scores against their sources, on small made-up rows."""

import os

from matchframe.operators import storage
from matchframe.operators.deliveries import apply_delivery, audit_scorelines, fill_scores
from matchframe.operators.storage import KeyedTable
from matchframe.plans import ingest

ROWS = "match_id string, team_id string, goals int, name string, loaded_at int"


def test_counts_of_a_delivery(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ("match_id", "team_id"), "loaded_at", parts=4)

    def deliver(version, *rows):
        done = apply_delivery(table, version, spark.createDataFrame(rows, ROWS))
        return done.version, (done.inserted, done.corrected, done.unchanged, done.repeated)

    first, counts = deliver(None, ("m1", "a", 1, "A", 1), ("m1", "a", 2, "A", 2), ("m1", "b", None, None, 1))
    assert counts == (2, 0, 0, 1)
    later = [("m1", "a", 2, "a", 3), ("m1", "b", None, None, 3), ("m2", "a", 0, "A", 3), ("m2", "a", 0, "A", 3)]
    second, counts = deliver(first, *later)
    assert counts == (1, 1, 1, 1)
    again, counts = deliver(second, *later)
    assert counts == (0, 0, 3, 1)
    assert sorted(table.read(again).collect()) == sorted(table.read(second).collect())


def test_scores_are_compared_and_filled_where_all_sources_agree(spark):
    schedule = spark.createDataFrame(
        [("m1", 1, 0, "x"), ("m2", None, None, "x"), ("m3", None, 2, "x"), ("m4", 1, 1, "x")],
        "match_id string, home_team_score int, away_team_score int, note string",
    )
    columns = "match_id string, home_goals int, away_goals int"
    sources = {
        "one": spark.createDataFrame([("m1", 1, 0), ("m2", 3, 1), ("m2", 3, 1), ("m3", 0, 2), ("m5", 1, 1), (None, 1, 1)], columns),
        "two": spark.createDataFrame([("m1", 0, 1), ("m2", 3, 1), ("m3", 1, 2), ("m4", None, 1)], columns),
    }
    audit = audit_scorelines(schedule, sources)
    status = {(r.match_id, r.source): r.status for r in audit.collect()}
    assert status == {
        ("m1", "one"): "equal",
        ("m1", "two"): "different",
        ("m2", "one"): "no score",
        ("m2", "two"): "no score",
        ("m3", "one"): "no score",
        ("m3", "two"): "no score",
        ("m5", "one"): "not scheduled",
    }
    filled = {r.match_id: (r.home_team_score, r.away_team_score) for r in fill_scores(schedule, audit).collect()}
    assert filled == {"m1": (1, 0), "m2": (3, 1), "m3": (None, 2), "m4": (1, 1)}


def test_stored_sources_mostly_agree_with_the_schedule(spark, mid_dir):
    rows = ingest.audit_scorelines(spark, mid_dir).groupBy("source", "status").count().collect()
    counts = {(r.source, r.status): r["count"] for r in rows}
    found = {source for source, _ in counts}
    assert {"documents", "reports", "api"} <= found <= set(ingest.score_sources(spark, mid_dir))
    for source in found:
        assert counts[source, "equal"] > 50 * counts.get((source, "different"), 0)


def test_a_delivery_writes_its_own_rows_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path / "table"), ("match_id", "team_id"), "loaded_at", parts=1)
    done = apply_delivery(table, None, spark.createDataFrame([(f"m{k}", "a", k, "A", 1) for k in range(50)], ROWS))
    for turn in range(2, 6):
        folders = set(os.listdir(tmp_path / "table"))
        done = apply_delivery(table, done.version, spark.createDataFrame([("m7", "a", 70 + turn, "A", turn), ("m8", "a", 0, "late", 0)], ROWS))
        assert (done.inserted, done.corrected, done.unchanged, done.repeated) == (0, 2, 0, 0)
        written = set(os.listdir(tmp_path / "table")) - folders
        sizes = sorted(spark.read.parquet(str(tmp_path / "table" / name)).count() for name in written)
        # a part with two layers is rewritten as one before it takes in the next
        assert sizes == ([2, 50] if turn > 2 else [2])
    rows = {row.match_id: row.goals for row in table.read(done.version).collect()}
    assert rows == {f"m{k}": k for k in range(50)} | {"m7": 75}
