"""Stateful loads: restarts skip what is loaded, re-runs are idempotent, counts add up."""

import datetime
import os
import tempfile

from oracle import data_dir
from pyspark.sql import functions as F

from matchframe.operators import ingest as ing
from matchframe.plans import ingest


def _root():
    return tempfile.mkdtemp(prefix="matchframe-ingest-", dir=os.environ.get("TMPDIR", "/tmp"))


def _docs(spark):
    # Made-up documents for the test: a full match, a stub without match information, a cut-off
    # body, an entry without a team id, and a later edit of the first document.
    t0 = datetime.datetime(2024, 1, 1, 10, 0)
    t1 = datetime.datetime(2024, 1, 2, 10, 0)
    full = (
        '{"match_id": "m1", "temporada": "2020-2021", "match_info": {"match_id": "m1", "season_id": "2020-2021",'
        ' "matchday": 3, "home_team_id": "a", "away_team_id": "b", "home_team_score": 2, "away_team_score": 1,'
        ' "date_game": "2020-09-01 18:00:00"}, "teams": [{"team_id": "a", "team_name": "A", "home_away": "Home",'
        ' "ttl_gls": 2, "ttl_xg": "NA"}, {"team_id": "b", "team_name": "B", "home_away": "away", "ttl_gls": 1},'
        ' {"team_name": "nobody", "home_away": "away"}]}'
    )
    edited = full.replace('"ttl_gls": 2', '"ttl_gls": 3')
    stub = '{"match_id": "m2", "temporada": "2020-2021", "teams": [{"team_id": "c", "home_away": "home", "ttl_gls": 0}]}'
    rows = [
        ("data/L1/2020-2021/matches/match_m1.json", full, t0),
        ("data/L1/2020-2021/matches/match_m2.json", stub, t0),
        ("data/L1/2020-2021/matches/match_m3.json", '{"match_id": "m3", "teams": [', t0),
    ]
    later = [("data/L1/2020-2021/matches/match_m1b.json", edited, t1)]
    schema = "doc_path string, body string, modified_at timestamp"
    return spark.createDataFrame(rows, schema), spark.createDataFrame(rows + later, schema)


def test_document_load_restart_and_upsert(spark):
    first, extended = _docs(spark)
    root = _root()
    load = ing.load_match_documents(spark, first, root)
    assert load.counts == {"found": 3, "loaded": 2, "corrupt": 1, "stubs": 1}
    teams = {(r.match_id, r.team_id): r for r in load.teams.collect()}
    assert set(teams) == {("m1", "a"), ("m1", "b"), ("m2", "c")}
    assert teams[("m1", "a")].team_score == 2 and teams[("m1", "a")].ttl_xg is None
    assert teams[("m1", "a")].home_away == "home"
    assert teams[("m2", "c")].team_score is None and teams[("m2", "c")].season_id == "2020-2021"
    assert [r.doc_path for r in load.quarantine.collect()] == ["data/L1/2020-2021/matches/match_m3.json"]

    again = ing.load_match_documents(spark, extended, root)
    assert again.counts["found"] == 1
    teams = {(r.match_id, r.team_id): r for r in again.teams.collect()}
    assert len(teams) == 3 and teams[("m1", "a")].ttl_gls == 3
    assert again.matches.count() == 1

    unchanged = ing.load_match_documents(spark, extended, root)
    assert unchanged.counts["found"] == 0
    assert sorted(unchanged.teams.collect()) == sorted(again.teams.collect())


def test_upsert_fixtures_is_idempotent(spark):
    d = data_dir("odd")
    deliveries = spark.read.parquet(f"{d}/fixtures.parquet")
    root = _root()
    once = ingest.upsert_fixtures_run(spark, deliveries, root).select(*ingest.FIXTURE_COLUMNS)
    twice = ingest.upsert_fixtures_run(spark, deliveries, root).select(*ingest.FIXTURE_COLUMNS)
    assert once.count() == deliveries.select("match_id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0

    cut = deliveries.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    split_root = _root()
    ingest.upsert_fixtures_run(spark, deliveries.filter(F.col("loaded_at") <= cut), split_root)
    merged = ingest.upsert_fixtures_run(spark, deliveries.filter(F.col("loaded_at") > cut), split_root)
    merged = merged.select(*ingest.FIXTURE_COLUMNS)
    key = ["match_id", "loaded_at"]
    assert merged.select(*key).exceptAll(once.select(*key)).count() == 0
    assert once.select(*key).exceptAll(merged.select(*key)).count() == 0


def test_insert_if_absent_counts(spark):
    d = data_dir("odd")
    deliveries = spark.read.parquet(f"{d}/fixtures.parquet")
    root = _root()
    first = ingest.insert_fixtures_if_absent_run(spark, deliveries, root)
    n_keys = deliveries.select("match_id").distinct().count()
    assert first.inserted == n_keys
    assert first.skipped == deliveries.count() - n_keys
    second = ingest.insert_fixtures_if_absent_run(spark, deliveries, root)
    assert second.inserted == 0 and second.table.count() == n_keys


def test_odd_numbers_as_text_give_null(spark):
    # made-up values that parse as doubles but fit no whole number
    from matchframe.operators.ingest import number

    rows = spark.createDataFrame([("NaN",), ("Infinity",), ("1e30",), ("NA",), ("7.0",)], "v string")
    assert [r[0] for r in rows.select(number(rows.v, "bigint")).collect()] == [None, None, None, None, 7]


def test_text_after_the_document_makes_it_unreadable(spark):
    # made-up bodies: alone, with white space, and followed by text or by another object
    whole = '{"match_id": "m1", "teams": [{"team_id": "a", "ttl_xg": NaN}]}'
    bodies = [whole, f" {whole}\n", f"{whole} x", f"{whole}, {whole}", f"{whole}{whole}", "", None]
    docs = spark.createDataFrame([(str(k), b) for k, b in enumerate(bodies)], "doc_path string, body string")
    readable = {r.doc_path: r.readable for r in ing.parsed_documents(docs).collect()}
    assert readable == {str(k): k < 2 for k in range(len(bodies))}


def test_a_field_of_another_shape_counts_as_absent(spark):
    # made-up document whose match information is text
    body = '{"match_id": "m1", "temporada": "2020-2021", "match_info": "none", "teams": [{"team_id": "a", "ttl_gls": 3}]}'
    parsed = ing.parsed_documents(spark.createDataFrame([("data/L1/x/match_m1.json", body, None)], "doc_path string, body string, modified_at string"))
    assert [(r.readable, r.stub) for r in parsed.collect()] == [(True, True)]
    assert [(r.match_id, r.team_id, r.ttl_gls, r.matchday) for r in ing.document_team_rows(parsed).collect()] == [("m1", "a", 3, None)]
