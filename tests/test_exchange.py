"""Match document export (round trip through the document ingest) and stacking of drifting tables."""

import json

from pyspark.sql import functions as F

from matchframe.operators import exchange as ex
from matchframe.operators import ingest as ing
from matchframe.operators.prepare import latest_team_rows
from matchframe.sources import tables


def test_exported_documents_load_back_unchanged(spark, small_dir, tmp_path):
    from matchframe.plans import exchange

    rows = latest_team_rows(tables.team_match_stats(spark, small_dir))
    out = exchange.export_match_json(spark, small_dir, str(tmp_path / "docs"))
    assert out.count() == rows.select("match_id").distinct().count()
    docs = out.select(
        F.concat(F.lit("data/"), "league", F.lit("/"), "season_id", F.lit("/matches/match_"), "match_id", F.lit(".json")).alias(
            "doc_path"
        ),
        "body",
        F.lit("2025-01-01 00:00:00").cast("timestamp").alias("modified_at"),
    )
    written = json.loads(out.first()["body"])["teams"][0]
    assert set(written) == set(rows.columns) - {"match_id", "league", "season_id", "loaded_at"}
    back = ing.document_team_rows(ing.parsed_documents(docs))
    stats = list(ing.DOCUMENT_STATS)
    a = back.select("match_id", "team_id", *stats)
    b = rows.select("match_id", "team_id", *[F.col(s).cast(k).alias(s) for s, k in ing.DOCUMENT_STATS.items()])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_document_layout_and_percentages(spark):
    team_rows = spark.createDataFrame(
        [
            ("m1", "L-1", "2020-2021", "t2", "B", "away", 3, 1, 200, 150),
            ("m1", "L-1", "2020-2021", "t1", "A", "home", 0, 0, 300, 241),
        ],
        ["match_id", "league", "season_id", "team_id", "team_name", "home_away", "ttl_sh", "ttl_sot", "ttl_pass_att", "ttl_pass_cmp"],
    )
    matches = spark.createDataFrame([], "match_id string, league string, season_id string, matchday int, home_team string, "
                                    "away_team string, home_team_id string, away_team_id string, home_team_score int, "
                                    "away_team_score int, date_game timestamp")
    doc = ex.match_documents(team_rows, matches).collect()[0]
    assert doc.doc_path == "data/L-1/2020-2021/matches/match_m1.json"
    body = json.loads(doc.body)
    assert body["match_info"] is None and body["temporada"] == "2020-2021"
    assert [t["team_id"] for t in body["teams"]] == ["t1", "t2"]
    assert body["teams"][0]["pct_sot"] is None and body["teams"][0]["pct_pass_cmp"] == 80.3
    assert body["teams"][1]["pct_sot"] == 33.3 and body["teams"][1]["pct_pass_cmp"] == 75.0


def test_stack_tables_fills_missing_columns_and_reports_drift(spark):
    cells = spark.createDataFrame(
        [
            ("api", "1", "2015-2016", "a", "stats_goals", "10"),
            ("api", "1", "2015-2016", "a", "passing_cmp", "300"),
            ("api", "1", "2015-2016", "b", "stats_goals", "7"),
            ("api", "1", "2016-2017", "a", "stats_goals", "12"),
            ("api", "1", "2016-2017", "a", "misc_fouls", "40"),
        ],
        ["source", "league_id", "season_id", "row_key", "column", "value"],
    )
    wide = ex.stack_tables(cells).toPandas().set_index(["season_id", "row_key"]).sort_index()
    assert set(wide.columns) >= {"stats_goals", "passing_cmp", "misc_fouls", "missing_columns"}
    assert wide.loc[("2015-2016", "b"), "passing_cmp"] is None
    assert wide.loc[("2016-2017", "a"), "passing_cmp"] is None and wide.loc[("2016-2017", "a"), "misc_fouls"] == "40"
    assert list(wide.loc[("2016-2017", "a"), "missing_columns"]) == ["passing_cmp"]
    report = ex.drift_report(cells).toPandas().set_index("season_id")
    assert report.loc["2015-2016", "added_columns"] is None
    assert list(report.loc["2016-2017", "added_columns"]) == ["misc_fouls"]
    assert list(report.loc["2016-2017", "dropped_columns"]) == ["passing_cmp"]
    assert report.loc["2015-2016", "rows"] == 2


def test_drift_jobs_on_stored_tables(spark, small_dir):
    from matchframe.plans import exchange

    wide = exchange.union_drifting_schemas(spark, small_dir)
    assert "null" not in wide.columns
    assert wide.groupBy("source", "league_id", "season_id", "row_key").count().filter("count > 1").count() == 0


def test_schedule_cells_keep_tables_apart_and_skip_headers(spark):
    page = "http://host/en/comps/9/2020-2021/schedule"
    row = lambda table, n, text, section="body", kind=None: (page, table, n, section, kind, "gameweek", text)
    cells = spark.createDataFrame(
        [row("sched_a", 0, "Wk", "head"), row("sched_a", 1, "1"), row("sched_a", 2, "Wk", kind="thead"), row("sched_a", 3, "", kind="spacer partial_table"), row("sched_b", 1, "7")],
        "url string, table_id string, row int, section string, row_class string, stat string, text string",
    )
    wide = ex.stack_tables(ex.schedule_cells(cells)).collect()
    assert sorted((r["league_id"], r["season_id"], r["gameweek"]) for r in wide) == [("9", "2020-2021", "1"), ("9", "2020-2021", "7")]


def test_written_documents_take_less_room_than_their_text(spark, tmp_path):
    bodies = [f'{{"match_id": "{k}", "teams": [{{"goals": {k % 5}, "shots": 12}}, {{"goals": 1, "shots": 9}}]}}' for k in range(500)]
    docs = spark.createDataFrame([("L", "2020-2021", body) for body in bodies], "league string, season_id string, body string")
    ex.write_documents(docs, str(tmp_path / "docs"))
    assert sorted(row.value for row in spark.read.text(str(tmp_path / "docs")).collect()) == sorted(bodies)
    size = sum(file.stat().st_size for file in (tmp_path / "docs").rglob("part-*"))
    assert size < sum(map(len, bodies)) / 2
