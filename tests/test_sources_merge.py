"""Provider harmonisation and per-season provider choice, on small made-up rows."""

import datetime as dt

from matchframe.operators import sources_merge as sm


def _inputs(spark):
    docs = spark.createDataFrame(
        [("m1", "AAA-0001", "2019-20", 3, dt.datetime(2019, 9, 1, 15), "A", "B", "a", "b", 2, 1)],
        "match_id string, league string, season_id string, matchday int, date_game timestamp_ntz, home_team string, "
        "away_team string, home_team_id string, away_team_id string, home_team_score int, away_team_score int",
    )
    api = spark.createDataFrame(
        [
            ("m1", 1, "2019-2020", dt.date(2019, 9, 1), "a", "b", 2, 1),
            ("m7", 1, "2020-2021", dt.date(2020, 9, 1), "a", "c", 0, 0),
        ],
        "match_id string, league_id bigint, season_id string, date_game date, home_team_id string, away_team_id string, "
        "home_goals int, away_goals int",
    )
    pages = spark.createDataFrame(
        [
            (1, "2021-2022", None, dt.datetime(2021, 9, 1, 15), "A", "C", 1.2, 0.4, 1, 0, 1000, None),
            (9, "2021-2022", 2, None, "A", None, None, None, None, None, None, "p2"),
        ],
        "league_id bigint, season_id string, matchday int, date_game timestamp_ntz, home_team string, away_team string, "
        "home_xg double, away_xg double, home_goals int, away_goals int, attendance bigint, match_id string",
    )
    comps = spark.createDataFrame([("AAA-0001", 1)], "league string, league_id bigint")
    return docs, api, pages, comps


def test_harmonize_sources_fills_keys_and_marks_errors(spark):
    rows = sm.harmonize_sources(*_inputs(spark)).toPandas()
    assert len(rows) == 5
    docs = rows[rows.source == "files"].iloc[0]
    assert docs.season_id == "2019-2020" and docs.home_goals == 2 and not docs.matchday_defaulted
    page = rows[(rows.source == "pages") & rows.error.isna()].iloc[0]
    assert page.league == "AAA-0001" and page.matchday == 1 and page.matchday_defaulted
    assert len(page.home_team_id) == 8 and len(page.match_id) == 8
    bad = rows[rows.match_id == "p2"].iloc[0]
    assert bad.error == "missing team"
    api = rows[rows.source == "api"]
    assert set(api.league) == {"AAA-0001"} and api.date_game.notna().all()


def test_source_priority_takes_first_provider_with_rows(spark):
    merged = sm.harmonize_sources(*_inputs(spark))
    kept = sm.source_priority(merged).toPandas()
    by_season = kept.groupby("season_id").source.unique().to_dict()
    assert list(by_season["2019-2020"]) == ["files"]
    assert list(by_season["2020-2021"]) == ["api"]
    assert list(by_season["2021-2022"]) == ["pages"]
    swapped = sm.source_priority(merged, priority=("api", "files")).toPandas()
    assert list(swapped[swapped.season_id == "2019-2020"].source.unique()) == ["api"]
    choice = sm.source_choice(merged).toPandas().set_index("season_id")
    assert list(choice.loc["2019-2020", "sources"]) == ["api", "files"] and choice.loc["2019-2020", "chosen"] == "files"
