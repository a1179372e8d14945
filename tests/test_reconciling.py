"""Matchday corrections, team names and league positions on small made-up tables."""

import datetime as dt

from matchframe.operators import features as feat
from matchframe.operators import quality as q


def test_corrections_applied_and_skipped(spark):
    matches = spark.createDataFrame([("a", 1), ("b", 2)], "match_id string, matchday int")
    fixes = [("a", "3", 1), ("a", "4", 2), ("a", "Wk 5", 3), ("b", None, 1), ("unknown", "6", 1)]
    fixes = spark.createDataFrame(fixes, "match_id string, wk string, reported_at int")
    assert tuple(q.fix_counts(matches, fixes).first()) == (1, 4)
    found = {r["match_id"]: (r["matchday"], r["changed"]) for r in q.backfill_matchday(matches, fixes).collect()}
    assert found == {"a": (4, True), "b": (2, False)}


def test_names_meet_on_their_rarest_letters(spark):
    known = spark.createDataFrame([(f"FC Town {k:03d} United", f"t{k:03d}") for k in range(200)], "name string, team_id string")
    raw = spark.createDataFrame([("fc town 017",), ("FC Town 003 United",), ("FC Tow",), ("FC Elsewhere",), ("17",), ("",)], "raw_name string")
    found = {r["raw_name"]: (r["team_id"], r["method"]) for r in q.resolve_team_id(raw, known).collect()}
    assert found == {
        "fc town 017": ("t017", "contains"),
        "FC Town 003 United": ("t003", "exact"),
        "FC Tow": ("t000", "contains"),
        "FC Elsewhere": (None, "none"),
        "17": ("t017", "contains"),
        "": (None, "none"),
    }


def test_positions_start_anew_each_season(spark):
    games = [("s1", 1, "a", "b", 2, 0), ("s1", 2, "b", "a", 0, 1), ("s2", 400, "a", "b", 0, 0), ("s2", 401, "b", "a", 3, 0)]
    rows = [
        ("L", f"m{day}", season, dt.date(2020, 1, 1) + dt.timedelta(day), h, a, hg, ag, "H" if hg > ag else "A" if hg < ag else "D")
        for season, day, h, a, hg, ag in games
    ]
    played = spark.createDataFrame(
        rows, "league string, match_id string, season_id string, date_game date, home_team_id string, away_team_id string, home_goals int, away_goals int, result string"
    )
    found = {r["match_id"]: (r["home_points"], r["away_points"]) for r in feat.position_features(played).collect()}
    assert found == {"m1": (0, 0), "m2": (0, 3), "m400": (0, 0), "m401": (1, 1)}
