"""Saved ratings carried on in several runs equal those of one run, and later runs read only later matches."""

import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from matchframe.operators.baselines import data_split
from matchframe.operators.elo_store import EloSettings, continue_ratings, rate_matches, tune_elo
from matchframe.operators.features import elo_ratings
from matchframe.operators.prepare import played_from_fixtures


def by_team(df):
    return {(r.league, r.team_id): r.rating for r in df.collect()}


def test_three_runs_equal_one(spark, tmp_path):
    fixtures = spark.read.parquet(f"{data_dir('sf0.001')}/fixtures.parquet")
    root = str(tmp_path / "elo")
    first = by_team(continue_ratings(spark, fixtures, root, "2020-07-01 00:00:00"))
    second = by_team(continue_ratings(spark, fixtures, root, "2022-07-01 00:00:00"))
    # earlier matches are not needed again, and a late copy of a rated one with a new date changes nothing
    moved = fixtures.filter("date_game < '2020-07-01'").limit(50).withColumn("date_game", F.lit("2023-01-01").cast("timestamp_ntz"))
    last = continue_ratings(spark, fixtures.filter("date_game >= '2022-07-01'").unionByName(moved), root)
    whole = by_team(elo_ratings(played_from_fixtures(fixtures)))
    assert first != second != whole
    assert by_team(last) == pytest.approx(whole)
    for league in {league for league, _ in whole}:
        held = [rating for (own, _), rating in whole.items() if own == league]
        assert sum(held) / len(held) == pytest.approx(1500)
    with pytest.raises(ValueError, match="all matches"):
        continue_ratings(spark, fixtures, root)


def test_other_settings_are_refused_and_empty_runs_keep_ratings(spark, tmp_path):
    fixtures = spark.read.parquet(f"{data_dir('sf0.001')}/fixtures.parquet").filter("date_game < '2017-07-01'")
    root = str(tmp_path / "elo")
    saved = continue_ratings(spark, fixtures, root, "2017-07-01 00:00:00")
    with pytest.raises(ValueError, match="other settings"):
        continue_ratings(spark, fixtures, root, settings=EloSettings(k=30.0))
    later = continue_ratings(spark, fixtures, root, "2018-07-01 00:00:00")
    assert by_team(later) == by_team(saved) and {r.new_matches for r in later.collect()} == {0}
    assert rate_matches(played_from_fixtures(fixtures.limit(0))).count() == 0


def test_tuned_settings_equal_single_runs(spark):
    split = data_split(played_from_fixtures(spark.read.parquet(f"{data_dir('sf0.001')}/fixtures.parquet"))).cache()
    got = {(r.league, r.k, r.home_advantage): r for r in tune_elo(split).collect()}
    matches = split.orderBy("league", "date_game", "match_id").collect()
    best = {}
    for (league, k, home), row in got.items():
        ratings, errors = {}, {"train": [], "test": []}
        for m in matches:
            if m.league == league:
                own, other = ratings.get(m.home_team_id, 1500), ratings.get(m.away_team_id, 1500)
                miss = {"H": 1, "D": 0.5, "A": 0}[m.result] - 1 / (1 + 10 ** ((other - own - home) / 400))
                errors[m.split].append(miss**2)
                if m.split == "train":
                    ratings[m.home_team_id], ratings[m.away_team_id] = own + k * miss, other - k * miss
        for name, value in (("train", row.train_error), ("test", row.test_error)):
            assert value == (pytest.approx(sum(errors[name]) / len(errors[name])) if errors[name] else None)
        best.setdefault(league, []).append((round(row.train_error, 9), k, home))
    assert {league: min(rows)[1:] for league, rows in best.items()} == {r.league: (r.k, r.home_advantage) for r in got.values() if r.best}
    assert len(got) == 16 * len(best) and sum(r.best for r in got.values()) == len(best)
