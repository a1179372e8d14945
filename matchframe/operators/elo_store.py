"""Elo ratings that are saved after each run and carried on from there.

A run reads only matches from its predecessor's end on, puts them behind the saved ratings of their
league and folds them in kick-off order. Ratings are stored with the settings that made them.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.ingest import BatchLog
from matchframe.operators.prepare import latest_fixtures, played_matches
from matchframe.operators.sweeps import ELO_HOME_ADVANTAGE, ELO_INITIAL, ELO_K

RATINGS = "league string, team_id string, rating double, new_matches bigint"


@dataclass(frozen=True)
class EloSettings:
    """How far a result moves ratings, what playing at home is worth, and where new teams start."""

    k: float = ELO_K
    home_advantage: float = ELO_HOME_ADVANTAGE
    initial: float = ELO_INITIAL


def rate_matches(played: DataFrame, saved: DataFrame | None = None, settings: EloSettings = EloSettings()) -> DataFrame:
    """Each team's rating per league after ``played``, starting from ``saved`` (league, team_id, rating) where it has one.

    ``new_matches`` counts the team's matches in ``played``. Leagues are spread over tasks and each is read in order
    as a stream, so a task holds the ratings of one league's teams, not its matches.
    """
    points = F.when(F.col("result") == "H", 1.0).when(F.col("result") == "D", 0.5).otherwise(0.0)
    rows = played.select("league", "date_game", "match_id", F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"), points.alias("value"))
    rows = rows.withColumn("step", F.lit(1))
    if saved is not None:
        held = saved.select("league", F.col("team_id").alias("home"), F.col("rating").alias("value"), F.lit(0).alias("step"))
        rows = rows.unionByName(held, allowMissingColumns=True)

    def fold(batches):
        league, ratings, played_by = None, {}, {}

        def finished():
            return pd.DataFrame({"league": league, "team_id": list(ratings), "rating": list(ratings.values()), "new_matches": [played_by.get(t, 0) for t in ratings]})

        for batch in batches:
            for now, step, home, away, value in zip(*(batch[name] for name in ("league", "step", "home", "away", "value")), strict=True):
                if now != league:
                    if ratings:
                        yield finished()
                    league, ratings, played_by = now, {}, {}
                if step == 0:
                    ratings[home] = value
                    continue
                own, other = ratings.get(home, settings.initial), ratings.get(away, settings.initial)
                gain = settings.k * (value - 1 / (1 + 10 ** ((other - own - settings.home_advantage) / 400)))
                ratings[home], ratings[away] = own + gain, other - gain
                for team in (home, away):
                    played_by[team] = played_by.get(team, 0) + 1
        if ratings:
            yield finished()

    ordered = rows.repartition("league").sortWithinPartitions("league", "step", "date_game", "match_id")
    return ordered.mapInPandas(fold, RATINGS)


def continue_ratings(spark: SparkSession, fixtures: DataFrame, root: str, until: str | None = None, settings: EloSettings = EloSettings()) -> DataFrame:
    """Rate the matches up to ``until`` (exclusive; all if None) that no earlier run under ``root`` has rated, save the ratings and return them.

    The first run reads the whole schedule. Later ones read only deliveries dated from the last run's end on,
    and leave out matches that it already knew by an earlier date. Settings must be those of the saved ratings.
    Scores that are corrected, and matches that are delivered, after their date was rated do not change ratings.
    """
    log = BatchLog(spark, root)
    last = log.latest()
    marks = {name: repr(value) for name, value in asdict(settings).items()}
    saved = None
    if last:
        if {name: last[name] for name in marks} != marks:
            raise ValueError("the saved ratings were made with other settings")
        if last["until"] == "":
            raise ValueError("the saved ratings already cover all matches")
        saved = spark.read.parquet(last["ratings"])
        known = spark.read.parquet(*[row["known"] for row in log.entries().select("known").collect()])
        fixtures = fixtures.filter(F.col("date_game") >= F.lit(last["until"]).cast("timestamp_ntz")).join(known, "match_id", "left_anti")
    latest = latest_fixtures(fixtures)
    if until is not None:
        latest = latest.filter(F.col("date_game") < F.lit(until).cast("timestamp_ntz"))
    folders = {name: log.new_folder(name) for name in ("ratings", "known")}
    rate_matches(played_matches(latest), saved, settings).write.parquet(folders["ratings"])
    latest.select("match_id").write.parquet(folders["known"])
    log.commit({**folders, **marks, "until": until or ""})
    return spark.read.parquet(folders["ratings"])


TUNED_K, TUNED_HOME_ADVANTAGE = (10, 20, 30, 40), (0, 50, 100, 150)


def tune_elo(split_matches: DataFrame, ks=TUNED_K, home_advantages=TUNED_HOME_ADVANTAGE) -> DataFrame:
    """Errors of every pair of settings per league, and the ``best`` pair by the training matches.

    ``split_matches`` has ``split`` train or test, where a league's training matches come first. Ratings move over those
    and stay fixed for the test matches; both errors are mean squares of actual minus expected score. All settings are
    tried in one pass over each league. Of equally good ones the least ``k``, then the least home advantage, is best.
    """
    grid = [(k, home) for k in ks for home in home_advantages]
    step, edge = (np.array([pair[k] for pair in grid], dtype=float) for k in (0, 1))
    points = F.when(F.col("result") == "H", 1.0).when(F.col("result") == "D", 0.5).otherwise(0.0)
    rows = split_matches.select("league", "date_game", "match_id", "home_team_id", "away_team_id", points.alias("score"), (F.col("split") == "train").alias("train"))

    def fold(batches):
        league, start, ratings, errors, seen = None, np.full(len(grid), ELO_INITIAL), {}, None, None

        def finished():
            means = [errors[k] / seen[k] if seen[k] else [None] * len(grid) for k in (True, False)]
            columns = {"league": league, "k": [k for k, _ in grid], "home_advantage": [home for _, home in grid]}
            return pd.DataFrame({**columns, "train_error": means[0], "test_error": means[1]})

        for batch in batches:
            for now, home, away, score, train in zip(*(batch[c] for c in ("league", "home_team_id", "away_team_id", "score", "train")), strict=True):
                if now != league:
                    if errors:
                        yield finished()
                    league, ratings, errors, seen = now, {}, {True: np.zeros(len(grid)), False: np.zeros(len(grid))}, {True: 0, False: 0}
                own, other, train = ratings.get(home, start), ratings.get(away, start), bool(train)
                miss = score - 1 / (1 + 10 ** ((other - own - edge) / 400))
                errors[train] += miss**2
                seen[train] += 1
                if train:
                    ratings[home], ratings[away] = own + step * miss, other - step * miss
        if errors:
            yield finished()

    ordered = rows.repartition("league").sortWithinPartitions("league", "date_game", "match_id")
    tried = ordered.mapInPandas(fold, "league string, k int, home_advantage int, train_error double, test_error double")
    least = F.min("train_error").over(Window.partitionBy("league"))
    near = F.col("train_error").isNull() | (F.col("train_error") <= least + 1e-9)
    first = F.min(F.when(near, F.struct("k", "home_advantage"))).over(Window.partitionBy("league"))
    return tried.withColumn("best", F.struct("k", "home_advantage") == first)
