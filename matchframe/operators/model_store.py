"""Saved league models that score fixtures named by a caller.

``save_models`` is a run of its own: it trains on played matches and writes all that scoring needs, namely
the models, the teams' names, their state after the last match and how often pairs have met.
``score_requests`` reads those tables and fits nothing, however often it is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import features as feat
from matchframe.operators import models as md
from matchframe.operators.baselines import most_likely_result, reconcile_scoreline
from matchframe.session import checkpoint_table

REST_DAYS = 7


def save_models(spark: SparkSession, played: DataFrame, path: str) -> None:
    """Train league models and the generic one on ``played`` and write them, with all team state, below ``path``."""
    played = checkpoint_table(spark, played, "played-matches")
    elo = checkpoint_table(spark, feat.elo_features(played), "elo-ratings")
    cols = list(md.FIXTURE_MODEL_FEATURES)
    train = md.fill_features(md.label_columns(feat.feature_table(played, elo=elo)), cols)
    train = checkpoint_table(spark, train, "training-matches")
    md.fit_models(spark, train, cols, md.domestic_leagues(played)).write.parquet(f"{path}/models")

    state = feat.post_match_state(played, elo=elo)
    values = [name for name in state.columns if name not in ("league", "team_id", "match_id", "date_game")]
    last = F.max_by(F.struct(*values), F.struct("date_game", "match_id"))
    state.groupBy("league", "team_id").agg(last.alias("state")).select("league", "team_id", "state.*").write.parquet(f"{path}/teams")

    sides = F.explode(F.array(*[F.struct(F.col(f"{s}_team").alias("name"), F.col(f"{s}_team_id").alias("team_id")) for s in ("home", "away")]))
    names = played.select("league", sides.alias("side")).groupBy("league", "side.name").agg(F.min("side.team_id").alias("team_id"))
    names.filter("name is not null").write.parquet(f"{path}/names")
    played.groupBy("league", *feat.pair_columns()).agg(F.count(F.lit(1)).cast("int").alias("h2h_count")).write.parquet(f"{path}/pairs")


def resolve_names(requests: DataFrame, names: DataFrame, aliases: DataFrame) -> DataFrame:
    """``requests`` with ``home_team_id`` and ``away_team_id``: the smallest id that a name has in the request's league,
    else the smallest that has a name there for which it is an alias, else null."""
    by_alias = names.join(aliases.select("alias", F.col("team_name").alias("name")), "name").groupBy("league", "alias").agg(F.min("team_id").alias("team_id"))
    known = names.select("league", "name", F.lit(0).alias("rank"), "team_id").unionByName(
        by_alias.select("league", F.col("alias").alias("name"), F.lit(1).alias("rank"), "team_id")
    )
    known = known.groupBy("league", "name").agg(F.min_by("team_id", "rank").alias("team_id"))
    for side in ("home", "away"):
        own = known.select("league", F.col("name").alias(f"{side}_team"), F.col("team_id").alias(f"{side}_team_id"))
        requests = requests.join(own, ["league", f"{side}_team"], "left")
    return requests


def score_requests(spark: SparkSession, requests: DataFrame, aliases: DataFrame, path: str) -> DataFrame:
    """One row per request (request_id, league, home_team, away_team): result probabilities, a scoreline that agrees and a confidence.

    Models and team state come from ``path``; a league without a model of its own uses the generic one. Both teams count
    as rested for a week. A request with a name that the league doesn't know has the error "unknown team" and nothing else.
    """
    stored = {name: spark.read.parquet(f"{path}/{name}") for name in ("models", "teams", "names", "pairs")}
    asked = requests.select("request_id", "league", "home_team", "away_team")
    found = resolve_names(asked, stored["names"], aliases)
    for side in ("home", "away"):
        state = stored["teams"]
        state = state.select("league", *[F.col(name).alias(f"{side}_{name}") for name in state.columns if name != "league"])
        found = found.join(state, ["league", f"{side}_team_id"], "left").withColumn(f"{side}_rest_days", F.lit(REST_DAYS))
    pair = [F.least("home_team_id", "away_team_id").alias("team_a"), F.greatest("home_team_id", "away_team_id").alias("team_b")]
    found = found.select("*", *pair).join(stored["pairs"], ["league", "team_a", "team_b"], "left").fillna(0, ["h2h_count"])

    scored = md.score_linear(md.fixture_model_input(found), stored["models"], md.FIXTURE_MODEL_FEATURES)
    chances = [F.col(name) for name in ("p_home", "p_draw", "p_away")]
    scored = scored.withColumn("predicted", most_likely_result(*chances))
    home, away, confidence = reconcile_scoreline(F.col("predicted"), F.col("exp_home_goals"), F.col("exp_away_goals"), F.greatest(*chances))
    known = F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
    out = {name: F.col(name) for name in ("home_team_id", "away_team_id", "p_home", "p_draw", "p_away", "predicted")}
    out |= {"home_goals": home, "away_goals": away, "confidence": confidence}
    return scored.select("request_id", *[F.when(known, value).alias(name) for name, value in out.items()], F.when(~known, "unknown team").alias("error"))
