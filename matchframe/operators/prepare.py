"""Shared preparation of the stored tables: latest deliveries, played matches, the long form.

Every report and feature starts here:

* ``latest_fixtures``: one schedule row per match, the latest delivery, season codes in
  ``YYYY-YYYY`` form.
* ``played_matches``: fixtures with both scores, plus ``home_goals``, ``away_goals`` and
  ``result`` (H, D, A).
* ``latest_team_rows``: one statistics row per (match, team), the latest load, side lower-cased.
* ``latest_season_rows``: one season-panel row per (season, team), the latest fetch.
* ``team_long``: two rows per played match, one per side, seen from that team.

Deduplication keeps the latest row per key with ``row_number`` over a key-partitioned window;
Spark plans this as a window group limit, so each task only keeps its best row per key before
and after the shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.scalars import result_code, season_long

ORDER_COLS = ("date_game", "match_id")
#: Which of several deliveries with one load time counts: the smallest by these columns.
FIXTURE_TIES = ("date_game", "home_team_id", "away_team_id", "home_team_score", "away_team_score")
TEAM_ROW_TIES = ("home_away", "ttl_gls", "ttl_sh")
SEASON_ROW_TIES = ("matches_played", "ttl_gls", "ttl_tkl")


def latest_per_key(
    df: DataFrame, keys, order_col: str, ties: tuple[str, ...] = (), whole_row: bool = True, ascending: bool = False
) -> DataFrame:
    """Keep one row per key: the latest (or, with ``ascending``, the earliest) by ``order_col``.

    Rows of equal time go by the ``ties`` columns, smallest first, and then by a hash of the whole row,
    so that every run keeps the same one. The hash makes the scan read every column. Reports therefore
    leave it out (``whole_row`` false) and rely on the ``ties`` columns alone.
    """
    order = [F.col(order_col).asc_nulls_last() if ascending else F.col(order_col).desc_nulls_last()]
    order += [F.col(name).asc_nulls_last() for name in ties]
    if whole_row:
        order.append(F.xxhash64(*sorted(name for name, kind in df.dtypes if "map<" not in kind)))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_fixtures(fixtures: DataFrame) -> DataFrame:
    """The current schedule: per match the latest delivery, season ids in long form."""
    return latest_per_key(fixtures, ["match_id"], "loaded_at", FIXTURE_TIES, whole_row=False).withColumn(
        "season_id", season_long("season_id")
    )


def played_matches(latest: DataFrame) -> DataFrame:
    """Matches with both scores, with ``home_goals``, ``away_goals`` and ``result``."""
    return (
        latest.filter(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull())
        .withColumn("home_goals", F.col("home_team_score").cast("int"))
        .withColumn("away_goals", F.col("away_team_score").cast("int"))
        .withColumn("result", result_code("home_goals", "away_goals"))
    )


def played_from_fixtures(fixtures: DataFrame) -> DataFrame:
    return played_matches(latest_fixtures(fixtures))


def latest_team_rows(team_match_stats: DataFrame) -> DataFrame:
    """Per (match, team) the latest loaded statistics row, ``home_away`` lower-cased."""
    return latest_per_key(
        team_match_stats, ["match_id", "team_id"], "loaded_at", TEAM_ROW_TIES, whole_row=False
    ).withColumn("home_away", F.lower("home_away"))


def latest_season_rows(team_season_stats: DataFrame) -> DataFrame:
    """Per (season, team) the latest fetched season-panel row."""
    return latest_per_key(team_season_stats, ["season_id", "team_id"], "fetched_at", SEASON_ROW_TIES, whole_row=False)


def team_long(played: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per played match: the home side's view and the away side's view.

    Columns: league, match_id, season_id, matchday, date_game, side, team_id, opponent_id,
    goals_for, goals_against, outcome (W, D, L), points (3, 1, 0), plus ``extra`` pairs given as
    base names that exist as ``home_<name>`` and ``away_<name>``.
    """
    base = ["league", "match_id", "season_id", "matchday", "date_game"]

    def side(me: str, other: str):
        fields = [
            F.lit(me).alias("side"),
            F.col(f"{me}_team_id").alias("team_id"),
            F.col(f"{other}_team_id").alias("opponent_id"),
            F.col(f"{me}_goals").alias("goals_for"),
            F.col(f"{other}_goals").alias("goals_against"),
        ]
        fields += [F.col(f"{me}_{name}").alias(name) for name in extra]
        fields += [F.col(f"{other}_{name}").alias(f"opp_{name}") for name in extra]
        return F.struct(*fields)

    # both sides from one pass over the matches (a union of two projections would plan the
    # matches, and their deduplication, twice)
    long = played.select(*base, F.explode(F.array(side("home", "away"), side("away", "home"))).alias("_side")).select(
        *base, "_side.*"
    )
    return long.withColumn(
        "outcome",
        F.when(F.col("goals_for") > F.col("goals_against"), "W")
        .when(F.col("goals_for") < F.col("goals_against"), "L")
        .otherwise("D"),
    ).withColumn(
        "points", F.when(F.col("outcome") == "W", 3).when(F.col("outcome") == "D", 1).otherwise(0).cast("long")
    )


def team_window(*extra_keys: str):
    """Each team's matches in a league in kick-off order (ties by match id)."""
    return Window.partitionBy("league", *extra_keys, "team_id").orderBy(*ORDER_COLS)
