"""Players over a season of match reports: totals, rates, and the goals with and without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.report_pages import league_and_season, player_match_stats, report_fault, segment

SEASON_TOTALS = (
    "minutes",
    "goals",
    "assists",
    "shots",
    "shots_on_target",
    "cards_yellow",
    "cards_red",
    "tackles",
    "interceptions",
    "passes_completed",
    "passes",
    "xg",
)
SEASON_KEYS = ("league_id", "season_id", "team_id", "player_id")
GOALS = ("goal", "penalty_goal", "own_goal")


def player_season_stats(reports: DataFrame) -> DataFrame:
    """Totals per league, season, team and player, with goals, assists and expected goals per 90 minutes.

    Rows without a player's id are left out; a missing figure adds nothing.
    """
    rows = player_match_stats(reports.select("*", *league_and_season()), ("league_id", "season_id")).filter("player_id is not null")
    totals = rows.groupBy(*SEASON_KEYS).agg(
        F.max("player").alias("player"),
        F.count_distinct("match_id").alias("matches"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast(rows.schema[name].dataType).alias(name) for name in SEASON_TOTALS],
    )
    rate = lambda name: F.when(F.col("minutes") > 0, 90.0 * F.col(name) / F.col("minutes")).alias(f"{name}_per_90")
    return totals.select("*", *map(rate, ("goals", "assists", "xg")))


def _presence(events: Column, side: Column, player: Column, starts: Column) -> Column:
    """Follow the events of a match and add up the goals for and against while ``player`` is on the pitch.

    ``events`` have the ids of the first and second player linked as ``first`` and ``second``.
    """

    def step(state: Column, event: Column) -> Column:
        counts = event["event_type"].isin(*GOALS) & state["on"]
        enters = (event["event_type"] == "substitute_in") & (event["first"] == player)
        leaves = ((event["event_type"] == "substitute_in") & (event["second"] == player)) | ((event["event_type"] == "red_card") & (event["first"] == player))
        on = F.when(F.coalesce(enters, F.lit(False)), True).when(F.coalesce(leaves, F.lit(False)), False).otherwise(state["on"])
        own = event["side"] == side
        return F.struct(
            on.alias("on"),
            (state["goals_for"] + F.when(counts & own, 1).otherwise(0)).alias("goals_for"),
            (state["goals_against"] + F.when(counts & ~own, 1).otherwise(0)).alias("goals_against"),
        )

    none = F.lit(0)
    return F.aggregate(events, F.struct(starts.alias("on"), none.alias("goals_for"), none.alias("goals_against")), step)


def _side(team: Column) -> Column:
    return F.when(team == 0, "home").otherwise("away")


def _starters_known(team: Column) -> Column:
    """If the line-up of a team (0 or 1) has a bench."""
    return F.exists("lineups", lambda line: (line["team"] == team) & line["starter"].isNotNull())


def _squad(team: Column) -> tuple[Column, Column]:
    """Id and name of each starter of a team (0 or 1), and of the starters and all who came on."""
    own = F.filter("lineups", lambda line: (line["team"] == team) & line["starter"])
    starters = F.transform(own, lambda line: F.struct(segment(line["link"], "players").alias("id"), line["player"].alias("name")))
    entered = F.filter("events", lambda event: (event["event_type"] == "substitute_in") & (event["side"] == _side(team)))
    entered = F.transform(entered, lambda event: F.struct(segment(F.get(event["links"], F.lit(0)), "players").alias("id"), event["player1"].alias("name")))
    return starters, F.concat(starters, entered)


def player_impact(reports: DataFrame) -> DataFrame:
    """Goals for and against a player's team with the player on the pitch and without, per league, season and team.

    ``reports`` has one row per match. Line-ups say who starts; substitutions and red cards follow in the order of the
    page. Incomplete reports don't count, nor does a match for a team whose line-up has no bench, since its starters are
    unknown. Each player is followed within the report, so that only sums for each player and team are moved.
    """
    good = reports.filter(report_fault(F.col("teams"), F.col("rows")).isNull())
    team, first = F.col("_team"), F.lit(0)
    starters, players = _squad(team)
    sides = good.select(*league_and_season(), "lineups", "events", "teams", F.posexplode("teams").alias("_team", "team"))
    linked = lambda event: [segment(F.get(event["links"], F.lit(k)), "players").alias(name) for k, name in enumerate(("first", "second"))]
    # a report that names one team twice counts a player listed for both once
    named_before = (team == 1) & (segment("team.link", "squads") == segment(F.get("teams", first)["link"], "squads")) & _starters_known(first)
    sides = sides.filter(_starters_known(team)).select(
        "league_id",
        "season_id",
        segment("team.link", "squads").alias("team_id"),
        _side(team).alias("side"),
        "events",
        F.transform("events", lambda event: F.struct(event["side"], event["event_type"], *linked(event))).alias("linked_events"),
        starters.alias("starters"),
        F.when(named_before, F.array_except(players, _squad(first)[1])).otherwise(players).alias("players"),
    )
    scored = F.filter("events", lambda event: event["event_type"].isin(*GOALS))
    ours = F.size(F.filter(scored, lambda event: event["side"] == F.col("side")))
    teams = sides.groupBy("league_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("team_matches"), F.sum(ours).alias("_for"), F.sum(F.size(scored) - ours).alias("_against")
    )

    def followed(player: Column) -> Column:
        starts = F.exists("starters", lambda starter: starter["id"] == player)
        names = F.transform(F.filter("players", lambda own: own["id"] == player), lambda own: own["name"])
        goals = _presence(F.col("linked_events"), F.col("side"), player, F.coalesce(starts, F.lit(False)))
        return F.struct(player.alias("id"), F.array_max(names).alias("name"), goals.alias("goals"))

    # a player may come on again, or be listed twice
    ids = F.array_distinct(F.filter(F.col("players")["id"], lambda player: player.isNotNull()))
    players = sides.select("league_id", "season_id", "team_id", F.explode(F.transform(ids, followed)).alias("player"))
    totals = players.groupBy("league_id", "season_id", "team_id", F.col("player.id").alias("player_id")).agg(
        F.max("player.name").alias("player"),
        F.count(F.lit(1)).alias("matches"),
        F.sum("player.goals.goals_for").alias("goals_for_on"),
        F.sum("player.goals.goals_against").alias("goals_against_on"),
    )
    key = F.struct("league_id", "season_id", "team_id")
    joined = totals.withColumn("_key", key).join(teams.select(key.alias("_team"), "team_matches", "_for", "_against"), F.col("_key").eqNullSafe(F.col("_team")))
    return joined.select(
        *SEASON_KEYS,
        "player",
        "matches",
        "team_matches",
        "goals_for_on",
        "goals_against_on",
        (F.col("_for") - F.col("goals_for_on")).alias("goals_for_off"),
        (F.col("_against") - F.col("goals_against_on")).alias("goals_against_off"),
    )
