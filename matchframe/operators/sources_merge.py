"""One match record from several provider layouts, and the choice of provider per season.

Stored documents, REST schedules and HTML schedule pages each describe matches in their own
layout. ``harmonize_sources`` maps all of them to one set of columns; ``source_priority`` then
keeps, for every league and season, the rows of the first provider in a priority order that has
any. Both are unions, projections and grouped minimums; the per-season choice is one row per
league and season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.scalars import season_long, surrogate_match_id, surrogate_team_id

SOURCE_PRIORITY = ("files", "api", "pages")
MATCH_COLUMNS = (
    "source",
    "league",
    "match_id",
    "season_id",
    "matchday",
    "matchday_defaulted",
    "date_game",
    "home_team",
    "away_team",
    "home_team_id",
    "away_team_id",
    "home_goals",
    "away_goals",
    "home_xg",
    "away_xg",
    "attendance",
    "error",
)


def _standard(df: DataFrame, source: str, defaults: dict) -> DataFrame:
    cols = []
    for name, kind in (
        ("league", "string"),
        ("match_id", "string"),
        ("season_id", "string"),
        ("matchday", "int"),
        ("date_game", "timestamp_ntz"),
        ("home_team", "string"),
        ("away_team", "string"),
        ("home_team_id", "string"),
        ("away_team_id", "string"),
        ("home_goals", "int"),
        ("away_goals", "int"),
        ("home_xg", "double"),
        ("away_xg", "double"),
        ("attendance", "bigint"),
    ):
        expr = defaults.get(name, F.col(name) if name in df.columns else F.lit(None))
        cols.append(expr.cast(kind).alias(name))
    return df.select(F.lit(source).alias("source"), *cols)


def harmonize_sources(documents: DataFrame, api: DataFrame, pages: DataFrame, competitions: DataFrame) -> DataFrame:
    """Match rows of the three providers in one layout.

    ``documents`` comes from parsed match documents, ``api`` from REST team schedules and ``pages``
    from schedule pages; league ids are mapped to league codes through ``competitions``. A missing
    matchday becomes 1 (``matchday_defaulted`` marks it), missing team ids are hashed from the
    name, a missing match id is hashed from season, teams and date, and rows lacking a team or the
    date are kept with an ``error``.
    """
    codes = competitions.select(F.col("league_id").cast("string").alias("_lid"), F.col("league").alias("_code"))
    docs = _standard(documents, "files", {"home_goals": F.col("home_team_score"), "away_goals": F.col("away_team_score")})
    api_rows = api.withColumn("_lid", F.col("league_id").cast("string")).join(codes, "_lid", "left")
    api_std = _standard(api_rows, "api", {"league": F.col("_code")})
    page_rows = pages.withColumn("_lid", F.col("league_id").cast("string")).join(codes, "_lid", "left")
    page_std = _standard(page_rows, "pages", {"league": F.col("_code")})
    rows = docs.unionByName(api_std).unionByName(page_std).withColumn("season_id", season_long("season_id"))
    home_id = F.coalesce("home_team_id", surrogate_team_id("home_team"))
    away_id = F.coalesce("away_team_id", surrogate_team_id("away_team"))
    rows = rows.withColumn("home_team_id", home_id).withColumn("away_team_id", away_id)
    rows = rows.withColumn(
        "match_id", F.coalesce("match_id", surrogate_match_id("season_id", "home_team_id", "away_team_id", "date_game"))
    )
    rows = rows.withColumn("matchday_defaulted", F.col("matchday").isNull()).withColumn(
        "matchday", F.coalesce("matchday", F.lit(1))
    )
    error = (
        F.when(F.col("home_team_id").isNull() | F.col("away_team_id").isNull(), F.lit("missing team"))
        .when(F.col("date_game").isNull(), F.lit("missing date"))
        .when(F.col("league").isNull(), F.lit("unknown league"))
    )
    return rows.withColumn("error", error).select(*MATCH_COLUMNS)


def source_priority(matches: DataFrame, priority=SOURCE_PRIORITY) -> DataFrame:
    """Keep, per league and season, only the rows of the first provider in ``priority`` that has
    rows there; providers outside the list come last, in name order."""
    order = F.array(*[F.lit(s) for s in priority])
    rank = F.when(F.array_position(order, F.col("source")) > 0, F.array_position(order, F.col("source"))).otherwise(
        F.lit(len(priority) + 1)
    )
    ranked = matches.withColumn("_rank", rank)
    best = ranked.groupBy("league", "season_id").agg(F.min(F.struct("_rank", "source")).alias("_best"))
    return (
        ranked.join(best, ["league", "season_id"])
        .filter(F.col("source") == F.col("_best.source"))
        .drop("_rank", "_best")
    )


def source_choice(matches: DataFrame, priority=SOURCE_PRIORITY) -> DataFrame:
    """Per league and season: the providers with rows, their row counts and the chosen one."""
    kept = source_priority(matches, priority).select("league", "season_id", F.col("source").alias("chosen")).distinct()
    counts = matches.groupBy("league", "season_id").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count(F.lit(1)).alias("rows"),
    )
    return counts.join(kept, ["league", "season_id"], "left")
