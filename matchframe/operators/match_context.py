"""More match-level reports and table helpers: grouped profiles, per-matchday views, context by
result, period and team, running team evolution, rivalry leaderboards, per-player rates, name and
key checks.

All of these are grouped aggregates, windows partitioned by league and team, or equi-joins; the
per-league statistics they join back (maximum matchday, result shares) are one row per league.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.stats import safe_corr
from matchframe.operators.match_reports import metric_rows
from matchframe.operators.prepare import ORDER_COLS

PROFILE_METRICS = ("ttl_gls", "ttl_sh", "ttl_sot", "ttl_xg", "avg_poss", "pct_pass_cmp", "ttl_tkl", "ttl_yellow_cards")
PROGRESSION_METRICS = ("ttl_gls", "ttl_sh", "pct_sot", "avg_poss", "ttl_yellow_cards", "ttl_red_cards")


def stats_with_schedule(team_rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Each statistics row with its match's matchday and kick-off from the schedule (left join)."""
    sched = matches.select("match_id", "matchday", "date_game")
    return team_rows.drop("matchday", "date_game").join(sched, "match_id", "left")


def grouped_profile(rows: DataFrame, by, metrics=PROFILE_METRICS) -> DataFrame:
    """Mean, sample std, min, max, count and sum of each metric per group of ``by``."""
    by = list(by)
    long = metric_rows(rows, by, metrics)
    return long.groupBy(*by, "metric").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("value").alias("count"),
        F.sum("value").alias("sum"),
    )


def matchday_team_results(long: DataFrame) -> DataFrame:
    """Per league, season, matchday and team: goals for and against, and the result, opponent and
    side of the team's first match of that matchday."""
    first = F.struct(*ORDER_COLS)
    return (
        long.filter(F.col("matchday").isNotNull())
        .groupBy("league", "season_id", "matchday", "team_id")
        .agg(
            F.sum("goals_for").cast("long").alias("goals_for"),
            F.sum("goals_against").cast("long").alias("goals_against"),
            F.min_by("outcome", first).alias("result"),
            F.min_by("opponent_id", first).alias("opponent_id"),
            F.min_by("side", first).alias("side"),
        )
    )


def matchday_progression(rows: DataFrame, metrics=PROGRESSION_METRICS, across_seasons: bool = False) -> DataFrame:
    """Per matchday (within each season, or across seasons): team rows, and the sum and mean of
    goals, shots, on-target percent, possession and cards. Rows without a matchday are left out."""
    keys = ["league", "matchday"] if across_seasons else ["league", "season_id", "matchday"]
    present = [m for m in metrics if m in rows.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in present:
        aggs += [F.sum(m).cast("double").alias(f"{m}_sum"), F.avg(m).alias(f"{m}_mean")]
    return rows.filter(F.col("matchday").isNotNull()).groupBy(*keys).agg(*aggs)


def team_context(long: DataFrame) -> DataFrame:
    """Per league and team: matches, win percent, mean goals for and against, and the league's
    share of wins, draws and losses over all team rows."""
    league = long.groupBy("league").agg(
        *[(100.0 * F.avg((F.col("outcome") == o).cast("double"))).alias(f"league_{n}_share") for o, n in (("W", "win"), ("D", "draw"), ("L", "loss"))]
    )
    team = long.groupBy("league", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        (100.0 * F.avg((F.col("outcome") == "W").cast("double"))).alias("win_pct"),
        F.avg("goals_for").alias("mean_goals_for"),
        F.avg("goals_against").alias("mean_goals_against"),
    )
    # one row per league: bounded by the number of leagues, safe to broadcast
    return team.join(F.broadcast(league), "league")


def _period(md, mx):
    t = F.floor(mx / 3)
    ten = (
        F.when(md <= 10, "1-10")
        .when(md <= 20, "11-20")
        .when(md <= 30, "21-30")
        .otherwise(F.concat(F.lit("31-"), mx.cast("string")))
    )
    thirds = (
        F.when(md <= t, F.concat(F.lit("1-"), t.cast("string")))
        .when(md <= 2 * t, F.concat((t + 1).cast("string"), F.lit("-"), (2 * t).cast("string")))
        .otherwise(F.concat((2 * t + 1).cast("string"), F.lit("-"), mx.cast("string")))
    )
    return F.when(mx >= 30, ten).otherwise(thirds)


def period_context(long: DataFrame) -> DataFrame:
    """Team rows, share, win percent and mean goals per season period of each league. Periods are
    matchdays 1-10, 11-20, 21-30 and 31 to the league's last matchday when that reaches 30, else
    thirds of the last matchday; rows without a matchday are left out."""
    rows = long.filter(F.col("matchday").isNotNull())
    mx = rows.groupBy("league").agg(F.max("matchday").alias("_max"), F.count(F.lit(1)).alias("_rows"))
    # one row per league: bounded by the number of leagues, safe to broadcast
    j = rows.join(F.broadcast(mx), "league").withColumn("period", _period(F.col("matchday"), F.col("_max")))
    g = j.groupBy("league", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("_rows").alias("_all"),
        (100.0 * F.avg((F.col("outcome") == "W").cast("double"))).alias("win_pct"),
        F.avg("goals_for").alias("mean_goals"),
        F.min("matchday").alias("first_matchday"),
    )
    return g.select("league", "period", "first_matchday", "rows", (100.0 * F.col("rows") / F.col("_all")).alias("share"), "win_pct", "mean_goals")


def team_evolution(long: DataFrame, span: int = 5) -> DataFrame:
    """Per team-season match in kick-off order: cumulative goals for and against, means over the
    last ``span`` matches from the first match on, and the running win streak (0 after a draw or
    loss)."""
    part = ["league", "season_id", "team_id"]
    w = Window.partitionBy(*part).orderBy(*ORDER_COLS)
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    last = w.rowsBetween(-(span - 1), 0)
    wo = Window.partitionBy(*part, "outcome").orderBy(*ORDER_COLS)
    runs = long.withColumn("_grp", F.row_number().over(w) - F.row_number().over(wo))
    wr = Window.partitionBy(*part, "outcome", "_grp").orderBy(*ORDER_COLS)
    return runs.select(
        *part,
        "match_id",
        "date_game",
        "matchday",
        "outcome",
        F.sum("goals_for").over(cum).cast("long").alias("cum_goals_for"),
        F.sum("goals_against").over(cum).cast("long").alias("cum_goals_against"),
        F.avg("goals_for").over(last).alias("form_goals_for"),
        F.avg("goals_against").over(last).alias("form_goals_against"),
        F.when(F.col("outcome") == "W", F.row_number().over(wr)).otherwise(0).cast("int").alias("win_streak"),
    )


def pair_cards(played: DataFrame, team_rows: DataFrame) -> DataFrame:
    """Yellow cards of both teams over all meetings of each unordered pair."""
    a = F.least("home_team_id", "away_team_id").alias("team_a")
    b = F.greatest("home_team_id", "away_team_id").alias("team_b")
    pairs = played.select("league", "match_id", a, b)
    cards = team_rows.groupBy("match_id").agg(F.sum("ttl_yellow_cards").alias("_cards"))
    return pairs.join(cards, "match_id").groupBy("league", "team_a", "team_b").agg(F.sum("_cards").cast("long").alias("yellow_cards"))


def rivalry_leaderboards(dominance: DataFrame, cards: DataFrame | None = None, min_matches: int = 6) -> DataFrame:
    """Per league, ranked boards of unordered pairs: ``closest`` (share of meetings won by the
    first team nearest 50 percent, given ``min_matches``; 20), ``dominant`` (dominance at least
    0.7; 10), ``tight`` (smallest win gap among highly competitive pairs; 10) and, with ``cards``,
    ``cards`` (most yellow cards; 20). Ties go to the pair with more meetings, then by team ids."""
    d = dominance.withColumn("_gap", F.abs(F.col("wins_a") - F.col("wins_b")))
    boards = [
        ("closest", d.filter(F.col("matches") >= min_matches), F.abs(100.0 * F.col("wins_a") / F.col("matches") - 50.0), True, 20),
        ("dominant", d.filter(F.col("dominance") >= 0.7), F.col("dominance"), False, 10),
        ("tight", d.filter(F.col("competitiveness") == "high"), F.col("_gap").cast("double"), True, 10),
    ]
    if cards is not None:
        c = d.join(cards, ["league", "team_a", "team_b"])
        boards.append(("cards", c, F.col("yellow_cards").cast("double"), False, 20))
    out = None
    for name, df, value, ascending, k in boards:
        order = (value.asc() if ascending else value.desc(), F.desc("matches"), F.asc("team_a"), F.asc("team_b"))
        w = Window.partitionBy("league").orderBy(*order)
        part = (
            df.select("league", "team_a", "team_b", "matches", value.alias("value"), F.row_number().over(w).alias("rank"))
            .filter(F.col("rank") <= k)
            .withColumn("board", F.lit(name))
        )
        out = part if out is None else out.unionByName(part)
    return out.select("league", "board", F.col("rank").cast("int").alias("rank"), "team_a", "team_b", "matches", "value")


def team_match_rates(rows: DataFrame) -> DataFrame:
    """Per team-match row: goals, assists, shots and xAG per player (2 dp); pass completion,
    shots on target and dribblers tackled as percents (1 dp); goals per shot on target; goals
    minus xG; clean sheet. Null where a divisor is 0 or missing."""

    def per(num, den, digits, scale=1.0):
        return F.round(F.try_divide(F.col(num) * scale, F.col(den).cast("double")), digits)

    players = F.when(F.col("players_count") > 0, F.col("players_count"))
    return rows.select(
        "league",
        "match_id",
        "team_id",
        *[F.round(F.col(m) / players, 2).alias(f"{m}_per_player") for m in ("ttl_gls", "ttl_ast", "ttl_sh", "ttl_xag")],
        per("ttl_pass_cmp", "ttl_pass_att", 1, 100.0).alias("pct_pass_cmp"),
        per("ttl_sot", "ttl_sh", 1, 100.0).alias("pct_sot"),
        per("ttl_tkl_drb", "ttl_tkl_drb_att", 1, 100.0).alias("pct_tkl_drb_suc"),
        F.try_divide(F.col("ttl_gls"), F.col("ttl_sot").cast("double")).alias("gls_per_sot"),
        (F.col("ttl_gls") - F.col("ttl_xg")).alias("gls_xg_diff"),
        F.when(F.col("ttl_gls_ag").isNotNull(), (F.col("ttl_gls_ag") == 0).cast("int")).alias("clean_sheet"),
    )


def fill_percentages(rows: DataFrame) -> DataFrame:
    """Derive ``pct_sot`` and ``pct_pass_cmp`` (1 dp) only where they are missing."""
    return rows.withColumn(
        "pct_sot", F.coalesce(F.col("pct_sot"), F.round(F.try_divide(F.col("ttl_sot") * 100.0, F.col("ttl_sh").cast("double")), 1))
    ).withColumn(
        "pct_pass_cmp",
        F.coalesce(F.col("pct_pass_cmp"), F.round(F.try_divide(F.col("ttl_pass_cmp") * 100.0, F.col("ttl_pass_att").cast("double")), 1)),
    )


def team_name_lookup(ids: DataFrame, dimension: DataFrame, id_col: str = "team_id") -> DataFrame:
    """Add ``team_name`` from the team dimension, ``Team_<id>`` for ids it lacks."""
    names = dimension.select(F.col("team_id").alias(id_col), F.col("team_name").alias("_name"))
    j = ids.join(names, id_col, "left")
    return j.withColumn("team_name", F.coalesce("_name", F.concat(F.lit("Team_"), F.col(id_col)))).drop("_name")


def orphan_rows(rows: DataFrame, dimension: DataFrame, key: str = "team_id") -> DataFrame:
    """Rows whose team is not in the team dimension."""
    return rows.join(dimension.select(key), key, "left_anti")


def union_leagues(parts) -> DataFrame:
    """Stack per-league tables given as (DataFrame, league, country) into one table tagged with
    both; columns a table lacks are null."""
    out = None
    for df, league, country in parts:
        tagged = df.withColumn("league", F.lit(league)).withColumn("country", F.lit(country))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


SEQUENCE_START = "2017-08-01"
SEQUENCE_STEP_DAYS = 3


def synthetic_sequence(long: DataFrame, start: str = SEQUENCE_START, step_days: int = SEQUENCE_STEP_DAYS) -> DataFrame:
    """Fill a missing matchday with the match's number within the team-season (kick-off order,
    then match id), and a missing kick-off with ``start`` plus ``step_days`` per earlier match.
    ``sequenced`` marks rows whose matchday or date was filled."""
    w = Window.partitionBy("league", "season_id", "team_id").orderBy(F.col("date_game").asc_nulls_last(), "match_id")
    n = F.row_number().over(w)
    day = F.date_add(F.to_date(F.lit(start)), ((n - 1) * step_days).cast("int")).cast("timestamp_ntz")
    return long.withColumn("_n", n).select(
        *[c for c in long.columns if c not in ("matchday", "date_game")],
        F.coalesce(F.col("matchday"), F.col("_n").cast("int")).alias("matchday"),
        F.coalesce(F.col("date_game"), day).alias("date_game"),
        (F.col("matchday").isNull() | F.col("date_game").isNull()).alias("sequenced"),
    )


def impute_defaults(df: DataFrame, numeric_fill: float = 0, text_fill: str = "Unknown") -> DataFrame:
    """Nulls in numeric columns become ``numeric_fill`` and in text columns ``text_fill``; other
    types are left as they are."""
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")]
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.fillna(numeric_fill, subset=numeric).fillna(text_fill, subset=text)


TREND_METRICS = ("ttl_gls", "ttl_sh", "avg_poss", "pct_pass_cmp", "ttl_yellow_cards")


def season_phase(matchday) -> Column:
    """early (matchday 1 to 10), middle (11 to 28) or late (29 to 38); null outside."""
    day = F.col(matchday) if isinstance(matchday, str) else matchday
    return F.when(day.between(1, 10), "early").when(day.between(11, 28), "middle").when(day.between(29, 38), "late")


def context_trends(team_rows: DataFrame, matches: DataFrame, metrics=TREND_METRICS) -> DataFrame:
    """Metrics by result, season, season phase and team-season: n, mean, std and correlation with the matchday.

    All groupings come from one scan and one aggregation over grouping sets. Rows whose match is unknown are
    dropped, and a row without a value, such as a friendly without a phase, is left out of that grouping.
    """
    played = matches.select("match_id", "matchday", "home_team_id", "away_team_id", "home_team_score", "away_team_score")
    rows = team_rows.select("match_id", "league", "season_id", "team_id", *metrics).join(played, "match_id")
    own, other = F.col("home_team_score"), F.col("away_team_score")
    lead = F.when(F.col("team_id") == F.col("home_team_id"), own - other).when(F.col("team_id") == F.col("away_team_id"), other - own)
    groups = {
        "result": F.when(lead > 0, "win").when(lead == 0, "draw").when(lead < 0, "loss"),
        "season": F.col("season_id"),
        "phase": season_phase("matchday"),
        "team_season": F.concat("team_id", F.lit("/"), "season_id"),
    }
    day = F.col("matchday").cast("double")
    values = [F.col(metric).cast("double").alias(metric) for metric in metrics]
    rows = rows.select("league", *[value.alias(f"_{name}") for name, value in groups.items()], day.alias("_day"), *values)

    def statistics(metric: str) -> Column:
        # moments of the pairs: both the metric and the matchday must be known
        value, paired = F.col(metric), F.when(F.col(metric).isNotNull(), F.col("_day"))
        both = F.when(F.col("_day").isNotNull(), value)
        varied = (F.min(both) < F.max(both)) & (F.min(paired) < F.max(paired))
        r = F.when(varied, safe_corr(F.covar_samp(both, paired), F.stddev_samp(both), F.stddev_samp(paired)))
        return F.struct(F.lit(metric).alias("metric"), F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"), r.alias("r")).alias(metric)

    sets = [["league", f"_{name}"] for name in groups]
    keys = ["league", *[f"_{name}" for name in groups]]
    # the bits of the grouping id mark the columns that a set leaves out, the last column lowest
    bits = {name: sum(1 << (len(groups) - 1 - k) for k, other in enumerate(groups) if other != name) for name in groups}
    grouped = rows.groupingSets(sets, *keys).agg(F.grouping_id().alias("_set"), *[statistics(metric) for metric in metrics])
    grouping = F.coalesce(*[F.when(F.col("_set") == value, name) for name, value in bits.items()])
    value = F.coalesce(*[F.col(f"_{name}") for name in groups])
    long = grouped.select("league", grouping.alias("grouping"), value.alias("group_value"), F.explode(F.array(*metrics)).alias("_one"))
    return long.filter("group_value is not null and _one.n > 0").select("league", "grouping", "group_value", "_one.*")
