"""Match-level reports: coverage, distributions, trends, per-matchday summaries, rivalries.

Each report is one grouped plan over all leagues at once; ``league`` leads every grouping key so
the work spreads across leagues and teams. Metric lists are parameters; metrics are unpivoted to
(metric, value) rows so one aggregation serves all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.stats import excess_kurtosis, safe_corr, sample_skewness
from matchframe.operators.features import pair_columns
from matchframe.operators.prepare import ORDER_COLS
from matchframe.operators.quantiles import exact_quantiles

DESCRIBE_METRICS = ("ttl_gls", "ttl_sh", "ttl_sot", "ttl_xg", "avg_poss", "pct_pass_cmp", "ttl_tkl", "ttl_yellow_cards")
SHAPE_METRICS = ("ttl_gls", "ttl_sh")
CORRELATION_METRICS = ("ttl_gls", "ttl_sh", "avg_poss", "pct_pass_cmp", "ttl_yellow_cards")
TREND_METRICS = ("ttl_gls", "ttl_sh")
TOP_METRICS = ("ttl_gls", "ttl_sh", "avg_poss")


def metric_rows(df: DataFrame, keys, metrics) -> DataFrame:
    """Unpivot ``metrics`` into (metric, value DOUBLE) rows; null values are kept."""
    present = [m for m in metrics if m in df.columns]
    return df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in present])
        ).alias("_m"),
    ).select(*keys, "_m.metric", "_m.value")


def season_coverage(matches: DataFrame) -> DataFrame:
    """Distinct matches and teams, first and last matchday per league and season."""
    teams = matches.select("league", "season_id", F.col("home_team_id").alias("t")).unionByName(
        matches.select("league", "season_id", F.col("away_team_id").alias("t"))
    )
    t = teams.groupBy("league", "season_id").agg(F.count_distinct("t").alias("teams"))
    m = matches.groupBy("league", "season_id").agg(
        F.count_distinct("match_id").alias("matches"),
        F.min("matchday").cast("int").alias("first_matchday"),
        F.max("matchday").cast("int").alias("last_matchday"),
    )
    return m.join(t, ["league", "season_id"], "left").select(
        "league", "season_id", "matches", F.coalesce("teams", F.lit(0)).alias("teams"), "first_matchday", "last_matchday"
    )


def describe_metrics(team_rows: DataFrame, metrics=DESCRIBE_METRICS, keys=("league",)) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per key and metric.

    Quartiles come from per-value counts (``exact_quantiles``), so a league with a very large
    share of the rows is never buffered in one task."""
    keys = list(keys)
    rows = metric_rows(team_rows, keys, metrics)
    stats = rows.groupBy(*keys, "metric").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(rows, [*keys, "metric"], (0.25, 0.5, 0.75), names=("p25", "p50", "p75"))
    return stats.join(q, [*keys, "metric"], "left").select(
        *keys, "metric", "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def distribution_shape(team_rows: DataFrame, metrics=SHAPE_METRICS) -> DataFrame:
    """Mean, median, std, bias-corrected skewness and excess kurtosis per league, side and metric."""
    rows = metric_rows(team_rows.filter(F.col("home_away").isin("home", "away")), ["league", "home_away"], metrics)
    keys = ["league", "home_away", "metric"]
    agg = rows.filter(F.col("value").isNotNull()).groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.stddev_pop("value").alias("_sd"),
        F.skewness("value").alias("_g1"),
        F.kurtosis("value").alias("_g2"),
    )
    agg = agg.join(exact_quantiles(rows, keys, (0.5,), names=("median",)), keys, "left")
    return agg.select(
        "league",
        "home_away",
        "metric",
        "n",
        "mean",
        "median",
        "std",
        sample_skewness("_g1", "n", "_sd").alias("skewness"),
        excess_kurtosis("_g2", "n", "_sd").alias("kurtosis"),
    )


def histogram(team_rows: DataFrame, value: str = "ttl_gls", bins: int = 20) -> DataFrame:
    """Equal-width bins of ``value`` per league and side over that side's range, with densities.

    Bin b covers [lo + (b-1)w, lo + bw), the last one closed; a constant side puts every value in
    bin 1 with w = 1. Every bin is reported, empty ones too.
    """
    rows = team_rows.filter(F.col("home_away").isin("home", "away") & F.col(value).isNotNull()).select(
        "league", "home_away", F.col(value).cast("double").alias("x")
    )
    stats = rows.groupBy("league", "home_away").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    stats = stats.withColumn("w", F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins).otherwise(1.0))
    # one row per league and side: bounded by the number of leagues, safe to broadcast
    binned = rows.join(F.broadcast(stats), ["league", "home_away"]).select(
        "league",
        "home_away",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("league", "home_away", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("league", "home_away", "lo", "w", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["league", "home_away", "bin"], "left")
    return out.select(
        "league",
        "home_away",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
    )


def mean_trend(team_rows: DataFrame, metrics=TREND_METRICS) -> DataFrame:
    """Least-squares line through per-season means (x = 0, 1, ... in season order) per league."""
    rows = metric_rows(team_rows, ["league", "season_id"], metrics)
    means = rows.groupBy("league", "season_id", "metric").agg(F.avg("value").alias("mean"))
    w = Window.partitionBy("league", "metric").orderBy("season_id")
    means = means.withColumn("x", (F.row_number().over(w) - 1).cast("double"))
    agg = means.groupBy("league", "metric").agg(
        F.count(F.lit(1)).alias("n_seasons"),
        F.regr_slope("mean", "x").alias("slope"),
        F.regr_intercept("mean", "x").alias("intercept"),
    )
    few = F.col("n_seasons") < 2
    return agg.select(
        "league",
        "metric",
        "n_seasons",
        F.when(few, None).otherwise(F.col("slope")).alias("slope"),
        F.when(few, None).otherwise(F.col("intercept")).alias("intercept"),
    )


def matchday_summary(played: DataFrame, team_rows: DataFrame) -> DataFrame:
    """Per league, season and matchday: matches, goals, goals per match, cards and results."""
    m = played.filter(F.col("matchday").isNotNull())
    cards = team_rows.groupBy("match_id").agg(
        F.sum(F.coalesce("ttl_yellow_cards", F.lit(0)) + F.coalesce("ttl_red_cards", F.lit(0))).alias("_cards")
    )
    j = m.join(cards, "match_id", "left")
    agg = j.groupBy("league", "season_id", "matchday").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals") + F.col("away_goals")).cast("long").alias("goals"),
        F.coalesce(F.sum("_cards"), F.lit(0)).cast("long").alias("cards"),
        F.count_if(F.col("result") == "H").alias("home_wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "A").alias("away_wins"),
    )
    return agg.select(
        "league",
        "season_id",
        F.col("matchday").cast("int").alias("matchday"),
        "matches",
        "goals",
        F.round(F.col("goals") / F.col("matches"), 2).alias("goals_per_match"),
        "cards",
        "home_wins",
        "draws",
        "away_wins",
    )


def team_results(long: DataFrame, keys=("league", "season_id", "team_id")) -> DataFrame:
    return long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
    )


def team_season_ranking(long: DataFrame) -> DataFrame:
    """Team results per league and season, ranked by wins (equal wins share a rank)."""
    t = team_results(long).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    w = Window.partitionBy("league", "season_id").orderBy(F.desc("wins"))
    return t.withColumn("rank", F.rank().over(w).cast("int"))


def matchday_correlation(team_rows: DataFrame, matches: DataFrame, metrics=CORRELATION_METRICS) -> DataFrame:
    """Pearson r of each metric with matchday per league: rising above 0.1, falling below -0.1."""
    md = matches.select("match_id", F.col("matchday").cast("double").alias("md"))
    rows = metric_rows(team_rows.join(md, "match_id"), ["league", "md"], metrics).filter(
        F.col("md").isNotNull() & F.col("value").isNotNull()
    )
    agg = rows.groupBy("league", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("value", "md").alias("_cov"),
        F.stddev_samp("value").alias("_sx"),
        F.stddev_samp("md").alias("_sy"),
    )
    r = safe_corr("_cov", "_sx", "_sy")
    return agg.select(
        "league",
        "metric",
        "n",
        r.alias("r"),
        F.when(r > 0.1, "rising").when(r < -0.1, "falling").otherwise("stable").alias("trend"),
    )


def phase_of(md) -> F.Column:
    c = F.col(md)
    return F.when(c.between(1, 10), "early").when(c.between(11, 28), "middle").when(c.between(29, 38), "late")


def home_advantage(played: DataFrame) -> DataFrame:
    """Mean home goals minus mean away goals per league and season phase."""
    m = played.filter(F.col("matchday").between(1, 38)).withColumn("phase", phase_of("matchday"))
    agg = m.groupBy("league", "phase").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("home_goals").alias("home_mean"),
        F.avg("away_goals").alias("away_mean"),
    )
    return agg.withColumn("advantage", F.col("home_mean") - F.col("away_mean"))


def goals_context(long: DataFrame) -> DataFrame:
    """Team rows, share, win rate and mean goals against per goals band; 3+ splits into 3-4 and
    5+ in leagues whose maximum exceeds 5."""
    mx = long.groupBy("league").agg(F.max("goals_for").alias("_max"), F.count(F.lit(1)).alias("_rows"))
    # one row per league: bounded by the number of leagues, safe to broadcast
    j = long.join(F.broadcast(mx), "league")
    g = F.col("goals_for")
    band = (
        F.when(g == 0, "0")
        .when(g == 1, "1")
        .when(g == 2, "2")
        .when(F.col("_max") > 5, F.when(g <= 4, "3-4").otherwise("5+"))
        .otherwise("3+")
    )
    agg = j.withColumn("band", band).groupBy("league", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("_rows").alias("_league_rows"),
        F.count_if(F.col("outcome") == "W").alias("_wins"),
        F.avg("goals_against").alias("mean_against"),
    )
    return agg.select(
        "league",
        "band",
        "rows",
        (100.0 * F.col("rows") / F.col("_league_rows")).alias("share"),
        (100.0 * F.col("_wins") / F.col("rows")).alias("win_rate"),
        "mean_against",
    )


def rivalry_matrix(long: DataFrame) -> DataFrame:
    """Per ordered pair: meetings, results from the team's view, win percent, goals, seasons."""
    agg = long.groupBy("league", "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.count_distinct("season_id").alias("seasons"),
    )
    return agg.select(
        "league",
        "team_id",
        "opponent_id",
        "matches",
        "wins",
        "draws",
        "losses",
        F.round(100.0 * F.col("wins") / F.col("matches"), 2).alias("win_pct"),
        "goals_for",
        "goals_against",
        "seasons",
    )


def pair_record(played: DataFrame) -> DataFrame:
    """Per unordered pair (team_a < team_b): meetings, each side's wins, draws and seasons."""
    a, b = pair_columns()
    p = played.select("league", "season_id", "home_team_id", "away_team_id", "result", a, b)
    winner = F.when(F.col("result") == "H", F.col("home_team_id")).when(F.col("result") == "A", F.col("away_team_id"))
    return (
        p.withColumn("_w", winner)
        .groupBy("league", "team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("_w") == F.col("team_a")).alias("wins_a"),
            F.count_if(F.col("_w") == F.col("team_b")).alias("wins_b"),
            F.count_if(F.col("_w").isNull()).alias("draws"),
            F.count_distinct("season_id").alias("seasons"),
        )
    )


def pair_dominance(played: DataFrame) -> DataFrame:
    """Dominant team, its share of meetings won and a competitiveness class per unordered pair."""
    r = pair_record(played)
    gap = F.abs(F.col("wins_a") - F.col("wins_b"))
    return r.select(
        "league",
        "team_a",
        "team_b",
        "matches",
        "wins_a",
        "wins_b",
        "draws",
        F.when(F.col("wins_a") > F.col("wins_b"), F.col("team_a"))
        .when(F.col("wins_b") > F.col("wins_a"), F.col("team_b"))
        .alias("dominant"),
        F.when(F.col("wins_a") == F.col("wins_b"), F.lit(0.5))
        .otherwise(F.greatest("wins_a", "wins_b") / F.col("matches"))
        .alias("dominance"),
        F.when(gap <= 2, "high").when(gap <= 5, "medium").otherwise("low").alias("competitiveness"),
    )


def classic_rivalries(played: DataFrame, min_seasons: int = 3) -> DataFrame:
    """Unordered pairs that met in at least ``min_seasons`` seasons, each meeting counted once."""
    r = pair_record(played)
    return r.filter(F.col("seasons") >= min_seasons).select(
        "league", "team_a", "team_b", "seasons", F.col("matches").alias("meetings")
    )


def team_season_summary(long: DataFrame, min_matches: int = 5) -> DataFrame:
    """Per team-season with ``min_matches``: results, goals, longest win streak, venue counts.

    Win runs are islands: row number in the season minus row number among the team's matches with
    the same outcome is constant along a run.
    """
    w = Window.partitionBy("league", "season_id", "team_id").orderBy(*ORDER_COLS)
    wo = Window.partitionBy("league", "season_id", "team_id", "outcome").orderBy(*ORDER_COLS)
    runs = long.withColumn("_grp", F.row_number().over(w) - F.row_number().over(wo))
    streaks = (
        runs.filter(F.col("outcome") == "W")
        .groupBy("league", "season_id", "team_id", "_grp")
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy("league", "season_id", "team_id")
        .agg(F.max("_len").alias("_best"))
    )
    t = long.groupBy("league", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.count_if(F.col("side") == "home").alias("home_matches"),
        F.count_if(F.col("side") == "away").alias("away_matches"),
    )
    t = t.filter(F.col("matches") >= min_matches).join(streaks, ["league", "season_id", "team_id"], "left")
    return t.select(
        "league",
        "season_id",
        "team_id",
        "matches",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        F.coalesce("_best", F.lit(0)).cast("int").alias("longest_win_streak"),
        "home_matches",
        "away_matches",
    )


def rolling_form(long: DataFrame, min_matches: int = 5, span: int = 5, min_periods: int = 3) -> DataFrame:
    """Per team-season with ``min_matches``: means of goals for and against over this match and up
    to ``span - 1`` before it, null while fewer than ``min_periods`` are in the frame."""
    part = Window.partitionBy("league", "season_id", "team_id")
    frame = part.orderBy(*ORDER_COLS).rowsBetween(-(span - 1), 0)
    n = F.count(F.lit(1)).over(frame)
    out = long.withColumn("_games", F.count(F.lit(1)).over(part)).filter(F.col("_games") >= min_matches)
    return out.select(
        "league",
        "season_id",
        "team_id",
        "match_id",
        F.when(n >= min_periods, F.avg("goals_for").over(frame)).alias("form_for"),
        F.when(n >= min_periods, F.avg("goals_against").over(frame)).alias("form_against"),
    )


def top_by_metric(team_rows: DataFrame, metrics=TOP_METRICS, k: int = 5) -> DataFrame:
    """Top ``k`` team-match rows per league and metric, ties by match id then team id.

    ``row_number() <= k`` over a window is planned as a window group limit, so each task keeps
    only its local top ``k`` per group before the shuffle.
    """
    rows = metric_rows(team_rows, ["league", "match_id", "team_id"], metrics).filter(F.col("value").isNotNull())
    w = Window.partitionBy("league", "metric").orderBy(F.desc("value"), F.asc("match_id"), F.asc("team_id"))
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("league", "metric", "rank", "match_id", "team_id", "value")
    )
