"""Season-panel reports: one row per team and season as a provider reports it.

Everything is grouped by team or by (league, season) and computed for all teams at once: metrics
are unpivoted to (metric, value) rows, and per-team statistics are grouped aggregates or windows
partitioned by (team_id, metric). No per-team loop and no collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.stats import safe_corr
from matchframe.operators.match_reports import metric_rows

# Fixed caps for the 0-100 radar scale, per season metric.
RADAR_CAPS = {
    "ttl_gls": 100,
    "ttl_ast": 50,
    "ttl_xg": 80,
    "avg_poss": 80,
    "ttl_key_passes": 300,
    "clean_sheets": 20,
    "ttl_tkl": 500,
    "ttl_int": 400,
}

BENCHMARK_METRICS = (
    "ttl_gls",
    "ttl_gls_ag",
    "ttl_xg",
    "avg_poss",
    "clean_sheets",
    "ttl_tkl",
    "ttl_key_passes",
    "ttl_int",
    "ttl_sh",
    "ttl_sot",
)
RANKING_METRICS = {"ttl_gls": True, "ttl_xg": True, "avg_poss": True, "clean_sheets": True, "ttl_gls_ag": False}
VERSUS_METRICS = ("ttl_gls", "ttl_gls_ag", "ttl_xg", "avg_poss")
SLOPE_METRICS = (
    "ttl_gls",
    "ttl_ast",
    "ttl_xg",
    "ttl_sh",
    "ttl_gls_ag",
    "clean_sheets",
    "ttl_tkl",
    "ttl_int",
    "avg_poss",
    "ttl_pass_cmp",
    "ttl_key_passes",
    "ttl_yellow_cards",
    "ttl_red_cards",
)
OUTLIER_METRICS = (
    "ttl_gls",
    "ttl_gls_ag",
    "ttl_xg",
    "avg_poss",
    "clean_sheets",
    "ttl_tkl",
    "ttl_key_passes",
    "ttl_yellow_cards",
)
ATTACK_METRICS = ("ttl_gls", "ttl_ast", "ttl_xg", "ttl_sh", "ttl_sot", "ttl_key_passes")
DEFENCE_METRICS = ("ttl_tkl", "ttl_int", "ttl_clearances", "ttl_gls_ag", "clean_sheets")
CONSISTENCY_METRICS = ("ttl_gls", "ttl_gls_ag", "ttl_xg", "avg_poss")
STYLE_INDICES = {
    "attack": ("ttl_sh", "ttl_key_passes", "ttl_cross_opp_box"),
    "control": ("avg_poss", "ttl_pass_cmp", "pct_pass_cmp"),
    "aggression": ("ttl_tkl", "ttl_int", "ttl_fls_for"),
    "solidity": ("clean_sheets", "ttl_gls_ag", "ttl_saves"),
}


def team_overview(seasons: DataFrame) -> DataFrame:
    """Seasons played, mean goals for and against, mean possession, total clean sheets."""
    return seasons.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.avg("ttl_gls").alias("mean_gls"),
        F.avg("ttl_gls_ag").alias("mean_gls_ag"),
        F.avg("avg_poss").alias("mean_poss"),
        F.sum("clean_sheets").cast("long").alias("clean_sheets"),
    )


def radar_profile(seasons: DataFrame, caps: dict = RADAR_CAPS) -> DataFrame:
    """Each season metric scaled to 0-100 against a fixed cap."""
    rows = metric_rows(seasons, ["team_id", "season_id"], list(caps))
    cap = F.create_map(*[x for m, c in caps.items() for x in (F.lit(m), F.lit(float(c)))])
    return rows.select(
        "team_id",
        "season_id",
        "metric",
        "value",
        F.least(F.lit(100.0), 100.0 * F.col("value") / cap[F.col("metric")]).alias("score"),
    )


def radar_average(radar: DataFrame) -> DataFrame:
    """Radar scores averaged over a team's seasons."""
    return radar.groupBy("team_id", "metric").agg(F.avg("score").alias("score"))


def league_benchmarks(seasons: DataFrame, metrics=BENCHMARK_METRICS) -> DataFrame:
    """Distribution of team-season metrics per league and season (groups with no values keep a
    row with ``teams`` 0)."""
    rows = metric_rows(seasons, ["league", "season_id"], metrics)
    return rows.groupBy("league", "season_id", "metric").agg(
        F.count("value").alias("teams"),
        F.avg("value").alias("mean"),
        F.percentile("value", 0.5).alias("median"),
        F.percentile("value", 0.25).alias("p25"),
        F.percentile("value", 0.75).alias("p75"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("std"),
    )


def season_rankings(seasons: DataFrame, metrics: dict = RANKING_METRICS) -> DataFrame:
    """Rank = teams at least as good (ties take the worst rank); percentile = (n - rank + 1) / n.

    A range frame from the best value to the current row counts the team and all its peers, which
    is what "at least as good" needs; ``rank()`` would give ties the best rank instead.
    """
    rows = metric_rows(seasons, ["league", "season_id", "team_id"], list(metrics)).filter(F.col("value").isNotNull())
    higher = F.create_map(*[x for m, h in metrics.items() for x in (F.lit(m), F.lit(h))])
    rows = rows.withColumn("_key", F.when(higher[F.col("metric")], -F.col("value")).otherwise(F.col("value")))
    part = Window.partitionBy("league", "season_id", "metric")
    w = part.orderBy("_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rank = F.count(F.lit(1)).over(w)
    n = F.count(F.lit(1)).over(part)
    return rows.select(
        "league",
        "season_id",
        "team_id",
        "metric",
        rank.cast("int").alias("rank"),
        ((n - rank + 1) / n * 100.0).alias("percentile"),
    )


def versus_league(seasons: DataFrame, metrics=VERSUS_METRICS) -> DataFrame:
    """Difference, percent difference and z-score of each team-season metric against the
    league-season mean (0 on a zero or undefined divisor)."""
    rows = metric_rows(seasons, ["league", "season_id", "team_id"], metrics).filter(F.col("value").isNotNull())
    part = Window.partitionBy("league", "season_id", "metric")
    mean = F.avg("value").over(part)
    std = F.stddev_samp("value").over(part)
    rows = rows.withColumn("_mean", mean).withColumn("_std", std).withColumn("diff", F.col("value") - F.col("_mean"))
    return rows.select(
        "league",
        "season_id",
        "team_id",
        "metric",
        "diff",
        F.when(F.col("_mean") == 0, 0.0).otherwise(100.0 * F.col("diff") / F.col("_mean")).alias("pct_diff"),
        F.when(F.col("_std").isNull() | (F.col("_std") == 0), 0.0).otherwise(F.col("diff") / F.col("_std")).alias("z"),
    )


def with_season_order(seasons: DataFrame) -> DataFrame:
    """x = 0, 1, ... over each team's seasons in season order."""
    w = Window.partitionBy("team_id").orderBy("season_id")
    return seasons.withColumn("x", (F.row_number().over(w) - 1).cast("double"))


def team_metric_slopes(seasons: DataFrame, metrics=SLOPE_METRICS, min_seasons: int = 2) -> DataFrame:
    """Least-squares slope of each metric on season order per team; constant metrics skipped."""
    rows = metric_rows(with_season_order(seasons), ["team_id", "x"], metrics).filter(F.col("value").isNotNull())
    agg = rows.groupBy("team_id", "metric").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.regr_slope("value", "x").alias("slope"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    return agg.filter((F.col("seasons") >= min_seasons) & (F.col("_hi") > F.col("_lo"))).select(
        "team_id", "metric", "seasons", "slope"
    )


def univariate_outliers(seasons: DataFrame, metrics=OUTLIER_METRICS, min_seasons: int = 3) -> DataFrame:
    """Per team, season and metric: flags by |z| > 2 (population std), the 1.5 x IQR fence and
    the 5-95 percentile band, for teams with ``min_seasons`` seasons. Fences are rounded to nine
    decimals so interpolation noise never flags a value equal to a fence."""
    rows = metric_rows(seasons, ["team_id", "season_id"], metrics).filter(F.col("value").isNotNull())
    stats = rows.groupBy("team_id", "metric").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("value").alias("_mean"),
        F.stddev_pop("value").alias("_sd"),
        F.round(F.percentile("value", 0.25), 9).alias("_q1"),
        F.round(F.percentile("value", 0.75), 9).alias("_q3"),
        F.round(F.percentile("value", 0.05), 9).alias("_p5"),
        F.round(F.percentile("value", 0.95), 9).alias("_p95"),
    )
    j = rows.join(stats.filter(F.col("_n") >= min_seasons), ["team_id", "metric"])
    z = F.when(F.col("_sd") > 0, (F.col("value") - F.col("_mean")) / F.col("_sd")).otherwise(0.0)
    iqr = F.col("_q3") - F.col("_q1")
    out = j.select(
        "team_id",
        "season_id",
        "metric",
        "value",
        z.alias("z"),
        (F.abs(z) > 2).alias("z_flag"),
        ((F.col("value") < F.col("_q1") - 1.5 * iqr) | (F.col("value") > F.col("_q3") + 1.5 * iqr)).alias("iqr_flag"),
        ((F.col("value") < F.col("_p5")) | (F.col("value") > F.col("_p95"))).alias("percentile_flag"),
    )
    return out.withColumn("is_outlier", F.col("z_flag") | F.col("iqr_flag") | F.col("percentile_flag"))


def _metric_pairs(metrics):
    return [(a, b) for i, a in enumerate(metrics) for b in metrics[i + 1 :]]


def team_correlation_matrix(seasons: DataFrame, metrics=ATTACK_METRICS + DEFENCE_METRICS, min_seasons: int = 3) -> DataFrame:
    """Pearson r per team between every pair of metrics over its seasons (both non-null); null on
    a constant metric. Metric pairs are exploded per season row, then one grouped aggregate."""
    present = [m for m in metrics if m in seasons.columns]
    pairs = _metric_pairs(present)
    rows = seasons.select(
        "team_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("metric_a"),
                        F.lit(b).alias("metric_b"),
                        F.col(a).cast("double").alias("x"),
                        F.col(b).cast("double").alias("y"),
                    )
                    for a, b in pairs
                ]
            )
        ).alias("p"),
    ).select("team_id", "p.*")
    rows = rows.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = rows.groupBy("team_id", "metric_a", "metric_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("_c"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    return agg.filter(F.col("n") >= min_seasons).select(
        "team_id", "metric_a", "metric_b", "n", safe_corr("_c", "_sx", "_sy").alias("r")
    )


def strongest_correlations(matrix: DataFrame) -> DataFrame:
    """Per team and group (attack, defence): the metric pair with the largest |r|, nulls skipped."""
    group = (
        F.when(F.col("metric_a").isin(*ATTACK_METRICS) & F.col("metric_b").isin(*ATTACK_METRICS), "attack")
        .when(F.col("metric_a").isin(*DEFENCE_METRICS) & F.col("metric_b").isin(*DEFENCE_METRICS), "defence")
    )
    m = matrix.withColumn("group", group).filter(F.col("group").isNotNull() & F.col("r").isNotNull())
    best = m.groupBy("team_id", "group").agg(
        F.max_by(F.struct("metric_a", "metric_b", "r"), F.abs("r")).alias("b")
    )
    return best.select("team_id", "group", "b.metric_a", "b.metric_b", "b.r")


def season_volatility(seasons: DataFrame, metric: str = "ttl_gls", baseline: float = 60.0) -> DataFrame:
    """Per team season (given 3 seasons): 2-season rolling std, yearly change, running sum of
    (value - baseline); given 4 seasons also the centred 3-season mean, null at both ends."""
    part = Window.partitionBy("team_id")
    w = part.orderBy("season_id")
    v = F.col(metric).cast("double")
    out = seasons.select("team_id", "season_id", v.alias("value"), F.count(F.lit(1)).over(part).alias("_n"))
    two = w.rowsBetween(-1, 0)
    centred = w.rowsBetween(-1, 1)
    return out.filter(F.col("_n") >= 3).select(
        "team_id",
        "season_id",
        "value",
        F.when(F.count("value").over(two) == 2, F.stddev_samp("value").over(two)).alias("rolling_std"),
        (F.col("value") - F.lag("value").over(w)).alias("change"),
        F.sum(F.col("value") - baseline).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_excess"),
        F.when((F.col("_n") >= 4) & (F.count("value").over(centred) == 3), F.avg("value").over(centred)).alias(
            "centred_mean"
        ),
    )


def style_indices(seasons: DataFrame, indices: dict = STYLE_INDICES) -> DataFrame:
    """Four style indices per team season: the mean of three metrics, each min-max scaled within
    the team; constant metrics are skipped."""
    metrics = sorted({m for ms in indices.values() for m in ms if m in seasons.columns})
    rows = metric_rows(seasons, ["team_id", "season_id"], metrics).filter(F.col("value").isNotNull())
    part = Window.partitionBy("team_id", "metric")
    lo, hi = F.min("value").over(part), F.max("value").over(part)
    scaled = rows.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_hi") > F.col("_lo"))
    scaled = scaled.withColumn("scaled", (F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    names = F.create_map(
        *[x for idx, ms in indices.items() for m in ms if m in seasons.columns for x in (F.lit(m), F.lit(idx))]
    )
    return (
        scaled.withColumn("index", names[F.col("metric")])
        .groupBy("team_id", "season_id", "index")
        .agg(F.avg("scaled").alias("score"), F.count(F.lit(1)).alias("metrics"))
    )


def consistency_metrics(seasons: DataFrame, metrics=CONSISTENCY_METRICS, min_seasons: int = 4) -> DataFrame:
    """Per team and metric given ``min_seasons``: CV, min / max, mean and largest absolute
    season-to-season change, and slope on season order."""
    rows = metric_rows(with_season_order(seasons), ["team_id", "x"], metrics).filter(F.col("value").isNotNull())
    w = Window.partitionBy("team_id", "metric").orderBy("x")
    rows = rows.withColumn("_chg", F.abs(F.col("value") - F.lag("value").over(w)))
    agg = rows.groupBy("team_id", "metric").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("_sd"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
        F.avg("_chg").alias("mean_abs_change"),
        F.max("_chg").alias("max_abs_change"),
        F.regr_slope("value", "x").alias("slope"),
    )
    return agg.filter(F.col("seasons") >= min_seasons).select(
        "team_id",
        "metric",
        "seasons",
        "mean",
        F.when(F.col("mean") != 0, F.col("_sd") / F.col("mean")).alias("cv"),
        F.when(F.col("_hi") != 0, F.col("_lo") / F.col("_hi")).alias("min_max_ratio"),
        "mean_abs_change",
        "max_abs_change",
        "slope",
    )


def team_trend_summary(seasons: DataFrame, min_seasons: int = 2) -> DataFrame:
    """Per team: goal slope, negated goals-against slope, possession slope and a consistency score
    max(0, 1 - CV of goals). All are 0 with exactly two seasons; the score is 0 for constant goals."""
    s = with_season_order(seasons)
    agg = s.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.regr_slope("ttl_gls", "x").alias("_g"),
        F.regr_slope("ttl_gls_ag", "x").alias("_ga"),
        F.regr_slope("avg_poss", "x").alias("_p"),
        F.avg("ttl_gls").alias("_m"),
        F.stddev_samp("ttl_gls").alias("_sd"),
    )
    two = F.col("seasons") == 2
    cv = F.when(F.col("_m") > 0, F.col("_sd") / F.col("_m"))
    return agg.filter(F.col("seasons") >= min_seasons).select(
        "team_id",
        "seasons",
        F.when(two, 0.0).otherwise(F.coalesce("_g", F.lit(0.0))).alias("attack_trend"),
        F.when(two, 0.0).otherwise(-F.coalesce("_ga", F.lit(0.0))).alias("defence_trend"),
        F.when(two, 0.0).otherwise(F.coalesce("_p", F.lit(0.0))).alias("possession_trend"),
        F.when(two | (F.col("_sd") == 0) | cv.isNull(), 0.0).otherwise(F.greatest(F.lit(0.0), 1 - cv)).alias(
            "consistency_score"
        ),
    )


def competitiveness(seasons: DataFrame, min_seasons: int = 2) -> DataFrame:
    """Per team given ``min_seasons``: mean ranking percentile and (mean z + 2) / 4 x 100 clamped
    to 0..100 (the goals-against z is not inverted)."""
    ranks = season_rankings(seasons).groupBy("team_id").agg(F.avg("percentile").alias("mean_percentile"))
    z = versus_league(seasons).groupBy("team_id").agg(F.avg("z").alias("_z"))
    n = seasons.groupBy("team_id").agg(F.count(F.lit(1)).alias("seasons"))
    j = n.filter(F.col("seasons") >= min_seasons).join(ranks, "team_id", "left").join(z, "team_id", "left")
    return j.select(
        "team_id",
        "seasons",
        "mean_percentile",
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), (F.col("_z") + 2) / 4 * 100)).alias("strength_score"),
    )


def structural_change(seasons: DataFrame, metrics=CONSISTENCY_METRICS, min_seasons: int = 5) -> DataFrame:
    """Split each team's seasons at n // 2: both means, relative change, pooled two-sided t-test
    at 0.05, and the change point (first maximum of |running sum of value - mean|)."""
    from matchframe.functions.stats import student_t_two_sided_p

    rows = metric_rows(with_season_order(seasons), ["team_id", "x"], metrics).filter(F.col("value").isNotNull())
    part = Window.partitionBy("team_id", "metric")
    w = part.orderBy("x")
    rows = (
        rows.withColumn("_n", F.count(F.lit(1)).over(part))
        .withColumn("_k", F.row_number().over(w))
        .withColumn("_mean", F.avg("value").over(part))
        .withColumn("_cusum", F.abs(F.sum(F.col("value") - F.col("_mean")).over(w.rowsBetween(Window.unboundedPreceding, 0))))
        .filter(F.col("_n") >= min_seasons)
        .withColumn("_first", F.col("_k") <= F.floor(F.col("_n") / 2))
    )
    agg = rows.groupBy("team_id", "metric").agg(
        F.first("_n").alias("seasons"),
        F.avg(F.when(F.col("_first"), F.col("value"))).alias("mean_before"),
        F.avg(F.when(~F.col("_first"), F.col("value"))).alias("mean_after"),
        F.var_samp(F.when(F.col("_first"), F.col("value"))).alias("_v1"),
        F.var_samp(F.when(~F.col("_first"), F.col("value"))).alias("_v2"),
        F.count_if(F.col("_first")).alias("_n1"),
        F.count_if(~F.col("_first")).alias("_n2"),
        F.min_by("_k", F.struct(-F.col("_cusum"), F.col("_k"))).alias("change_point"),
    )
    df = F.col("_n1") + F.col("_n2") - 2
    pooled = ((F.col("_n1") - 1) * F.col("_v1") + (F.col("_n2") - 1) * F.col("_v2")) / df
    se = F.sqrt(pooled * (1.0 / F.col("_n1") + 1.0 / F.col("_n2")))
    t = F.when(se > 0, (F.col("mean_after") - F.col("mean_before")) / se)
    out = agg.select(
        "team_id",
        "metric",
        "seasons",
        "mean_before",
        "mean_after",
        F.when(F.col("mean_before") != 0, (F.col("mean_after") - F.col("mean_before")) / F.abs(F.col("mean_before"))).alias(
            "relative_change"
        ),
        t.alias("t_stat"),
        df.alias("_df"),
        "change_point",
    )
    out = out.withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), F.col("_df")))
    return out.withColumn("significant", F.coalesce(F.col("p_value") < 0.05, F.lit(False))).drop("_df")
