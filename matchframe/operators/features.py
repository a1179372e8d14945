"""Pre-match features: form, streaks, rest, head-to-head, scoring profile, Elo and positions.

Every value describes the state before kick-off. Within a league a team's history is its earlier
played matches at either venue, ordered by (date_game, match_id).

Plan shape: the per-team features (form, streak, rest, scoring profile) share one window
specification over the long form, so they cost one shuffle on (league, team_id) and one sort.
Head-to-head features use a window on the unordered pair. Elo and positions are sequential
sweeps per league (``sweeps``). Per-match results are regrouped by ``match_id`` so the final joins
of the feature table meet co-partitioned inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.prepare import ORDER_COLS, team_long, team_window
from matchframe.operators.sweeps import elo_sweep, position_sweep

FORM_WINDOWS = (3, 5, 10)


def _prev(n: int | None, *extra_keys: str):
    w = team_window(*extra_keys)
    return w.rowsBetween(-n, -1) if n else w.rowsBetween(Window.unboundedPreceding, -1)


def momentum_long(long: DataFrame, windows=FORM_WINDOWS, full: bool = False) -> DataFrame:
    """Per team-match: matches played before, and for each n the points, goals for and against
    over the previous n matches (fewer if fewer exist, 0 if none).

    With ``full`` also wins, draws, losses, goal difference and per-game rates per window.
    """
    cols = [F.count(F.lit(1)).over(_prev(None)).cast("long").alias("played")]
    for n in windows:
        w = _prev(n)
        cols += [
            F.coalesce(F.sum("points").over(w), F.lit(0)).cast("long").alias(f"points_{n}"),
            F.coalesce(F.sum("goals_for").over(w), F.lit(0)).cast("long").alias(f"goals_for_{n}"),
            F.coalesce(F.sum("goals_against").over(w), F.lit(0)).cast("long").alias(f"goals_against_{n}"),
        ]
        if full:
            games = F.count(F.lit(1)).over(w)
            cols += [
                F.coalesce(F.sum(F.when(F.col("outcome") == o, 1).otherwise(0)).over(w), F.lit(0))
                .cast("long")
                .alias(f"{name}_{n}")
                for o, name in (("W", "wins"), ("D", "draws"), ("L", "losses"))
            ]
            cols += [F.when(games > 0, games).alias(f"_games_{n}")]
    out = long.select("*", *cols)
    if full:
        derived = {}
        for n in windows:
            g = F.col(f"_games_{n}")
            derived[f"goal_diff_{n}"] = F.col(f"goals_for_{n}") - F.col(f"goals_against_{n}")
            derived[f"ppg_{n}"] = F.coalesce(F.col(f"points_{n}") / g, F.lit(0.0))
            derived[f"gpg_{n}"] = F.coalesce(F.col(f"goals_for_{n}") / g, F.lit(0.0))
            derived[f"gapg_{n}"] = F.coalesce(F.col(f"goals_against_{n}") / g, F.lit(0.0))
        # one projection for all derived columns keeps the plan shallow
        out = out.withColumns(derived).drop(*[f"_games_{n}" for n in windows])
    return out


def streak_long(long: DataFrame) -> DataFrame:
    """Signed streak before kick-off: +n after n straight wins, -n after n straight losses, 0 after a
    draw or with no history. Gaps and islands over the team window: a run starts where the outcome
    changes; its length is the row number minus the row number where it started."""
    w = team_window()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    rn = F.row_number().over(w)
    return (
        long.withColumn("_rn", rn)
        .withColumn(
            "_start",
            F.when(
                F.lag("outcome").over(w).isNull() | (F.lag("outcome").over(w) != F.col("outcome")), F.col("_rn")
            ),
        )
        .withColumn("_run", F.col("_rn") - F.max("_start").over(running) + 1)
        .withColumn(
            "_after",
            F.when(F.col("outcome") == "W", F.col("_run"))
            .when(F.col("outcome") == "L", -F.col("_run"))
            .otherwise(0),
        )
        .withColumn("streak", F.coalesce(F.lag("_after").over(w), F.lit(0)).cast("int"))
        .withColumn("streak_after", F.col("_after").cast("int"))
        .drop("_rn", "_start", "_run", "_after")
    )


def rest_long(long: DataFrame, first: int = 7) -> DataFrame:
    """Whole calendar days since the team's previous played match (``first`` for its first);
    rested when at least 5, tired when at most 3. Not reset across seasons."""
    w = team_window()
    prev = F.lag("date_game").over(w)
    days = F.datediff(F.to_date("date_game"), F.to_date(prev))
    return (
        long.withColumn("rest_days", F.coalesce(days, F.lit(first)).cast("int"))
        .withColumn("rested", F.col("rest_days") >= 5)
        .withColumn("tired", F.col("rest_days") <= 3)
    )


def profile_long(long: DataFrame) -> DataFrame:
    """Scoring profile before kick-off: population variance of goals over the last 5, mean xG over
    all earlier matches (1.0 when none is known), clean-sheet and over-2.5 rates over the last 10.
    ``long`` needs an ``xg`` column."""
    w5, w10, wall = _prev(5), _prev(10), _prev(None)
    return (
        long.withColumn("goal_variance", F.coalesce(F.var_pop("goals_for").over(w5), F.lit(0.0)))
        .withColumn("xg_avg", F.coalesce(F.avg("xg").over(wall), F.lit(1.0)))
        .withColumn(
            "clean_sheet_rate",
            F.coalesce(F.avg(F.when(F.col("goals_against") == 0, 1.0).otherwise(0.0)).over(w10), F.lit(0.0)),
        )
        .withColumn(
            "over25_rate",
            F.coalesce(
                F.avg(F.when(F.col("goals_for") + F.col("goals_against") > 2, 1.0).otherwise(0.0)).over(w10),
                F.lit(0.0),
            ),
        )
    )


def pair_columns(home="home_team_id", away="away_team_id"):
    return F.least(home, away).alias("team_a"), F.greatest(home, away).alias("team_b")


def h2h_features(played: DataFrame, last_n: int = 5) -> DataFrame:
    """The last ``last_n`` earlier meetings of the two teams at either venue, seen from today's home
    side: counts, draws, mean total goals, dominance and population variance of total goals.
    With no meeting: zeros and dominance 0.5."""
    a, b = pair_columns()
    base = played.select(
        "league", "match_id", "date_game", "home_team_id", "away_team_id", "home_goals", "away_goals", a, b
    )
    w = Window.partitionBy("league", "team_a", "team_b").orderBy(*ORDER_COLS).rowsBetween(-last_n, -1)
    winner = F.when(F.col("home_goals") > F.col("away_goals"), F.col("home_team_id")).when(
        F.col("home_goals") < F.col("away_goals"), F.col("away_team_id")
    )
    base = base.withColumn("_winner", winner).withColumn("_total", F.col("home_goals") + F.col("away_goals"))
    n = F.count(F.lit(1)).over(w)
    a_wins = F.sum(F.when(F.col("_winner") == F.col("team_a"), 1).otherwise(0)).over(w)
    b_wins = F.sum(F.when(F.col("_winner") == F.col("team_b"), 1).otherwise(0)).over(w)
    draws = F.sum(F.when(F.col("_winner").isNull(), 1).otherwise(0)).over(w)
    hg = F.sum(
        F.when(F.col("home_team_id") == F.col("team_a"), F.col("home_goals")).otherwise(F.col("away_goals"))
    ).over(w)
    out = base.select(
        "league",
        "match_id",
        "home_team_id",
        "team_a",
        n.alias("_n"),
        F.coalesce(a_wins, F.lit(0)).alias("_a_wins"),
        F.coalesce(b_wins, F.lit(0)).alias("_b_wins"),
        F.coalesce(draws, F.lit(0)).alias("draws"),
        F.avg("_total").over(w).alias("_mean_total"),
        F.var_pop("_total").over(w).alias("_var"),
        hg.alias("_a_goals"),
        F.sum("_total").over(w).alias("_sum_total"),
    )
    home_is_a = F.col("home_team_id") == F.col("team_a")
    home_wins = F.when(home_is_a, F.col("_a_wins")).otherwise(F.col("_b_wins"))
    away_wins = F.when(home_is_a, F.col("_b_wins")).otherwise(F.col("_a_wins"))
    home_goals = F.when(home_is_a, F.col("_a_goals")).otherwise(F.col("_sum_total") - F.col("_a_goals"))
    has = F.col("_n") > 0
    return out.select(
        "league",
        "match_id",
        F.col("_n").cast("int").alias("h2h_count"),
        home_wins.cast("int").alias("home_wins"),
        away_wins.cast("int").alias("away_wins"),
        F.col("draws").cast("int").alias("draws"),
        F.when(has, F.col("_mean_total")).otherwise(0.0).alias("mean_total_goals"),
        F.when(has, home_goals / F.col("_n")).otherwise(0.0).alias("home_avg_goals"),
        F.when(has, (F.col("_sum_total") - home_goals) / F.col("_n")).otherwise(0.0).alias("away_avg_goals"),
        F.when(has, (home_wins + F.col("draws") / 2.0) / F.col("_n")).otherwise(0.5).alias("dominance"),
        F.when(has, F.col("_var")).otherwise(0.0).alias("goals_var"),
    )


def elo_features(played: DataFrame, pool: str = "league", **params) -> DataFrame:
    """Pre-match Elo ratings per played match with the derived columns of the feature table."""
    sweep = elo_sweep(played, pool=pool, **params)
    return sweep.select(
        F.col("pool").alias(pool),
        "match_id",
        "home_elo",
        "away_elo",
        (F.col("home_elo") - F.col("away_elo")).alias("elo_diff"),
        "home_expected",
        "home_elo_after",
        "away_elo_after",
    )


def elo_ratings(played: DataFrame, pool: str = "league", **params) -> DataFrame:
    """Each team's rating after its last played match, its matches and that match's date."""
    elo = elo_features(played, pool=pool, **params)
    joined = played.select(pool, "match_id", "date_game", "home_team_id", "away_team_id").join(
        elo.select("match_id", "home_elo_after", "away_elo_after"), "match_id"
    )
    long = joined.select(
        pool, "date_game", "match_id", F.col("home_team_id").alias("team_id"), F.col("home_elo_after").alias("rating")
    ).unionByName(
        joined.select(
            pool,
            "date_game",
            "match_id",
            F.col("away_team_id").alias("team_id"),
            F.col("away_elo_after").alias("rating"),
        )
    )
    order = F.struct("date_game", "match_id")
    return long.groupBy(pool, "team_id").agg(
        F.max_by("rating", order).alias("rating"),
        F.count(F.lit(1)).alias("matches"),
        F.max("date_game").alias("last_date"),
    )


def position_features(played: DataFrame, per_season: bool = True, new_team_position: int = 10) -> DataFrame:
    """Each side's position, points, goal difference, points per game and win rate before kick-off,
    with position and points gaps. Tables start anew each season unless ``per_season`` is off."""
    src = played.withColumn("_pool", F.concat_ws("|", "league", "season_id")) if per_season else played.withColumn(
        "_pool", F.col("league")
    )
    sweep = position_sweep(src, pool="_pool", new_team_position=new_team_position)
    cols = [F.col("match_id")]
    for s in ("home", "away"):
        games = F.col(f"{s}_played")
        cols += [
            F.col(f"{s}_position"),
            F.col(f"{s}_points"),
            F.col(f"{s}_goal_diff"),
            F.when(games > 0, F.col(f"{s}_points") / games).otherwise(0.0).alias(f"{s}_ppg"),
            F.when(games > 0, F.col(f"{s}_wins") / games).otherwise(0.0).alias(f"{s}_win_rate"),
        ]
    cols += [
        (F.col("home_position") - F.col("away_position")).alias("position_diff"),
        (F.col("home_points") - F.col("away_points")).alias("points_diff"),
    ]
    return sweep.select(*cols)


def team_features_long(played: DataFrame, windows=FORM_WINDOWS) -> DataFrame:
    """Form, streak, rest and scoring profile per team-match, one window pass."""
    long = team_long(played, extra=("xg",))
    long = momentum_long(long, windows=windows, full=True)
    long = streak_long(long)
    long = rest_long(long)
    return profile_long(long)


def _side_pivot(long: DataFrame, names: list[str]) -> DataFrame:
    """Long per-side features back to one row per match: ``home_<name>`` and ``away_<name>``."""
    aggs = []
    for s in ("home", "away"):
        aggs += [F.max(F.when(F.col("side") == s, F.col(n))).alias(f"{s}_{n}") for n in names]
    return long.groupBy("match_id").agg(*aggs)


def feature_table(
    played: DataFrame, windows=FORM_WINDOWS, per_season_positions: bool = True, elo: DataFrame | None = None
) -> DataFrame:
    """All pre-match feature groups on one row per played match, with the targets.

    Keys and targets: league, match_id, season_id, date_game, home_team_id, away_team_id,
    home_goals, away_goals, result. Then Elo (8), form (70), head-to-head (9), positions (12),
    rest (7) and scoring profile (12) columns. ``elo`` takes ``elo_features(played)`` when a
    caller already has it, so the sequential rating sweep runs once.
    """
    long = team_features_long(played, windows)
    form_names = []
    for n in windows:
        form_names += [
            f"{m}_last_{n}"
            for m in (
                "points",
                "goals_for",
                "goals_against",
                "goal_diff",
                "ppg",
                "gpg",
                "gapg",
                "wins",
                "draws",
                "losses",
            )
        ]
    renamed = long.select(
        "match_id",
        "side",
        *[
            F.col(f"{m}_{n}").alias(f"{m}_last_{n}")
            for n in windows
            for m in ("points", "goals_for", "goals_against", "goal_diff", "ppg", "gpg", "gapg", "wins", "draws", "losses")
        ],
        F.col("streak").alias("current_streak"),
        F.col("played").alias("total_matches"),
        "rest_days",
        F.col("rested").cast("int").alias("is_rested"),
        F.col("tired").cast("int").alias("is_tired"),
        "goal_variance",
        "xg_avg",
        "clean_sheet_rate",
        "over25_rate",
    )
    side_names = form_names + [
        "current_streak",
        "total_matches",
        "rest_days",
        "is_rested",
        "is_tired",
        "goal_variance",
        "xg_avg",
        "clean_sheet_rate",
        "over25_rate",
    ]
    wide = _side_pivot(renamed, side_names)
    gaps = {}
    for n in windows:
        gaps[f"points_diff_last_{n}"] = F.col(f"home_points_last_{n}") - F.col(f"away_points_last_{n}")
        gaps[f"goal_diff_advantage_last_{n}"] = F.col(f"home_goal_diff_last_{n}") - F.col(f"away_goal_diff_last_{n}")
    gaps["rest_days_diff"] = F.col("home_rest_days") - F.col("away_rest_days")
    gaps["goal_variance_diff"] = F.col("home_goal_variance") - F.col("away_goal_variance")
    gaps["xg_avg_diff"] = F.col("home_xg_avg") - F.col("away_xg_avg")
    gaps["clean_sheet_diff"] = F.col("home_clean_sheet_rate") - F.col("away_clean_sheet_rate")
    gaps["over25_rate_avg"] = (F.col("home_over25_rate") + F.col("away_over25_rate")) / 2.0
    wide = wide.withColumns(gaps)
    elo = (elo if elo is not None else elo_features(played)).select(
        "match_id",
        "home_elo",
        "away_elo",
        "elo_diff",
        (F.col("home_elo") / F.col("away_elo")).alias("elo_ratio"),
        (F.col("home_elo") + F.col("away_elo")).alias("elo_sum"),
        ((F.col("home_elo") + F.col("away_elo")) / 2.0).alias("elo_avg"),
        F.col("home_expected").alias("elo_expected_home"),
        (1.0 - F.col("home_expected")).alias("elo_expected_away"),
    )
    h2h = h2h_features(played).select(
        "match_id",
        F.col("home_wins").alias("h2h_home_wins"),
        F.col("away_wins").alias("h2h_away_wins"),
        F.col("draws").alias("h2h_draws"),
        F.col("mean_total_goals").alias("h2h_avg_goals"),
        F.col("home_avg_goals").alias("h2h_home_avg_goals"),
        F.col("away_avg_goals").alias("h2h_away_avg_goals"),
        F.col("h2h_count").alias("h2h_matches"),
        F.col("dominance").alias("h2h_home_dominance"),
        F.col("goals_var").alias("h2h_goals_variance"),
    )
    pos = position_features(played, per_season=per_season_positions)
    keys = played.select(
        "league",
        "match_id",
        "season_id",
        "date_game",
        "home_team_id",
        "away_team_id",
        "home_goals",
        "away_goals",
        "result",
    )
    return keys.join(elo, "match_id").join(wide, "match_id").join(h2h, "match_id").join(pos, "match_id")


FEATURE_KEYS = (
    "league",
    "match_id",
    "season_id",
    "date_game",
    "home_team_id",
    "away_team_id",
    "home_goals",
    "away_goals",
    "result",
)


def feature_columns(features: DataFrame) -> list[str]:
    """The model inputs of a feature table: every column but keys and targets."""
    return [c for c in features.columns if c not in FEATURE_KEYS]


def post_match_state(played: DataFrame, windows=FORM_WINDOWS, elo: DataFrame | None = None) -> DataFrame:
    """Each team's state right after each of its played matches: Elo, form over the last n matches
    including this one, matches played, signed streak and the match date."""
    long = streak_long(team_long(played))
    w = team_window()
    cols = [F.row_number().over(w).cast("long").alias("total_matches")]
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        cols += [
            F.sum("points").over(frame).cast("long").alias(f"points_last_{n}"),
            F.sum("goals_for").over(frame).cast("long").alias(f"goals_for_last_{n}"),
            F.sum("goals_against").over(frame).cast("long").alias(f"goals_against_last_{n}"),
        ]
    state = long.select("league", "match_id", "team_id", "date_game", F.col("streak_after").alias("current_streak"), *cols)
    elo = elo if elo is not None else elo_features(played)
    elo_long = elo.select("match_id", F.lit("home").alias("side"), F.col("home_elo_after").alias("elo")).unionByName(
        elo.select("match_id", F.lit("away").alias("side"), F.col("away_elo_after").alias("elo"))
    )
    sides = team_long(played).select("match_id", "side", "team_id")
    elo_team = elo_long.join(sides, ["match_id", "side"]).select("match_id", "team_id", "elo")
    return state.join(elo_team, ["match_id", "team_id"])


STATE_DEFAULTS = {"elo": 1500.0, "total_matches": 0, "current_streak": 0}


def fixture_state(upcoming: DataFrame, played: DataFrame, windows=FORM_WINDOWS, elo: DataFrame | None = None) -> DataFrame:
    """As-of join: per upcoming fixture and side, the team's state after its last played league
    match strictly before kick-off, plus rest days and earlier meetings of the pair.

    Fixture rows are unioned into each team's timeline (sorted before played rows of the same
    kick-off time) and take the latest state with ``last(ignorenulls)``; no pairwise join.
    Teams without history get Elo 1500, zero form, streak 0 and 7 rest days. ``elo`` takes
    ``elo_features(played)`` when a caller already has it.
    """
    state = post_match_state(played, windows, elo)
    state_cols = [c for c in state.columns if c not in ("league", "match_id", "team_id", "date_game")]
    fx = upcoming.select("league", "match_id", "date_game", "home_team_id", "away_team_id")
    fx_long = fx.select(
        "league", "match_id", "date_game", F.lit("home").alias("side"), F.col("home_team_id").alias("team_id")
    ).unionByName(
        fx.select("league", "match_id", "date_game", F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"))
    )
    timeline = state.select(
        "league",
        "match_id",
        "team_id",
        "date_game",
        F.lit(None).cast("string").alias("side"),
        F.lit(1).alias("_kind"),
        F.col("date_game").alias("_last_date"),
        *state_cols,
    ).unionByName(
        fx_long.select(
            "league",
            "match_id",
            "team_id",
            "date_game",
            "side",
            F.lit(0).alias("_kind"),
            F.lit(None).cast("timestamp_ntz").alias("_last_date"),
            *[F.lit(None).cast(state.schema[c].dataType).alias(c) for c in state_cols],
        )
    )
    w = (
        Window.partitionBy("league", "team_id")
        .orderBy("date_game", "_kind", "match_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    asof = timeline.select(
        "match_id",
        "side",
        "team_id",
        "date_game",
        "_kind",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in state_cols + ["_last_date"]],
    ).filter(F.col("_kind") == 0)
    asof = asof.withColumn(
        "rest_days", F.coalesce(F.datediff(F.to_date("date_game"), F.to_date("_last_date")), F.lit(7)).cast("int")
    )
    asof = asof.withColumns(
        {c: F.coalesce(F.col(c), F.lit(STATE_DEFAULTS.get(c, 0)).cast(state.schema[c].dataType)) for c in state_cols}
    )
    wide = _side_pivot(asof, state_cols + ["rest_days"])
    # earlier played meetings of the pair, counted on the pair's own timeline
    a, b = pair_columns()
    pairs = played.select("league", "match_id", "date_game", a, b, F.lit(1).alias("_kind")).unionByName(
        fx.select("league", "match_id", "date_game", a, b, F.lit(0).alias("_kind"))
    )
    pw = (
        Window.partitionBy("league", "team_a", "team_b")
        .orderBy("date_game", "_kind", "match_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    meetings = (
        pairs.select("match_id", "_kind", F.sum("_kind").over(pw).cast("int").alias("h2h_count"))
        .filter(F.col("_kind") == 0)
        .drop("_kind")
    )
    return fx.join(wide, "match_id").join(meetings, "match_id")


def upcoming_fixtures(latest: DataFrame, from_date: str = "2025-03-01") -> DataFrame:
    """Scheduled matches without a score on or after ``from_date``."""
    return latest.filter(
        (F.col("home_team_score").isNull() | F.col("away_team_score").isNull())
        & (F.col("date_game") >= F.lit(from_date).cast("timestamp_ntz"))
    )
