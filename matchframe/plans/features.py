"""Jobs that compute pre-match features from the stored schedule.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The ``*_SQL`` constants state the
same results in DuckDB SQL over the stored tables and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators import elo_store as elo
from matchframe.operators import features as feat
from matchframe.operators.baselines import data_split
from matchframe.operators.prepare import latest_fixtures, played_matches, team_long
from matchframe.plans.common_sql import MATCHES, TEAM_ORDER, with_ctes
from matchframe.session import checkpoint_table, new_run_dir
from matchframe.sources import tables


def _played(spark: SparkSession, data_dir: str) -> DataFrame:
    return played_matches(latest_fixtures(tables.fixtures(spark, data_dir)))


def momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and goals over each side's previous 3, 5 and 10 league matches."""
    long = feat.momentum_long(team_long(_played(spark, data_dir)))
    cols = ["match_id", "side", "team_id", "played"]
    for n in feat.FORM_WINDOWS:
        cols += [f"points_{n}", f"goals_for_{n}", f"goals_against_{n}"]
    return long.select(*cols)


def _frame_sums(n: int) -> str:
    frame = f"OVER ({TEAM_ORDER} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return (
        f"CAST(coalesce(sum(pts) {frame}, 0) AS BIGINT) AS points_{n}, "
        f"CAST(coalesce(sum(gf) {frame}, 0) AS BIGINT) AS goals_for_{n}, "
        f"CAST(coalesce(sum(ga) {frame}, 0) AS BIGINT) AS goals_against_{n}"
    )


MOMENTUM_FEATURES_SQL = (
    with_ctes(MATCHES)
    + f"""SELECT match_id, side, team_id,
  CAST(count(*) OVER ({TEAM_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS played,
  {_frame_sums(3)}, {_frame_sums(5)}, {_frame_sums(10)}
FROM longr"""
)


def signed_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed win or loss streak of each side before kick-off."""
    return feat.streak_long(team_long(_played(spark, data_dir))).select("match_id", "side", "team_id", "streak")


SIGNED_STREAK_SQL = (
    with_ctes(MATCHES)
    + f""", numbered AS (
  SELECT *, row_number() OVER ({TEAM_ORDER}) AS rn,
         CASE WHEN lag(outcome) OVER ({TEAM_ORDER}) IS DISTINCT FROM outcome THEN 1 ELSE 0 END AS chg
  FROM longr
), grouped AS (
  SELECT *, sum(chg) OVER ({TEAM_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM numbered
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY league, team_id, grp ORDER BY date_game, match_id) AS run_len FROM grouped
), after AS (
  SELECT *, CASE outcome WHEN 'W' THEN run_len WHEN 'L' THEN -run_len ELSE 0 END AS after_streak FROM runs
)
SELECT match_id, side, team_id, CAST(coalesce(lag(after_streak) OVER ({TEAM_ORDER}), 0) AS INTEGER) AS streak
FROM after"""
)


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since each side's previous league match, with rested and tired flags."""
    return feat.rest_long(team_long(_played(spark, data_dir))).select(
        "match_id", "side", "team_id", "rest_days", "rested", "tired"
    )


REST_DAYS_SQL = (
    with_ctes(MATCHES)
    + f""", r AS (
  SELECT match_id, side, team_id,
         CAST(coalesce(date_diff('day', CAST(lag(date_game) OVER ({TEAM_ORDER}) AS DATE), CAST(date_game AS DATE)), 7)
              AS INTEGER) AS rest_days
  FROM longr
)
SELECT *, rest_days >= 5 AS rested, rest_days <= 3 AS tired FROM r"""
)


def h2h_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five earlier meetings of each match's teams, seen from today's home side."""
    return feat.h2h_features(_played(spark, data_dir)).select(
        "match_id", "h2h_count", "home_wins", "away_wins", "draws", "mean_total_goals", "dominance", "goals_var"
    )


H2H_FEATURES_SQL = (
    with_ctes(MATCHES)
    + """, p AS (
  SELECT *, least(home_team_id, away_team_id) AS ta, greatest(home_team_id, away_team_id) AS tb,
         CASE WHEN home_goals > away_goals THEN home_team_id WHEN home_goals < away_goals THEN away_team_id END AS winner,
         home_goals + away_goals AS total
  FROM played
), hist AS (
  SELECT m.match_id, m.home_team_id, m.away_team_id, e.winner, e.total,
         row_number() OVER (PARTITION BY m.match_id ORDER BY e.date_game DESC, e.match_id DESC) AS k
  FROM p m JOIN p e ON e.league = m.league AND e.ta = m.ta AND e.tb = m.tb
   AND (e.date_game < m.date_game OR (e.date_game = m.date_game AND e.match_id < m.match_id))
), agg AS (
  SELECT match_id, count(*) AS n,
         sum(CASE WHEN winner = home_team_id THEN 1 ELSE 0 END) AS hw,
         sum(CASE WHEN winner = away_team_id THEN 1 ELSE 0 END) AS aw,
         sum(CASE WHEN winner IS NULL THEN 1 ELSE 0 END) AS dr,
         avg(total) AS mt, var_pop(total) AS vt
  FROM hist WHERE k <= 5 GROUP BY match_id
)
SELECT p.match_id, CAST(coalesce(n, 0) AS INTEGER) AS h2h_count, CAST(coalesce(hw, 0) AS INTEGER) AS home_wins,
       CAST(coalesce(aw, 0) AS INTEGER) AS away_wins, CAST(coalesce(dr, 0) AS INTEGER) AS draws,
       coalesce(mt, 0.0) AS mean_total_goals,
       CASE WHEN n > 0 THEN (hw + dr / 2.0) / n ELSE 0.5 END AS dominance,
       coalesce(vt, 0.0) AS goals_var
FROM p LEFT JOIN agg USING (match_id)"""
)


def elo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-match Elo ratings and expected home score for every played match."""
    return feat.elo_features(_played(spark, data_dir)).select(
        "league", "match_id", "home_elo", "away_elo", "elo_diff", "home_expected"
    )


ELO_SWEEP_SQL = (
    "WITH RECURSIVE "
    + MATCHES.strip()
    + """,
ordered AS (
  SELECT league, match_id, date_game, home_team_id AS h, away_team_id AS a,
         CASE result WHEN 'H' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0.0 END AS s,
         row_number() OVER (PARTITION BY league ORDER BY date_game, match_id) AS rn
  FROM played
),
sweep(league, rn, match_id, home_elo, away_elo, e, ratings) AS (
  SELECT league, 0, NULL::VARCHAR, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, MAP([]::VARCHAR[], []::DOUBLE[])
  FROM (SELECT DISTINCT league FROM ordered)
  UNION ALL
  SELECT o.league, o.rn, o.match_id, x.rh, x.ra, x.e,
         map_concat(w.ratings, MAP([o.h, o.a], [x.rh + 20 * (o.s - x.e), x.ra - 20 * (o.s - x.e)]))
  FROM sweep w JOIN ordered o ON o.league = w.league AND o.rn = w.rn + 1,
  LATERAL (
    SELECT coalesce(w.ratings[o.h], 1500.0) AS rh, coalesce(w.ratings[o.a], 1500.0) AS ra,
           1.0 / (1.0 + power(10.0, (coalesce(w.ratings[o.a], 1500.0) - coalesce(w.ratings[o.h], 1500.0) - 100.0) / 400.0)) AS e
  ) x
),
elo AS (SELECT * FROM sweep WHERE rn > 0)
"""
)

ELO_FEATURES_SQL = (
    ELO_SWEEP_SQL
    + "SELECT league, match_id, home_elo, away_elo, home_elo - away_elo AS elo_diff, e AS home_expected FROM elo"
)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest Elo rating per league after all played matches."""
    return feat.elo_ratings(_played(spark, data_dir)).select("league", "team_id", "rating", "matches", "last_date")


ELO_RATINGS_SQL = (
    ELO_SWEEP_SQL
    + """, post AS (
  SELECT e.league, p.home_team_id AS team_id, p.date_game, p.match_id,
         e.home_elo + 20 * ((CASE p.result WHEN 'H' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0.0 END) - e.e) AS rating
  FROM elo e JOIN played p USING (match_id)
  UNION ALL
  SELECT e.league, p.away_team_id, p.date_game, p.match_id,
         e.away_elo - 20 * ((CASE p.result WHEN 'H' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0.0 END) - e.e)
  FROM elo e JOIN played p USING (match_id)
)
SELECT league, team_id, arg_max(rating, (date_game, match_id)) AS rating, count(*) AS matches,
       max(date_game) AS last_date
FROM post GROUP BY league, team_id"""
)


def elo_resume(spark: SparkSession, data_dir: str, first_until: str = "2024-07-01 00:00:00") -> DataFrame:
    """Ratings saved after the matches before ``first_until``, and carried on with the later ones alone."""
    fixtures, root = tables.fixtures(spark, data_dir), new_run_dir(spark, "elo-ratings")
    saved = elo.continue_ratings(spark, fixtures, root, first_until).select("league", "team_id", F.col("rating").alias("saved_rating"))
    return elo.continue_ratings(spark, fixtures, root).join(saved, ["league", "team_id"], "left").select(
        "league", "team_id", "saved_rating", "rating", "new_matches"
    )


ELO_RESUME_SQL = (
    ELO_RATINGS_SQL.split("SELECT league, team_id, arg_max(rating")[0]
    + """SELECT league, team_id,
       arg_max(rating, (date_game, match_id)) FILTER (WHERE date_game < TIMESTAMP '2024-07-01') AS saved_rating,
       arg_max(rating, (date_game, match_id)) AS rating,
       count(*) FILTER (WHERE date_game >= TIMESTAMP '2024-07-01') AS new_matches
FROM post GROUP BY league, team_id"""
)


def tune_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of sixteen pairs of Elo settings per league, and the best pair."""
    return elo.tune_elo(data_split(_played(spark, data_dir)))


def position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's league position, points and rates before kick-off, with gaps."""
    return feat.position_features(_played(spark, data_dir))


def standings(spark: SparkSession, data_dir: str, as_of: str = "2025-03-01 00:00:00") -> DataFrame:
    """League table per league and season from played matches strictly before ``as_of``."""
    long = team_long(_played(spark, data_dir)).filter(F.col("date_game") < F.lit(as_of).cast("timestamp_ntz"))
    table = long.groupBy("league", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("points").cast("long").alias("points"),
    )
    table = table.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    w = Window.partitionBy("league", "season_id").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team_id")
    )
    return table.withColumn("position", F.row_number().over(w).cast("int")).select(
        "league",
        "season_id",
        "team_id",
        "played",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        "goal_diff",
        "points",
        "position",
    )


STANDINGS_SQL = (
    with_ctes(MATCHES)
    + """, t AS (
  SELECT league, season_id, team_id, count(*) AS played,
         count(*) FILTER (WHERE outcome = 'W') AS wins, count(*) FILTER (WHERE outcome = 'D') AS draws,
         count(*) FILTER (WHERE outcome = 'L') AS losses, CAST(sum(gf) AS BIGINT) AS goals_for,
         CAST(sum(ga) AS BIGINT) AS goals_against, CAST(sum(pts) AS BIGINT) AS points
  FROM longr WHERE date_game < TIMESTAMP '2025-03-01 00:00:00'
  GROUP BY ALL
)
SELECT league, season_id, team_id, played, wins, draws, losses, goals_for, goals_against,
       goals_for - goals_against AS goal_diff, points,
       CAST(row_number() OVER (PARTITION BY league, season_id
            ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_id) AS INTEGER) AS position
FROM t"""
)


def form_string(spark: SparkSession, data_dir: str, last_n: int = 5) -> DataFrame:
    """Each team's latest results as a string such as WWDLW, oldest first."""
    long = team_long(_played(spark, data_dir))
    w = Window.partitionBy("league", "team_id").orderBy(F.desc("date_game"), F.desc("match_id"))
    recent = long.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= last_n)
    return recent.groupBy("league", "team_id").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col("date_game"), F.col("match_id"), F.col("outcome")))),
                lambda x: x["outcome"],
            ),
            "",
        ).alias("form")
    )


FORM_STRING_SQL = (
    with_ctes(MATCHES)
    + """SELECT league, team_id, string_agg(outcome, '' ORDER BY date_game, match_id) AS form
FROM (SELECT *, row_number() OVER (PARTITION BY league, team_id ORDER BY date_game DESC, match_id DESC) AS k FROM longr)
WHERE k <= 5 GROUP BY league, team_id"""
)


def recent_matches(spark: SparkSession, data_dir: str, last_n: int = 5) -> DataFrame:
    """Each team's latest five played matches with opponent, goals and result."""
    long = team_long(_played(spark, data_dir))
    w = Window.partitionBy("league", "team_id").orderBy(F.desc("date_game"), F.desc("match_id"))
    return (
        long.withColumn("recency", F.row_number().over(w).cast("int"))
        .filter(F.col("recency") <= last_n)
        .select(
            "league",
            "team_id",
            "recency",
            "match_id",
            "opponent_id",
            F.col("goals_for").cast("int").alias("goals_for"),
            F.col("goals_against").cast("int").alias("goals_against"),
            F.col("outcome").alias("result"),
        )
    )


RECENT_MATCHES_SQL = (
    with_ctes(MATCHES)
    + """SELECT league, team_id, CAST(k AS INTEGER) AS recency, match_id, opponent_id,
       CAST(gf AS INTEGER) AS goals_for, CAST(ga AS INTEGER) AS goals_against, outcome AS result
FROM (SELECT *, row_number() OVER (PARTITION BY league, team_id ORDER BY date_game DESC, match_id DESC) AS k FROM longr)
WHERE k <= 5"""
)


def fixture_features(spark: SparkSession, data_dir: str, from_date: str = "2025-03-01") -> DataFrame:
    """Model input for each unplayed fixture from both teams' latest state."""
    latest = latest_fixtures(tables.fixtures(spark, data_dir))
    state = feat.fixture_state(feat.upcoming_fixtures(latest, from_date), played_matches(latest))
    return state.select(
        "match_id",
        "home_elo",
        "away_elo",
        F.col("home_points_last_5").alias("home_points_5"),
        F.col("away_points_last_5").alias("away_points_5"),
        "home_rest_days",
        "away_rest_days",
        "h2h_count",
    )


FIXTURE_FEATURES_SQL = (
    ELO_SWEEP_SQL
    + """, post AS (
  SELECT e.league, p.home_team_id AS team_id, p.date_game, p.match_id,
         e.home_elo + 20 * ((CASE p.result WHEN 'H' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0.0 END) - e.e) AS rating
  FROM elo e JOIN played p USING (match_id)
  UNION ALL
  SELECT e.league, p.away_team_id, p.date_game, p.match_id,
         e.away_elo - 20 * ((CASE p.result WHEN 'H' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0.0 END) - e.e)
  FROM elo e JOIN played p USING (match_id)
), longr5 AS (
  SELECT l.*, r.rating,
         sum(pts) OVER (PARTITION BY l.league, l.team_id ORDER BY l.date_game, l.match_id
                        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS pts5
  FROM longr l JOIN post r ON r.match_id = l.match_id AND r.team_id = l.team_id
), up AS (
  SELECT * FROM fx WHERE (home_team_score IS NULL OR away_team_score IS NULL)
    AND date_game >= TIMESTAMP '2025-03-01 00:00:00'
), side_state AS (
  SELECT u.match_id, s.side_name, s.team_id,
         (SELECT arg_max(struct_pack(rating := l.rating, pts5 := l.pts5, d := l.date_game), (l.date_game, l.match_id))
          FROM longr5 l WHERE l.league = u.league AND l.team_id = s.team_id AND l.date_game < u.date_game) AS st,
         u.date_game
  FROM up u, LATERAL (VALUES ('home', u.home_team_id), ('away', u.away_team_id)) s(side_name, team_id)
), s2 AS (
  SELECT match_id, side_name, coalesce(st.rating, 1500.0) AS elo, CAST(coalesce(st.pts5, 0) AS BIGINT) AS pts5,
         CAST(coalesce(date_diff('day', CAST(st.d AS DATE), CAST(date_game AS DATE)), 7) AS INTEGER) AS rest
  FROM side_state
)
SELECT u.match_id, h.elo AS home_elo, a.elo AS away_elo, h.pts5 AS home_points_5, a.pts5 AS away_points_5,
       h.rest AS home_rest_days, a.rest AS away_rest_days,
       CAST((SELECT count(*) FROM played p WHERE p.league = u.league
              AND least(p.home_team_id, p.away_team_id) = least(u.home_team_id, u.away_team_id)
              AND greatest(p.home_team_id, p.away_team_id) = greatest(u.home_team_id, u.away_team_id)
              AND p.date_game < u.date_game) AS INTEGER) AS h2h_count
FROM up u JOIN s2 h ON h.match_id = u.match_id AND h.side_name = 'home'
JOIN s2 a ON a.match_id = u.match_id AND a.side_name = 'away'"""
)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pre-match feature groups joined into one wide row per played match (model input).

    The played matches feed five feature branches; they are saved once to the work folder so the
    schedule is scanned and deduplicated once, not once per branch."""
    return feat.feature_table(checkpoint_table(spark, _played(spark, data_dir), "played_matches"))


def h2h_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins of each team and draws over all played meetings of every team pair."""
    a, b = feat.pair_columns()
    played = _played(spark, data_dir).select("league", "home_team_id", "away_team_id", "result", a, b)
    winner = F.when(F.col("result") == "H", F.col("home_team_id")).when(F.col("result") == "A", F.col("away_team_id"))
    return (
        played.withColumn("_w", winner)
        .groupBy("league", "team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count_if(F.col("_w") == F.col("team_a")).alias("wins_a"),
            F.count_if(F.col("_w") == F.col("team_b")).alias("wins_b"),
            F.count_if(F.col("_w").isNull()).alias("draws"),
        )
    )


H2H_RECORD_SQL = (
    with_ctes(MATCHES)
    + """, p AS (
  SELECT league, least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE result WHEN 'H' THEN home_team_id WHEN 'A' THEN away_team_id END AS w
  FROM played
)
SELECT league, team_a, team_b, count(*) AS meetings, count(*) FILTER (WHERE w = team_a) AS wins_a,
       count(*) FILTER (WHERE w = team_b) AS wins_b, count(*) FILTER (WHERE w IS NULL) AS draws
FROM p GROUP BY ALL"""
)
