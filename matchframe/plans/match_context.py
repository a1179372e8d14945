"""Match-level context jobs: grouped profiles, matchday views, result and period context, team
evolution, rivalry leaderboards, per-player rates and team key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import match_context as mc
from matchframe.operators import match_reports as mr
from matchframe.operators import quality as q
from matchframe.operators.prepare import latest_fixtures, latest_team_rows, played_matches, team_long
from matchframe.plans.common_sql import MATCHES, TEAM_ROWS, with_ctes
from matchframe.sources import tables


def _latest(spark, data_dir):
    return latest_fixtures(tables.fixtures(spark, data_dir))


def _long(spark, data_dir):
    return team_long(played_matches(_latest(spark, data_dir)))


def _rows(spark, data_dir):
    return latest_team_rows(tables.team_match_stats(spark, data_dir))


def _unpivot(source: str, keys: str, metrics) -> str:
    return " UNION ALL ".join(f"SELECT {keys}, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM {source}" for m in metrics)


def grouped_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, std, min, max, count and sum of team-match metrics per league and side."""
    return mc.grouped_profile(_rows(spark, data_dir), ["league", "home_away"])


GROUPED_PROFILE_SQL = (
    with_ctes(TEAM_ROWS)
    + f""", m AS ({_unpivot('tr', 'league, home_away', mc.PROFILE_METRICS)})
SELECT league, home_away, metric, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
       count(value) AS count, sum(value) AS sum
FROM m GROUP BY ALL"""
)


def matchday_team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matchday and team: goals for and against, first result, opponent and side."""
    return mc.matchday_team_results(_long(spark, data_dir))


MATCHDAY_TEAM_RESULTS_SQL = (
    with_ctes(MATCHES)
    + """SELECT league, season_id, matchday, team_id, CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       first(outcome ORDER BY date_game, match_id) AS result, first(opponent_id ORDER BY date_game, match_id) AS opponent_id,
       first(side ORDER BY date_game, match_id) AS side
FROM longr WHERE matchday IS NOT NULL GROUP BY ALL"""
)


def matchday_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, season and matchday: team rows, sums and means of goals, shots, accuracy,
    possession and cards."""
    rows = mc.stats_with_schedule(_rows(spark, data_dir), _latest(spark, data_dir))
    return mc.matchday_progression(rows)


MATCHDAY_PROGRESSION_SQL = (
    with_ctes(MATCHES, TEAM_ROWS)
    + ", j AS (SELECT tr.*, fx.matchday FROM tr LEFT JOIN fx USING (match_id))\n"
    + "SELECT league, season_id, matchday, count(*) AS rows, "
    + ", ".join(f"CAST(sum({m}) AS DOUBLE) AS {m}_sum, avg({m}) AS {m}_mean" for m in mc.PROGRESSION_METRICS)
    + " FROM j WHERE matchday IS NOT NULL GROUP BY ALL"
)


def team_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: matches, win percent and mean goals, beside the league's result shares."""
    return mc.team_context(_long(spark, data_dir))


TEAM_CONTEXT_SQL = (
    with_ctes(MATCHES)
    + """, lg AS (SELECT league, 100.0 * avg(CASE WHEN outcome = 'W' THEN 1.0 ELSE 0.0 END) AS league_win_share,
              100.0 * avg(CASE WHEN outcome = 'D' THEN 1.0 ELSE 0.0 END) AS league_draw_share,
              100.0 * avg(CASE WHEN outcome = 'L' THEN 1.0 ELSE 0.0 END) AS league_loss_share FROM longr GROUP BY league)
SELECT t.*, lg.league_win_share, lg.league_draw_share, lg.league_loss_share FROM (
  SELECT league, team_id, count(*) AS matches, 100.0 * avg(CASE WHEN outcome = 'W' THEN 1.0 ELSE 0.0 END) AS win_pct,
         avg(gf) AS mean_goals_for, avg(ga) AS mean_goals_against FROM longr GROUP BY ALL) t JOIN lg USING (league)"""
)


def period_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team rows, share, win percent and mean goals per season period of each league."""
    return mc.period_context(_long(spark, data_dir))


PERIOD_CONTEXT_SQL = (
    with_ctes(MATCHES)
    + """, r AS (SELECT * FROM longr WHERE matchday IS NOT NULL),
mx AS (SELECT league, max(matchday) AS mx, count(*) AS n FROM r GROUP BY league),
p AS (SELECT r.*, mx.n, CASE WHEN mx >= 30 THEN
        CASE WHEN matchday <= 10 THEN '1-10' WHEN matchday <= 20 THEN '11-20' WHEN matchday <= 30 THEN '21-30'
             ELSE '31-' || mx END
      ELSE
        CASE WHEN matchday <= mx // 3 THEN '1-' || (mx // 3)
             WHEN matchday <= 2 * (mx // 3) THEN (mx // 3 + 1) || '-' || (2 * (mx // 3))
             ELSE (2 * (mx // 3) + 1) || '-' || mx END
      END AS period FROM r JOIN mx USING (league))
SELECT league, period, min(matchday) AS first_matchday, count(*) AS rows, 100.0 * count(*) / any_value(n) AS share,
       100.0 * avg(CASE WHEN outcome = 'W' THEN 1.0 ELSE 0.0 END) AS win_pct, avg(gf) AS mean_goals
FROM p GROUP BY ALL"""
)


def team_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative goals, five-match form and running win streak through each team's season."""
    return mc.team_evolution(_long(spark, data_dir))


_SEASON_ORDER = "PARTITION BY league, season_id, team_id ORDER BY date_game, match_id"
TEAM_EVOLUTION_SQL = (
    with_ctes(MATCHES)
    + f""", g AS (
  SELECT *, row_number() OVER ({_SEASON_ORDER}) -
            row_number() OVER (PARTITION BY league, season_id, team_id, outcome ORDER BY date_game, match_id) AS grp
  FROM longr)
SELECT league, season_id, team_id, match_id, date_game, matchday, outcome,
       CAST(sum(gf) OVER ({_SEASON_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_goals_for,
       CAST(sum(ga) OVER ({_SEASON_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_goals_against,
       avg(gf) OVER ({_SEASON_ORDER} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_goals_for,
       avg(ga) OVER ({_SEASON_ORDER} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_goals_against,
       CAST(CASE WHEN outcome = 'W' THEN row_number() OVER (PARTITION BY league, season_id, team_id, outcome, grp
                                                           ORDER BY date_game, match_id) ELSE 0 END AS INTEGER) AS win_streak
FROM g"""
)


def rivalry_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league: closest, most dominant, tightest and most carded rivalries."""
    played = played_matches(_latest(spark, data_dir))
    return mc.rivalry_leaderboards(mr.pair_dominance(played), mc.pair_cards(played, _rows(spark, data_dir)))


def team_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-match: per-player rates, completion and accuracy percents, finishing and clean sheet."""
    return mc.team_match_rates(_rows(spark, data_dir))


def _dimension(spark, data_dir):
    return q.team_dimension(tables.fixtures(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-match statistics rows whose team id never appears in the schedule."""
    rows = _rows(spark, data_dir).select("league", "match_id", "team_id", "team_name")
    return mc.orphan_rows(rows, _dimension(spark, data_dir))


ORPHAN_ROWS_SQL = (
    with_ctes(TEAM_ROWS)
    + """, dim AS (SELECT home_team_id AS team_id FROM fixtures UNION SELECT away_team_id FROM fixtures)
SELECT league, match_id, team_id, team_name FROM tr WHERE team_id NOT IN (SELECT team_id FROM dim)"""
)


def team_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of every team id in the statistics from the schedule's team dimension, else Team_<id>."""
    ids = _rows(spark, data_dir).select("team_id").distinct()
    return mc.team_name_lookup(ids, _dimension(spark, data_dir).select("team_id", "team_name"))


TEAM_NAME_LOOKUP_SQL = """WITH names AS (
  SELECT home_team_id AS team_id, home_team AS name FROM fixtures UNION ALL SELECT away_team_id, away_team FROM fixtures
), c AS (SELECT team_id, name, count(*) AS n FROM names GROUP BY ALL),
dim AS (SELECT team_id, arg_min(name, (-n, name)) AS team_name FROM c GROUP BY team_id),
ids AS (SELECT DISTINCT team_id FROM team_match_stats)
SELECT ids.team_id, coalesce(dim.team_name, 'Team_' || ids.team_id) AS team_name FROM ids LEFT JOIN dim USING (team_id)"""


def context_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team metrics by result, season, season phase and team-season, with their trend over the matchdays."""
    return mc.context_trends(_rows(spark, data_dir), _latest(spark, data_dir))


CONTEXT_TRENDS_SQL = (
    with_ctes(MATCHES, TEAM_ROWS)
    + f""", j AS (
  SELECT tr.league, tr.season_id, tr.team_id, fx.matchday, {", ".join(f"CAST(tr.{m} AS DOUBLE) AS {m}" for m in mc.TREND_METRICS)},
         CASE WHEN tr.team_id = fx.home_team_id THEN fx.home_team_score - fx.away_team_score
              WHEN tr.team_id = fx.away_team_id THEN fx.away_team_score - fx.home_team_score END AS lead
  FROM tr JOIN fx USING (match_id)
),
g AS (
  SELECT *, 'result' AS grouping, CASE WHEN lead > 0 THEN 'win' WHEN lead = 0 THEN 'draw' WHEN lead < 0 THEN 'loss' END AS group_value FROM j
  UNION ALL SELECT *, 'season', season_id FROM j
  UNION ALL SELECT *, 'phase', CASE WHEN matchday BETWEEN 1 AND 10 THEN 'early' WHEN matchday BETWEEN 11 AND 28 THEN 'middle'
                                    WHEN matchday BETWEEN 29 AND 38 THEN 'late' END FROM j
  UNION ALL SELECT *, 'team_season', team_id || '/' || season_id FROM j
),
m AS ({_unpivot("g", "league, grouping, group_value, matchday", mc.TREND_METRICS)})
SELECT league, grouping, group_value, metric, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       CASE WHEN count(DISTINCT CASE WHEN matchday IS NOT NULL THEN value END) > 1
             AND count(DISTINCT CASE WHEN value IS NOT NULL THEN matchday END) > 1 THEN corr(value, matchday) END AS r
FROM m WHERE group_value IS NOT NULL GROUP BY ALL HAVING count(value) > 0"""
)
