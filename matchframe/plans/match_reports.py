"""Match-level report jobs over the stored schedule and team-match statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import match_reports as mr
from matchframe.operators.prepare import latest_fixtures, latest_team_rows, played_matches, team_long
from matchframe.plans.common_sql import MATCHES, TEAM_ROWS, with_ctes
from matchframe.sources import tables


def _latest(spark, data_dir):
    return latest_fixtures(tables.fixtures(spark, data_dir))


def _played(spark, data_dir):
    return played_matches(_latest(spark, data_dir))


def _rows(spark, data_dir):
    return latest_team_rows(tables.team_match_stats(spark, data_dir))


def _unpivot_sql(source: str, keys: str, metrics) -> str:
    return " UNION ALL ".join(
        f"SELECT {keys}, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM {source}" for m in metrics
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matches and teams, first and last matchday per league and season."""
    return mr.season_coverage(_latest(spark, data_dir))


SEASON_COVERAGE_SQL = (
    with_ctes(MATCHES)
    + """, t AS (
  SELECT league, season_id, count(DISTINCT t) AS teams FROM (
    SELECT league, season_id, home_team_id AS t FROM fx UNION ALL SELECT league, season_id, away_team_id FROM fx)
  GROUP BY ALL
)
SELECT league, season_id, count(DISTINCT match_id) AS matches, any_value(t.teams) AS teams,
       CAST(min(matchday) AS INTEGER) AS first_matchday, CAST(max(matchday) AS INTEGER) AS last_matchday
FROM fx JOIN t USING (league, season_id) GROUP BY league, season_id"""
)


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of team-match metrics per league."""
    return mr.describe_metrics(_rows(spark, data_dir))


DESCRIBE_METRICS_SQL = (
    with_ctes(TEAM_ROWS)
    + f""", m AS ({_unpivot_sql('tr', 'league', mr.DESCRIBE_METRICS)})
SELECT league, metric, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM m GROUP BY league, metric"""
)


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, std, skewness and kurtosis of goals and shots per league and side."""
    return mr.distribution_shape(_rows(spark, data_dir))


DISTRIBUTION_SHAPE_SQL = (
    with_ctes(TEAM_ROWS)
    + f""", m AS ({_unpivot_sql("(SELECT * FROM tr WHERE home_away IN ('home', 'away'))", 'league, home_away', mr.SHAPE_METRICS)})
SELECT league, home_away, metric, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       stddev_samp(value) AS std,
       CASE WHEN count(value) >= 3 AND stddev_pop(value) > 0 THEN skewness(value) END AS skewness,
       CASE WHEN count(value) >= 4 AND stddev_pop(value) > 0 THEN kurtosis(value) END AS kurtosis
FROM m WHERE value IS NOT NULL GROUP BY league, home_away, metric"""
)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of goals per league and side, with counts and densities."""
    return mr.histogram(_rows(spark, data_dir))


HISTOGRAM_SQL = (
    with_ctes(TEAM_ROWS)
    + """, r AS (SELECT league, home_away, CAST(ttl_gls AS DOUBLE) AS x FROM tr
           WHERE home_away IN ('home', 'away') AND ttl_gls IS NOT NULL),
s AS (SELECT league, home_away, min(x) AS lo, max(x) AS hi, count(*) AS n FROM r GROUP BY ALL),
s2 AS (SELECT *, CASE WHEN hi > lo THEN (hi - lo) / 20 ELSE 1.0 END AS w FROM s),
b AS (SELECT r.league, r.home_away, CAST(least(floor((x - lo) / w) + 1, 20) AS INTEGER) AS bin
      FROM r JOIN s2 USING (league, home_away)),
c AS (SELECT league, home_away, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT s2.*, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM s2)
SELECT g.league, g.home_away, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count, coalesce(cnt, 0) / (n * w) AS density
FROM g LEFT JOIN c USING (league, home_away, bin)"""
)


def mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line through per-season mean goals and shots per league."""
    return mr.mean_trend(_rows(spark, data_dir))


MEAN_TREND_SQL = (
    with_ctes(TEAM_ROWS)
    + f""", m AS ({_unpivot_sql('tr', 'league, season_id', mr.TREND_METRICS)}),
s AS (SELECT league, season_id, metric, avg(value) AS mean FROM m GROUP BY ALL),
x AS (SELECT *, CAST(row_number() OVER (PARTITION BY league, metric ORDER BY season_id) - 1 AS DOUBLE) AS x FROM s)
SELECT league, metric, count(*) AS n_seasons,
       CASE WHEN count(*) >= 2 THEN regr_slope(mean, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(mean, x) END AS intercept
FROM x GROUP BY league, metric"""
)


def matchday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, season and matchday: matches, goals, cards and results."""
    return mr.matchday_summary(_played(spark, data_dir), _rows(spark, data_dir))


MATCHDAY_SUMMARY_SQL = (
    with_ctes(MATCHES, TEAM_ROWS)
    + """, c AS (SELECT match_id, sum(coalesce(ttl_yellow_cards, 0) + coalesce(ttl_red_cards, 0)) AS cards
           FROM tr GROUP BY match_id)
SELECT league, season_id, CAST(matchday AS INTEGER) AS matchday, count(*) AS matches,
       CAST(sum(home_goals + away_goals) AS BIGINT) AS goals,
       round(sum(home_goals + away_goals) / count(*), 2) AS goals_per_match,
       CAST(coalesce(sum(c.cards), 0) AS BIGINT) AS cards,
       count(*) FILTER (WHERE result = 'H') AS home_wins, count(*) FILTER (WHERE result = 'D') AS draws,
       count(*) FILTER (WHERE result = 'A') AS away_wins
FROM played LEFT JOIN c USING (match_id) WHERE matchday IS NOT NULL GROUP BY league, season_id, matchday"""
)


def team_season_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's season results per league, ranked by wins."""
    return mr.team_season_ranking(team_long(_played(spark, data_dir))).select(
        "league", "season_id", "team_id", "played", "wins", "draws", "losses", "goals_for", "goals_against",
        "goal_diff", "rank",
    )


TEAM_SEASON_RANKING_SQL = (
    with_ctes(MATCHES)
    + """, t AS (
  SELECT league, season_id, team_id, count(*) AS played, count(*) FILTER (WHERE outcome = 'W') AS wins,
         count(*) FILTER (WHERE outcome = 'D') AS draws, count(*) FILTER (WHERE outcome = 'L') AS losses,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM longr GROUP BY ALL
)
SELECT *, goals_for - goals_against AS goal_diff,
       CAST(rank() OVER (PARTITION BY league, season_id ORDER BY wins DESC) AS INTEGER) AS rank
FROM t"""
)


def matchday_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of team-match metrics with matchday per league, labelled by direction."""
    return mr.matchday_correlation(_rows(spark, data_dir), _latest(spark, data_dir))


MATCHDAY_CORRELATION_SQL = (
    with_ctes(MATCHES, TEAM_ROWS)
    + f""", j AS (SELECT tr.*, CAST(fx.matchday AS DOUBLE) AS md FROM tr JOIN fx USING (match_id)),
m AS ({_unpivot_sql('j', 'league, md', mr.CORRELATION_METRICS)}),
a AS (SELECT league, metric, count(*) AS n, covar_samp(value, md) AS cv, stddev_samp(value) AS sx,
             stddev_samp(md) AS sy
      FROM m WHERE md IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
r AS (SELECT league, metric, n, CASE WHEN sx > 0 AND sy > 0 THEN cv / (sx * sy) END AS r FROM a)
SELECT *, CASE WHEN r > 0.1 THEN 'rising' WHEN r < -0.1 THEN 'falling' ELSE 'stable' END AS trend FROM r"""
)


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean home goals minus mean away goals per league and season phase."""
    return mr.home_advantage(_played(spark, data_dir)).select(
        "league", "phase", "matches", "home_mean", "away_mean", "advantage"
    )


HOME_ADVANTAGE_SQL = (
    with_ctes(MATCHES)
    + """SELECT league, CASE WHEN matchday BETWEEN 1 AND 10 THEN 'early' WHEN matchday BETWEEN 11 AND 28 THEN 'middle'
       ELSE 'late' END AS phase, count(*) AS matches, avg(home_goals) AS home_mean, avg(away_goals) AS away_mean,
       avg(home_goals) - avg(away_goals) AS advantage
FROM played WHERE matchday BETWEEN 1 AND 38 GROUP BY ALL"""
)


def goals_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team rows, share, win rate and mean goals against per league and goals band."""
    return mr.goals_context(team_long(_played(spark, data_dir)))


GOALS_CONTEXT_SQL = (
    with_ctes(MATCHES)
    + """, mx AS (SELECT league, max(gf) AS mx, count(*) AS lr FROM longr GROUP BY league),
b AS (SELECT l.*, mx.lr, CASE WHEN gf = 0 THEN '0' WHEN gf = 1 THEN '1' WHEN gf = 2 THEN '2'
                              WHEN mx.mx > 5 THEN CASE WHEN gf <= 4 THEN '3-4' ELSE '5+' END ELSE '3+' END AS band
      FROM longr l JOIN mx USING (league))
SELECT league, band, count(*) AS rows, 100.0 * count(*) / any_value(lr) AS share,
       100.0 * count(*) FILTER (WHERE outcome = 'W') / count(*) AS win_rate, avg(ga) AS mean_against
FROM b GROUP BY league, band"""
)


def rivalry_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered team pair: meetings, results, win percent, goals and seasons met."""
    return mr.rivalry_matrix(team_long(_played(spark, data_dir)))


RIVALRY_MATRIX_SQL = (
    with_ctes(MATCHES)
    + """SELECT league, team_id, opponent_id, count(*) AS matches, count(*) FILTER (WHERE outcome = 'W') AS wins,
       count(*) FILTER (WHERE outcome = 'D') AS draws, count(*) FILTER (WHERE outcome = 'L') AS losses,
       round(100.0 * count(*) FILTER (WHERE outcome = 'W') / count(*), 2) AS win_pct,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       count(DISTINCT season_id) AS seasons
FROM longr GROUP BY ALL"""
)


_PAIRS_SQL = """, p AS (
  SELECT league, season_id, least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE result WHEN 'H' THEN home_team_id WHEN 'A' THEN away_team_id END AS w
  FROM played
), r AS (
  SELECT league, team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE w = team_a) AS wins_a,
         count(*) FILTER (WHERE w = team_b) AS wins_b, count(*) FILTER (WHERE w IS NULL) AS draws,
         count(DISTINCT season_id) AS seasons
  FROM p GROUP BY ALL
)
"""


def pair_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant team, dominance share and competitiveness per unordered team pair."""
    return mr.pair_dominance(_played(spark, data_dir))


PAIR_DOMINANCE_SQL = (
    with_ctes(MATCHES)
    + _PAIRS_SQL
    + """SELECT league, team_a, team_b, matches, wins_a, wins_b, draws,
       CASE WHEN wins_a > wins_b THEN team_a WHEN wins_b > wins_a THEN team_b END AS dominant,
       CASE WHEN wins_a = wins_b THEN 0.5 ELSE greatest(wins_a, wins_b) / matches END AS dominance,
       CASE WHEN abs(wins_a - wins_b) <= 2 THEN 'high' WHEN abs(wins_a - wins_b) <= 5 THEN 'medium' ELSE 'low' END
         AS competitiveness
FROM r"""
)


def classic_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered team pairs that met in at least three distinct seasons."""
    return mr.classic_rivalries(_played(spark, data_dir))


CLASSIC_RIVALRIES_SQL = (
    with_ctes(MATCHES)
    + _PAIRS_SQL
    + "SELECT league, team_a, team_b, seasons, matches AS meetings FROM r WHERE seasons >= 3"
)


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season with five matches: results, goals, longest win streak, venues."""
    return mr.team_season_summary(team_long(_played(spark, data_dir)))


TEAM_SEASON_SUMMARY_SQL = (
    with_ctes(MATCHES)
    + """, runs AS (
  SELECT *, row_number() OVER (PARTITION BY league, season_id, team_id ORDER BY date_game, match_id)
          - row_number() OVER (PARTITION BY league, season_id, team_id, outcome ORDER BY date_game, match_id) AS grp
  FROM longr
), best AS (
  SELECT league, season_id, team_id, max(len) AS best FROM (
    SELECT league, season_id, team_id, grp, count(*) AS len FROM runs WHERE outcome = 'W' GROUP BY ALL)
  GROUP BY ALL
), t AS (
  SELECT league, season_id, team_id, count(*) AS matches, count(*) FILTER (WHERE outcome = 'W') AS wins,
         count(*) FILTER (WHERE outcome = 'D') AS draws, count(*) FILTER (WHERE outcome = 'L') AS losses,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
         count(*) FILTER (WHERE side = 'home') AS home_matches, count(*) FILTER (WHERE side = 'away') AS away_matches
  FROM longr GROUP BY ALL
)
SELECT t.league, t.season_id, t.team_id, matches, wins, draws, losses, goals_for, goals_against,
       CAST(coalesce(best.best, 0) AS INTEGER) AS longest_win_streak, home_matches, away_matches
FROM t LEFT JOIN best USING (league, season_id, team_id) WHERE matches >= 5"""
)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-match rolling means of goals for and against per team-season match."""
    return mr.rolling_form(team_long(_played(spark, data_dir)))


ROLLING_FORM_SQL = (
    with_ctes(MATCHES)
    + """, x AS (
  SELECT league, season_id, team_id, match_id,
         count(*) OVER (PARTITION BY league, season_id, team_id) AS games,
         count(*) OVER w AS k, avg(gf) OVER w AS ff, avg(ga) OVER w AS fa
  FROM longr
  WINDOW w AS (PARTITION BY league, season_id, team_id ORDER BY date_game, match_id
               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT league, season_id, team_id, match_id, CASE WHEN k >= 3 THEN ff END AS form_for,
       CASE WHEN k >= 3 THEN fa END AS form_against
FROM x WHERE games >= 5"""
)


def top_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five team-match performances per league for goals, shots and possession."""
    return mr.top_by_metric(_rows(spark, data_dir))


TOP_BY_METRIC_SQL = (
    with_ctes(TEAM_ROWS)
    + f""", m AS ({_unpivot_sql('tr', 'league, match_id, team_id', mr.TOP_METRICS)})
SELECT league, metric, CAST(rank AS INTEGER) AS rank, match_id, team_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY league, metric ORDER BY value DESC, match_id, team_id) AS rank
  FROM m WHERE value IS NOT NULL)
WHERE rank <= 5"""
)
