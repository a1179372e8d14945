"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

The tables are views under their own names. ``MATCHES`` defines ``fx`` (latest delivery per match,
season in long form), ``played`` (both scores, H/D/A result) and ``long`` (two rows per played
match). ``TEAM_ROWS`` defines ``tr`` (latest statistics row per match and team). ``SEASON_ROWS``
defines ``sr`` (latest season-panel row per season and team).
"""

SEASON_LONG = (
    "CASE WHEN regexp_matches(season_id, '^[0-9]{4}-[0-9]{2}$') "
    "THEN substr(season_id, 1, 4) || '-' || CAST(CAST(substr(season_id, 1, 4) AS INTEGER) + 1 AS VARCHAR) "
    "ELSE season_id END"
)

#: The latest delivery of a match; of several with one load time, the smallest by these columns.
FIXTURE_TIES_SQL = "date_game, home_team_id, away_team_id, home_team_score, away_team_score"
FIXTURE_ORDER = "loaded_at DESC NULLS LAST, " + FIXTURE_TIES_SQL

MATCHES = f"""
fx AS (
  SELECT * REPLACE ({SEASON_LONG} AS season_id)
  FROM fixtures
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {FIXTURE_ORDER}) = 1
),
played AS (
  SELECT *, home_team_score AS home_goals, away_team_score AS away_goals,
         CASE WHEN home_team_score > away_team_score THEN 'H'
              WHEN home_team_score < away_team_score THEN 'A' ELSE 'D' END AS result
  FROM fx WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
),
long AS (
  SELECT league, match_id, season_id, matchday, date_game, 'home' AS side, home_team_id AS team_id,
         away_team_id AS opponent_id, home_goals AS gf, away_goals AS ga FROM played
  UNION ALL
  SELECT league, match_id, season_id, matchday, date_game, 'away' AS side, away_team_id AS team_id,
         home_team_id AS opponent_id, away_goals AS gf, home_goals AS ga FROM played
),
longr AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf < ga THEN 'L' ELSE 'D' END AS outcome,
         CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts
  FROM long
)"""

TEAM_ROWS = """
tr AS (
  SELECT * REPLACE (lower(home_away) AS home_away)
  FROM team_match_stats
  QUALIFY row_number() OVER (PARTITION BY match_id, team_id ORDER BY loaded_at DESC NULLS LAST, home_away, ttl_gls, ttl_sh) = 1
)"""

SEASON_ROWS = """
sr AS (
  SELECT * FROM team_season_stats
  QUALIFY row_number() OVER (PARTITION BY season_id, team_id ORDER BY fetched_at DESC NULLS LAST, matches_played, ttl_gls, ttl_tkl) = 1
)"""

TEAM_ORDER = "PARTITION BY league, team_id ORDER BY date_game, match_id"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
