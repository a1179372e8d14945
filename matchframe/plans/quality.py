"""Jobs that validate, clean and reconcile team-match statistics and schedules."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.scalars import season_long
from matchframe.operators import quality as q
from matchframe.operators import storage
from matchframe.operators.prepare import latest_fixtures, latest_team_rows, played_matches
from matchframe.plans.common_sql import MATCHES, SEASON_LONG, TEAM_ROWS, with_ctes
from matchframe.session import new_run_dir
from matchframe.sources import tables

log = logging.getLogger(__name__)


def _team_rows(spark, data_dir):
    return latest_team_rows(tables.team_match_stats(spark, data_dir))


def _latest(spark, data_dir):
    return latest_fixtures(tables.fixtures(spark, data_dir))


def match_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose team-stat rows break the pairing rules."""
    return q.match_integrity(_team_rows(spark, data_dir), _latest(spark, data_dir))


MATCH_INTEGRITY_SQL = (
    with_ctes(MATCHES, TEAM_ROWS)
    + """, g AS (
  SELECT match_id, count(*) AS n_rows, count(DISTINCT team_id) AS teams,
         list_sort(list_distinct(list(home_away))) AS sides, count(*) FILTER (WHERE home_away IS NULL) AS null_sides
  FROM tr GROUP BY match_id
)
SELECT g.match_id, n_rows, n_rows <> 2 AS bad_count,
       (sides <> ['away', 'home'] OR null_sides > 0) AS bad_sides,
       coalesce(NOT (fx.matchday BETWEEN 1 AND 38), false) AS bad_matchday,
       teams < n_rows AS repeated_team
FROM g LEFT JOIN fx USING (match_id)"""
)


@dataclass
class CleaningRun:
    """Result of one cleaning run: the written table and its reports."""

    cleaned: DataFrame
    manifest: DataFrame
    dropped: DataFrame
    duplicates_removed: int
    path: str


CLEAN_COLUMNS = (
    "league",
    "match_id",
    "season_id",
    "team_id",
    "home_away",
    "matchday",
    "date_game",
    "ttl_gls",
    "ttl_gls_ag",
    "ttl_sh",
    "ttl_sot",
    "ttl_xg",
    "avg_poss",
    "loaded_at",
)


def clean_team_match_stats_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> CleaningRun:
    """Validate, deduplicate and enrich the statistics; write the kept rows partitioned by league
    and season with a manifest; report dropped matches and why."""
    raw = tables.team_match_stats(spark, data_dir)
    rows = latest_team_rows(raw)
    matches = _latest(spark, data_dir)
    integrity = q.match_integrity(rows, matches)
    kept = q.drop_invalid_matches(rows, integrity)
    sched = matches.select("match_id", "matchday", "date_game")
    enriched = kept.drop("matchday", "date_game").join(sched, "match_id", "left").withColumn(
        "season_id", season_long("season_id")
    )
    out = enriched.select(*CLEAN_COLUMNS)
    path = out_dir or new_run_dir(spark, "clean_team_match_stats")
    storage.write_partitioned(out, f"{path}/table")
    cleaned = spark.read.parquet(f"{path}/table").select(*CLEAN_COLUMNS)
    man = storage.manifest(cleaned)
    man.write.mode("errorifexists").json(f"{path}/manifest")
    dropped = q.drop_reasons(integrity)
    dropped.write.mode("errorifexists").parquet(f"{path}/dropped")
    # one pass: stored rows minus distinct (match, team) keys is what deduplication removed
    counts = raw.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("match_id", "team_id").alias("k")).first()
    duplicates = counts["n"] - counts["k"]
    return CleaningRun(
        cleaned=cleaned,
        manifest=spark.read.json(f"{path}/manifest"),
        dropped=spark.read.parquet(f"{path}/dropped"),
        duplicates_removed=int(duplicates),
        path=path,
    )


def clean_team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned team-match table, as written by a cleaning run."""
    return clean_team_match_stats_run(spark, data_dir).cleaned


CLEAN_TEAM_MATCH_STATS_SQL = (
    with_ctes(MATCHES, TEAM_ROWS)
    + """, g AS (
  SELECT match_id, count(*) AS n, count(DISTINCT team_id) AS teams,
         list_sort(list_distinct(list(home_away))) AS sides, count(*) FILTER (WHERE home_away IS NULL) AS ns
  FROM tr GROUP BY match_id
), ok AS (
  SELECT g.match_id FROM g LEFT JOIN fx USING (match_id)
  WHERE n = 2 AND sides = ['away', 'home'] AND ns = 0 AND teams = 2
    AND (fx.matchday IS NULL OR fx.matchday BETWEEN 1 AND 38)
)
SELECT tr.league, tr.match_id, """
    + SEASON_LONG.replace("season_id", "tr.season_id")
    + """ AS season_id, tr.team_id, tr.home_away, fx.matchday, fx.date_game,
       tr.ttl_gls, tr.ttl_gls_ag, tr.ttl_sh, tr.ttl_sot, tr.ttl_xg, tr.avg_poss, tr.loaded_at
FROM tr JOIN ok USING (match_id) LEFT JOIN fx ON fx.match_id = tr.match_id"""
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent of every column of the stored statistics, worst first."""
    return q.null_profile(tables.team_match_stats(spark, data_dir))


def null_profile_sql(columns: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM team_match_stats" for c in columns]
    return (
        "WITH n AS (SELECT count(*) AS rows FROM team_match_stats), c AS ("
        + " UNION ALL ".join(parts)
        + ") SELECT column_name, null_count, round(100.0 * null_count / rows, 2) AS null_pct, "
        "CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank FROM c, n"
    )


TEAM_MATCH_STATS_COLUMNS = (
    "match_id league season_id team_name team_id home_away ttl_xg ttl_xag pct_sot ttl_avg_sh ttl_gls_per_sot "
    "ttl_gls_xg_diff pct_pass_cmp pct_tkl_drb_suc avg_poss ttl_gls ttl_ast ttl_pk_made ttl_pk_att ttl_yellow_cards "
    "ttl_red_cards ttl_gls_ag ttl_sot_ag ttl_saves clean_sheets ttl_pk_att_ag ttl_pk_saved ttl_sh ttl_sot "
    "ttl_pass_cmp ttl_pass_att ttl_pass_prog ttl_key_passes ttl_pass_opp_box ttl_cross_opp_box ttl_pass_live "
    "ttl_pass_dead ttl_pass_fk ttl_through_balls ttl_switches ttl_crosses ttl_pass_offside ttl_pass_blocked "
    "ttl_throw_ins ttl_ck ttl_tkl ttl_tkl_won ttl_tkl_drb ttl_tkl_drb_att ttl_blocks ttl_sh_blocked ttl_int "
    "ttl_clearances ttl_def_error ttl_touches ttl_take_on_att ttl_take_on_suc ttl_carries "
    "ttl_carries_miscontrolled ttl_carries_dispossessed ttl_pass_rcvd ttl_pass_prog_rcvd ttl_fls_ag ttl_fls_for "
    "ttl_offside ttl_og ttl_ball_recov ttl_air_dual_won ttl_air_dual_lost players_count loaded_at"
).split()

NULL_PROFILE_SQL = null_profile_sql(list(TEAM_MATCH_STATS_COLUMNS))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the documented valid ranges, per column; nothing is removed."""
    return q.range_violations(tables.team_match_stats(spark, data_dir))


RANGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})) "
    f"AS violations FROM team_match_stats"
    for c, (lo, hi) in q.VALID_RANGES.items()
)


def efficiency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shooting, conversion, tackling and passing percentages per team-match row."""
    return q.efficiency_metrics(_team_rows(spark, data_dir))


def _pct_sql(n, d):
    return f"CASE WHEN {n} IS NULL OR {d} IS NULL THEN NULL WHEN {d} = 0 THEN 0.0 ELSE 100.0 * {n} / {d} END"


EFFICIENCY_METRICS_SQL = (
    with_ctes(TEAM_ROWS)
    + f"""SELECT match_id, team_id, {_pct_sql('ttl_sot', 'ttl_sh')} AS shot_accuracy,
  {_pct_sql('ttl_gls', 'ttl_sot')} AS conversion, {_pct_sql('ttl_tkl_won', 'ttl_tkl')} AS tackle_success,
  {_pct_sql('ttl_pass_cmp', 'ttl_pass_att')} AS pass_accuracy,
  CASE WHEN ttl_gls IS NULL OR ttl_xg IS NULL THEN NULL WHEN ttl_xg = 0 THEN 1.0 ELSE ttl_gls / ttl_xg END
    AS xg_performance,
  avg_poss - 50 AS poss_vs_50
FROM tr"""
)


def category_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed goal and possession bins per team-match row."""
    return q.category_bins(_team_rows(spark, data_dir))


CATEGORY_BINS_SQL = (
    with_ctes(TEAM_ROWS)
    + """SELECT match_id, team_id,
  CASE WHEN ttl_gls > -1 AND ttl_gls <= 0 THEN '0' WHEN ttl_gls > 0 AND ttl_gls <= 1 THEN '1'
       WHEN ttl_gls > 1 AND ttl_gls <= 2 THEN '2' WHEN ttl_gls > 2 AND ttl_gls <= 10 THEN '3+' END AS goals_bin,
  CASE WHEN avg_poss > 0 AND avg_poss <= 40 THEN 'low' WHEN avg_poss > 40 AND avg_poss <= 60 THEN 'medium'
       WHEN avg_poss > 60 AND avg_poss <= 100 THEN 'high' END AS poss_bin
FROM tr"""
)


def opponent_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent, opponent goals, result and goals-against fields per team-match row."""
    return q.opponent_enrich(_team_rows(spark, data_dir))


OPPONENT_ENRICH_SQL = (
    with_ctes(TEAM_ROWS)
    + """, ok AS (
  SELECT match_id FROM tr GROUP BY match_id
  HAVING count(*) FILTER (WHERE home_away = 'home') = 1 AND count(*) FILTER (WHERE home_away = 'away') = 1
     AND count(*) = 2 AND count(DISTINCT team_id) = 2
), r AS (SELECT tr.* FROM tr JOIN ok USING (match_id))
SELECT a.match_id, a.team_id, b.team_id AS opponent_id, a.ttl_gls, b.ttl_gls AS opponent_gls,
  CASE WHEN a.ttl_gls IS NULL OR b.ttl_gls IS NULL THEN NULL WHEN a.ttl_gls > b.ttl_gls THEN 'Win'
       WHEN a.ttl_gls < b.ttl_gls THEN 'Loss' ELSE 'Draw' END AS result,
  b.ttl_gls AS gls_ag, b.ttl_sot AS sot_ag, b.ttl_pk_att AS pk_att_ag,
  CAST(CASE WHEN b.ttl_gls = 0 THEN 1 WHEN b.ttl_gls > 0 THEN 0 END AS INTEGER) AS clean_sheet
FROM r a JOIN r b ON a.match_id = b.match_id AND a.home_away <> b.home_away"""
)


def normalize_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical team names for the stored team-match rows; unknown names pass through."""
    rows = tables.team_match_stats(spark, data_dir).select("match_id", "team_id", F.col("team_name").alias("raw_name"))
    aliases = tables.read_table(spark, data_dir, "team_aliases")
    return q.normalize_team_names(rows, aliases, "raw_name").select("match_id", "team_id", "raw_name", "canonical_name")


NORMALIZE_TEAM_NAMES_SQL = """WITH m AS (SELECT alias, min(team_name) AS canonical FROM team_aliases GROUP BY alias)
SELECT t.match_id, t.team_id, t.team_name AS raw_name, coalesce(m.canonical, t.team_name) AS canonical_name
FROM team_match_stats t LEFT JOIN m ON m.alias = t.team_name"""


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical name per team id: the name seen most often in stored schedule rows."""
    return q.team_dimension(tables.fixtures(spark, data_dir))


TEAM_DIMENSION_SQL = """WITH n AS (
  SELECT home_team_id AS team_id, home_team AS name FROM fixtures
  UNION ALL SELECT away_team_id, away_team FROM fixtures
), c AS (SELECT team_id, name, count(*) AS k FROM n GROUP BY ALL)
SELECT team_id, arg_min(name, (-k, name)) AS team_name, count(name) AS n_names FROM c GROUP BY team_id"""


def team_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (league, team) pairs on either side of any stored fixture."""
    return q.team_universe(tables.fixtures(spark, data_dir))


TEAM_UNIVERSE_SQL = """SELECT DISTINCT league, team_id FROM (
  SELECT league, home_team_id AS team_id FROM fixtures UNION ALL SELECT league, away_team_id FROM fixtures)"""


def key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ids in both the schedule and the statistics, or in only one."""
    return q.key_reconciliation(
        tables.fixtures(spark, data_dir).select("match_id"),
        tables.team_match_stats(spark, data_dir).select("match_id"),
    )


KEY_RECONCILIATION_SQL = """WITH a AS (SELECT DISTINCT match_id FROM fixtures), b AS (SELECT DISTINCT match_id FROM team_match_stats)
SELECT coalesce(a.match_id, b.match_id) AS match_id, a.match_id IS NOT NULL AS in_fixtures,
       b.match_id IS NOT NULL AS in_stats,
       CASE WHEN a.match_id IS NOT NULL AND b.match_id IS NOT NULL THEN 'both'
            WHEN a.match_id IS NOT NULL THEN 'fixtures_only' ELSE 'stats_only' END AS status
FROM a FULL OUTER JOIN b ON a.match_id = b.match_id"""


def pending_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled matches with no team statistics loaded yet."""
    stats = tables.team_match_stats(spark, data_dir).select("match_id")
    return (
        _latest(spark, data_dir)
        .filter(F.col("match_id").isNotNull())
        .join(stats, "match_id", "left_anti")
        .select("match_id", "league", "season_id", "date_game")
    )


PENDING_MATCHES_SQL = (
    with_ctes(MATCHES)
    + """SELECT match_id, league, season_id, date_game FROM fx
WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM team_match_stats WHERE match_id IS NOT NULL)"""
)


def resolve_team_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A team id per raw statistics team name: exact, else contained ignoring case, else none."""
    raw = tables.team_match_stats(spark, data_dir).select(F.col("team_name").alias("raw_name")).filter(
        F.col("raw_name").isNotNull()
    )
    return q.resolve_team_id(raw, q.known_team_names(tables.fixtures(spark, data_dir)))


RESOLVE_TEAM_ID_SQL = """WITH known AS (
  SELECT DISTINCT home_team AS name, home_team_id AS team_id FROM fixtures
  UNION SELECT DISTINCT away_team, away_team_id FROM fixtures
), raw AS (SELECT DISTINCT team_name AS raw_name FROM team_match_stats WHERE team_name IS NOT NULL),
ex AS (SELECT r.raw_name, min(k.team_id) AS tid FROM raw r JOIN known k ON k.name = r.raw_name GROUP BY 1),
ct AS (SELECT r.raw_name, min(k.team_id) AS cid FROM raw r JOIN known k
       ON k.name IS NOT NULL AND strpos(lower(k.name), lower(r.raw_name)) > 0 AND r.raw_name <> ''
       GROUP BY 1)
SELECT r.raw_name, coalesce(ex.tid, ct.cid) AS team_id,
       CASE WHEN ex.tid IS NOT NULL THEN 'exact' WHEN ct.cid IS NOT NULL THEN 'contains' ELSE 'none' END AS method
FROM raw r LEFT JOIN ex USING (raw_name) LEFT JOIN ct USING (raw_name)"""


def backfill_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixture matchdays overwritten from the correction feed where it holds a valid integer. Logs how
    many corrections were applied and skipped."""
    fixes = tables.read_table(spark, data_dir, "matchday_fixes")
    counts = backfill_counts(spark, data_dir).first()
    log.info("matchday corrections: %d applied, %d skipped", counts["applied"], counts["skipped"])
    return q.backfill_matchday(_latest(spark, data_dir), fixes)


def backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied and skipped corrections of the matchday feed."""
    return q.fix_counts(_latest(spark, data_dir), tables.read_table(spark, data_dir, "matchday_fixes"))


BACKFILL_MATCHDAY_SQL = (
    with_ctes(MATCHES)
    + """, u AS (
  SELECT match_id, TRY_CAST(trim(wk) AS INTEGER) AS v, reported_at FROM matchday_fixes
  WHERE regexp_matches(trim(wk), '^[+-]?[0-9]+$') AND TRY_CAST(trim(wk) AS INTEGER) IS NOT NULL
), best AS (SELECT match_id, arg_max(v, (reported_at, v)) AS fix FROM u GROUP BY match_id)
SELECT fx.match_id, CAST(coalesce(best.fix, fx.matchday) AS INTEGER) AS matchday,
       coalesce(best.fix, fx.matchday) IS DISTINCT FROM fx.matchday AS changed
FROM fx LEFT JOIN best USING (match_id)"""
)


def match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide match table: one row per played match with both sides' main statistics."""
    return q.match_table(played_matches(_latest(spark, data_dir)), _team_rows(spark, data_dir))


MATCH_TABLE_SQL = (
    with_ctes(MATCHES, TEAM_ROWS)
    + """SELECT p.league, p.match_id, p.season_id, p.matchday, p.date_game, p.home_team_id, p.away_team_id,
  p.home_goals, p.away_goals, p.result, h.ttl_sh AS home_shots, a.ttl_sh AS away_shots,
  h.ttl_sot AS home_shots_on_target, a.ttl_sot AS away_shots_on_target, h.ttl_xg AS home_xg, a.ttl_xg AS away_xg,
  h.avg_poss AS home_possession, a.avg_poss AS away_possession
FROM played p
LEFT JOIN tr h ON h.match_id = p.match_id AND h.team_id = p.home_team_id AND h.home_away = 'home'
LEFT JOIN tr a ON a.match_id = p.match_id AND a.team_id = p.away_team_id AND a.home_away = 'away'
WHERE p.home_team_id IS NOT NULL AND p.away_team_id IS NOT NULL"""
)
