"""Ingestion jobs: stored match documents, provider responses and fixture deliveries to tables.

Jobs that keep state (document loads, fixture snapshots) write below a fresh run folder in the
session's work folder; the ``*_run`` functions take an explicit folder so a caller can resume or
extend an earlier load. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import deliveries as dl
from matchframe.operators import ingest as ing
from matchframe.operators import storage
from matchframe.functions.scalars import season_long
from matchframe.operators.pages import html_table_cells, latest_ok_pages, schedule_rows
from matchframe.operators.prepare import FIXTURE_TIES, latest_fixtures, latest_per_key
from matchframe.operators.report_pages import number, parsed_reports
from matchframe.plans.common_sql import FIXTURE_ORDER, FIXTURE_TIES_SQL, SEASON_LONG
from matchframe.session import checkpoint_table, new_run_dir
from matchframe.sources import tables

DOCUMENT_COLUMNS = [
    "league",
    "match_id",
    "season_id",
    "matchday",
    "date_game",
    "team_id",
    "team_name",
    "home_away",
    "team_score",
    *ing.DOCUMENT_STATS,
    "doc_path",
]


def ingest_match_documents_run(spark: SparkSession, data_dir: str, root: str) -> ing.DocumentLoad:
    """Load the stored match documents into the tables kept under ``root`` (resumable)."""
    return ing.load_match_documents(spark, tables.read_table(spark, data_dir, "match_documents"), root)


def ingest_match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-match rows parsed from the stored match documents, upserted on (match_id, team_id)."""
    load = ingest_match_documents_run(spark, data_dir, new_run_dir(spark, "match-documents"))
    return load.teams.select(*DOCUMENT_COLUMNS)


def _num(expr: str, kind: str) -> str:
    return f"TRY_CAST(TRY_CAST({expr} AS DOUBLE) AS {kind})" if kind != "DOUBLE" else f"TRY_CAST({expr} AS DOUBLE)"


INGEST_MATCH_DOCUMENTS_SQL = (
    """WITH d AS (SELECT * FROM match_documents WHERE json_valid(body)),
t AS (SELECT doc_path, modified_at, body, unnest(json_extract(body, '$.teams[*]')) AS tm FROM d),
r AS (
  SELECT split_part(doc_path, '/', 2) AS league,
         coalesce(json_extract_string(body, '$.match_info.match_id'), json_extract_string(body, '$.match_id')) AS match_id,
         coalesce(json_extract_string(body, '$.match_info.season_id'), json_extract_string(body, '$.temporada'),
                  split_part(doc_path, '/', 3)) AS season_id,
         TRY_CAST(TRY_CAST(json_extract_string(body, '$.match_info.matchday') AS DOUBLE) AS INTEGER) AS matchday,
         TRY_CAST(json_extract_string(body, '$.match_info.date_game') AS TIMESTAMP) AS date_game,
         json_extract_string(tm, '$.team_id') AS team_id, json_extract_string(tm, '$.team_name') AS team_name,
         lower(json_extract_string(tm, '$.home_away')) AS home_away,
         TRY_CAST(TRY_CAST(CASE lower(json_extract_string(tm, '$.home_away'))
              WHEN 'home' THEN json_extract_string(body, '$.match_info.home_team_score')
              WHEN 'away' THEN json_extract_string(body, '$.match_info.away_team_score') END AS DOUBLE) AS INTEGER) AS team_score,
"""
    + ",\n".join(
        "         " + _num(f"json_extract_string(tm, '$.{n}')", "DOUBLE" if k == "double" else "BIGINT") + f" AS {n}"
        for n, k in ing.DOCUMENT_STATS.items()
    )
    + """,
         doc_path, modified_at
  FROM t
)
SELECT * EXCLUDE (modified_at) FROM r WHERE team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, team_id ORDER BY modified_at DESC) = 1"""
)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "api_responses")


def api_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country from the stored country catalogue responses."""
    return ing.countries(_responses(spark, data_dir))


_LATEST = "ORDER BY fetched_at DESC, response_id DESC"

API_COUNTRIES_SQL = f"""WITH r AS (SELECT * FROM api_responses WHERE endpoint = 'countries' AND status = 200),
e AS (SELECT fetched_at, response_id,
             unnest(CASE WHEN ltrim(body) LIKE '[%' THEN json_extract(body, '$[*]') ELSE json_extract(body, '$.data[*]') END) AS c
      FROM r)
SELECT c->>'country_code' AS country_code, c->>'country' AS country, c->>'governing_body' AS governing_body,
       CAST(json_extract_string(c, '$."#_clubs"') AS INTEGER) AS num_clubs,
       CAST(json_extract_string(c, '$."#_players"') AS INTEGER) AS num_players,
       CASE WHEN json_array_length(json_extract(c, '$.national_teams')) > 0
            THEN array_to_string(CAST(json_extract(c, '$.national_teams') AS VARCHAR[]), ',') END AS national_teams
FROM e
QUALIFY row_number() OVER (PARTITION BY c->>'country_code' {_LATEST}) = 1"""


def api_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per league with its country from the stored league-list responses."""
    return ing.leagues(_responses(spark, data_dir))


API_LEAGUES_SQL = f"""WITH r AS (SELECT * FROM api_responses WHERE endpoint = 'league-list' AND status = 200),
c AS (SELECT fetched_at, response_id, unnest(json_extract(body, '$.data[*]')) AS c FROM r),
l AS (SELECT fetched_at, response_id, c->>'country_code' AS country_code, unnest(json_extract(c, '$.leagues[*]')) AS l FROM c)
SELECT CAST(l->>'league_id' AS BIGINT) AS league_id, country_code, l->>'competition_name' AS competition_name,
       l->>'gender' AS gender, l->>'first_season' AS first_season, l->>'last_season' AS last_season, l->>'tier' AS tier
FROM l
QUALIFY row_number() OVER (PARTITION BY l->>'league_id' {_LATEST}) = 1"""


def api_league_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion and top scorer per league and season from the stored league-season responses."""
    return ing.league_seasons(_responses(spark, data_dir))


API_LEAGUE_SEASONS_SQL = f"""WITH r AS (SELECT * FROM api_responses WHERE endpoint = 'league-seasons' AND status = 200),
s AS (SELECT CAST(params->>'league_id' AS BIGINT) AS league_id, fetched_at, response_id,
             unnest(json_extract(body, '$.data[*]')) AS s FROM r)
SELECT league_id, s->>'season_id' AS season_id, s->>'competition_name' AS competition_name,
       CAST(json_extract_string(s, '$."#_squads"') AS INTEGER) AS squads_count,
       nullif(s->>'champion', '') AS champion,
       CASE WHEN json_type(json_extract(s, '$.top_scorer.player')) = 'ARRAY'
            THEN array_to_string(CAST(json_extract(s, '$.top_scorer.player') AS VARCHAR[]), ', ')
            ELSE json_extract_string(s, '$.top_scorer.player') END AS top_scorer_player,
       CAST(json_extract_string(s, '$.top_scorer.goals_scored') AS INTEGER) AS top_scorer_goals
FROM s
QUALIFY row_number() OVER (PARTITION BY league_id, s->>'season_id' {_LATEST}) = 1"""


def api_team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team and season from the stored team-season statistics responses."""
    return ing.team_season_stats(_responses(spark, data_dir))


API_TEAM_SEASON_STATS_SQL = (
    """WITH r AS (SELECT * FROM api_responses WHERE endpoint = 'team-season-stats' AND status = 200
              AND json_type(json_extract(body, '$.data')) = 'ARRAY'),
e AS (SELECT CAST(params->>'league_id' AS BIGINT) AS league_id, params->>'season_id' AS season_id, fetched_at, response_id,
             unnest(json_extract(body, '$.data[*]')) AS e FROM r)
SELECT league_id, season_id, json_extract_string(e, '$.meta_data.team_id') AS team_id,
       json_extract_string(e, '$.meta_data.team_name') AS team_name,
"""
    + ",\n".join(
        "       " + _num(f"json_extract_string(e, '$.stats.{g}.{f}')", "DOUBLE" if k == "double" else "BIGINT") + f" AS {n}"
        for n, (g, f, k) in ing.TEAM_SEASON_FIELDS.items()
    )
    + f"""
FROM e WHERE json_extract(e, '$.meta_data') IS NOT NULL AND json_type(json_extract(e, '$.meta_data')) <> 'NULL'
QUALIFY row_number() OVER (PARTITION BY league_id, season_id, json_extract_string(e, '$.meta_data.team_id') {_LATEST}) = 1"""
)


def api_schedule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One home-away row per league match from the stored team schedules."""
    return ing.schedule_matches(_responses(spark, data_dir), tables.read_table(spark, data_dir, "competitions"))


API_SCHEDULE_MATCHES_SQL = """WITH r AS (SELECT * FROM api_responses WHERE endpoint = 'team-schedule' AND status = 200),
e AS (SELECT params->>'team_id' AS team_id, params->>'season_id' AS season_id, fetched_at,
             unnest(json_extract(body, '$.team_schedule.data[*]')) AS e FROM r),
m AS (
  SELECT e->>'match_id' AS match_id, CAST(e->>'league_id' AS BIGINT) AS league_id, season_id,
         CAST(e->>'date' AS DATE) AS date_game,
         CASE WHEN e->>'home_away' = 'Home' THEN team_id ELSE e->>'opponent_id' END AS home_team_id,
         CASE WHEN e->>'home_away' = 'Home' THEN e->>'opponent_id' ELSE team_id END AS away_team_id,
         CAST(CASE WHEN e->>'home_away' = 'Home' THEN e->>'gf' ELSE e->>'ga' END AS INTEGER) AS home_goals,
         CAST(CASE WHEN e->>'home_away' = 'Home' THEN e->>'ga' ELSE e->>'gf' END AS INTEGER) AS away_goals,
         fetched_at
  FROM e
)
SELECT * EXCLUDE (fetched_at) FROM m WHERE league_id IN (SELECT league_id FROM competitions)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, home_team_id) = 1"""


def api_match_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team totals and rates per match and side from the stored per-player match statistics."""
    return ing.match_team_totals(_responses(spark, data_dir))


def _count(expr: str) -> str:
    return f"coalesce(TRY_CAST(TRY_CAST({expr} AS DOUBLE) AS BIGINT), 0)"


API_MATCH_TEAM_TOTALS_SQL = (
    f"""WITH r AS (SELECT *, params->>'match_id' AS match_id FROM api_responses
           WHERE endpoint = 'match-player-stats' AND status = 200
           QUALIFY row_number() OVER (PARTITION BY params->>'match_id' {_LATEST}) = 1),
t AS (SELECT match_id, generate_subscripts(json_extract(body, '$.data[*]'), 1) AS ti,
             unnest(json_extract(body, '$.data[*]')) AS t FROM r),
p AS (SELECT match_id, ti, unnest(json_extract(t, '$.players[*]')) AS p FROM t),
ps AS (SELECT match_id, ti, count(*) AS players_count,
"""
    + ",\n".join(
        "       sum(" + _count("json_extract_string(p, '$.stats." + g + "." + f + "')") + f") AS {n}"
        for n, (g, f) in ing.PLAYER_TOTALS.items()
    )
    + """,
       round(sum(coalesce(TRY_CAST(json_extract_string(p, '$.stats.summary.xg') AS DOUBLE), 0)), 2) AS ttl_xg
       FROM p GROUP BY match_id, ti),
k AS (SELECT match_id, ti, unnest(json_extract(t, '$.keepers[*]')) AS k FROM t),
ks AS (SELECT match_id, ti, sum("""
    + _count("json_extract_string(k, '$.saves')")
    + ") AS ttl_saves, sum("
    + _count("json_extract_string(k, '$.gls_ag')")
    + """) AS ttl_gls_ag FROM k GROUP BY match_id, ti),
j AS (SELECT t.match_id, t->>'team_name' AS team_name, t->>'home_away' AS home_away,
             coalesce(ps.players_count, 0) AS players_count, ps.* EXCLUDE (match_id, ti, players_count),
             coalesce(ks.ttl_saves, 0) AS ttl_saves, coalesce(ks.ttl_gls_ag, 0) AS ttl_gls_ag
      FROM t LEFT JOIN ps USING (match_id, ti) LEFT JOIN ks USING (match_id, ti))
SELECT match_id, team_name, home_away, players_count,
       coalesce(ttl_gls, 0) AS ttl_gls, coalesce(ttl_ast, 0) AS ttl_ast, coalesce(ttl_sh, 0) AS ttl_sh,
       coalesce(ttl_sot, 0) AS ttl_sot, coalesce(ttl_yellow_cards, 0) AS ttl_yellow_cards,
       coalesce(ttl_red_cards, 0) AS ttl_red_cards, coalesce(ttl_pass_cmp, 0) AS ttl_pass_cmp,
       coalesce(ttl_pass_att, 0) AS ttl_pass_att, coalesce(ttl_tkl, 0) AS ttl_tkl, coalesce(ttl_int, 0) AS ttl_int,
       coalesce(ttl_fls_for, 0) AS ttl_fls_for, coalesce(ttl_xg, 0.0) AS ttl_xg, ttl_saves, ttl_gls_ag,
       CASE WHEN coalesce(ttl_sh, 0) <> 0 THEN round(100.0 * ttl_sot / ttl_sh, 1) END AS pct_sot,
       CASE WHEN coalesce(ttl_pass_att, 0) <> 0 THEN round(100.0 * ttl_pass_cmp / ttl_pass_att, 1) END AS pct_pass_cmp,
       CAST(CASE WHEN ttl_gls_ag = 0 THEN 1 ELSE 0 END AS INTEGER) AS clean_sheet
FROM j"""
)


FIXTURE_COLUMNS = [
    "match_id",
    "league",
    "season_id",
    "matchday",
    "date_game",
    "home_team_id",
    "away_team_id",
    "home_team_score",
    "away_team_score",
    "home_xg",
    "away_xg",
    "loaded_at",
]


def upsert_fixtures_run(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    """Merge schedule deliveries into the current fixture table kept under ``root``.

    The latest delivery per match wins (see ``storage.upsert``). Only the
    deliveries' own rows are written, and the batch log commits them at once. Re-running with the
    same or extended deliveries gives the table a single run over all of them gives.
    """
    log = ing.BatchLog(spark, root)
    last = log.latest()
    table = storage.KeyedTable(spark, f"{root}/table", ("match_id",), "loaded_at", FIXTURE_TIES)
    rows = deliveries.withColumn("season_id", season_long("season_id"))
    version = table.merge(last["table"] if last else None, rows)
    log.commit({"table": version})
    return table.read(version)


def upsert_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current fixture table: each match's latest schedule delivery, as a new snapshot."""
    table = upsert_fixtures_run(spark, tables.fixtures(spark, data_dir), new_run_dir(spark, "fixtures"))
    return table.select(*FIXTURE_COLUMNS)


UPSERT_FIXTURES_SQL = f"""SELECT match_id, league, {SEASON_LONG} AS season_id, matchday, date_game, home_team_id,
       away_team_id, home_team_score, away_team_score, home_xg, away_xg, loaded_at
FROM fixtures QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {FIXTURE_ORDER}) = 1"""


@dataclass
class InsertRun:
    table: DataFrame
    inserted: int
    skipped: int


def insert_fixtures_if_absent_run(spark: SparkSession, deliveries: DataFrame, root: str) -> InsertRun:
    """Append each match's first delivery to the table under ``root`` unless the match is there."""
    log = ing.BatchLog(spark, root)
    last = log.latest()
    current = spark.read.parquet(last["table"]) if last else None
    result = storage.insert_if_absent(current, deliveries, ["match_id"], "loaded_at", FIXTURE_TIES)
    folder = log.new_folder("table")
    result.table.write.parquet(folder)
    log.commit({"table": folder, "inserted": result.inserted, "skipped": result.skipped})
    return InsertRun(spark.read.parquet(folder), result.inserted, result.skipped)


def insert_fixtures_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match once, as first delivered; later deliveries are skipped."""
    run = insert_fixtures_if_absent_run(spark, tables.fixtures(spark, data_dir), new_run_dir(spark, "fixtures-first"))
    return run.table.select("match_id", "season_id", "home_team_score", "away_team_score", "loaded_at")


INSERT_FIXTURES_IF_ABSENT_SQL = f"""SELECT match_id, season_id, home_team_score, away_team_score, loaded_at
FROM fixtures QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at, {FIXTURE_TIES_SQL}) = 1"""


def document_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found, loaded, corrupt and stub counts of the stored match documents."""
    docs = tables.read_table(spark, data_dir, "match_documents")
    return ing.document_counts(ing.parsed_documents(docs))


def provider_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows of every provider (documents, REST schedules, schedule pages) in one layout."""
    from matchframe.operators import sources_merge as sm
    from matchframe.plans import pages

    docs = ing.document_matches(ing.parsed_documents(tables.read_table(spark, data_dir, "match_documents")))
    api = api_schedule_matches(spark, data_dir)
    page_rows = pages.ingest_schedule_pages(spark, data_dir)
    return sm.harmonize_sources(docs, api, page_rows, tables.read_table(spark, data_dir, "competitions"))


def harmonize_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One match record per provider row, then per league and season only the rows of the first
    provider in priority order (files, api, pages) that has any."""
    from matchframe.operators import sources_merge as sm

    return sm.source_priority(provider_matches(spark, data_dir))


def source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and season: the providers that deliver matches, row counts and the one chosen."""
    from matchframe.operators import sources_merge as sm

    return sm.source_choice(provider_matches(spark, data_dir))


def apply_stat_deliveries(spark: SparkSession, data_dir: str, first_until: str = "2024-07-01") -> DataFrame:
    """Bring team statistics into a stored table as they were delivered, all before ``first_until`` at once and
    then month by month, and count what each batch changes."""
    rows = tables.team_match_stats(spark, data_dir)
    month = F.when(F.col("loaded_at") < F.lit(first_until).cast("timestamp_ntz"), "initial").otherwise(F.date_format("loaded_at", "yyyy-MM"))
    batches = [row[0] for row in rows.select(month.alias("batch")).distinct().collect()]
    table = storage.KeyedTable(spark, new_run_dir(spark, "team-statistics"), ("match_id", "team_id"), "loaded_at", parts=16)
    version, stored, counts = None, 0, []
    for batch in sorted(batches, key=lambda name: (name != "initial", name)):
        done = dl.apply_delivery(table, version, rows.filter(month == batch))
        version, stored = done.version, stored + done.inserted
        total = done.inserted + done.corrected + done.unchanged + done.repeated
        counts.append((batch, total, done.inserted, done.corrected, done.unchanged, done.repeated, stored))
    names = ("delivered", "inserted", "corrected", "unchanged", "repeated", "stored")
    return spark.createDataFrame(counts, "batch string, " + ", ".join(f"{name} bigint" for name in names))


APPLY_STAT_DELIVERIES_SQL = """WITH b AS (
  SELECT t, match_id, team_id, loaded_at,
         CASE WHEN loaded_at < TIMESTAMP '2024-07-01' THEN 'initial' ELSE strftime(loaded_at, '%Y-%m') END AS batch
  FROM (SELECT struct_pack(*COLUMNS(* EXCLUDE (loaded_at))) AS t, * FROM team_match_stats)
),
r AS (SELECT *, row_number() OVER (PARTITION BY match_id, team_id, batch ORDER BY loaded_at DESC) AS rn FROM b),
k AS (SELECT *, row_number() OVER w AS n, lag(t) OVER w AS before FROM r WHERE rn = 1
      WINDOW w AS (PARTITION BY match_id, team_id ORDER BY loaded_at)),
c AS (
  SELECT batch, count(*) AS counted, count(*) FILTER (n = 1) AS inserted,
         count(*) FILTER (n > 1 AND t IS DISTINCT FROM before) AS corrected,
         count(*) FILTER (n > 1 AND t IS NOT DISTINCT FROM before) AS unchanged
  FROM k GROUP BY batch
)
SELECT batch, delivered, inserted, corrected, unchanged, delivered - counted AS repeated,
       CAST(sum(inserted) OVER (ORDER BY batch <> 'initial', batch) AS BIGINT) AS stored
FROM c JOIN (SELECT batch, count(*) AS delivered FROM b GROUP BY batch) USING (batch)"""


def score_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Scores of all matches that stored documents, schedule pages, match reports and responses give."""
    docs = ing.document_matches(ing.parsed_documents(tables.read_table(spark, data_dir, "match_documents")))
    docs = latest_per_key(docs, ["match_id"], "modified_at")
    reports = parsed_reports(tables.read_table(spark, data_dir, "match_pages"), ["teams"])
    goals = [number(F.get("teams", F.lit(k))["score"], "int").alias(name) for k, name in enumerate(("home_goals", "away_goals"))]
    return {
        "documents": docs.select("match_id", F.col("home_team_score").alias("home_goals"), F.col("away_team_score").alias("away_goals")),
        "schedule_pages": schedule_rows(html_table_cells(latest_ok_pages(tables.read_table(spark, data_dir, "stat_pages")))),
        "reports": reports.select("match_id", *goals),
        "api": api_schedule_matches(spark, data_dir),
    }


def audit_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule's scores against every stored source; the schedule with scores that all sources agree on is written."""
    schedule = latest_fixtures(tables.fixtures(spark, data_dir))
    audit = checkpoint_table(spark, dl.audit_scorelines(schedule, score_sources(spark, data_dir)), "score-audit")
    dl.fill_scores(schedule, audit).write.parquet(new_run_dir(spark, "schedule-with-scores"))
    return audit
