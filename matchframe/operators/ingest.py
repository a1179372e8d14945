"""Parse stored JSON documents and provider responses into tables.

Bodies are parsed on the executors with ``from_json`` against explicit schemas, so nothing is
inferred, and the parsed rows never pass through the driver. Values whose JSON type varies (a
number, numeric text, ``"NA"``, a list or a plain string) are read as text and coerced with
``try_cast`` or re-parsed, which keeps them native expressions. Sums over nested player arrays use
``aggregate`` inside each row, so no shuffle is needed to total a team.

Incremental loads keep a batch log (see ``BatchLog``): each batch writes new snapshot folders
and commits by appending one log row last, so a job lost mid-batch leaves no half-visible state
and a restart skips documents already loaded.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchframe.operators import storage

S = T.StringType()

# Statistics kept from each team entry of a match document, with their output types.
DOCUMENT_STATS = {
    "ttl_gls": "bigint",
    "ttl_ast": "bigint",
    "ttl_sh": "bigint",
    "ttl_sot": "bigint",
    "ttl_xg": "double",
    "ttl_xag": "double",
    "ttl_pass_cmp": "bigint",
    "ttl_pass_att": "bigint",
    "ttl_tkl": "bigint",
    "players_count": "bigint",
}

MATCH_INFO = T.StructType(
    [
        T.StructField(n, S)
        for n in (
            "match_id",
            "season_id",
            "matchday",
            "home_team",
            "away_team",
            "home_team_id",
            "away_team_id",
            "home_team_score",
            "away_team_score",
            "date_game",
        )
    ]
)


def document_schema(stats=DOCUMENT_STATS) -> T.StructType:
    team = T.StructType([T.StructField(n, S) for n in ("team_id", "team_name", "home_away", *stats)])
    return T.StructType(
        [
            T.StructField("match_id", S),
            T.StructField("temporada", S),
            T.StructField("match_info", MATCH_INFO),
            T.StructField("teams", T.ArrayType(team)),
            T.StructField("_corrupt_record", S),
        ]
    )


def parse_json(body: Column, schema: T.DataType) -> Column:
    """``from_json`` in permissive mode; unreadable text lands in ``_corrupt_record`` when the
    schema has that field."""
    return F.from_json(body, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})


def number(c: Column, kind: str) -> Column:
    """A JSON number kept as ``kind``; ``"NA"``, other text, null or absent give null."""
    as_double = c.try_cast("double")
    return as_double if kind == "double" else as_double.try_cast(kind)


def parsed_documents(docs: DataFrame, stats=DOCUMENT_STATS) -> DataFrame:
    """Documents with the parsed body in ``doc`` and ``readable`` / ``stub`` flags.

    A readable body is valid JSON. A field whose value has another shape than expected, such as text for
    ``match_info``, counts as absent.
    """
    p = docs.withColumn("doc", parse_json(F.col("body"), document_schema(stats)))
    # valid JSON is one entry of an array, whatever its fields hold; text after it is an error or a second entry
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>")
    readable = F.coalesce(F.size(alone) == 1, F.lit(False))
    return p.withColumn("readable", readable).withColumn("stub", readable & F.col("doc.match_info").isNull())


def document_team_rows(parsed: DataFrame, stats=DOCUMENT_STATS) -> DataFrame:
    """One row per team entry of each readable document; entries without a team id are skipped."""
    parts = F.split("doc_path", "/")
    info = F.col("doc.match_info")
    base = parsed.filter("readable").select(
        F.element_at(parts, 2).alias("league"),
        F.coalesce(info["match_id"], F.col("doc.match_id")).alias("match_id"),
        F.coalesce(info["season_id"], F.col("doc.temporada"), F.element_at(parts, 3)).alias("season_id"),
        info["matchday"].try_cast("double").try_cast("int").alias("matchday"),
        F.try_to_timestamp(info["date_game"], F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("date_game"),
        info["home_team_score"].alias("_hs"),
        info["away_team_score"].alias("_as"),
        F.explode("doc.teams").alias("t"),
        "doc_path",
        "modified_at",
    )
    side = F.lower(F.col("t.home_away"))
    score = F.when(side == "home", F.col("_hs")).when(side == "away", F.col("_as"))
    cols = [
        "league",
        "match_id",
        "season_id",
        "matchday",
        "date_game",
        F.col("t.team_id").alias("team_id"),
        F.col("t.team_name").alias("team_name"),
        side.alias("home_away"),
        score.try_cast("double").try_cast("int").alias("team_score"),
    ]
    cols += [number(F.col(f"t.{n}"), kind).alias(n) for n, kind in stats.items()]
    return base.filter(F.col("t.team_id").isNotNull()).select(*cols, "doc_path", "modified_at")


def document_matches(parsed: DataFrame) -> DataFrame:
    """One match row per readable document with match information."""
    parts = F.split("doc_path", "/")
    info = F.col("doc.match_info")
    return parsed.filter(F.col("readable") & ~F.col("stub")).select(
        F.coalesce(info["match_id"], F.col("doc.match_id")).alias("match_id"),
        F.element_at(parts, 2).alias("league"),
        F.coalesce(info["season_id"], F.col("doc.temporada"), F.element_at(parts, 3)).alias("season_id"),
        info["matchday"].try_cast("double").try_cast("int").alias("matchday"),
        F.try_to_timestamp(info["date_game"], F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("date_game"),
        info["home_team"].alias("home_team"),
        info["away_team"].alias("away_team"),
        info["home_team_id"].alias("home_team_id"),
        info["away_team_id"].alias("away_team_id"),
        info["home_team_score"].try_cast("double").try_cast("int").alias("home_team_score"),
        info["away_team_score"].try_cast("double").try_cast("int").alias("away_team_score"),
        "doc_path",
        "modified_at",
    )


def document_counts(parsed: DataFrame) -> DataFrame:
    """Found, loaded (readable), corrupt and stub document counts in one aggregate."""
    return parsed.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if("readable").alias("loaded"),
        F.count_if(~F.col("readable")).alias("corrupt"),
        F.count_if("stub").alias("stubs"),
    )


@dataclass
class BatchLog:
    """An append-only log of committed batches under ``root``.

    Each committed batch has one row: ``batch`` (a unique id), ``committed_at`` and the folders and
    table versions it made current. A batch writes its folders first and its log row last, so readers
    only ever see committed snapshots.
    """

    spark: SparkSession
    root: str

    @property
    def path(self) -> str:
        return f"{self.root}/log"

    def entries(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def latest(self) -> dict | None:
        log = self.entries()
        if log is None:
            return None
        row = log.orderBy(F.desc("committed_at"), F.desc("batch")).limit(1).collect()
        return row[0].asDict() if row else None

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def commit(self, entry: dict) -> None:
        row = {"batch": uuid.uuid4().hex, **entry}
        schema = T.StructType([T.StructField(k, T.StringType()) for k in row])
        log = self.spark.createDataFrame([tuple(str(v) for v in row.values())], schema)
        log.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path)


@dataclass
class DocumentLoad:
    teams: DataFrame
    matches: DataFrame
    quarantine: DataFrame
    counts: dict


def load_match_documents(spark: SparkSession, docs: DataFrame, root: str, stats=DOCUMENT_STATS) -> DocumentLoad:
    """Load new documents into the team-stat and match tables kept under ``root``.

    Documents already loaded (same path and modification time, per the ledgers of committed
    batches) are skipped. Unreadable documents go to the quarantine table with their path. The
    team-stat table is upserted on (match_id, team_id) and the match table on match_id, the later
    ``modified_at`` winning; only the batch's own rows are written. Parsed documents are written once (without their bodies) and read
    back, so the JSON is parsed a single time and the lineage is cut. Each batch writes new
    folders and commits them with one log row.
    """
    log = BatchLog(spark, root)
    entries = log.entries()
    last = log.latest()
    if entries is not None:
        ledgers = [r["ledger"] for r in entries.select("ledger").collect()]
        docs = docs.join(spark.read.parquet(*ledgers), ["doc_path", "modified_at"], "left_anti")
    staged = log.new_folder("parsed")
    parsed_documents(docs, stats).withColumn("body_chars", F.length("body")).drop("body").write.parquet(staged)
    parsed = spark.read.parquet(staged)
    counts = document_counts(parsed).first().asDict()
    teams = storage.KeyedTable(spark, f"{root}/teams", ("match_id", "team_id"), "modified_at")
    matches = storage.KeyedTable(spark, f"{root}/matches", ("match_id",), "modified_at")
    versions = {
        "teams": teams.merge(last["teams"] if last else None, document_team_rows(parsed, stats)),
        "matches": matches.merge(last["matches"] if last else None, document_matches(parsed)),
    }
    folders = {name: log.new_folder(name) for name in ("quarantine", "ledger")}
    parsed.filter(~F.col("readable")).select("doc_path", "modified_at", "body_chars").withColumn(
        "quarantined_at", F.current_timestamp()
    ).write.parquet(folders["quarantine"])
    parsed.select("doc_path", "modified_at").write.parquet(folders["ledger"])
    log.commit({**versions, **folders, **counts})
    quarantine = spark.read.parquet(*[r["quarantine"] for r in log.entries().select("quarantine").collect()])
    return DocumentLoad(teams.read(versions["teams"]), matches.read(versions["matches"]), quarantine, counts)


# ---------------------------------------------------------------------------------------------
# Provider responses


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Successful responses of one endpoint."""
    return responses.filter((F.col("endpoint") == endpoint) & (F.col("status") == 200))


def param(name: str, kind: str = "string") -> Column:
    """A value of the JSON request parameters."""
    return F.get_json_object("params", f"$.{name}").cast(kind)


COUNTRY = T.StructType(
    [
        T.StructField("country_code", S),
        T.StructField("country", S),
        T.StructField("governing_body", S),
        T.StructField("#_clubs", T.LongType()),
        T.StructField("#_players", T.LongType()),
        T.StructField("national_teams", T.ArrayType(S)),
    ]
)


def countries(responses: DataFrame) -> DataFrame:
    """One row per country code from the latest response listing it."""
    r = ok_responses(responses, "countries")
    wrapped = F.from_json("body", T.StructType([T.StructField("data", T.ArrayType(COUNTRY))]))["data"]
    bare = F.from_json("body", T.ArrayType(COUNTRY))
    items = F.when(F.ltrim("body").startswith("["), bare).otherwise(wrapped)
    rows = r.select("fetched_at", "response_id", F.explode(items).alias("c")).select("fetched_at", "response_id", "c.*")
    teams = F.when(F.size("national_teams") > 0, F.array_join("national_teams", ","))
    rows = rows.select(
        "country_code",
        "country",
        "governing_body",
        F.col("`#_clubs`").cast("int").alias("num_clubs"),
        F.col("`#_players`").cast("int").alias("num_players"),
        teams.alias("national_teams"),
        "fetched_at",
        "response_id",
    )
    w = Window.partitionBy("country_code").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "fetched_at", "response_id")


LEAGUE = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("competition_name", S),
        T.StructField("gender", S),
        T.StructField("first_season", S),
        T.StructField("last_season", S),
        T.StructField("tier", S),
    ]
)


def leagues(responses: DataFrame) -> DataFrame:
    """One row per league id with its country, from the latest response holding it."""
    schema = T.StructType(
        [
            T.StructField(
                "data",
                T.ArrayType(
                    T.StructType([T.StructField("country_code", S), T.StructField("leagues", T.ArrayType(LEAGUE))])
                ),
            )
        ]
    )
    r = ok_responses(responses, "league-list").select("fetched_at", "response_id", F.explode(F.from_json("body", schema)["data"]).alias("c"))
    rows = r.select("fetched_at", "response_id", F.col("c.country_code").alias("country_code"), F.explode("c.leagues").alias("l"))
    rows = rows.select(
        "l.league_id", "country_code", "l.competition_name", "l.gender", "l.first_season", "l.last_season", "l.tier", "fetched_at", "response_id"
    )
    w = Window.partitionBy("league_id").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "fetched_at", "response_id")


def text_or_list(c: Column, sep: str = ", ") -> Column:
    """A JSON value read as text: a list of strings is joined with ``sep``, other text kept."""
    as_list = F.from_json(c, T.ArrayType(S))
    return F.when(F.ltrim(c).startswith("["), F.array_join(as_list, sep)).otherwise(c)


def league_seasons(responses: DataFrame) -> DataFrame:
    """Champion and top scorer per (league, season) from the latest response."""
    season = T.StructType(
        [
            T.StructField("season_id", S),
            T.StructField("competition_name", S),
            T.StructField("#_squads", T.LongType()),
            T.StructField("champion", S),
            T.StructField("top_scorer", T.StructType([T.StructField("player", S), T.StructField("goals_scored", T.LongType())])),
        ]
    )
    schema = T.StructType([T.StructField("data", T.ArrayType(season))])
    r = ok_responses(responses, "league-seasons").select(
        param("league_id", "bigint").alias("league_id"), "fetched_at", "response_id", F.explode(F.from_json("body", schema)["data"]).alias("s")
    )
    rows = r.select(
        "league_id",
        F.col("s.season_id").alias("season_id"),
        F.col("s.competition_name").alias("competition_name"),
        F.col("s.`#_squads`").cast("int").alias("squads_count"),
        F.when(F.col("s.champion") != "", F.col("s.champion")).alias("champion"),
        text_or_list(F.col("s.top_scorer.player")).alias("top_scorer_player"),
        F.col("s.top_scorer.goals_scored").cast("int").alias("top_scorer_goals"),
        "fetched_at",
        "response_id",
    )
    w = Window.partitionBy("league_id", "season_id").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "fetched_at", "response_id")


# Team-season statistics: output column -> (stat group, field, type).
TEAM_SEASON_FIELDS = {
    "matches_played": ("stats", "matches_played", "bigint"),
    "ttl_gls": ("stats", "goals", "bigint"),
    "ttl_ast": ("stats", "assists", "bigint"),
    "ttl_xg": ("stats", "xg", "double"),
    "ttl_gls_ag": ("keepers", "goals_against", "bigint"),
    "ttl_saves": ("keepers", "saves", "bigint"),
    "clean_sheets": ("keepers", "clean_sheets", "bigint"),
    "ttl_sh": ("shooting", "shots", "bigint"),
    "ttl_sot": ("shooting", "shots_on_target", "bigint"),
    "ttl_pass_cmp": ("passing", "passes_completed", "bigint"),
    "ttl_tkl": ("defense", "tackles", "bigint"),
    "ttl_int": ("defense", "interceptions", "bigint"),
    "avg_poss": ("possession", "avg_poss", "double"),
    "ttl_fls_for": ("misc", "fouls_committed", "bigint"),
    "ttl_fls_ag": ("misc", "fouls_drawn", "bigint"),
}


def team_season_stats(responses: DataFrame, fields: dict = TEAM_SEASON_FIELDS) -> DataFrame:
    """One row per team and season from team-season statistics responses; entries without
    ``meta_data`` are dropped and a missing stat group gives nulls."""
    groups: dict = {}
    for _, (g, f, _) in fields.items():
        groups.setdefault(g, []).append(f)
    stats = T.StructType([T.StructField(g, T.StructType([T.StructField(f, S) for f in fs])) for g, fs in groups.items()])
    entry = T.StructType(
        [
            T.StructField("meta_data", T.StructType([T.StructField("team_id", S), T.StructField("team_name", S)])),
            T.StructField("stats", stats),
        ]
    )
    schema = T.StructType([T.StructField("data", T.ArrayType(entry))])
    r = ok_responses(responses, "team-season-stats").withColumn("j", F.from_json("body", schema))
    r = r.filter(F.col("j.data").isNotNull()).select(
        param("league_id", "bigint").alias("league_id"),
        param("season_id").alias("season_id"),
        "fetched_at",
        "response_id",
        F.explode("j.data").alias("e"),
    )
    r = r.filter(F.col("e.meta_data").isNotNull())
    cols = [
        "league_id",
        "season_id",
        F.col("e.meta_data.team_id").alias("team_id"),
        F.col("e.meta_data.team_name").alias("team_name"),
    ]
    cols += [number(F.col(f"e.stats.{g}.{f}"), kind).alias(name) for name, (g, f, kind) in fields.items()]
    rows = r.select(*cols, "fetched_at", "response_id")
    w = Window.partitionBy("league_id", "season_id", "team_id").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "fetched_at", "response_id")


def schedule_matches(responses: DataFrame, competitions: DataFrame) -> DataFrame:
    """One home-away row per league match from the stored team schedules.

    Entries of other competitions are dropped with a semi-join on the competition ids. Both
    teams list each match; one listing per match id is kept.
    """
    entry = T.StructType(
        [
            T.StructField("league_id", T.LongType()),
            T.StructField("date", S),
            T.StructField("match_id", S),
            T.StructField("opponent_id", S),
            T.StructField("home_away", S),
            T.StructField("gf", T.LongType()),
            T.StructField("ga", T.LongType()),
        ]
    )
    schema = T.StructType([T.StructField("team_schedule", T.StructType([T.StructField("data", T.ArrayType(entry))]))])
    r = ok_responses(responses, "team-schedule").select(
        param("team_id").alias("team_id"),
        param("season_id").alias("season_id"),
        "fetched_at",
        F.explode(F.from_json("body", schema)["team_schedule"]["data"]).alias("e"),
    )
    r = r.select("team_id", "season_id", "fetched_at", "e.*").join(
        competitions.select("league_id").distinct(), "league_id", "left_semi"
    )
    home = F.col("home_away") == "Home"
    scored = F.col("gf").isNotNull() & F.col("ga").isNotNull()
    rows = r.select(
        "match_id",
        "league_id",
        "season_id",
        F.to_date("date").alias("date_game"),
        F.when(home, F.col("team_id")).otherwise(F.col("opponent_id")).alias("home_team_id"),
        F.when(home, F.col("opponent_id")).otherwise(F.col("team_id")).alias("away_team_id"),
        F.when(scored, F.when(home, F.col("gf")).otherwise(F.col("ga"))).cast("int").alias("home_goals"),
        F.when(scored, F.when(home, F.col("ga")).otherwise(F.col("gf"))).cast("int").alias("away_goals"),
        "fetched_at",
    )
    w = Window.partitionBy("match_id").orderBy(F.desc("fetched_at"), F.asc("home_team_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "fetched_at")


# Player statistics summed into team totals: output column -> (stat group, field).
PLAYER_TOTALS = {
    "ttl_gls": ("summary", "gls"),
    "ttl_ast": ("summary", "ast"),
    "ttl_sh": ("summary", "sh"),
    "ttl_sot": ("summary", "sot"),
    "ttl_yellow_cards": ("summary", "yellow_cards"),
    "ttl_red_cards": ("summary", "red_cards"),
    "ttl_pass_cmp": ("passing", "pass_cmp"),
    "ttl_pass_att": ("passing", "pass_att"),
    "ttl_tkl": ("defense", "tkl"),
    "ttl_int": ("defense", "int"),
    "ttl_fls_for": ("misc", "fls_for"),
}


def _count_value(c: Column) -> Column:
    return F.coalesce(c.try_cast("double").try_cast("long"), F.lit(0).cast("long"))


def match_team_totals(responses: DataFrame, totals: dict = PLAYER_TOTALS) -> DataFrame:
    """Team totals and rates per match and side from per-player statistics (latest response per
    match). Each team is summed inside its row with ``aggregate`` over the player array."""
    groups: dict = {}
    for _, (g, f) in totals.items():
        groups.setdefault(g, []).append(f)
    groups.setdefault("summary", []).append("xg")
    stats = T.StructType([T.StructField(g, T.StructType([T.StructField(f, S) for f in fs])) for g, fs in groups.items()])
    player = T.StructType([T.StructField("stats", stats)])
    keeper = T.StructType([T.StructField("saves", S), T.StructField("gls_ag", S)])
    team = T.StructType(
        [
            T.StructField("team_name", S),
            T.StructField("home_away", S),
            T.StructField("players", T.ArrayType(player)),
            T.StructField("keepers", T.ArrayType(keeper)),
        ]
    )
    schema = T.StructType([T.StructField("data", T.ArrayType(team))])
    r = ok_responses(responses, "match-player-stats").withColumn("match_id", param("match_id"))
    w = Window.partitionBy("match_id").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    r = r.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    t = r.select("match_id", F.explode(F.from_json("body", schema)["data"]).alias("t"))

    def total(arr: str, pick) -> Column:
        return F.aggregate(F.coalesce(F.col(arr), F.array()), F.lit(0).cast("long"), lambda acc, p: acc + pick(p))

    cols = [
        "match_id",
        F.col("t.team_name").alias("team_name"),
        F.col("t.home_away").alias("home_away"),
        F.coalesce(F.size("t.players"), F.lit(0)).cast("long").alias("players_count"),
    ]
    cols += [total("t.players", lambda p, g=g, f=f: _count_value(p["stats"][g][f])).alias(n) for n, (g, f) in totals.items()]
    xg = F.aggregate(
        F.coalesce(F.col("t.players"), F.array()),
        F.lit(0.0),
        lambda acc, p: acc + F.coalesce(p["stats"]["summary"]["xg"].try_cast("double"), F.lit(0.0)),
    )
    cols += [
        F.round(xg, 2).alias("ttl_xg"),
        total("t.keepers", lambda k: _count_value(k["saves"])).alias("ttl_saves"),
        total("t.keepers", lambda k: _count_value(k["gls_ag"])).alias("ttl_gls_ag"),
    ]
    out = t.select(*cols)

    def pct(n: str, d: str) -> Column:
        return F.when(F.col(d) != 0, F.round(100.0 * F.col(n) / F.col(d), 1))

    return out.withColumn("pct_sot", pct("ttl_sot", "ttl_sh")).withColumn(
        "pct_pass_cmp", pct("ttl_pass_cmp", "ttl_pass_att")
    ).withColumn("clean_sheet", F.when(F.col("ttl_gls_ag") == 0, 1).otherwise(0).cast("int"))
