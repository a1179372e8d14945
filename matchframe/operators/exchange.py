"""Exchange formats: match documents out, and season tables whose columns drift, stacked.

Match documents use the same layout the document ingest reads (``match_id``, ``temporada``,
``match_info`` and a ``teams`` array), so an export can be loaded back unchanged. Each document
groups at most two team rows, so building it never gathers more than one match in one place.

Drifting tables arrive as long cells (table keys, row key, column, value): the stacked table is a
pivot over the union of column names (the schema width, which is small and is all that reaches
the driver), and the report lists, per table, the columns it lacks and the columns added or
dropped since the league's previous season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns of the statistics table that are no statistics, or that each document derives anew.
NO_STATS = {"match_id", "league", "season_id", "team_id", "team_name", "home_away", "loaded_at", "pct_sot", "pct_pass_cmp"}


def _pct(num: str, den: str):
    return F.when(F.col(den) > 0, F.round(100.0 * F.col(num) / F.col(den), 1))


def match_documents(team_rows: DataFrame, matches: DataFrame, stats=None, rename: dict | None = None) -> DataFrame:
    """One JSON document per match with team rows: (league, season_id, match_id, doc_path, body).

    Each team entry carries the ``stats`` columns, by default every statistic of the table, under their
    document names (the columns' own unless ``rename`` maps them to others) plus ``pct_sot`` and ``pct_pass_cmp`` rounded to one decimal (null
    on a zero divisor). The home team comes first. ``match_info`` comes from the schedule and is
    absent when the match is not scheduled.
    """
    rename = rename or {}
    present = [name for name in team_rows.columns if (name in stats if stats else name not in NO_STATS)]
    entry = F.struct(
        F.col("team_id"),
        F.col("team_name"),
        F.col("home_away"),
        *[F.col(s).alias(rename.get(s, s)) for s in present],
        _pct("ttl_sot", "ttl_sh").alias("pct_sot"),
        _pct("ttl_pass_cmp", "ttl_pass_att").alias("pct_pass_cmp"),
    )
    side_order = F.when(F.col("home_away") == "home", 0).when(F.col("home_away") == "away", 1).otherwise(2)
    teams = team_rows.groupBy("match_id").agg(
        F.first("league").alias("_league"),
        F.first("season_id").alias("_season"),
        F.sort_array(F.collect_list(F.struct(side_order.alias("o"), F.col("team_id").alias("k"), entry.alias("t")))).alias("_t"),
    )
    info = matches.select(
        "match_id",
        F.struct(
            "match_id",
            "season_id",
            "matchday",
            "home_team",
            "away_team",
            "home_team_id",
            "away_team_id",
            "home_team_score",
            "away_team_score",
            F.date_format("date_game", "yyyy-MM-dd HH:mm:ss").alias("date_game"),
        ).alias("match_info"),
        F.col("season_id").alias("_fx_season"),
        F.col("league").alias("_fx_league"),
    )
    j = teams.join(info, "match_id", "left")
    league = F.coalesce("_fx_league", "_league")
    season = F.coalesce("_fx_season", "_season")
    doc = F.struct(
        F.col("match_id"),
        season.alias("temporada"),
        F.col("match_info"),
        F.transform("_t", lambda x: x["t"]).alias("teams"),
    )
    return j.select(
        league.alias("league"),
        season.alias("season_id"),
        "match_id",
        F.concat(F.lit("data/"), league, F.lit("/"), season, F.lit("/matches/match_"), F.col("match_id"), F.lit(".json")).alias(
            "doc_path"
        ),
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("body"),
    )


def write_documents(docs: DataFrame, path: str) -> None:
    """Write the documents as gzipped JSON lines, one folder per league and season (rebalanced, so a
    large league or season is split over several tasks and files)."""
    docs.select("league", "season_id", "body").hint("rebalance", "league", "season_id").write.mode(
        "errorifexists"
    ).partitionBy("league", "season_id").text(path, compression="gzip")


# ---------------------------------------------------------------- drifting season tables

TEAM_SEASON_BODY = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("meta_data", T.MapType(T.StringType(), T.StringType())),
                        T.StructField("stats", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
                    ]
                )
            ),
        )
    ]
)


def team_season_cells(responses: DataFrame) -> DataFrame:
    """Long cells of stored team-season responses: one (league_id, season_id, team, column,
    value) per statistic, the column named ``<group>_<stat>``. Of each team, league and
    season the latest successful response counts; entries without ``meta_data`` are dropped."""
    ok = responses.filter((F.col("endpoint") == "team-season-stats") & (F.col("status") == 200))
    ok = ok.select(
        F.get_json_object("params", "$.league_id").alias("league_id"),
        F.get_json_object("params", "$.season_id").alias("season_id"),
        "fetched_at",
        "response_id",
        "body",
    )
    entries = ok.select(
        "league_id", "season_id", "fetched_at", "response_id", F.posexplode(F.from_json("body", TEAM_SEASON_BODY)["data"]).alias("at", "e")
    ).filter(F.col("e.meta_data").isNotNull())
    entries = entries.withColumn("team_id", F.col("e.meta_data")["team_id"])
    w = Window.partitionBy("league_id", "season_id", "team_id").orderBy(F.desc("fetched_at"), F.desc("response_id"), "at")
    entries = entries.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    groups = entries.select(
        "league_id",
        "season_id",
        F.col("e.meta_data")["team_id"].alias("row_key"),
        F.explode("e.stats").alias("group", "m"),
    )
    return groups.select(
        F.lit("api").alias("source"),
        "league_id",
        "season_id",
        "row_key",
        F.explode("m").alias("stat", "value"),
        "group",
    ).select("source", "league_id", "season_id", "row_key", F.concat_ws("_", "group", "stat").alias("column"), "value")


def schedule_cells(cells: DataFrame, table_prefix: str = "sched") -> DataFrame:
    """Long cells of stored schedule tables (from ``html_table_cells``), keyed by the league id
    and season in the page address. A row is known by page, table and number, so that several tables
    of one season stay apart; header and spacer rows are left out."""
    data = (F.col("section") != "head") & ~F.coalesce("row_class", F.lit("")).rlike("thead|spacer")
    return cells.filter(F.col("table_id").startswith(table_prefix) & F.col("stat").isNotNull() & data).select(
        F.lit("pages").alias("source"),
        F.regexp_extract("url", r"/comps/([^/]+)/", 1).alias("league_id"),
        F.regexp_extract("url", r"/comps/[^/]+/(\d{4}-\d{4})/", 1).alias("season_id"),
        F.concat_ws("#", "url", "table_id", "row").alias("row_key"),
        F.col("stat").alias("column"),
        F.col("text").alias("value"),
    )


TABLE_KEYS = ("source", "league_id", "season_id")


def drift_report(cells: DataFrame, keys=TABLE_KEYS) -> DataFrame:
    """Per table: rows, its columns, the columns it lacks against all tables of its source, and
    the columns added and dropped since the previous season of the same league."""
    keys = list(keys)
    present = cells.groupBy(*keys).agg(
        F.count_distinct("row_key").alias("rows"), F.array_sort(F.collect_set("column")).alias("columns")
    )
    universe = cells.groupBy("source").agg(F.array_sort(F.collect_set("column")).alias("_all"))
    prev = F.lag("columns").over(Window.partitionBy("source", "league_id").orderBy("season_id"))
    return (
        present.join(universe, "source")
        .withColumn("missing_columns", F.array_except("_all", "columns"))
        .withColumn("_prev", prev)
        .withColumn("added_columns", F.when(F.col("_prev").isNotNull(), F.array_except("columns", "_prev")))
        .withColumn("dropped_columns", F.when(F.col("_prev").isNotNull(), F.array_except("_prev", "columns")))
        .drop("_all", "_prev")
    )


def stack_tables(cells: DataFrame, keys=TABLE_KEYS) -> DataFrame:
    """Stack all tables into one wide table over the union of their columns; a column a table
    lacks is null in its rows, and ``missing_columns`` lists those columns for each row."""
    keys = list(keys)
    names = [r[0] for r in cells.select("column").distinct().orderBy("column").collect()]
    wide = cells.groupBy(*keys, "row_key").pivot("column", names).agg(F.first("value"))
    report = drift_report(cells, keys).select(*keys, "missing_columns")
    return wide.join(report, keys)
