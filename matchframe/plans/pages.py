"""Jobs over the stored HTML pages: table cells, fixtures, match reports and season statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import pages as pg
from matchframe.operators import player_seasons as ps
from matchframe.operators import report_pages as rp
from matchframe.session import checkpoint_table, new_run_dir
from matchframe.sources import tables


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.latest_ok_pages(tables.read_table(spark, data_dir, "stat_pages"))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every table of the latest good fetch of each page, commented tables included."""
    return pg.html_table_cells(_pages(spark, data_dir))


def ingest_schedule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fixture row per listed match of the stored schedule pages."""
    return pg.schedule_rows(pg.html_table_cells(_pages(spark, data_dir)))


def _reports(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return rp.parsed_reports(tables.read_table(spark, data_dir, "match_pages"), fields)


def match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals, cards and substitutions with minute, added time and players of every stored match report."""
    pages = [tables.read_table(spark, data_dir, name).select("url", "fetched_at", "status", "html") for name in ("match_pages", "stat_pages")]
    return rp.match_events(rp.parsed_reports(pages[0].unionByName(pages[1]), ["events"]))


def player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's statistics per match."""
    return rp.player_match_stats(_reports(spark, data_dir, "teams", "rows"))


def lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting players and bench of every match, with position and minutes played."""
    return rp.lineups(_reports(spark, data_dir, "teams", "lineups", "rows"))


def shot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shot with shooter, minute, expected goals, outcome and the action that created it."""
    return rp.shot_events(_reports(spark, data_dir, "rows"))


def load_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored match reports into new tables and return the team statistics."""
    pages = tables.read_table(spark, data_dir, "match_pages")
    return rp.load_match_reports(spark, pages, new_run_dir(spark, "match-reports")).teams.drop("fetched_at")


def team_season_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All season statistics of every team, for and against."""
    return rp.team_season_pages(tables.read_table(spark, data_dir, "season_pages"))


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals and rates per 90 minutes of every player."""
    return ps.player_season_stats(_reports(spark, data_dir, "league_link", "teams", "rows"))


def player_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's goals for and against with a player on the pitch and without."""
    return ps.player_impact(checkpoint_table(spark, _reports(spark, data_dir, *rp.PARSED.names), "match-reports"))
