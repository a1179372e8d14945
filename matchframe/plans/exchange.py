"""Jobs that write match documents and stack season tables whose columns drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import exchange as ex
from matchframe.operators import pages as pg
from matchframe.operators.prepare import latest_fixtures, latest_team_rows
from matchframe.session import checkpoint_table, new_run_dir
from matchframe.sources import tables


def match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested JSON document per match from the latest statistics and schedule rows."""
    rows = latest_team_rows(tables.team_match_stats(spark, data_dir))
    matches = latest_fixtures(tables.fixtures(spark, data_dir))
    return ex.match_documents(rows, matches)


def export_match_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per match (both teams' statistics and derived percentages) as a
    new folder partitioned by league and season, and return the written documents."""
    path = out_dir or new_run_dir(spark, "export_match_json")
    ex.write_documents(match_documents(spark, data_dir), path)
    written = spark.read.text(path)
    return written.select(
        "league",
        "season_id",
        F.get_json_object("value", "$.match_id").alias("match_id"),
        F.col("value").alias("body"),
    )


def drifting_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long cells of stored team-season responses and of stored schedule tables."""
    responses = tables.read_table(spark, data_dir, "api_responses")
    pages = tables.read_table(spark, data_dir, "stat_pages")
    cells = pg.html_table_cells(pg.latest_ok_pages(pages))
    found = ex.team_season_cells(responses).unionByName(ex.schedule_cells(cells))
    return checkpoint_table(spark, found, "season-cells")


def union_drifting_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack every season table of the provider responses and the schedule pages into one table
    over the union of their columns, nulls where a season lacks a column, with each row's
    missing columns."""
    return ex.stack_tables(drifting_cells(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season table: columns, columns missing against the union, and changes since the
    previous season."""
    return ex.drift_report(drifting_cells(spark, data_dir))
