"""Reading the stored tables.

Every table is one Parquet dataset named ``<name>.parquet`` below a data folder. Readers return
lazy DataFrames so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FOOTBALL_TABLES = (
    "competitions",
    "team_aliases",
    "fixtures",
    "team_match_stats",
    "team_season_stats",
    "match_documents",
    "stat_pages",
    "api_responses",
    "matchday_fixes",
    "chain_events",
    "tx_receipts",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixtures")


def team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_match_stats")


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_season_stats")
