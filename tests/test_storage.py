"""Stored tables: ties, batches that touch few parts, and the columns that reports read."""

import json
import os
import re

import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from matchframe.operators.storage import KeyedTable, upsert
from matchframe.plans import match_reports

SCHEMA = "match_id string, score int, note string, loaded_at int"


@pytest.mark.parametrize(
    "job,columns",
    [
        ("season_coverage", {"match_id", "league", "season_id", "matchday", "loaded_at"}),
        ("home_advantage", {"match_id", "league", "matchday", "loaded_at"}),
    ],
)
def test_reports_read_only_needed_columns(spark, job, columns):
    # tables that other tests keep in memory would show up in the plan with all their columns
    spark.catalog.clearCache()
    ties = {"date_game", "home_team_id", "away_team_id", "home_team_score", "away_team_score"}
    plan = getattr(match_reports, job)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans
    for scan in scans:
        assert {column.split("#")[0] for column in scan.split(",")} <= columns | ties


def test_rows_of_equal_time_do_not_depend_on_their_order(spark):
    rows = [("m1", 1, "b", 5), ("m1", 1, "a", 5), ("m1", 2, None, 4), ("m2", None, "x", None), ("m2", 3, "x", None)]
    one = upsert(None, spark.createDataFrame(rows, SCHEMA).coalesce(1), ["match_id"], "loaded_at", ("score",))
    split = upsert(None, spark.createDataFrame(rows[1:2] + rows[3:4], SCHEMA), ["match_id"], "loaded_at", ("score",))
    late = upsert(split, spark.createDataFrame(rows[::-1], SCHEMA).coalesce(1), ["match_id"], "loaded_at", ("score",))
    assert sorted(one.collect()) == sorted(late.collect())
    assert {r.match_id: r.score for r in one.collect()} == {"m1": 1, "m2": 3}


def test_a_small_batch_rewrites_only_its_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ("match_id",), "loaded_at", parts=8)
    first = table.merge(None, spark.createDataFrame([(f"m{k}", k, "old", 1) for k in range(100)], SCHEMA))
    files = {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(tmp_path) for name in names}

    later = spark.createDataFrame([("m7", 70, "new", 2), ("m8", 80, "stale", 0)], SCHEMA).withColumn("extra", F.lit(1))
    second = table.merge(first, later)
    before, after = json.loads(first)["folders"], json.loads(second)["folders"]
    changed = [k for k in before if before[k] != after[k]]
    assert len(before) == 8 and 1 <= len(changed) <= 2
    assert all(os.stat(path).st_mtime_ns == at for path, at in files.items())

    rows = {r.match_id: r for r in table.read(second).collect()}
    assert len(rows) == 100
    assert (rows["m7"].score, rows["m7"].extra) == (70, 1) and (rows["m8"].score, rows["m8"].note) == (8, "old")
    assert rows["m9"].extra is None
    assert {r.match_id: r.score for r in table.read(first).collect()} == {f"m{k}": k for k in range(100)}
    assert table.merge(second, later.limit(0)) and table.read(None) is None


def test_an_empty_table_can_be_stored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ("match_id",), "loaded_at")
    version = table.merge(None, spark.createDataFrame([], SCHEMA))
    assert table.read(version).count() == 0 and table.read(version).columns == SCHEMA.replace(" int", "").replace(" string", "").split(", ")
