"""CSV match tables: required-column check, declared types and date parsing, by round trip."""

import pytest

from matchframe.sources import csv_tables as ct


def test_csv_round_trip_and_missing_columns(spark, tmp_path):
    rows = [
        ("m1", "L-1", "2020-2021", "3", "2020-09-01 15:00:00", "a", "b", "2", "1", "x"),
        ("m2", "L-1", "2020-2021", "", "2020-09-02", "b", "a", "0", "0", "y"),
        ("m3", "L-1", "2020-2021", "4", "not a date", "a", "c", "NA", "1", "z"),
    ]
    cols = [f.name for f in ct.MATCH_CSV_SCHEMA.fields] + ["note"]
    path = str(tmp_path / "matches")
    spark.createDataFrame(rows, cols).coalesce(1).write.option("header", True).csv(path)
    df = ct.read_csv_table(spark, path)
    assert dict(df.dtypes)["home_goals"] == "int" and dict(df.dtypes)["date_game"] == "timestamp_ntz"
    got = {r.match_id: r for r in df.collect()}
    assert got["m1"].matchday == 3 and str(got["m1"].date_game) == "2020-09-01 15:00:00"
    assert got["m2"].matchday is None and str(got["m2"].date_game) == "2020-09-02 00:00:00"
    assert got["m3"].date_game is None and got["m3"].home_goals is None and got["m3"].note == "z"
    bad = str(tmp_path / "bad")
    spark.createDataFrame([("m1", "L-1")], ["match_id", "league"]).write.option("header", True).csv(bad)
    with pytest.raises(ct.MissingColumnsError, match="season_id"):
        ct.read_csv_table(spark, bad)
