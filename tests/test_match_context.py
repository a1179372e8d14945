"""Small exact cases for the match context helpers that have no SQL reference."""

from pyspark.sql import functions as F

from matchframe.operators import match_context as mc


def test_team_match_rates_and_fill_percentages(spark):
    cols = ["league", "match_id", "team_id", "ttl_gls", "ttl_ast", "ttl_sh", "ttl_xag", "ttl_xg", "ttl_sot", "ttl_pass_cmp",
            "ttl_pass_att", "ttl_tkl_drb", "ttl_tkl_drb_att", "ttl_gls_ag", "players_count", "pct_sot", "pct_pass_cmp"]
    rows = [
        ("L", "m1", "t1", 2, 1, 12, 0.9, 1.4, 4, 400, 500, 3, 8, 0, 11, None, 70.0),
        ("L", "m1", "t2", 0, 0, 0, 0.1, 0.2, 0, 0, 0, 0, 0, None, 0, None, None),
    ]
    types = ["string"] * 3 + ["bigint"] * 3 + ["double"] * 2 + ["bigint"] * 7 + ["double"] * 2
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(cols, types)))
    r = mc.team_match_rates(df).orderBy("team_id").collect()
    assert r[0].ttl_gls_per_player == 0.18 and r[0].pct_pass_cmp == 80.0 and r[0].pct_sot == 33.3
    assert r[0].pct_tkl_drb_suc == 37.5 and r[0].gls_per_sot == 0.5 and r[0].clean_sheet == 1
    assert abs(r[0].gls_xg_diff - 0.6) < 1e-9
    assert r[1].ttl_gls_per_player is None and r[1].pct_sot is None and r[1].clean_sheet is None
    f = mc.fill_percentages(df).orderBy("team_id").collect()
    assert f[0].pct_sot == 33.3 and f[0].pct_pass_cmp == 70.0 and f[1].pct_sot is None


def test_union_leagues_tags_and_aligns(spark):
    a = spark.createDataFrame([("x", 1)], ["team_id", "ttl_gls"])
    b = spark.createDataFrame([("y", 2.5)], ["team_id", "ttl_xg"])
    out = mc.union_leagues([(a, "AAA-0001", "AAA"), (b, "BBB-0002", "BBB")]).orderBy("team_id").collect()
    assert out[0].league == "AAA-0001" and out[0].ttl_xg is None
    assert out[1].country == "BBB" and out[1].ttl_gls is None


def test_team_name_lookup_falls_back(spark):
    ids = spark.createDataFrame([("t1",), ("t9",)], ["team_id"])
    dim = spark.createDataFrame([("t1", "Alpha")], ["team_id", "team_name"])
    got = {r.team_id: r.team_name for r in mc.team_name_lookup(ids, dim).collect()}
    assert got == {"t1": "Alpha", "t9": "Team_t9"}
    assert mc.orphan_rows(ids, dim).select(F.collect_list("team_id")).first()[0] == ["t9"]


def test_synthetic_sequence_and_defaults(spark):
    import datetime as dt

    rows = [
        ("L", "2019-2020", "t1", "m2", None, dt.datetime(2019, 8, 20, 15)),
        ("L", "2019-2020", "t1", "m1", 4, dt.datetime(2019, 8, 10, 15)),
        ("L", "2019-2020", "t1", "m3", None, None),
    ]
    long = spark.createDataFrame(rows, "league string, season_id string, team_id string, match_id string, matchday int, date_game timestamp_ntz")
    got = {r.match_id: r for r in mc.synthetic_sequence(long).collect()}
    assert got["m1"].matchday == 4 and not got["m1"].sequenced
    assert got["m2"].matchday == 2 and got["m2"].sequenced
    assert got["m3"].matchday == 3 and str(got["m3"].date_game) == "2017-08-07 00:00:00"
    filled = mc.impute_defaults(spark.createDataFrame([(None, None, None)], "a int, b string, c double")).first()
    assert filled.a == 0 and filled.b == "Unknown" and filled.c == 0.0


def test_random_split_is_stable(spark):
    from matchframe.operators import baselines as bl

    df = spark.createDataFrame([(f"m{i}",) for i in range(2000)], ["match_id"])
    a = bl.random_split(df).toPandas().set_index("match_id").split
    b = bl.random_split(df.repartition(7)).toPandas().set_index("match_id").split.reindex(a.index)
    assert (a == b).all()
    assert 0.75 < (a == "train").mean() < 0.85
