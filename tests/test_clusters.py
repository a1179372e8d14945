"""Clustering and outlier operators: brute-force references, planted structure and rule tables."""

import numpy as np
import pandas as pd
import pytest
from matchframe.operators import outliers as ol


def naive_ward(x):
    """Textbook Ward agglomeration: Lance-Williams updates on the full distance matrix."""
    n = len(x)
    clusters = {i: [i] for i in range(n)}
    d = {(i, j): np.linalg.norm(x[i] - x[j]) for i in range(n) for j in range(i + 1, n)}
    heights = []
    nxt = n
    while len(clusters) > 1:
        (a, b), h = min(d.items(), key=lambda kv: (kv[1], kv[0]))
        heights.append(h)
        na, nb = len(clusters[a]), len(clusters[b])
        new = clusters.pop(a) + clusters.pop(b)
        for c in list(clusters):
            nc = len(clusters[c])
            dac = d[(min(a, c), max(a, c))]
            dbc = d[(min(b, c), max(b, c))]
            v = ((na + nc) * dac**2 + (nb + nc) * dbc**2 - nc * h**2) / (na + nb + nc)
            d[(c, nxt)] = np.sqrt(max(v, 0.0))
        d = {k: v for k, v in d.items() if a not in k and b not in k}
        clusters[nxt] = new
        nxt += 1
    return sorted(heights)


def naive_cut(x, k):
    """Flat clusters from replaying naive Ward until k clusters remain."""
    n = len(x)
    clusters = [[i] for i in range(n)]
    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                a, b = clusters[i], clusters[j]
                ca, cb = x[a].mean(axis=0), x[b].mean(axis=0)
                h = np.sqrt(2 * len(a) * len(b) / (len(a) + len(b))) * np.linalg.norm(ca - cb)
                if best is None or h < best[0]:
                    best = (h, i, j)
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    return sorted(sorted(c) for c in clusters)


def _planted(n, outlier_at, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(loc=[50, 40, 45, 50, 10], scale=[3, 3, 3, 2, 1], size=(n, 5))
    x[outlier_at] = [120, 5, 110, 75, 30]
    return x


def test_isolation_forest_scores_planted_season_highest():
    x = _planted(10, 6)
    s = ol.isolation_scores(x, np.random.default_rng(1))
    assert int(np.argmax(s)) == 6


def test_mcd_and_mahalanobis_find_planted_season():
    x = _planted(14, 2)
    r = ol.mcd_distances(x, np.random.default_rng(2))
    assert int(np.argmax(r)) == 2
    d = ol.mahalanobis_distances(x)
    assert int(np.argmax(d)) == 2
    assert ol.mahalanobis_distances(x[:5]) is None


def test_multivariate_job_respects_season_minimums(spark):
    rows = []
    for team, n in (("long", 12), ("mid", 5), ("short", 3)):
        x = _planted(n, n - 1, seed=len(team))
        for i in range(n):
            rows.append((team, f"{2010 + i}-{2011 + i}", *map(float, x[i])))
    cols = ["team_id", "season_id", *ol.MULTIVARIATE_METRICS]
    df = spark.createDataFrame(rows, cols)
    out = ol.multivariate_outliers(df).toPandas().set_index(["team_id", "season_id"]).sort_index()
    long = out.loc["long"]
    assert long.mahalanobis_flag.sum() == 3 or long.mahalanobis_flag.sum() == 2
    assert long.mahalanobis_flag.iloc[-1] and long.mcd_flag.iloc[-1] and long.isolation_flag.iloc[-1]
    mid = out.loc["mid"]
    assert mid.mahalanobis.isna().all() and not mid.mcd_flag.any()
    assert mid.isolation_flag.sum() == 1
    short = out.loc["short"]
    assert short.isolation_score.isna().all()
    again = ol.multivariate_outliers(df.repartition(5)).toPandas().set_index(["team_id", "season_id"]).sort_index()
    assert np.allclose(again.isolation_score.fillna(-1), out.isolation_score.fillna(-1))


def test_outlier_summary_against_pandas(spark):
    rows = []
    rng = np.random.default_rng(9)
    for team, n in (("a", 4), ("b", 2)):
        for i in range(n):
            rows.append((team, f"{2015 + i}-{2016 + i}", float(rng.integers(30, 60)), float(rng.integers(30, 60)), 50.0))
    seasons = spark.createDataFrame(rows, ["team_id", "season_id", "ttl_gls", "ttl_gls_ag", "avg_poss"])
    uni = spark.createDataFrame(
        [("a", "2015-2016", "ttl_gls", True), ("a", "2015-2016", "avg_poss", False), ("a", "2016-2017", "ttl_gls_ag", True)],
        ["team_id", "season_id", "metric", "is_outlier"],
    )
    multi = spark.createDataFrame(
        [("a", "2017-2018", False, True, False), ("a", "2016-2017", False, False, False)],
        ["team_id", "season_id", "mahalanobis_flag", "isolation_flag", "mcd_flag"],
    )
    out = ol.outlier_summary(seasons, uni, multi).toPandas().set_index("season_id").sort_index()
    assert set(out.team_id) == {"a"}
    assert list(out.methods.loc["2015-2016"]) == ["ttl_gls_univariate"]
    assert list(out.methods.loc["2016-2017"]) == ["ttl_gls_ag_univariate"]
    assert list(out.methods.loc["2017-2018"]) == ["multivariate"]
    assert list(out.methods.loc["2018-2019"]) == []
    assert out.outlier_seasons.iloc[0] == 3 and out.outlier_pct.iloc[0] == 75.0
    a = pd.DataFrame([r for r in rows if r[0] == "a"], columns=["t", "s", "ttl_gls", "ttl_gls_ag", "avg_poss"])
    cvs = {m: a[m].std() / a[m].mean() for m in ("ttl_gls", "ttl_gls_ag") if a[m].std() > 0}
    assert abs(out.consistency_score.iloc[0] - max(0.0, 1 - np.mean(list(cvs.values())))) < 1e-9
    assert out.most_volatile_metric.iloc[0] == max(cvs, key=cvs.get)
