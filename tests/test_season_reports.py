"""Season reports per team, and model comparisons, against NumPy on small made-up tables."""

import itertools

import numpy as np
import pandas as pd
import pytest

from matchframe.operators import baselines as bl
from matchframe.operators import season_reports as sr

METRICS = sorted({*sr.ATTACK_METRICS, *sr.DEFENCE_METRICS, *sr.CONSISTENCY_METRICS, *itertools.chain(*sr.STYLE_INDICES.values())})


@pytest.fixture(scope="module")
def panel():
    """Teams with two to seven seasons; team ``same`` never changes."""
    pick, rows = np.random.default_rng(4), []
    for team, seasons in {"a": 7, "b": 6, "c": 4, "d": 3, "e": 2, "same": 6}.items():
        fixed = pick.integers(20, 80, len(METRICS))
        for k in range(seasons):
            values = fixed if team == "same" else pick.integers(20, 80, len(METRICS))
            rows.append({"league": "L", "season_id": f"{2010 + k}-{2011 + k}", "team_id": team, **dict(zip(METRICS, map(float, values), strict=True))})
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def seasons(spark, panel):
    return spark.createDataFrame(panel.sample(frac=1, random_state=1)).repartition(3)


def near(value):
    return None if value is None or np.isnan(value) else pytest.approx(value, rel=1e-9, abs=1e-9)


def test_correlations(seasons, panel):
    matrix = sr.team_correlation_matrix(seasons)
    got = {(r.team_id, r.metric_a, r.metric_b): r.r for r in matrix.collect()}
    teams = {team: own for team, own in panel.groupby("team_id") if len(own) >= 3}
    pairs = list(itertools.combinations(sr.ATTACK_METRICS + sr.DEFENCE_METRICS, 2))
    assert len(got) == len(teams) * len(pairs)
    for team, own in teams.items():
        for a, b in pairs:
            assert got[team, a, b] == (None if team == "same" else near(np.corrcoef(own[a], own[b])[0, 1]))
    for r in sr.strongest_correlations(matrix).collect():
        metrics = sr.ATTACK_METRICS if r.group == "attack" else sr.DEFENCE_METRICS
        assert abs(r.r) == near(max(abs(got[r.team_id, a, b]) for a, b in itertools.combinations(metrics, 2)))


def test_volatility(seasons, panel):
    got = {(r.team_id, r.season_id): r for r in sr.season_volatility(seasons, baseline=50.0).collect()}
    for team, own in panel.groupby("team_id"):
        goals = own.sort_values("season_id").set_index("season_id").ttl_gls
        middle = goals.rolling(3, center=True).mean() if len(goals) >= 4 else goals * np.nan
        columns = {"rolling_std": goals.rolling(2).std(), "change": goals.diff(), "cumulative_excess": (goals - 50).cumsum(), "centred_mean": middle}
        assert sum(key[0] == team for key in got) == (len(goals) if len(goals) >= 3 else 0)
        for season in goals.index if len(goals) >= 3 else ():
            for name, values in columns.items():
                assert got[team, season][name] == near(values[season])


def test_style_indices(seasons, panel):
    got = {(r.team_id, r.season_id, r["index"]): (r.score, r.metrics) for r in sr.style_indices(seasons).collect()}
    assert "same" not in {team for team, _, _ in got}
    for team, own in panel[panel.team_id != "same"].groupby("team_id"):
        for index, metrics in sr.STYLE_INDICES.items():
            values = own.set_index("season_id")[[m for m in metrics if own[m].nunique() > 1]]
            scores = ((values - values.min()) / (values.max() - values.min())).mean(axis=1)
            assert {s: got[team, s, index] for s in scores.index} == {s: (near(v), values.shape[1]) for s, v in scores.items()}


def test_consistency_and_trends(seasons, panel):
    got = {(r.team_id, r.metric): r for r in sr.consistency_metrics(seasons).collect()}
    trends = {r.team_id: r for r in sr.team_trend_summary(seasons).collect()}
    assert {team for team, _ in got} == {"a", "b", "c", "same"} and len(trends) == 6
    slope = lambda values: np.polyfit(np.arange(len(values)), values, 1)[0]
    for team, own in panel.sort_values("season_id").groupby("team_id"):
        goals = own.ttl_gls
        if len(own) >= 4:
            for metric in sr.CONSISTENCY_METRICS:
                v, r = own[metric].to_numpy(), got[team, metric]
                change = np.abs(np.diff(v))
                expected = (v.std(ddof=1) / v.mean(), v.min() / v.max(), change.mean(), change.max(), slope(v))
                assert (r.cv, r.min_max_ratio, r.mean_abs_change, r.max_abs_change, r.slope) == tuple(map(near, expected))
        spread = goals.std(ddof=1)
        score = 0 if len(own) == 2 or spread == 0 else max(0, 1 - spread / goals.mean())
        trend = [0, 0, 0] if len(own) == 2 else [slope(goals), -slope(own.ttl_gls_ag), slope(own.avg_poss)]
        r = trends[team]
        assert (r.attack_trend, r.defence_trend, r.possession_trend, r.consistency_score) == tuple(map(near, [*trend, score]))


def test_competitiveness_joins_rankings_and_scores(seasons):
    ranks = sr.season_rankings(seasons).toPandas().groupby("team_id").percentile.mean()
    scores = sr.versus_league(seasons).toPandas().groupby("team_id").z.mean()
    for r in sr.competitiveness(seasons).collect():
        assert r.mean_percentile == near(ranks[r.team_id])
        assert r.strength_score == near(np.clip((scores[r.team_id] + 2) / 4 * 100, 0, 100))


def test_structural_change(seasons, panel):
    got = {(r.team_id, r.metric): r for r in sr.structural_change(seasons).collect()}
    assert {team for team, _ in got} == {"a", "b", "same"}
    for (team, metric), r in got.items():
        v = panel[panel.team_id == team].sort_values("season_id")[metric].to_numpy()
        one, two = v[: len(v) // 2], v[len(v) // 2 :]
        assert (r.mean_before, r.mean_after) == (near(one.mean()), near(two.mean()))
        if team == "same":
            assert r.t_stat is None and r.p_value is None and not r.significant
            continue
        free = len(v) - 2
        pooled = (one.var(ddof=1) * (len(one) - 1) + two.var(ddof=1) * (len(two) - 1)) / free
        t = (two.mean() - one.mean()) / np.sqrt(pooled * (1 / len(one) + 1 / len(two)))
        # Student's density, summed over a fine grid between -|t| and |t|
        x = np.linspace(-60, 60, 1_200_001)
        density = (1 + x**2 / free) ** (-(free + 1) / 2)
        p = density[np.abs(x) >= abs(t)].sum() / density.sum()
        assert r.t_stat == near(t) and r.p_value == pytest.approx(p, abs=2e-3)
        assert r.change_point == np.abs(np.cumsum(v - v.mean())).round(9).argmax() + 1


def test_models_are_ranked_by_accuracy(spark):
    rows = [("L", "elo", 0.4), ("L", "b", 0.5), ("L", "a", 0.5), ("M", "a", 0.3), ("M", "elo", 0.0)]
    got = {(r.league, r.model): (r["rank"], r.gain_over_baseline_pct) for r in bl.model_comparison(spark.createDataFrame(rows, "league string, model string, accuracy double")).collect()}
    assert got == {("L", "a"): (1, near(25.0)), ("L", "b"): (2, near(25.0)), ("L", "elo"): (3, 0.0), ("M", "a"): (1, None), ("M", "elo"): (2, None)}
