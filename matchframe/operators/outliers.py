"""Multivariate outliers among a team's seasons, and the per-team outlier summary.

Each team's seasons are scored together: Mahalanobis distance under the sample covariance, an
isolation forest (Liu, Ting and Zhou, 2008) and the minimum covariance determinant (Rousseeuw and
Van Driessen, 1999). A group is one team's seasons, so its size is bounded by the number of
seasons, whatever the size of the data; all teams run in parallel in one ``applyInPandas`` pass.

Covariance-based flags need at least 7 seasons and a full-rank covariance: with five metrics the
sample covariance is singular below 6 rows and makes every distance equal at 6. The isolation
forest needs 4 seasons. Seeds are derived from the team id, so results do not depend on how rows
are partitioned.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MULTIVARIATE_METRICS = ("ttl_gls", "ttl_gls_ag", "ttl_xg", "avg_poss", "clean_sheets")
CONSISTENCY_METRICS = ("ttl_gls", "ttl_gls_ag", "avg_poss")
FLAG_SHARE = 0.2
MIN_SEASONS = 4
MIN_COVARIANCE_SEASONS = 7
SUMMARY_MIN_SEASONS = 3
SEED = 42
TREES = 100
MAX_SAMPLES = 256
MCD_STARTS = 30


def _team_rng(team_id: str, seed: int) -> np.random.Generator:
    return np.random.default_rng([seed, zlib.crc32(str(team_id).encode("utf-8"))])


def mahalanobis_distances(x: np.ndarray) -> np.ndarray | None:
    """Distances to the mean under the inverse sample covariance; None when it is singular."""
    cov = np.cov(x.T)
    if np.linalg.matrix_rank(cov) < x.shape[1]:
        return None
    diff = x - x.mean(axis=0)
    return np.sqrt(np.einsum("ij,jk,ik->i", diff, np.linalg.inv(cov), diff))


def _avg_path(n: float) -> float:
    """Average path length of an unsuccessful binary-search-tree search among n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (np.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def isolation_scores(x: np.ndarray, rng: np.random.Generator, trees: int = TREES, max_samples: int = MAX_SAMPLES):
    """Anomaly score 2 ** (-mean path length / c(psi)) per row; higher is more anomalous."""
    n, p = x.shape
    psi = min(max_samples, n)
    limit = int(np.ceil(np.log2(max(psi, 2))))
    depth_sum = np.zeros(n)
    for _ in range(trees):
        sample = x[rng.choice(n, size=psi, replace=False)]
        # grow one tree as nested (feature, split, left, right) tuples, leaves hold their size
        def grow(rows, depth):
            if depth >= limit or len(rows) <= 1:
                return ("leaf", len(rows))
            q = int(rng.integers(p))
            lo, hi = rows[:, q].min(), rows[:, q].max()
            if lo == hi:
                return ("leaf", len(rows))
            s = rng.uniform(lo, hi)
            return (q, s, grow(rows[rows[:, q] < s], depth + 1), grow(rows[rows[:, q] >= s], depth + 1))

        tree = grow(sample, 0)
        for i in range(n):
            node, depth = tree, 0
            while node[0] != "leaf":
                node = node[2] if x[i, node[0]] < node[1] else node[3]
                depth += 1
            depth_sum[i] += depth + _avg_path(node[1])
    return 2.0 ** (-(depth_sum / trees) / _avg_path(psi))


def mcd_distances(x: np.ndarray, rng: np.random.Generator, starts: int = MCD_STARTS, max_steps: int = 30):
    """Robust distances under the minimum-covariance-determinant estimate (FastMCD C-steps from
    random (p + 1)-subsets, h = (n + p + 1) // 2). None when every candidate is singular."""
    n, p = x.shape
    h = (n + p + 1) // 2
    best = None
    for _ in range(starts):
        idx = rng.choice(n, size=p + 1, replace=False)
        mu, cov = x[idx].mean(axis=0), np.cov(x[idx].T)
        # enlarge a singular start subset at random until its covariance is regular
        extra = [i for i in rng.permutation(n) if i not in set(idx)]
        while np.linalg.matrix_rank(cov) < p and extra:
            idx = np.append(idx, extra.pop())
            mu, cov = x[idx].mean(axis=0), np.cov(x[idx].T)
        if np.linalg.matrix_rank(cov) < p:
            continue
        det = np.linalg.det(cov)
        for _ in range(max_steps):
            diff = x - mu
            d = np.einsum("ij,jk,ik->i", diff, np.linalg.inv(cov), diff)
            keep = np.argsort(d, kind="stable")[:h]
            mu2, cov2 = x[keep].mean(axis=0), np.cov(x[keep].T)
            if np.linalg.matrix_rank(cov2) < p:
                break
            det2 = np.linalg.det(cov2)
            if det2 >= det - 1e-12 * abs(det):
                mu, cov, det = mu2, cov2, det2
                break
            mu, cov, det = mu2, cov2, det2
        if best is None or det < best[0]:
            best = (det, mu, cov)
    if best is None or best[0] <= 0:
        return None
    _, mu, cov = best
    diff = x - mu
    return np.sqrt(np.einsum("ij,jk,ik->i", diff, np.linalg.inv(cov), diff))


def _above_percentile(values: np.ndarray, share: float) -> np.ndarray:
    return values > np.percentile(values, 100.0 * (1.0 - share))


MULTIVARIATE_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.StringType()),
        T.StructField("season_id", T.StringType()),
        T.StructField("seasons", T.IntegerType()),
        T.StructField("mahalanobis", T.DoubleType()),
        T.StructField("mahalanobis_flag", T.BooleanType()),
        T.StructField("isolation_score", T.DoubleType()),
        T.StructField("isolation_flag", T.BooleanType()),
        T.StructField("mcd_distance", T.DoubleType()),
        T.StructField("mcd_flag", T.BooleanType()),
    ]
)


def _score_team(metrics, share, seed):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("season_id").reset_index(drop=True)
        n = len(pdf)
        x = pdf[list(metrics)].astype(float).fillna(0.0).to_numpy()
        none = np.full(n, np.nan)
        no = np.zeros(n, dtype=bool)
        maha, maha_flag = none, no
        iso, iso_flag = none, no
        mcd, mcd_flag = none, no
        if n >= MIN_SEASONS:
            rng = _team_rng(pdf["team_id"].iloc[0], seed)
            iso = isolation_scores(x, rng)
            iso_flag = _above_percentile(iso, share)
            if n >= MIN_COVARIANCE_SEASONS:
                d = mahalanobis_distances(x)
                if d is not None:
                    maha, maha_flag = d, _above_percentile(d, share)
                r = mcd_distances(x, rng)
                if r is not None:
                    mcd, mcd_flag = r, _above_percentile(r, share)
        return pd.DataFrame(
            {
                "team_id": pdf["team_id"],
                "season_id": pdf["season_id"],
                "seasons": np.full(n, n, dtype="int32"),
                "mahalanobis": maha,
                "mahalanobis_flag": maha_flag,
                "isolation_score": iso,
                "isolation_flag": iso_flag,
                "mcd_distance": mcd,
                "mcd_flag": mcd_flag,
            }
        )

    return run


def multivariate_outliers(seasons: DataFrame, metrics=MULTIVARIATE_METRICS, share: float = FLAG_SHARE, seed: int = SEED) -> DataFrame:
    """Per team season: Mahalanobis distance, isolation score and MCD distance with their flags
    (each method flags the seasons above its ``1 - share`` percentile within the team)."""
    present = [m for m in metrics if m in seasons.columns]
    cols = seasons.select("team_id", "season_id", *[F.col(m).cast("double").alias(m) for m in present])
    return cols.groupBy("team_id").applyInPandas(_score_team(present, share, seed), MULTIVARIATE_SCHEMA)


def outlier_summary(seasons: DataFrame, univariate: DataFrame, multivariate: DataFrame, min_seasons: int = SUMMARY_MIN_SEASONS) -> DataFrame:
    """Per team season: the methods that flagged it (``<metric>_univariate`` and ``multivariate``
    for any multivariate method), plus per team the seasons analysed, outlier seasons and share,
    a consistency score max(0, 1 - mean coefficient of variation) over goals, goals against and
    possession, and the metric with the largest coefficient of variation (constant metrics and
    zero means are left out; ``N/A`` when none remains)."""
    counts = seasons.groupBy("team_id").agg(F.count(F.lit(1)).alias("seasons"))
    base = seasons.select("team_id", "season_id").join(counts, "team_id").filter(F.col("seasons") >= min_seasons)
    uni = (
        univariate.filter("is_outlier")
        .groupBy("team_id", "season_id")
        .agg(F.collect_set(F.concat(F.col("metric"), F.lit("_univariate"))).alias("_uni"))
    )
    multi = multivariate.filter(F.col("mahalanobis_flag") | F.col("isolation_flag") | F.col("mcd_flag")).select(
        "team_id", "season_id", F.lit(True).alias("_multi")
    )
    j = base.join(uni, ["team_id", "season_id"], "left").join(multi, ["team_id", "season_id"], "left")
    methods = F.array_sort(
        F.concat(
            F.coalesce("_uni", F.array().cast("array<string>")),
            F.when(F.col("_multi"), F.array(F.lit("multivariate"))).otherwise(F.array().cast("array<string>")),
        )
    )
    per_season = j.select("team_id", "season_id", "seasons", methods.alias("methods")).withColumn(
        "is_outlier", F.size("methods") > 0
    )
    cv_rows = seasons.select(
        "team_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in CONSISTENCY_METRICS])
        ).alias("_m"),
    ).select("team_id", "_m.metric", "_m.value")
    cv = cv_rows.groupBy("team_id", "metric").agg(F.stddev_samp("value").alias("_sd"), F.avg("value").alias("_mu"))
    cv = cv.filter((F.col("_sd") > 0) & (F.col("_mu") != 0)).withColumn("cv", F.col("_sd") / F.col("_mu"))
    team_cv = cv.groupBy("team_id").agg(
        F.avg("cv").alias("_mean_cv"), F.max_by("metric", F.struct("cv", F.col("metric"))).alias("_volatile")
    )
    team = per_season.groupBy("team_id").agg(F.count_if("is_outlier").alias("outlier_seasons"))
    team = team.join(team_cv, "team_id", "left").select(
        "team_id",
        "outlier_seasons",
        F.greatest(F.lit(0.0), 1.0 - F.coalesce("_mean_cv", F.lit(0.0))).alias("consistency_score"),
        F.coalesce("_volatile", F.lit("N/A")).alias("most_volatile_metric"),
    )
    out = per_season.join(team, "team_id")
    return out.select(
        "team_id",
        "season_id",
        "methods",
        "is_outlier",
        "seasons",
        "outlier_seasons",
        (100.0 * F.col("outlier_seasons") / F.col("seasons")).alias("outlier_pct"),
        "consistency_score",
        "most_volatile_metric",
    )
