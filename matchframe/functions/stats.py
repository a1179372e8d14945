"""Statistical column expressions that are safe under ANSI mode.

``corr`` raises on a constant column under ANSI mode, so correlations are built from covariance and
standard deviations with an explicit zero check. Skewness and kurtosis are corrected from Spark's
population moments to the sample-size-corrected forms (adjusted Fisher-Pearson skewness and
bias-corrected excess kurtosis).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_corr(cov, sx, sy) -> Column:
    """Pearson r from sample covariance and sample standard deviations; null when either side is
    constant or undefined."""
    cov, sx, sy = _c(cov), _c(sx), _c(sy)
    return F.when((sx > 0) & (sy > 0), cov / (sx * sy))


def sample_skewness(g1, n, sd_pop) -> Column:
    """G1 = g1 * sqrt(n (n - 1)) / (n - 2); null below 3 values or with zero spread."""
    g1, n, sd = _c(g1), _c(n), _c(sd_pop)
    return F.when((n >= 3) & (sd > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def excess_kurtosis(g2, n, sd_pop) -> Column:
    """G2 = ((n + 1) g2 + 6) (n - 1) / ((n - 2) (n - 3)); null below 4 values or zero spread."""
    g2, n, sd = _c(g2), _c(n), _c(sd_pop)
    return F.when((n >= 4) & (sd > 0), ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def student_t_two_sided_p(t, df) -> Column:
    """Two-sided p-value of Student's t with integer degrees of freedom.

    Uses the finite series for P(|T| < t) with theta = atan(|t| / sqrt(df)) (Abramowitz and Stegun,
    26.7.3 and 26.7.4), evaluated with ``aggregate`` over a sequence, so it stays a native
    expression. Null when t or df is null or df < 1.
    """
    t, df = _c(t), _c(df).cast("int")
    theta = F.atan(F.abs(t) / F.sqrt(df.cast("double")))
    c2 = F.pow(F.cos(theta), 2)

    def terms(m):
        return F.filter(F.sequence(F.lit(1), F.greatest(m, F.lit(1))), lambda k: k <= m)

    def series(m, first, ratio):
        init = F.struct(first.alias("term"), first.alias("s"))
        return F.aggregate(
            terms(m),
            init,
            lambda acc, k: F.struct(
                (acc["term"] * ratio(k) * c2).alias("term"), (acc["s"] + acc["term"] * ratio(k) * c2).alias("s")
            ),
            lambda acc: acc["s"],
        )

    even_sum = series(((df - 2) / 2).cast("int"), F.lit(1.0), lambda k: (2 * k - 1) / (2.0 * k))
    odd_sum = F.when(df > 1, series(((df - 3) / 2).cast("int"), F.cos(theta), lambda k: (2.0 * k) / (2 * k + 1))).otherwise(
        0.0
    )
    inside = F.when(df % 2 == 0, F.sin(theta) * even_sum).otherwise(
        2.0 / 3.141592653589793 * (theta + F.sin(theta) * odd_sum)
    )
    # greatest() skips nulls, so a missing t must be ruled out first
    return F.when((df >= 1) & t.isNotNull(), F.greatest(F.lit(0.0), 1.0 - inside))
