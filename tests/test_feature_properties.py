"""Properties of the pre-match features: no leakage of a match's own or later results, zero-sum
Elo updates, and results that do not depend on how the input is partitioned."""

import numpy as np
from pyspark.sql import functions as F

from matchframe.operators import features as feat
from matchframe.operators.prepare import latest_fixtures, played_matches
from matchframe.sources import tables

TARGETS = ["home_goals", "away_goals", "result"]


def _played(spark, data_dir):
    return played_matches(latest_fixtures(tables.fixtures(spark, data_dir)))


def _sorted(pdf):
    return pdf.sort_values("match_id").reset_index(drop=True)


def test_changing_a_result_leaves_its_own_and_earlier_features(spark, small_dir):
    played = _played(spark, small_dir).cache()
    league = played.groupBy("league").count().orderBy(F.desc("count")).first()["league"]
    pick = (
        played.filter(F.col("league") == league)
        .orderBy("date_game", "match_id")
        .select("match_id", "date_game", "home_goals", "away_goals")
        .collect()
    )
    target = pick[len(pick) // 2]
    flipped = played.withColumn(
        "home_goals", F.when(F.col("match_id") == target.match_id, F.col("away_goals") + 3).otherwise(F.col("home_goals"))
    ).withColumn("result", F.when(F.col("match_id") == target.match_id, F.lit("H")).otherwise(F.col("result")))
    before = (F.col("date_game") < F.lit(target.date_game)) | (
        (F.col("date_game") == F.lit(target.date_game)) & (F.col("match_id") <= F.lit(target.match_id))
    )
    a = feat.feature_table(played).filter((F.col("league") == league) & before).drop(*TARGETS).toPandas()
    b = feat.feature_table(flipped).filter((F.col("league") == league) & before).drop(*TARGETS).toPandas()
    assert len(a) > 10 and len(a) == len(b)
    a, b = _sorted(a), _sorted(b)
    num = [c for c in a.columns if a[c].dtype.kind in "fiu"]
    assert np.allclose(a[num].to_numpy(dtype=float), b[num].to_numpy(dtype=float), equal_nan=True)
    # and the change is visible afterwards: some later match of the two teams sees it
    after = feat.feature_table(flipped).filter((F.col("league") == league) & ~before).drop(*TARGETS).toPandas()
    orig = feat.feature_table(played).filter((F.col("league") == league) & ~before).drop(*TARGETS).toPandas()
    after, orig = _sorted(after), _sorted(orig)
    assert not np.allclose(after[num].to_numpy(dtype=float), orig[num].to_numpy(dtype=float), equal_nan=True)


def test_elo_updates_are_zero_sum(spark, small_dir):
    ratings = feat.elo_ratings(_played(spark, small_dir)).toPandas()
    rating_col = [c for c in ratings.columns if "rating" in c or c == "elo"][0]
    for _, g in ratings.groupby("league"):
        assert abs(g[rating_col].sum() - 1500.0 * len(g)) < 1e-6


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    played = _played(spark, small_dir)
    a = _sorted(feat.feature_table(played).toPandas())
    b = _sorted(feat.feature_table(played.repartition(7, "match_id")).toPandas())
    c = _sorted(feat.feature_table(played.coalesce(1)).toPandas())
    num = [col for col in a.columns if a[col].dtype.kind in "fiu"]
    for other in (b, c):
        assert list(a.match_id) == list(other.match_id)
        assert np.allclose(a[num].to_numpy(dtype=float), other[num].to_numpy(dtype=float), equal_nan=True)
