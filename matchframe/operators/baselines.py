"""Baseline models and their evaluation: time split, Poisson strengths, Elo probabilities, metrics.

These are the reference points any trained model is compared with. All of them are plain
aggregates, joins and column arithmetic, so they stay inside whole-stage code generation:

* ``league_positions`` numbers each league's played matches in kick-off order without putting a
  league in one task: a per-(league, day) count is ranked first (small: one row per match day),
  then matches are numbered within their day.
* Poisson score probabilities are native array expressions (``sequence``/``aggregate``), not UDFs.
* The classification report is one aggregation per league whose counters are unpivoted into the
  three class rows with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.sweeps import ELO_HOME_ADVANTAGE, ELO_INITIAL, elo_sweep

TRAIN_SHARE = 0.9
MAX_GOALS = 10
CLASSES = ("H", "D", "A")
DRAW_WEIGHT = 0.1
PROBABILITY_FLOOR = 0.01
LOG_LOSS_FLOOR = 1e-15


def league_positions(played: DataFrame, key: str = "league") -> DataFrame:
    """Add ``position``: 1-based rank of each match in its league by (date_game, match_id)."""
    days = played.groupBy(key, "date_game").agg(F.count(F.lit(1)).alias("_day_n"))
    days = days.withColumn(
        "_before",
        F.coalesce(
            F.sum("_day_n").over(Window.partitionBy(key).orderBy("date_game").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_day_n")
    within = Window.partitionBy(key, "date_game").orderBy("match_id")
    return (
        played.join(days, [key, "date_game"])
        .withColumn("position", (F.col("_before") + F.row_number().over(within)).cast("long"))
        .drop("_before")
    )


def data_split(played: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Time-ordered split per league: the first floor(share x n) matches train, the rest test."""
    sizes = played.groupBy("league").agg(F.count(F.lit(1)).alias("_n"))
    ranked = league_positions(played).join(sizes, "league")
    cut = F.floor(F.col("_n") * F.lit(train_share))
    return ranked.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test")).drop("_n")


RANDOM_TRAIN_SHARE = 0.8
RANDOM_SEED = 42


def random_split(played: DataFrame, train_share: float = RANDOM_TRAIN_SHARE, seed: int = RANDOM_SEED) -> DataFrame:
    """Seeded random split: a match trains when a hash of its id and the seed falls below the
    share. The hash depends only on the match id, so the split does not change with partitioning
    or with other rows."""
    u = (F.pmod(F.xxhash64(F.col("match_id"), F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0)
    return played.withColumn("split", F.when(u < train_share, "train").otherwise("test"))


def poisson_strengths(train: DataFrame) -> DataFrame:
    """League goal rate ``mu``, home advantage ``adv`` and each team's attack and defence strength."""
    league = train.groupBy("league").agg(
        (F.sum(F.col("home_goals") + F.col("away_goals")) / (2.0 * F.count(F.lit(1)))).alias("mu"),
        (F.avg("home_goals") - F.avg("away_goals")).alias("adv"),
    )
    sides = train.select(
        "league", F.col("home_team_id").alias("team_id"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga")
    ).unionByName(
        train.select(
            "league",
            F.col("away_team_id").alias("team_id"),
            F.col("away_goals").alias("gf"),
            F.col("home_goals").alias("ga"),
        )
    )
    teams = sides.groupBy("league", "team_id").agg(F.avg("gf").alias("_gf"), F.avg("ga").alias("_ga"))
    return teams.join(league, "league").select(
        "league",
        "team_id",
        "mu",
        "adv",
        (F.col("_gf") / F.col("mu")).alias("attack"),
        (F.col("_ga") / F.col("mu")).alias("defence"),
    )


def _poisson_pmf(lam: Column, max_goals: int) -> Column:
    ks = F.sequence(F.lit(0), F.lit(max_goals))
    return F.transform(ks, lambda k: F.exp(-lam) * F.pow(lam, k) / F.factorial(k).cast("double"))


def outcome_probabilities(lambda_home: Column, lambda_away: Column, max_goals: int = MAX_GOALS):
    """(p_home, p_draw, p_away) from independent Poisson scores 0..max_goals, not renormalised."""
    ph = _poisson_pmf(lambda_home, max_goals)
    pa = _poisson_pmf(lambda_away, max_goals)
    ks = F.sequence(F.lit(0), F.lit(max_goals))

    def below(arr, i):
        return F.aggregate(F.slice(arr, 1, F.greatest(i, F.lit(1))), F.lit(0.0), lambda a, x: a + x) * F.when(
            i > 0, 1.0
        ).otherwise(0.0)

    p_home = F.aggregate(ks, F.lit(0.0), lambda acc, i: acc + F.element_at(ph, i + 1) * below(pa, i))
    p_away = F.aggregate(ks, F.lit(0.0), lambda acc, i: acc + F.element_at(pa, i + 1) * below(ph, i))
    p_draw = F.aggregate(ks, F.lit(0.0), lambda acc, i: acc + F.element_at(ph, i + 1) * F.element_at(pa, i + 1))
    return p_home, p_draw, p_away


def poisson_outcomes(test: DataFrame, strengths: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Expected goals and result probabilities per test match; unseen teams have strength 1."""
    league = strengths.select("league", "mu", "adv").distinct()
    teams = strengths.select("league", "team_id", "attack", "defence")
    home = teams.select(
        "league", F.col("team_id").alias("home_team_id"), F.col("attack").alias("_ha"), F.col("defence").alias("_hd")
    )
    away = teams.select(
        "league", F.col("team_id").alias("away_team_id"), F.col("attack").alias("_aa"), F.col("defence").alias("_ad")
    )
    j = (
        test.join(league, "league", "left")
        .join(home, ["league", "home_team_id"], "left")
        .join(away, ["league", "away_team_id"], "left")
    )
    one = F.lit(1.0)
    lh = (F.col("mu") + F.col("adv")) * F.coalesce("_ha", one) * F.coalesce("_ad", one)
    la = F.col("mu") * F.coalesce("_aa", one) * F.coalesce("_hd", one)
    j = j.withColumn("lambda_home", lh).withColumn("lambda_away", la)
    p_home, p_draw, p_away = outcome_probabilities(F.col("lambda_home"), F.col("lambda_away"), max_goals)
    return j.withColumn("p_home", p_home).withColumn("p_draw", p_draw).withColumn("p_away", p_away).drop(
        "mu", "adv", "_ha", "_hd", "_aa", "_ad"
    )


def frozen_ratings(train: DataFrame) -> DataFrame:
    """Each team's Elo rating after its last training match (league, team_id, rating)."""
    sweep = elo_sweep(train)
    joined = train.select("match_id", "date_game", "home_team_id", "away_team_id").join(
        sweep.select(F.col("pool").alias("league"), "match_id", "home_elo_after", "away_elo_after"), "match_id"
    )
    long = joined.select(
        "league", "date_game", "match_id", F.col("home_team_id").alias("team_id"), F.col("home_elo_after").alias("r")
    ).unionByName(
        joined.select(
            "league", "date_game", "match_id", F.col("away_team_id").alias("team_id"), F.col("away_elo_after").alias("r")
        )
    )
    return long.groupBy("league", "team_id").agg(F.max_by("r", F.struct("date_game", "match_id")).alias("rating"))


def elo_predict(
    test: DataFrame,
    ratings: DataFrame,
    home_advantage: float = ELO_HOME_ADVANTAGE,
    initial: float = ELO_INITIAL,
    draw_weight: float = DRAW_WEIGHT,
    floor: float = PROBABILITY_FLOOR,
) -> DataFrame:
    """Outcome probabilities from frozen ratings: (max(E, floor), draw_weight, max(1 - E, floor))
    normalised; H if strictly largest, else A if above the draw, else D."""
    home = ratings.select("league", F.col("team_id").alias("home_team_id"), F.col("rating").alias("_rh"))
    away = ratings.select("league", F.col("team_id").alias("away_team_id"), F.col("rating").alias("_ra"))
    j = test.join(home, ["league", "home_team_id"], "left").join(away, ["league", "away_team_id"], "left")
    rh = F.coalesce("_rh", F.lit(initial))
    ra = F.coalesce("_ra", F.lit(initial))
    e = 1.0 / (1.0 + F.pow(F.lit(10.0), (ra - rh - home_advantage) / 400.0))
    h = F.greatest(e, F.lit(floor))
    a = F.greatest(1.0 - e, F.lit(floor))
    total = h + a + draw_weight
    j = (
        j.withColumn("p_home", h / total)
        .withColumn("p_draw", F.lit(draw_weight) / total)
        .withColumn("p_away", a / total)
        .drop("_rh", "_ra")
    )
    pred = (
        F.when((F.col("p_home") > F.col("p_draw")) & (F.col("p_home") > F.col("p_away")), "H")
        .when(F.col("p_away") > F.col("p_draw"), "A")
        .otherwise("D")
    )
    return j.withColumn("prediction", pred)


def classification_report(scored: DataFrame, truth: str = "result", predicted: str = "prediction", keys=("league",)) -> DataFrame:
    """Per key and class: support, predicted, correct, precision, recall, F1 and the key's accuracy."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(F.col(truth) == F.col(predicted)).alias("_hits")]
    for c in CLASSES:
        aggs += [
            F.count_if(F.col(truth) == c).alias(f"_s_{c}"),
            F.count_if(F.col(predicted) == c).alias(f"_p_{c}"),
            F.count_if((F.col(truth) == c) & (F.col(predicted) == c)).alias(f"_c_{c}"),
        ]
    per = scored.groupBy(*keys).agg(*aggs)
    stack = "stack(3, " + ", ".join(f"'{c}', _s_{c}, _p_{c}, _c_{c}" for c in CLASSES) + ") AS (class, support, predicted, correct)"
    rows = per.select(*keys, "_n", "_hits", F.expr(stack))
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(0.0)
    rows = rows.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    return rows.select(
        *keys,
        "class",
        "support",
        "predicted",
        "correct",
        "precision",
        "recall",
        f1.alias("f1"),
        (F.col("_hits") / F.col("_n")).alias("accuracy"),
    )


def confusion_counts(scored: DataFrame, truth: str = "result", predicted: str = "prediction", keys=("league",)) -> DataFrame:
    """Counts of each (actual, predicted) pair per key."""
    return scored.groupBy(*keys, F.col(truth).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("matches")
    )


def loss_metrics(scored: DataFrame, floor: float = LOG_LOSS_FLOOR, keys=("league",)) -> DataFrame:
    """MAE and RMSE of expected goals per side and the log loss of the result probabilities."""
    p_true = F.when(F.col("result") == "H", F.col("p_home")).when(F.col("result") == "D", F.col("p_draw")).otherwise(
        F.col("p_away")
    )
    eh = F.col("lambda_home") - F.col("home_goals")
    ea = F.col("lambda_away") - F.col("away_goals")
    return scored.groupBy(*keys).agg(
        F.avg(F.abs(eh)).alias("mae_home"),
        F.sqrt(F.avg(eh * eh)).alias("rmse_home"),
        F.avg(F.abs(ea)).alias("mae_away"),
        F.sqrt(F.avg(ea * ea)).alias("rmse_away"),
        F.avg(-F.log(F.greatest(p_true, F.lit(floor)))).alias("log_loss"),
    )


def most_likely_result(p_home: Column, p_draw: Column, p_away: Column) -> Column:
    """H, D or A with the largest probability; ties go to H, then D."""
    return F.when((p_home >= p_draw) & (p_home >= p_away), "H").when(p_draw >= p_away, "D").otherwise("A")


def reconcile_scoreline(predicted: Column, lambda_home: Column, lambda_away: Column, top_probability: Column):
    """Consistent (home_goals, away_goals, confidence) for a predicted result and expected goals.

    Goals are rounded half to even with a floor of 0; a predicted winner not ahead gets the other
    side's goals plus one; a draw gives both max(1, (h + a) div 2). Confidence is high from 0.65,
    medium from 0.45, else low.
    """
    h = F.greatest(F.bround(lambda_home, 0), F.lit(0.0)).cast("int")
    a = F.greatest(F.bround(lambda_away, 0), F.lit(0.0)).cast("int")
    draw = F.greatest(F.lit(1), F.floor((h + a) / 2).cast("int"))
    home_goals = F.when(predicted == "D", draw).when((predicted == "H") & (h <= a), a + 1).otherwise(h)
    away_goals = F.when(predicted == "D", draw).when((predicted == "A") & (a <= h), h + 1).otherwise(a)
    confidence = F.when(top_probability >= 0.65, "high").when(top_probability >= 0.45, "medium").otherwise("low")
    return home_goals.cast("int"), away_goals.cast("int"), confidence


def model_comparison(accuracies: DataFrame, baseline: str = "elo") -> DataFrame:
    """Rank models per league by accuracy; report the best model's percent gain over ``baseline``."""
    w = Window.partitionBy("league").orderBy(F.desc("accuracy"), F.asc("model"))
    ranked = accuracies.withColumn("rank", F.row_number().over(w).cast("int"))
    base = accuracies.filter(F.col("model") == baseline).select("league", F.col("accuracy").alias("_base"))
    out = ranked.join(base, "league", "left")
    gain = F.when(F.col("_base") > 0, (F.col("accuracy") - F.col("_base")) / F.col("_base") * 100.0)
    return out.withColumn("gain_over_baseline_pct", gain).drop("_base")
