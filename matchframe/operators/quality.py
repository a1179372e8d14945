"""Data quality and cleaning over team-match statistics and schedules.

Integrity checks are one ``groupBy("match_id")`` with conditional counts; invalid matches leave by
an anti join; profiles are single-pass aggregates unpivoted afterwards, so each report costs one
scan of the table and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.scalars import safe_pct

# Inclusive valid ranges of team-match statistics.
VALID_RANGES = {
    "ttl_gls": (0, 15),
    "ttl_gls_ag": (0, 15),
    "avg_poss": (0, 100),
    "pct_pass_cmp": (0, 100),
    "ttl_xg": (0, 8),
    "ttl_sot": (0, 25),
    "ttl_sh": (0, 50),
    "ttl_yellow_cards": (0, 10),
    "ttl_red_cards": (0, 3),
    "players_count": (8, 15),
}

MATCHDAY_RANGE = (1, 38)


def match_integrity(team_rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match present in the team rows: row count and the four pairing checks.

    bad_count: not exactly 2 rows; bad_sides: sides are not exactly {home, away};
    bad_matchday: the fixture's matchday is outside 1..38 (null or no fixture passes);
    repeated_team: fewer distinct teams than rows.
    """
    lo, hi = MATCHDAY_RANGE
    per_match = team_rows.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("team_id").alias("_teams"),
        F.sort_array(F.collect_set("home_away")).alias("_sides"),
        F.count_if(F.col("home_away").isNull()).alias("_null_sides"),
    )
    md = matches.select("match_id", "matchday")
    out = per_match.join(md, "match_id", "left")
    return out.select(
        "match_id",
        "n_rows",
        (F.col("n_rows") != 2).alias("bad_count"),
        ((F.col("_sides") != F.array(F.lit("away"), F.lit("home"))) | (F.col("_null_sides") > 0)).alias("bad_sides"),
        F.coalesce(~F.col("matchday").between(lo, hi), F.lit(False)).alias("bad_matchday"),
        (F.col("_teams") < F.col("n_rows")).alias("repeated_team"),
    )


def drop_invalid_matches(team_rows: DataFrame, integrity: DataFrame) -> DataFrame:
    """Remove whole matches that fail any integrity check."""
    bad = integrity.filter("bad_count OR bad_sides OR bad_matchday OR repeated_team").select("match_id")
    return team_rows.join(bad, "match_id", "left_anti")


def drop_reasons(integrity: DataFrame) -> DataFrame:
    """One row per dropped match and failed check."""
    checks = ["bad_count", "bad_sides", "bad_matchday", "repeated_team"]
    stacked = integrity.select(
        "match_id",
        F.explode(F.array(*[F.when(F.col(c), F.lit(c)) for c in checks])).alias("reason"),
    )
    return stacked.filter(F.col("reason").isNotNull())


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percent (2 dp) per column, worst first; NaN is not null."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols]
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in cols])
        ).alias("p"),
    ).select("_rows", "p.*")
    w = Window.orderBy(F.desc("null_count"), F.asc("column_name"))
    return stacked.select(
        "column_name",
        "null_count",
        F.round(100.0 * F.col("null_count") / F.col("_rows"), 2).alias("null_pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def range_violations(df: DataFrame, ranges: dict = VALID_RANGES) -> DataFrame:
    """Per column, non-null values outside the inclusive range; nothing is removed."""
    present = [c for c in ranges if c in df.columns]
    counts = df.agg(*[F.count_if(~F.col(c).between(*ranges[c])).alias(c) for c in present])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations")) for c in present])
        ).alias("v")
    ).select("v.*")


def efficiency_metrics(team_rows: DataFrame) -> DataFrame:
    """Shooting, conversion, tackling and passing percentages (0 on a zero divisor), goals per xG
    (1 when xG is 0) and possession relative to 50."""
    xg_perf = (
        F.when(F.col("ttl_gls").isNull() | F.col("ttl_xg").isNull(), F.lit(None).cast("double"))
        .when(F.col("ttl_xg") == 0, F.lit(1.0))
        .otherwise(F.col("ttl_gls") / F.col("ttl_xg"))
    )
    return team_rows.select(
        "match_id",
        "team_id",
        safe_pct("ttl_sot", "ttl_sh").alias("shot_accuracy"),
        safe_pct("ttl_gls", "ttl_sot").alias("conversion"),
        safe_pct("ttl_tkl_won", "ttl_tkl").alias("tackle_success"),
        safe_pct("ttl_pass_cmp", "ttl_pass_att").alias("pass_accuracy"),
        xg_perf.alias("xg_performance"),
        (F.col("avg_poss") - 50.0).alias("poss_vs_50"),
    )


def right_closed_bins(c, edges, labels):
    """``pd.cut`` style right-closed bins: label i covers (edges[i], edges[i+1]]; null outside."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > lo) & (col <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


GOAL_BINS = ((-1, 0, 1, 2, 10), ("0", "1", "2", "3+"))
POSSESSION_BINS = ((0, 40, 60, 100), ("low", "medium", "high"))
PHASE_BINS = ((0, 10, 28, 38), ("early", "middle", "late"))
PERIOD_BINS = ((0, 10, 20, 30, 38), ("1-10", "11-20", "21-30", "31-38"))


def category_bins(team_rows: DataFrame) -> DataFrame:
    return team_rows.select(
        "match_id",
        "team_id",
        right_closed_bins("ttl_gls", *GOAL_BINS).alias("goals_bin"),
        right_closed_bins("avg_poss", *POSSESSION_BINS).alias("poss_bin"),
    )


def opponent_enrich(team_rows: DataFrame) -> DataFrame:
    """Opponent id and goals, result, and goals-against fields copied from the opponent's row.

    Only matches with exactly one home and one away row of different teams take part; the pair is
    found by a self join on match_id and the opposite side.
    """
    per_match = team_rows.groupBy("match_id").agg(
        F.count_if(F.col("home_away") == "home").alias("_h"),
        F.count_if(F.col("home_away") == "away").alias("_a"),
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("team_id").alias("_t"),
    )
    ok = per_match.filter("_h = 1 AND _a = 1 AND _n = 2 AND _t = 2").select("match_id")
    rows = team_rows.join(ok, "match_id", "left_semi").select(
        "match_id", "team_id", "home_away", "ttl_gls", "ttl_sot", "ttl_pk_att"
    )
    opp = rows.select(
        "match_id",
        F.when(F.col("home_away") == "home", "away").otherwise("home").alias("home_away"),
        F.col("team_id").alias("opponent_id"),
        F.col("ttl_gls").alias("opponent_gls"),
        F.col("ttl_sot").alias("sot_ag"),
        F.col("ttl_pk_att").alias("pk_att_ag"),
    )
    j = rows.join(opp, ["match_id", "home_away"])
    result = (
        F.when(F.col("ttl_gls").isNull() | F.col("opponent_gls").isNull(), F.lit(None).cast("string"))
        .when(F.col("ttl_gls") > F.col("opponent_gls"), "Win")
        .when(F.col("ttl_gls") < F.col("opponent_gls"), "Loss")
        .otherwise("Draw")
    )
    return j.select(
        "match_id",
        "team_id",
        "opponent_id",
        "ttl_gls",
        "opponent_gls",
        result.alias("result"),
        F.col("opponent_gls").alias("gls_ag"),
        "sot_ag",
        "pk_att_ag",
        F.when(F.col("opponent_gls") == 0, 1).when(F.col("opponent_gls") > 0, 0).cast("int").alias("clean_sheet"),
    )


def alias_map(aliases: DataFrame) -> DataFrame:
    """alias -> canonical name; several canonical names for one alias resolve to the smallest."""
    return aliases.groupBy("alias").agg(F.min("team_name").alias("canonical_name"))


def normalize_team_names(rows: DataFrame, aliases: DataFrame, name_col: str = "team_name") -> DataFrame:
    """Replace alias spellings with canonical names; unknown names and nulls pass through.

    The alias map is given data and grows with the number of teams, so it joins as a regular
    equi join on the name; Spark broadcasts it only when its measured size is under the
    broadcast threshold.
    """
    m = alias_map(aliases)
    return rows.join(m, rows[name_col] == m["alias"], "left").withColumn(
        "canonical_name", F.coalesce(F.col("canonical_name"), F.col(name_col))
    ).drop("alias")


def known_team_names(fixtures: DataFrame) -> DataFrame:
    return (
        fixtures.select(F.col("home_team").alias("name"), F.col("home_team_id").alias("team_id"))
        .unionByName(fixtures.select(F.col("away_team").alias("name"), F.col("away_team_id").alias("team_id")))
        .distinct()
    )


def resolve_team_id(raw_names: DataFrame, known: DataFrame) -> DataFrame:
    """Team id per raw name: exact name (smallest id); else the smallest id whose known name
    contains the raw name ignoring case; else null.

    The containment step is a theta join, so it only runs for names without an exact match, and
    against the distinct known names. A name meets only the known names that hold the rarest of its
    lower-cased three-letter substrings (grams), so common beginnings such as "FC " bring no crowd
    together; names shorter than three characters fall back to a join on the first character.
    """
    raw = raw_names.select(F.col("raw_name")).distinct()
    exact = known.groupBy(F.col("name").alias("raw_name")).agg(F.min("team_id").alias("team_id"))
    hit = raw.join(exact, "raw_name", "left")
    misses = hit.filter(F.col("team_id").isNull()).select("raw_name")
    names = known.select(F.lower("name").alias("lname"), "team_id").filter(F.col("lname").isNotNull()).distinct()

    def grams(col, n=3):
        return F.expr(
            f"transform(sequence(1, greatest(length({col}) - {n} + 1, 1)), i -> substring({col}, i, {n}))"
        )

    miss = misses.withColumn("_l", F.lower("raw_name"))
    short_miss = miss.filter((F.length("_l") > 0) & (F.length("_l") < 3)).withColumn("_g", F.substring("_l", 1, 1))
    known_g = names.select("lname", "team_id", F.explode(F.array_distinct(grams("lname"))).alias("_g"))
    known_c = names.select("lname", "team_id", F.explode(F.array_distinct(F.split("lname", ""))).alias("_g"))
    # a known name that contains another holds all of its grams, the rarest too
    holders = known_g.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    own = miss.filter(F.length("_l") >= 3).select("raw_name", "_l", F.explode(F.array_distinct(grams("_l"))).alias("_g"))
    own = own.join(holders, "_g", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    long_miss = own.groupBy("raw_name", "_l").agg(F.min(F.struct("_n", "_g"))["_g"].alias("_g"))
    cand = long_miss.join(known_g, "_g").unionByName(short_miss.join(known_c, "_g"))
    contains = (
        cand.filter(F.instr("lname", F.col("_l")) > 0)
        .groupBy("raw_name")
        .agg(F.min("team_id").alias("_cid"))
    )
    out = hit.join(contains, "raw_name", "left")
    return out.select(
        "raw_name",
        F.coalesce("team_id", "_cid").alias("team_id"),
        F.when(F.col("team_id").isNotNull(), "exact").when(F.col("_cid").isNotNull(), "contains").otherwise("none").alias(
            "method"
        ),
    )


def team_dimension(fixtures: DataFrame) -> DataFrame:
    """One name per team id: the most frequent name over all stored rows, ties by smallest name."""
    names = fixtures.select(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("name")).unionByName(
        fixtures.select(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("name"))
    )
    counts = names.groupBy("team_id", "name").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("team_id").agg(
        F.min_by("name", F.struct(-F.col("_n"), F.col("name"))).alias("team_name"),
        F.count("name").alias("n_names"),
    )


def team_universe(fixtures: DataFrame) -> DataFrame:
    return (
        fixtures.select("league", F.col("home_team_id").alias("team_id"))
        .unionByName(fixtures.select("league", F.col("away_team_id").alias("team_id")))
        .distinct()
    )


def key_reconciliation(left_ids: DataFrame, right_ids: DataFrame) -> DataFrame:
    """Match ids in both inputs or in one: one full outer join of the distinct ids."""
    a = left_ids.select("match_id").distinct().withColumn("in_fixtures", F.lit(True))
    b = right_ids.select("match_id").distinct().withColumn("in_stats", F.lit(True))
    j = a.join(b, "match_id", "full_outer")
    f_ = F.coalesce(F.col("in_fixtures"), F.lit(False))
    s_ = F.coalesce(F.col("in_stats"), F.lit(False))
    return j.select(
        "match_id",
        f_.alias("in_fixtures"),
        s_.alias("in_stats"),
        F.when(f_ & s_, "both").when(f_, "fixtures_only").otherwise("stats_only").alias("status"),
    )


def usable_matchday_fixes(fixes: DataFrame) -> DataFrame:
    """Per match the latest correction whose trimmed text is an integer (ties: the larger value)."""
    val = F.expr("try_cast(trim(wk) AS INT)")
    usable = fixes.withColumn("_wk", F.when(F.trim("wk").rlike(r"^[+-]?\d+$"), val)).filter(F.col("_wk").isNotNull())
    return usable.groupBy("match_id").agg(F.max_by("_wk", F.struct("reported_at", "_wk")).alias("fix"))


def backfill_matchday(matches: DataFrame, fixes: DataFrame) -> DataFrame:
    """Overwrite matchday from the correction feed where it holds a valid integer."""
    best = usable_matchday_fixes(fixes)
    j = matches.select("match_id", "matchday").join(best, "match_id", "left")
    new = F.coalesce(F.col("fix"), F.col("matchday"))
    return j.select(
        "match_id",
        new.cast("int").alias("matchday"),
        (~F.col("matchday").eqNullSafe(new)).alias("changed"),
    )


def fix_counts(matches: DataFrame, fixes: DataFrame) -> DataFrame:
    """How many corrections set a matchday (``applied``), and how many did not (``skipped``): those
    without a whole number, replaced by a later one, or for an unknown match."""
    applied = usable_matchday_fixes(fixes).join(matches.select("match_id"), "match_id", "left_semi")
    marks = fixes.select(F.lit(0).alias("used")).unionByName(applied.select(F.lit(1).alias("used")))
    used = F.count_if(F.col("used") == 1)
    return marks.agg(used.alias("applied"), (F.count_if(F.col("used") == 0) - used).alias("skipped"))


def match_table(matches: DataFrame, team_rows: DataFrame) -> DataFrame:
    """One wide row per played match: scores, result, both sides' shots, shots on target, xG and
    possession from the team row of that side and team id."""
    m = matches.filter(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()).select(
        "league", "match_id", "season_id", "matchday", "date_game", "home_team_id", "away_team_id",
        "home_goals", "away_goals", "result",
    )
    stats = team_rows.select(
        "match_id",
        "team_id",
        "home_away",
        F.col("ttl_sh").alias("shots"),
        F.col("ttl_sot").alias("shots_on_target"),
        F.col("ttl_xg").alias("xg"),
        F.col("avg_poss").alias("possession"),
    )
    # a team may have two rows in one match (one per side); the side must match too
    home = stats.filter(F.col("home_away") == "home").select(
        "match_id",
        F.col("team_id").alias("home_team_id"),
        *[F.col(c).alias(f"home_{c}") for c in ("shots", "shots_on_target", "xg", "possession")],
    )
    away = stats.filter(F.col("home_away") == "away").select(
        "match_id",
        F.col("team_id").alias("away_team_id"),
        *[F.col(c).alias(f"away_{c}") for c in ("shots", "shots_on_target", "xg", "possession")],
    )
    j = m.join(home, ["match_id", "home_team_id"], "left").join(away, ["match_id", "away_team_id"], "left")
    return j.select(
        "league",
        "match_id",
        "season_id",
        "matchday",
        "date_game",
        "home_team_id",
        "away_team_id",
        "home_goals",
        "away_goals",
        "result",
        "home_shots",
        "away_shots",
        "home_shots_on_target",
        "away_shots_on_target",
        "home_xg",
        "away_xg",
        "home_possession",
        "away_possession",
    )
