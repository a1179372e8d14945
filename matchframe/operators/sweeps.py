"""Sequential sweeps over each league's matches in kick-off order.

Elo ratings and as-of league positions depend on every earlier match of the league, so no window
expresses them. Both run as one pass per league: rows are hash-partitioned by the pool key
(normally ``league``), sorted inside each partition by (pool, date_game, match_id), and folded by a
``mapInPandas`` function that keeps only per-team state. Memory is bounded by the number of teams,
not the number of matches, so a league with a third of all rows streams through one task instead of
being materialised as one pandas group.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELO_K = 20.0
ELO_HOME_ADVANTAGE = 100.0
ELO_INITIAL = 1500.0


def sorted_by_pool(df: DataFrame, pool: str = "league") -> DataFrame:
    """Co-locate each pool and sort it in kick-off order (ties by match id)."""
    return df.repartition(pool).sortWithinPartitions(pool, "date_game", "match_id")


ELO_SCHEMA = T.StructType(
    [
        T.StructField("pool", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("home_elo", T.DoubleType()),
        T.StructField("away_elo", T.DoubleType()),
        T.StructField("home_expected", T.DoubleType()),
        T.StructField("home_elo_after", T.DoubleType()),
        T.StructField("away_elo_after", T.DoubleType()),
    ]
)


def _elo_fold(k: float, home_advantage: float, initial: float):
    def fold(batches):
        ratings: dict = {}
        for pdf in batches:
            n = len(pdf)
            pool = pdf["pool"].to_numpy(dtype=object)
            home = pdf["home_team_id"].to_numpy(dtype=object)
            away = pdf["away_team_id"].to_numpy(dtype=object)
            res = pdf["result"].to_numpy(dtype=object)
            h_before = np.empty(n)
            a_before = np.empty(n)
            expected = np.empty(n)
            h_after = np.empty(n)
            a_after = np.empty(n)
            for i in range(n):
                kh = (pool[i], home[i])
                ka = (pool[i], away[i])
                rh = ratings.get(kh, initial)
                ra = ratings.get(ka, initial)
                e = 1.0 / (1.0 + 10.0 ** ((ra - rh - home_advantage) / 400.0))
                r = res[i]
                s = 1.0 if r == "H" else (0.5 if r == "D" else 0.0)
                delta = k * (s - e)
                h_before[i], a_before[i], expected[i] = rh, ra, e
                h_after[i], a_after[i] = rh + delta, ra - delta
                ratings[kh] = rh + delta
                ratings[ka] = ra - delta
            yield pd.DataFrame(
                {
                    "pool": pool,
                    "match_id": pdf["match_id"].to_numpy(dtype=object),
                    "home_elo": h_before,
                    "away_elo": a_before,
                    "home_expected": expected,
                    "home_elo_after": h_after,
                    "away_elo_after": a_after,
                }
            )

    return fold


def elo_sweep(
    played: DataFrame,
    pool: str = "league",
    k: float = ELO_K,
    home_advantage: float = ELO_HOME_ADVANTAGE,
    initial: float = ELO_INITIAL,
) -> DataFrame:
    """Pre- and post-match Elo ratings for every played match, never reset between seasons.

    ``played`` needs match_id, date_game, home_team_id, away_team_id, result and the pool column.
    Returns pool, match_id, home_elo, away_elo, home_expected, home_elo_after, away_elo_after.
    """
    src = played.select(
        F.col(pool).alias("pool"),
        "match_id",
        "date_game",
        "home_team_id",
        "away_team_id",
        "result",
    )
    return sorted_by_pool(src, "pool").mapInPandas(_elo_fold(k, home_advantage, initial), ELO_SCHEMA)


POSITION_SCHEMA = T.StructType(
    [
        T.StructField("pool", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("home_position", T.IntegerType()),
        T.StructField("away_position", T.IntegerType()),
        T.StructField("home_points", T.LongType()),
        T.StructField("away_points", T.LongType()),
        T.StructField("home_goal_diff", T.LongType()),
        T.StructField("away_goal_diff", T.LongType()),
        T.StructField("home_played", T.LongType()),
        T.StructField("away_played", T.LongType()),
        T.StructField("home_wins", T.LongType()),
        T.StructField("away_wins", T.LongType()),
    ]
)


def _position_fold(new_team_position: int):
    """Fold one partition; per pool keep each team's totals and a sorted standings list.

    The standings list holds (-points, -goal_diff, -goals_for, team) so a team's position is its
    index plus one, found by bisection; an update removes and re-inserts one key.
    """

    def fold(batches):
        totals: dict = {}
        tables: dict = {}
        pending: list = []
        current_key = None

        def flush():
            # apply the matches of one kick-off time only after all of them were featured
            for pool_, h, a, hg, ag in pending:
                t = totals.setdefault(pool_, {})
                table = tables.setdefault(pool_, [])
                for team, gf, ga in ((h, hg, ag), (a, ag, hg)):
                    old = t.get(team)
                    if old is not None:
                        del table[bisect.bisect_left(table, (-old[0], -old[1], -old[2], team))]
                    p, gd, f, n, w = old or (0, 0, 0, 0, 0)
                    pts = 3 if gf > ga else (1 if gf == ga else 0)
                    new = (p + pts, gd + gf - ga, f + gf, n + 1, w + (1 if gf > ga else 0))
                    t[team] = new
                    bisect.insort(table, (-new[0], -new[1], -new[2], team))
            pending.clear()

        for pdf in batches:
            out = {f.name: [] for f in POSITION_SCHEMA.fields}
            pool = pdf["pool"].to_numpy(dtype=object)
            mid = pdf["match_id"].to_numpy(dtype=object)
            ts = pdf["date_game"].to_numpy()
            home = pdf["home_team_id"].to_numpy(dtype=object)
            away = pdf["away_team_id"].to_numpy(dtype=object)
            hg = pdf["home_goals"].to_numpy()
            ag = pdf["away_goals"].to_numpy()
            for i in range(len(pdf)):
                key = (pool[i], ts[i])
                if key != current_key:
                    flush()
                    current_key = key
                t = totals.setdefault(pool[i], {})
                table = tables.setdefault(pool[i], [])
                known = home[i] in t and away[i] in t
                for side, team in (("home", home[i]), ("away", away[i])):
                    if known:
                        p, gd, f, n, w = t[team]
                        out[f"{side}_position"].append(bisect.bisect_left(table, (-p, -gd, -f, team)) + 1)
                    else:
                        p, gd, n, w = 0, 0, 0, 0
                        out[f"{side}_position"].append(new_team_position)
                    out[f"{side}_points"].append(p)
                    out[f"{side}_goal_diff"].append(gd)
                    out[f"{side}_played"].append(n)
                    out[f"{side}_wins"].append(w)
                out["pool"].append(pool[i])
                out["match_id"].append(mid[i])
                pending.append((pool[i], home[i], away[i], int(hg[i]), int(ag[i])))
            frame = pd.DataFrame(out)
            for f in POSITION_SCHEMA.fields:
                if isinstance(f.dataType, T.LongType):
                    frame[f.name] = frame[f.name].astype("int64")
                elif isinstance(f.dataType, T.IntegerType):
                    frame[f.name] = frame[f.name].astype("int32")
            yield frame

    return fold


def position_sweep(played: DataFrame, pool: str = "league", new_team_position: int = 10) -> DataFrame:
    """Each side's league position, points, goal difference, games and wins before kick-off.

    The table counts matches strictly before the kick-off time. Positions order teams by points,
    goal difference and goals for (then team id). If either side has no earlier match, both sides
    get ``new_team_position`` and zeros, as the model features expect. ``pool`` may be a
    (league, season) key column to reset the table every season.
    """
    src = played.select(
        F.col(pool).alias("pool"), "match_id", "date_game", "home_team_id", "away_team_id", "home_goals", "away_goals"
    )
    return sorted_by_pool(src, "pool").mapInPandas(_position_fold(new_team_position), POSITION_SCHEMA)
