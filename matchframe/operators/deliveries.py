"""Later deliveries of a keyed table, and scores checked against every source that has them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.storage import KeyedTable


@dataclass
class Delivery:
    """The table's version after a delivery and what the delivered rows did."""

    version: str
    inserted: int
    corrected: int
    unchanged: int
    repeated: int


def apply_delivery(table: KeyedTable, version: str | None, rows: DataFrame) -> Delivery:
    """Merge delivered ``rows`` into a stored table and count what they change.

    Of a key's rows in the delivery the latest counts; the others are repeated. It is inserted if the table lacks its key,
    unchanged if all columns but the load time equal the stored row's, else corrected. A delivery older than the stored
    row leaves that row as it is, but is counted the same way. Only the delivered rows are written, and only stored rows
    with their keys are compared.
    """
    merged = table.merge(version, rows)
    newest = table.newest(merged)
    delivered, keys = rows.count(), newest.count()
    values = [name for name in rows.columns if name not in (*table.keys, table.order_col)]
    stored = table.read(version, table.touched(version, newest), newest)
    corrected = unchanged = 0
    if stored is not None:
        held = [F.col(name) if name in stored.columns else F.lit(None).cast(newest.schema[name].dataType).alias(name) for name in values]
        old = stored.select(*[F.col(key).alias(f"_{key}") for key in table.keys], F.struct(*held).alias("_old"))
        new = newest.select(*table.keys, F.struct(*values).alias("_new"))
        same_key = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in table.keys]
        same = F.col("_new").eqNullSafe(F.col("_old"))
        corrected, unchanged = new.join(old, same_key).agg(F.count_if(~same), F.count_if(same)).first()
    return Delivery(merged, keys - corrected - unchanged, corrected, unchanged, delivered - keys)


def audit_scorelines(schedule: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Every source's score of a match beside the schedule's, with a ``status``.

    ``sources`` maps names to tables with match_id, home_goals and away_goals. Rows without both goals are left out, and
    a match that a source lists twice counts once, with the least score. The schedule is joined once to all sources.
    """
    rows = None
    for name, source in sources.items():
        goals = F.struct(F.col("home_goals").cast("int").alias("home_goals"), F.col("away_goals").cast("int").alias("away_goals"))
        part = source.select("match_id", F.lit(name).alias("source"), goals.alias("goals"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.filter("match_id is not null and goals.home_goals is not null and goals.away_goals is not null")
    rows = rows.groupBy("match_id", "source").agg(F.min("goals").alias("goals")).select("match_id", "source", "goals.*")
    known = schedule.select(
        "match_id", F.lit(True).alias("_known"), F.col("home_team_score").alias("schedule_home_goals"), F.col("away_team_score").alias("schedule_away_goals")
    )
    equal = (F.col("home_goals") == F.col("schedule_home_goals")) & (F.col("away_goals") == F.col("schedule_away_goals"))
    status = F.when(F.col("_known").isNull(), "not scheduled").when(equal.isNull(), "no score").when(equal, "equal").otherwise("different")
    # one side may differ while the other has no score
    missing = F.col("schedule_home_goals").isNull() | F.col("schedule_away_goals").isNull()
    status = F.when(F.col("_known") & missing, "no score").otherwise(status)
    return rows.join(known, "match_id", "left").withColumn("status", status).drop("_known")


def fill_scores(schedule: DataFrame, audit: DataFrame) -> DataFrame:
    """The schedule with missing scores filled in where all sources of a match agree."""
    goals = F.struct("home_goals", "away_goals")
    agreed = audit.filter("status = 'no score'").groupBy("match_id").agg(F.min(goals).alias("_least"), F.max(goals).alias("_most"))
    agreed = agreed.filter(F.col("_least") == F.col("_most")).select("match_id", "_least")
    out = schedule.join(agreed, "match_id", "left")
    scores = {f"{side}_team_score": F.coalesce(F.col(f"_least.{side}_goals"), F.col(f"{side}_team_score")) for side in ("home", "away")}
    return out.select([scores[name].alias(name) if name in scores else F.col(name) for name in schedule.columns])
