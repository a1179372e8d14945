"""Reading match tables delivered as CSV files.

The header is checked first (one small read of the first line of the files), and a missing
required column fails with its name before any data is read. Columns are then read under a
declared schema, so no pass is spent on type inference, and ``date_game`` is parsed to a
timestamp without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns a match table must have, and their types.
MATCH_CSV_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("season_id", T.StringType()),
        T.StructField("matchday", T.IntegerType()),
        T.StructField("date_game", T.StringType()),
        T.StructField("home_team_id", T.StringType()),
        T.StructField("away_team_id", T.StringType()),
        T.StructField("home_goals", T.IntegerType()),
        T.StructField("away_goals", T.IntegerType()),
    ]
)
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd")


class MissingColumnsError(ValueError):
    pass


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType = MATCH_CSV_SCHEMA, required=None) -> DataFrame:
    """Read CSV files with a header under ``schema``; ``required`` (default: every schema column)
    must all be in the header. Extra columns are kept as strings; ``date_game`` becomes a
    timestamp (several common layouts, null when unreadable)."""
    header = spark.read.option("header", True).csv(path).columns
    required = list(required or schema.fieldNames())
    missing = [c for c in required if c not in header]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    known = {f.name: f for f in schema.fields}
    full = T.StructType([known.get(c, T.StructField(c, T.StringType())) for c in header])
    df = spark.read.option("header", True).option("mode", "PERMISSIVE").schema(full).csv(path)
    if "date_game" in df.columns:
        parsed = F.coalesce(*[F.try_to_timestamp(F.col("date_game"), F.lit(f)) for f in DATE_FORMATS])
        df = df.withColumn("date_game", parsed.cast("timestamp_ntz"))
    return df
