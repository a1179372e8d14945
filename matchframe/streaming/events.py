"""Structured Streaming jobs over the append-only message log and its transaction receipts.

* ``clean_events`` is the shared stream: events parsed (epoch seconds or milliseconds to a
  timestamp, unparseable rows dropped) and repeats of a (tx_hash, log_index) dropped, however late
  they come. Which of two deliveries arriving in the same micro-batch is kept is not specified.
* ``event_feed`` appends the clean events to a Parquet table through the file sink, whose commit
  log makes the output exactly-once across restarts from the checkpoint.
* ``event_latest_state`` keeps running totals with a ``foreachBatch`` sink: each micro-batch
  folds its aggregates into the previous state snapshot and records the senders it has not seen
  before in a senders table, so the distinct count is exact without holding all senders in one
  aggregation buffer. Outputs are written per batch id, so a replayed batch overwrites itself.
* ``event_receipt_summary`` joins the clean stream to the static receipts table (stream-static
  left join) and keeps global totals with a streaming aggregation in complete mode.

Every ``run_*`` function processes what is available and stops (``availableNow``), so it can be
scheduled; running it again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MILLISECOND_THRESHOLD = 10**11
EVENT_COLUMNS = ["tx_hash", "log_index", "block_number", "sender", "message", "event_time"]


def event_stream(spark: SparkSession, source: str | tuple[str, str]) -> DataFrame:
    """The message log read as a file stream with the stored schema.

    ``source`` is the path of a table, stored as one file or as a folder of part files, or (folder, file
    name pattern). New files in the folder are picked up by later runs."""
    path, options = (source, {}) if isinstance(source, str) else (source[0], {"pathGlobFilter": source[1]})
    schema = spark.read.options(**options).parquet(path).schema
    if not options:
        # a stream takes a single file only as the match of a pattern; this one matches just the path itself
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def event_time(ts_seconds) -> F.Column:
    """Epoch seconds to a timestamp; values above 10^11 are milliseconds."""
    ts = F.col(ts_seconds) if isinstance(ts_seconds, str) else ts_seconds
    return F.timestamp_seconds(F.when(ts > MILLISECOND_THRESHOLD, ts / 1000.0).otherwise(ts))


def clean_events(raw: DataFrame) -> DataFrame:
    """Parsed events with repeats of a (tx_hash, log_index) dropped; works on streams and tables.

    Late events are kept and repeats are dropped however late they come, so a stream remembers every
    key. The keys are spread over the shuffle partitions; for long-running streams choose the RocksDB
    state store, which keeps them on disk."""
    parsed = raw.filter(F.col("ts_seconds").isNotNull()).select(
        "tx_hash",
        "log_index",
        "block_number",
        "sender",
        "message",
        event_time("ts_seconds").alias("event_time"),
        F.col("received_at").cast("timestamp").alias("received_at"),
    )
    return parsed.dropDuplicates(["tx_hash", "log_index"])


def run_event_feed(spark: SparkSession, source: str | tuple[str, str], root: str) -> DataFrame:
    """Append newly arrived clean events to ``root``/table; resume from ``root``/checkpoint."""
    query = (
        clean_events(event_stream(spark, source))
        .select(*EVENT_COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest_state_batch(root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior_states = _read_or_none(spark, f"{root}/state")
        prior = prior_states.filter(F.col("batch") < batch_id) if prior_states is not None else None
        order = F.struct("event_time", "block_number", "tx_hash", "log_index")
        senders = batch.filter(F.col("sender").isNotNull()).select("sender").distinct()
        seen = _read_or_none(spark, f"{root}/senders")
        if seen is not None:
            senders = senders.join(seen.filter(F.col("batch") < batch_id).select("sender"), "sender", "left_anti")
        senders.write.mode("overwrite").parquet(f"{root}/senders/batch={batch_id}")
        new_senders = spark.read.parquet(f"{root}/senders/batch={batch_id}").count()
        part = batch.agg(
            F.count(F.lit(1)).alias("messages"),
            F.max_by("message", order).alias("latest_message"),
            F.max(order).alias("latest_key"),
            F.max("event_time").alias("last_update"),
        ).withColumn("senders", F.lit(new_senders).cast("long"))
        if prior is not None:
            last = prior.filter(F.col("batch") == prior.agg(F.max("batch")).first()[0]).drop("batch")
            both = last.unionByName(part)
            part = both.agg(
                F.sum("messages").cast("long").alias("messages"),
                F.max_by("latest_message", "latest_key").alias("latest_message"),
                F.max("latest_key").alias("latest_key"),
                F.max("last_update").alias("last_update"),
                F.sum("senders").cast("long").alias("senders"),
            )
        part.write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")

    return apply


def run_event_latest_state(spark: SparkSession, source: str | tuple[str, str], root: str) -> DataFrame:
    """Fold newly arrived clean events into the running state under ``root``; return the state."""
    query = (
        clean_events(event_stream(spark, source))
        .writeStream.foreachBatch(_latest_state_batch(root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    states = spark.read.parquet(f"{root}/state")
    newest = states.agg(F.max("batch")).first()[0]
    return states.filter(F.col("batch") == newest).select("messages", "latest_message", "last_update", "senders")


def receipt_totals(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Global totals of events joined to their receipts; a missing receipt is a success with 0 gas."""
    r = receipts.select(
        "tx_hash",
        F.col("status").alias("_status"),
        F.col("gas_used").alias("_gas_used"),
        F.col("gas_price").alias("_gas_price"),
    )
    j = events.join(r, "tx_hash", "left")
    gas = F.coalesce(F.col("_gas_used"), F.lit(0)).cast("long")
    cost = (F.coalesce(F.col("_gas_used"), F.lit(0)).cast("decimal(38,0)") * F.coalesce(F.col("_gas_price"), F.lit(0))).cast(
        "decimal(38,0)"
    )
    return j.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_status").isNull() | (F.col("_status") == 1)).alias("successes"),
        F.count_if(F.col("_status") == 0).alias("failures"),
        F.sum(gas).cast("long").alias("total_gas_used"),
        F.sum(cost).cast("decimal(38,0)").alias("total_cost_wei"),
        F.max("block_number").alias("head"),
        F.min("block_number").alias("_lowest"),
        F.max("block_number").alias("_highest"),
    )


def _snapshot_batch(root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id}")

    return apply


def run_event_receipt_summary(spark: SparkSession, source: str | tuple[str, str], receipts: DataFrame, root: str) -> DataFrame:
    """Stream events joined to receipts into running totals under ``root``; return the totals.

    Confirmations of an event are head - block + 1 with head the greatest event block, so the
    fewest confirmations belong to the newest block.
    """
    totals = receipt_totals(clean_events(event_stream(spark, source)), receipts)
    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_batch(root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snaps = spark.read.parquet(f"{root}/totals")
    newest = snaps.agg(F.max("batch")).first()[0]
    return snaps.filter(F.col("batch") == newest).select(
        "events",
        "successes",
        "failures",
        "total_gas_used",
        "total_cost_wei",
        (F.col("head") - F.col("_highest") + 1).cast("long").alias("min_confirmations"),
    )
