"""Streaming jobs over the stored message log, each run to completion in a fresh folder.

The ``run_*`` functions in ``matchframe.streaming.events`` take an explicit folder to resume a
stream; the jobs here start a new one. The ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.session import new_run_dir
from matchframe.sources import tables
from matchframe.streaming import events as ev


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log as a clean append-only table: parsed, repeats and unparseable rows dropped."""
    root = new_run_dir(spark, "event-feed")
    return ev.run_event_feed(spark, tables.table_path(data_dir, "chain_events"), root).select(*ev.EVENT_COLUMNS)


EVENTS_CTE = """ev AS (
  SELECT tx_hash, log_index, block_number, sender, message,
         to_timestamp(CASE WHEN ts_seconds > 100000000000 THEN ts_seconds / 1000.0 ELSE ts_seconds END) AS event_time
  FROM chain_events WHERE ts_seconds IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY received_at) = 1
)"""

EVENT_FEED_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM ev"


def event_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message count, latest message, last update time and distinct senders."""
    root = new_run_dir(spark, "event-state")
    return ev.run_event_latest_state(spark, tables.table_path(data_dir, "chain_events"), root)


EVENT_LATEST_STATE_SQL = (
    "WITH "
    + EVENTS_CTE
    + """
SELECT count(*) AS messages, arg_max(message, (event_time, block_number, tx_hash, log_index)) AS latest_message,
       max(event_time) AS last_update, count(DISTINCT sender) AS senders
FROM ev"""
)


def event_receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events joined to receipts: successes, failures, gas used, cost and fewest confirmations."""
    root = new_run_dir(spark, "event-receipts")
    receipts = tables.read_table(spark, data_dir, "tx_receipts")
    return ev.run_event_receipt_summary(spark, tables.table_path(data_dir, "chain_events"), receipts, root)


EVENT_RECEIPT_SUMMARY_SQL = (
    "WITH "
    + EVENTS_CTE
    + """,
j AS (SELECT ev.block_number, r.status, r.gas_used, r.gas_price FROM ev LEFT JOIN tx_receipts r USING (tx_hash)),
h AS (SELECT max(block_number) AS head FROM ev)
SELECT count(*) AS events, count(*) FILTER (WHERE status IS NULL OR status = 1) AS successes,
       count(*) FILTER (WHERE status = 0) AS failures, CAST(sum(coalesce(gas_used, 0)) AS BIGINT) AS total_gas_used,
       CAST(sum(CAST(coalesce(gas_used, 0) AS DECIMAL(38, 0)) * coalesce(gas_price, 0)) AS DECIMAL(38, 0)) AS total_cost_wei,
       CAST(min(head - block_number + 1) AS BIGINT) AS min_confirmations
FROM j, h"""
)
