"""The event streams against a batch computation over the same log, across a restart."""

import os
import tempfile

from oracle import data_dir
from pyspark.sql import functions as F

from matchframe.streaming import events as ev


def _split_log(spark):
    """The odd log written as two files, the second holding the later half of the arrivals."""
    d = data_dir("odd")
    log = spark.read.parquet(f"{d}/chain_events.parquet")
    cut = log.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    folder = tempfile.mkdtemp(prefix="matchframe-log-", dir=os.environ.get("TMPDIR", "/tmp"))
    log.filter(F.col("received_at") <= cut).coalesce(1).write.parquet(f"{folder}/part1")
    log.filter(F.col("received_at") > cut).coalesce(1).write.parquet(f"{folder}/part2")
    return log, folder


def _files(folder, part):
    return [os.path.join(folder, part, f) for f in os.listdir(os.path.join(folder, part)) if f.endswith(".parquet")]


def test_feed_resumes_without_loss_or_repeats(spark):
    log, folder = _split_log(spark)
    src = tempfile.mkdtemp(prefix="matchframe-src-", dir=os.environ.get("TMPDIR", "/tmp"))
    os.link(_files(folder, "part1")[0], os.path.join(src, "log-1.parquet"))
    root = tempfile.mkdtemp(prefix="matchframe-feed-", dir=os.environ.get("TMPDIR", "/tmp"))
    first = ev.run_event_feed(spark, (src, "*.parquet"), root).count()
    os.link(_files(folder, "part2")[0], os.path.join(src, "log-2.parquet"))
    table = ev.run_event_feed(spark, (src, "*.parquet"), root)
    again = ev.run_event_feed(spark, (src, "*.parquet"), root)

    expected = ev.clean_events(log)
    keys = ["tx_hash", "log_index"]
    assert first < table.count()
    assert table.count() == again.count() == expected.count()
    assert table.groupBy(*keys).count().filter("count > 1").count() == 0
    assert table.select(*keys).exceptAll(expected.select(*keys)).count() == 0
    delivered = log.filter(F.col("ts_seconds").isNotNull()).select(
        *keys, "block_number", "sender", "message", ev.event_time("ts_seconds").alias("event_time")
    )
    assert table.select(*ev.EVENT_COLUMNS).exceptAll(delivered.select(*ev.EVENT_COLUMNS)).count() == 0


def test_latest_state_matches_batch_totals(spark):
    log, folder = _split_log(spark)
    src = tempfile.mkdtemp(prefix="matchframe-src-", dir=os.environ.get("TMPDIR", "/tmp"))
    os.link(_files(folder, "part1")[0], os.path.join(src, "log-1.parquet"))
    root = tempfile.mkdtemp(prefix="matchframe-state-", dir=os.environ.get("TMPDIR", "/tmp"))
    ev.run_event_latest_state(spark, (src, "*.parquet"), root)
    os.link(_files(folder, "part2")[0], os.path.join(src, "log-2.parquet"))
    state = ev.run_event_latest_state(spark, (src, "*.parquet"), root).first()

    feed_root = tempfile.mkdtemp(prefix="matchframe-feed-", dir=os.environ.get("TMPDIR", "/tmp"))
    kept = ev.run_event_feed(spark, (src, "*.parquet"), feed_root)
    assert state["messages"] == ev.clean_events(log).count() == kept.count()
    assert state["senders"] == log.filter("ts_seconds IS NOT NULL").select("sender").dropna().distinct().count()
    assert state["last_update"] == kept.agg(F.max("event_time")).first()[0]


def test_receipt_summary_counts(spark):
    d = data_dir("odd")
    receipts = spark.read.parquet(f"{d}/tx_receipts.parquet")
    root = tempfile.mkdtemp(prefix="matchframe-receipts-", dir=os.environ.get("TMPDIR", "/tmp"))
    out = ev.run_event_receipt_summary(spark, (d, "chain_events.parquet"), receipts, root).first()
    assert out["events"] == out["successes"] + out["failures"]
    assert out["min_confirmations"] == 1


def test_late_events_stay_and_late_repeats_go(spark, tmp_path):
    # made-up messages; the table is stored as a folder of part files
    path = str(tmp_path / "log.parquet")
    schema = "tx_hash string, log_index int, block_number bigint, sender string, message string, ts_seconds bigint, received_at timestamp_ntz"

    def deliver(*rows):
        parsed = spark.createDataFrame([(h, 0, 1, "s", "m", 1_700_000_000, at) for h, at in rows], schema.replace("timestamp_ntz", "string"))
        parsed.withColumn("received_at", F.col("received_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(path)
        return sorted(r["tx_hash"] for r in ev.run_event_feed(spark, path, str(tmp_path / "feed")).collect())

    assert deliver(("a", "2024-03-01"), ("b", "2024-03-02")) == ["a", "b"]
    assert deliver(("c", "2024-06-01")) == ["a", "b", "c"]
    assert deliver(("d", "2024-01-01"), ("a", "2024-07-01")) == ["a", "b", "c", "d"]


def test_a_table_of_one_file_or_a_folder_gives_the_same_feed(spark, tmp_path):
    log = f"{data_dir('sf0.001')}/chain_events.parquet"
    folder = str(tmp_path / "log.parquet")
    spark.read.parquet(log).repartition(3).write.parquet(folder)
    keys = ["tx_hash", "log_index"]
    one, many = (ev.run_event_feed(spark, path, str(tmp_path / name)).select(*keys) for name, path in (("a", log), ("b", folder)))
    assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()
