"""Event-time sentiment over a stream, and the dashboard built from messages."""

import datetime as dt

import pytest

from buzzlens.plans import dashboard
from buzzlens.plans import sql as reference_sql
from buzzlens.sources.tables import SCHEMAS
from buzzlens.streaming import event_time
from buzzlens.streaming.minutes import OpenMinutes
from buzzlens.streaming.runner import run_to_end
from compare import diff, duckdb_rows


def test_event_time_sentiment_equals_backfill_when_nothing_is_late(spark, data_dir):
    # One micro-batch holds the whole table, so no minute closes before all
    # of its rows are in: the result must equal the event-time backfill.
    for dataset in ("sf0.001", "odd"):
        tables = f"{data_dir}/{dataset}"
        got = event_time.sentiment_stream_event_time(spark, tables)
        _, want = duckdb_rows(tables, reference_sql.load("sentiment_backfill"))
        problem = diff([tuple(r) for r in got.collect()], want)
        assert not problem, (dataset, problem)


def _write_messages(spark, path, rows):
    spark.createDataFrame(rows, SCHEMAS["messages"]).coalesce(1).write.mode("append").parquet(path)


def test_event_time_sentiment_sets_rows_of_closed_minutes_aside(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    source, out = f"{scratch}/src", f"{scratch}/out"
    t0 = dt.datetime(2024, 3, 4, 0, 0, 0)

    def row(mid, minutes):
        ts = t0 + dt.timedelta(minutes=minutes)
        return (mid, ts, ts + dt.timedelta(minutes=1), "en", "u", f"zentrix test {mid}")

    # First file: the minutes that end by 00:20 - 10 min = 00:10 close.
    _write_messages(spark, source, [row(1, 0.5), row(2, 20)])
    run_to_end(event_time.event_time_sentiment_job(spark, source, tables, out, max_files_per_trigger=1))
    # Second file: minute 00:05 closed already (late); 00:15 is still open.
    _write_messages(spark, source, [row(3, 5), row(4, 15), row(4, 15)])
    run_to_end(event_time.event_time_sentiment_job(spark, source, tables, out, max_files_per_trigger=1))

    emitted = {(r["batch_ts"], r["pos_cnt"] + r["neg_cnt"])
               for r in spark.read.parquet(f"{out}/sentiment").collect()}
    assert emitted == {(t0, 1)}
    pending = OpenMinutes(spark, f"{out}/_open", 11).pending()
    assert sorted((r["batch_ts"], r["message_id"]) for r in pending.collect()) == [
        (t0 + dt.timedelta(minutes=15), 4), (t0 + dt.timedelta(minutes=15), 4),
        (t0 + dt.timedelta(minutes=20), 2)]
    late = spark.read.parquet(f"{out}/late").collect()
    assert [(r["batch_ts"], r["message_id"]) for r in late] == [(t0 + dt.timedelta(minutes=5), 3)]
