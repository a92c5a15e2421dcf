"""Live jobs by event time: a minute's result is written once, when the minute can no longer change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.functions.text import bucket_start, epoch_bucket
from buzzlens.operators.batches import assign_batches
from buzzlens.operators.keywords import match_keywords, tracked_keywords
from buzzlens.session import run_dir
from buzzlens.sources.sinks import read_if_exists
from buzzlens.sources.tables import read_table, read_table_stream, source_path
from buzzlens.streaming.minutes import OpenMinutes
from buzzlens.streaming.runner import epoch_writer, run_to_end, start
from buzzlens.streaming.tracker import GROUP, TALLY_COLUMNS, TALLY_SCHEMA, saved_model, tally_rows

VOLUME_SCHEMA = "keyword string, batch_id bigint, msg_cnt bigint"


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("keyword", "batch_id").agg(F.sum("msg_cnt").alias("msg_cnt"))


def event_time_volume_job(spark: SparkSession, source: str, tables_dir: str, out_dir: str, *,
                          lateness_minutes: int = 10, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Count on-time matched rows per keyword and event-time minute.

    A row is late when it arrives more than the lateness after its event time; such rows go to
    ``late``.  Counts go to ``volume`` once the latest arrival read shows that no on-time row can follow.
    Should files be read out of order all the same, their on-time rows follow as a further count
    of their minute, so the order of files never changes the sums.
    """
    stream = read_table_stream(spark, source, "messages", max_files_per_trigger)
    keywords = tracked_keywords(read_table(spark, tables_dir, "watchlist"))
    matched = match_keywords(stream.select("message_id", "ts", "received_at", "lang", "text"),
                             keywords).select("keyword", "message_id", "ts", "received_at")
    late = F.unix_micros("received_at") - F.unix_micros("ts") > lateness_minutes * 60_000_000
    to_volume, to_late = epoch_writer(f"{out_dir}/volume"), epoch_writer(f"{out_dir}/late")
    keep = lateness_minutes + 1
    minutes = OpenMinutes(spark, f"{out_dir}/_open", keep)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        to_late(batch.where(late), epoch_id)
        found = minutes.add(batch.where(~late).groupBy(
            "keyword", epoch_bucket(F.col("ts"), 60).alias("batch_id")).agg(
            F.count("*").alias("msg_cnt"), F.max(epoch_bucket(F.col("received_at"), 60)).alias("clock")),
            epoch_id)
        columns = ["keyword", "batch_id", "msg_cnt"]
        to_volume(_add_up(found.closing(keep).select(*columns).unionAll(found.late.select(*columns))),
                  epoch_id)
        batch.unpersist()

    return start(matched, f"{out_dir}/_checkpoints/volume", "event_time_volume",
                 foreach_batch=each_batch, available_now=available_now)


def minute_volumes(spark: SparkSession, out_dir: str, *, lateness_minutes: int = 10,
                   closed_only: bool = False) -> DataFrame:
    """The volume job's counts per keyword and minute, with those of open minutes so far or without."""
    counts = read_if_exists(spark, f"{out_dir}/volume", VOLUME_SCHEMA)
    columns = ["keyword", "batch_id", "msg_cnt"]
    counts = spark.createDataFrame([], VOLUME_SCHEMA) if counts is None else counts.select(*columns)
    if not closed_only:
        pending = OpenMinutes(spark, f"{out_dir}/_open", lateness_minutes + 1).pending()
        if pending is not None:
            counts = counts.unionByName(pending.select(*columns))
    return _add_up(counts).select("keyword", bucket_start(F.col("batch_id"), 60).alias("minute_ts"),
                                  "msg_cnt")


def event_time_keyword_volume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """On-time matched rows per keyword and event-time minute, once the input is consumed."""
    out_dir = out_dir or run_dir(spark, "event_time_keyword_volume")
    run_to_end(event_time_volume_job(spark, source_path(spark, tables_dir, "messages"), tables_dir, out_dir))
    return minute_volumes(spark, out_dir)


def event_time_sentiment_job(spark: SparkSession, source: str, tables_dir: str, out_dir: str, *,
                             delay_minutes: int = 10, available_now: bool = True,
                             max_files_per_trigger: int | None = None):
    """Per keyword and event-time minute: positive and negative counts.

    A minute is scored as one batch once a message ``delay_minutes`` younger than its end has been read.  Matched
    rows that come later go to ``late``: with the rows scored and those of open minutes they make up
    the whole input.
    """
    model = saved_model(spark, tables_dir, f"{out_dir}/model")
    stream = read_table_stream(spark, source, "messages", max_files_per_trigger)
    matched = assign_batches(match_keywords(stream, tracked_keywords(
        read_table(spark, tables_dir, "watchlist"))), "ts").select(
        *GROUP, "message_id", "text", F.col("batch_id").alias("clock"))
    to_tallies, to_late = epoch_writer(f"{out_dir}/sentiment"), epoch_writer(f"{out_dir}/late")
    keep = delay_minutes + 1
    minutes = OpenMinutes(spark, f"{out_dir}/_open", keep)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        found = minutes.add(batch, epoch_id)
        to_late(found.late.drop("clock"), epoch_id)
        to_tallies(tally_rows(found.closing(keep), model), epoch_id)

    return start(matched, f"{out_dir}/_checkpoints/sentiment", "event_time_sentiment",
                 foreach_batch=each_batch, available_now=available_now)


def sentiment_stream_event_time(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                                delay_minutes: int = 10) -> DataFrame:
    """Sentiment tallies per keyword and event-time minute from the stream.

    Once the input is consumed, the minutes still open are scored too: with no more input to come,
    they can no longer change.
    """
    out_dir = out_dir or run_dir(spark, "sentiment_stream_event_time")
    run_to_end(event_time_sentiment_job(spark, source_path(spark, tables_dir, "messages"), tables_dir, out_dir,
                                        delay_minutes=delay_minutes))
    tallies = read_if_exists(spark, f"{out_dir}/sentiment", TALLY_SCHEMA)
    tallies = spark.createDataFrame([], TALLY_SCHEMA) if tallies is None else tallies
    pending = OpenMinutes(spark, f"{out_dir}/_open", delay_minutes + 1).pending()
    if pending is not None:
        model = saved_model(spark, tables_dir, f"{out_dir}/model")
        tallies = tallies.select(*TALLY_COLUMNS).unionByName(tally_rows(pending, model))
    return tallies.select(*TALLY_COLUMNS)
