"""The live tracker: sentiment and related words per keyword and arrival minute.

Messages are matched with the watchlist once, and both analyses read the matches of the
minutes that a micro-batch added to.  Each analysis replaces those minutes in its table, so minutes
split over micro-batches come out whole, and replays and restarts add nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.functions.text import keyword_tokens
from buzzlens.operators import sentiment as nb
from buzzlens.operators.batches import assign_batches, keyword_in_force
from buzzlens.operators.keywords import match_keywords, tracked_keywords
from buzzlens.operators.payloads import classify_payloads, decoded_payloads
from buzzlens.operators.words import (blank_stop_words, pack_top_words, stop_word_set,
                                      top_batch_words, word_rows)
from buzzlens.plans.sentiment import load_model, save_model
from buzzlens.session import materialize, run_dir
from buzzlens.sources.sinks import read_if_exists, replace_partitions, replace_table
from buzzlens.sources.tables import read_table, read_table_stream, source_path
from buzzlens.streaming.minutes import OpenMinutes
from buzzlens.streaming.runner import epoch_writer, run_to_end, start

GROUP = ["keyword", "batch_id", "batch_ts"]
TALLY_COLUMNS = [*GROUP, "pos_cnt", "neg_cnt"]
TALLY_SCHEMA = "keyword string, batch_id bigint, batch_ts timestamp, pos_cnt bigint, neg_cnt bigint"
WORD_COLUMNS = [*GROUP, "word", "cnt", "rank"]
SNAPSHOT_SCHEMA = ("keyword string, batch_id bigint, batch_ts timestamp, "
                   "related_keywords map<string,bigint>, words array<struct<rank:int,word:string,cnt:bigint>>")
# How long a minute waits for rows read late, by the minutes read since.
KEEP_MINUTES = 60
ANALYSES = ("sentiment", "words")


def merge_minutes(fresh: DataFrame, path: str, touched: DataFrame, stage: str) -> None:
    """Replace the rows of the ``touched`` minutes (``batch_id``) in the table at ``path``.

    The table is partitioned by hour.  An hour of results is small, so the other minutes of each
    touched hour are read back and written with the fresh ones; ``stage`` holds both until then,
    as they replace the files they come from.
    """
    hour = F.floor(F.col("batch_id") / 60).alias("batch_hour")
    fresh = fresh.withColumn("batch_hour", hour)
    existing = read_if_exists(fresh.sparkSession, path)
    if existing is not None:
        # the hours that one micro-batch touches, a short list
        hours = [row[0] for row in touched.select(hour).distinct().collect()]
        kept = existing.where(F.col("batch_hour").isin(hours)).join(touched, "batch_id", "left_anti")
        fresh = materialize(fresh.unionByName(kept), stage)
    replace_partitions(fresh, path, ["batch_hour"], by_keyword=True)


def saved_model(spark: SparkSession, tables_dir: str, model_path: str) -> tuple:
    """The model saved at ``model_path``, fitted on labelled texts and saved
    there first when the folder holds none (so a restarted job keeps the
    model it started with).  Returns (classes, features, labels, tokenizer,
    num_features)."""
    if read_if_exists(spark, f"{model_path}/settings") is None:
        classes, features, _ = nb.fit_model(read_table(spark, tables_dir, "labelled_texts"),
                                            stage_path=f"{model_path}_weights")
        save_model(spark, classes, features, model_path, "mention")
    return load_model(spark, model_path)


def tally_rows(rows: DataFrame, model: tuple) -> DataFrame:
    """Tallies of complete (keyword, batch) groups of matched rows: each group's
    IDF is refitted on its own records, then every record is scored."""
    classes, features, labels, tokenizer, num_features = model
    records = rows.groupBy(*GROUP, "message_id", "text").agg(F.count("*").alias("copies"))
    scored = nb.score_records(records, GROUP, "message_id", classes, features, labels,
                              tokenizer, num_features)
    return nb.tally(scored, GROUP).select(*TALLY_COLUMNS)


def word_snapshots(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per keyword and batch: the surviving top words as a map and as ranked entries."""
    words = blank_stop_words(word_rows(rows.select(*GROUP, "text")), stop_words)
    return pack_top_words(top_batch_words(words), with_ranks=True)


def snapshot_words(snapshots: DataFrame) -> DataFrame:
    """One row for each word of the snapshots."""
    return snapshots.select(*GROUP, F.inline("words")).select(*WORD_COLUMNS)


def match_active_keyword(messages: DataFrame, keyword_posts: DataFrame, lang: str = "en") -> DataFrame:
    """The messages that mention the keyword in force when they arrived, with that ``keyword``."""
    found = keyword_in_force(messages.where((F.col("lang") == lang) & F.col("text").isNotNull()),
                             "received_at", keyword_posts)
    return found.withColumn("keyword", F.lower(F.trim("keyword"))).where(
        F.array_contains(keyword_tokens(F.col("text")), F.col("keyword")))


def track_matches(spark: SparkSession, tables_dir: str, out_dir: str, analyses: tuple[str, ...], keep_minutes: int,
                  match: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """What a job does with each micro-batch of messages (``message_id``, ``received_at``, ``lang``, ``text``).

    ``match`` selects messages and gives each its ``keyword``; by default they are matched with the watchlist.
    Writes ``sentiment``, ``snapshots`` and ``late``, the matches that came after their minute was closed.
    """
    # Keywords and stop words are loaded once per run and read back from the run's folder.
    for name, rows in (("keywords", tracked_keywords(read_table(spark, tables_dir, "watchlist"))),
                       ("stop_words", stop_word_set(read_table(spark, tables_dir, "stop_lists"), "en"))):
        replace_table(rows, f"{out_dir}/{name}")
    keywords, stops = (spark.read.parquet(f"{out_dir}/{name}") for name in ("keywords", "stop_words"))
    model = saved_model(spark, tables_dir, f"{out_dir}/model") if "sentiment" in analyses else None
    minutes = OpenMinutes(spark, f"{out_dir}/_open", keep_minutes)
    to_late = epoch_writer(f"{out_dir}/late")

    def each_batch(messages: DataFrame, epoch_id: int) -> None:
        mentions = match(messages) if match else match_keywords(messages, keywords)
        matched = assign_batches(mentions, "received_at").select(
            *GROUP, "message_id", "text", F.col("batch_id").alias("clock"))
        found = minutes.add(matched, epoch_id)
        to_late(found.late, epoch_id)
        rows, touched = found.touched(), found.rows.where(found.is_new).select("batch_id").distinct()
        if "sentiment" in analyses:
            merge_minutes(tally_rows(rows, model), f"{out_dir}/sentiment", touched,
                          f"{out_dir}/_merge/sentiment")
        if "words" in analyses:
            merge_minutes(word_snapshots(rows, stops), f"{out_dir}/snapshots", touched,
                          f"{out_dir}/_merge/snapshots")

    return each_batch


def track_messages_job(spark: SparkSession, source: str, tables_dir: str, out_dir: str, *,
                       analyses: tuple[str, ...] = ANALYSES, keep_minutes: int = KEEP_MINUTES,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Analyse a stream of messages minute by minute."""
    stream = read_table_stream(spark, source, "messages", max_files_per_trigger)
    return start(stream.select("message_id", "received_at", "lang", "text"),
                 f"{out_dir}/_checkpoints/tracker", "track_messages",
                 foreach_batch=track_matches(spark, tables_dir, out_dir, analyses, keep_minutes),
                 available_now=available_now)


def track_payloads_job(spark: SparkSession, source: str, tables_dir: str, out_dir: str, *,
                       keep_minutes: int = KEEP_MINUTES, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """The whole tracker: raw payloads in, tallies, snapshots and rejected payloads out.

    Each delivery counts as a message of its own.
    """
    stream = read_table_stream(spark, source, "payloads", max_files_per_trigger)
    track = track_matches(spark, tables_dir, out_dir, ANALYSES, keep_minutes)
    to_quarantine = epoch_writer(f"{out_dir}/quarantine")

    def each_batch(payloads: DataFrame, epoch_id: int) -> None:
        decoded = materialize(decoded_payloads(classify_payloads(payloads)), f"{out_dir}/_decoded")
        to_quarantine(decoded.where("reason is not null").select(
            "payload_id", "received_at", "value", "reason"), epoch_id)
        track(decoded.where("reason is null").select(
            F.col("payload_id").alias("message_id"), "received_at", "lang", "text"), epoch_id)

    return start(stream, f"{out_dir}/_checkpoints/tracker", "track_payloads",
                 foreach_batch=each_batch, available_now=available_now)


def follow_keyword_job(spark: SparkSession, source: str, tables_dir: str, out_dir: str, *,
                       keep_minutes: int = KEEP_MINUTES, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Track one keyword at a time: the one in force when a message arrives.

    The requests that set it are read anew for each micro-batch, so a new keyword needs no restart.
    """
    def match(messages: DataFrame) -> DataFrame:
        return match_active_keyword(messages, read_table(spark, tables_dir, "keyword_posts"))

    stream = read_table_stream(spark, source, "messages", max_files_per_trigger)
    return start(stream.select("message_id", "received_at", "lang", "text"),
                 f"{out_dir}/_checkpoints/tracker", "follow_keyword",
                 foreach_batch=track_matches(spark, tables_dir, out_dir, ANALYSES, keep_minutes, match),
                 available_now=available_now)


def _result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_exists(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def both_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The tally and the related words of each keyword and minute that a tracker wrote."""
    tallies = _result(spark, f"{out_dir}/sentiment", TALLY_SCHEMA)
    snapshots = _result(spark, f"{out_dir}/snapshots", SNAPSHOT_SCHEMA)
    return tallies.join(snapshots, ["keyword", "batch_id"]).select(
        "keyword", tallies["batch_ts"], "pos_cnt", "neg_cnt", "related_keywords")


def sentiment_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sentiment tallies per keyword and arrival minute, from a stream."""
    out_dir = out_dir or run_dir(spark, "sentiment_stream")
    run_to_end(track_messages_job(spark, source_path(spark, tables_dir, "messages"), tables_dir, out_dir,
                                  analyses=("sentiment",)))
    return _result(spark, f"{out_dir}/sentiment", TALLY_SCHEMA).select(*TALLY_COLUMNS)


def related_words_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Related-word snapshots per keyword and arrival minute, from a stream."""
    out_dir = out_dir or run_dir(spark, "related_words_stream")
    run_to_end(track_messages_job(spark, source_path(spark, tables_dir, "messages"), tables_dir, out_dir,
                                  analyses=("words",)))
    return snapshot_words(_result(spark, f"{out_dir}/snapshots", SNAPSHOT_SCHEMA))


def track_payload_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tallies and word snapshots of every keyword and arrival minute, from raw payloads."""
    out_dir = out_dir or run_dir(spark, "track_payload_stream")
    run_to_end(track_payloads_job(spark, source_path(spark, tables_dir, "payloads"), tables_dir, out_dir))
    return both_results(spark, out_dir)


def follow_active_keyword(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tallies and word snapshots of the keyword in force, per arrival minute, from a stream."""
    out_dir = out_dir or run_dir(spark, "follow_active_keyword")
    run_to_end(follow_keyword_job(spark, source_path(spark, tables_dir, "messages"), tables_dir, out_dir))
    return both_results(spark, out_dir)
