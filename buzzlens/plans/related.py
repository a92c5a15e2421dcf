"""Jobs over the words that accompany tracked keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.functions.text import line_pieces, mention_terms as split_mentions
from buzzlens.operators.approx import approx_distinct
from buzzlens.operators.words import (batch_snapshots, count_words, pack_top_words,
                                      rank_words, stop_word_set as parse_stop_words,
                                      surviving_words, top_batch_words, word_rows)
from buzzlens.plans.common import (batch_words, distinct_messages, related_words,
                                   table)
from buzzlens.session import materialize, run_dir
from buzzlens.sources.sinks import read_result, replace_partitions

SNAPSHOT_COLUMNS = ["keyword", "batch_id", "batch_ts", "word", "cnt", "rank"]


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = table(spark, tables_dir, "messages").select("message_id", "text")
    return distinct_messages(msgs.where(F.col("text").isNotNull()))


def message_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message's lines, as a line-oriented reader gets them."""
    return _texts(spark, tables_dir).select(
        "message_id", F.posexplode(line_pieces(F.col("text"))).alias("line_no", "line"))


def normalized_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of each distinct message, normalised, with its position."""
    return word_rows(_texts(spark, tables_dir)).select("message_id", "pos", "word")


def mention_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's terms of each distinct message: raw '@' pieces."""
    return _texts(spark, tables_dir).select(
        "message_id", F.posexplode(split_mentions(F.col("text"))).alias("pos", "term"))


def stop_word_set(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """One language's stop words, one row per distinct word."""
    return parse_stop_words(table(spark, tables_dir, "stop_lists"), lang)


def batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per keyword and event-time minute; stop words count as ''."""
    words = batch_words(spark, tables_dir, "ts")
    return count_words(words, ["keyword", "batch_id", "batch_ts"])


def snapshot_rows(spark: SparkSession, tables_dir: str, time_col: str) -> DataFrame:
    """Per keyword and minute batch: the top 22 words, then '' and the
    keyword removed.  ``time_col`` picks event time or arrival time."""
    return batch_snapshots(batch_words(spark, tables_dir, time_col)).select(*SNAPSHOT_COLUMNS)


def write_snapshots(top: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write word rows and one snapshot map per keyword and batch.

    ``top`` is the unfiltered per-batch cut (``top_batch_words``), computed
    once and read by both writes.  Snapshots are partitioned by batch hour
    and written by dynamic partition overwrite, so rerunning a batch
    replaces its snapshot, and a batch whose words were all removed still
    gets an (empty) snapshot.  Returns both tables as read back.
    """
    hour = (F.col("batch_id") / 60).cast("long")
    ranked = surviving_words(top).select(*SNAPSHOT_COLUMNS)
    replace_partitions(ranked.withColumn("batch_hour", hour), f"{out_dir}/words", ["batch_hour"],
                       by_keyword=True)
    packed = pack_top_words(top)
    replace_partitions(packed.withColumn("batch_hour", hour), f"{out_dir}/snapshots",
                       ["batch_hour"], by_keyword=True)
    return read_result(ranked, f"{out_dir}/words"), read_result(packed, f"{out_dir}/snapshots")


def related_words_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute per-minute related-word snapshots for the whole history,
    with batches cut by event time, and write them."""
    out_dir = out_dir or run_dir(spark, "related_words_backfill")
    top = materialize(top_batch_words(batch_words(spark, tables_dir, "ts")), f"{out_dir}/_top_words")
    return write_snapshots(top, out_dir)[0]


def related_words_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 words per keyword over its whole history, counted directly."""
    counts = count_words(related_words(spark, tables_dir), ["keyword"])
    return rank_words(counts, ["keyword"], 20).select("keyword", "word", "cnt", "rank")


def approx_top_related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 related words per keyword with their counts.

    Counts are aggregated with map-side partial sums and the top 20 are cut
    on both sides of the shuffle, so the estimate equals the exact count
    (zero error, inside any error bound) at the cost of one aggregate.
    """
    counts = count_words(related_words(spark, tables_dir), ["keyword"])
    return rank_words(counts, ["keyword"], 20).select("keyword", "word", F.col("cnt").alias("est"))


def approx_distinct_related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words used with each keyword."""
    return approx_distinct(related_words(spark, tables_dir), ["keyword"], "word", name="distinct_words")
