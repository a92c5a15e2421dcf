"""Inputs shared by the jobs: tables, tracked keywords, matches and words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators.batches import assign_batches
from buzzlens.operators.keywords import match_keywords, tracked_keywords
from buzzlens.operators.words import blank_stop_words, stop_word_set, word_rows
from buzzlens.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    return read_table(spark, tables_dir, name, spread)


def keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked keywords: distinct lower-cased, trimmed watchlist keywords with lang."""
    return tracked_keywords(table(spark, tables_dir, "watchlist"))


def matches(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Message rows matched to tracked keywords, one per delivery and keyword.

    Only the columns a job needs are read from the scan.
    """
    msgs = table(spark, tables_dir, "messages")
    cols = sorted(set((columns or ["message_id", "ts", "received_at"]) + ["text", "lang"]))
    return match_keywords(msgs.select(*cols), keywords(spark, tables_dir))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id.

    Copies of a message are identical rows, so grouping on all the columns
    gives one row per id; as a keys-only hash aggregate it combines copies
    map-side and needs no sort (keeping a first value per id would).
    """
    return messages.distinct()


def en_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_word_set(table(spark, tables_dir, "stop_lists"), "en")


def batch_words(spark: SparkSession, tables_dir: str, time_col: str) -> DataFrame:
    """Normalised words of matched messages per keyword and minute batch,
    stop words blanked to ''; repeated deliveries count again."""
    matched = assign_batches(matches(spark, tables_dir, [time_col]), time_col)
    words = word_rows(matched.select("keyword", "batch_id", "batch_ts", "text"))
    return blank_stop_words(words, en_stop_words(spark, tables_dir))


def related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words used with each keyword over its distinct matched messages, with
    empty words, stop words and the keyword itself removed."""
    from buzzlens.operators.keywords import distinct_matches
    from buzzlens.operators.words import drop_stop_words

    matched = distinct_matches(matches(spark, tables_dir, ["message_id"]))
    words = word_rows(matched.select("keyword", "message_id", "text"))
    words = words.where((F.col("word") != "") & (F.col("word") != F.col("keyword")))
    return drop_stop_words(words, en_stop_words(spark, tables_dir))
