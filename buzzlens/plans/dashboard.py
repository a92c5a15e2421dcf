"""Dashboard jobs: counts, ratios and word clouds per keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators import reports
from buzzlens.operators import sentiment as nb
from buzzlens.operators.batches import assign_batches
from buzzlens.operators.posts import valid_tallies
from buzzlens.operators.words import blank_stop_words, top_batch_words, word_rows
from buzzlens.plans.common import en_stop_words, keywords, matches, table
from buzzlens.plans.related import write_snapshots
from buzzlens.plans.sentiment import TALLY_COLUMNS, keyword_records, keyword_tallies, write_tallies
from buzzlens.session import materialize, run_dir
from buzzlens.sources.sinks import read_result


def keyword_tweet_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total message count per distinct watchlist keyword (exact text)."""
    totals = reports.with_ratio(reports.totals_for(table(spark, tables_dir, "watchlist"),
                                                   table(spark, tables_dir, "tally_posts")))
    return totals.select("keyword", "tweet_count")


def keyword_positive_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlist keyword: count, positive ratio and its percent text."""
    totals = reports.with_ratio(reports.totals_for(table(spark, tables_dir, "watchlist"),
                                                   table(spark, tables_dir, "tally_posts")))
    return totals.select("keyword", "tweet_count", "positive_ratio", "point")


def hourly_sentiment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tallies rolled up to keyword and hour."""
    return reports.hourly_rollup(table(spark, tables_dir, "tally_posts")).select(
        "keyword", "hour_ts", "pos_cnt", "neg_cnt", "tweet_count", "positive_ratio")


def analyzed_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keywords with at least one valid stored tally."""
    return valid_tallies(table(spark, tables_dir, "tally_posts")).select("keyword").distinct()


def keyword_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All keywords with tallies, ranked by total message count."""
    return reports.leaderboard(table(spark, tables_dir, "tally_posts"))


def word_cloud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: the first 50 snapshots merged, top 20 words."""
    return reports.merge_snapshots(table(spark, tables_dir, "cloud_posts"), reports.SNAPSHOT_CAP, 20).select(
        "keyword", "word", "cnt", "rank")


def merge_word_clouds_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: all snapshots merged, top 20 words."""
    return reports.merge_snapshots(table(spark, tables_dir, "cloud_posts"), None, 20).select(
        "keyword", "word", "cnt", "rank")


def keyword_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlist keyword: count, ratio, percent text and top six words."""
    return reports.dashboard(table(spark, tables_dir, "watchlist"),
                             table(spark, tables_dir, "tally_posts"),
                             table(spark, tables_dir, "cloud_posts"))


def dashboard_from_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            cap: int | None = None) -> DataFrame:
    """The keyword dashboard computed straight from messages.

    Matched messages are cut into event-time minute batches once and that
    result is written once; the sentiment tallies and the related-word
    snapshots of every keyword and minute are both computed from it and
    written as the tracker writes them (rerun batches replace their rows).
    Per tracked keyword, totals and the positive ratio sum all its tallies,
    and the top six words merge all its snapshots, or only the first ``cap`` by
    batch time.  Keywords without matches get zero counts.
    """
    out_dir = out_dir or run_dir(spark, "dashboard_from_messages")
    group = ["keyword", "batch_id", "batch_ts"]
    matched = materialize(assign_batches(matches(spark, tables_dir, ["message_id", "ts"]), "ts")
                          .select(*group, "message_id", "text"), f"{out_dir}/_matched")

    classes, features, labels = nb.fit_model(table(spark, tables_dir, "labelled_texts"))
    records = materialize(keyword_records(matched), f"{out_dir}/_records")
    tallies = keyword_tallies(records, classes, features, labels, group, size=records.count())
    tallies = tallies.select(*TALLY_COLUMNS)
    write_tallies(tallies, f"{out_dir}/sentiment")

    words = blank_stop_words(word_rows(matched.select(*group, "text")), en_stop_words(spark, tables_dir))
    top = materialize(top_batch_words(words), f"{out_dir}/related/_top_words")
    _, snapshots = write_snapshots(top, f"{out_dir}/related")

    sums = (read_result(tallies, f"{out_dir}/sentiment").groupBy("keyword")
            .agg(F.sum("pos_cnt").alias("P"), F.sum("neg_cnt").alias("N")))
    totals = (keywords(spark, tables_dir).select("keyword").distinct()
              .join(sums, "keyword", "left")
              .select("keyword", F.coalesce("P", F.lit(0)).cast("long").alias("P"),
                      F.coalesce("N", F.lit(0)).cast("long").alias("N")))
    top = reports.merge_snapshot_maps(snapshots, cap, reports.DASHBOARD_TOP_K)
    return reports.assemble_dashboard(totals, top)
