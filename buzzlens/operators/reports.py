"""Roll-ups over stored tallies and snapshots: the dashboard's numbers.

All per-keyword totals are one grouped aggregate over every keyword at once
(map-side partial sums, then one shuffle of at most one row per keyword per
task), joined to the keyword table at the end.  Keywords compare exactly:
case and spaces are significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.functions.parse import percent_point, positive_ratio, read_utc_datetime
from buzzlens.functions.text import truncate_to
from buzzlens.operators.posts import decoded_words, valid_tallies
from buzzlens.operators.util import global_row_number
from buzzlens.operators.words import rank_words

# Snapshots merged per keyword, oldest first; the merged cloud stops changing
# once a keyword has this many.
SNAPSHOT_CAP = 50
# Merged words the word-cloud endpoint returns, and the dashboard shows.
CLOUD_TOP_K = 20
DASHBOARD_TOP_K = 6


def keyword_totals(tally_posts: DataFrame) -> DataFrame:
    """Per exact keyword of valid tallies: P and N summed, retries included."""
    return (valid_tallies(tally_posts).groupBy("keyword")
            .agg(F.sum("pos_cnt").alias("P"), F.sum("neg_cnt").alias("N")))


def totals_for(keywords: DataFrame, tally_posts: DataFrame) -> DataFrame:
    """keyword, P, N for each distinct keyword (exact), zeros without tallies."""
    kws = keywords.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    return (kws.join(keyword_totals(tally_posts), "keyword", "left")
            .select("keyword", F.coalesce("P", F.lit(0)).cast("long").alias("P"),
                    F.coalesce("N", F.lit(0)).cast("long").alias("N")))


def with_ratio(totals: DataFrame) -> DataFrame:
    """Add tweet_count, positive_ratio and point to a (keyword, P, N) table."""
    return (totals.withColumn("tweet_count", F.col("P") + F.col("N"))
            .withColumn("positive_ratio", positive_ratio(F.col("P"), F.col("N")))
            .withColumn("point", percent_point(F.col("P"), F.col("N"))))


def hourly_rollup(tally_posts: DataFrame) -> DataFrame:
    """Per exact keyword and hour of the batch time: sums and positive ratio.

    Tallies whose datetime text does not read as a UTC time are skipped.
    """
    rows = (valid_tallies(tally_posts)
            .withColumn("batch_ts", read_utc_datetime(F.col("datetime")))
            .where(F.col("batch_ts").isNotNull())
            .withColumn("hour_ts", truncate_to(F.col("batch_ts"), 3600)))
    sums = rows.groupBy("keyword", "hour_ts").agg(F.sum("pos_cnt").alias("pos_cnt"),
                                                  F.sum("neg_cnt").alias("neg_cnt"))
    return (sums.withColumn("tweet_count", F.col("pos_cnt") + F.col("neg_cnt"))
            .withColumn("positive_ratio", positive_ratio(F.col("pos_cnt"), F.col("neg_cnt"))))


def leaderboard(tally_posts: DataFrame) -> DataFrame:
    """Keywords ranked by total message count, then keyword (code points).

    Ranks are dense positions 1, 2, 3, ... with no shared ranks.
    """
    totals = (keyword_totals(tally_posts)
              .select("keyword", (F.col("P") + F.col("N")).alias("tweet_count")))
    return global_row_number(totals, [F.desc("tweet_count"), F.asc("keyword")], "rank")


def first_snapshots(cloud_posts: DataFrame, cap: int | None = SNAPSHOT_CAP) -> DataFrame:
    """Each keyword's first ``cap`` snapshots by (posted_at, post_id).

    Undecodable and empty snapshots count toward the cap.  ``cap=None`` keeps
    all of them.  Spark keeps only ``cap`` rows per keyword on each side of
    the shuffle, so a keyword with millions of snapshots costs no more.
    """
    posts = cloud_posts.where(F.col("keyword").isNotNull())
    if cap is None:
        return posts
    order = Window.partitionBy("keyword").orderBy("posted_at", "post_id")
    return posts.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= cap).drop("_n")


def merge_snapshots(cloud_posts: DataFrame, cap: int | None = SNAPSHOT_CAP,
                    k: int = CLOUD_TOP_K) -> DataFrame:
    """Per keyword: sum decoded word counts over its first ``cap`` snapshots
    and keep the top ``k`` words (sum descending, then word)."""
    words = decoded_words(first_snapshots(cloud_posts, cap))
    sums = words.groupBy("keyword", "word").agg(F.sum("cnt").alias("cnt"))
    return rank_words(sums, ["keyword"], k)


def merge_snapshot_maps(snapshots: DataFrame, cap: int | None = SNAPSHOT_CAP,
                        k: int = CLOUD_TOP_K, order: tuple[str, ...] = ("batch_ts", "batch_id")) -> DataFrame:
    """Per keyword: sum typed snapshot maps over its first ``cap`` snapshots in
    ``order`` (empty ones count toward the cap) and keep the top ``k`` words."""
    kept = snapshots
    if cap is not None:
        first = Window.partitionBy("keyword").orderBy(*order)
        kept = snapshots.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= cap)
    words = kept.select("keyword", F.explode("related_keywords").alias("word", "cnt"))
    sums = words.groupBy("keyword", "word").agg(F.sum("cnt").alias("cnt"))
    return rank_words(sums, ["keyword"], k)


def assemble_dashboard(totals: DataFrame, top: DataFrame) -> DataFrame:
    """Join per-keyword totals (keyword, P, N) with ranked top words (keyword,
    word, rank): count, ratio, percent text and the words in rank order."""
    words = (top.groupBy("keyword")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("_top")))
    return (with_ratio(totals).join(words, "keyword", "left")
            .select("keyword", "tweet_count", "positive_ratio", "point",
                    F.coalesce(F.transform("_top", lambda e: e["word"]),
                               F.array().cast("array<string>")).alias("top_words")))


def dashboard(watchlist: DataFrame, tally_posts: DataFrame, cloud_posts: DataFrame) -> DataFrame:
    """Per distinct watchlist keyword (exact): count, ratio, point, top six words."""
    return assemble_dashboard(totals_for(watchlist, tally_posts),
                              merge_snapshots(cloud_posts, SNAPSHOT_CAP, DASHBOARD_TOP_K))
