"""Time batches and the single active keyword.

A batch is a tumbling window of ``interval`` seconds: batch_id is
floor(epoch seconds / interval) of a timestamp column (arrival time for live
batches, event time for backfills), and batch_ts is the batch's start.

The single-keyword tracker files every batch under the keyword in force when
the batch closes: the latest accepted "set keyword" request posted at or
before the batch end, or the fallback keyword when there is none.  That lookup
is an as-of join, built here as an equi-join on day buckets plus a range
condition, so no side is ever compared with all of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.functions.text import bucket_start, epoch_bucket

# The keyword a batch is filed under when no keyword was ever set.
FALLBACK_KEYWORD = "OMG"
BATCH_SECONDS = 60
_DAY = 86_400


def assign_batches(df: DataFrame, time_col: str = "received_at",
                   interval: int = BATCH_SECONDS) -> DataFrame:
    """Add batch_id and batch_ts for tumbling ``interval``-second batches."""
    batch_id = epoch_bucket(F.col(time_col), interval)
    return df.withColumn("batch_id", batch_id).withColumn("batch_ts", bucket_start(F.col("batch_id"), interval))


def accepted_keyword_posts(keyword_posts: DataFrame) -> DataFrame:
    """Requests the service accepts: any non-null keyword, exactly as sent."""
    return keyword_posts.where(F.col("keyword").isNotNull())


def latest_keyword(keyword_posts: DataFrame) -> DataFrame:
    """The one keyword in force now, with the fallback when none was accepted.

    A single global aggregate: each task keeps its latest candidate, so the
    final step sees one row per task.
    """
    latest = accepted_keyword_posts(keyword_posts).agg(
        F.max(F.struct("posted_at", "post_id", "keyword")).alias("last"))
    return latest.select(
        F.coalesce(F.col("last.keyword"), F.lit(FALLBACK_KEYWORD)).alias("keyword"),
        F.col("last.post_id").alias("post_id"),
        F.col("last.posted_at").alias("posted_at"))


def keyword_periods(keyword_posts: DataFrame) -> DataFrame:
    """Each accepted request with the interval its keyword was in force.

    valid_to is the next accepted request's posted_at in (posted_at, post_id)
    order, null for the last.  The "next" lookup runs per day bucket; the
    first request of the following non-empty day closes each day's last
    interval, found over a table with one row per day.
    """
    posts = (accepted_keyword_posts(keyword_posts)
             .select("post_id", "keyword", F.col("posted_at").alias("valid_from"))
             .withColumn("_day", epoch_bucket(F.col("valid_from"), _DAY)))
    order = Window.partitionBy("_day").orderBy("valid_from", "post_id")
    within = posts.withColumn("_next", F.lead("valid_from").over(order))
    days = posts.groupBy("_day").agg(F.min("valid_from").alias("_day_first"))
    next_day = days.select(
        "_day", F.lead("_day_first").over(Window.orderBy("_day")).alias("_following"))
    return (within.join(next_day, "_day", "left")
            .select("post_id", "keyword", "valid_from",
                    F.coalesce("_next", "_following").alias("valid_to")))


def keyword_in_force(times: DataFrame, time_col: str, keyword_posts: DataFrame) -> DataFrame:
    """Add ``keyword``: the keyword in force at each row's ``time_col``.

    The keyword of the latest accepted request posted at or before the time,
    ties going to the larger post_id; the fallback keyword before any request.
    Closed intervals are spread over the day buckets they cover and joined on
    the time's day; the one open interval (the latest request) is read once
    and applied as a comparison.  Zero-length intervals (requests sharing a
    timestamp) never match.
    """
    periods = keyword_periods(keyword_posts)
    closed = (periods.where(F.col("valid_to").isNotNull() & (F.col("valid_to") > F.col("valid_from")))
              .withColumn("_cday", F.explode(F.sequence(
                  epoch_bucket(F.col("valid_from"), _DAY),
                  epoch_bucket(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"), _DAY))))
              .select("_cday", F.col("keyword").alias("_closed_kw"),
                      F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")))
    # Exactly one interval is open (the latest request's): fetch that one row.
    latest = (periods.where(F.col("valid_to").isNull())
              .select("keyword", F.unix_micros("valid_from").alias("from_us")).limit(1).collect())
    t = F.col(time_col)
    open_kw = F.lit(None).cast("string")
    if latest:
        open_kw = F.when(F.unix_micros(t) >= F.lit(latest[0]["from_us"]), F.lit(latest[0]["keyword"]))
    tagged = (times.withColumn("_day", epoch_bucket(t, _DAY))
              .join(closed, (F.col("_day") == F.col("_cday")) & (F.col("_from") <= t) & (t < F.col("_to")), "left"))
    return (tagged
            .withColumn("keyword", F.coalesce("_closed_kw", open_kw, F.lit(FALLBACK_KEYWORD)))
            .drop("_day", "_cday", "_closed_kw", "_from", "_to"))
