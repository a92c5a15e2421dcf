"""Stored posts: validation, decoding and re-encoding.

Tallies, word snapshots and keyword requests reach the store as text fields.
These operators apply the store's field rules in bulk, read the counts and the
dictionary text into typed columns, and write the text form back out.  Every
one is a row-wise projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.functions.parse import (decode_dict_text, decode_dict_text_legacy,
                                      read_long, read_utc_datetime, render_dict_text)


def _first_failure(checks: list[tuple[str, object]]):
    """Name of the first failing check, or null when all pass."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return reason


def check_tally_posts(tally_posts: DataFrame) -> DataFrame:
    """Add pos/neg as integers, ``valid`` and the first failing field ``reason``.

    Checks in order: keyword non-null, pos_cnt and neg_cnt read as 64-bit
    integers, datetime non-null.  No range or format check applies.
    """
    df = (tally_posts.withColumn("pos", read_long(F.col("pos_cnt")))
          .withColumn("neg", read_long(F.col("neg_cnt"))))
    reason = _first_failure([
        ("keyword", F.col("keyword").isNotNull()),
        ("pos_cnt", F.col("pos").isNotNull()),
        ("neg_cnt", F.col("neg").isNotNull()),
        ("datetime", F.col("datetime").isNotNull()),
    ])
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def valid_tallies(tally_posts: DataFrame) -> DataFrame:
    """Accepted tallies with typed counts: post_id, posted_at, keyword,
    pos_cnt, neg_cnt (bigint) and datetime (text as stored)."""
    return (check_tally_posts(tally_posts).where("valid")
            .select("post_id", "posted_at", "keyword",
                    F.col("pos").alias("pos_cnt"), F.col("neg").alias("neg_cnt"), "datetime"))


def typed_tallies(tally_posts: DataFrame) -> DataFrame:
    """Accepted tallies plus batch_ts, the datetime text read as UTC (or null)."""
    return valid_tallies(tally_posts).withColumn("batch_ts", read_utc_datetime(F.col("datetime")))


def check_cloud_posts(cloud_posts: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason``: keyword, related_keywords, datetime non-null."""
    reason = _first_failure([
        ("keyword", F.col("keyword").isNotNull()),
        ("related_keywords", F.col("related_keywords").isNotNull()),
        ("datetime", F.col("datetime").isNotNull()),
    ])
    return cloud_posts.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def check_keyword_posts(keyword_posts: DataFrame) -> DataFrame:
    """Add ``valid``: a request is accepted when its keyword is non-null."""
    return keyword_posts.withColumn("valid", F.col("keyword").isNotNull())


def with_decoded(cloud_posts: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``pairs``: the decoded (word, cnt) array, null when undecodable."""
    decode = decode_dict_text_legacy if legacy else decode_dict_text
    return cloud_posts.withColumn("pairs", decode(F.col("related_keywords")))


def decoded_words(cloud_posts: DataFrame, legacy: bool = False) -> DataFrame:
    """One row per post and decoded word: post_id, keyword, word, cnt.

    Undecodable snapshots give no rows; a repeated key keeps its last value.
    """
    return (with_decoded(cloud_posts, legacy)
            .select("post_id", "keyword", "posted_at", F.explode("pairs").alias("p"))
            .select("post_id", "keyword", "posted_at",
                    F.col("p.word").alias("word"), F.col("p.cnt").alias("cnt")))


def decoded_snapshots(cloud_posts: DataFrame) -> DataFrame:
    """Accepted snapshots with ``related`` (typed map) and ``decoded`` flag."""
    accepted = check_cloud_posts(cloud_posts).where("valid")
    pairs = decode_dict_text(F.col("related_keywords"))
    as_map = F.map_from_entries(F.transform(pairs, lambda p: F.struct(p["word"].alias("k"), p["cnt"].alias("v"))))
    return accepted.select(
        "post_id", "posted_at", "keyword", "datetime",
        F.coalesce(as_map, F.create_map().cast("map<string,bigint>")).alias("related"),
        pairs.isNotNull().alias("decoded"))


def export_dict_text(cloud_posts: DataFrame) -> DataFrame:
    """Decodable snapshots re-rendered in the legacy dictionary-text form."""
    decoded = with_decoded(cloud_posts).where(F.col("pairs").isNotNull())
    return decoded.select("post_id", render_dict_text(F.col("pairs")).alias("text"))


def decode_failures(cloud_posts: DataFrame) -> DataFrame:
    """Per exact keyword: snapshots, empty ones, and failures of each reader."""
    strict = decode_dict_text(F.col("related_keywords"))
    legacy = decode_dict_text_legacy(F.col("related_keywords"))
    return (cloud_posts.where(F.col("keyword").isNotNull())
            .select("keyword", strict.alias("s"), legacy.alias("l"))
            .groupBy("keyword")
            .agg(F.count("*").alias("snapshots"),
                 F.count_if(F.col("s").isNotNull() & (F.size("s") == 0)).alias("empty_cnt"),
                 F.count_if(F.col("s").isNull()).alias("failed_strict"),
                 F.count_if(F.col("l").isNull()).alias("failed_legacy")))
