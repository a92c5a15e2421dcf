"""Jobs over the stored posts: validation, history, import and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators.payloads import (classify_payloads, decoded_payloads,
                                         rejection_counts)
from buzzlens.operators.posts import (check_cloud_posts, check_keyword_posts,
                                      check_tally_posts, decode_failures,
                                      decoded_snapshots, decoded_words,
                                      export_dict_text, typed_tallies, valid_tallies)
from buzzlens.plans.common import table
from buzzlens.session import materialize, run_dir
from buzzlens.sources.sinks import merge_into, read_result, replace_table

DEFAULT_KEYWORD = "zentrix"
TALLY_HISTORY_COLUMNS = ["post_id", "posted_at", "keyword", "pos_cnt", "neg_cnt", "datetime", "batch_ts"]
SNAPSHOT_HISTORY_COLUMNS = ["post_id", "posted_at", "keyword", "datetime", "related", "decoded"]
# Post ids rise with time, so each part of an imported history holds a stretch of 2^20 of them.
PART_BITS = 20
MESSAGE_COLUMNS = ["payload_id", "received_at", "message_id", "ts", "lang", "user_name", "text"]


def _id_range() -> Column:
    """The part of a history that a post belongs to; posts without an id share one."""
    return F.coalesce(F.shiftright("post_id", PART_BITS), F.lit(-1))


def _batch_day() -> Column:
    """Days since 1970 of a tally's batch; times that cannot be read share one number."""
    return F.coalesce(F.unix_date(F.substring("datetime", 1, 10).try_cast("date")), F.lit(-1))


def validate_tally_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posted tally checked against the store's field rules."""
    return check_tally_posts(table(spark, tables_dir, "tally_posts")).select("post_id", "valid", "reason")


def validate_cloud_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posted word snapshot checked against the store's field rules."""
    return check_cloud_posts(table(spark, tables_dir, "cloud_posts")).select("post_id", "valid", "reason")


def validate_keyword_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each set-keyword request flagged accepted or rejected; rejected
    requests are written to a quarantine table."""
    out_dir = out_dir or run_dir(spark, "validate_keyword_posts")
    checked = check_keyword_posts(table(spark, tables_dir, "keyword_posts"))
    replace_table(checked.where(~F.col("valid")).withColumn("reason", F.lit("keyword")),
                  f"{out_dir}/quarantine")
    return checked.select("post_id", "valid")


def tally_history(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every valid stored tally for one exact keyword."""
    tallies = valid_tallies(table(spark, tables_dir, "tally_posts").where(F.col("keyword") == keyword))
    return tallies.select("post_id", "keyword", "pos_cnt", "neg_cnt", "datetime")


def cloud_history(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every stored word snapshot for one exact keyword, text as stored."""
    posts = table(spark, tables_dir, "cloud_posts")
    return (posts.where((F.col("keyword") == keyword) & F.col("related_keywords").isNotNull()
                        & F.col("datetime").isNotNull())
            .select("post_id", "keyword", "related_keywords", "datetime"))


def dedupe_tally_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse retried tallies (same keyword, datetime and counts) to the
    first post, merged into the sentiment history so reruns add nothing."""
    out_dir = out_dir or run_dir(spark, "dedupe_tally_posts")
    tallies = valid_tallies(table(spark, tables_dir, "tally_posts")).select(
        "post_id", "keyword", "pos_cnt", "neg_cnt", "datetime")
    merge_into(spark, tallies, f"{out_dir}/sentiment_history",
               ["keyword", "datetime", "pos_cnt", "neg_cnt"], prefer=[F.col("post_id")], part=_batch_day())
    return read_result(tallies, f"{out_dir}/sentiment_history")


def import_tally_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate posted tallies, quarantine rejects with the failing field,
    and upsert accepted ones by post_id into a typed sentiment history."""
    out_dir = out_dir or run_dir(spark, "import_tally_posts")
    posts = table(spark, tables_dir, "tally_posts")
    checked = check_tally_posts(posts)
    replace_table(checked.where(~F.col("valid")).select(*posts.columns, "reason"), f"{out_dir}/quarantine")
    tallies = typed_tallies(posts).select(*TALLY_HISTORY_COLUMNS)
    merge_into(spark, tallies, f"{out_dir}/sentiment_history", ["post_id"], part=_id_range())
    return read_result(tallies, f"{out_dir}/sentiment_history")


def import_cloud_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate posted snapshots, decode their dictionary text into typed
    maps, quarantine rejects and upsert the rest by post_id."""
    out_dir = out_dir or run_dir(spark, "import_cloud_posts")
    posts = table(spark, tables_dir, "cloud_posts")
    checked = check_cloud_posts(posts)
    replace_table(checked.where(~F.col("valid")).select(*posts.columns, "reason"), f"{out_dir}/quarantine")
    snapshots = decoded_snapshots(posts).select(*SNAPSHOT_HISTORY_COLUMNS)
    merge_into(spark, snapshots, f"{out_dir}/snapshot_history", ["post_id"], part=_id_range())
    return read_result(snapshots, f"{out_dir}/snapshot_history")


def decode_cloud_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshots decoded into (post, word, count) rows; undecodable
    snapshots give nothing."""
    return decoded_words(table(spark, tables_dir, "cloud_posts")).select("post_id", "keyword", "word", "cnt")


def decode_cloud_text_lossy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshots decoded the legacy way (quote swap, strict JSON)."""
    return decoded_words(table(spark, tables_dir, "cloud_posts"), legacy=True).select(
        "post_id", "keyword", "word", "cnt")


def cloud_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: snapshots, empty ones, and those each reader loses."""
    return decode_failures(table(spark, tables_dir, "cloud_posts"))


def export_cloud_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decodable snapshots re-rendered as legacy dictionary text and written
    as a folder of JSON-lines files."""
    out_dir = out_dir or run_dir(spark, "export_cloud_text")
    exported = export_dict_text(table(spark, tables_dir, "cloud_posts"))
    exported.write.mode("overwrite").json(f"{out_dir}/export")
    return spark.read.schema("post_id bigint, text string").json(f"{out_dir}/export")


def payload_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads counted by reason."""
    return rejection_counts(table(spark, tables_dir, "payloads"))


def ingest_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode raw payloads into the typed messages table and quarantine the
    rejected ones with a reason.  Both outputs are replaced on a rerun."""
    out_dir = out_dir or run_dir(spark, "ingest_payloads")
    # Parse every document once; both tables are then written from the
    # decoded rows without parsing again.
    decoded = materialize(decoded_payloads(classify_payloads(table(spark, tables_dir, "payloads"))),
                          f"{out_dir}/_decoded")
    replace_table(decoded.where(F.col("reason").isNotNull())
                  .select("payload_id", "received_at", "value", "reason"), f"{out_dir}/quarantine")
    replace_table(decoded.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS), f"{out_dir}/messages")
    return spark.read.parquet(f"{out_dir}/messages").select(*MESSAGE_COLUMNS)
