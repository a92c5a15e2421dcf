"""Jobs around the single active keyword of the one-keyword tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators.batches import (assign_batches, keyword_in_force,
                                        keyword_periods, latest_keyword)
from buzzlens.plans.common import table
from buzzlens.session import run_dir
from buzzlens.sources.sinks import replace_table


def active_keyword(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The keyword in force now; replaces the stored keyword table."""
    out_dir = out_dir or run_dir(spark, "active_keyword")
    current = latest_keyword(table(spark, tables_dir, "keyword_posts"))
    replace_table(current.coalesce(1), f"{out_dir}/keyword")
    return spark.read.parquet(f"{out_dir}/keyword").select("keyword", "post_id", "posted_at")


def active_keyword_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted request with the interval its keyword was in force."""
    return keyword_periods(table(spark, tables_dir, "keyword_posts"))


def tag_batches_active_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival-minute batch, its message count and the keyword in force
    when it closes."""
    msgs = table(spark, tables_dir, "messages").select("received_at")
    batches = (assign_batches(msgs, "received_at").groupBy("batch_id", "batch_ts")
               .agg(F.count("*").alias("message_cnt"))
               .withColumn("_close", F.col("batch_ts") + F.expr("INTERVAL 60 SECONDS")))
    tagged = keyword_in_force(batches, "_close", table(spark, tables_dir, "keyword_posts"))
    return tagged.select("batch_id", "batch_ts", "keyword", "message_cnt")
