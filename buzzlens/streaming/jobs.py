"""Structured Streaming jobs.

Every job reads a folder (or file) of parquet rows as a stream, writes to
tables under ``out_dir`` and checkpoints under ``out_dir/_checkpoints``.  The
``*_job`` functions start the stream; the functions named after the result
they produce run a job over a table folder until the input is consumed and
return what the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators import sentiment as nb
from buzzlens.operators.payloads import classify_payloads, decode_messages, rejected_payloads
from buzzlens.operators.posts import valid_tallies
from buzzlens.plans.sentiment import load_model, save_model
from buzzlens.session import run_dir
from buzzlens.sources.sinks import replace_table
from buzzlens.sources.tables import read_table_stream, source_path
from buzzlens.streaming.runner import epoch_writer, run_to_end, start

MESSAGE_COLUMNS = ["payload_id", "received_at", "message_id", "ts", "lang", "user_name", "text"]


# ------------------------------------------------------------------- ingest

def ingest_payloads_job(spark: SparkSession, source: str, out_dir: str, *,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Decode payloads continuously into messages and a quarantine table."""
    stream = read_table_stream(spark, source, "payloads", max_files_per_trigger)
    to_messages = epoch_writer(f"{out_dir}/messages")
    to_quarantine = epoch_writer(f"{out_dir}/quarantine")

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        classified = classify_payloads(batch).persist()
        to_quarantine(rejected_payloads(classified), epoch_id)
        to_messages(decode_messages(classified), epoch_id)
        classified.unpersist()

    return start(stream, f"{out_dir}/_checkpoints/ingest", "ingest_payloads",
                 foreach_batch=each_batch, available_now=available_now)


def ingest_payloads_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payloads decoded by the streaming ingest job into the messages table."""
    out_dir = out_dir or run_dir(spark, "ingest_payloads_stream")
    run_to_end(ingest_payloads_job(spark, source_path(spark, tables_dir, "payloads"), out_dir))
    return spark.read.parquet(f"{out_dir}/messages").select(*MESSAGE_COLUMNS)


# ------------------------------------------------------------------- dedupe

def dedupe_messages_job(spark: SparkSession, source: str, out_dir: str, *,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append each message id once to ``out_dir/messages``.

    Streaming de-duplication keeps every id it has emitted in the state
    store, hash-partitioned by id, so a micro-batch looks up only its own ids
    and its cost does not grow with the history.  There is no watermark: a
    copy is recognised however late it comes, and no row is dropped for
    being late.  The state grows with the number of distinct ids (a few
    dozen bytes each; use the RocksDB state store provider at scale).  The
    file sink commits each epoch once, so a restart never appends an id twice.
    """
    stream = read_table_stream(spark, source, "messages", max_files_per_trigger)
    return start(stream.dropDuplicates(["message_id"]), f"{out_dir}/_checkpoints/dedupe",
                 "dedupe_messages", sink_path=f"{out_dir}/messages", available_now=available_now)


def dedupe_messages_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The message stream with redelivered copies removed."""
    out_dir = out_dir or run_dir(spark, "dedupe_messages_stream")
    run_to_end(dedupe_messages_job(spark, source_path(spark, tables_dir, "messages"), out_dir))
    return spark.read.parquet(f"{out_dir}/messages").select(
        "message_id", "ts", "received_at", "lang", "user_name", "text")


# ------------------------------------------------------------ running totals

def running_totals_job(spark: SparkSession, source: str, out_dir: str, *,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep per-keyword totals of valid tallies in a state store and
    republish the totals table after every micro-batch."""
    stream = read_table_stream(spark, source, "tally_posts", max_files_per_trigger)
    totals = (valid_tallies(stream).groupBy("keyword")
              .agg(F.sum("pos_cnt").alias("P"), F.sum("neg_cnt").alias("N")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        from buzzlens.functions.parse import positive_ratio
        out = batch.select("keyword", (F.col("P") + F.col("N")).alias("tweet_count"),
                           positive_ratio(F.col("P"), F.col("N")).alias("positive_ratio"))
        replace_table(out, f"{out_dir}/totals")

    return start(totals, f"{out_dir}/_checkpoints/totals", "running_keyword_totals",
                 foreach_batch=publish, output_mode="complete", available_now=available_now)


def running_keyword_totals_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-keyword running totals and positive ratio from streamed tallies."""
    out_dir = out_dir or run_dir(spark, "running_keyword_totals_stream")
    run_to_end(running_totals_job(spark, source_path(spark, tables_dir, "tally_posts"), out_dir))
    return spark.read.parquet(f"{out_dir}/totals").select("keyword", "tweet_count", "positive_ratio")


# ------------------------------------------------------------ model refresh

def _row_feature_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Per labelled row: (label, feature, tf) for each distinct feature, plus
    one (label, -1, 1) row that counts the row itself."""
    feats = F.transform(nb.term_array(F.col("text"), tokenizer), lambda t: nb.feature_of(t))
    pairs = F.transform(F.array_distinct(feats), lambda f: F.struct(
        f.alias("feature"), F.size(F.filter(feats, lambda x: x == f)).cast("long").alias("tf")))
    with_self = F.concat(pairs, F.array(F.struct(F.lit(-1).cast("long").alias("feature"),
                                                 F.lit(1).cast("long").alias("tf"))))
    return (texts.where(F.col("label").isNotNull() & F.col("text").isNotNull())
            .select("label", F.explode(with_self).alias("p"))
            .select("label", "p.feature", "p.tf"))


def model_from_stats(stats: DataFrame, num_features: int = nb.NUM_FEATURES,
                     smoothing: float = nb.SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes from additive statistics over all rows seen.

    ``stats`` holds, per (label, feature), tf_sum = summed term counts and
    rows = rows having the feature; feature -1 counts the class's rows.  TF-IDF
    weights are tf * ln((N+1)/(df+1)), so w_cf = tf_sum_cf * idf_f and every
    input is a sum that a stream can keep adding to.
    """
    lam, v = F.lit(float(smoothing)), F.lit(float(num_features))
    counts = stats.where(F.col("feature") == -1).select("label", F.col("rows").alias("n_c"))
    terms = stats.where(F.col("feature") >= 0)
    n_total = counts.agg(F.sum("n_c")).scalar()
    n_classes = counts.agg(F.count("*")).scalar()
    df = terms.groupBy("feature").agg(F.sum("rows").alias("df"))
    w_cf = (terms.join(df, "feature")
            .select("label", "feature",
                    (F.col("tf_sum") * F.log((n_total + 1) / (F.col("df") + 1))).alias("w_cf")))
    totals = w_cf.groupBy("label").agg(F.sum("w_cf").alias("W_c"))
    classes = (counts.join(totals, "label", "left").withColumn("W_c", F.coalesce("W_c", F.lit(0.0)))
               .select("label",
                       F.log((F.col("n_c") + lam) / (n_total + lam * n_classes)).alias("log_prior"),
                       F.log(lam / (F.col("W_c") + lam * v)).alias("log_unseen"), "W_c"))
    # Every class gets a row for every feature seen: explode the (bounded)
    # class list per feature instead of joining all pairs.
    rows = classes.select("label", "W_c").limit(1001).collect()
    if len(rows) > 1000:
        raise ValueError("more than 1000 classes")
    class_list = F.array(*[F.struct(F.lit(r["label"]).alias("label"), F.lit(r["W_c"]).alias("W_c"))
                           for r in rows]).cast("array<struct<label: double, W_c: double>>")
    seen = df.select("feature", F.explode(class_list).alias("c")).select(
        "feature", F.col("c.label").alias("label"), F.col("c.W_c").alias("W_c"))
    features = (seen.join(w_cf, ["label", "feature"], "left")
                .select("label", "feature",
                        F.log((F.coalesce("w_cf", F.lit(0.0)) + lam) / (F.col("W_c") + lam * v)).alias("log_theta")))
    return classes.drop("W_c"), features


def model_refresh_job(spark: SparkSession, source: str, out_dir: str, *, tokenizer: str = "mention",
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep additive model statistics in a state store and publish the model
    refitted from them after every micro-batch."""
    stream = read_table_stream(spark, source, "labelled_texts", max_files_per_trigger)
    stats = (_row_feature_counts(stream, tokenizer).groupBy("label", "feature")
             .agg(F.sum("tf").alias("tf_sum"), F.count("*").alias("rows")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        snapshot = f"{out_dir}/stats"
        replace_table(batch, snapshot)
        classes, features = model_from_stats(spark.read.parquet(snapshot))
        save_model(spark, classes, features, f"{out_dir}/model", tokenizer)

    return start(stats, f"{out_dir}/_checkpoints/model", "incremental_model_refresh",
                 foreach_batch=publish, output_mode="complete", available_now=available_now)


def incremental_model_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sentiment model as published after the stream has seen every row."""
    out_dir = out_dir or run_dir(spark, "incremental_model_refresh")
    run_to_end(model_refresh_job(spark, source_path(spark, tables_dir, "labelled_texts"), out_dir))
    classes, features, labels, *_ = load_model(spark, f"{out_dir}/model")
    return nb.model_table(classes, features, labels).select("label", "feature", "log_theta", "log_prior", "log_unseen")
