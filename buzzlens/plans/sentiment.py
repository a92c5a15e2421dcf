"""Sentiment jobs: features, model fitting, scoring, evaluation and tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.functions.text import NUM_FEATURES
from buzzlens.operators import sentiment as nb
from buzzlens.operators.batches import assign_batches, keyword_in_force
from buzzlens.operators.words import rank_words
from buzzlens.plans.common import distinct_messages, matches, table
from buzzlens.session import materialize, run_dir
from buzzlens.sources.sinks import read_result, replace_partitions, replace_table

MODEL_COLUMNS = ["label", "feature", "log_theta", "log_prior", "log_unseen"]
TALLY_COLUMNS = ["keyword", "batch_id", "batch_ts", "pos_cnt", "neg_cnt"]


# ------------------------------------------------------------------ model io

def save_model(spark: SparkSession, classes: DataFrame, features: DataFrame, path: str,
               tokenizer: str, num_features: int = NUM_FEATURES) -> None:
    """Save the class and feature tables with the tokenizer and feature count."""
    replace_table(classes, f"{path}/classes")
    replace_table(features, f"{path}/features")
    meta = spark.createDataFrame([(tokenizer, num_features)], "tokenizer string, num_features bigint")
    replace_table(meta.coalesce(1), f"{path}/settings")


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, list[float], str, int]:
    """Load (classes, features, labels, tokenizer, num_features)."""
    classes = spark.read.parquet(f"{path}/classes")
    features = spark.read.parquet(f"{path}/features")
    settings = spark.read.parquet(f"{path}/settings").first()
    return classes, features, nb.class_labels(classes), settings["tokenizer"], settings["num_features"]


# ------------------------------------------------------------------ features

def hashed_term_counts(spark: SparkSession, tables_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Each labelled text's '@' terms hashed into the feature space and counted."""
    texts = (table(spark, tables_dir, "labelled_texts").where(F.col("text").isNotNull())
             .select("text_id", "text", F.lit(1).cast("long").alias("copies")))
    return nb.term_frequencies(texts, [], "text_id", "mention", num_features).select("text_id", "feature", "tf")


def _arrival_records(messages: DataFrame) -> DataFrame:
    """Messages with text as records of their arrival-minute batch."""
    return assign_batches(messages.where(F.col("text").isNotNull()), "received_at").withColumn(
        "copies", F.lit(1).cast("long"))


def batch_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term weights of each message with IDF refitted per arrival minute."""
    records = _arrival_records(distinct_messages(
        table(spark, tables_dir, "messages").select("message_id", "received_at", "text")))
    tf = nb.term_frequencies(records, ["batch_id"], "message_id", "mention", mark_records=True)
    return (nb.weigh_terms(tf, ["batch_id"]).where(F.col("feature") != nb.RECORD_MARKER)
            .select("batch_id", "message_id", "feature", "tf", "weight"))


# ------------------------------------------------------------------- fitting

def _fit_and_save(spark: SparkSession, tables_dir: str, tokenizer: str, out_dir: str | None,
                  job: str) -> DataFrame:
    out_dir = out_dir or run_dir(spark, job)
    classes, features, _ = nb.fit_model(table(spark, tables_dir, "labelled_texts"), tokenizer,
                                        stage_path=f"{out_dir}/_model_weights")
    save_model(spark, classes, features, f"{out_dir}/model", tokenizer)
    saved_classes, saved_features, labels, *_ = load_model(spark, f"{out_dir}/model")
    return nb.model_table(saved_classes, saved_features, labels).select(*MODEL_COLUMNS)


def fit_sentiment_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit Naive Bayes on TF-IDF of '@' terms of labelled texts and save it."""
    return _fit_and_save(spark, tables_dir, "mention", out_dir, "fit_sentiment_model")


def fit_sentiment_model_words(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the same model on normalised word terms and save it."""
    return _fit_and_save(spark, tables_dir, "words", out_dir, "fit_sentiment_model_words")


# ------------------------------------------------------------------- scoring

def _score_messages(spark: SparkSession, tables_dir: str, tokenizer: str,
                    keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    classes, features, labels = nb.fit_model(table(spark, tables_dir, "labelled_texts"), tokenizer)
    # Whole texts go to their minute's task first; else they are split into terms where they are read.
    messages = table(spark, tables_dir, "messages", spread="text" not in keep)
    # Copies of a message share its minute, so they are collapsed where the minute is scored.
    scored = nb.score_records(_arrival_records(messages), ["batch_id"], "message_id", classes, features, labels,
                              tokenizer, size=messages.count(), repeated=True, keep=keep)
    return scored.select("message_id", "batch_id", "prediction", *keep)


def score_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message labelled with the '@'-term model, each arrival
    minute scored with its own IDF."""
    return _score_messages(spark, tables_dir, "mention")


def score_messages_words(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Every distinct message labelled with the word-term model, with the message's columns ``keep``."""
    return _score_messages(spark, tables_dir, "words", keep)


# ---------------------------------------------------------------- evaluation

def _folded(spark: SparkSession, tables_dir: str, folds: int) -> DataFrame:
    return nb.training_records(table(spark, tables_dir, "labelled_texts")).withColumn(
        "fold", F.pmod(F.col("text_id"), F.lit(folds)).cast("int"))


def cross_validate(records: DataFrame, folds: list[int], tokenizer: str = "mention") -> DataFrame:
    """Score each fold with a model trained on the other folds.

    Training rows are replicated once per fold they train (folds - 1 copies),
    and all models are fitted together, keyed by fold.  Returns fold,
    text_id, label and prediction.
    """
    labels = nb.class_labels(records)
    train = (records.withColumn("model", F.explode(F.array(*[F.lit(f) for f in folds])))
             .where(F.col("model") != F.col("fold")))
    tf = nb.term_frequencies(train, ["model"], "text_id", tokenizer, extra_cols=["label"])
    weighted = nb.batch_tfidf(tf, train, ["model"])
    classes, features = nb.fit_naive_bayes(weighted, train, labels, model_keys=["model"],
                                           n_models=len(folds))
    test = records.withColumn("model", F.col("fold"))
    test_tf = nb.term_frequencies(test, ["model"], "text_id", tokenizer, mark_records=True)
    test_weighted = nb.weigh_terms(test_tf, ["model"])
    scored = nb.predict(test_weighted, classes, features, labels, ["model"], "text_id",
                        model_keys=["model"], n_models=len(folds))
    return (scored.join(test.select("model", "text_id", "label"), ["model", "text_id"])
            .select(F.col("model").alias("fold"), "text_id", "label", "prediction"))


def sentiment_model_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion table on held-out texts (text_id mod 5 = 0)."""
    records = _folded(spark, tables_dir, 5).withColumn(
        "fold", F.when(F.col("fold") == 0, F.lit(0)).otherwise(F.lit(1)))
    result = cross_validate(records, [0, 1]).where(F.col("fold") == 0)
    return result.groupBy("label", "prediction").agg(F.count("*").alias("cnt"))


def sentiment_cross_validation(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated accuracy (fold = text_id mod 5)."""
    result = cross_validate(_folded(spark, tables_dir, folds), list(range(folds)))
    return (result.groupBy("fold")
            .agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def top_sentiment_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The words most indicative of each class under the word-term model:
    score = log_theta of the class minus the mean log_theta of the others."""
    labelled = table(spark, tables_dir, "labelled_texts")
    classes, features, labels = nb.fit_model(labelled, "words_nonempty")
    n = len(labels)
    per_feature = features.groupBy("feature").agg(F.sum("log_theta").alias("_all"))
    scored = (features.join(per_feature, "feature")
              # rounded, as the last digits of a sum follow the order of its rows and would break ties
              .withColumn("score", F.round(F.col("log_theta") - (F.col("_all") - F.col("log_theta"))
                                           / F.lit(max(n - 1, 1)), nb.SCORE_DECIMALS))
              .select("label", "feature", "score"))
    records = nb.training_records(labelled)
    words = (records.select(F.explode(nb.term_array(F.col("text"), "words_nonempty")).alias("word"))
             .distinct().withColumn("feature", nb.feature_of(F.col("word"))))
    ranked = (scored.join(words, "feature")
              .withColumnRenamed("score", "cnt"))
    top = rank_words(ranked, ["label"], k)
    return top.select("label", "word", F.col("cnt").alias("score"), "rank")


# -------------------------------------------------------------------- tallies

def keyword_records(matched: DataFrame) -> DataFrame:
    """Matched rows as records per (keyword, batch, message), copies counted."""
    return (matched.groupBy("keyword", "batch_id", "batch_ts", "message_id", "text")
            .agg(F.count("*").alias("copies")))


def keyword_tallies(records: DataFrame, classes: DataFrame, features: DataFrame, labels: list[float],
                    group_cols: list[str], tokenizer: str = "mention", size: int | None = None) -> DataFrame:
    scored = nb.score_records(records, group_cols, "message_id", classes, features, labels, tokenizer, size=size)
    return nb.tally(scored, group_cols)


def write_tallies(tallies: DataFrame, path: str) -> None:
    """Replace the tallies of every batch hour present (a rerun adds nothing)."""
    replace_partitions(tallies.withColumn("batch_hour", (F.col("batch_id") / 60).cast("long")),
                       path, ["batch_hour"], by_keyword=True)


def sentiment_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyword sentiment tallies for the whole history, batches cut by event
    time, written so that rerun batches replace their rows."""
    out_dir = out_dir or run_dir(spark, "sentiment_backfill")
    classes, features, labels = nb.fit_model(table(spark, tables_dir, "labelled_texts"))
    matched = assign_batches(matches(spark, tables_dir, ["message_id", "ts"]), "ts")
    # Term counts, document frequencies and batch sizes all start from the
    # records; writing them once keeps the scan, match and shuffle single.
    records = materialize(keyword_records(matched), f"{out_dir}/_records")
    tallies = keyword_tallies(records, classes, features, labels, ["keyword", "batch_id", "batch_ts"],
                              size=records.count())
    tallies = tallies.select(*TALLY_COLUMNS)
    write_tallies(tallies, f"{out_dir}/sentiment")
    return read_result(tallies, f"{out_dir}/sentiment")


def active_keyword_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sentiment per arrival minute over all messages, each tally filed under
    the keyword in force when the batch closes, appended to the sentiment table."""
    out_dir = out_dir or run_dir(spark, "active_keyword_sentiment")
    classes, features, labels = nb.fit_model(table(spark, tables_dir, "labelled_texts"))
    msgs = table(spark, tables_dir, "messages").select("message_id", "received_at", "text")
    batched = assign_batches(msgs.where(F.col("text").isNotNull()), "received_at")
    records = (batched.groupBy("batch_id", "batch_ts", "message_id", "text")
               .agg(F.count("*").alias("copies")))
    tallies = keyword_tallies(records, classes, features, labels, ["batch_id", "batch_ts"], size=msgs.count())
    closes = tallies.withColumn("_close", F.col("batch_ts") + F.expr("INTERVAL 60 SECONDS"))
    tagged = keyword_in_force(closes, "_close", table(spark, tables_dir, "keyword_posts"))
    cols = ["batch_id", "batch_ts", "keyword", "pos_cnt", "neg_cnt"]
    write_tallies(tagged.select(*cols), f"{out_dir}/sentiment")
    return read_result(tagged.select(*cols), f"{out_dir}/sentiment")
