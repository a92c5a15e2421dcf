"""Sentiment: hashed term frequencies, per-batch TF-IDF and Naive Bayes.

Records carry a ``copies`` column: redeliveries of a message are identical
rows, so instead of inventing a row id for each copy, a record stands for all
copies of one message in one group and counts ``copies`` times in every
statistic (batch size, document frequency, class counts, tallies).

Per-batch IDF is refitted inside every group (keyword and batch).  Scoring
sends whole records to the task of their group and weighs their terms there;
``weigh_terms`` finds the same weights by joins, for a few large groups.

A model is two tables: classes (label, log_prior, log_unseen) and features
(label, feature, log_theta), one row per class and per feature seen in
training.  The feature table is bounded by classes x 2^20 rows, which is
what makes broadcasting it to the scoring tasks safe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.functions.text import (NUM_FEATURES, feature_of, mention_terms,
                                     normalize_word, word_tokens)
from buzzlens.operators.util import broadcast_within
from buzzlens.session import materialize

TOKENIZERS = ("mention", "words", "words_nonempty")
# Laplace smoothing of the multinomial Naive Bayes model.
SMOOTHING = 1.0
# Scores are rounded before the argmax so that summation order cannot flip
# a label between runs or engines.
SCORE_DECIMALS = 9
_MAX_CLASSES = 1000
# Weights of a model that is broadcast (some 100 MB); a larger one is joined by a shuffle.
MAX_BROADCAST_WEIGHTS = 4 * NUM_FEATURES
# Records whose terms one task sorts: some 100 MB of memory for short messages, 200 MB with their texts.
RECORDS_PER_TASK = 25_000


def term_array(text, tokenizer: str = "mention"):
    """The terms of a text under a tokenizer.

    ``mention``: raw pieces between '@' signs (the tracker's classifier input).
    ``words``: normalised word tokens, empty ones kept.
    ``words_nonempty``: normalised word tokens without empty words.
    """
    if tokenizer == "mention":
        return mention_terms(text)
    words = F.transform(word_tokens(text), normalize_word)
    if tokenizer == "words":
        return words
    if tokenizer == "words_nonempty":
        return F.filter(words, lambda w: w != "")
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")


def _keys(group_cols: list[str]) -> list[str]:
    return list(group_cols) if group_cols else []


# A feature id no term hashes to.  Every record gets one term with it, so a
# group's record count is this feature's document frequency, and its weight,
# tf * ln((m + 1) / (m + 1)), is 0: it never changes a score.
RECORD_MARKER = -1


def term_frequencies(records: DataFrame, group_cols: list[str], id_col: str,
                     tokenizer: str = "mention", num_features: int = NUM_FEATURES,
                     extra_cols: list[str] | None = None, mark_records: bool = False) -> DataFrame:
    """(group, id, copies, feature, tf): term counts per record and feature.

    Colliding terms add up.  ``records`` holds the group columns, ``id_col``,
    ``copies`` and ``text``.  ``mark_records`` adds one RECORD_MARKER term
    per record, which ``weigh_terms`` needs.
    """
    keep = _keys(group_cols) + [id_col, "copies"] + (extra_cols or [])
    features = F.transform(term_array(F.col("text"), tokenizer), lambda t: feature_of(t, num_features))
    if mark_records:
        features = F.concat(features, F.array(F.lit(RECORD_MARKER).cast("long")))
    return (records.select(*keep, F.explode(features).alias("feature"))
            .groupBy(*keep, "feature").agg(F.count("*").alias("tf")))


def weigh_terms(tf: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``weight`` = tf * ln((m + 1) / (df + 1)), refitted per group.

    ``tf`` comes from ``term_frequencies(..., mark_records=True)``.  df counts
    the group's records having the feature and m all of its records (the
    marker's df), copies included; a feature found in every record of its
    group weighs 0.  Document frequencies, group sizes and weights all derive
    from the one term-count table, so the records are read and shuffled
    once.  Marker rows stay in the result with weight 0.
    """
    keys = _keys(group_cols)
    df = tf.groupBy(*keys, "feature").agg(
        F.sum(F.when(F.col("tf") > 0, F.col("copies"))).alias("_df"))
    m = df.groupBy(*keys).agg(
        F.max(F.when(F.col("feature") == RECORD_MARKER, F.col("_df"))).alias("_m"))
    # m joins the (group, feature) table, not the term rows, so no join puts
    # all the term rows of one large group into one task.
    df_m = df.join(m, keys)
    weight = F.col("tf") * F.log((F.col("_m") + 1) / (F.col("_df") + 1))
    return tf.join(df_m, keys + ["feature"]).withColumn("weight", weight).drop("_m", "_df")


def batch_tfidf(tf: DataFrame, records: DataFrame, group_cols: list[str],
                size: int | None = None, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``weight`` = tf * ln((m + 1) / (df + 1)) over unmarked term counts.

    m counts the records and df those having the feature, copies included.
    With group columns this is ``weigh_terms`` over marked counts; without,
    the whole input is one batch of m = ``size`` records (counted when not
    given).  df reads the same term-count table the weights come from, so
    the two share one computation.
    """
    keys = _keys(group_cols)
    df = tf.groupBy(*keys, "feature").agg(F.sum(F.when(F.col("tf") > 0, F.col("copies"))).alias("_df"))
    if keys:
        # m joins the (group, feature) table, not the term rows (a handful of
        # groups, such as folds, would otherwise put all rows in a few tasks).
        m = records.groupBy(*keys).agg(F.sum("copies").alias("_m"))
        joined = tf.join(df.join(m, keys), keys + ["feature"])
    else:
        # One batch: df has at most one row per feature, a known bound, so
        # a feature found in most rows does not gather them in one task.
        m = size if size is not None else records.agg(F.sum("copies")).scalar()
        joined = (tf.join(broadcast_within(df, num_features, NUM_FEATURES), "feature")
                  .withColumn("_m", F.lit(m)))
    weight = F.col("tf") * F.log((F.col("_m") + 1) / (F.col("_df") + 1))
    return joined.withColumn("weight", weight).drop("_m", "_df")


def class_counts(records: DataFrame) -> list[tuple[float, int]]:
    """(label, records) per class in ascending label order, copies counted.

    One aggregate whose result is bounded by the class count (checked), so
    the labels, N, C and the training batch size all come from one job.
    """
    rows = (records.groupBy("label").agg(F.sum("copies").alias("n"))
            .limit(_MAX_CLASSES + 1).collect())
    if len(rows) > _MAX_CLASSES:
        raise ValueError(f"more than {_MAX_CLASSES} classes")
    return sorted((float(r["label"]), int(r["n"])) for r in rows)


def class_labels(labels: DataFrame) -> list[float]:
    """The distinct class labels (a bounded, small set) in ascending order."""
    rows = labels.select("label").distinct().limit(_MAX_CLASSES + 1).collect()
    if len(rows) > _MAX_CLASSES:
        raise ValueError(f"more than {_MAX_CLASSES} classes")
    return sorted(r["label"] for r in rows)


def fit_naive_bayes(weighted: DataFrame, records: DataFrame, labels: list[float],
                    model_keys: list[str] | None = None,
                    num_features: int = NUM_FEATURES,
                    smoothing: float = SMOOTHING, n_models: int = 1,
                    stage_path: str | None = None,
                    counts: list[tuple[float, int]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit multinomial Naive Bayes on TF-IDF weights.

    ``weighted`` holds model keys, label, feature, weight and copies;
    ``records`` holds model keys, label and copies.  With n_c records in class
    c of N, summed weights w_cf and W_c, and C classes:
    log_prior = ln((n_c + λ) / (N + λC)), log_theta = ln((w_cf + λ) / (W_c + λV)),
    log_unseen = ln(λ / (W_c + λV)).  Returns (classes, features); features
    has a row per class and per feature seen in any class's training rows.
    ``model_keys`` fits one independent model per key value (e.g. per fold),
    ``n_models`` of them.  With ``stage_path`` the per-class feature weight
    sums (at most classes x 2^20 rows per model) are written there once, so
    saving both model tables does not recompute the TF-IDF of the texts.
    A single model takes its class sizes from ``counts`` (``class_counts``)
    when given, instead of aggregating the records again.
    """
    keys = _keys(model_keys)
    lam = F.lit(float(smoothing))
    v = F.lit(float(num_features))
    if not keys:
        counts = counts if counts is not None else class_counts(records)
        class_sizes = records.sparkSession.createDataFrame(counts, "label double, n_c bigint")
    else:
        class_sizes = records.groupBy(*keys, "label").agg(F.sum("copies").alias("n_c"))
    w_cf = (weighted.groupBy(*keys, "label", "feature")
            .agg(F.sum(F.col("weight") * F.col("copies")).alias("w_cf")))
    if stage_path:
        w_cf = materialize(w_cf, stage_path)
    totals = w_cf.groupBy(*keys, "label").agg(F.sum("w_cf").alias("W_c"))
    if keys:
        per_model = class_sizes.groupBy(*keys).agg(F.sum("n_c").alias("N"), F.count("*").alias("C"))
        classes = class_sizes.join(per_model, keys)
    else:
        classes = (class_sizes.withColumn("N", F.lit(sum(n for _, n in counts)))
                   .withColumn("C", F.lit(len(counts))))
    classes = (classes.join(totals, keys + ["label"], "left")
               .withColumn("W_c", F.coalesce("W_c", F.lit(0.0)))
               .select(*keys, "label",
                       F.log((F.col("n_c") + lam) / (F.col("N") + lam * F.col("C"))).alias("log_prior"),
                       F.log(lam / (F.col("W_c") + lam * v)).alias("log_unseen"),
                       F.col("W_c")))
    # Every feature seen in training gets a row for every class of its model.
    label_array = F.array(*[F.lit(float(x)) for x in labels])
    # Counting w_cf (never null) keeps this branch on the same weight sums
    # as the others, so they are computed once.
    seen = (w_cf.groupBy(*keys, "feature").agg(F.count("w_cf").alias("_n"))
            .select(*keys, "feature", F.explode(label_array).alias("label")))
    dense = seen.join(w_cf, keys + ["label", "feature"], "left")
    # At most n_models x classes rows, a bound known without computing it.
    class_side = broadcast_within(classes.select(*keys, "label", "W_c"), n_models * len(labels))
    features = (dense.join(class_side, keys + ["label"])
                .select(*keys, "label", "feature",
                        F.log((F.coalesce("w_cf", F.lit(0.0)) + lam) / (F.col("W_c") + lam * v))
                        .alias("log_theta")))
    return classes.drop("W_c"), features


def model_table(classes: DataFrame, features: DataFrame, labels: list[float],
                model_keys: list[str] | None = None, n_models: int = 1) -> DataFrame:
    """The model as one table: label, feature, log_theta, log_prior, log_unseen."""
    keys = _keys(model_keys)
    side = broadcast_within(classes, n_models * len(labels))
    return features.join(side, keys + ["label"]).select(
        *keys, "label", "feature", "log_theta", "log_prior", "log_unseen")


def _by_class(labels: list[float], column: str, name: str) -> list[Column]:
    """``column`` of each class side by side, in the order of ``labels``."""
    return [F.max(F.when(F.col("label") == label, F.col(column))).alias(f"{name}{i}")
            for i, label in enumerate(labels)]


def _by_feature(features: DataFrame, labels: list[float], keys: list[str] | None = None) -> DataFrame:
    """One row per feature with every class, so a term row meets its model once."""
    return features.groupBy(*_keys(keys), "feature").agg(*_by_class(labels, "log_theta", "_theta"))


def _class_constants(classes: DataFrame, labels: list[float], keys: list[str] | None = None) -> DataFrame:
    """The priors and unseen-feature weights of all classes as one struct ``_class``."""
    return classes.groupBy(*_keys(keys)).agg(F.struct(
        *_by_class(labels, "log_prior", "_prior"), *_by_class(labels, "log_unseen", "_rest")).alias("_class"))


def _best_label(scores: list[Column], labels: list[float]) -> Column:
    """The label with the best rounded score, and of equal scores the lowest label."""
    best = F.array_max(F.array(*[F.struct(F.round(score, SCORE_DECIMALS).alias("score"), F.lit(-i).alias("place"))
                                 for i, score in enumerate(scores)]))
    return F.element_at(F.array(*[F.lit(float(x)) for x in labels]), 1 - best["place"])


def predict(weighted: DataFrame, classes: DataFrame, features: DataFrame, labels: list[float],
            group_cols: list[str], id_col: str, model_keys: list[str] | None = None,
            n_models: int = 1, num_features: int = NUM_FEATURES, keep: list[str] | None = None) -> DataFrame:
    """Label each record with the class maximising log_prior + Σ weight·log_theta.

    Features never seen in training use the class's log_unseen.  Scores are
    rounded to 9 decimals and ties go to the lower label.  Returns group
    columns, id, copies, the columns ``keep`` and prediction.  A record has
    its ``keep`` columns on one of its term rows, and nulls on the others.
    """
    keep = keep or []
    keys = _keys(model_keys)
    rec = _keys(group_cols) + [id_col, "copies"]
    rec = rec + [k for k in keys if k not in rec]
    if not labels:
        return weighted.select(*rec, *keep, F.lit(None).cast("double").alias("prediction")).limit(0)

    model = _by_feature(features, labels, keys).withColumn("_known", F.lit(True))
    model = broadcast_within(model, n_models * len(labels) * num_features, MAX_BROADCAST_WEIGHTS)
    sums = (weighted.join(model, keys + ["feature"], "left").groupBy(*rec)
            .agg(F.sum(F.when(F.col("_known").isNull(), F.col("weight")).otherwise(0.0)).alias("_unseen"),
                 *[F.sum(F.col("weight") * F.coalesce(f"_theta{i}", F.lit(0.0))).alias(f"_sum{i}")
                   for i in range(len(labels))],
                 *[F.first(c, ignorenulls=True).alias(c) for c in keep]))
    constants = _class_constants(classes, labels, keys)
    if keys:
        sums = sums.join(broadcast_within(constants, n_models), keys)
    else:
        sums = sums.withColumn("_class", constants.scalar())
    scores = [F.col(f"_class._prior{i}") + F.col(f"_sum{i}") + F.col("_unseen") * F.col(f"_class._rest{i}")
              for i in range(len(labels))]
    return sums.select(*rec, *keep, _best_label(scores, labels).alias("prediction"))


def feature_leanings(records: DataFrame, classes: DataFrame, features: DataFrame,
                     tokenizer: str = "words", num_features: int = NUM_FEATURES) -> DataFrame:
    """(feature, lean): what one occurrence adds to a record's score for 1.0 above that for 0.0.

    Inverse document frequencies take ``records``, one row each, as one batch.  A record's scores
    then differ by the sum over its terms, so no term counts per record are needed.
    """
    def difference(column: str) -> Column:
        return (F.max(F.when(F.col("label") == 1.0, F.col(column)))
                - F.max(F.when(F.col("label") == 0.0, F.col(column))))

    terms = F.array_distinct(F.transform(term_array(F.col("text"), tokenizer),
                                         lambda t: feature_of(t, num_features)))
    df = records.select(F.explode(terms).alias("feature")).groupBy("feature").agg(F.count("*").alias("_df"))
    known = features.groupBy("feature").agg(difference("log_theta").alias("_known"))
    unseen = classes.agg(difference("log_unseen")).scalar()
    idf = F.log((F.lit(records.count()) + 1) / (F.col("_df") + 1))
    return df.join(known, "feature", "left").select(
        "feature", (idf * F.coalesce("_known", unseen)).alias("lean"))


def class_odds(classes: DataFrame) -> Column:
    """The log prior of class 1.0 above that of 0.0, as a scalar; null without both classes."""
    return classes.agg(F.max(F.when(F.col("label") == 1.0, F.col("log_prior")))
                       - F.max(F.when(F.col("label") == 0.0, F.col("log_prior")))).scalar()


def tally(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """pos_cnt = records labelled 1.0, neg_cnt = all the others, copies counted."""
    pos = F.sum(F.when(F.col("prediction") == 1.0, F.col("copies")).otherwise(F.lit(0)))
    return (scored.groupBy(*group_cols)
            .agg(pos.cast("long").alias("pos_cnt"), F.sum("copies").cast("long").alias("_n"))
            .withColumn("neg_cnt", F.col("_n") - F.col("pos_cnt")).drop("_n"))


def training_records(labelled: DataFrame) -> DataFrame:
    """Labelled rows with a label, each its own record (copies = 1)."""
    return (labelled.where(F.col("label").isNotNull() & F.col("text").isNotNull())
            .select("text_id", "label", "text", F.lit(1).cast("long").alias("copies")))


def fit_model(labelled: DataFrame, tokenizer: str = "mention", num_features: int = NUM_FEATURES,
              stage_path: str | None = None) -> tuple[DataFrame, DataFrame, list[float]]:
    """Fit the sentiment model on all labelled rows as one batch.

    ``stage_path`` (inside the caller's output folder) stages the weight
    sums when the model is about to be saved.  Returns (classes, features,
    labels).
    """
    records = training_records(labelled)
    counts = class_counts(records)
    labels = [label for label, _ in counts]
    tf = term_frequencies(records, [], "text_id", tokenizer, num_features, extra_cols=["label"])
    weighted = batch_tfidf(tf, records, [], size=sum(n for _, n in counts), num_features=num_features)
    classes, features = fit_naive_bayes(weighted, records, labels, num_features=num_features,
                                        stage_path=stage_path, counts=counts)
    return classes, features, labels


def score_records(records: DataFrame, group_cols: list[str], id_col: str,
                  classes: DataFrame, features: DataFrame, labels: list[float],
                  tokenizer: str = "mention", num_features: int = NUM_FEATURES,
                  size: int | None = None, repeated: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Score records, one row per group and id, whose IDF is refitted within each group.

    A record is shuffled once, as one row with the features of its terms, to the task of its group.
    Document frequencies, weights and scores are all found there, so no row of a single term is shuffled.
    ``repeated`` records may come several times and count once; their copies are collapsed there too.
    The columns ``keep`` are returned with each score.  If the text is one, it travels instead of the
    features, so that what else is read from it needs no join.

    Terms take many times the memory of the packed records, which adaptive execution cannot know when it
    merges partitions.  With ``size``, the number of records or a bound on it, groups are dealt to so many
    tasks that each sorts its terms in memory.
    """
    keys = _keys(group_cols)
    keep = keep or []
    tasks = [] if size is None else [
        max(records.sparkSession.sparkContext.defaultParallelism, math.ceil(size / RECORDS_PER_TASK))]
    terms = F.transform(term_array(F.col("text"), tokenizer), lambda t: feature_of(t, num_features).cast("int"))
    terms = F.array_sort(terms).alias("_features")
    packed = (records.where(F.col("text").isNotNull())
              .select(*keys, id_col, "copies", *keep, *([] if "text" in keep else [terms]))
              .repartition(*tasks, *keys))
    if repeated:
        packed = packed.distinct()
    if "text" in keep:
        packed = packed.select("*", terms)
    packed = packed.withColumn("_m", F.sum("copies").over(Window.partitionBy(*keys)))
    # A term that occurs several times adds its weight as often, but its record counts once.
    counted = F.transform("_features", lambda f, i: F.struct(
        f.cast("long").alias("feature"),
        F.when((i == 0) | (f != F.get("_features", i - 1)), F.col("copies")).otherwise(0).alias("_holds"),
        *[F.when(i == 0, F.col(c)).alias(c) for c in keep]))
    df = F.sum("_holds").over(Window.partitionBy(*keys, "feature"))
    weighted = packed.select(*keys, id_col, "copies", "_m", F.inline(counted)).select(
        *keys, id_col, "copies", "feature", F.log((F.col("_m") + 1) / (df + 1)).alias("weight"), *keep)
    return predict(weighted, classes, features, labels, group_cols, id_col, num_features=num_features, keep=keep)
