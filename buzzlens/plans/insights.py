"""Jobs that explain what the tracked keywords' numbers are about, and what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzlens.functions.parse import decode_dict_text, read_utc_datetime
from buzzlens.functions.text import normalize_word, truncate_to, word_tokens
from buzzlens.operators import sentiment as nb
from buzzlens.operators.keyness import top_characteristic
from buzzlens.operators.keywords import distinct_matches, match_keywords, tracked_keywords
from buzzlens.operators.posts import valid_tallies
from buzzlens.operators.reports import hourly_rollup
from buzzlens.operators.util import broadcast_within
from buzzlens.operators.words import drop_stop_words, rank_words
from buzzlens.plans.common import distinct_messages, en_stop_words, keywords, matches, table
from buzzlens.plans.matching import batch_volume
from buzzlens.plans.sentiment import score_messages_words
from buzzlens.session import materialize, run_dir

HOUR, DAY = 3600, 24 * 3600


def _words_once(text: Column) -> Column:
    """A message's distinct words, and a null that stands for the message itself.

    Counting words then counts messages too, in the same pass.
    """
    words = F.array_distinct(F.transform(word_tokens(text), normalize_word))
    return F.array_append(F.filter(words, lambda w: w != ""), F.lit(None))


def _drop_stop_words(counts: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows without those of English stop words; rows that count messages stay."""
    return drop_stop_words(counts, en_stop_words(spark, tables_dir))


def distinctive_related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, the 20 words most characteristic of its messages.

    A keyword's messages are compared with all others in the languages that it is tracked in.  Word counts of
    whole languages are made once for all keywords; the others' counts are what is left of them.
    """
    tracked = keywords(spark, tables_dir)
    texts = distinct_messages(table(spark, tables_dir, "messages").where("text is not null").select(
        "message_id", "lang", "text"))
    every = texts.join(tracked.select(F.col("kw_lang").alias("lang")).distinct(), "lang", "left_semi")
    every = every.select("lang", F.explode(_words_once(F.col("text"))).alias("word")).groupBy(
        "lang", "word").agg(F.count("*").alias("n"))
    own = match_keywords(texts, tracked).select(
        "keyword", F.explode(_words_once(F.col("text"))).alias("word")).groupBy("keyword", "word").agg(
        F.count("*").alias("a"))
    own = _drop_stop_words(own, spark, tables_dir)
    both = (own.join(tracked, "keyword").withColumnRenamed("word", "own_word")
            .join(every, (F.col("kw_lang") == F.col("lang")) & F.col("own_word").eqNullSafe(F.col("word")))
            .groupBy("keyword", "word").agg(F.max("a").alias("a"), F.sum("n").alias("n")))
    sizes = both.where("word is null").select(
        "keyword", F.col("a").alias("m"), (F.col("n") - F.col("a")).alias("r"))
    counts = both.where("word != keyword").join(sizes, "keyword").withColumn("b", F.col("n") - F.col("a"))
    return top_characteristic(counts, "keyword").select(
        "keyword", "word", F.col("a").alias("msg_cnt"), "score", "rank")


def emerging_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the 20 untracked English words whose use rose most against the 24 hours before."""
    texts = distinct_messages(table(spark, tables_dir, "messages").where(
        "text is not null and lang = 'en'").select("message_id", "ts", "text"))
    hour = F.floor(F.unix_micros("ts") / (HOUR * 1_000_000)).alias("hour")
    counts = texts.select(hour, F.explode(_words_once(F.col("text"))).alias("word")).groupBy(
        "hour", "word").agg(F.count("*").alias("a"))
    counts = _drop_stop_words(counts, spark, tables_dir)
    known = keywords(spark, tables_dir).select(F.col("keyword").alias("word")).distinct()
    day_before = Window.partitionBy("word").orderBy("hour").rangeBetween(-24, -1)
    counts = counts.join(known, "word", "left_anti").withColumn(
        "b", F.coalesce(F.sum("a").over(day_before), F.lit(0)))
    sizes = counts.where("word is null and b > 0").select(
        "hour", F.col("a").alias("m"), F.col("b").alias("r"))
    return top_characteristic(counts.where("word is not null").join(sizes, "hour"), "hour").select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_ts"), "word", F.col("a").alias("msg_cnt"),
        F.col("b").alias("prev_cnt"), "score", "rank")


def related_word_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword and related word, the positive and negative messages that hold both.

    Messages are scored with their texts at hand, and their keywords and words are found there: a text is
    shuffled once, and labels are not joined.
    """
    scored = score_messages_words(spark, tables_dir, keep=["lang", "text"])
    labelled = distinct_matches(match_keywords(scored, keywords(spark, tables_dir)))
    positive = F.count_if(F.col("prediction") == 1.0)
    counts = labelled.select("keyword", "prediction", F.explode(_words_once(F.col("text"))).alias("word")).where(
        "word != '' and word != keyword").groupBy("keyword", "word").agg(
        positive.alias("pos_cnt"), (F.count("*") - positive).alias("neg_cnt"))
    return _drop_stop_words(counts, spark, tables_dir).select("keyword", "word", "pos_cnt", "neg_cnt")


def keyword_quotes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per keyword, the ``k`` messages that speak most clearly for it (label 1.0) and against it (0.0).

    ``strength`` is how far the word-term model's scores for the two lie apart, per word.  A text sent
    several times is quoted once.  There are no quotes unless the labelled texts have both labels.
    """
    messages = materialize(distinct_messages(
        table(spark, tables_dir, "messages").where("text is not null").select("message_id", "lang", "text")),
        f"{run_dir(spark, 'keyword_quotes')}/messages")
    classes, features, _ = nb.fit_model(table(spark, tables_dir, "labelled_texts"), "words")
    leanings = broadcast_within(nb.feature_leanings(messages, classes, features), nb.NUM_FEATURES, nb.NUM_FEATURES)
    found = match_keywords(messages, keywords(spark, tables_dir)).groupBy("keyword", "text").agg(
        F.min("message_id").alias("message_id"))
    terms = F.transform(nb.term_array(F.col("text"), "words"), lambda t: nb.feature_of(t))
    score = nb.class_odds(classes) + F.sum("lean")
    scored = (found.select("keyword", "message_id", F.explode(terms).alias("feature")).join(leanings, "feature")
              .groupBy("keyword", "message_id").agg(F.round(score / F.count("*"), 6).alias("strength"))
              .where("strength != 0")
              .withColumn("label", F.when(F.col("strength") > 0, 1.0).otherwise(0.0)))
    order = Window.partitionBy("keyword", "label").orderBy(F.desc(F.abs("strength")), "message_id")
    quoted = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # Only the ranked messages meet their texts again.
    return quoted.join(messages, "message_id").select("keyword", "label", "rank", "message_id", "text", "strength")


def keyword_burst_minutes(spark: SparkSession, tables_dir: str, factor: float = 3) -> DataFrame:
    """Minutes in which a keyword's matched messages exceed ``factor`` times its median minute."""
    minutes = batch_volume(spark, tables_dir)
    medians = minutes.groupBy("keyword").agg(F.median("tweet_cnt").alias("median_cnt"))
    return minutes.join(medians, "keyword").where(
        F.col("tweet_cnt") > F.lit(factor) * F.col("median_cnt")).select(
        "keyword", "batch_ts", "tweet_cnt", "median_cnt")


def related_word_drift(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Words that enter or leave a keyword's ``k`` top words from one day of snapshots to the next.

    Days without words are skipped.  A day's top words travel as one short array, so
    that each day meets the one before in a window over days.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / (DAY * 1_000_000)).cast("int"))
    counts = (table(spark, tables_dir, "cloud_posts").where("keyword is not null")
              .select("keyword", day.alias("day"), F.inline(decode_dict_text(F.col("related_keywords"))))
              .groupBy("keyword", "day", "word").agg(F.sum("cnt").alias("cnt")))
    tops = rank_words(counts, ["keyword", "day"], k).groupBy("keyword", "day").agg(
        F.collect_list(F.struct("word", "rank")).alias("top"))
    tops = tops.withColumn("before", F.lag("top").over(Window.partitionBy("keyword").orderBy("day")))

    def only_in(these: str, others: str, change: str) -> Column:
        missing = F.filter(these, lambda e: ~F.exists(others, lambda o: o["word"] == e["word"]))
        return F.transform(missing, lambda e: F.struct(
            e["word"].alias("word"), F.lit(change).alias("change"), e["rank"].alias("rank")))

    return tops.where("before is not null").select("keyword", "day", F.inline(F.concat(
        only_in("top", "before", "entered"), only_in("before", "top", "left"))))


def incomplete_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords and minutes with a stored tally but no word snapshot, or the other way round."""
    tallies = valid_tallies(table(spark, tables_dir, "tally_posts"))
    snapshots = table(spark, tables_dir, "cloud_posts").where(
        "keyword is not null and related_keywords is not null")
    stored = [rows.select("keyword", truncate_to(read_utc_datetime(F.col("datetime")), 60)
                          .alias("minute_ts"), F.lit(kind).alias("kind"))
              for rows, kind in ((tallies, "tally"), (snapshots, "snapshot"))]
    kinds = stored[0].unionAll(stored[1]).where("minute_ts is not null").groupBy(
        "keyword", "minute_ts").agg(F.min("kind").alias("first"), F.max("kind").alias("last"))
    return kinds.where("first = last").select(
        "keyword", "minute_ts", F.when(F.col("first") == "tally", "snapshot").otherwise("tally")
        .alias("missing"))


def sentiment_shift_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword and hour, the change of the positive ratio since the last hour with tallies."""
    hours = hourly_rollup(table(spark, tables_dir, "tally_posts"))
    before = Window.partitionBy("keyword").orderBy("hour_ts")
    return hours.select(
        "keyword", "hour_ts", "positive_ratio", F.lag("hour_ts").over(before).alias("prev_hour_ts"),
        (F.col("positive_ratio") - F.lag("positive_ratio").over(before)).alias("change"))


def keyword_top_authors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per keyword, the ``k`` authors with most of its messages, and their share of them."""
    found = distinct_matches(matches(spark, tables_dir, ["message_id", "user_name"]).select(
        "keyword", "message_id", "user_name"))
    counts = found.groupBy("keyword", "user_name").agg(F.count("*").alias("msg_cnt"))
    totals = counts.groupBy("keyword").agg(F.sum("msg_cnt").alias("total"))
    best = Window.partitionBy("keyword").orderBy(F.desc("msg_cnt"), "user_name")
    return (counts.where("user_name is not null").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).join(totals, "keyword")
            .select("keyword", "user_name", "msg_cnt", (F.col("msg_cnt") / F.col("total")).alias("share"),
                    "rank"))
