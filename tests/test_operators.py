"""Hand-worked cases for the DataFrame operators (all rows are made up)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from buzzlens.operators import sentiment as nb
from buzzlens.operators.batches import assign_batches, keyword_in_force, keyword_periods
from buzzlens.operators.keywords import match_keywords, tracked_keywords
from buzzlens.operators.payloads import classify_payloads
from buzzlens.operators.reports import merge_snapshots
from buzzlens.operators.words import batch_snapshots, blank_stop_words, word_rows

T0 = dt.datetime(2024, 1, 1)


def messages(spark):
    # Invented messages: rows 5 (German) and 6 (longer token) do not match.
    rows = [(1, 5, "en", "I love #Xbox! Halo, halo."), (2, 30, "en", "@Sony's playstation or xbox?"),
            (3, 59, "en", "Nintendo\nMario’s the best"), (4, 60, "en", "the xbox  halo"),
            (5, 70, "de", "xbox ist gut"), (6, 80, "en", "xboxone deals"), (7, 180, "en", "xbox down")]
    return spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), lang, text)
                                  for i, s, lang, text in rows],
                                 "message_id long, ts timestamp, received_at timestamp, lang string, text string")


def watch(spark, words):
    return tracked_keywords(spark.createDataFrame([(w, "en") for w in words], "keyword string, lang string"))


def test_end_to_end_related_words(spark):
    kws = watch(spark, ["nintendo", "playstation", "xbox"])
    matched = assign_batches(match_keywords(messages(spark), kws), "ts")
    stops = spark.createDataFrame([("i",), ("the",), ("or",)], "word string")
    words = blank_stop_words(word_rows(matched.select("keyword", "batch_id", "batch_ts", "text")), stops)
    snaps = batch_snapshots(words).collect()
    got = {}
    for r in snaps:
        got.setdefault((r["keyword"], r["batch_ts"].minute), {})[r["word"]] = r["cnt"]
    assert got == {
        ("nintendo", 0): {"best": 1, "mario": 1},
        ("playstation", 0): {"sony": 1, "xbox": 1},
        ("xbox", 0): {"halo": 2, "love": 1, "playstation": 1, "sony": 1},
        ("xbox", 1): {"halo": 1},
        ("xbox", 3): {"down": 1},
    }


def test_cut_before_filter(spark):
    base = [(f"w{i:02d}", 2) for i in range(1, 31)]

    def snapshot(keyword, extra):
        rows = [(keyword, 0, T0, w) for w, c in base + extra for _ in range(c)]
        df = spark.createDataFrame(rows, "keyword string, batch_id long, batch_ts timestamp, word string")
        return sorted(r["word"] for r in batch_snapshots(df).collect())

    assert snapshot("xbox", [("", 9), ("xbox", 9)]) == [f"w{i:02d}" for i in range(1, 21)]
    assert snapshot("xbox", [("", 9), ("xbox", 1)]) == [f"w{i:02d}" for i in range(1, 22)]
    assert snapshot("xbox", [("xbox", 1)]) == [f"w{i:02d}" for i in range(1, 23)]
    assert snapshot("OMG", [("", 9), ("omg", 9)]) == ["omg"] + [f"w{i:02d}" for i in range(1, 21)]


def test_merge_keeps_first_fifty_snapshots(spark):
    rows = [(i, T0 + dt.timedelta(minutes=i), "k", "{'a': 1}", "x") for i in range(50)]
    rows.append((50, T0 + dt.timedelta(minutes=50), "k", "{'z': 999}", "x"))
    posts = spark.createDataFrame(rows, "post_id long, posted_at timestamp, keyword string, "
                                        "related_keywords string, datetime string")
    assert [(r["word"], r["cnt"]) for r in merge_snapshots(posts).collect()] == [("a", 50)]
    first_empty = posts.withColumn("related_keywords",
                                   F.when(F.col("post_id") == 0, "{}").otherwise(F.col("related_keywords")))
    assert [(r["word"], r["cnt"]) for r in merge_snapshots(first_empty).collect()] == [("a", 49)]


def test_payload_reasons(spark):
    # Invented payloads covering each rejection reason.
    values = ['{"text":"hi","lang":"en","user":{"name":"A"}}', '{"text":"","user":{"name":"A"}}',
              '{"limit":{"track":5}}', '{"text":"hi"}', '{"text":"hi","user":{}}',
              '{"text":null,"user":{"name":"A"}}', '{bad', '{"text":"hi","user":{"name":null}}', '[1]']
    df = spark.createDataFrame([(i, T0, v) for i, v in enumerate(values)],
                               "payload_id long, received_at timestamp, value string")
    got = [r["reason"] for r in classify_payloads(df).orderBy("payload_id").collect()]
    assert got == [None, None, "notice", "missing_user", "missing_user_name", "missing_text",
                   "invalid_json", "missing_user_name", "invalid_json"]


def test_tfidf_and_fit_match_hand_values(spark):
    records = spark.createDataFrame([(0, 1, "a@b", 1), (0, 2, "a@c", 1), (0, 3, "a@b@b", 1)],
                                    "batch_id long, message_id long, text string, copies long")
    tf = nb.term_frequencies(records, ["batch_id"], "message_id")
    weights = {(r["message_id"], r["feature"]): r["weight"] for r in nb.batch_tfidf(tf, records, ["batch_id"]).collect()}
    fa, fb, fc = (spark.range(1).select(nb.feature_of(F.lit(t))).first()[0] for t in "abc")
    assert weights[(1, fa)] == 0.0
    assert math.isclose(weights[(1, fb)], math.log(4 / 3))
    assert math.isclose(weights[(2, fc)], math.log(2))
    assert math.isclose(weights[(3, fb)], 2 * math.log(4 / 3))


def test_naive_bayes_scores(spark):
    # Summed weights per class as in a hand-worked example with V = 3.
    weighted = spark.createDataFrame(
        [(1.0, 0, 3.0, 1), (1.0, 1, 1.0, 1), (0.0, 2, 1.0, 1), (0.0, 1, 1.0, 1)],
        "label double, feature long, weight double, copies long")
    records = spark.createDataFrame([(1.0, 1), (1.0, 1), (0.0, 1)], "label double, copies long")
    classes, features = nb.fit_naive_bayes(weighted, records, [0.0, 1.0], num_features=3)
    theta = {(r["label"], r["feature"]): math.exp(r["log_theta"]) for r in features.collect()}
    assert math.isclose(theta[(1.0, 0)], 4 / 7) and math.isclose(theta[(0.0, 2)], 2 / 5)
    prior = {r["label"]: math.exp(r["log_prior"]) for r in classes.collect()}
    assert math.isclose(prior[1.0], 3 / 5)
    probe = spark.createDataFrame([(0, 1, 1, 0, 1.0), (0, 2, 1, 2, 1.0), (0, 3, 1, 1, 0.0)],
                                  "g long, message_id long, copies long, feature long, weight double")
    labels = {r["message_id"]: r["prediction"]
              for r in nb.predict(probe, classes, features, [0.0, 1.0], ["g"], "message_id").collect()}
    assert labels == {1: 1.0, 2: 0.0, 3: 1.0}


def test_scoring_labels_records_as_their_weighed_terms_do(spark):
    # made-up texts
    texts = ["good day", "good good  day", "bad day", "bad news @x", "", "unknown"]
    train = spark.createDataFrame([(i, t, float(t.startswith("good"))) for i, t in enumerate(texts)],
                                  "text_id long, text string, label double")
    classes, features, labels = nb.fit_model(train, "words")
    group, columns = ["keyword", "batch_ts"], "keyword string, batch_ts timestamp, message_id long, text string, copies long"
    records = spark.createDataFrame(
        [("ab"[i % 2], T0 + dt.timedelta(minutes=i % 3), i, texts[i % 6] + " " + texts[i % 5], 1 + i % 2)
         for i in range(90)], columns)
    terms = nb.weigh_terms(nb.term_frequencies(records, group, "message_id", "words", mark_records=True), group)
    expected = nb.predict(terms, classes, features, labels, group, "message_id")
    scored = nb.score_records(records, group, "message_id", classes, features, labels, "words")
    assert scored.columns == expected.columns
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, expected.collect()))
    assert {r.prediction for r in scored.collect()} == {0.0, 1.0}
    # Records are shuffled whole: no shuffle is keyed by a record and so has a row for each of its terms.
    plan = scored._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("message_id" in line for line in shuffles)


def test_keyword_in_force_as_of(spark):
    posts = spark.createDataFrame(
        [(1, T0 + dt.timedelta(minutes=1), "a"), (2, T0 + dt.timedelta(minutes=5), "b"),
         (3, T0 + dt.timedelta(minutes=5), "c"), (4, T0 + dt.timedelta(days=2), None),
         (5, T0 + dt.timedelta(days=3), "d")],
        "post_id long, posted_at timestamp, keyword string")
    periods = {r["post_id"]: r["valid_to"] for r in keyword_periods(posts).collect()}
    assert periods[2] == T0 + dt.timedelta(minutes=5)
    assert periods[3] == T0 + dt.timedelta(days=3) and periods[5] is None
    times = spark.createDataFrame([(m,) for m in [0, 1, 4, 5, 60 * 24 * 2, 60 * 24 * 3, 60 * 24 * 9]], "m long") \
        .withColumn("t", F.timestamp_seconds(F.lit(int(T0.replace(tzinfo=dt.timezone.utc).timestamp())) + F.col("m") * 60))
    got = {r["m"]: r["keyword"] for r in keyword_in_force(times, "t", posts).collect()}
    assert got == {0: "OMG", 1: "a", 4: "a", 5: "c", 2880: "c", 4320: "d", 12960: "d"}
