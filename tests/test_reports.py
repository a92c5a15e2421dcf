"""Hand-worked cases of the jobs over messages, stored posts and labelled texts (all rows are made up)."""

import datetime as dt
import math
import re
from collections import Counter
from hashlib import md5

import pytest

from buzzlens.plans import active, dashboard, sentiment, store

T0 = dt.datetime(2024, 3, 4, 10, 0, 30)


def later(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rows(df):
    return sorted(map(tuple, df.collect()))


def message(i, text, lang="en", lag=0):
    return (i, T0, later(lag), lang, "u", text)


@pytest.fixture()
def tallies(tables):
    posts = [("zed", " 2 ", "+1", "2024-03-04 10:00:00"), ("zed", "2", "1", "2024-03-04 10:59:59.999999"),
             ("zed", "2", "0", "2024-03-04 11:00:00"), ("Zed", "3", "5", "soon"), ("", "-1", "0", "2024-03-04 11:00:00"),
             ("ann", "8", "0", "2024-03-04 12:00:00"), ("bad", "1.5", "0", "2024-03-04 11:00:00"),
             (None, "1", "1", "2024-03-04 11:00:00"), ("none", "1", "1", None)]
    return tables(tally_posts=[(i, T0, *p) for i, p in enumerate(posts)])


def test_hours_sum_their_tallies(spark, tallies):
    hour = later(-30)
    assert rows(dashboard.hourly_sentiment_rollup(spark, tallies)) == [
        ("", later(3570), -1, 0, -1, 1.0), ("ann", later(7170), 8, 0, 8, 1.0),
        ("zed", hour, 4, 2, 6, 4 / 6), ("zed", later(3570), 2, 0, 2, 1.0)]


def test_equal_counts_rank_by_keyword(spark, tallies):
    found = dashboard.keyword_leaderboard(spark, tallies).collect()
    assert sorted((r["rank"], r["keyword"], r["tweet_count"]) for r in found) == [
        (1, "Zed", 8), (2, "ann", 8), (3, "zed", 8), (4, "", -1)]
    assert rows(dashboard.analyzed_keywords(spark, tallies)) == [("",), ("Zed",), ("ann",), ("zed",)]


@pytest.mark.parametrize("posts, want", [
    ([(1, T0, "a"), (3, later(1), "B "), (2, later(1), "c"), (4, later(2), None)], ("B ", 3, later(1))),
    ([(1, T0, "a"), (2, later(1), "")], ("", 2, later(1))), ([(4, T0, None)], ("OMG", None, None))])
def test_the_latest_request_is_in_force(spark, tables, scratch, posts, want):
    found = active.active_keyword(spark, tables(keyword_posts=posts), f"{scratch}/out")
    assert rows(found) == [want]


def test_unreadable_snapshots_are_counted_by_reader(spark, tables):
    texts = ["{}", "{'a': 1}", "junk", None, '{"don\'t": 2}', "{'a*': 1}", "{'a': 1.5}"]
    found = store.cloud_decode_failures(spark, tables(
        cloud_posts=[(i, T0, "zed", t, "x") for i, t in enumerate(texts)] + [(9, T0, None, "{}", "x")]))
    assert [(r.keyword, r.snapshots, r.empty_cnt, r.failed_strict, r.failed_legacy) for r in found.collect()] \
        == [("zed", 7, 1, 3, 4)]


# ------------------------------------------------------------------ sentiment

def weights(texts, split):
    """Each text's features with their TF-IDF weights, the texts being one batch."""
    counts = [Counter(md5(t.encode()).hexdigest()[:5] for t in split(text)) for text in texts]
    df = Counter(f for c in counts for f in c)
    return [{f: n * math.log((len(texts) + 1) / (df[f] + 1)) for f, n in c.items()} for c in counts]


def thetas(train, split):
    """Per class, a function from a feature to its log probability."""
    sums = {0.0: Counter(), 1.0: Counter()}
    for (_, _, label), found in zip(train, weights([t for _, t, _ in train], split), strict=True):
        sums[label].update(found)
    return {c: lambda f, w=w: math.log((w[f] + 1) / (sum(w.values()) + 2 ** 20)) for c, w in sums.items()}


def predictions(train, test):
    theta, sizes = thetas(train, lambda t: t.split("@")), Counter(label for _, _, label in train)
    for found in weights([t for _, t, _ in test], lambda t: t.split("@")):
        score = {c: round(math.log((sizes[c] + 1) / (len(train) + 2))
                          + sum(w * theta[c](f) for f, w in found.items()), 9) for c in (0.0, 1.0)}
        yield max(score, key=lambda c: (score[c], -c))


@pytest.fixture()
def labelled(tables):
    good, bad = ["good day", "fine", "so nice"], ["bad day", "poor", "so sad"]
    texts = [(i, "@".join((good, bad)[(i * 7 % 11) % 2][(i * k) % 3] if (i + k) % 4 else "day" for k in range(1, 5)),
              float((i * 7 % 11) % 2 == (i % 9 == 0))) for i in range(40)] + [(40, "", 1.0), (41, "fine@fine", 0.0)]
    folder = tables(labelled_texts=[(*t, "en") for t in texts] + [(50, "bad", None, "en")])
    return folder, texts


def test_held_out_texts_are_judged_by_the_formula(spark, labelled):
    folder, texts = labelled
    folds = [([t for t in texts if t[0] % 5 != f], [t for t in texts if t[0] % 5 == f]) for f in range(5)]
    right = [sum(p == t[2] for p, t in zip(predictions(*fold), fold[1], strict=True)) for fold in folds]
    assert rows(sentiment.sentiment_cross_validation(spark, folder)) == [
        (f, len(fold[1]), n, n / len(fold[1])) for f, (fold, n) in enumerate(zip(folds, right, strict=True))]
    pairs = Counter((t[2], p) for p, t in zip(predictions(*folds[0]), folds[0][1], strict=True))
    assert rows(sentiment.sentiment_model_eval(spark, folder)) == sorted((*k, n) for k, n in pairs.items())


def test_words_of_equal_score_rank_by_name(spark, labelled):
    folder, texts = labelled

    def split(text):
        return [w for w in re.sub("@", "", text).split(" ") if w]

    theta = thetas(texts, split)
    words = {w: md5(w.encode()).hexdigest()[:5] for _, t, _ in texts for w in split(t)}
    for label in (0.0, 1.0):
        score = {w: round(theta[label](f) - theta[1 - label](f), 9) for w, f in words.items()}
        want = sorted(words, key=lambda w: (-score[w], w))[:20]
        found = sentiment.top_sentiment_terms(spark, folder).where(f"label = {label}").orderBy("rank").collect()
        assert [r.word for r in found] == want
        assert [r.score for r in found] == pytest.approx([score[w] for w in want], abs=2e-9)
