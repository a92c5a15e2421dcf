"""Hand-worked cases of the jobs that explain the tracked keywords' numbers (all rows are made up)."""

import datetime as dt
import math
import re

import pytest

from buzzlens.operators import sentiment as nb
from buzzlens.operators.keywords import match_substrings
from buzzlens.plans import insights

T0 = dt.datetime(2024, 3, 4, 10, 0, 30)


def later(hours=0.0):
    return T0 + dt.timedelta(hours=hours)


def rows(df):
    return sorted(map(tuple, df.collect()))


STOPS = [("en", '["the"]')]


def test_distinctive_words_leave_common_ones_out(spark, tables):
    texts = ["zed the fast fast car", "Zed! fast and red", "and red", "and blue", "and", None]
    messages = [(i, T0, T0, "en", "u", t) for i, t in enumerate(texts)] + [(0, T0, T0, "en", "u", texts[0])]
    messages += [(90, T0, T0, "fr", "u", "fast fast")]  # a language that the keyword is not tracked in
    found = insights.distinctive_related_words(spark, tables(
        messages=messages, watchlist=[(" Zed ", "en", T0)], stop_lists=STOPS))
    # 2 messages with the keyword, 3 without; "fast" is in both, "car" in one, "red" and "and" everywhere
    score = {"fast": 2 * 2 * math.log(2 / (2 * 2 / 5)), "car": 2 * math.log(1 / (2 * 1 / 5)),
             "red": 2 * (math.log(1 / (2 * 2 / 5)) + math.log(1 / (3 * 2 / 5)))}
    assert [(w, n, k, round(s - score[w], 9)) for _, w, n, s, k in sorted(found.collect(), key=lambda r: r.rank)] \
        == [("fast", 2, 1, 0), ("car", 1, 2, 0), ("red", 1, 3, 0)]


def test_emerging_words_need_a_day_before(spark, tables):
    messages = [(1, later(), T0, "en", "u", "old word"), (2, later(1), T0, "en", "u", "new zed"),
                (3, later(30), T0, "en", "u", "lone word")]
    found = insights.emerging_words(spark, tables(messages=messages, watchlist=[("zed", "de", T0)]))
    assert [(r.hour_ts.hour, r.word, r.msg_cnt, r.prev_cnt, round(r.score, 6)) for r in found.collect()] \
        == [(11, "new", 1, 0, round(2 * math.log(2), 6))]


@pytest.mark.parametrize("counts, bursts", [
    ([1, 1, 2, 7], [(7, 1.5)]), ([1, 2, 7], [(7, 2.0)]), ([1, 2, 6], []), ([5], [])])
def test_bursts_exceed_a_multiple_of_the_median(spark, tables, counts, bursts):
    messages = [(100 * m + i, T0, later(m), "en", "u", "zed zed") for m, n in enumerate(counts)
                for i in range(n)]
    found = insights.keyword_burst_minutes(spark, tables(messages=messages, watchlist=[("zed", "en", T0)]))
    assert [(r.tweet_cnt, r.median_cnt) for r in found.collect()] == bursts


def test_words_meet_their_messages_label_in_one_shuffle(spark, tables):
    messages = [(i, T0, T0, "en", "u", t) for i, t in enumerate(["zed good  good", "zed bad", "zed"])] * 2
    found = insights.related_word_sentiment(spark, tables(
        messages=messages, watchlist=[("zed", "en", T0)], stop_lists=STOPS,
        labelled_texts=[(1, "good", 1.0, "en"), (2, "bad", 0.0, "en")]))
    assert rows(found) == [("zed", "bad", 0, 1), ("zed", "good", 1, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(message_id" not in plan
    assert "hashpartitioning(batch_id" in plan
    assert not any("words#" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_a_message_goes_straight_to_the_task_that_scores_it_and_counts_its_words(spark, tables):
    texts = [("en", "zed good day"), ("en", "zed bad day"), ("de", "zed good"), (None, "zed good"), ("en", None)]
    messages = [(i, T0, T0, lang, "u", t) for i, (lang, t) in enumerate(texts)]
    found = insights.related_word_sentiment(spark, tables(
        messages=messages + messages[:2] * 3, watchlist=[("zed", "en", T0)],
        labelled_texts=[(1, "good", 1.0, "en"), (2, "bad", 0.0, "en")]))
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    reads = [i for i, line in enumerate(plan) if "FileScan" in line and "message_id#" in line]
    assert len(reads) == 1
    shuffle = next(line for line in reversed(plan[:reads[0]]) if "Exchange" in line)
    assert "hashpartitioning(batch_id#" in shuffle
    assert rows(found) == [("zed", "bad", 0, 1), ("zed", "day", 1, 1), ("zed", "good", 1, 0)]


def test_messages_are_scored_by_as_many_tasks_as_their_number_needs(spark, tables, monkeypatch):
    monkeypatch.setattr(nb, "RECORDS_PER_TASK", 2)
    texts = ["zed good", "zed bad", None] * 5
    found = insights.related_word_sentiment(spark, tables(
        messages=[(i, T0, later(i), "en", "u", t) for i, t in enumerate(texts)],
        watchlist=[("zed", "en", T0)], labelled_texts=[(1, "good", 1.0, "en"), (2, "bad", 0.0, "en")]))
    # alone in its minute, a message has only terms of weight 0, and equal scores give 0.0
    assert rows(found) == [("zed", "bad", 0, 5), ("zed", "good", 0, 5)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(batch_id#\d+L?, 8\)", plan)


def test_drift_compares_days_that_have_words(spark, tables):
    posts = [(0, "{'a': 1, 'b': 3}"), (24, "{}"), (48, "broken"), (72, "{'b': 1, \"c\": 2}"), (73, "{'b': 9}")]
    found = insights.related_word_drift(spark, tables(cloud_posts=[
        (i, later(h), "zed", text, "x") for i, (h, text) in enumerate(posts)]))
    day = dt.date(2024, 3, 7)
    assert rows(found) == [("zed", day, "a", "left", 2), ("zed", day, "c", "entered", 2)]


def test_incomplete_batches_name_what_is_missing(spark, tables):
    tallies = [("zed", "1", "2", "2024-03-04 10:00:59.5"), ("zed", "1", "2", "2024-03-04 10:01:00"),
               ("Zed", "1", "2", "2024-03-04 10:01:00"), ("zed", "x", "2", "2024-03-04 10:05:00")]
    clouds = [("zed", "{}", "2024-03-04 10:00:00"), ("zed", "junk", "2024-03-04 10:05:10"),
              ("zed", "junk", "2024-03-04 10:05:10"), ("zed", None, "2024-03-04 10:06:00"), ("zed", "{}", "soon")]
    found = insights.incomplete_batches(spark, tables(
        tally_posts=[(i, T0, *t) for i, t in enumerate(tallies)],
        cloud_posts=[(i, T0, *c) for i, c in enumerate(clouds)]))
    assert [(k, m.minute, x) for k, m, x in rows(found)] == [
        ("Zed", 1, "snapshot"), ("zed", 1, "snapshot"), ("zed", 5, "tally")]


def test_shift_compares_with_the_last_hour_that_has_tallies(spark, tables):
    tallies = [("1", "1", "10"), ("3", "1", "13"), ("1", "0", "14"), ("1", "-1", "15")]
    found = insights.sentiment_shift_by_hour(spark, tables(tally_posts=[
        (i, T0, "zed", p, n, f"2024-03-04 {h}:30:00") for i, (p, n, h) in enumerate(tallies)]))
    assert [(r.hour_ts.hour, r.prev_hour_ts and r.prev_hour_ts.hour, r.change) for r in
            sorted(found.collect(), key=lambda r: r.hour_ts)] == [
        (10, None, None), (13, 10, 0.25), (14, 13, 0.25), (15, 14, None)]


def test_authors_share_all_of_a_keywords_messages(spark, tables):
    authors = ["a", "a", "", None, "A", "a"]
    messages = [(i, T0, T0, "en", name, "zed") for i, name in enumerate(authors)]
    found = insights.keyword_top_authors(spark, tables(
        messages=messages + messages[:2], watchlist=[("zed", "en", T0)]))
    assert [tuple(r) for r in sorted(found.collect(), key=lambda r: r.rank)] == [
        ("zed", "a", 3, 0.5, 1), ("zed", "", 1, 1 / 6, 2), ("zed", "A", 1, 1 / 6, 3)]


def test_related_word_sentiment_counts_messages_not_words(spark, tables):
    labelled = [(1, "good good", 1.0, "en"), (2, "bad", 0.0, "en"), (3, "so so", 0.0, "en")]
    texts = ["zed good good day", "zed bad day", "unrelated filler"]
    found = insights.related_word_sentiment(spark, tables(
        messages=[(i, T0, T0, "en", "u", t) for i, t in enumerate(texts)], labelled_texts=labelled,
        watchlist=[("zed", "en", T0)], stop_lists=STOPS))
    assert rows(found) == [("zed", "bad", 0, 1), ("zed", "day", 1, 1), ("zed", "good", 1, 0)]


def test_quotes_are_the_clearest_messages_for_and_against(spark, tables):
    labelled = [(1, "good fine", 1.0, "en"), (2, "bad", 0.0, "en")]
    texts = ["zed good", "zed good", "zed good day out", "zed bad", "good bad", "zed", "zed", None]
    found = insights.keyword_quotes(spark, tables(
        messages=[(i, T0, T0, "en", "u", t) for i, t in enumerate(texts)] + [(3, T0, T0, "en", "u", "zed bad")],
        labelled_texts=labelled, watchlist=[("zed", "en", T0)]))
    # 7 messages; a labelled word weighs ln(3/2), and all features together V = 2^20
    weight, v = math.log(3 / 2), 1 << 20
    rest = math.log((weight + v) / (2 * weight + v))  # an unseen word, for 1.0 against 0.0
    good, bad = (math.log(8 / (n + 1)) * (sign * math.log(1 + weight) + rest) for n, sign in ((4, 1), (2, -1)))
    zed, once = math.log(8 / 7) * rest, math.log(8 / 2) * rest
    want = {(1.0, 1, 0): (zed + good) / 2, (1.0, 2, 2): (zed + good + 2 * once) / 4, (0.0, 1, 3): (zed + bad) / 2}
    assert {(r.label, r.rank, r.message_id): r.strength for r in found.collect()} == {
        k: round(x, 6) for k, x in want.items()}


def test_substrings_are_found_without_comparing_every_keyword(spark):
    texts = ["Zedone", "a zEd", "storm  deals", "storm deals", "ab", "a", "", None, "x😀y", "x" * 20000 + "ed"]
    words = ["zed", "storm deals", "b", "a", "😀", "ed", "xyz"]
    messages = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "id int, lang string, text string")
    keywords = spark.createDataFrame([(w, lang) for w in words for lang in ("en", "de")],
                                     "keyword string, kw_lang string")
    found = match_substrings(messages, keywords)
    assert sorted((r.id, r.keyword) for r in found.collect()) == sorted(
        (i, w) for i, t in enumerate(texts) for w in words if t and w in t.lower())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
