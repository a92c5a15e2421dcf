"""Cases that are easy to lose: long texts, empty inputs, file order.  All inputs are made up."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from buzzlens.functions.parse import decode_dict_text, decode_dict_text_legacy, percent_point
from buzzlens.operators.payloads import rejection_counts
from buzzlens.operators.util import global_row_number
from buzzlens.operators.words import stop_word_set
from buzzlens.plans import dashboard, related, sentiment, store
from buzzlens.streaming import event_time, tracker
from buzzlens.streaming.runner import run_to_end

LABELLED = "text_id long, text string, label double, lang string"
MESSAGES = ("message_id long, ts timestamp, received_at timestamp, lang string, user_name string, "
            "text string")
WATCHLIST = "keyword string, lang string, added_at timestamp"
STOPS = "lang string, body string"
START = datetime(2024, 3, 4, 12)


def test_long_snapshots_decode_in_both_readers(spark):
    text = "{" + ", ".join(f"'w{i}': {i}" for i in range(20_000)) + "}"
    row = spark.createDataFrame([(text,)], "x string").select(
        F.size(decode_dict_text(F.col("x"))), F.size(decode_dict_text_legacy(F.col("x")))).first()
    assert tuple(row) == (20_000, 20_000)


def test_small_percentages_keep_all_digits(spark):
    rows = [(1, 29_999), (1, 299_999), (1, 2_999_999), (1, 99), (1, 2)]
    got = [r[0] for r in spark.createDataFrame(rows, "p long, n long").select(
        percent_point(F.col("p"), F.col("n"))).collect()]
    assert [float(x[:-1]) for x in got] == [p / (p + n) * 100 for p, n in rows]
    assert not any("E" in x for x in got)


def test_payloads_hold_one_json_object_and_nothing_else(spark):
    good = '{"id": 1, "text": "a", "user": {"name": "b"}}'
    rows = [(i, START, v) for i, v in enumerate([good, good + "}", good + good, f"{good},{good}"])]
    got = rejection_counts(spark.createDataFrame(rows, "payload_id long, received_at timestamp, value string"))
    assert [tuple(r) for r in got.collect()] == [("invalid_json", 3)]


def test_stop_lists_are_arrays_of_strings_only(spark):
    bodies = {"a": '["x", "y"]', "b": '["x", null]', "c": '["x"] ["y"]', "d": '["x", 1]', "e": "[]"}
    lists = spark.createDataFrame(list(bodies.items()), STOPS)
    got = {lang: sorted(r.word for r in stop_word_set(lists, lang).collect()) for lang in bodies}
    assert got == {"a": ["x", "y"], "b": [], "c": [], "d": [], "e": []}


def test_row_numbers_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = global_row_number(spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x")), [F.col("x")])
        assert [tuple(r) for r in got.where("rank != x + 1").collect()] == []
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def _write_tables(spark, folder, messages):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    put("messages", messages, MESSAGES)
    put("watchlist", [("zed", "en", START)], WATCHLIST)
    put("stop_lists", [("en", '["the"]')], STOPS)
    put("labelled_texts", [(1, "good", 1.0, "en"), (2, "bad", 0.0, "en")], LABELLED)


def test_jobs_without_any_match_return_empty_tables(spark, scratch):
    _write_tables(spark, scratch, [(1, START, START, "en", "u", "nothing to see")])
    assert sentiment.sentiment_backfill(spark, scratch).count() == 0
    assert related.related_words_backfill(spark, scratch).count() == 0
    assert tracker.sentiment_stream(spark, scratch).count() == 0
    assert [tuple(r)[:2] for r in dashboard.dashboard_from_messages(spark, scratch).collect()] == [("zed", 0)]


def test_importing_no_posts_gives_an_empty_history(spark, scratch):
    spark.createDataFrame([], "post_id long, posted_at timestamp, keyword string, pos_cnt string, "
                              "neg_cnt string, datetime string").write.parquet(f"{scratch}/tally_posts.parquet")
    assert store.import_tally_posts(spark, scratch).count() == 0


def test_on_time_messages_count_whatever_the_order_of_files(spark, scratch):
    rows = [(i, START + timedelta(minutes=i), START + timedelta(minutes=i + (30 if i % 5 == 0 else 1)),
             "en", "u", "Zed!") for i in range(60)]
    _write_tables(spark, scratch, rows)
    for part in (rows[45:], rows[:15], rows[30:45], rows[15:30]):
        spark.createDataFrame(part, MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_to_end(event_time.event_time_volume_job(spark, f"{scratch}/in", scratch, f"{scratch}/out",
                                              max_files_per_trigger=1))
    got = {r.minute_ts: r.msg_cnt for r in event_time.minute_volumes(spark, f"{scratch}/out").collect()}
    assert got == {ts: 1 for i, ts, *_ in rows if i % 5}
    late = spark.read.parquet(f"{scratch}/out/late")
    assert late.count() == 12
