"""Streams split over many micro-batches and restarts give the batch answer."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F
from buzzlens.plans import sql as reference_sql
from buzzlens.sources.tables import SCHEMAS, read_table
from buzzlens.streaming import jobs, tracker
from buzzlens.streaming.minutes import OpenMinutes
from buzzlens.streaming.runner import epoch_writer, run_to_end
from buzzlens.streaming.text_feed import number_lines, text_feed_job
from compare import diff, duckdb_rows

# The files of a test may be read in any order, so all minutes stay open.
ANY_ORDER = 1 << 20


def _drop_in(spark, tables_dir, source, part):
    """Append one half of the messages (by arrival time) as new files."""
    msgs = read_table(spark, tables_dir, "messages")
    cut = msgs.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    half = msgs.where(F.col("received_at") < cut) if part == 0 else msgs.where(F.col("received_at") >= cut)
    half.repartitionByRange(3, "received_at").write.mode("append").parquet(source)


def test_dedupe_stream_emits_each_id_once(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    source, out = f"{scratch}/src", f"{scratch}/out"
    for part in (0, 1):
        _drop_in(spark, tables, source, part)
        run_to_end(jobs.dedupe_messages_job(spark, source, out, max_files_per_trigger=2))
    # Replaying the same input into a fresh checkpoint-free rerun adds nothing.
    got = spark.read.parquet(f"{out}/messages")
    assert got.count() == got.select("message_id").distinct().count()
    assert got.count() == read_table(spark, tables, "messages").select("message_id").distinct().count()


def test_dedupe_stream_ignores_redeliveries_after_restart(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    source, out = f"{scratch}/src", f"{scratch}/out"
    _drop_in(spark, tables, source, 0)
    run_to_end(jobs.dedupe_messages_job(spark, source, out, max_files_per_trigger=2))
    first = spark.read.parquet(f"{out}/messages").count()
    # Every row delivered again, in new files, after the job stopped.
    read_table(spark, tables, "messages").repartition(4).write.mode("append").parquet(source)
    run_to_end(jobs.dedupe_messages_job(spark, source, out, max_files_per_trigger=2))
    got = spark.read.parquet(f"{out}/messages")
    want = read_table(spark, tables, "messages").dropDuplicates(["message_id"])
    assert got.count() == got.select("message_id").distinct().count() == want.count()
    assert got.count() > first
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_running_totals_restart(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    source, out = f"{scratch}/src", f"{scratch}/out"
    posts = read_table(spark, tables, "tally_posts")
    for part in (0, 1):
        posts.where(F.pmod("post_id", F.lit(2)) == part).write.mode("append").parquet(source)
        run_to_end(jobs.running_totals_job(spark, source, out))
    got = spark.read.parquet(f"{out}/totals")
    _, want = duckdb_rows(tables, reference_sql.load("running_keyword_totals_stream"))
    assert not diff([tuple(r) for r in got.collect()], want)


def test_model_refresh_equals_full_fit(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    source, out = f"{scratch}/src", f"{scratch}/out"
    texts = read_table(spark, tables, "labelled_texts")
    for part in (0, 1, 2):
        texts.where(F.pmod("text_id", F.lit(3)) == part).write.mode("append").parquet(source)
        run_to_end(jobs.model_refresh_job(spark, source, out))
    classes, features, labels, *_ = jobs.load_model(spark, f"{out}/model")
    from buzzlens.operators.sentiment import model_table
    got = model_table(classes, features, labels)
    _, want = duckdb_rows(tables, reference_sql.load("fit_sentiment_model"))
    assert not diff([tuple(r) for r in got.collect()], want)


def test_epoch_writer_writes_each_epoch_once(spark, scratch):
    import os

    path = f"{scratch}/out"
    write = epoch_writer(path)
    write(spark.createDataFrame([(1,)], "x int"), 0)
    # A replay of epoch 0 with other rows changes nothing; epoch 1 is new.
    write(spark.createDataFrame([(2,), (3,)], "x int"), 0)
    write(spark.createDataFrame([(4,)], "x int"), 1)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("_epoch", "x").collect())
    assert got == [(0, 1), (1, 4)]
    # An epoch whose write never completed (no success marker) is written again.
    os.remove(f"{path}/_epoch=1/_SUCCESS")
    write(spark.createDataFrame([(5,)], "x int"), 1)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("_epoch", "x").collect())
    assert got == [(0, 1), (1, 5)]


def test_text_feed_keeps_each_line_once_with_its_id(spark, scratch):
    # Made-up lines with every line end, blank lines, tabs and repeats.
    files = ["one\ntwo\r\nthree\rone\n\n", "\ttab  \nlast line without an end", "one\r\r\n"]
    lines = ["one", "two", "three", "one", "", "\ttab  ", "last line without an end", "one", ""]
    out, seen = f"{scratch}/out", {}
    for k, text in enumerate(files):
        path = Path(scratch, "feed", f"{k}.txt")
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        run_to_end(text_feed_job(spark, str(path.parent), out, max_files_per_trigger=1))
        stored = {r.message_id: r.text for r in spark.read.parquet(f"{out}/messages").collect()}
        assert seen.items() <= stored.items()
        seen = stored
    assert sorted(seen.values()) == sorted(lines)
    run_to_end(text_feed_job(spark, f"{scratch}/feed", out))
    assert spark.read.parquet(f"{out}/messages").count() == len(lines)


def test_line_ids_differ_between_tasks_and_micro_batches(spark, scratch):
    lines = spark.range(1000).selectExpr("'same' as value").repartition(7)
    ids = [r.message_id for epoch in (0, 3)
           for r in number_lines(lines, epoch, f"{scratch}/{epoch}").collect()]
    assert sorted(ids) == [*range(1000), *range(3 << 40, (3 << 40) + 1000)]


def test_open_minutes_stay_level_and_tell_late_rows(spark, scratch):
    kept, seen = OpenMinutes(spark, scratch, 5), []
    for epoch, minutes in enumerate([*([m, m + 1, m + 1] for m in range(0, 24, 2)), [3, 23, None]]):
        rows = spark.createDataFrame([(m, m) for m in minutes], "batch_id long, clock long").coalesce(1)
        first = kept.add(rows, epoch).rows.count()
        found = kept.add(rows, epoch)  # replayed after a failure
        seen.append(found.rows.count())
        assert seen[-1] == first
    assert max(seen[4:]) < 12
    assert sorted(str(r.batch_id) for r in found.late.collect()) == ["3", "None"]
    assert {r.batch_id for r in found.touched().collect()} == {23}
    assert sorted({r.batch_id for r in kept.pending().collect()}) == [19, 20, 21, 22, 23]


def test_tracker_sets_rows_of_closed_minutes_aside(spark, data_dir, scratch):
    tables, source, out = f"{data_dir}/sf0.001", f"{scratch}/src", f"{scratch}/out"
    begin = dt.datetime(2024, 3, 4)
    for minutes in ([0, 1, 1, 8], [1, 8, 9]):  # minute 1 is closed by then, minute 8 is not
        rows = [(i, None, begin + dt.timedelta(minutes=m), "en", "u", f"zentrix number {i}")
                for i, m in enumerate(minutes)]
        spark.createDataFrame(rows, SCHEMAS["messages"]).coalesce(1).write.mode("append").parquet(source)
        run_to_end(tracker.track_messages_job(spark, source, tables, out, keep_minutes=5))
    late = spark.read.parquet(f"{out}/late").collect()
    assert [r.batch_ts for r in late] == [begin + dt.timedelta(minutes=1)]
    tallies = {r.batch_ts: r.pos_cnt + r.neg_cnt for r in spark.read.parquet(f"{out}/sentiment").collect()}
    assert tallies == {begin + dt.timedelta(minutes=m): n for m, n in {0: 1, 1: 2, 8: 2, 9: 1}.items()}
    assert spark.read.parquet(f"{out}/snapshots").count() == 4


def test_new_keyword_applies_without_a_restart_and_restarts_lose_nothing(spark, data_dir, scratch):
    source, out = f"{scratch}/src", f"{scratch}/out"
    begin = dt.datetime(2024, 3, 4)
    texts = ["OMG a car", "zed car", "omg zed", "zed zed fast", "red omg", "@red car", "red zed", None]
    messages = [(i, None, begin + dt.timedelta(seconds=40 * i), "en", "u", t) for i, t in enumerate(texts)]
    messages += [messages[3], (9, None, begin + dt.timedelta(seconds=130), "de", "u", "zed")]
    posts = [(1, begin + dt.timedelta(seconds=30), " Zed "), (2, begin + dt.timedelta(seconds=100), None),
             (3, begin + dt.timedelta(seconds=170), "blue"), (4, begin + dt.timedelta(seconds=170), "Red")]
    tables = {"messages": messages, "keyword_posts": [(i, t, k) for i, t, k in posts]}
    for name, schema in SCHEMAS.items():
        if name in tables:
            rows = spark.createDataFrame(tables[name], schema)
        else:
            rows = read_table(spark, f"{data_dir}/sf0.001", name)
        rows.write.parquet(f"{scratch}/{name}.parquet")
    for part in (0, 1):
        spark.createDataFrame(messages[part::2], SCHEMAS["messages"]).repartition(2).write.mode(
            "append").parquet(source)
        run_to_end(tracker.follow_keyword_job(spark, source, scratch, out, keep_minutes=ANY_ORDER,
                                              max_files_per_trigger=1))
    got = {(r.keyword, r.batch_ts.minute): (r.pos_cnt + r.neg_cnt, r.related_keywords)
           for r in tracker.both_results(spark, out).collect()}
    assert got == {("omg", 0): (1, {"car": 1}), ("zed", 0): (1, {"car": 1}),
                   ("zed", 1): (1, {"omg": 1}), ("zed", 2): (2, {"fast": 2}),
                   ("red", 3): (1, {"car": 1}), ("red", 4): (1, {"zed": 1})}
