"""Jobs that write tables add nothing when they run again."""

from buzzlens.plans import related, sentiment, store


def test_import_tally_posts_rerun_adds_no_rows(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    first = store.import_tally_posts(spark, tables, scratch).count()
    again = store.import_tally_posts(spark, tables, scratch)
    assert again.count() == first == again.select("post_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/quarantine").where("reason IS NULL").count() == 0


def test_dedupe_tally_posts_is_idempotent(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    first = sorted(store.dedupe_tally_posts(spark, tables, scratch).collect())
    assert sorted(store.dedupe_tally_posts(spark, tables, scratch).collect()) == first


def test_import_cloud_posts_rerun(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    first = store.import_cloud_posts(spark, tables, scratch).count()
    assert store.import_cloud_posts(spark, tables, scratch).count() == first


def test_backfills_rerun_replace_their_batches(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    words = related.related_words_backfill(spark, tables, scratch).count()
    assert related.related_words_backfill(spark, tables, scratch).count() == words
    snaps = spark.read.parquet(f"{scratch}/snapshots")
    assert snaps.count() == snaps.select("keyword", "batch_id").distinct().count()
    tallies = sentiment.sentiment_backfill(spark, tables, f"{scratch}/s").count()
    assert sentiment.sentiment_backfill(spark, tables, f"{scratch}/s").count() == tallies


def test_export_round_trips_legacy_text(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    exported = {r["post_id"]: r["text"] for r in store.export_cloud_text(spark, tables, scratch).collect()}
    posts = spark.read.parquet(f"{tables}/cloud_posts.parquet").collect()
    plain = [p for p in posts if p["post_id"] in exported and "\\" not in p["related_keywords"]
             and p["related_keywords"].startswith("{") and ", " in p["related_keywords"]]
    assert plain and all(exported[p["post_id"]] == p["related_keywords"] for p in plain)


def test_merge_into_keeps_first_preferred_row_per_key(spark, scratch):
    from pyspark.sql import functions as F

    from buzzlens.sources.sinks import merge_into

    path = f"{scratch}/table"
    first = spark.createDataFrame([("k", 5, "a"), ("k", 3, "b"), ("k", 9, "c"), ("j", 2, "d")],
                                  "key string, post_id int, v string")
    merge_into(spark, first, path, ["key"], prefer=[F.col("post_id")])
    second = spark.createDataFrame([("k", 7, "e"), ("k", 1, "f"), ("m", 4, "g")],
                                   "key string, post_id int, v string")
    merge_into(spark, second, path, ["key"], prefer=[F.col("post_id")])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("key", "post_id", "v").collect())
    assert got == [("j", 2, "d"), ("k", 1, "f"), ("m", 4, "g")]
    # Without a preference the new row replaces the stored one.
    merge_into(spark, spark.createDataFrame([("j", 8, "h")], "key string, post_id int, v string"),
               path, ["key"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("key", "post_id", "v").collect())
    assert got == [("j", 8, "h"), ("k", 1, "f"), ("m", 4, "g")]


def test_ingest_splits_every_payload_once(spark, data_dir, scratch):
    from buzzlens.plans import store

    tables = f"{data_dir}/odd"
    messages = store.ingest_payloads(spark, tables, scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    payloads = spark.read.parquet(f"{tables}/payloads.parquet")
    ids = messages.select("payload_id").unionByName(quarantine.select("payload_id"))
    assert ids.count() == ids.distinct().count() == payloads.count()
    got = {r["reason"]: r["cnt"] for r in quarantine.groupBy("reason").count()
           .withColumnRenamed("count", "cnt").collect()}
    want = {r["reason"]: r["cnt"] for r in store.payload_rejections(spark, tables).collect()}
    assert got == want
    assert quarantine.where("value IS NULL").count() == payloads.where("value IS NULL").count()


def test_importing_recent_posts_leaves_older_parts_alone(spark, tables, scratch):
    import datetime as dt
    from pathlib import Path

    def history(name):
        return {p for p in Path(f"{scratch}/out/{name}").rglob("*.parquet")}

    def post(i, day):  # made-up tallies
        return (i, dt.datetime(2024, 3, day), "zed", "1", "2", f"2024-03-{day:02} 10:00:00")

    folder = tables(tally_posts=[post(1, 4), post(2, 4), post(5 << 20, 5)])
    assert store.import_tally_posts(spark, folder, f"{scratch}/out").count() == 3
    before = history("sentiment_history")
    recent = spark.createDataFrame([post(5 << 20, 5), post((5 << 20) + 1, 6)], spark.read.parquet(
        f"{folder}/tally_posts.parquet").schema)
    recent.write.parquet(f"{scratch}/recent/tally_posts.parquet")
    merged = store.import_tally_posts(spark, f"{scratch}/recent", f"{scratch}/out")
    assert sorted(r.post_id for r in merged.collect()) == [1, 2, 5 << 20, (5 << 20) + 1]
    kept = before & history("sentiment_history")
    assert kept == {p for p in before if "_part=0" in str(p)} != set()
