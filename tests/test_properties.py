"""Properties that hold for any input: counts add up, cuts are bounded, and
results do not depend on how the data is partitioned."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buzzlens.functions.text import WORD_DELETIONS, normalize_word
from buzzlens.operators.batches import assign_batches
from buzzlens.plans import related, sentiment
from buzzlens.plans.common import matches


def test_tallies_add_up_to_the_batch_volume(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    tallies = sentiment.sentiment_backfill(spark, tables, scratch)
    volume = (assign_batches(matches(spark, tables, ["ts"]), "ts")
              .groupBy("keyword", "batch_id").agg(F.count("*").alias("n")))
    joined = tallies.join(volume, ["keyword", "batch_id"], "full")
    assert joined.where(F.col("n").isNull() | F.col("pos_cnt").isNull()).count() == 0
    assert joined.where(F.col("pos_cnt") + F.col("neg_cnt") != F.col("n")).count() == 0


def test_snapshots_are_cut_to_22_and_hold_no_blank_or_keyword(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    words = related.related_words_backfill(spark, tables, scratch)
    assert words.where((F.col("word") == "") | (F.col("word") == F.col("keyword"))).count() == 0
    assert words.where((F.col("rank") < 1) | (F.col("rank") > 22)).count() == 0
    assert words.groupBy("keyword", "batch_id").count().where(F.col("count") > 22).count() == 0
    snapshots = spark.read.parquet(f"{scratch}/snapshots")
    assert snapshots.where(F.size("related_keywords") > 22).count() == 0
    assert snapshots.where(F.array_contains(F.map_keys("related_keywords"), "")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((sorted(tuple(r) for r in related.related_words_direct(spark, tables).collect()),
                            sorted(tuple(r) for r in sentiment.score_messages(spark, tables).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def _normalize(token: str) -> str:
    for piece in WORD_DELETIONS:
        token = token.replace(piece, "")
    return token.lower()


# Made-up tokens built from the characters the normalisation treats specially.
TOKENS = st.lists(st.text(alphabet="aZé'’s@#,.?!-+: 1", max_size=12), min_size=1, max_size=200)


@settings(max_examples=15, deadline=None)
@given(TOKENS)
def test_normalisation_matches_ordered_deletions(spark, tokens):
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r[0] for r in df.select(normalize_word(F.col("t"))).collect()]
    assert got == [_normalize(t) for t in tokens]
