"""The corpus pipeline over small made-up tables: each stage's decisions, odd rows and empty tables."""

import random

import pytest

import corpus_pipeline as pipeline
from buzzlens.llm import toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(texts)],
                                 DOCS)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    names = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(400)]
    return [" ".join(draw.choices(names, k=60)) for _ in range(90)]


def test_near_duplicates_keep_one_of_each_group(spark, texts):
    docs = table(spark, [(1, texts[0]), (2, texts[0]), (3, texts[1]), (3, texts[0]), (4, None), (5, ""),
                         (None, texts[2]), (None, texts[0]), (7, texts[2])])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "3", "4", "7", "None", "None"]


def test_repeats_are_cut_once(spark, texts):
    shared = " ".join(texts[5].split()[:30])
    docs = table(spark, [(1, f"{texts[0]} {shared}"), (2, f"{texts[1]} {shared}"), (3, shared), (4, None),
                         (9, texts[3]), (9, texts[3]), (9, texts[4]), (None, texts[6])])
    found = pipeline.cut_repeats(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(1, f"{texts[0]} {shared}"), (2, texts[1]), (4, None), (9, texts[3]), (9, texts[4]),
                    (None, texts[6])}
    assert len(found) == 7 and all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


def test_cut_texts_are_not_joined_with_the_documents_again(spark, texts):
    docs = spark.createDataFrame([(1, texts[0], None, "a", 5), (2, texts[0], "en", None, None)], DOCS)
    found = pipeline.cut_repeats(spark, docs, "")
    assert found.schema == docs.schema and "Join" not in found._jdf.queryExecution().toString()
    assert [tuple(r) for r in found.collect()] == [(1, texts[0], None, "a", len(texts[0]))]


def test_all_stages_run_in_turn(spark, texts, scratch):
    insults = ["grumbleface", "nincompoop"]  # stand-ins for real ones
    rows = [(i, t + (f" {insults[i % 2]}" * 3 if i % 3 == 0 else "")) for i, t in enumerate(texts)]
    docs = table(spark, [*rows, (200, texts[1]), (201, None), (202, "")])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(90)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id: r for r in pipeline.run(spark, scratch).collect()}
    assert not any(i % 3 == 0 for i in found if i < 90) and 200 not in found
    assert all(r.restored for r in found.values()) and len(found) > 40
    for name in ("documents", "labels"):
        spark.read.parquet(f"{scratch}/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert pipeline.run(spark, f"{scratch}/none").count() == 0


def test_a_copy_of_an_example_is_found_with_cosine_one(spark, texts):
    examples = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    found = toxicity.fit_toxicity(examples, examples).score([*texts, texts[0].upper()])
    assert [ids[0] for ids in found["examples"]] == [*range(len(texts)), 0]
    assert all(near[0] == pytest.approx(1) for near in found["cosines"])
