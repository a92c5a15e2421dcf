"""Text operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests, the insulting words among them too.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from buzzlens.llm import licenses, mixing, ordering, pieces, quality, repeats, simhash, toxicity

DOCS = "doc_id long, text string, source string, block int, size string"
ODD = [None, "", " \t\n", "one", "a b  c", "x " * 3000, "é" * 50]


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies and shared passages; two columns have clashing names."""
    draw = random.Random(3)
    names = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    passage = " ".join(draw.choices(names, k=60))
    texts = [*ODD, *ODD]
    for i in range(150):
        text = " ".join(draw.choices(names, k=draw.randint(1, 120)))
        texts.append(texts[draw.randrange(14, len(texts))] + " end" * (i % 2) if i % 5 == 4
                     else f"{text}\n{passage} {text}" if i % 7 == 0 else text)
    return [(i, t, f"s{i % 4}" if i % 4 else None, 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(text):
    return (text or "").encode().split()


def fingerprint(text):
    ws = (text or "").encode().lower().split()
    shingles = [b" ".join(ws[i:i + 3]) for i in range(len(ws) - 2)] or ([b" ".join(ws)] if ws else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, rows):
    prints = {i: fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_trie_walk_finds_every_close_pair():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 63, 800, dtype=np.uint64)
    near = base ^ (np.uint64(1) << draw.integers(0, 64, 800, dtype=np.uint64))
    ordered = np.unique(np.concatenate([base, near]))
    start = tuple(np.array([x]) for x in (0, len(ordered), 0, len(ordered), 0))
    wanted = np.arange(len(ordered))
    simhash.merge_sets(wanted, *np.nonzero(np.bitwise_count(ordered[:, None] ^ ordered) <= 2))
    assert (simhash.linked_fingerprints(ordered, start, 0, 2) == wanted).all()


def without_repeats(rows, length):
    seen, kept = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ws = words(text)
        gone = [False] * len(ws)
        for k in range(len(ws) - length + 1):
            window = tuple(ws[k:k + length])
            if window in seen:
                gone[k:k + length] = [True] * length
            seen.add(window)
        kept[i] = (len(ws), sum(gone), b" ".join(w for w, g in zip(ws, gone, strict=True) if not g))
    return kept


def test_repeated_windows_go_and_nothing_else(docs, rows):
    got = repeats.remove_repeats(docs, length=8, block_bytes=2000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, b" ".join(words(r.text))) for r in got} == \
        without_repeats(rows, 8)
    texts = {i: t for i, t, *_ in rows}
    assert all(r.text == texts[r.doc_id] for r in got if not r.n_removed)


def test_mix_reaches_its_targets(docs, rows):
    options = {"weights": [5, 2, 1], "block_words": 64}
    got = mixing.mix_counts(docs, **options).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(words(t)) for i, t, *_ in rows}
    source = {i: s for i, _, s, *_ in rows}
    total = sum(r["size"] for r in got)
    taken, targets = Counter(), {source[r.doc_id]: r.target for r in got}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) < 130 for s, t in targets.items())
    again = mixing.mix_counts(docs.repartition(5), **options).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    mixed = mixing.mixed_texts(docs, **options).collect()
    counts = Counter()
    for r in mixed:
        counts[r.doc_id] += len(words(r.text))
    assert counts == Counter({r.doc_id: r.taken for r in got if r.taken})


def test_pieces_equal_the_model_librarys(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    extra = ["  a\n\n b", "\n", "a\r\nb\t\t  c ", "😀 x😀", "    def f():\n        return  1\n", "²."]
    texts = [t for _, t, *_ in rows if t is not None] + extra
    model, library = pieces.PieceModel.load(path), SentencePieceProcessor(model_file=path)
    found = [x.tolist() for x in model.encoder.encode(texts)]
    assert found == library.encode(texts)
    assert [model.decode(x) for x in found] == texts
    got = pieces.encode_texts(docs, model).collect()
    assert len(got) == len(rows) and all(r.restored for r in got)
    assert {r.doc_id for r in got if r.ids is None} == {i for i, t, *_ in rows if t is None}


def test_pairs_of_pieces_are_judged_without_merging_their_characters(rows, monkeypatch):
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = pieces.PieceEncoder(model)
    merged, calls = encoder._merged, []
    monkeypatch.setattr(encoder, "_merged", lambda *pair: calls.append(pair) or merged(*pair))
    encoder.encode([r[1] for r in rows])
    assert len(encoder.follows) > 100 and not calls
    assert all(fits == merged(*pair) for pair, fits in encoder.follows.items() if pair[0])


def test_permutation_is_a_keyed_bijection():
    for size in (1, 2, 3, 1000, 4097):
        order = ordering.permuted(np.arange(size), size, b"k")
        assert sorted(order) == list(range(size))
    assert (order != ordering.permuted(np.arange(size), size, b"other")).any()


def test_shards_hold_every_token_at_its_place(spark, docs, rows, scratch):
    def tokenizer():
        return lambda text: [b * 256 + 10 for b in text.encode()], 65535

    order = ordering.write_training_order(docs, tokenizer, scratch, key=b"k", length=64,
                                          shard_rows=50).collect()
    files = {int(r.path.split("shard=")[1].split("/")[0]): bytes(r.content) for r in spark.read.format(
        "binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/shards").where(
        "path like '%part-%'").collect()}
    stride = 2 * 64 + 1
    assert sorted(r.slot for r in order) == list(range(len(order)))
    assert sum(map(len, files.values())) == len(order) * stride
    tokens = Counter()
    for r in order:
        record = files[r.shard][r.place:r.place + stride]
        assert record[-1:] == b"\n"
        tokens.update(np.frombuffer(record[:-1], "<u2").tolist())
    wanted = Counter(b * 256 + 10 for _, t, *_ in rows for b in (t or "").encode())
    del tokens[65535]
    assert tokens == wanted and {i for r in order for i in r.doc_ids} == {r[0] for r in rows}


def test_quality_of_held_out_texts(spark):
    draw = random.Random(5)
    good = [" ".join(draw.choices(["the", "red", "fox", "runs", "home"], k=30)) for _ in range(80)]
    bad = [" ".join(draw.choices(["$$$", "!!!", "BUY", "NOW"], k=30)) for _ in range(40)]
    texts = [(t, y) for y, ts in ((1, good), (0, bad)) for t in ts] + [(None, 1), ("", 0), ("x", None)]
    table = spark.createDataFrame(texts, "text string, label int")
    model = quality.fit_quality(table)
    scores = model.scores(["the fox runs", "BUY $$$ !!!", None, ""])
    assert scores[0] > 0.8 and scores[1] < 0.2 and scores[2] == scores[3]
    assert model.scores(["BUY"] * 3 + ["the fox runs"])[-1] == pytest.approx(scores[0])
    assert quality.fit_quality(table.limit(0)).scores(["a"])[0] == pytest.approx(0.5, abs=0.05)


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(6)
    plain = ["table", "window", "garden", "yellow", "morning", "travel"]
    texts = [(i, " ".join([*draw.choices(plain, k=20), *(["grumbleface"] if i % 3 == 0 else [])]),
              int(i % 3 == 0)) for i in range(120)] + [(900, None, 0), (901, "", 0), (902, "x", None)]
    table = spark.createDataFrame(texts, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(table, table)
    found = model.score(["you grumblefaces in the garden", "a yellow window", None, ""])
    assert found["score"][0] > 0.7 and (found["score"][1:] < 0.5).all()
    assert found["examples"][0] and all(i % 3 == 0 for i in found["examples"][0])
    assert toxicity.fit_toxicity(table, table.limit(0)).score(["a"])["score"][0] == pytest.approx(0.5)


def test_block_index_finds_the_exact_nearest():
    draw = np.random.default_rng(2)
    dense = draw.random((500, 40)) * (draw.random((500, 40)) < 0.2)
    rows, terms = np.nonzero(dense)
    index = toxicity.BlockMaxIndex(rows, terms, dense[rows, terms], 500, 40)
    for query in dense[:50]:
        terms = np.flatnonzero(query)
        _, scores = index.nearest(terms, query[terms], 9)
        assert scores == pytest.approx(np.sort(dense @ query)[::-1][:len(scores)])


def test_licences_come_from_notices_and_folders(spark):
    files = [("a/LICENSE", "Some words\nReleased under the MIT License.\n"), ("a/b/c.py", "code"),
             ("a/b/d.py", "# Licensed under the Apache License, Version 2.0."), ("a/x/COPYING", ""),
             ("LICENSES.txt", "Released under the MIT License"), ("e/f.py", None), (None, "text"),
             ("g/h.py", "The license of this car is a version of the public record")]
    got = licenses.file_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: (r.license, r.license_from) for r in got.collect()} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c.py": ("MIT", "a"), "a/b/d.py": ("Apache-2.0", "a/b/d.py"),
        "a/x/COPYING": ("MIT", "a"), "LICENSES.txt": ("MIT", "LICENSES.txt"), "e/f.py": (None, None),
        None: (None, None), "g/h.py": (None, None)}


def test_licence_files_and_headers_are_known(spark):
    texts, headers = dict(licenses.license_texts()), dict(licenses.standard_headers()[:7])
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Writer\n\n{text}", name)
             for name, text in texts.items()]
    files += [(f"src/{name}.c", "/* Copyright 2021 B. Writer\n *\n * " + text.replace("\n", "\n * ")
               + "*/\nint x;", name) for name, text in headers.items()]
    files += [("src/b.py", "# " + texts["BSD-3-Clause"].replace("\n", "\n# ") + "\nx = 1", "BSD-3-Clause"),
              ("src/s.py", "# SPDX-License-Identifier: MIT\nx = 1", "MIT"), ("MIT/a/b.py", "x = 1", "MIT"),
              ("src/none.py", "# Prints the sum\n# of two numbers\nx = 1", None)]
    got = licenses.file_licenses(spark.createDataFrame(files, "path string, text string, name string"))
    assert {r.path: r.license for r in got.collect()} == {path: name for path, _, name in files}


def test_files_without_a_path_keep_their_own_notice(spark):
    files = [(None, "Released under the MIT License", 1), (None, "Licensed under CC BY 4.0", 2), (None, "x", 3)]
    got = licenses.file_licenses(spark.createDataFrame(files, "path string, text string, n int"))
    assert {r.n: (r.license, r.license_from) for r in got.collect()} == {
        1: ("MIT", None), 2: ("CC-BY-4.0", None), 3: (None, None)}


def test_common_words_around_a_notice_do_not_hide_it(spark):
    files = [(f"{i}.txt", "it is\nby the side of it\nthat is it") for i in range(400)]
    files += [("a.txt", "That side of it is licensed under the MIT License.")]
    got = licenses.file_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: r.license for r in got.collect() if r.license} == {"a.txt": "MIT"}


def test_notices_equal_those_of_all_cosines(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefg", k=4)) for _ in range(60)]
    known = [(f"K{i}", " ".join(draw.choices(words[:40], k=draw.randint(3, 9)))) for i in range(12)]
    whole = [(f"W{i}", " ".join(draw.choices(words, k=50))) for i in range(3)]

    def near(text):  # the text with some words changed
        return " ".join(w if draw.random() < 0.85 else draw.choice(words) for w in text.split())

    files = []
    for i in range(150):
        lines = [near(draw.choice(known)[1]) if draw.random() < 0.4 else " ".join(
            draw.choices(words, k=draw.randint(0, 12))) for _ in range(draw.randint(1, 3))]
        files.append((f"{i}/a.txt", "\n".join(x or "zz" for x in lines)))
    files += [(f"{i}/LICENSE", near(draw.choice(whole)[1])) for i in range(150, 190)]

    all_lines = [line.split() for _, text in files for line in text.split("\n")]
    df = Counter(w for line in all_lines for w in set(line))

    def vector(text):
        found = {w: n * (1 + math.log((1 + len(all_lines)) / (1 + df[w])))
                 for w, n in Counter(text.split()).items()}
        length = math.hypot(*found.values())
        return {w: x / length for w, x in found.items()}

    want = {}
    for path, text in files:
        pairs = [(part, notice) for part in {*text.split("\n"), text} for notice in known]
        pairs += [(text, notice) for notice in whole] if path.endswith("LICENSE") else []
        for part, (name, notice) in pairs:
            a, b = vector(part), vector(notice)
            cosine = round(sum(x * b.get(w, 0) for w, x in a.items()), 9)
            if cosine >= 0.8 and len(a.keys() & b.keys()) > 1:
                want[path] = min(want.get(path, (0, "")), (-cosine, name))
    got = licenses.file_licenses(spark.createDataFrame(files, "path string, text string"),
                                 known=known, texts=whole)
    assert {r.path: (-r.cosine, r.license) for r in got.collect() if r.license} == want
    assert 50 < len(want) < len(files)


def test_empty_tables_give_empty_results(spark, scratch):
    none = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert mixing.mix_counts(none, weights=[1]).count() == 0
    assert licenses.file_licenses(none.withColumn("path", F.lit("a"))).count() == 0
    assert ordering.write_training_order(none, lambda: (list, 0), scratch, key=b"k").count() == 0


def test_digest_of_kept_words_is_that_of_the_words(spark, scratch):
    from buzzlens.llm import queries

    spark.createDataFrame([(1, " a\x0b b\n"), (2, None)], "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in queries.repeated_passages(spark, scratch).collect()}
    assert got == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
