"""Hand-worked cases for the column expressions (all inputs are made up)."""

import math

from pyspark.sql import functions as F

from buzzlens.functions.parse import (decode_dict_text, decode_dict_text_legacy, percent_point,
                                      positive_ratio, read_long, read_utc_datetime, render_dict_text)
from buzzlens.functions.text import feature_of, keyword_tokens, line_pieces, normalize_word, word_tokens
from buzzlens.operators.payloads import classify_payloads, decode_messages
from buzzlens.operators.words import stop_word_set
from buzzlens.sources.tables import SCHEMAS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_word_applies_deletions_in_order(spark):
    cases = {
        "#Xbox!": "xbox", "@Sony's": "sony", "Mario’s": "mario", "MARIO'S": "mario's",
        "o'shea": "ohea", "a','b": "ab", "a'.'b": "a''b", "it'.s": "it",
        "https://t.co/Ab-1": "https//tco/ab1", "&amp;": "&amp;", "(wow)": "(wow)",
        "...": "", "don't": "don't", "4.5": "45", "ΣΟΦΟΣ": "σοφος",
    }
    assert one_col(spark, list(cases), normalize_word) == list(cases.values())


def test_word_tokens_keep_empty_tokens_and_do_not_split_tabs(spark):
    got = one_col(spark, ["the xbox  halo", "a\tb c", "x\r\ny\rz\n", ""], word_tokens)
    assert got == [["the", "xbox", "", "halo"], ["a\tb", "c"], ["x", "y", "z", ""], [""]]


def test_line_pieces(spark):
    got = one_col(spark, ["a\r\nb\rc\nd", "x\n\n", ""], line_pieces)
    assert got == [["a", "b", "c", "d"], ["x", "", ""], [""]]


def test_keyword_tokens_are_letter_digit_underscore_runs(spark):
    got = one_col(spark, ["#Zentrix! zentrix's zentrixone zentrix_support ZENTRIX"], keyword_tokens)
    assert got == [["zentrix", "s", "zentrixone", "zentrix_support"]]


def test_feature_hash_matches_known_buckets(spark):
    assert one_col(spark, ["xbox", ""], feature_of) == [238401, 868824]


def test_read_long(spark):
    values = ["3", "-1", " 7", "+3", "12 ", "x", "1.5", "NaN", "1e3", "", None, "99999999999999999999"]
    assert one_col(spark, values, read_long) == [3, -1, 7, 3, 12, None, None, None, None, None, None, None]


def test_read_utc_datetime(spark):
    got = one_col(spark, ["2024-03-04 10:01:00.123456", "2024-03-04 10:01:00", "2024-02-30 10:00:00", "x"],
                  read_utc_datetime)
    assert [g.isoformat() if g else None for g in got] == [
        "2024-03-04T10:01:00.123456", "2024-03-04T10:01:00", None, None]


def _pairs(rows):
    return [None if r is None else [(p["word"], p["cnt"]) for p in r] for r in rows]


def test_decode_dict_text_strict(spark):
    texts = ["{'halo': 2, 'sony': 1}", "{'a': 1, \"don't\": 2}", "{'f*x': 1}", "{'\"hi\"': 1}",
             "{'a\\xa0b': 1, 'ok': 2}", "{}", "junk", None, "{'a': 1, 'b': 2, 'a': 3}"]
    got = _pairs(one_col(spark, texts, decode_dict_text))
    assert got == [[("halo", 2), ("sony", 1)], [("a", 1), ("don't", 2)], [("f*x", 1)], [('"hi"', 1)],
                   None, [], None, None, [("a", 3), ("b", 2)]]


def test_decode_dict_text_legacy_quote_swap(spark):
    texts = ["{'halo': 2, 'sony': 1}", "{'a': 1, \"don't\": 2}", "{'f*x': 1}", "{'\"hi\"': 1}",
             "{'a\\xa0b': 1, 'ok': 2}", "{}", "junk"]
    got = _pairs(one_col(spark, texts, decode_dict_text_legacy))
    assert got == [[("halo", 2), ("sony", 1)], None, [("f'x", 1)], [("'hi'", 1)], None, [], None]


def test_render_dict_text_round_trips_legacy_text(spark):
    texts = ["{'halo': 2, 'sony': 1}", "{'a': 1, \"don't\": 2}", "{}", "{'🔥': 3}"]
    got = one_col(spark, texts, lambda c: render_dict_text(decode_dict_text(c)))
    assert got == texts


def test_render_escapes_non_printable_characters(spark):
    texts = ["{'a\tb': 1}", "{'a\u200bb': 2}", "{'x\xa0y': 3}"]
    got = one_col(spark, texts, lambda c: render_dict_text(decode_dict_text(c)))
    assert got == ["{'a\\tb': 1}", "{'a\\u200bb': 2}", "{'x\\xa0y': 3}"]


def test_ratio_and_point(spark):
    df = spark.createDataFrame([(4, 4), (1, 2), (4, 0), (0, 5), (0, 0)], "p long, n long")
    rows = df.select(positive_ratio(F.col("p"), F.col("n")), percent_point(F.col("p"), F.col("n"))).collect()
    assert [r[1] for r in rows] == ["50.0%", "33.33333333333333%", "100%", "0.0%", "100%"]
    assert math.isclose(rows[1][0], 1 / 3) and rows[4][0] == 1.0


def test_percent_text_of_any_counts(spark):
    counts = [(-1, 2_999_999), (1_000_000, -999_999), (1, 3), (-1, 3), (123_456_789, -123_456_788), (5, 0)]
    df = spark.createDataFrame(counts, "p long, n long").coalesce(1)
    assert [r[0] for r in df.select(percent_point(F.col("p"), F.col("n"))).collect()] == [
        "-0.00003333335555557037%", "100000000.0%", "25.0%", "-50.0%", "12345678900.0%", "100%"]


def test_code_points_without_a_character_are_escaped(spark):
    df = spark.createDataFrame([(k,) for k in ("\u0378", "\U0001fae0", "\ufffe", "\U000e0001", "ß")], "k string")
    text = render_dict_text(F.array(F.struct(F.col("k").alias("word"), F.lit(1).alias("cnt"))))
    assert [r[0] for r in df.coalesce(1).select(text).collect()] == [
        "{'\\u0378': 1}", "{'\U0001fae0': 1}", "{'\\ufffe': 1}", "{'\\U000e0001': 1}", "{'ß': 1}"]


def test_json_must_be_one_whole_value(spark):
    doc = '{"text": "t", "user": {"name": "n"}}'
    accepted = [doc, f" {doc}\n", '{"text": 1, "text": "t", "user": {"name": "m", "name": "n"}}']
    broken = [doc + rest for rest in ("]", "] junk", "],[1", "}", "} junk", ',"w":2', ",null", " x", "//c")]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(accepted + broken)],
                               SCHEMAS["payloads"])
    classified = classify_payloads(df)
    assert {r.payload_id: r.reason for r in classified.collect()} == {
        i: None if i < len(accepted) else "invalid_json" for i in range(len(accepted + broken))}
    assert {(r.text, r.user_name) for r in decode_messages(classified).collect()} == {("t", "n")}
    lists = spark.createDataFrame([("a", '["x"]] junk'), ("b", '["x"]'), ("c", '["x"],["y"]')],
                                  SCHEMAS["stop_lists"])
    assert [[r.word for r in stop_word_set(lists, lang).collect()] for lang in "abc"] == [[], ["x"], []]
