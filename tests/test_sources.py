"""JSON-lines tables give the same results as parquet, in batch and streaming jobs."""

from buzzlens.plans import dashboard, related
from buzzlens.sources.tables import SCHEMAS, SOURCE_FORMAT_CONF, read_table
from buzzlens.streaming import jobs, tracker
from compare import diff


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_json_tables_match_parquet(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    json_tables = f"{scratch}/json"
    for name in SCHEMAS:
        read_table(spark, tables, name).write.json(f"{json_tables}/{name}.json")
    want_words = _rows(related.related_words_direct(spark, tables))
    want_board = _rows(dashboard.keyword_dashboard(spark, tables))
    want_stream = _rows(tracker.related_words_stream(spark, tables, f"{scratch}/parquet_out"))
    spark.conf.set(SOURCE_FORMAT_CONF, "json")
    try:
        got_words = _rows(related.related_words_direct(spark, json_tables))
        got_board = _rows(dashboard.keyword_dashboard(spark, json_tables))
        got_stream = _rows(tracker.related_words_stream(spark, json_tables, f"{scratch}/json_out"))
    finally:
        spark.conf.unset(SOURCE_FORMAT_CONF)
    assert want_words and not diff(got_words, want_words)
    assert want_board and not diff(got_board, want_board)
    assert want_stream and not diff(got_stream, want_stream)
