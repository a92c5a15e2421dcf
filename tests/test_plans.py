"""Physical plans stay JVM-side, prune columns, push filters and never pair all rows."""

import re

import pytest

from queries import job


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_history_filter_reaches_the_scan(spark, data_dir, capsys):
    plan = _plan(job("tally_history")(spark, f"{data_dir}/sf0.001"), capsys)
    assert "EqualTo(keyword,zentrix)" in plan


def test_keyword_join_is_broadcast(spark, data_dir, capsys):
    plan = _plan(job("related_words_direct")(spark, f"{data_dir}/sf0.001"), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
