"""Previous-row lookup: the split plan for long sequences gives the plain window's answer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadedits.operators import changes
from roadedits.operators.sequence import has_hot_key, previous_values

from helpers import history_df


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [3, 7])
def test_split_equals_window_on_a_long_sequence(spark, parts):
    # one element with 300 versions (made-up values cycling through a few states) and a few short ones
    rows = [(1, v, "node", ["a", "b", None, "b"][v % 4], v % 3 == 0) for v in range(1, 301)]
    rows += [(k, v, "way", "x" if v % 2 else None, v == 1) for k in (2, 3, 400) for v in range(1, 4)]
    df = spark.createDataFrame(rows, "id bigint, version int, n_name string, val string, m boolean")
    args = dict(key=["id"], order=["version", "n_name"], values=["val"], mark=F.col("m"))
    plain = previous_values(df, split=False, **args)
    split = previous_values(df, split=True, parts=parts, **args)
    assert _collect(split.select(*plain.columns)) == _collect(plain)


def test_change_flags_split_equals_window(spark, data_dir):
    hist = spark.read.parquet(f"{data_dir}/odd/edit_history.parquet")
    rows = changes.watched_rows(hist)
    plain = changes.flag_changes(rows, split=False)
    split = changes.flag_changes(rows, split=True)
    assert _collect(split.drop("tags", "nodes", "members")) == _collect(plain.drop("tags", "nodes", "members"))


def test_hot_key_is_detected_and_split(spark):
    t0 = dt.datetime(2021, 9, 12)
    hist = history_df(spark, [dict(n_name="node", id=1, version=v, ts=t0, tags={"lit": "yes" if v % 2 else "no"})
                              for v in range(1, 41)])
    assert has_hot_key(hist.select("id"), ["id"], hot_rows=10)
    assert not has_hot_key(hist.select("id"), ["id"], hot_rows=40)
    rows = changes.watched_rows(hist)
    split = previous_values(rows, ["id"], ["version", "n_name"], ["lit"], split=True, parts=4)
    plain = previous_values(rows, ["id"], ["version", "n_name"], ["lit"], split=False)
    assert _collect(split.select("id", "version", "_prev")) == _collect(plain.select("id", "version", "_prev"))
