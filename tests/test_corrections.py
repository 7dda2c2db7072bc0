"""Change flags of a stream in which versions arrive in any order."""

import datetime as dt
import random

from helpers import history_df

from roadedits.functions.tags import FLAG_COLUMNS
from roadedits.operators.changes import change_flags
from roadedits.operators.history import dedupe_history
from roadedits.schemas import HISTORY
from roadedits.streaming.flags import start_flag_stream

TIME = dt.datetime(2021, 9, 12)


def standing(df):
    return {(r.n_name, r.id, r.version): tuple(r[name] for name in FLAG_COLUMNS) for r in df.collect()}


def test_late_versions_of_one_batch_follow_file_order(spark, tmp_folder):
    landed = [(1, 1, {"lit": "a"}), (2, 3, {"lit": "b"}), (3, 2, {"lit": "c"}), (4, 3, {"lit": "z"}), (5, 4, {"lit": "b"})]
    rows = [dict(n_name="way", id=7, version=version, ts=TIME, file_seq=file, tags=tags) for file, version, tags in landed]
    history_df(spark, rows[::-1]).repartition(5).write.parquet(f"{tmp_folder}/landed")
    start_flag_stream(spark, f"{tmp_folder}/landed", HISTORY, f"{tmp_folder}/flags", f"{tmp_folder}/progress", files_per_batch=9).awaitTermination()
    found = spark.read.parquet(f"{tmp_folder}/flags").collect()
    assert {(r.version, r.file_seq, r.late, r.lit_chng) for r in found} == {(1, 1, False, 1), (3, 2, False, 1), (2, 3, True, 0), (4, 5, False, 0)}
