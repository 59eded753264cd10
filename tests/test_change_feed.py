"""A table's copy kept current from made-up changes that arrive late, twice and in any order."""

from __future__ import annotations

import datetime as dt
import itertools

from loadstar.streaming import change_feed
from loadstar.streaming.sources import table_stream

SCHEMA = "k long, v string, kind string, changed_at timestamp_ntz"


def at(day):
    return dt.datetime(2026, 1, day)


def test_arrival_order_makes_no_difference(spark, scratch):
    late_insert = [(1, "a", "INSERT", at(1)), (1, "a", "DELETE", at(3)), (1, "b", "UPDATE", at(2))]
    same_time = [(2, "new", "UPDATE", at(1)), (2, "old", "INSERT", at(1)), (2, "old", "INSERT", at(1))]
    again = [(3, "x", "DELETE", at(1)), (3, "y", "INSERT", at(2)), (4, None, "UPDATE", at(1))]
    for number, changes in enumerate(itertools.islice(itertools.permutations(range(3)), 0, 6, 2)):
        root = f"{scratch}/{number}"
        for step in changes:
            rows = [late_insert[step], same_time[step], again[step]]
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")
            stream = table_stream(spark, f"{root}/log", spark.createDataFrame([], SCHEMA).schema, 1)
            # Every batch is a restart from the checkpoint.
            change_feed.start_changes(stream, "k", root, f"{root}/checkpoint").awaitTermination()
            if step == 1:
                change_feed.fold_changes(spark, "k", root)
        copy = sorted(map(tuple, change_feed.current_copy(spark, "k", root).collect()))
        assert copy == [("2", "new"), ("3", "y"), ("4", None)]
    assert change_feed.current_copy(spark, "k", f"{scratch}/nothing") is None
