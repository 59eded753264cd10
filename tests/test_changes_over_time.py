"""Outages, customers as of an order, drifting values, incremental loads and typed customers."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from loadstar.operators import alerts, history, typed
from loadstar.operators.timeline import with_last_known
from loadstar.plans import jobs
from loadstar.sinks.warehouse import Warehouse
from tests import brute
from tests.compare import spark_rows


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_last_and_next_known_values(spark):
    rows = [("k", None, 5), ("k", at(1), None), ("k", at(1, 3), 7), ("k", at(1, 4), None), ("k", at(9), None), ("k", at(9, 1), 8),
            ("other", at(2), None), (None, at(1), 1), (None, at(2), None)]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, n int")
    last = with_last_known(df, "key", ["at"], F.col("n"), "found")
    got = {(r.key, r.at): r.found for r in last.collect()}
    assert got == dict(zip([row[:2] for row in rows], [5, 5, 7, 7, 7, 8, None, None, None]))
    coming = with_last_known(df, "key", ["at"], F.col("n"), "found", backwards=True)
    got = {(r.key, r.at): r.found for r in coming.collect()}
    assert got == dict(zip([row[:2] for row in rows], [5, 7, 7, 8, 8, 8, None, None, None]))


def test_orders_carry_the_state_of_their_time(spark, tables):
    states = collections.defaultdict(list)
    stored = jobs.customer_history(spark, tables)
    for row in stored.collect():
        states[row.id].append(row)
    expected = []
    for order in jobs.table(spark, tables, "src_orders").collect():
        state = [s for s in states[order.customer_id] if order.placed_at and (s.valid_from is None or s.valid_from <= order.placed_at)
                 and (s.valid_to is None or s.valid_to > order.placed_at)]
        values = [(s.version, s.valid_from, *[s[c] for c in jobs.CUSTOMER_VALUES]) for s in state] or [(None,) * 11]
        expected.append((order.order_id, order.customer_id, order.placed_at, *values[0]))
    found = history.with_customer_state(jobs.table(spark, tables, "src_orders"), stored)
    assert found.columns == ["order_id", "customer_id", "placed_at", "version", "valid_from", *jobs.CUSTOMER_VALUES]
    assert spark_rows(found)[1] == sorted(expected, key=repr)


def test_each_outage_is_told_once(spark, scratch):
    runs = [("a", 1, at(1), "SUCCESS", None), ("b", 1, at(2), "FAILED", "x"), ("c", 1, at(2), None, None), ("d", 1, at(5), "SUCCESS", None),
            ("e", 1, at(6), "FAILED", None), ("f", 2, at(1), "success", "y"), ("f", 2, at(1), "success", "y"), ("g", None, at(1), "FAILED", "z")]
    df = spark.createDataFrame(runs, "run_id string, config_id long, pipeline_start timestamp_ntz, status string, error_message string")
    found = alerts.outages(df)
    assert sorted(map(tuple, found.collect())) == [
        (1, "b", at(2), 2, "x", at(5)), (1, "e", at(6), 1, None, None), (2, "f", at(1), 1, "y", None)]
    os.mkdir(f"{scratch}/sent")

    def send(alert):
        # The name of a new file can't be taken twice.
        open(f"{scratch}/sent/{alert.kind}-{alert.first_run_id}", "x").close()

    warehouse = Warehouse(spark, f"{scratch}/tables")
    assert [alerts.send_alerts(warehouse, found, send) for _ in range(2)] == [4, 0]
    recovered = df.union(spark.createDataFrame([("h", 1, at(7), "SUCCESS", None)], df.schema))
    assert alerts.send_alerts(warehouse, alerts.outages(recovered), send) == 1
    assert sorted(os.listdir(f"{scratch}/sent")) == ["OUTAGE-b", "OUTAGE-e", "OUTAGE-f", "RECOVERED-b", "RECOVERED-e"]


def test_value_drift_equals_a_loop_over_files(spark, tables):
    landing = brute.Landing(tables)
    columns = collections.defaultdict(lambda: collections.defaultdict(list))
    for record in landing.parsed(key=None):
        if record["reason"] is None:
            for name, value in record["values"].items():
                columns[record["file_path"]][name].append(value)
    configs = pd.read_parquet(f"{tables}/load_configs.parquet")
    configs = configs[(configs.source_system.str.upper() == "CSV") & configs.source_table.notna()]
    expected = []
    for feed, rows in configs.groupby("source_table"):
        paths = sorted({p for p in rows.file_path if p in columns}, key=lambda p: (landing.headers[p][2], p))
        for previous, path in zip(paths, paths[1:]):
            for name in set(columns[path]) & set(columns[previous]):
                now, before = columns[path][name], columns[previous][name]
                known = [value for value in now if value is not None]
                unseen = sum(value not in set(before) for value in known)
                expected.append((feed, path, previous, name, now.count(None) / len(now), before.count(None) / len(before),
                                 unseen / len(known) if known else None))
    got = spark_rows(jobs.feed_value_drift(spark, tables))[1]
    assert got == sorted([tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in expected], key=repr)


def test_texts_that_do_not_convert(spark):
    rows = [("1", " 41.0 ", "TRUE", "2024-02-29"), ("2", "41.5", "yes", "30.02.2024"), ("3", "-", "0", "01.12.1999"),
            ("4", "NA", None, ""), ("5", "99999999999", " 1", "0000-01-01"), ("6", "-7", "na", "2024-1-01"), ("7", "٣", "False", "2024-01-01\n")]
    customers = spark.createDataFrame(rows, "id string, age string, active string, joined string")
    got = [tuple(r) for r in typed.customers_typed(customers).orderBy("id").collect()]
    assert got == [("1", 41, True, dt.date(2024, 2, 29), []), ("2", None, None, None, ["age", "active", "joined"]),
                   ("3", None, False, dt.date(1999, 12, 1), ["age"]), ("4", None, None, None, []),
                   ("5", None, True, None, ["age", "joined"]), ("6", -7, None, None, ["active", "joined"]),
                   ("7", None, False, None, ["age", "joined"])]
    bad = sorted(map(tuple, typed.unconverted_values(customers).collect()))
    assert len(bad) == 10 and bad[0] == ("2", "active", "yes") and ("3", "age", "-") in bad
