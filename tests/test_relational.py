"""The relational side without a database: key ranges over a given reader, and the staged merge."""

from __future__ import annotations

import math

import pytest

from loadstar.plans import jobs
from loadstar.sinks import staged_merge
from loadstar.sinks.jdbc_merge import merge_staged
from loadstar.sinks.warehouse import Warehouse
from loadstar.sources.relational import key_ranges
from tests.compare import spark_rows


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_ranges_cover_the_orders_evenly(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = sorted(map(tuple, jobs.jdbc_key_ranges(spark, tables_dir).collect()))
    total = jobs.table(spark, tables_dir, "src_orders").count()
    assert [row[0] for row in rows] == list(range(1, 9)) and sum(row[3] for row in rows) == total
    assert max(row[3] for row in rows) <= math.ceil(total / 4)
    assert [row[1] for row in rows] == [None, *[row[2] for row in rows[:-1]]] and rows[-1][2] is None


def test_uneven_keys_are_read_once(spark):
    keys = [None] * 3 + list(range(1000)) + [10**12 + i * 10**6 for i in range(200)] + [-5] * 2
    table = spark.createDataFrame([(key, i) for i, key in enumerate(keys)], "k long, place long")
    read = []

    def reader(condition):
        read.append(table.filter(condition))
        return read[-1]

    ranges = sorted(map(tuple, key_ranges(reader, table.select("k"), "k", 5).collect()))
    places = [row.place for part in read for row in part.collect()]
    assert sorted(places) == list(range(len(keys))) and sum(row[3] for row in ranges) == len(keys)
    assert max(row[3] for row in ranges) <= 2 * len(keys) / 5
    assert [row.k for row in read[0].collect()].count(None) == 3
    only = [tuple(row) for row in key_ranges(reader, table.select("k"), "k", 1).collect()]
    assert only == [(1, None, None, len(keys))]
    assert key_ranges(reader, table.select("k").limit(0), "k").collect() == []
    nameless = table.filter("k is null")
    assert [row.n_rows for row in key_ranges(nameless.filter, nameless.select("k"), "k").orderBy("range_no").collect()] == [3] + [0] * 7


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_staged_upsert_equals_upsert(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    staged = jobs.jdbc_upsert_sink_staged(spark, tables_dir)
    plain = jobs.upsert(spark, tables_dir)
    assert staged.columns == [*plain.columns, "is_staged"]
    assert spark_rows(staged.drop("is_staged")) == spark_rows(plain)
    keys = {row.id for row in jobs.last_write_wins(spark, tables_dir).select("id").collect()}
    assert {row.id for row in staged.filter("is_staged").collect()} == keys


def test_a_failed_staged_load_changes_nothing(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    warehouse.replace("t", spark.createDataFrame([("1", "a", "x"), ("2", "b", "y")], "id string, v string, w string"))
    batch = spark.createDataFrame([("2", None, "n"), ("3", "c", None)], "id string, v string, n string")

    def failing(*arguments):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(staged_merge, "apply_staged", failing)
        with pytest.raises(OSError):
            staged_merge.staged_upsert(warehouse, "t", batch)
    assert sorted(map(tuple, warehouse.read("t").collect())) == [("1", "a", "x"), ("2", "b", "y")]
    expected = [("1", "a", "x", None, False), ("2", None, "y", "n", True), ("3", "c", None, None, True)]
    for _ in range(2):
        assert sorted(map(tuple, staged_merge.staged_upsert(warehouse, "t", batch).collect())) == expected


class Connection:
    """Stands in for a JDBC connection to a table with the columns id and v, and records what is asked of it."""

    def __init__(self, fails_on="nothing"):
        self.calls, self.fails_on, self.columns = [], fails_on, iter(["id", "v"])

    def setAutoCommit(self, on):
        self.calls.append(f"auto {on}")

    def getMetaData(self):
        return self

    def getColumns(self, *name):
        return self

    def next(self):
        self.column = next(self.columns, None)
        return self.column is not None

    def getString(self, label):
        return self.column

    def createStatement(self):
        return self

    def execute(self, sql):
        self.calls.append(sql.split(" (")[0])
        if self.fails_on in sql:
            raise RuntimeError("refused")

    def commit(self):
        self.calls.append("commit")

    def rollback(self):
        self.calls.append("rollback")

    def close(self):
        self.calls.append("close")


def test_the_relational_merge_is_one_transaction():
    done, broken = Connection(), Connection("INSERT")
    merge_staged(done, "s.t", "stage", ["id", "v", "n"], ["id"])
    steps = ["auto False", 'ALTER TABLE s.t ADD COLUMN "n" TEXT', "INSERT INTO s.t"]
    assert done.calls == [*steps, "DROP TABLE stage", "commit", "close"]
    with pytest.raises(RuntimeError):
        merge_staged(broken, "s.t", "stage", ["id", "v", "n"], ["id"])
    assert broken.calls == [*steps, "rollback", "DROP TABLE stage", "commit", "close"]
