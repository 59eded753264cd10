"""Landing-file queries against brute-force Python versions (csv module, plain loops)."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from loadstar.functions.csv_text import csv_fields
from loadstar.plans import jobs
from loadstar.sources import landing as landing_source
from tests import brute
from tests.compare import spark_rows

FULL_DUMP = "/landing/customers/full/customers_full_dump.csv"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ref(tables):
    return brute.Landing(tables)


def test_header_check(spark, tables, ref):
    _, rows = spark_rows(jobs.csv_header_check(spark, tables))
    expected = sorted(((f, len(n) if n is not None else None, "FAILED" if r else "OK", r)
                       for f, (n, r, _) in ref.headers.items()), key=repr)
    assert rows == expected


def test_csv_scan(spark, tables, ref):
    cols, rows = spark_rows(jobs.csv_scan(spark, tables))
    assert cols == ["record_no"] + ref.readable()[FULL_DUMP]
    assert rows == sorted(brute.csv_scan(ref, FULL_DUMP), key=repr)


def test_csv_schema(spark, tables, ref):
    _, rows = spark_rows(jobs.csv_schema(spark, tables))
    assert rows == sorted(brute.csv_schema(ref), key=repr)


def test_long_records(spark, tables, ref):
    _, rows = spark_rows(jobs.csv_long_records(spark, tables))
    expected = [(r["file_path"], r["record_no"], r["n_fields"], r["n_header"], r["record"])
                for r in ref.parsed(key=None) if r["reason"] == "TOO_MANY_FIELDS"]
    assert rows == sorted(expected, key=repr)


def test_reject_rows(spark, tables, ref):
    _, rows = spark_rows(jobs.reject_rows(spark, tables))
    expected = [(r["record_no"], r["reason"] is None, r["reason"]) for r in ref.parsed() if r["file_path"] == FULL_DUMP]
    assert rows == sorted(expected, key=repr)


def test_last_write_wins(spark, tables, ref):
    _, rows = spark_rows(jobs.last_write_wins(spark, tables))
    assert rows == sorted(brute.last_write_wins(ref, FULL_DUMP), key=repr)


def test_key_reports(spark, tables, ref):
    accepted = [r for r in ref.parsed() if r["reason"] is None]
    per = collections.defaultdict(list)
    for r in accepted:
        per[(r["file_path"], r["values"]["id"])].append(r["record_no"])
    expected = [(f, k, len(v), min(v), max(v)) for (f, k), v in per.items() if len(v) >= 2]
    assert spark_rows(jobs.duplicate_batch_keys(spark, tables))[1] == sorted(expected, key=repr)

    by_key = collections.defaultdict(set)
    for r in accepted:
        by_key[r["values"]["id"]].add((r["file_path"], r["record_no"]))
    ranked = sorted(by_key.items(), key=lambda kv: (-len(kv[1]), kv[0].encode("utf-8")))[:20]
    expected = [(i + 1, k, len(v), len({f for f, _ in v})) for i, (k, v) in enumerate(ranked)]
    assert spark_rows(jobs.top_repeated_keys(spark, tables))[1] == sorted(expected, key=repr)

    rejected = collections.Counter((r["file_path"], r["reason"]) for r in ref.parsed() if r["reason"])
    expected = [(f, reason, n) for (f, reason), n in rejected.items()]
    assert spark_rows(jobs.reject_reason_counts(spark, tables))[1] == sorted(expected, key=repr)


def test_near_key_collisions(spark, tables, ref):
    import re

    def norm(k):
        k = re.sub(r"^\s+|\s+$", "", k)
        k = k[:-2] if k.endswith(".0") else k
        return re.sub(r"^0+(?!$)", "", k)

    forms, records = collections.defaultdict(set), collections.defaultdict(set)
    for r in ref.parsed():
        if r["reason"] is None:
            k = r["values"]["id"]
            forms[norm(k)].add(k)
            records[norm(k)].add((r["file_path"], r["record_no"]))
    expected = [(n, len(f), len(records[n]), tuple(sorted(f, key=lambda s: s.encode("utf-8"))))
                for n, f in forms.items() if len(f) >= 2]
    assert spark_rows(jobs.near_key_collisions(spark, tables))[1] == sorted(expected, key=repr)


def test_approx_key_count_within_bound(spark, tables, ref):
    exact = collections.defaultdict(set)
    counts = collections.defaultdict(set)
    for r in ref.parsed():
        if r["reason"] is None:
            exact[r["file_path"]].add(r["values"]["id"])
            counts[r["file_path"]].add(r["record_no"])
    for row in jobs.approx_batch_key_count(spark, tables).collect():
        n = len(exact.get(row["file_path"], ()))
        assert row["n_records"] == len(counts.get(row["file_path"], ()))
        assert abs(row["approx_keys"] - n) <= 0.05 * n


def test_scan_failures(spark, tables):
    land = jobs.landing(spark, tables)
    for bad in ["", None, "/landing/none.csv"]:
        with pytest.raises(landing_source.CsvReadError):
            landing_source.csv_scan(land, bad)
    broken = [r["file_path"] for r in jobs.csv_header_check(spark, tables).filter("status = 'FAILED'").collect()]
    for path in broken:
        with pytest.raises(landing_source.CsvReadError):
            landing_source.csv_scan(land, path)


def test_odd_csv_lines(spark):
    # Made-up records for the test: quoting, doubled quotes, line breaks, tokens, short and long rows.
    files = spark.createDataFrame(
        [("f.csv", "﻿ID,Name,Age,Zip,Active,Joined", None), ("empty.csv", None, None),
         ("dup.csv", "a,A", None), ("blank.csv", "a, ,b", None), ("only.csv", "x,y", None)],
        "file_path string, header string, arrived_at timestamp")
    records = spark.createDataFrame([
        ("f.csv", 1, "1,Ada,36,007,True,2024-01-01"),
        ("f.csv", 2, '2,"Lee, ""Jo""",,010,false,2024-01-02'),
        ("f.csv", 3, "3,NA,41,020,TRUE,2024-01-03"),
        ("f.csv", 4, '4,"multi\nline",1'),
        ("f.csv", 5, "5,x,1,2,3,4,"),
        ("f.csv", 5, "5,x,1,2,3,4,"),
    ], "file_path string, record_no bigint, record string")
    land = landing_source.Landing(files, records)
    rows = {r["record_no"]: r for r in landing_source.csv_scan(land, "f.csv").collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["zip"] == "007" and rows[1]["age"] == "36"
    assert rows[2]["name"] == 'Lee, "Jo"' and rows[2]["age"] is None
    assert rows[3]["name"] is None
    assert rows[4]["name"] == "multi\nline" and rows[4]["zip"] is None
    long_rows = landing_source.csv_long_records(land).collect()
    assert [(r["record_no"], r["n_fields"], r["n_header"]) for r in long_rows] == [(5, 7, 6)]
    status = {r["file_path"]: r["reason"] for r in landing_source.csv_header_check(files).collect()}
    assert status == {"f.csv": None, "empty.csv": "EMPTY_FILE", "dup.csv": "DUPLICATE_NAME",
                      "blank.csv": "BLANK_NAME", "only.csv": None}
    assert landing_source.csv_scan(land, "only.csv").count() == 0
    labels = {r["column_name"]: r["data_type"] for r in landing_source.csv_schema(land).collect()
              if r["file_path"] == "f.csv"}
    assert labels["id"] == "int64" and labels["name"] == "object" and labels["age"] == "float64"
    assert labels["zip"] == "float64"
    only = {r["column_name"]: r["data_type"] for r in landing_source.csv_schema(land).collect()
            if r["file_path"] == "only.csv"}
    assert only == {"x": "object", "y": "object"}
    assert F is not None


def test_any_line_splits_as_the_csv_module_does(spark):
    random.seed(4)
    lines = ['"abc"def,1', '"a""b"c"d",', '"open,1', '"x""', '""', '"",""', 'a"b,"c"']
    lines += ["".join(random.choices('ab"", ', k=random.randrange(1, 12))) for _ in range(3000)]
    got = spark.createDataFrame([(line,) for line in lines], "line string").select("line", csv_fields(F.col("line"))).collect()
    assert [list(row[1]) for row in got] == [brute.split(row[0]) for row in got]


def test_all_files_in_one_scan(spark, tables, ref):
    found = jobs.csv_scan_all_files(spark, tables)
    assert found.columns == ["file_path", "record_no", "column_name", "value"]
    expected = [(r["file_path"], r["record_no"], name, value) for r in ref.parsed(key=None) if r["reason"] is None
                for name, value in r["values"].items()]
    assert spark_rows(found)[1] == sorted(expected, key=repr)


def test_column_profile(spark, tables, ref):
    values = {(path, name): [] for path, names in ref.readable().items() for name in names}
    for record in ref.parsed(key=None):
        if record["reason"] is None:
            for name, value in record["values"].items():
                values[record["file_path"], name].append(value)
    expected = []
    for (path, name), column in values.items():
        counts = collections.Counter(value for value in column if value is not None)
        top = min(counts, key=lambda value: (-counts[value], value.encode()), default=None)
        expected.append((path, name, len(column), column.count(None), len(counts), top, counts[top] if counts else 0,
                         min(map(len, counts), default=None), max(map(len, counts), default=None)))
    assert spark_rows(jobs.column_profile(spark, tables))[1] == sorted(expected, key=repr)
