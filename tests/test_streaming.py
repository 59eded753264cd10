"""Streaming jobs equal their batch versions, whatever the micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

from loadstar.operators import audit, merge
from loadstar.sinks.warehouse import Warehouse
from loadstar.sources.landing import Landing
from loadstar.streaming import audit_stream, catalog_stream, feed_upsert
from loadstar.streaming.sources import table_stream
from tests.compare import spark_rows


def split_table(spark, path, out, parts, order):
    df = spark.read.parquet(path)
    df.repartitionByRange(parts, order).write.parquet(out)
    return sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))


def test_status_counts_restart(spark, sf001, scratch):
    src = f"{scratch}/in"
    files = split_table(spark, f"{sf001}/audit_runs.parquet", f"{scratch}/all", 6, "logged_at")
    os.makedirs(src)
    schema = spark.read.parquet(f"{sf001}/audit_runs.parquet").schema
    wh = Warehouse(spark, f"{scratch}/wh")
    for batch in (files[:3], files[3:]):
        for f in batch:
            os.link(f, os.path.join(src, os.path.basename(f)))
        q = audit_stream.write_complete(audit_stream.status_counts(table_stream(spark, src, schema, 1)), wh,
                                        "counts", f"{scratch}/ckpt")
        q.awaitTermination()
    expected = spark_rows(audit.run_status_counts(spark.read.parquet(f"{sf001}/audit_runs.parquet")))
    assert spark_rows(wh.read("counts")) == expected


def test_hourly_totals(spark, sf001, scratch):
    files = split_table(spark, f"{sf001}/audit_runs.parquet", f"{scratch}/all", 5, "logged_at")
    assert files
    schema = spark.read.parquet(f"{sf001}/audit_runs.parquet").schema
    wh = Warehouse(spark, f"{scratch}/wh")
    audit_stream.write_complete(audit_stream.hourly_totals(table_stream(spark, f"{scratch}/all", schema, 2)),
                                wh, "hourly", f"{scratch}/ckpt").awaitTermination()
    runs = spark.read.parquet(f"{sf001}/audit_runs.parquet").dropDuplicates(["run_id"])
    expected = runs.selectExpr("date_trunc('HOUR', pipeline_start) as hour_start", "status").groupBy(
        "hour_start").agg({"*": "count"}).collect()
    got = {r["hour_start"]: r["n_runs"] for r in wh.read("hourly").collect()}
    assert got == {r["hour_start"]: r["count(1)"] for r in expected}


def test_catalog_changes_late_snapshots(spark, sf001, scratch):
    # Late arrival: files ordered so that newer snapshots come first.
    files = split_table(spark, f"{sf001}/catalog_columns.parquet", f"{scratch}/all", 4, "captured_at")
    src = f"{scratch}/in"
    os.makedirs(src)
    schema = spark.read.parquet(f"{sf001}/catalog_columns.parquet").schema
    wh = Warehouse(spark, f"{scratch}/wh")
    for f in reversed(files):
        os.link(f, os.path.join(src, os.path.basename(f)))
        catalog_stream.watch_catalog(table_stream(spark, src, schema, 1), wh, "changes", f"{scratch}/ckpt").awaitTermination()
    snapshots = {}
    for r in spark.read.parquet(f"{sf001}/catalog_columns.parquet").collect():
        snapshots.setdefault((r.table_schema, r.table_name), {}).setdefault(r.captured_at, {})[
            r.column_name.lower()] = r.data_type.strip().lower().split("(")[0].strip()
    expected = []
    for table, taken in snapshots.items():
        times = sorted(taken)
        for before, after in zip(times, times[1:]):
            old, new = taken[before], taken[after]
            counts = (len(new.keys() - old), sum(new[c] != old[c] for c in new.keys() & old), len(old.keys() - new))
            if any(counts):
                expected.append((*table, after, before, *counts))
    assert expected and sorted(map(tuple, wh.read("changes").collect())) == sorted(expected)


def test_catalog_changes_of_a_late_snapshot(spark, scratch):
    # Made-up snapshots: the middle one comes last, and a table without a database has one changed type.
    day = [dt.datetime(2026, 1, d) for d in range(1, 4)]
    batches = [
        [("db", "t", "A", "INT", day[0]), ("db", "t", "b", "int", day[0]), ("db", "t", "a", "int", day[2]),
         (None, "u", "a", "int", day[0]), (None, "u", "a", None, day[1])],
        [("db", "t", "a", "varchar(9)", day[1]), ("db", "t", "c", "int", day[1]), ("db", "t", "c", "int", day[1])]]
    schema = "table_schema string, table_name string, column_name string, data_type string, captured_at timestamp_ntz"
    wh = Warehouse(spark, f"{scratch}/wh")
    seen = []
    for rows in batches:
        table = spark.createDataFrame(rows, schema)
        table.write.mode("append").parquet(f"{scratch}/in")
        catalog_stream.watch_catalog(table_stream(spark, f"{scratch}/in", table.schema), wh, "changes",
                                     f"{scratch}/ckpt").awaitTermination()
        seen.append(sorted(map(tuple, wh.read("changes").collect()), key=repr))
    untouched = (None, "u", day[1], day[0], 0, 1, 0)
    assert seen == [[("db", "t", day[2], day[0], 0, 0, 1), untouched],
                    [("db", "t", day[1], day[0], 1, 1, 1), ("db", "t", day[2], day[1], 0, 1, 1), untouched]]


def test_feed_upsert_matches_sequential_loads(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/csv_files.parquet")
    records_path = f"{sf001}/csv_records.parquet"
    land = Landing(files, spark.read.parquet(records_path))
    target = spark.read.parquet(f"{sf001}/target_customers.parquet")
    columns = feed_upsert.feed_columns(land, target)
    split = split_table(spark, records_path, f"{scratch}/all", 7, "record")
    assert split
    stream = table_stream(spark, f"{scratch}/all", land.records.schema, 3)
    feed_upsert.start_feed(spark, stream, land, columns, f"{scratch}/feed", f"{scratch}/ckpt").awaitTermination()
    got = feed_upsert.current_target(spark, target, columns, f"{scratch}/feed")
    # Batch version: one ordered merge of all accepted records.
    from pyspark.sql import functions as F

    from loadstar.functions.clock import micros
    split_rows = merge.keyed_records(land, ["id"]).filter("accepted").join(
        files.select("file_path", micros(F.col("arrived_at")).alias("a")), "file_path")
    changes = split_rows.select("id", F.struct("a", "file_path", "record_no").alias("_stamp"), "names", "fields")
    expected = merge.merge_latest(target, changes, ["id"], [c for c in columns if c != "id"]).select(*columns)
    assert spark_rows(got) == spark_rows(expected)


def test_merge_column_orders():
    # Made-up headers for the test: a rename, an added column and a reordering.
    order = feed_upsert.merge_column_orders(
        ["id", "name", "age", "zip", "active", "joined", "email"],
        [["id", "name", "age", "zip", "active", "joined", "email", "notes"],
         ["email", "id", "name", "age", "zip", "active", "joined"],
         ["id", "full_name", "age", "zip", "active", "joined", "email"],
         ["id", "name", "age", "zip", "active", "joined", "email", "phone"]])
    assert order == ["id", "name", "full_name", "age", "zip", "active", "joined", "email", "phone", "notes"]
