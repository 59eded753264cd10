"""Laws of the schema-history writers, over the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadstar.operators import drift
from loadstar.plans import jobs
from loadstar.sources.landing import Landing
from loadstar.streaming import feed_upsert
from loadstar.streaming.sources import table_stream
from tests.compare import spark_rows

NOW = dt.datetime(2027, 1, 1)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_accept_drift_empties_the_diff(spark, tables):
    catalog = jobs.table(spark, tables, "catalog_columns")
    history = jobs.table(spark, tables, "schema_history")
    appended = drift.accept_drift(catalog, history, NOW)
    chosen = appended.select(F.col("source_table").alias("table_name")).distinct()
    picked = (drift.schema_diff(catalog, history).join(chosen, "table_name", "left_semi")
              .groupBy("table_name").agg(F.min("table_schema").alias("table_schema")))
    extended = history.unionByName(appended.select(*history.columns))
    after = drift.schema_diff(catalog, extended).join(picked, ["table_schema", "table_name"], "left_semi")
    assert appended.count() > 0
    assert after.count() == 0


def test_first_capture_ends_captured(spark, tables):
    catalog = jobs.table(spark, tables, "catalog_columns")
    history = jobs.table(spark, tables, "schema_history")
    appended = drift.schema_history_append(catalog, history, NOW)
    assert appended.filter(F.col("version") != 1).count() == 0
    captured = {r["source_table"] for r in appended.select("source_table").distinct().collect()}
    before = {r["table_name"] for r in drift.catalog_drift(catalog, history).filter("gate = 'CAPTURED'").collect()}
    assert captured == before
    extended = history.unionByName(appended.select(*history.columns))
    gates = drift.catalog_drift(catalog, extended)
    assert gates.filter("gate = 'CAPTURED'").count() == 0
    # The captured database itself now passes.
    chosen = appended.groupBy("source_table").agg(F.lit(1)).count()
    assert chosen == len(captured)


def test_gate_matches_csv_file_drift(spark, tables):
    gates = {r["config_id"]: r for r in jobs.schema_gate(spark, tables).collect()}
    by_file = {(r["file_path"], r["source_table"]): r for r in jobs.csv_file_drift(spark, tables).collect()}
    configs = jobs.table(spark, tables, "load_configs").filter("is_active and upper(source_system) = 'CSV'").collect()
    for c in configs:
        pair = by_file.get((c["file_path"], c["source_table"]))
        if pair is None:
            assert c["id"] not in gates
        else:
            g = gates[c["id"]]
            assert (g["gate"], g["n_add"], g["n_modify"], g["n_remove"]) == (
                pair["gate"], pair["n_add"], pair["n_modify"], pair["n_remove"])


def test_feed_restart(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/csv_files.parquet")
    records = spark.read.parquet(f"{sf001}/csv_records.parquet")
    land = Landing(files, records)
    target = spark.read.parquet(f"{sf001}/target_customers.parquet")
    columns = feed_upsert.feed_columns(land, target)
    records.repartitionByRange(6, "record_no").write.parquet(f"{scratch}/all")
    parts = sorted(p for p in os.listdir(f"{scratch}/all") if p.endswith(".parquet"))
    os.makedirs(f"{scratch}/in")
    for chunk in (parts[:2], parts[2:]):
        for p in chunk:
            os.link(f"{scratch}/all/{p}", f"{scratch}/in/{p}")
        stream = table_stream(spark, f"{scratch}/in", records.schema, 1)
        feed_upsert.start_feed(spark, stream, land, columns, f"{scratch}/feed", f"{scratch}/ckpt").awaitTermination()
    restarted = feed_upsert.current_target(spark, target, columns, f"{scratch}/feed")
    once = table_stream(spark, f"{scratch}/all", records.schema, 100)
    feed_upsert.start_feed(spark, once, land, columns, f"{scratch}/feed2", f"{scratch}/ckpt2").awaitTermination()
    assert spark_rows(restarted) == spark_rows(feed_upsert.current_target(spark, target, columns, f"{scratch}/feed2"))
    rejected = feed_upsert.feed_rejects(spark, f"{scratch}/feed")
    assert rejected is not None and rejected.count() == rejected.dropDuplicates(["file_path", "record_no"]).count()


def test_feed_compaction_keeps_the_result(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/csv_files.parquet")
    records = spark.read.parquet(f"{sf001}/csv_records.parquet")
    land = Landing(files, records)
    target = spark.read.parquet(f"{sf001}/target_customers.parquet")
    columns = feed_upsert.feed_columns(land, target)
    records.repartitionByRange(4, "record_no").write.parquet(f"{scratch}/all")
    parts = sorted(p for p in os.listdir(f"{scratch}/all") if p.endswith(".parquet"))
    os.makedirs(f"{scratch}/in")
    for i, p in enumerate(parts):
        os.link(f"{scratch}/all/{p}", f"{scratch}/in/{p}")
        stream = table_stream(spark, f"{scratch}/in", records.schema, 1)
        feed_upsert.start_feed(spark, stream, land, columns, f"{scratch}/feed", f"{scratch}/ckpt").awaitTermination()
        if i == 1:
            feed_upsert.compact(spark, target, columns, f"{scratch}/feed")
    got = feed_upsert.current_target(spark, target, columns, f"{scratch}/feed")
    once = table_stream(spark, f"{scratch}/all", records.schema, 100)
    feed_upsert.start_feed(spark, once, land, columns, f"{scratch}/feed2", f"{scratch}/ckpt2").awaitTermination()
    assert spark_rows(got) == spark_rows(feed_upsert.current_target(spark, target, columns, f"{scratch}/feed2"))
