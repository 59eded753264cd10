"""Catalog snapshots watched as a stream: report each table snapshot that changed.

A snapshot is the rows of one (table_schema, table_name, captured_at).  Its rows may
arrive across micro-batches, and snapshots may arrive late.  So each micro-batch first
stores its column rows under its own number, which a retry overwrites.  Then all
snapshots of the tables that it touched are compared anew, by captured_at, and the
results replace those tables' earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.sinks import filesystem
from loadstar.sinks.warehouse import Warehouse

TABLE = ["table_schema", "table_name"]


def column_rows(catalog: DataFrame) -> DataFrame:
    """Column names and bare type names of catalog rows, lower-cased; repeated rows once."""
    return catalog.select(
        *TABLE, "captured_at", F.lower("column_name").alias("column_name"),
        F.regexp_replace(F.lower(F.trim("data_type")), r"\s*\(.*$", "").alias("data_type")).distinct()


def snapshot_changes(columns: DataFrame) -> DataFrame:
    """Every snapshot that differs from the latest earlier one of its table.

    ``columns`` is as ``column_rows`` returns it.  A snapshot becomes one row holding its
    columns, of which a table has a bounded number.
    """
    named = columns.where("captured_at is not null").groupBy(*TABLE, "captured_at", "column_name").agg(
        F.min("data_type").alias("data_type"))
    snapshots = named.groupBy(*TABLE, "captured_at").agg(
        F.collect_list(F.struct(F.coalesce("column_name", F.lit("")).alias("name"), "data_type")).alias("_new"))
    order = Window.partitionBy(*TABLE).orderBy("captured_at")
    pairs = snapshots.withColumn("previous_at", F.lag("captured_at").over(order)).withColumn(
        "_old", F.lag("_new").over(order)).where("previous_at is not null")

    def only_in(left: Column, right: Column) -> Column:
        return F.size(F.array_except(left, right))

    added, removed = only_in(F.col("_new.name"), F.col("_old.name")), only_in(F.col("_old.name"), F.col("_new.name"))
    return pairs.select(
        *TABLE, "captured_at", "previous_at", added.alias("n_add"),
        (only_in(F.col("_new"), F.col("_old")) - added).alias("n_modify"), removed.alias("n_remove"),
    ).where("n_add + n_modify + n_remove > 0")


def of_tables(rows: DataFrame, tables: DataFrame, how: str) -> DataFrame:
    """Semi or anti join by table, in which null names are equal."""
    return rows.join(tables, rows["table_schema"].eqNullSafe(tables["table_schema"])
                     & rows["table_name"].eqNullSafe(tables["table_name"]), how)


def watch_catalog(catalog_stream: DataFrame, warehouse: Warehouse, name: str, checkpoint: str,
                  available_now: bool = True):
    """Keep table ``name`` of the warehouse as the changed snapshots of all tables seen so far."""
    spark, store = warehouse.spark, f"{warehouse.root}/{name}_columns"

    def commit(batch: DataFrame, batch_id: int) -> None:
        added = f"{store}/b{batch_id:09d}"
        column_rows(batch).write.mode("overwrite").parquet(added)
        touched = spark.read.parquet(added).select(*TABLE).distinct()
        seen = [path for _, _, path in filesystem.numbered_folders(spark, store, "b")]
        fresh = snapshot_changes(of_tables(spark.read.parquet(*seen), touched, "left_semi"))
        before = warehouse.read_before(name, batch_id + 1)
        if before is not None:
            fresh = of_tables(before, touched, "left_anti").unionByName(fresh)
        warehouse.replace_at(name, batch_id + 1, fresh)

    writer = catalog_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(commit)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
