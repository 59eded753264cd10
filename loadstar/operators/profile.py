"""Data quality of landed files, from one scan of all their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstar.session import materialize
from loadstar.sources.landing import Landing, csv_scan_all_files, readable_files, restrict


def column_profile(landing: Landing) -> DataFrame:
    """Per readable file and header column: how complete, how varied and how long its values are.

    Values are counted in two steps, first per value and then per column, so that no
    task gathers a column's values.  ``top_value`` is the most frequent one, ties to the
    lowest in code-point order.  A column without values has counts of 0 and NULLs.
    Meanwhile a short number stands for each file's path, which would take most of the
    memory of the counted values.
    """
    numbers = materialize(landing.files.select(
        F.col("file_path").alias("_path"), F.monotonically_increasing_id().cast("string").alias("_file")))
    if landing.broadcast_headers:
        numbers = F.broadcast(numbers)

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(numbers, F.col("file_path") == F.col("_path")).withColumn("file_path", F.col("_file")).drop("_path", "_file")

    landing = Landing(numbered(landing.files), numbered(landing.records), landing.broadcast_headers)
    column = ["file_path", "column_name"]
    per_value = csv_scan_all_files(landing).groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value")))
    found = per_value.groupBy(*column).agg(
        F.sum("n").alias("n_records"), F.sum(F.when(~known, F.col("n"))).alias("n_null"),
        F.count_if(known).alias("n_distinct"), top.alias("_top"),
        F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"))
    headers = readable_files(landing.files).select("file_path", F.explode("names").alias("column_name"))

    def count(value: str) -> F.Column:
        return F.coalesce(F.col(value), F.lit(0)).cast("bigint")

    return headers.join(found, column, "left").join(numbers, F.col("file_path") == F.col("_file")).select(
        F.col("_path").alias("file_path"), "column_name", *[count(c).alias(c) for c in ("n_records", "n_null", "n_distinct")], F.col("_top.value").alias("top_value"),
        F.coalesce(-F.col("_top.n"), F.lit(0)).cast("bigint").alias("n_top"), "min_length", "max_length")


def feed_value_drift(configs: DataFrame, landing: Landing) -> DataFrame:
    """How a feed's values change from each file to the next, per column that both files have.

    A feed's files are those that its CSV configs, active or not, name and that hold a
    record, in order of arrival.  ``unseen_share`` is the share of the file's values (records counted, NULL
    left out) that the previous file's column doesn't hold; NULL without values.
    """
    feeds = configs.filter((F.upper("source_system") == "CSV") & F.col("source_table").isNotNull()).select(
        "source_table", "file_path").distinct()
    values = materialize(csv_scan_all_files(restrict(landing, feeds)).groupBy("file_path", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")))
    known = F.col("value").isNotNull()
    columns = values.groupBy("file_path", "column_name").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("n_null"))
    arrived = readable_files(landing.files).select("file_path", "arrived_at").join(columns, "file_path", "left_semi")
    # A feed has as many rows here as it has files.
    earlier = F.lag("file_path").over(Window.partitionBy("source_table").orderBy("arrived_at", "file_path"))
    pairs = feeds.join(arrived, "file_path").withColumn("previous_path", earlier).filter(F.col("previous_path").isNotNull())
    # Files are compared once, however many feeds share the pair.
    before = values.filter(known).select(F.col("file_path").alias("previous_path"), "column_name", "value", F.lit(True).alias("_seen"))
    compared = pairs.select("file_path", "previous_path").distinct()
    unseen = values.filter(known).join(compared, "file_path").join(
        before, ["previous_path", "column_name", "value"], "left").groupBy("file_path", "previous_path", "column_name").agg(
        F.sum(F.when(F.col("_seen").isNull(), F.col("n")).otherwise(0)).alias("_unseen"), F.sum("n").alias("_known"))
    previous = columns.select(F.col("file_path").alias("previous_path"), "column_name",
                              (F.col("n_null") / F.col("n")).alias("previous_null_share"))
    return (pairs.join(columns, "file_path").join(previous, ["previous_path", "column_name"])
            .join(unseen, ["file_path", "previous_path", "column_name"], "left")
            .select("source_table", "file_path", "previous_path", "column_name", (F.col("n_null") / F.col("n")).alias("null_share"),
                    "previous_null_share", (F.col("_unseen") / F.col("_known")).alias("unseen_share")))
