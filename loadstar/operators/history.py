"""Every past state of a keyed target, as its landed files changed it.

Files apply in order of arrival, each as one upsert.  A state lasts until a later file
leaves any value different.  Values are carried from file to file day by day: within
a day from one file to the next, and between days through one row per key and day.
So a key that stands in every file ever landed is spread over its days, however many
files there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstar.operators.merge import _value_of, keyed_records
from loadstar.operators.timeline import with_last_known
from loadstar.session import materialize
from loadstar.sources.landing import Landing


def _delivered(landing: Landing, target: DataFrame, values: Sequence[str], key: str) -> DataFrame:
    """What each file, and the starting target, say of each key.

    Per value column ``struct(v)``, or NULL if the file lacks the column.  Starting rows
    have neither time nor path.
    """
    records = keyed_records(landing, [key]).filter("accepted")
    last = F.max(F.struct("record_no", *[
        F.when(F.array_contains("names", c), F.struct(_value_of(c).alias("v"))).alias(c) for c in values]))
    batches = records.groupBy(key, "file_path").agg(last.alias("_last")).join(
        landing.files.select("file_path", F.col("arrived_at").alias("valid_from")), "file_path")
    start = target.select(
        key, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("string").alias("file_path"),
        *[(F.struct(F.col(c).cast("string").alias("v")) if c in target.columns
           else F.lit(None).cast("struct<v:string>")).alias(c) for c in values])
    return start.unionByName(batches.select(key, "valid_from", "file_path", *[F.col("_last")[c].alias(c) for c in values]))


def customer_history(landing: Landing, target: DataFrame, values: Sequence[str], key: str = "id") -> DataFrame:
    """One row per key and state: version (from 1), valid_from, valid_to, file_path and the ``values``.

    ``valid_from`` and ``file_path`` are those of the file that began the state, NULL for
    the rows that ``target`` starts with; ``valid_to`` is the start of the next state, NULL
    for the last.  A value never delivered is NULL.  NULL equals NULL, so a file that
    repeats a row begins no state.
    """
    day = F.coalesce(F.col("valid_from").cast("date"), F.expr("DATE '0001-01-01'"))
    delivered = materialize(_delivered(landing, target, values, key).withColumn("_day", day)).filter(F.col(key).isNotNull())
    in_day = Window.partitionBy(key, "_day").orderBy("valid_from", "file_path")
    by_day = Window.partitionBy(key).orderBy("_day")
    earlier_days = by_day.rowsBetween(Window.unboundedPreceding, -1)

    carried = delivered.select(
        key, "_day", "valid_from", "file_path", *[F.last(c, ignorenulls=True).over(in_day).alias(f"_today_{c}") for c in values])
    # What the earlier days leave of each column, and whether there are any.  A day leaves what its last
    # row carries, so the rows are shuffled once for both.
    ends = F.lead(F.lit(True)).over(in_day).isNull()
    brought = carried.withColumn("_ends", ends).filter("_ends").select(
        key, "_day", F.lag(F.lit(True)).over(by_day).alias("_known"),
        F.struct(*[F.last(f"_today_{c}", ignorenulls=True).over(earlier_days)["v"].alias(c) for c in values]).alias("_brought"))
    state = F.struct(*[F.when(F.col(f"_today_{c}").isNotNull(), F.col(f"_today_{c}")["v"])
                       .otherwise(F.col("_brought")[c]).alias(c) for c in values])
    states = carried.join(brought, [key, "_day"]).select(key, "_day", "valid_from", "file_path", "_known", "_brought", state.alias("_state"))
    before = F.coalesce(F.lag("_state").over(in_day), F.when(F.col("_known"), F.col("_brought")))
    changes = materialize(states.withColumn("_before", before)
                          .filter(F.col("_before").isNull() | ~F.col("_state").eqNullSafe(F.col("_before")))
                          .select(key, "_day", "valid_from", "file_path", "_state"))

    # Numbers run on from day to day, and a day's last state ends with the next day's first.
    days = changes.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"), F.min("valid_from").alias("_first")).select(
        key, "_day", F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_earlier"),
        F.lead("_first").over(by_day).alias("_next"))
    return changes.join(days, [key, "_day"]).select(
        key, (F.col("_earlier") + F.row_number().over(in_day)).cast("int").alias("version"), "valid_from",
        F.coalesce(F.lead("valid_from").over(in_day), "_next").alias("valid_to"), "file_path", "_state.*")


def with_customer_state(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order's order_id, customer_id and placed_at, with its customer's state at that time.

    ``history`` is a stored result of ``customer_history``.  A file that arrives at the very moment of the
    order counts.  The state's columns are NULL where there was none.
    """
    asked = orders.select("order_id", "customer_id", "placed_at", F.lit(None).cast("int").alias("_version"))
    begun = history.select(F.lit(None).cast("bigint").alias("order_id"), F.col("id").alias("customer_id"),
                           F.col("valid_from").alias("placed_at"), F.col("version").alias("_version"))
    # At equal times states come first: their order is led by a version.
    events = asked.unionByName(begun).withColumn("_rank", F.coalesce("_version", F.lit(2**31 - 1)))
    current = with_last_known(events, "customer_id", ["placed_at", "_rank"], F.col("_version"), "_current").filter(
        F.col("_version").isNull())
    found = F.when(F.col("placed_at").isNotNull(), F.col("_current"))
    states = history.drop("valid_to", "file_path").withColumnRenamed("id", "customer_id").withColumn("_current", F.col("version"))
    return current.select("order_id", "customer_id", "placed_at", found.alias("_current")).join(
        states, ["customer_id", "_current"], "left").select(
        "order_id", "customer_id", "placed_at", *[c for c in history.columns if c not in ("id", "valid_to", "file_path")])
