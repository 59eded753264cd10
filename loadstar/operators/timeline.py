"""Carrying values along the time line of a key.

Within a day values pass from row to row, and between days through one row per key and
day.  So a key with very many rows is spread over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_known(rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str,
                    backwards: bool = False) -> DataFrame:
    """Add ``name``: the last value that is not NULL of the key's rows up to and including this one.

    ``order`` starts with a zone-less timestamp, NULL standing before all times; with
    ``backwards`` it is the next value instead.  ``value`` must have a type that can be
    ordered.  Rows without a key get NULL.
    """
    first_day = F.lit("0001-01-01").cast("date")
    rows = rows.select("*", F.coalesce(F.col(order[0]).cast("date"), first_day).alias("_day"), value.alias("_value"))
    columns = [F.col(c).desc_nulls_last() if backwards else F.col(c).asc_nulls_first() for c in order]
    in_day = Window.partitionBy(key, "_day").orderBy(*columns)
    by_day = Window.partitionBy(key).orderBy(F.desc("_day") if backwards else F.asc("_day"))
    known = F.when(F.col("_value").isNotNull(), F.struct(*order, "_value"))
    days = rows.filter(F.col(key).isNotNull()).groupBy(key, "_day").agg(
        (F.min(known) if backwards else F.max(known))["_value"].alias("_last")).select(
        key, "_day", F.last("_last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_brought"))
    today = F.last("_value", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_today", today).join(days, [key, "_day"], "left").withColumn(
        name, F.when(F.col(key).isNotNull(), F.coalesce("_today", "_brought"))).drop("_day", "_value", "_today", "_brought")
