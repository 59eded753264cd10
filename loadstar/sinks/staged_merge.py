"""Keyed upsert through a staging table, as the relational sink does it, between warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.operators.merge import DEFAULT_KEY
from loadstar.sinks.warehouse import Warehouse


def apply_staged(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after the staged rows: known keys take every staged value, new keys are inserted.

    As in the relational merge, columns that only the staging table has are first added to the target.
    """
    target = target.select("*", *[F.lit(None).cast("string").alias(c) for c in staged.columns if c not in target.columns])
    found = staged.select(*keys, F.struct(*staged.columns).alias("_staged"))
    updated = target.join(found, list(keys), "left").select(*[
        F.when(F.col("_staged").isNotNull(), F.col("_staged")[c]).otherwise(target[c]).alias(c)
        if c in staged.columns and c not in keys else F.col(c) for c in target.columns])
    inserted = staged.join(target.select(*keys), list(keys), "left_anti")
    return updated.unionByName(inserted, allowMissingColumns=True)


def staged_upsert(warehouse: Warehouse, target: str, batch: DataFrame, keys: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """Write the batch (one row per key) to a staging table, then change the target from that table alone.

    The target changes in one atomic replacement, the last step, so a failure before it
    leaves the target as it was.  Returns the target afterwards, with ``is_staged`` for
    the keys in the staging table.
    """
    staged = warehouse.spark.read.parquet(warehouse.replace(f"{target}_staging", batch))
    path = warehouse.replace(target, apply_staged(warehouse.read(target), staged, keys))
    marked = staged.select(*keys, F.lit(True).alias("is_staged"))
    return warehouse.spark.read.parquet(path).join(marked, list(keys), "left").fillna(False, "is_staged")
