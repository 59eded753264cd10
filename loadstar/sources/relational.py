"""Relational sources: reading tables over JDBC and describing them from a catalog.

``read_jdbc_table`` reads a whole table in parallel key ranges of about equally many
rows.  The bounds are quantiles of the key, so gaps and crowded stretches don't
leave one task with most rows.

A ``SourceCatalog`` maps (database, table) to a way of reading it.  Production
code registers JDBC readers; a folder of Parquet snapshots can stand in for a
database (each snapshot is read exactly as the JDBC reader would return it).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SourceNotFound(LookupError):
    """The relational source table does not exist."""


def range_bounds(keys: DataFrame, column: str, n_ranges: int) -> list[int] | None:
    """The keys at which all ranges but the first begin, for ranges of about equally many rows.

    None if no row has a key.  The quantiles are off by a ten-thousandth of the rows at most.
    """
    if n_ranges == 1:
        return [] if keys.limit(1).count() else None
    return keys.agg(F.percentile_approx(F.col(column).cast("bigint"), [i / n_ranges for i in range(1, n_ranges)], 10_000)).first()[0]


def range_predicates(column: str, bounds: list[int]) -> list[str]:
    """One SQL condition per range, which together select every row once; rows without a key are in the first."""
    if not bounds:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *between, f"{column} >= {bounds[-1]}"]


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read all rows and columns of a table over JDBC, split into key ranges of about equally many rows.

    The keys alone are read first, in equally wide ranges.  Without a numeric partition
    column the table is read by one task.  The types are those of the JDBC dialect;
    nothing is filtered or reordered.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    ends = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props).collect()[0]
    if ends["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    keys = spark.read.jdbc(url, f"(SELECT {partition_column} FROM {table}) k", column=partition_column,
                           lowerBound=int(ends["lo"]), upperBound=int(ends["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)
    predicates = range_predicates(partition_column, range_bounds(keys, keys.columns[0], num_partitions))
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def key_ranges(read: Callable[[str], DataFrame], keys: DataFrame, column: str, n_ranges: int = 8) -> DataFrame:
    """Read a table range by range: range_no (from 1), lower_bound, upper_bound (excluded) and n_rows.

    ``read`` gives the rows that a SQL condition selects; ``keys`` holds the key column.  The
    outer bounds are open (NULL).  An empty table has no ranges.
    """
    if keys.limit(1).count() == 0:
        return keys.sparkSession.createDataFrame([], "range_no int, lower_bound long, upper_bound long, n_rows long")
    # Without any key all rows are in the first range, wherever it ends.
    bounds = range_bounds(keys, column, n_ranges) or [0] * (n_ranges - 1)
    edges = [None, *bounds, None]
    parts = [read(condition).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(i + 1).alias("range_no"), F.lit(edges[i]).cast("bigint").alias("lower_bound"),
        F.lit(edges[i + 1]).cast("bigint").alias("upper_bound"), "n_rows")
        for i, condition in enumerate(range_predicates(column, bounds))]
    return reduce(DataFrame.unionAll, parts)


@dataclass
class SourceCatalog:
    """Readers of relational source tables, keyed by (database, table), case-insensitive."""

    readers: dict[tuple[str, str], Callable[[], DataFrame]] = field(default_factory=dict)

    def register(self, database: str, table: str, reader: Callable[[], DataFrame]) -> None:
        self.readers[(database.lower(), table.lower())] = reader

    def register_jdbc(self, spark: SparkSession, database: str, table: str, url: str,
                      partition_column: str | None = None, num_partitions: int = 8,
                      properties: dict[str, str] | None = None) -> None:
        self.register(database, table, lambda: read_jdbc_table(
            spark, url, f"{database}.{table}", partition_column, num_partitions, properties))

    def read(self, database: str | None, table: str | None) -> DataFrame:
        key = ((database or "").lower(), (table or "").lower())
        if key not in self.readers:
            raise SourceNotFound(f"relational source {database}.{table} does not exist")
        return self.readers[key]()


def jdbc_schema(catalog: DataFrame) -> DataFrame:
    """Current columns of every table in a column-catalog snapshot table.

    Only each table's latest snapshot (highest captured_at) counts, within its
    own database; repeated rows count once.  Names and bare type names are
    lower-cased (length and precision dropped).
    """
    latest = catalog.groupBy("table_schema", "table_name").agg(F.max("captured_at").alias("captured_at"))
    current = catalog.join(latest, ["table_schema", "table_name", "captured_at"], "left_semi")
    bare_type = F.regexp_replace(F.lower(F.trim(F.col("data_type"))), r"\s*\(.*$", "")
    return current.select(
        "table_schema", "table_name", F.col("ordinal_position").cast("int"),
        F.lower("column_name").alias("column_name"), bare_type.alias("data_type"),
    ).dropDuplicates(["table_schema", "table_name", "ordinal_position"])


# Reference SQL (DuckDB): a whole-table read returns the table unchanged.
JDBC_SCAN_SQL = "SELECT * FROM src_orders"
