"""Load targets as the control table describes them: what feeds them, by which keys, with which columns."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadstar.operators.control import DEFAULT_TARGET_DATABASE, DEFAULT_TARGET_SCHEMA, key_list, reader_of
from loadstar.operators.drift import schema_baseline
from loadstar.sinks.warehouse import Warehouse
from loadstar.sources.landing import readable_files
from loadstar.sources.relational import jdbc_schema

TARGET = ["target_database", "target_schema", "target_table"]


def with_targets(configs: DataFrame) -> DataFrame:
    """Active configs that name a target table, with its full name (table lower-cased, defaults filled in)."""
    named = F.col("target_table").rlike(r"\S")
    return configs.filter(F.col("is_active") & named).withColumns({
        "target_database": F.coalesce("target_database", F.lit(DEFAULT_TARGET_DATABASE)),
        "target_schema": F.coalesce("target_schema", F.lit(DEFAULT_TARGET_SCHEMA)),
        "target_table": F.lower("target_table")})


def loadable_configs(configs: DataFrame, files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Active configs that could load: config_id, target, the source's column ``names`` in order, and ``keys``.

    Their source can be described, no two of its columns are equal ignoring case, and
    the key has columns, all of them in the source.
    """
    headers = readable_files(files).select("file_path", F.col("names").alias("_csv"))
    tables = jdbc_schema(catalog).groupBy(
        F.col("table_schema").alias("source_database"), F.col("table_name").alias("source_table")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name"))), lambda c: c["column_name"]).alias("_db"))
    reader = reader_of(F.col("source_system"))
    described = with_targets(configs).join(headers, "file_path", "left").join(
        tables, ["source_database", "source_table"], "left").select(
        F.col("id").alias("config_id"), *TARGET, key_list(F.col("primary_key")).alias("keys"),
        F.when(reader == "CSV", F.col("_csv")).when(reader == "MYSQL", F.col("_db")).alias("names"))
    return described.filter(
        (F.size(F.array_distinct("names")) == F.size("names")) & (F.size("keys") > 0)
        & (F.size(F.array_except("keys", "names")) == 0))


def target_key_conflicts(loadable: DataFrame) -> DataFrame:
    """Targets that active configs load by different keys: one row per target and key, with its configs.

    ``loadable`` is the result of ``loadable_configs``.  Keys are compared as sets, so order, repeats and case make no difference.
    """
    by_key = loadable.groupBy(
        *TARGET, F.array_join(F.array_sort("keys"), ",").alias("key_columns")).agg(
        F.array_sort(F.collect_list("config_id")).alias("config_ids"))
    keys = F.count(F.lit(1)).over(Window.partitionBy(*TARGET))
    return by_key.withColumn("_n", keys).filter(F.col("_n") > 1).drop("_n")


def column_lineage(configs: DataFrame, history: DataFrame) -> DataFrame:
    """Which recorded source columns feed which target columns, and by which active configs."""
    links = with_targets(configs).select(
        F.upper("source_system").alias("source_system"), "source_table", *TARGET, F.col("id").alias("config_id"))
    # Configs first: a source has far fewer of them than columns times configs.
    links = links.groupBy("source_system", "source_table", *TARGET).agg(F.array_sort(F.collect_list("config_id")).alias("config_ids"))
    return links.join(schema_baseline(history), ["source_system", "source_table"]).select(
        "source_system", "source_table", "column_name", *TARGET, "data_type", "config_ids")


def evolve_targets(spark: SparkSession, warehouse: Warehouse, loadable: DataFrame,
                   known: list[tuple[str, str, str]], parallel_targets: int = 8) -> DataFrame:
    """Create absent targets and append the columns that their configs' sources bring; describe all targets.

    ``loadable`` is the result of ``loadable_configs``; ``known`` names further targets to
    describe.  Configs count in ascending id: each adds the source columns that the
    target still lacks, in source order, as text.  Columns are never dropped, moved or
    renamed, and every stored row stays.  ``added_by`` is the config that brought the
    column, NULL if it was there before; so a second run changes nothing.

    A target that gains columns is rewritten, in one atomic replacement.
    """
    columns = loadable.select("config_id", *TARGET, F.posexplode("names").alias("position", "column_name"))
    first = columns.groupBy(*TARGET, "column_name").agg(F.min(F.struct("config_id", "position")).alias("first"))
    # Table definitions only: a row per target column, however many rows the targets hold.
    wanted: dict[tuple, list] = {target: [] for target in known}
    for row in first.orderBy("first").collect():
        wanted.setdefault(tuple(row[:3]), []).append((row["column_name"], row["first"]["config_id"]))

    def evolve(target: tuple[str, str, str]) -> list[tuple]:
        name = ".".join(target)
        existing = warehouse.read(name) if warehouse.exists(name) else None
        present = existing.columns if existing is not None else []
        added = [(column, config) for column, config in wanted[target] if column not in {c.lower() for c in present}]
        if existing is None and added:
            warehouse.replace(name, spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c, _ in added])))
        elif added:
            warehouse.replace(name, existing.select("*", *[F.lit(None).cast("string").alias(c) for c, _ in added]))
        described = [(column.lower(), None) for column in present] + added
        return [(*target, i + 1, column, config) for i, (column, config) in enumerate(described)]

    with ThreadPoolExecutor(parallel_targets) as pool:
        rows = [row for described in pool.map(evolve, wanted) for row in described]
    return spark.createDataFrame(rows, "target_database string, target_schema string, target_table string, "
                                       "ordinal_position int, column_name string, added_by long")


# Reference SQL (DuckDB) stating what column_lineage returns.
COLUMN_LINEAGE_SQL = """
WITH h AS (SELECT DISTINCT upper(source_system) AS ss, source_table AS st, lower(column_name) AS cn,
                  ordinal_position AS op, data_type AS dt, upper(action_type) AS act,
                  coalesce(version, 0) AS v, recorded_at AS ra FROM schema_history),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ss, st, cn
        ORDER BY v DESC, ra DESC, dt ASC NULLS LAST, act ASC NULLS FIRST, op ASC NULLS FIRST) AS rn FROM h)
      WHERE rn = 1 AND act <> 'REMOVE'),
c AS (SELECT id, upper(source_system) AS ss, source_table AS st, coalesce(target_database, 'etl_db') AS td,
             coalesce(target_schema, 'etl_data') AS ts, lower(target_table) AS tt
      FROM load_configs WHERE is_active AND regexp_matches(target_table, '\\S'))
SELECT ss AS source_system, st AS source_table, cn AS column_name, td AS target_database, ts AS target_schema,
       tt AS target_table, lower(any_value(dt)) AS data_type, list(id ORDER BY id) AS config_ids
FROM c JOIN b USING (ss, st) GROUP BY ALL
"""
