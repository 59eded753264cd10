"""The control table of load configs: listing, selection, registration, checks.

A config row names a source (CSV file or relational table), a target table and
its primary key.  Rows are typed into a form without validation, so the checks
here decide which configs can run and give each bad one its own reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONFIG_COLUMNS = [
    "id", "source_system", "source_database", "source_schema", "source_table", "file_path",
    "target_system", "target_database", "target_schema", "target_table", "primary_key",
    "load_type", "is_active",
]

SUPPORTED_SYSTEMS = ("CSV", "MYSQL")
DEFAULT_TARGET_SYSTEM = "POSTGRES"
DEFAULT_TARGET_DATABASE = "etl_db"
DEFAULT_TARGET_SCHEMA = "etl_data"
DEFAULT_LOAD_TYPE = "FULL"


def _blank(c) -> F.Column:
    """NULL, empty or only white space."""
    return c.isNull() | c.rlike(r"^\s*$")


def config_list(configs: DataFrame) -> DataFrame:
    """Every stored config exactly as stored, active or not."""
    return configs.select(*CONFIG_COLUMNS)


def config_count(configs: DataFrame) -> DataFrame:
    """Number of stored configs, inactive ones included (0 on an empty table)."""
    return configs.agg(F.count(F.lit(1)).cast("bigint").alias("n_configs"))


def active_configs(configs: DataFrame) -> DataFrame:
    """Configs a run executes (is_active true), system names upper-cased; run in ascending id."""
    return configs.filter(F.col("is_active")).select(
        "id", F.upper("source_system").alias("source_system"), "source_database", "source_schema",
        "source_table", "file_path", F.upper("target_system").alias("target_system"),
        "target_database", "target_schema", "target_table", "primary_key", "load_type",
    )


def reader_of(system) -> F.Column:
    """CSV or MYSQL when the system is that word ignoring case (no trimming), else NULL."""
    upper = F.upper(system)
    return F.when(upper.isin(*SUPPORTED_SYSTEMS), upper)


def source_dispatch(configs: DataFrame) -> DataFrame:
    """Reader chosen for each active config, or UNSUPPORTED_SOURCE_SYSTEM."""
    reader = reader_of(F.col("source_system"))
    return configs.filter(F.col("is_active")).select(
        F.col("id").alias("config_id"), reader.alias("reader"),
        F.when(reader.isNull(), "UNSUPPORTED_SOURCE_SYSTEM").alias("error"))


def config_register(submitted: DataFrame) -> DataFrame:
    """Stored rows for submitted forms, with the form's defaults.

    A form without a source table (NULL or blank) is refused; otherwise the
    target system is POSTGRES, blank target database/schema take etl_db and
    etl_data, a NULL load type takes FULL and the config is active.
    """
    accepted = submitted.filter(~_blank(F.col("source_table")))
    return accepted.select(
        "id", "source_system", "source_database", "source_schema", "source_table", "file_path",
        F.lit(DEFAULT_TARGET_SYSTEM).alias("target_system"),
        F.when(_blank(F.col("target_database")), DEFAULT_TARGET_DATABASE)
        .otherwise(F.col("target_database")).alias("target_database"),
        F.when(_blank(F.col("target_schema")), DEFAULT_TARGET_SCHEMA)
        .otherwise(F.col("target_schema")).alias("target_schema"),
        "target_table", "primary_key",
        F.coalesce(F.col("load_type"), F.lit(DEFAULT_LOAD_TYPE)).alias("load_type"),
        F.lit(True).alias("is_active"),
    )


def config_key_columns(configs: DataFrame) -> DataFrame:
    """Ordered key column names parsed from each config's primary-key text.

    Split on commas, each part trimmed and lower-cased, empty parts dropped;
    is_repeat marks a name already seen earlier in the same list.
    """
    parts = key_parts(F.col("primary_key"))
    # A repeat is a name whose first position in the list is earlier than its own.
    marked = F.transform(parts, lambda name, i: F.struct(name.alias("key_column"), (F.array_position(parts, name) < i + 1).alias("is_repeat")))
    return configs.select(F.col("id").alias("config_id"), F.posexplode(marked).alias("pos", "part")).select(
        "config_id", (F.col("pos") + 1).cast("int").alias("key_position"), "part.key_column", "part.is_repeat")


def key_parts(primary_key) -> F.Column:
    """Key names of a primary-key text as typed, in order: split on commas, trimmed, lower-cased, empty ones dropped."""
    return F.filter(
        F.transform(F.split(F.coalesce(primary_key, F.lit("")), ","), lambda p: F.lower(F.regexp_replace(p, r"^\s+|\s+$", ""))),
        lambda p: p != "")


def key_list(primary_key) -> F.Column:
    """Distinct key names of a primary-key text, in order (array<string>)."""
    return F.array_distinct(key_parts(primary_key))


def invalid_configs(configs: DataFrame, files: DataFrame) -> DataFrame:
    """Configs (active or not) that cannot run, with the first failing check."""
    known = files.select(F.col("file_path").alias("_known_path")).distinct()
    system = F.upper(F.col("source_system"))
    with_file = configs.join(known, configs["file_path"] == known["_known_path"], "left")
    reason = (
        F.when(_blank(F.col("source_system")), "NO_SOURCE_SYSTEM")
        .when(~system.isin(*SUPPORTED_SYSTEMS), "UNSUPPORTED_SYSTEM")
        .when(_blank(F.col("source_table")), "NO_SOURCE_TABLE")
        .when((system == "CSV") & _blank(F.col("file_path")), "NO_FILE_PATH")
        .when((system == "CSV") & F.col("_known_path").isNull(), "FILE_NOT_FOUND")
        .when((system == "MYSQL") & _blank(F.col("source_database")), "NO_DATABASE")
        .when(_blank(F.col("primary_key")), "NO_PRIMARY_KEY")
    )
    return (with_file.select(F.col("id").alias("config_id"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# Reference SQL (DuckDB) stating what the queries above return.
_BLANK = "({c} IS NULL OR regexp_matches({c}, '^\\s*$'))"

CONFIG_LIST_SQL = "SELECT * FROM load_configs"

CONFIG_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_configs FROM load_configs"

ACTIVE_CONFIGS_SQL = """
SELECT id, upper(source_system) AS source_system, source_database, source_schema, source_table, file_path,
       upper(target_system) AS target_system, target_database, target_schema, target_table, primary_key, load_type
FROM load_configs WHERE is_active
"""

SOURCE_DISPATCH_SQL = """
SELECT id AS config_id,
       CASE WHEN upper(source_system) IN ('CSV', 'MYSQL') THEN upper(source_system) END AS reader,
       CASE WHEN upper(source_system) IN ('CSV', 'MYSQL') THEN NULL ELSE 'UNSUPPORTED_SOURCE_SYSTEM' END AS error
FROM load_configs WHERE is_active
"""

CONFIG_REGISTER_SQL = f"""
SELECT id, source_system, source_database, source_schema, source_table, file_path, 'POSTGRES' AS target_system,
       CASE WHEN {_BLANK.format(c="target_database")} THEN 'etl_db' ELSE target_database END AS target_database,
       CASE WHEN {_BLANK.format(c="target_schema")} THEN 'etl_data' ELSE target_schema END AS target_schema,
       target_table, primary_key, coalesce(load_type, 'FULL') AS load_type, true AS is_active
FROM load_configs WHERE NOT {_BLANK.format(c="source_table")}
"""

INVALID_CONFIGS_SQL = f"""
SELECT * FROM (
  SELECT id AS config_id, CASE
    WHEN {_BLANK.format(c="source_system")} THEN 'NO_SOURCE_SYSTEM'
    WHEN upper(source_system) NOT IN ('CSV', 'MYSQL') THEN 'UNSUPPORTED_SYSTEM'
    WHEN {_BLANK.format(c="source_table")} THEN 'NO_SOURCE_TABLE'
    WHEN upper(source_system) = 'CSV' AND {_BLANK.format(c="file_path")} THEN 'NO_FILE_PATH'
    WHEN upper(source_system) = 'CSV' AND file_path NOT IN (SELECT file_path FROM csv_files) THEN 'FILE_NOT_FOUND'
    WHEN upper(source_system) = 'MYSQL' AND {_BLANK.format(c="source_database")} THEN 'NO_DATABASE'
    WHEN {_BLANK.format(c="primary_key")} THEN 'NO_PRIMARY_KEY' END AS reason
  FROM load_configs) WHERE reason IS NOT NULL
"""

CONFIG_KEY_COLUMNS_SQL = """
WITH parts AS (
  SELECT id, lower(regexp_replace(p.part, '^\\s+|\\s+$', '', 'g')) AS k, p.i
  FROM load_configs,
       LATERAL (SELECT unnest(string_split(primary_key, ',')) AS part,
                       unnest(range(1, len(string_split(primary_key, ',')) + 1)) AS i) p
  WHERE primary_key IS NOT NULL),
kept AS (SELECT id, k, row_number() OVER (PARTITION BY id ORDER BY i) AS pos FROM parts WHERE k <> '')
SELECT a.id AS config_id, CAST(a.pos AS INTEGER) AS key_position, a.k AS key_column,
       EXISTS (SELECT 1 FROM kept b WHERE b.id = a.id AND b.k = a.k AND b.pos < a.pos) AS is_repeat
FROM kept a
"""
