"""Schema tracking: recorded baselines, drift detection and the load gate.

The schema history is an append-only table of column actions (ADD, MODIFY,
REMOVE) per source, a source being (upper-cased source_system, source_table).
A source's *baseline* is, per lower-cased column name, its winning history row:
highest version (NULL counts as 0), then latest recorded_at, then the smallest
data_type (NULL last); a winning REMOVE means the column is absent.

Drift compares current columns with a baseline by lower-cased name, types
ignoring case and positions ignored (a rename is an ADD plus a REMOVE).  All
functions work on many sources at once: one plan diffs every table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.functions.clock import micros, ntz_literal
from loadstar.session import materialize
from loadstar.sources.relational import jdbc_schema

MYSQL = "MYSQL"
CSV = "CSV"

HISTORY_COLUMNS = [
    ("source_system", "string"), ("source_table", "string"), ("column_name", "string"),
    ("ordinal_position", "int"), ("data_type", "string"), ("action_type", "string"),
    ("old_column_name", "string"), ("new_column_name", "string"), ("version", "bigint"),
    ("recorded_at", "timestamp_ntz"),
]


def history_rows(history: DataFrame) -> DataFrame:
    """History with the source system upper-cased, actions upper-cased, copies removed."""
    return history.select(
        F.upper("source_system").alias("source_system"), "source_table",
        F.lower("column_name").alias("column_name"), "ordinal_position", "data_type",
        F.upper("action_type").alias("action_type"),
        F.coalesce(F.col("version"), F.lit(0)).cast("bigint").alias("version"), "recorded_at",
    ).distinct()


def _winning(rows: DataFrame, group: list[str]) -> DataFrame:
    """The winning row per group: highest version, latest time, smallest type (NULL last)."""
    order = F.struct(
        (-F.col("version")).alias("v"),
        (-micros(F.col("recorded_at"))).alias("t"),
        F.col("data_type").isNull().alias("n"), F.col("data_type").alias("d"),
        F.col("action_type").alias("a"), F.col("ordinal_position").alias("p"),
    )
    return rows.groupBy(*group).agg(F.min(order).alias("_w")).select(
        *group, F.col("_w.a").alias("action_type"),
        F.col("_w.p").alias("ordinal_position"), F.col("_w.d").alias("data_type"))


def schema_baseline(history: DataFrame) -> DataFrame:
    """Each source's recorded column map: one row per present column."""
    winners = _winning(history_rows(history), ["source_system", "source_table", "column_name"])
    return winners.filter(F.col("action_type") != "REMOVE").select(
        "source_system", "source_table", "column_name", F.col("ordinal_position").cast("int"),
        F.lower("data_type").alias("data_type"))


def history_sources(history: DataFrame) -> DataFrame:
    """Sources with at least one history row: (source_system upper-cased, source_table)."""
    return history.select(F.upper("source_system").alias("source_system"), "source_table").distinct()


def schema_at_version(history: DataFrame) -> DataFrame:
    """Each source's schema as it stood after each of its versions."""
    rows = history_rows(history)
    versions = rows.select("source_system", "source_table", F.col("version").alias("as_of")).distinct()
    upto = rows.join(versions, ["source_system", "source_table"]).filter(F.col("version") <= F.col("as_of"))
    winners = _winning(upto, ["source_system", "source_table", "as_of", "column_name"])
    return winners.filter(F.col("action_type") != "REMOVE").select(
        "source_system", "source_table", F.col("as_of").alias("version"), "column_name",
        F.col("ordinal_position").cast("int"), F.lower("data_type").alias("data_type"))


def drift_history_timeline(history: DataFrame) -> DataFrame:
    """The recorded column actions of every version of each source, with their times; copies count once."""
    return history_rows(history).select(
        "source_system", "source_table", "version", "recorded_at", "action_type", "column_name",
        F.col("ordinal_position").cast("int"), F.lower("data_type").alias("data_type")).distinct()


def schema_change_counts(history: DataFrame) -> DataFrame:
    """Per source: distinct versions, actions by kind, first and last record time."""
    rows = history.select(
        "source_system", "source_table", "column_name", "ordinal_position", "data_type", "action_type",
        "old_column_name", "new_column_name", "version", "recorded_at").distinct().select(
        F.upper("source_system").alias("source_system"), "source_table", "version", "recorded_at",
        F.upper("action_type").alias("action_type"))
    return rows.groupBy("source_system", "source_table").agg(
        F.count_distinct(F.coalesce(F.col("version"), F.lit(0))).cast("int").alias("n_versions"),
        F.count_if(F.col("action_type") == "ADD").cast("bigint").alias("n_add"),
        F.count_if(F.col("action_type") == "MODIFY").cast("bigint").alias("n_modify"),
        F.count_if(F.col("action_type") == "REMOVE").cast("bigint").alias("n_remove"),
        F.min("recorded_at").alias("first_recorded"), F.max("recorded_at").alias("last_recorded"),
    )


def column_lookup(history: DataFrame, name: str = "email") -> DataFrame:
    """Sources whose current columns include ``name`` (trimmed, case ignored)."""
    wanted = name.strip().lower()
    return schema_baseline(history).filter(F.col("column_name") == wanted).select(
        "source_system", "source_table", "ordinal_position", "data_type")


def column_type_conflicts(history: DataFrame) -> DataFrame:
    """Column names carrying two or more distinct types across sources."""
    base = schema_baseline(history)
    return (base.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sources"),
        F.array_sort(F.collect_set("data_type")).alias("types"))
        .withColumn("n_types", F.size("types").cast("int"))
        .filter(F.col("n_types") >= 2)
        .select("column_name", "n_sources", "n_types", "types"))


# ------------------------------------------------------------------------ diff

def diff_actions(current: DataFrame, baseline: DataFrame, keys: list[str]) -> DataFrame:
    """ADD / MODIFY / REMOVE actions between current columns and a baseline.

    ``current`` has keys, column_name, ordinal_position, data_type; ``baseline``
    has keys, column_name, data_type.  Names are compared as given (already
    lower-cased), types ignoring case.  seq numbers a subject's actions: ADD and
    MODIFY by current position, then REMOVE by name.
    """
    cur = current.select(*keys, "column_name", "ordinal_position", F.col("data_type").alias("_cur_type"),
                         F.lit(True).alias("_in_cur"))
    base = baseline.select(*keys, "column_name", F.col("data_type").alias("_base_type"),
                           F.lit(True).alias("_in_base"))
    joined = cur.join(base, [*keys, "column_name"], "full")
    in_cur, in_base = F.col("_in_cur").isNotNull(), F.col("_in_base").isNotNull()
    action = (F.when(in_cur & ~in_base, "ADD")
              .when(~in_cur & in_base, "REMOVE")
              .when(~F.lower("_cur_type").eqNullSafe(F.lower("_base_type")), "MODIFY"))
    acts = joined.select(
        *keys, "column_name", action.alias("action_type"),
        F.when(in_cur, F.col("ordinal_position")).cast("int").alias("ordinal_position"),
        F.when(action.isin("MODIFY", "REMOVE"), F.col("_base_type")).alias("old_type"),
        F.when(action.isin("ADD", "MODIFY"), F.col("_cur_type")).alias("new_type"),
    ).filter(F.col("action_type").isNotNull())
    # A subject's actions are bounded by its column count, so this window is small per key.
    order = Window.partitionBy(*keys).orderBy(
        (F.col("action_type") == "REMOVE").asc(), F.col("ordinal_position").asc_nulls_last(),
        F.col("column_name").asc())
    return acts.withColumn("seq", F.row_number().over(order).cast("int"))


def gate_subjects(subjects: DataFrame, current: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """Gate subjects (keys, source_system, source_table) against their recorded baselines.

    Only subjects with current columns give a row.  gate is CAPTURED when the
    source has no history rows, PASSED when there is no action, else DRIFT;
    the action counts are 0 for CAPTURED.  Also returns n_columns.
    """
    current = materialize(current)
    described = subjects.join(current.select(*keys).distinct(), keys, "left_semi")
    with_history = described.join(
        history_sources(history).withColumn("_has_history", F.lit(True)),
        ["source_system", "source_table"], "left")
    tracked = with_history.filter(F.col("_has_history").isNotNull()).select(*keys, "source_system", "source_table")
    baseline = tracked.join(schema_baseline(history), ["source_system", "source_table"]).select(
        *keys, "column_name", "data_type")
    actions = diff_actions(current.join(tracked.select(*keys), keys, "left_semi"), baseline, keys)
    counts = actions.groupBy(*keys).agg(
        F.count_if(F.col("action_type") == "ADD").alias("n_add"),
        F.count_if(F.col("action_type") == "MODIFY").alias("n_modify"),
        F.count_if(F.col("action_type") == "REMOVE").alias("n_remove"))
    n_columns = current.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_columns"))
    out = with_history.join(counts, keys, "left").join(n_columns, keys, "left")
    n_add, n_mod, n_rem = (F.coalesce(F.col(c), F.lit(0)).cast("int") for c in ("n_add", "n_modify", "n_remove"))
    gate = (F.when(F.col("_has_history").isNull(), "CAPTURED")
            .when(n_add + n_mod + n_rem == 0, "PASSED").otherwise("DRIFT"))
    return out.select(*keys, "source_system", "source_table", "n_columns", gate.alias("gate"),
                      n_add.alias("n_add"), n_mod.alias("n_modify"), n_rem.alias("n_remove"))


def _mysql_tables(current: DataFrame) -> DataFrame:
    return current.select("table_schema", "table_name").distinct().select(
        "table_schema", "table_name", F.lit(MYSQL).alias("source_system"),
        F.col("table_name").alias("source_table"))


def schema_diff(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Actions between every catalog table's current columns and its recorded baseline."""
    current = jdbc_schema(catalog)
    keys = ["table_schema", "table_name"]
    tables = _mysql_tables(current)
    tracked = tables.join(history_sources(history), ["source_system", "source_table"], "left_semi")
    baseline = tracked.join(schema_baseline(history), ["source_system", "source_table"]).select(
        *keys, "column_name", "data_type")
    actions = diff_actions(current.join(tracked.select(*keys), keys, "left_semi"), baseline, keys)
    return actions.select(*keys, "seq", "column_name", "action_type", "ordinal_position", "old_type", "new_type")


def render_report(actions: DataFrame, keys: list[str], title: Column) -> DataFrame:
    """One readable drift message per subject with actions."""
    lines = F.array_sort(F.collect_list(F.struct("seq", F.concat_ws(" ", "action_type", "column_name").alias("line"))))
    grouped = actions.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_actions"), lines.alias("_lines"))
    body = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    return grouped.select(*keys, "n_actions", F.concat_ws("\n", title, body, F.lit("Load stopped.")).alias("report"))


def drift_report(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """A readable drift message per drifted catalog table (used as the load error)."""
    title = F.format_string("Schema drift detected for %s.%s:", F.col("table_schema"), F.col("table_name"))
    return render_report(schema_diff(catalog, history), ["table_schema", "table_name"], title)


def catalog_drift(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Gate every catalog table at once: CAPTURED, PASSED or DRIFT with action counts."""
    current = jdbc_schema(catalog)
    keys = ["table_schema", "table_name"]
    gated = gate_subjects(_mysql_tables(current), current, history, keys)
    return gated.select(*keys, "n_columns", "gate", "n_add", "n_modify", "n_remove")


def schema_history_append(catalog: DataFrame, history: DataFrame, recorded_at: dt.datetime) -> DataFrame:
    """First-capture rows for catalog tables whose name has no MYSQL history.

    Where several databases hold such a name, the lowest table_schema is captured.
    """
    current = jdbc_schema(catalog)
    untracked = (_mysql_tables(current)
                 .join(history_sources(history), ["source_system", "source_table"], "left_anti")
                 .groupBy("table_name").agg(F.min("table_schema").alias("table_schema")))
    rows = current.join(untracked, ["table_schema", "table_name"], "left_semi")
    return rows.select(
        F.lit(MYSQL).alias("source_system"), F.col("table_name").alias("source_table"), "column_name",
        "ordinal_position", "data_type", F.lit("ADD").alias("action_type"),
        F.lit(None).cast("string").alias("old_column_name"), F.lit(None).cast("string").alias("new_column_name"),
        F.lit(1).cast("bigint").alias("version"), ntz_literal(recorded_at).alias("recorded_at"))


def accept_drift(catalog: DataFrame, history: DataFrame, recorded_at: dt.datetime) -> DataFrame:
    """History rows recording each drifted table's actions as a new version.

    Per table name, the lowest table_schema among its drifted databases stands
    for it; its actions are appended one version above the source's highest.
    """
    actions = schema_diff(catalog, history)
    chosen = actions.groupBy("table_name").agg(F.min("table_schema").alias("table_schema"))
    picked = actions.join(chosen, ["table_schema", "table_name"], "left_semi")
    top = (history_rows(history).filter(F.col("source_system") == MYSQL)
           .groupBy(F.col("source_table").alias("table_name")).agg(F.max("version").alias("_top")))
    picked = picked.join(top, "table_name", "left")
    removed = F.col("action_type") == "REMOVE"
    return picked.select(
        F.lit(MYSQL).alias("source_system"), F.col("table_name").alias("source_table"), "column_name",
        "action_type", F.when(~removed, F.col("ordinal_position")).cast("int").alias("ordinal_position"),
        F.when(~removed, F.col("new_type")).alias("data_type"),
        F.lit(None).cast("string").alias("old_column_name"), F.lit(None).cast("string").alias("new_column_name"),
        (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("bigint").alias("version"),
        ntz_literal(recorded_at).alias("recorded_at"))


# ----------------------------------------------------------- gates of configs

def csv_file_drift(configs: DataFrame, landing, history: DataFrame) -> DataFrame:
    """Gate every landed CSV file against the baseline of the feed that loads it.

    Pairs are the distinct (file_path, source_table) of CSV configs whose file
    can be read; types are the CSV labels, so a gap that turns int64 into
    float64 is a MODIFY.
    """
    from loadstar.sources.landing import csv_schema, restrict

    # The pair itself is the key: a struct compares NULL fields as equal, so a
    # config without a source table still forms its own pair.
    pairs = (configs.filter(F.upper("source_system") == CSV)
             .select("file_path", "source_table").distinct()
             .select("file_path", "source_table", F.struct("file_path", "source_table").alias("_pair"),
                     F.lit(CSV).alias("source_system")))
    current = csv_schema(restrict(landing, pairs)).join(pairs.select("file_path", "_pair"), "file_path")
    gated = gate_subjects(pairs.drop("file_path"), current.drop("file_path"), history, ["_pair"])
    return gated.select(F.col("_pair.file_path").alias("file_path"), F.col("_pair.source_table").alias("source_table"),
                        "gate", "n_add", "n_modify", "n_remove")


def config_current_columns(configs: DataFrame, landing, catalog: DataFrame) -> DataFrame:
    """Current columns of each config's source: csv_schema of its file for CSV,
    jdbc_schema of (source_database, source_table) for MYSQL.

    Columns: config_id, source_system (upper-cased), source_table, column_name,
    ordinal_position, data_type.  Configs whose source cannot be described give no row.
    """
    from loadstar.sources.landing import csv_schema, restrict

    system = F.upper("source_system")
    cfg = configs.select(F.col("id").alias("config_id"), system.alias("source_system"),
                         "source_database", "source_table", "file_path")
    csv_cfg = cfg.filter(F.col("source_system") == CSV)
    csv_cols = (csv_cfg.join(csv_schema(restrict(landing, csv_cfg)), "file_path")
                .select("config_id", "source_system", "source_table", "column_name",
                        "ordinal_position", "data_type"))
    tables = jdbc_schema(catalog)
    mysql_cfg = cfg.filter(F.col("source_system") == MYSQL)
    mysql_cols = (mysql_cfg.join(tables, (mysql_cfg["source_database"] == tables["table_schema"])
                                 & (mysql_cfg["source_table"] == tables["table_name"]))
                  .select("config_id", "source_system", "source_table", "column_name",
                          "ordinal_position", "data_type"))
    return csv_cols.unionByName(mysql_cols)


def schema_gate(configs: DataFrame, landing, catalog: DataFrame, history: DataFrame,
                current: DataFrame | None = None) -> DataFrame:
    """Per active config: CAPTURED, PASSED or DRIFT against the given history.

    ``current`` may pass in the configs' current columns when already computed.
    """
    active = configs.filter(F.col("is_active"))
    if current is None:
        current = config_current_columns(active, landing, catalog)
    subjects = current.select("config_id", "source_system", "source_table").distinct()
    gated = gate_subjects(subjects, current.select("config_id", "column_name", "ordinal_position", "data_type"),
                          history, ["config_id"])
    return gated.select("config_id", "gate", "n_add", "n_modify", "n_remove")


# Reference SQL (DuckDB) stating what the queries above return.
_HISTORY_ROWS = """(SELECT DISTINCT upper(source_system) AS ss, source_table AS st, lower(column_name) AS cn,
        ordinal_position AS op, data_type AS dt, upper(action_type) AS act,
        coalesce(version, 0) AS v, recorded_at AS ra FROM schema_history)"""

DRIFT_HISTORY_TIMELINE_SQL = """
SELECT DISTINCT upper(source_system) AS source_system, source_table, CAST(coalesce(version, 0) AS BIGINT) AS version,
       recorded_at, upper(action_type) AS action_type, lower(column_name) AS column_name,
       CAST(ordinal_position AS INTEGER) AS ordinal_position, lower(data_type) AS data_type
FROM schema_history
"""

SCHEMA_BASELINE_SQL = f"""
SELECT ss AS source_system, st AS source_table, cn AS column_name, CAST(op AS INTEGER) AS ordinal_position,
       lower(dt) AS data_type
FROM (SELECT *, row_number() OVER (PARTITION BY ss, st, cn
        ORDER BY v DESC, ra DESC, dt ASC NULLS LAST, act ASC NULLS FIRST, op ASC NULLS FIRST) AS rn
      FROM {_HISTORY_ROWS})
WHERE rn = 1 AND act <> 'REMOVE'
"""

SCHEMA_AT_VERSION_SQL = f"""
WITH h AS {_HISTORY_ROWS},
versions AS (SELECT DISTINCT ss, st, v AS as_of FROM h),
upto AS (SELECT h.*, versions.as_of FROM h JOIN versions USING (ss, st) WHERE h.v <= versions.as_of)
SELECT ss AS source_system, st AS source_table, as_of AS version, cn AS column_name,
       CAST(op AS INTEGER) AS ordinal_position, lower(dt) AS data_type
FROM (SELECT *, row_number() OVER (PARTITION BY ss, st, as_of, cn
        ORDER BY v DESC, ra DESC, dt ASC NULLS LAST, act ASC NULLS FIRST, op ASC NULLS FIRST) AS rn FROM upto)
WHERE rn = 1 AND act <> 'REMOVE'
"""

SCHEMA_CHANGE_COUNTS_SQL = """
SELECT upper(source_system) AS source_system, source_table,
       CAST(count(DISTINCT coalesce(version, 0)) AS INTEGER) AS n_versions,
       CAST(count(*) FILTER (WHERE upper(action_type) = 'ADD') AS BIGINT) AS n_add,
       CAST(count(*) FILTER (WHERE upper(action_type) = 'MODIFY') AS BIGINT) AS n_modify,
       CAST(count(*) FILTER (WHERE upper(action_type) = 'REMOVE') AS BIGINT) AS n_remove,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM (SELECT DISTINCT * FROM schema_history) GROUP BY 1, 2
"""

COLUMN_LOOKUP_SQL = f"""
SELECT source_system, source_table, ordinal_position, data_type
FROM ({SCHEMA_BASELINE_SQL}) WHERE column_name = 'email'
"""

COLUMN_TYPE_CONFLICTS_SQL = f"""
SELECT column_name, CAST(count(*) AS BIGINT) AS n_sources, CAST(count(DISTINCT data_type) AS INTEGER) AS n_types,
       list_sort(list(DISTINCT data_type) FILTER (WHERE data_type IS NOT NULL)) AS types
FROM ({SCHEMA_BASELINE_SQL}) GROUP BY column_name HAVING count(DISTINCT data_type) >= 2
"""

JDBC_SCHEMA_SQL = """
SELECT DISTINCT c.table_schema, c.table_name, CAST(c.ordinal_position AS INTEGER) AS ordinal_position,
       lower(c.column_name) AS column_name,
       regexp_replace(lower(trim(c.data_type)), '\\s*\\(.*$', '') AS data_type
FROM catalog_columns c
JOIN (SELECT table_schema, table_name, max(captured_at) AS m FROM catalog_columns GROUP BY 1, 2) l
  ON c.table_schema = l.table_schema AND c.table_name = l.table_name AND c.captured_at = l.m
"""

SCHEMA_DIFF_SQL = f"""
WITH cur AS ({JDBC_SCHEMA_SQL}),
hs AS (SELECT DISTINCT source_table FROM schema_history WHERE upper(source_system) = 'MYSQL'),
tracked AS (SELECT DISTINCT table_schema, table_name FROM cur WHERE table_name IN (SELECT source_table FROM hs)),
base AS (SELECT * FROM ({SCHEMA_BASELINE_SQL}) WHERE source_system = 'MYSQL'),
b AS (SELECT t.table_schema, t.table_name, base.column_name, base.data_type
      FROM tracked t JOIN base ON base.source_table = t.table_name),
c AS (SELECT cur.* FROM cur JOIN tracked USING (table_schema, table_name)),
j AS (SELECT coalesce(c.table_schema, b.table_schema) AS ts, coalesce(c.table_name, b.table_name) AS tn,
             coalesce(c.column_name, b.column_name) AS cn, c.ordinal_position AS op, c.data_type AS ct,
             b.data_type AS bt, c.column_name IS NOT NULL AS inc, b.column_name IS NOT NULL AS inb
      FROM c FULL JOIN b ON c.table_schema = b.table_schema AND c.table_name = b.table_name
                        AND c.column_name = b.column_name),
a AS (SELECT *, CASE WHEN inc AND NOT inb THEN 'ADD' WHEN inb AND NOT inc THEN 'REMOVE'
                     WHEN lower(ct) IS DISTINCT FROM lower(bt) THEN 'MODIFY' END AS act FROM j)
SELECT ts AS table_schema, tn AS table_name,
       CAST(row_number() OVER (PARTITION BY ts, tn ORDER BY act = 'REMOVE', op NULLS LAST, cn) AS INTEGER) AS seq,
       cn AS column_name, act AS action_type, CAST(op AS INTEGER) AS ordinal_position,
       CASE WHEN act IN ('MODIFY', 'REMOVE') THEN bt END AS old_type,
       CASE WHEN act IN ('ADD', 'MODIFY') THEN ct END AS new_type
FROM a WHERE act IS NOT NULL
"""

DRIFT_REPORT_SQL = f"""
SELECT table_schema, table_name, CAST(count(*) AS INTEGER) AS n_actions,
       'Schema drift detected for ' || table_schema || '.' || table_name || ':' || chr(10)
       || string_agg(action_type || ' ' || column_name, chr(10) ORDER BY seq) || chr(10) || 'Load stopped.' AS report
FROM ({SCHEMA_DIFF_SQL}) GROUP BY table_schema, table_name
"""

CATALOG_DRIFT_SQL = f"""
WITH cur AS ({JDBC_SCHEMA_SQL}),
acts AS (SELECT table_schema, table_name,
                count(*) FILTER (WHERE action_type = 'ADD') AS a, count(*) FILTER (WHERE action_type = 'MODIFY') AS m,
                count(*) FILTER (WHERE action_type = 'REMOVE') AS r
         FROM ({SCHEMA_DIFF_SQL}) GROUP BY 1, 2),
t AS (SELECT table_schema, table_name, count(*) AS n,
             table_name IN (SELECT source_table FROM schema_history WHERE upper(source_system) = 'MYSQL') AS tracked
      FROM cur GROUP BY 1, 2)
SELECT t.table_schema, t.table_name, CAST(t.n AS INTEGER) AS n_columns,
       CASE WHEN NOT t.tracked THEN 'CAPTURED'
            WHEN coalesce(a, 0) + coalesce(m, 0) + coalesce(r, 0) = 0 THEN 'PASSED' ELSE 'DRIFT' END AS gate,
       CAST(CASE WHEN t.tracked THEN coalesce(a, 0) ELSE 0 END AS INTEGER) AS n_add,
       CAST(CASE WHEN t.tracked THEN coalesce(m, 0) ELSE 0 END AS INTEGER) AS n_modify,
       CAST(CASE WHEN t.tracked THEN coalesce(r, 0) ELSE 0 END AS INTEGER) AS n_remove
FROM t LEFT JOIN acts USING (table_schema, table_name)
"""
