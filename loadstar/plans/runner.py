"""The load runner: every active config read, gated, merged into its target, audited.

Configs run in ascending id and each sees the targets and schema history as the
earlier configs of the run left them.  Rather than rewriting a target once per
config, the runner works in bulk:

1. one plan checks every active config at once - reader, readability, key
   columns, and the schema gate with the run's own first captures taken into
   account (a source without history is captured by its first describable
   config; later configs of that source are compared with that capture);
2. captured baselines are appended to the schema history in one write;
3. the files of all successful configs are read in one scan and their changes
   stored by target; a target's configs form one segment (more only if their keys
   differ in several columns), which is one column-wise latest-wins merge
   (``merge_latest``, ``merge_latest_by_two_keys``), equals applying its batches one
   after another, and is written as one atomic replacement of the target;
4. insert counts come from each key's first change in the segment, update
   counts are the other accepted records; rejects and audit rows are appended.

A failed config (unsupported system, unreadable source, drift, missing key
column) gets its own FAILED audit row and leaves its target unchanged; the
others still run.  Upserts are idempotent, so rerunning configs whose last run
did not succeed (``resume_unfinished_loads``) is always safe.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadstar.functions.clock import ntz_literal
from loadstar.functions.text import text_projection
from loadstar.operators.audit import last_run_status
from loadstar.operators.control import key_list, reader_of
from loadstar.operators.drift import (CSV, MYSQL, config_current_columns, diff_actions,
                                      history_sources, render_report, schema_baseline)
from loadstar.operators.merge import _value_of, keyed_records, load_records, merge_latest, merge_latest_by_two_keys
from loadstar.session import materialize, new_work_dir
from loadstar.sinks.warehouse import Warehouse
from loadstar.sources.landing import Landing, header_report, readable_files, restrict
from loadstar.sources.relational import SourceCatalog, SourceNotFound

HISTORY = "schema_history"
AUDIT = "audit_runs"
REJECTS = "rejects"
DEFAULT_DATABASE = "etl_db"
DEFAULT_SCHEMA = "etl_data"

OUTCOME_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()), T.StructField("source_system", T.StringType()),
    T.StructField("source_table", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("insert_count", T.LongType()),
    T.StructField("update_count", T.LongType()), T.StructField("reject_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("config_id", T.LongType()),
    T.StructField("source_system", T.StringType()), T.StructField("source_table", T.StringType()),
    T.StructField("target_system", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("pipeline_start", T.TimestampNTZType()), T.StructField("pipeline_end", T.TimestampNTZType()),
    T.StructField("insert_count", T.LongType()), T.StructField("update_count", T.LongType()),
    T.StructField("reject_count", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()), T.StructField("logged_at", T.TimestampNTZType()),
])

REJECT_SCHEMA = ("run_id string, config_id bigint, file_path string, record_no bigint, "
                 "reject_reason string, record string")


@dataclass
class LoadEnvironment:
    """What a run reads and writes: landed files, relational sources, their
    column catalog, and the warehouse holding targets, history, audit and rejects."""

    spark: SparkSession
    warehouse: Warehouse
    landing: Landing
    sources: SourceCatalog
    catalog: DataFrame
    clock: Callable[[], dt.datetime] = field(default=dt.datetime.now)
    #: Folders of the audit rows that this environment's runs appended.
    audit_paths: list[str] = field(default_factory=list)

    def history(self) -> DataFrame:
        return self.warehouse.read(HISTORY)


def target_name(database: str | None, schema: str | None, table: str | None) -> str:
    """Qualified target name: database (default etl_db), schema (default etl_data), table lower-cased."""
    return f"{database or DEFAULT_DATABASE}.{schema or DEFAULT_SCHEMA}.{(table or '').lower()}"


@dataclass
class _Config:
    row: dict
    order: int
    reader: str | None = None
    status: str | None = None
    error: str | None = None
    keys: list[str] = field(default_factory=list)
    gate: str | None = None
    target: str | None = None
    insert_count: int = 0
    update_count: int = 0
    reject_count: int = 0
    #: Stored changes of the target's CSV configs, this one's among them.
    changes: DataFrame | None = None
    #: Set once the run's rejects are stored, so that a second attempt doesn't repeat them.
    rejects_stored: bool = False
    start: dt.datetime | None = None
    end: dt.datetime | None = None
    run_id: str = field(default_factory=lambda: f"run-{uuid.uuid4().hex}")


# ------------------------------------------------------------------ checks

def _relational_columns(env: LoadEnvironment, rows: list[dict]) -> DataFrame:
    """Lower-cased column names of every relational source the configs name (schema only)."""
    out = []
    for row in rows:
        if (row["source_system"] or "").upper() != MYSQL:
            continue
        try:
            names = [c.lower() for c in env.sources.read(row["source_database"], row["source_table"]).columns]
            out.append((row["id"], names, None))
        except SourceNotFound as error:
            out.append((row["id"], None, str(error)))
    return env.spark.createDataFrame(out, "config_id bigint, names array<string>, read_error string")


def check_configs(env: LoadEnvironment, configs: DataFrame, rows: list[dict]) -> tuple[DataFrame, DataFrame]:
    """One plan that checks every config: reader, readability, keys and run-aware gate.

    Returns the checks - config_id, reader, read_error, names, keys,
    missing_keys, gate, report (drift text), capture (this config records the
    first baseline) - and the readable configs' current columns.
    """
    history = env.history()
    cfg = configs.select(F.col("id").alias("config_id"), "source_system", "source_database",
                         "source_table", "file_path", "primary_key",
                         reader_of(F.col("source_system")).alias("reader"))
    headers = header_report(env.landing.files).select(
        "file_path", F.col("names").alias("_csv_names"), F.col("reason").alias("_csv_reason"))
    relational = _relational_columns(env, rows)
    checked = (cfg.join(headers, "file_path", "left")
               .join(relational.withColumnRenamed("names", "_db_names"), "config_id", "left"))
    csv_error = (F.when(F.col("file_path").isNull() | (F.col("file_path") == ""), F.lit("file path is empty"))
                 .when(F.col("_csv_names").isNull() & F.col("_csv_reason").isNull(),
                       F.concat(F.lit("file not found: "), F.col("file_path")))
                 .when(F.col("_csv_reason") == "EMPTY_FILE", F.concat(F.lit("file is empty: "), F.col("file_path")))
                 .when(F.col("_csv_reason").isNotNull(),
                       F.concat(F.lit("bad header ("), F.col("_csv_reason"), F.lit("): "), F.col("file_path"))))
    read_error = (F.when(F.col("reader") == CSV, csv_error)
                  .when(F.col("reader") == MYSQL, F.col("read_error")))
    names = F.when(F.col("reader") == CSV, F.col("_csv_names")).when(F.col("reader") == MYSQL, F.col("_db_names"))
    keys = key_list(F.col("primary_key"))
    checked = materialize(checked.select(
        "config_id", "reader", read_error.alias("read_error"), names.alias("names"), keys.alias("keys"),
        F.array_except(keys, F.coalesce(names, F.array().cast("array<string>"))).alias("missing_keys")))

    # Schema gate, aware of captures made earlier in the same run.
    readable = checked.filter(F.col("reader").isNotNull() & F.col("read_error").isNull()).select("config_id")
    current = materialize(
        config_current_columns(configs, env.landing, env.catalog).join(readable, "config_id", "left_semi"))
    subjects = current.select("config_id", "source_system", "source_table").distinct()
    tracked_sources = history_sources(history)
    tracked = subjects.join(tracked_sources, ["source_system", "source_table"], "left_semi")
    # Grouped by a struct of the source so that a NULL source table is a source too.
    untracked = (subjects.join(tracked_sources, ["source_system", "source_table"], "left_anti")
                 .withColumn("_src", F.struct("source_system", "source_table")))
    first = untracked.groupBy("_src").agg(F.min("config_id").alias("_first"))
    untracked = untracked.join(first, "_src")
    captures = untracked.filter(F.col("config_id") == F.col("_first")).select("config_id")
    followers = untracked.filter(F.col("config_id") != F.col("_first"))
    base_tracked = tracked.join(schema_baseline(history), ["source_system", "source_table"]).select(
        "config_id", "column_name", "data_type")
    first_columns = current.select(F.col("config_id").alias("_first"), "column_name", "data_type")
    base_followers = followers.join(first_columns, "_first").select("config_id", "column_name", "data_type")
    compared = tracked.select("config_id").unionByName(followers.select("config_id"))
    actions = diff_actions(current.join(compared, "config_id", "left_semi").select(
        "config_id", "column_name", "ordinal_position", "data_type"),
        base_tracked.unionByName(base_followers), ["config_id"])
    named = actions.join(subjects.select("config_id", "source_system", "source_table"), "config_id")
    title = F.format_string("Schema drift detected for %s.%s:", F.col("source_system"), F.col("source_table"))
    reports = render_report(named, ["config_id", "source_system", "source_table"], title).select(
        "config_id", "report")
    gates = (subjects.select("config_id")
             .join(captures.withColumn("capture", F.lit(True)), "config_id", "left")
             .join(reports, "config_id", "left")
             .select("config_id", F.coalesce("capture", F.lit(False)).alias("capture"), "report",
                     F.when(F.col("capture"), "CAPTURED").when(F.col("report").isNotNull(), "DRIFT")
                     .otherwise("PASSED").alias("gate")))
    return checked.join(gates, "config_id", "left"), current


# ------------------------------------------------------------------ batches

def _store_file_changes(env: LoadEnvironment, configs: list[_Config]) -> None:
    """Read the files of all CSV configs in one scan and store their changes by target.

    Each target then reads its own part only, however many there are.
    """
    if not configs:
        return
    numbers = {target: i for i, target in enumerate(dict.fromkeys(c.target for c in configs))}
    loads = env.spark.createDataFrame([(c.row["file_path"], c.order, c.keys, len(c.keys), numbers[c.target]) for c in configs],
                                      "file_path string, _order int, _keys array<string>, _n_keys int, _target int")
    path = new_work_dir(env.spark, "load_changes")
    # The loads come from here, so they fit; broadcast, they leave the records unshuffled.
    load_records(env.landing, F.broadcast(loads)).drop("_keys").hint("rebalance", "_target").write.partitionBy("_target").parquet(path)
    stored = env.spark.read.parquet(path)
    for cfg in configs:
        cfg.changes = stored.filter(F.col("_target") == numbers[cfg.target])


def _csv_changes(configs: list[_Config], keys: list[str]) -> DataFrame:
    """Stored changes of a segment's CSV configs, which follow one another in their target's part."""
    return configs[0].changes.filter(F.col("_order").between(configs[0].order, configs[-1].order)).select(
        "_order", "_n_keys", *[_value_of(k).alias(k) for k in keys],
        F.struct(F.col("_order").cast("bigint").alias("o"), F.col("record_no").alias("r")).alias("_stamp"),
        "names", "fields", "accepted", "reject_reason", "record_no", "record", "file_path")


def _relational_changes(env: LoadEnvironment, cfg: _Config, keys: list[str]) -> DataFrame:
    """A relational source's rows as changes, stored so that the source is read once."""
    source = text_projection(env.sources.read(cfg.row["source_database"], cfg.row["source_table"]))
    names = source.columns
    any_null = F.lit(False)
    for k in cfg.keys:
        any_null = any_null | F.col(k).isNull()
    reason = F.when(any_null, "NULL_KEY")
    # No stable row order over JDBC: the largest row wins among repeated keys.
    tie = F.xxhash64(*[F.col(c) for c in names])
    path = new_work_dir(env.spark, "load_changes")
    source.select(
        F.lit(cfg.order).alias("_order"), F.lit(len(cfg.keys)).alias("_n_keys"), *keys,
        F.struct(F.lit(cfg.order).cast("bigint").alias("o"), tie.alias("r")).alias("_stamp"),
        F.array(*[F.lit(n) for n in names]).alias("names"),
        F.when(reason.isNull(), F.array(*[F.col(n) for n in names])).alias("fields"),
        reason.isNull().alias("accepted"), reason.alias("reject_reason"),
        F.lit(None).cast("bigint").alias("record_no"),
        F.when(reason.isNotNull(), F.to_json(F.struct(*names))).alias("record"),
        F.lit(None).cast("string").alias("file_path")).write.parquet(path)
    return env.spark.read.parquet(path)


def _load_segment(env: LoadEnvironment, target: str, segment: list[_Config], names: dict[int, list[str]]) -> None:
    keys = min((cfg.keys for cfg in segment), key=len)
    wide = [cfg for cfg in segment if len(cfg.keys) > len(keys)]
    files = [cfg for cfg in segment if cfg.reader == CSV]
    parts = [_csv_changes(files, keys)] if files else []
    parts += [_relational_changes(env, cfg, keys) for cfg in segment if cfg.reader != CSV]
    # Stored in parsed form, so the merge, the counts and the rejects each read them without a further copy.
    changes = reduce(DataFrame.unionByName, parts)
    existing = env.warehouse.read(target) if env.warehouse.exists(target) else None
    columns = list(existing.columns) if existing is not None else []
    for cfg in segment:
        for n in names[cfg.order]:
            if n not in columns:
                columns.append(n)
    value_columns = [c for c in columns if c not in keys]
    accepted = changes.filter("accepted")
    if wide:
        extra, = set(wide[0].keys) - set(keys)
        by_both = (F.col("_n_keys") > len(keys)).alias("_wide")
        merged = merge_latest_by_two_keys(
            existing, accepted.select(*keys, "_stamp", "names", "fields", by_both), keys, extra, value_columns)
    else:
        merged = merge_latest(existing, accepted.select(*keys, "_stamp", "names", "fields"), keys, value_columns,
                              [names[cfg.order] for cfg in segment])
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inserts = {r["o"]: r["n"] for r in merged.filter(
            F.col("_first_stamp").isNotNull() & ~F.coalesce(F.col("_in_target"), F.lit(False)))
            .groupBy(F.col("_first_stamp.o").alias("o")).agg(F.count(F.lit(1)).alias("n")).collect()}
        # A landed record is a distinct (file, record_no); a relational row counts as itself.
        landed = F.col("record_no").isNotNull()
        totals = {r["_order"]: r for r in changes.groupBy("_order").agg(
            (F.count_distinct(F.when(F.col("accepted") & landed, F.col("record_no")))
             + F.count_if(F.col("accepted") & ~landed)).alias("acc"),
            (F.count_distinct(F.when(~F.col("accepted") & landed, F.col("record_no")))
             + F.count_if(~F.col("accepted") & ~landed)).alias("rej")).collect()}
        unstored = [c for c in segment if not c.rejects_stored]
        run_ids = env.spark.createDataFrame([(c.order, c.run_id, int(c.row["id"])) for c in unstored],
                                            "_order int, run_id string, config_id bigint")
        rejects = (changes.filter(~F.col("accepted")).join(run_ids, "_order")
                   .select("run_id", "config_id", "file_path", "record_no", "reject_reason", "record")
                   .dropDuplicates(["run_id", "file_path", "record_no", "record"]))
        env.warehouse.append(REJECTS, rejects)
        for cfg in unstored:
            cfg.rejects_stored = True
        # Last, so that a load that fails anywhere leaves its target as it was.
        env.warehouse.replace(target, merged.select(*columns))
    finally:
        merged.unpersist()
    for cfg in segment:
        t = totals.get(cfg.order)
        acc = int(t["acc"]) if t else 0
        cfg.insert_count = int(inserts.get(cfg.order, 0))
        cfg.update_count = acc - cfg.insert_count
        cfg.reject_count = int(t["rej"]) if t else 0


# ------------------------------------------------------------------ the run

def _upper(text: str | None) -> str | None:
    return None if text is None else text.upper()


def _audit_rows(env: LoadEnvironment, done: list[_Config]) -> DataFrame:
    logged = env.clock()
    rows = [(c.run_id, int(c.row["id"]), _upper(c.row["source_system"]), c.row["source_table"],
             _upper(c.row["target_system"]), c.row["target_table"], c.start, c.end,
             c.insert_count, c.update_count, c.reject_count, c.status, c.error, logged) for c in done]
    return env.spark.createDataFrame(rows, AUDIT_SCHEMA)


def _run_segment(env: LoadEnvironment, target: str, segment: list[_Config], names: dict[int, list[str]]) -> None:
    """Load a segment and log its runs; whatever error a config causes fails only that config.

    A segment that fails is run again in halves, so that few of its loads are repeated.
    """
    start = env.clock()
    try:
        _load_segment(env, target, segment, names)
        status, error = "SUCCESS", None
    except Exception as exc:
        if len(segment) > 1:
            half = len(segment) // 2
            for part in (segment[:half], segment[half:]):
                _run_segment(env, target, part, names)
            return
        status, error = "FAILED", str(exc)
    for done in segment:
        done.start, done.end, done.status, done.error = start, env.clock(), status, error
        if status == "FAILED":
            done.insert_count = done.update_count = done.reject_count = 0
    env.audit_paths.append(env.warehouse.append(AUDIT, _audit_rows(env, segment)))


def _merge_together(keys: set[frozenset[str]]) -> bool:
    """Whether one merge can apply loads by these keys: there is one, or one and the same with one more column."""
    narrow, *wide = sorted(keys, key=len)
    return not wide or len(wide) == 1 and narrow < wide[0] and len(wide[0]) == len(narrow) + 1


def _load_target(env: LoadEnvironment, target: str, queue: list[_Config], names: dict[int, list[str]]) -> None:
    """Load one target's configs in order, in as few segments as their keys allow."""
    segment: list[_Config] = []
    keys: set[frozenset[str]] = set()
    for cfg in queue:
        if not _merge_together(keys | {frozenset(cfg.keys)}):
            _run_segment(env, target, segment, names)
            segment, keys = [], set()
        segment.append(cfg)
        keys.add(frozenset(cfg.keys))
    _run_segment(env, target, segment, names)


def run_configs(env: LoadEnvironment, configs: DataFrame, parallel_targets: int = 8) -> DataFrame:
    """Run the given configs (all of them, in ascending id) and return one outcome row each."""
    rows = [r.asDict() for r in configs.orderBy("id").collect()]
    plan = [_Config(row=r, order=i) for i, r in enumerate(rows)]
    if not plan:
        return env.spark.createDataFrame([], OUTCOME_SCHEMA)
    checked, current = check_configs(env, configs, rows)
    checks = {r["config_id"]: r for r in checked.collect()}
    names: dict[int, list[str]] = {}
    captured: list[_Config] = []
    for cfg in plan:
        cfg.start = env.clock()
        check = checks[cfg.row["id"]]
        cfg.reader = check["reader"]
        cfg.keys = list(check["keys"] or [])
        cfg.gate = check["gate"]
        if cfg.reader is None:
            cfg.error = f"Unsupported source system: {cfg.row['source_system']!r}"
        elif check["read_error"] is not None:
            cfg.error = f"Cannot read source: {check['read_error']}"
        elif check["gate"] is None:
            cfg.error = "Cannot describe source schema"
        elif check["gate"] == "DRIFT":
            cfg.error = check["report"]
        elif not cfg.keys:
            cfg.error = "No primary key configured"
        elif check["missing_keys"]:
            cfg.error = f"Key column(s) not in source: {', '.join(check['missing_keys'])}"
        elif len({n.lower() for n in check["names"]}) != len(check["names"]):
            cfg.error = "Source column names collide ignoring case"
        if check["capture"]:
            captured.append(cfg)
        if cfg.error is None:
            names[cfg.order] = list(check["names"])
            cfg.target = target_name(cfg.row["target_database"], cfg.row["target_schema"], cfg.row["target_table"])
        else:
            cfg.status = "FAILED"
            cfg.end = env.clock()

    if captured:
        ids = env.spark.createDataFrame([(int(c.row["id"]),) for c in captured], "config_id bigint")
        env.warehouse.append(HISTORY, current.join(ids, "config_id", "left_semi").select(
            "source_system", "source_table", "column_name", F.col("ordinal_position").cast("int"), "data_type",
            F.lit("ADD").alias("action_type"), F.lit(None).cast("string").alias("old_column_name"),
            F.lit(None).cast("string").alias("new_column_name"), F.lit(1).cast("bigint").alias("version"),
            ntz_literal(env.clock()).alias("recorded_at")))

    failed_now = [c for c in plan if c.status == "FAILED"]
    if failed_now:
        env.audit_paths.append(env.warehouse.append(AUDIT, _audit_rows(env, failed_now)))

    by_target: dict[str, list[_Config]] = {}
    for cfg in plan:
        if cfg.status is None:
            by_target.setdefault(cfg.target, []).append(cfg)
    _store_file_changes(env, [c for c in plan if c.status is None and c.reader == CSV])
    # Targets are independent: their segments run as concurrent Spark jobs.
    workers = max(1, min(len(by_target), parallel_targets))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(_load_target, env, t, q, names) for t, q in by_target.items()]:
            future.result()

    out = [(int(c.row["id"]), _upper(c.row["source_system"]),
            c.row["source_table"], c.row["target_table"], c.status,
            c.insert_count if c.status == "SUCCESS" else 0, c.update_count if c.status == "SUCCESS" else 0,
            c.reject_count if c.status == "SUCCESS" else 0, c.error) for c in plan]
    return env.spark.createDataFrame(out, OUTCOME_SCHEMA)


def run_loads(env: LoadEnvironment, configs: DataFrame) -> DataFrame:
    """Run every active config (is_active true) in ascending id."""
    return run_configs(env, configs.filter(F.col("is_active")))


def resume_unfinished_loads(env: LoadEnvironment, configs: DataFrame) -> DataFrame:
    """Rerun the active configs whose last audited run did not succeed or never happened."""
    last = last_run_status(env.warehouse.read(AUDIT).dropDuplicates(["run_id"]))
    active = configs.filter(F.col("is_active"))
    pending = active.join(last, active["id"] == last["config_id"], "left").filter(
        F.col("last_status").isNull() | (F.col("last_status") != "SUCCESS")).select(*configs.columns)
    return run_configs(env, pending)


def load_one(env: LoadEnvironment, configs: DataFrame, config_id: int) -> tuple[DataFrame, str | None]:
    """Run one config end to end; returns its outcome and its target's name."""
    chosen = configs.filter(F.col("id") == config_id)
    row = chosen.collect()
    if not row:
        raise LookupError(f"no config with id {config_id}")
    outcome = run_configs(env, chosen)
    r = row[0]
    target = target_name(r["target_database"], r["target_schema"], r["target_table"])
    return outcome, target


def load_changed(env: LoadEnvironment, configs: DataFrame, config_id: int,
                 changed_at: Sequence[str] = ("placed_at", "updated_at")) -> DataFrame:
    """Load only the rows of a relational config's source that changed since its last successful run; return them.

    A row changed at the latest of its ``changed_at`` times; rows without any are always
    loaded, and so is every row if no run succeeded.  The load itself is an
    ordinary run: gated, upserted in one replacement, and audited with the start time
    from which the next one continues.  A failed load has no rows.
    """
    row = configs.filter(F.col("id") == config_id).collect()[0]
    source = env.sources.read(row["source_database"], row["source_table"])
    since = env.warehouse.read(AUDIT).filter((F.col("config_id") == config_id) & (F.col("status") == "SUCCESS")).agg(
        F.max("pipeline_start")).first()[0]
    if since is not None:
        changed = F.greatest(*changed_at)
        source = source.filter(changed.isNull() | (changed >= ntz_literal(since)))
    changes = SourceCatalog()
    changes.register(row["source_database"], row["source_table"], lambda: source)
    outcome, _ = load_one(replace(env, sources=changes), configs, config_id)
    loaded = outcome.first()["status"] == "SUCCESS"
    return text_projection(source if loaded else source.limit(0))


def create_target(env: LoadEnvironment, configs: DataFrame, config_id: int) -> DataFrame:
    """Create a config's text-only target if absent (source columns, all string); describe it.

    An existing target is left alone.  Two source names equal ignoring case fail.
    """
    r = configs.filter(F.col("id") == config_id).collect()[0]
    keys = [k for k in (r["primary_key"] or "").split(",")]
    keys = [k.strip().lower() for k in keys if k.strip()]
    name = target_name(r["target_database"], r["target_schema"], r["target_table"])
    if not env.warehouse.exists(name):
        if (r["source_system"] or "").upper() == MYSQL:
            source = env.sources.read(r["source_database"], r["source_table"])
            empty = text_projection(source).limit(0)
        else:
            from loadstar.sources.landing import file_columns
            cols = file_columns(env.landing, r["file_path"])
            empty = env.spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in cols]))
        env.warehouse.replace(name, empty)
    schema = env.warehouse.schema(name)
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.name in keys) for i, f in enumerate(schema.fields)]
    return env.spark.createDataFrame(rows, "ordinal_position int, column_name string, data_type string, is_key boolean")


def replay_file_sequence(landing: Landing, configs: DataFrame) -> DataFrame:
    """Replay each CSV feed's files in arrival order into a fresh target (key id).

    Per (source_table, file_path): seq, insert and update counts against the
    target as earlier files left it, reject_count, and the target's rows after
    the file.  Computed in one plan: a key is inserted by the first file that
    holds it, so the per-file counts follow from each key's first file.
    """
    # A struct, so that the feed without a source table equals itself.
    feeds = (configs.filter(F.upper("source_system") == CSV)
             .select(F.struct("source_table").alias("_feed"), "file_path").distinct())
    files = (readable_files(landing.files).filter(F.array_contains("names", "id"))
             .select("file_path", "arrived_at").join(feeds, "file_path"))
    # One row per file of a feed; a feed has as many rows here as it has files.
    seq = F.row_number().over(Window.partitionBy("_feed").orderBy("arrived_at", "file_path"))
    files = files.withColumn("seq", seq.cast("int"))
    records = keyed_records(restrict(landing, feeds), ["id"]).join(
        files.select("_feed", "file_path", "seq"), "file_path")
    per_file = records.groupBy("_feed", "file_path").agg(
        F.count_distinct(F.when(F.col("accepted"), F.col("record_no"))).alias("acc"),
        F.count_distinct(F.when(~F.col("accepted"), F.col("record_no"))).alias("rej"))
    first = (records.filter("accepted").groupBy("_feed", "id").agg(F.min("seq").alias("seq"))
             .groupBy("_feed", "seq").agg(F.count(F.lit(1)).alias("ins")))
    ins = F.coalesce("ins", F.lit(0))
    out = (files.join(per_file, ["_feed", "file_path"], "left")
           .join(first, ["_feed", "seq"], "left")
           .select("_feed", "file_path", "seq", ins.cast("bigint").alias("insert_count"),
                   (F.coalesce("acc", F.lit(0)) - ins).cast("bigint").alias("update_count"),
                   F.coalesce("rej", F.lit(0)).cast("bigint").alias("reject_count"), ins.alias("_ins")))
    running = Window.partitionBy("_feed").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(F.col("_feed.source_table").alias("source_table"), *out.columns[1:-1],
                      F.sum("_ins").over(running).cast("bigint").alias("n_target_rows"))
