"""Named jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet table
per name (``load_configs``, ``csv_files``, ``csv_records``, ``target_customers``,
``src_orders``, ``catalog_columns``, ``schema_history``, ``schema_vectors``,
``questions``, ``audit_runs``).  Jobs that write (targets, history, audit
rows, rejects, collections, streaming state) do so in a fresh folder under the
session's shared checkpoint folder and never touch the input tables; the
tables there start from the inputs without copying them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.clock import ntz_literal
from loadstar.functions.text import text_projection as project_text
from loadstar.operators import (alerts, audit, control, drift, history, key_reports, merge, models, profile, retrieval,
                                targets, typed, vectors)
from loadstar.plans import runner
from loadstar.session import materialize, new_work_dir
from loadstar.sinks.staged_merge import staged_upsert
from loadstar.sinks.warehouse import Warehouse
from loadstar.sources import landing as landing_source
from loadstar.sources.relational import SourceCatalog, jdbc_schema as catalog_schema, key_ranges
from loadstar.streaming import audit_stream, catalog_stream, feed_upsert
from loadstar.streaming.sources import prefer_rocksdb_state, table_stream

FULL_DUMP = "/landing/customers/full/customers_full_dump.csv"
CUSTOMERS_TARGET = "etl_db.etl_data.customers"
#: The customer's columns beside the key, over all feeds.
CUSTOMER_VALUES = ("name", "full_name", "age", "zip", "active", "joined", "email", "phone", "notes")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in the folder."""
    return f"{tables_dir}/{name}.parquet"


def landing(spark: SparkSession, tables_dir: str) -> landing_source.Landing:
    """The landing area: landed files and their records (spread over the cores when few splits)."""
    return landing_source.Landing(table(spark, tables_dir, "csv_files"),
                                  landing_source.spread(table(spark, tables_dir, "csv_records")))


def now() -> dt.datetime:
    """The current UTC time as a zone-less timestamp."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def warehouse(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    """A fresh warehouse whose history, audit log and customer target start from the inputs."""
    wh = Warehouse(spark, new_work_dir(spark, purpose))
    wh.attach(runner.HISTORY, table_path(tables_dir, "schema_history"))
    wh.attach(runner.AUDIT, table_path(tables_dir, "audit_runs"))
    wh.attach(CUSTOMERS_TARGET, table_path(tables_dir, "target_customers"))
    return wh


def relational_sources(spark: SparkSession, tables_dir: str) -> SourceCatalog:
    """The relational side: the table shop.orders, read from its snapshot."""
    sources = SourceCatalog()
    sources.register("shop", "orders", lambda: table(spark, tables_dir, "src_orders"))
    return sources


def environment(spark: SparkSession, tables_dir: str, purpose: str) -> runner.LoadEnvironment:
    """Everything a load run reads and writes, starting from the folder's tables."""
    return runner.LoadEnvironment(spark, warehouse(spark, tables_dir, purpose), landing(spark, tables_dir),
                                  relational_sources(spark, tables_dir), table(spark, tables_dir, "catalog_columns"),
                                  clock=now)


# ------------------------------------------------------------------ audit log

def run_status_counts(spark, tables_dir):
    """All-time counts of failed and successful runs (status compared exactly, each run once)."""
    return audit.run_status_counts(table(spark, tables_dir, "audit_runs"))


def recent_runs(spark, tables_dir):
    """The 20 runs that started last, newest first, ranked 1 to 20."""
    return audit.recent_runs(table(spark, tables_dir, "audit_runs"))


def runs_by_source_status(spark, tables_dir):
    """Number of runs per (source table, status) as stored."""
    return audit.runs_by_source_status(table(spark, tables_dir, "audit_runs"))


def latest_run_per_source(spark, tables_dir):
    """Each source table's most recent run and its outcome."""
    return audit.latest_run_per_source(table(spark, tables_dir, "audit_runs"))


def daily_run_totals(spark, tables_dir):
    """Runs, failures and rows inserted, updated and rejected per calendar day."""
    return audit.daily_run_totals(table(spark, tables_dir, "audit_runs"))


def run_duration_stats(spark, tables_dir):
    """Duration statistics of successful runs per source table, bad clocks counted apart."""
    return audit.run_duration_stats(table(spark, tables_dir, "audit_runs"))


def failure_reasons(spark, tables_dir):
    """Failed runs grouped by the first line of their error message."""
    return audit.failure_reasons(table(spark, tables_dir, "audit_runs"))


def repeated_audit_rows(spark, tables_dir):
    """Runs logged more than once, with their number of rows."""
    return audit.repeated_audit_rows(table(spark, tables_dir, "audit_runs"))


def orphan_runs(spark, tables_dir):
    """Audit rows without a config id or naming a config that does not exist."""
    return audit.orphan_runs(table(spark, tables_dir, "audit_runs"), table(spark, tables_dir, "load_configs"))


def never_run_configs(spark, tables_dir):
    """Active configs that have no run in the audit log."""
    return audit.never_run_configs(table(spark, tables_dir, "load_configs"), table(spark, tables_dir, "audit_runs"))


def load_throughput(spark, tables_dir):
    """Rows loaded per second per source table from the audit clocks."""
    return audit.load_throughput(table(spark, tables_dir, "audit_runs"))


def reject_rate_by_source(spark, tables_dir):
    """Share of loaded records rejected per source table."""
    return audit.reject_rate_by_source(table(spark, tables_dir, "audit_runs"))


def outage_alerts(spark, tables_dir, send=lambda alert: None):
    """One row per outage of a load; each outage and recovery is handed to ``send`` once."""
    wh = Warehouse(spark, new_work_dir(spark, "outage_alerts"))
    found = materialize(alerts.outages(table(spark, tables_dir, "audit_runs")))
    alerts.send_alerts(wh, found, send)
    return found


def stale_active_sources(spark, tables_dir):
    """Active configs whose last successful run is missing or older than a week before the as-of time."""
    return audit.stale_active_sources(table(spark, tables_dir, "load_configs"), table(spark, tables_dir, "audit_runs"))


# ------------------------------------------------------------------ control table

def config_list(spark, tables_dir):
    """Every stored load config, exactly as stored."""
    return control.config_list(table(spark, tables_dir, "load_configs"))


def active_configs(spark, tables_dir):
    """The configs a run executes, with upper-cased system names."""
    return control.active_configs(table(spark, tables_dir, "load_configs"))


def config_count(spark, tables_dir):
    """Number of stored configs, inactive ones included."""
    return control.config_count(table(spark, tables_dir, "load_configs"))


def source_dispatch(spark, tables_dir):
    """The reader chosen for each active config, or why none applies."""
    return control.source_dispatch(table(spark, tables_dir, "load_configs"))


def invalid_configs(spark, tables_dir):
    """Configs that cannot run, each with the first failing check."""
    return control.invalid_configs(table(spark, tables_dir, "load_configs"), table(spark, tables_dir, "csv_files"))


def config_key_columns(spark, tables_dir):
    """The ordered key column names parsed from each config's primary-key text."""
    return control.config_key_columns(table(spark, tables_dir, "load_configs"))


def config_register(spark, tables_dir):
    """Store every submitted form row in a fresh control table; return what was stored."""
    wh = Warehouse(spark, new_work_dir(spark, "config_register"))
    wh.append("load_configs", control.config_register(table(spark, tables_dir, "load_configs")))
    return wh.read("load_configs")


# ------------------------------------------------------------------ load targets

def _loadable_configs(spark, tables_dir):
    """Active configs that could load, with their source's columns."""
    return targets.loadable_configs(*(table(spark, tables_dir, name) for name in ("load_configs", "csv_files", "catalog_columns")))


def evolve_targets(spark, tables_dir):
    """Create absent load targets and add the columns that their sources bring; describe every target."""
    return targets.evolve_targets(spark, warehouse(spark, tables_dir, "evolve_targets"),
                                  _loadable_configs(spark, tables_dir), [tuple(CUSTOMERS_TARGET.split("."))])


def target_key_conflicts(spark, tables_dir):
    """Targets that active configs load by different keys, with the configs of each key."""
    return targets.target_key_conflicts(_loadable_configs(spark, tables_dir))


def column_lineage(spark, tables_dir):
    """Which recorded source columns feed which target columns, and by which configs."""
    return targets.column_lineage(table(spark, tables_dir, "load_configs"), table(spark, tables_dir, "schema_history"))


# ------------------------------------------------------------------ schema history

def schema_baseline(spark, tables_dir):
    """Each source's recorded columns, the latest history action per column winning."""
    return drift.schema_baseline(table(spark, tables_dir, "schema_history"))


def schema_at_version(spark, tables_dir):
    """Each source's columns as they stood after each recorded version."""
    return drift.schema_at_version(table(spark, tables_dir, "schema_history"))


def drift_history_timeline(spark, tables_dir):
    """The recorded column actions of every version of each source, with their times."""
    return drift.drift_history_timeline(table(spark, tables_dir, "schema_history"))


def schema_change_counts(spark, tables_dir):
    """Per source: versions, actions by kind, first and last record time."""
    return drift.schema_change_counts(table(spark, tables_dir, "schema_history"))


def column_lookup(spark, tables_dir, name: str = "email"):
    """Recorded sources that currently have a given column, with its position and type."""
    return drift.column_lookup(table(spark, tables_dir, "schema_history"), name)


def column_type_conflicts(spark, tables_dir):
    """Column names that carry different types in different sources."""
    return drift.column_type_conflicts(table(spark, tables_dir, "schema_history"))


def jdbc_schema(spark, tables_dir):
    """Current columns of every catalog table (latest snapshot, bare lower-case types)."""
    return catalog_schema(table(spark, tables_dir, "catalog_columns"))


def schema_diff(spark, tables_dir):
    """ADD, MODIFY and REMOVE actions between each catalog table and its recorded baseline."""
    return drift.schema_diff(table(spark, tables_dir, "catalog_columns"), table(spark, tables_dir, "schema_history"))


def drift_report(spark, tables_dir):
    """A readable drift message per drifted catalog table."""
    return drift.drift_report(table(spark, tables_dir, "catalog_columns"), table(spark, tables_dir, "schema_history"))


def catalog_drift(spark, tables_dir):
    """Every catalog table gated at once: CAPTURED, PASSED or DRIFT with action counts."""
    return drift.catalog_drift(table(spark, tables_dir, "catalog_columns"), table(spark, tables_dir, "schema_history"))


def csv_file_drift(spark, tables_dir):
    """Every landed file gated against the baseline of the feed that loads it."""
    return drift.csv_file_drift(table(spark, tables_dir, "load_configs"), landing(spark, tables_dir),
                                table(spark, tables_dir, "schema_history"))


def schema_gate(spark, tables_dir):
    """Gate every active config; CAPTURED configs get their first baseline recorded."""
    wh = warehouse(spark, tables_dir, "schema_gate")
    configs = table(spark, tables_dir, "load_configs")
    land = landing(spark, tables_dir)
    catalog = table(spark, tables_dir, "catalog_columns")
    current = materialize(drift.config_current_columns(configs.filter(F.col("is_active")), land, catalog))
    gates = drift.schema_gate(configs, land, catalog, wh.read(runner.HISTORY), current)
    wh.append("schema_gate", gates)
    gates = wh.read("schema_gate")
    captured = gates.filter(F.col("gate") == "CAPTURED").select("config_id")
    current = current.join(captured, "config_id", "left_semi")
    # A struct, so that a source without a table name equals itself.
    current = current.withColumn("_source", F.struct("source_system", "source_table"))
    first = current.groupBy("_source").agg(F.min("config_id").alias("config_id"))
    wh.append(runner.HISTORY, current.join(first, ["_source", "config_id"], "left_semi").select(
        "source_system", "source_table", "column_name", "ordinal_position", "data_type",
        F.lit("ADD").alias("action_type"), F.lit(None).cast("string").alias("old_column_name"),
        F.lit(None).cast("string").alias("new_column_name"), F.lit(1).cast("bigint").alias("version"),
        ntz_literal(now()).alias("recorded_at")))
    return gates


def schema_history_append(spark, tables_dir):
    """Append first-capture rows for untracked catalog tables; return the appended rows."""
    wh = warehouse(spark, tables_dir, "schema_history_append")
    rows = drift.schema_history_append(table(spark, tables_dir, "catalog_columns"), wh.read(runner.HISTORY), now())
    path = wh.append(runner.HISTORY, rows)
    return spark.read.parquet(path)


def accept_drift(spark, tables_dir):
    """Append the drift of each drifted table as a new history version; return the appended rows."""
    wh = warehouse(spark, tables_dir, "accept_drift")
    rows = drift.accept_drift(table(spark, tables_dir, "catalog_columns"), wh.read(runner.HISTORY), now())
    path = wh.append(runner.HISTORY, rows.select(*[c for c, _ in drift.HISTORY_COLUMNS]))
    return spark.read.parquet(path).select(
        "source_system", "source_table", "column_name", "action_type", "ordinal_position", "data_type",
        "old_column_name", "new_column_name", "version", "recorded_at")


# ------------------------------------------------------------------ landed CSV files

def csv_header_check(spark, tables_dir):
    """Each landed file's header: column count, status and the reason it cannot be read."""
    return landing_source.csv_header_check(table(spark, tables_dir, "csv_files"))


def csv_scan(spark, tables_dir, file_path: str = FULL_DUMP):
    """One landed file read into rows of text (missing tokens as NULL, long records left out)."""
    return landing_source.csv_scan(landing(spark, tables_dir), file_path)


def csv_scan_all_files(spark, tables_dir):
    """Every readable landed file in one scan, as one row per record and column."""
    return landing_source.csv_scan_all_files(landing(spark, tables_dir))


def column_profile(spark, tables_dir):
    """How complete, how varied and how long the values of each landed file's columns are."""
    return profile.column_profile(landing(spark, tables_dir))


def feed_value_drift(spark, tables_dir):
    """How the values of each feed's columns change from one file to the next."""
    return profile.feed_value_drift(table(spark, tables_dir, "load_configs"), landing(spark, tables_dir))


def csv_schema(spark, tables_dir):
    """Each readable file's columns with a dtype-style label inferred from the values."""
    return landing_source.csv_schema(landing(spark, tables_dir))


def csv_long_records(spark, tables_dir):
    """Quarantine over-long records into a reject table; return the quarantined rows."""
    wh = Warehouse(spark, new_work_dir(spark, "csv_long_records"))
    path = wh.append("rejects", landing_source.csv_long_records(landing(spark, tables_dir)))
    return spark.read.parquet(path)


def reject_rows(spark, tables_dir, file_path: str = FULL_DUMP, keys=merge.DEFAULT_KEY):
    """Split a file into accepted and rejected records; rejected ones go to a reject table."""
    land = landing(spark, tables_dir)
    result = merge.reject_rows(land, file_path, keys)
    wh = Warehouse(spark, new_work_dir(spark, "reject_rows"))
    run_id = f"run-{now():%Y%m%d%H%M%S%f}"
    wh.append("rejects", merge.rejected_records(land, file_path, keys).withColumn("run_id", F.lit(run_id)))
    return result


def last_write_wins(spark, tables_dir, file_path: str = FULL_DUMP):
    """One row per key of a file's accepted records, the last record winning."""
    return merge.last_write_wins(landing(spark, tables_dir), file_path)


def duplicate_batch_keys(spark, tables_dir):
    """Keys repeated within a landed file, with their first and last record numbers."""
    return key_reports.duplicate_batch_keys(landing(spark, tables_dir))


def top_repeated_keys(spark, tables_dir):
    """The 20 keys with the most accepted records over all files, to expose skew."""
    return key_reports.top_repeated_keys(landing(spark, tables_dir))


def near_key_collisions(spark, tables_dir):
    """Key texts that differ as written but share a normal form (spaces, '.0', zeros)."""
    return key_reports.near_key_collisions(landing(spark, tables_dir))


def approx_batch_key_count(spark, tables_dir):
    """Per file: exact accepted records and an estimate of distinct keys."""
    return key_reports.approx_batch_key_count(landing(spark, tables_dir))


def reject_reason_counts(spark, tables_dir):
    """Rejected records per landed file and reason."""
    return key_reports.reject_reason_counts(landing(spark, tables_dir))


# ------------------------------------------------------------------ keyed loading

def upsert(spark, tables_dir, file_path: str = FULL_DUMP):
    """Merge the full dump's batch into the customer target, written as one atomic replacement."""
    wh = warehouse(spark, tables_dir, "upsert")
    # The batch is sized and then joined: compute it once.
    batch = materialize(merge.last_write_wins(landing(spark, tables_dir), file_path, keep_record_no=False))
    path = wh.replace(CUSTOMERS_TARGET, merge.upsert(wh.read(CUSTOMERS_TARGET), batch))
    return spark.read.parquet(path)


def jdbc_upsert_sink_staged(spark, tables_dir, file_path: str = FULL_DUMP):
    """Upsert the full dump through a staging table, as the relational sink does, and show what was staged."""
    wh = warehouse(spark, tables_dir, "staged_upsert")
    return staged_upsert(wh, CUSTOMERS_TARGET, merge.last_write_wins(landing(spark, tables_dir), file_path, keep_record_no=False))


def load_counts(spark, tables_dir, file_path: str = FULL_DUMP):
    """Insert, update and reject counts of loading the full dump into the customer target."""
    return merge.load_counts(landing(spark, tables_dir), file_path, table(spark, tables_dir, "target_customers"))


def batch_effect_preview(spark, tables_dir, file_path: str = FULL_DUMP):
    """What loading the full dump would do to each customer key, without writing."""
    return merge.batch_effect_preview(landing(spark, tables_dir), file_path,
                                      table(spark, tables_dir, "target_customers"))


def customer_history(spark, tables_dir):
    """Every past state of each customer as the landed files changed it, written as a table."""
    wh = warehouse(spark, tables_dir, "customer_history")
    path = wh.replace("customer_history", history.customer_history(
        landing(spark, tables_dir), wh.read(CUSTOMERS_TARGET), CUSTOMER_VALUES))
    return spark.read.parquet(path)


def order_customer_state(spark, tables_dir):
    """Each order with its customer's data as they stood when the order was placed."""
    return history.with_customer_state(table(spark, tables_dir, "src_orders"), customer_history(spark, tables_dir))


def customers_typed(spark, tables_dir):
    """The customer target with real types; values that don't convert go to a quarantine table."""
    wh = Warehouse(spark, new_work_dir(spark, "customers_typed"))
    customers = table(spark, tables_dir, "target_customers")
    wh.append("unconverted_values", typed.unconverted_values(customers))
    return spark.read.parquet(wh.replace("customers_typed", typed.customers_typed(customers)))


def text_projection(spark, tables_dir):
    """The relational orders table as all-text columns with lower-case names."""
    return project_text(table(spark, tables_dir, "src_orders"))


def jdbc_scan(spark, tables_dir):
    """The relational orders table, all rows and columns as the database types them."""
    return relational_sources(spark, tables_dir).read("shop", "orders")


def jdbc_key_ranges(spark, tables_dir, key: str = "order_id", n_ranges: int = 8):
    """The relational orders table read in key ranges of about equally many rows."""
    orders = relational_sources(spark, tables_dir).read("shop", "orders")
    return key_ranges(orders.filter, orders.select(key), key, n_ranges)


# ------------------------------------------------------------------ runs

def run_loads(spark, tables_dir):
    """Run every active config in id order and return one outcome row each."""
    env = environment(spark, tables_dir, "run_loads")
    return runner.run_loads(env, table(spark, tables_dir, "load_configs"))


def audit_append(spark, tables_dir):
    """The audit rows a run of every active config appends."""
    env = environment(spark, tables_dir, "audit_append")
    runner.run_loads(env, table(spark, tables_dir, "load_configs"))
    if not env.audit_paths:
        return env.warehouse.read(runner.AUDIT).limit(0).drop("logged_at")
    return spark.read.parquet(*env.audit_paths).drop("logged_at")


def resume_unfinished_loads(spark, tables_dir):
    """Rerun only the active configs whose last run did not succeed or never ran."""
    env = environment(spark, tables_dir, "resume")
    return runner.resume_unfinished_loads(env, table(spark, tables_dir, "load_configs"))


def _load_and_read(spark, tables_dir, config_id: int, purpose: str) -> DataFrame:
    """Run one config and read its target afterwards (None if the target does not exist)."""
    env = environment(spark, tables_dir, purpose)
    configs = table(spark, tables_dir, "load_configs")
    outcome, target = runner.load_one(env, configs, config_id)
    outcome.collect()
    if target is not None and env.warehouse.exists(target):
        return env.warehouse.read(target)
    return None


def load_csv_source(spark, tables_dir, config_id: int = 1):
    """Load one CSV config end to end; return its target afterwards (or as before, if the load failed)."""
    out = _load_and_read(spark, tables_dir, config_id, "load_csv_source")
    return out if out is not None else table(spark, tables_dir, "target_customers").limit(0)


def load_mysql_source(spark, tables_dir, config_id: int = 2):
    """Load the relational orders config end to end; return its target afterwards."""
    out = _load_and_read(spark, tables_dir, config_id, "load_mysql_source")
    return out if out is not None else project_text(table(spark, tables_dir, "src_orders")).limit(0)


def incremental_orders_load(spark, tables_dir, config_id: int = 2):
    """Load only the orders that changed since the config's last successful run; return what was loaded."""
    env = environment(spark, tables_dir, "incremental_orders_load")
    return runner.load_changed(env, table(spark, tables_dir, "load_configs"), config_id)


def create_target(spark, tables_dir, config_id: int = 2):
    """Create a config's text-only target if absent and describe its columns."""
    env = environment(spark, tables_dir, "create_target")
    return runner.create_target(env, table(spark, tables_dir, "load_configs"), config_id)


def replay_file_sequence(spark, tables_dir):
    """Replay each feed's files in arrival order into a fresh target, with per-file counts."""
    return runner.replay_file_sequence(landing(spark, tables_dir), table(spark, tables_dir, "load_configs"))


# ------------------------------------------------------------------ vectors and questions

def _collection(spark, tables_dir):
    """The saved schema-document collection."""
    return table(spark, tables_dir, "schema_vectors")


def _question_vectors(spark, tables_dir):
    """Embedded questions as k-NN queries."""
    return (table(spark, tables_dir, "questions").filter(F.col("embedding").isNotNull())
            .select(F.col("question_id").alias("query_id"), "embedding"))


def knn_l2(spark, tables_dir, k: int = 25):
    """Exact 25 nearest schema documents per embedded question by squared Euclidean distance."""
    hits = vectors.knn_l2(_question_vectors(spark, tables_dir), _collection(spark, tables_dir), k)
    return hits.withColumnRenamed("query_id", "question_id")


def knn_l2_approx(spark, tables_dir, k: int = 25):
    """Approximate 25 nearest documents per question, recall calibrated against exact search."""
    hits = vectors.knn_l2_approx(_question_vectors(spark, tables_dir), _collection(spark, tables_dir), k)
    return hits.withColumnRenamed("query_id", "question_id")


def duplicate_vectors(spark, tables_dir):
    """Groups of collection entries with identical vectors."""
    return vectors.duplicate_vectors(_collection(spark, tables_dir))


def vector_save_load(spark, tables_dir):
    """Save the schema-document collection (replacing an earlier save) and load it back."""
    root = new_work_dir(spark, "collections")
    vectors.save_collection(spark, root, "schema_vectors", _collection(spark, tables_dir),
                            "nomic-embed-text", vectors.DEFAULT_WIDTH)
    return vectors.load_collection(spark, root, "schema_vectors", width=vectors.DEFAULT_WIDTH)


def vector_add(spark, tables_dir):
    """Add the embedded questions to the saved collection; return the collection after the add."""
    root = new_work_dir(spark, "collections")
    questions = table(spark, tables_dir, "questions").filter(
        F.col("embedding").isNotNull() & F.col("question").isNotNull())
    added = questions.select(F.concat(F.lit("question:"), F.col("question_id").cast("string")).alias("doc_id"),
                             F.col("question").alias("text"), "embedding")
    combined = vectors.vector_add(_collection(spark, tables_dir), added, vectors.DEFAULT_WIDTH)
    vectors.save_collection(spark, root, "schema_vectors", combined, "nomic-embed-text", vectors.DEFAULT_WIDTH)
    return vectors.load_collection(spark, root, "schema_vectors", width=vectors.DEFAULT_WIDTH)


def table_documents(spark, tables_dir):
    """One searchable text per recorded source: its table line and its column list."""
    return retrieval.table_documents(table(spark, tables_dir, "schema_history"))


def embedding_backend(spark: SparkSession, width: int = vectors.DEFAULT_WIDTH):
    """The HTTP model server named by ``loadstar.model.url``, else the offline hashed embedder."""
    url = spark.conf.get("loadstar.model.url", None)
    return models.HttpEmbedder(url, width=width) if url else models.HashedEmbedder(width)


def generation_backend(spark: SparkSession):
    """The HTTP model server named by ``loadstar.model.url``, else the offline top-context answerer."""
    url = spark.conf.get("loadstar.model.url", None)
    return models.HttpGenerator(url) if url else models.TopContextGenerator()


def build_index(spark, tables_dir):
    """Rebuild the schema search collection with the configured embedding model."""
    root = new_work_dir(spark, "collections")
    return retrieval.build_index(spark, table(spark, tables_dir, "schema_history"),
                                 embedding_backend(spark), root, "schema_index")


def build_index_offline(spark, tables_dir):
    """Rebuild the schema search collection with the offline hashed-token embedder."""
    root = new_work_dir(spark, "collections")
    return retrieval.build_index(spark, table(spark, tables_dir, "schema_history"),
                                 models.HashedEmbedder(vectors.DEFAULT_WIDTH), root, "schema_index_offline")


def refresh_index(spark, tables_dir):
    """Bring the saved schema search collection up to date, embedding only documents whose text is new."""
    root = new_work_dir(spark, "collections")
    embedder = embedding_backend(spark)
    vectors.save_collection(spark, root, "schema_index", _collection(spark, tables_dir), embedder.name, embedder.width)
    return retrieval.refresh_index(spark, table(spark, tables_dir, "schema_history"), embedder, root)


def retrieval_hits(spark, tables_dir):
    """Whether the offline schema search retrieves the tables that each question names."""
    return retrieval.retrieval_hits(table(spark, tables_dir, "schema_history"), table(spark, tables_dir, "questions"))


def embed_text_hashed(spark, tables_dir, width: int = vectors.DEFAULT_WIDTH):
    """Questions embedded by the offline hashed-token embedder."""
    questions = table(spark, tables_dir, "questions").filter(F.col("question").isNotNull())
    return retrieval.embed_hashed(questions.select("question_id", "question"), "question", width).select(
        "question_id", "embedding")


def embed_text(spark, tables_dir):
    """Questions embedded by the configured model (offline stand-in without a model server)."""
    questions = table(spark, tables_dir, "questions").filter(F.col("question").isNotNull())
    return retrieval.embed(questions, "question", embedding_backend(spark), ["question_id"])


def retrieve_context(spark, tables_dir):
    """The three nearest documents of each embedded question, in rank order."""
    return retrieval.retrieve_context(table(spark, tables_dir, "questions"), _collection(spark, tables_dir), 3)


def prompt_assembly(spark, tables_dir):
    """The answer prompt of each question from its retrieved context."""
    questions = table(spark, tables_dir, "questions")
    contexts = retrieval.retrieve_context(questions, _collection(spark, tables_dir), 3)
    return retrieval.prompt_assembly(questions, contexts).select("question_id", "prompt")


def generate_answers(spark, tables_dir):
    """Each prompt answered by the configured model, keeping answer or error."""
    questions = table(spark, tables_dir, "questions")
    contexts = retrieval.retrieve_context(questions, _collection(spark, tables_dir), 3)
    prompts = retrieval.prompt_assembly(questions, contexts)
    return retrieval.generate_answers(prompts, generation_backend(spark))


def ask(spark, tables_dir):
    """Answer the questions: load the saved collection, retrieve, prompt and generate."""
    root = new_work_dir(spark, "collections")
    vectors.save_collection(spark, root, "schema_index", _collection(spark, tables_dir),
                            "nomic-embed-text", vectors.DEFAULT_WIDTH)
    return retrieval.ask(spark, table(spark, tables_dir, "questions"), root, "schema_index",
                         generation_backend(spark))


def ask_offline(spark, tables_dir):
    """Answer the questions offline: hashed index of the history, top document as answer."""
    root = new_work_dir(spark, "collections")
    return retrieval.ask_offline(spark, table(spark, tables_dir, "schema_history"),
                                 table(spark, tables_dir, "questions"), root)


# ------------------------------------------------------------------ streaming

def _run_stream(query) -> None:
    """Wait for an available-now streaming query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_run_status_counts(spark, tables_dir):
    """Failed and successful run counters kept current over the audit log read as a stream."""
    prefer_rocksdb_state(spark)
    wh = Warehouse(spark, new_work_dir(spark, "stream_status"))
    source = table_stream(spark, table_path(tables_dir, "audit_runs"), table(spark, tables_dir, "audit_runs").schema)
    _run_stream(audit_stream.write_complete(audit_stream.status_counts(source), wh, "run_status_counts",
                                            f"{wh.root}/_checkpoint"))
    if not wh.exists("run_status_counts"):
        return audit.run_status_counts(table(spark, tables_dir, "audit_runs").limit(0))
    return wh.read("run_status_counts")


def stream_hourly_run_totals(spark, tables_dir):
    """Hourly run totals by start time over the audit log read as a stream, late rows kept."""
    prefer_rocksdb_state(spark)
    wh = Warehouse(spark, new_work_dir(spark, "stream_hourly"))
    source = table_stream(spark, table_path(tables_dir, "audit_runs"), table(spark, tables_dir, "audit_runs").schema)
    _run_stream(audit_stream.write_complete(audit_stream.hourly_totals(source), wh, "hourly_run_totals",
                                            f"{wh.root}/_checkpoint"))
    return wh.read("hourly_run_totals")


def stream_catalog_drift(spark, tables_dir):
    """Catalog snapshots read as a stream; each table snapshot that changed from the previous one."""
    wh = Warehouse(spark, new_work_dir(spark, "stream_catalog"))
    static = table(spark, tables_dir, "catalog_columns")
    source = table_stream(spark, table_path(tables_dir, "catalog_columns"), static.schema)
    _run_stream(catalog_stream.watch_catalog(source, wh, "catalog_changes", f"{wh.root}/_checkpoint"))
    return wh.read("catalog_changes")


def stream_feed_upsert(spark, tables_dir):
    """The customer target kept current while landed records arrive as a stream."""
    root = new_work_dir(spark, "stream_feed")
    land = landing(spark, tables_dir)
    target = table(spark, tables_dir, "target_customers")
    columns = feed_upsert.feed_columns(land, target)
    records = table(spark, tables_dir, "csv_records")
    source = table_stream(spark, table_path(tables_dir, "csv_records"), records.schema)
    _run_stream(feed_upsert.start_feed(spark, source, land, columns, root, f"{root}/_checkpoint"))
    return feed_upsert.current_target(spark, target, columns, root)
