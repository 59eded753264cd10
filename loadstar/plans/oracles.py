"""Reference SQL (DuckDB dialect) per query name, gathered from the modules that hold it.

Each statement runs over the input tables registered as views under their
names and states what the query of the same name returns.
"""

from __future__ import annotations
from loadstar.operators import alerts, audit, control, drift, targets, typed, vectors
from loadstar.sources import relational

ORACLE_SQL: dict[str, str] = {
    "run_status_counts": audit.RUN_STATUS_COUNTS_SQL,
    "recent_runs": audit.RECENT_RUNS_SQL,
    "runs_by_source_status": audit.RUNS_BY_SOURCE_STATUS_SQL,
    "latest_run_per_source": audit.LATEST_RUN_PER_SOURCE_SQL,
    "daily_run_totals": audit.DAILY_RUN_TOTALS_SQL,
    "run_duration_stats": audit.RUN_DURATION_STATS_SQL,
    "failure_reasons": audit.FAILURE_REASONS_SQL,
    "repeated_audit_rows": audit.REPEATED_AUDIT_ROWS_SQL,
    "orphan_runs": audit.ORPHAN_RUNS_SQL,
    "never_run_configs": audit.NEVER_RUN_CONFIGS_SQL,
    "stale_active_sources": audit.STALE_ACTIVE_SOURCES_SQL,
    "load_throughput": audit.LOAD_THROUGHPUT_SQL,
    "reject_rate_by_source": audit.REJECT_RATE_BY_SOURCE_SQL,
    "outage_alerts": alerts.OUTAGE_ALERTS_SQL,
    "customers_typed": typed.CUSTOMERS_TYPED_SQL,
    "config_list": control.CONFIG_LIST_SQL,
    "config_count": control.CONFIG_COUNT_SQL,
    "active_configs": control.ACTIVE_CONFIGS_SQL,
    "source_dispatch": control.SOURCE_DISPATCH_SQL,
    "config_register": control.CONFIG_REGISTER_SQL,
    "invalid_configs": control.INVALID_CONFIGS_SQL,
    "config_key_columns": control.CONFIG_KEY_COLUMNS_SQL,
    "schema_baseline": drift.SCHEMA_BASELINE_SQL,
    "schema_at_version": drift.SCHEMA_AT_VERSION_SQL,
    "drift_history_timeline": drift.DRIFT_HISTORY_TIMELINE_SQL,
    "column_lineage": targets.COLUMN_LINEAGE_SQL,
    "schema_change_counts": drift.SCHEMA_CHANGE_COUNTS_SQL,
    "column_lookup": drift.COLUMN_LOOKUP_SQL,
    "column_type_conflicts": drift.COLUMN_TYPE_CONFLICTS_SQL,
    "jdbc_schema": drift.JDBC_SCHEMA_SQL,
    "schema_diff": drift.SCHEMA_DIFF_SQL,
    "drift_report": drift.DRIFT_REPORT_SQL,
    "catalog_drift": drift.CATALOG_DRIFT_SQL,
    "knn_l2": vectors.KNN_L2_SQL,
    "duplicate_vectors": vectors.DUPLICATE_VECTORS_SQL,
    "jdbc_scan": relational.JDBC_SCAN_SQL,
    "vector_save_load": vectors.VECTOR_SAVE_LOAD_SQL,
    "vector_add": vectors.VECTOR_ADD_SQL,
}
