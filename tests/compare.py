"""Order-insensitive comparison of query results."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["load_configs", "csv_files", "csv_records", "target_customers", "src_orders", "catalog_columns",
          "schema_history", "schema_vectors", "questions", "audit_runs"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    return value


def rows_of(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = []
    for row in frame.itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in row))
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    values = [tuple(_norm(r[c] if not isinstance(r[c], float) else float(r[c]), digits) for c in cols) for r in rows]
    return cols, sorted(values, key=lambda r: repr(r))


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    values = [tuple(_norm(v, digits) for v in row) for row in result.fetchall()]
    return cols, sorted(values, key=lambda r: repr(r))


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    s_cols, s_rows = spark_rows(spark_df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
