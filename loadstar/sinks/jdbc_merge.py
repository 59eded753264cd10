"""Keyed upsert into a relational table, committed once per load.

1. The batch (already one row per key, see ``merge.last_write_wins``) is written
   in parallel by Spark's JDBC writer to a staging table, all columns as text.
2. One transaction on the database then adds target columns the batch has and
   the target lacks (as text), merges the staging rows into the target with a
   single set-based statement, drops the staging table and commits.  Any error
   rolls the transaction back, leaving the target's previous rows.

The statements are PostgreSQL's (``INSERT ... ON CONFLICT (keys) DO UPDATE``).
The final transaction runs on the Spark driver's JVM through plain JDBC, so it
needs a classic (non-Connect) session and the database driver on the classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def merge_statements(target: str, staging: str, columns: Sequence[str], keys: Sequence[str],
                     existing: Sequence[str]) -> list[str]:
    """The SQL of one load: add missing columns, merge staging into target, drop staging."""
    statements = [f"ALTER TABLE {target} ADD COLUMN {_quote(c)} TEXT" for c in columns if c not in existing]
    cols = ", ".join(_quote(c) for c in columns)
    updates = ", ".join(f"{_quote(c)} = EXCLUDED.{_quote(c)}" for c in columns if c not in keys)
    conflict = ", ".join(_quote(k) for k in keys)
    action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
    statements.append(f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                      f"ON CONFLICT ({conflict}) {action}")
    statements.append(f"DROP TABLE {staging}")
    return statements


def jdbc_upsert(batch: DataFrame, url: str, target: str, keys: Sequence[str],
                properties: dict[str, str] | None = None) -> None:
    """Upsert a deduplicated batch into ``target`` with one commit."""
    spark = batch.sparkSession
    props = dict(properties or {})
    staging = f"{target}_stage_{uuid.uuid4().hex[:12]}"
    text = batch.select(*[batch[c].cast("string").alias(c) for c in batch.columns])
    text.write.jdbc(url, staging, mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    merge_staged(jvm.java.sql.DriverManager.getConnection(url, jprops), target, staging, text.columns, keys)


def merge_staged(connection, target: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> None:
    """Merge a staging table into the target in one transaction of a JDBC connection, then close it.

    A failure rolls the target back; the staging table goes in either case.
    """
    try:
        connection.setAutoCommit(False)
        schema, _, table = target.rpartition(".")
        found = connection.getMetaData().getColumns(None, schema or None, table, None)
        existing = []
        while found.next():
            existing.append(found.getString("COLUMN_NAME"))
        statement = connection.createStatement()
        try:
            for sql in merge_statements(target, staging, columns, keys, existing):
                statement.execute(sql)
        except Exception:
            connection.rollback()
            statement.execute(f"DROP TABLE {staging}")
            raise
        finally:
            connection.commit()
    finally:
        connection.close()
