"""Loads of one target by different keys: one merge equals applying them one after another."""

from __future__ import annotations

import datetime as dt
import random

from loadstar.plans import runner
from loadstar.sinks.warehouse import Warehouse
from tests.test_runner import CONFIG_SCHEMA, _env

T0 = dt.datetime(2026, 1, 1)
TARGET = "etl_db.etl_data.t"


def _apply(rows: list[dict], batch: list[dict], keys: list[str]) -> int:
    """Upsert a file's records into ``rows``, the last of a key winning; the number of added rows."""
    last = {tuple(r[k] for k in keys): r for r in batch if all(r[k] is not None for k in keys)}
    added = 0
    for key, record in last.items():
        same = [r for r in rows if tuple(r.get(k) for k in keys) == key]
        for r in same:
            r.update(record)
        if not same:
            rows.append(dict(record))
            added += 1
    return added


def test_alternating_keys_store_the_target_once(spark, scratch, monkeypatch):
    # Made-up files whose records share few ids and emails, so that the loads meet in the same rows.
    draw = random.Random(5)
    stored = [{"id": i, "email": e, "v": "old", "w": None} for i, e in [("1", "a"), ("1", "b"), ("2", None), ("3", "a")]]
    files, records, configs, expected, inserts = [], [], [], [dict(r) for r in stored], []
    for n in range(1, 41):
        header = draw.choice([["id", "email", "v"], ["id", "v", "w"], ["email", "w", "id"]])
        keys = draw.choice([["id"], ["id", "email"]]) if "email" in header else ["id"]
        batch = [{c: draw.choice({"id": "123456", "email": "abc"}.get(c, [f"{n}.{i}", None])) for c in header}
                 for i in range(draw.randint(1, 4))]
        files.append((f"f{n}", ",".join(header), T0))
        records += [(f"f{n}", i, ",".join(r[c] or "" for c in header)) for i, r in enumerate(batch, 1)]
        configs.append((n, "CSV", None, None, f"f{n}", f"f{n}", "POSTGRES", None, None, "t", ",".join(keys), "FULL", True))
        inserts.append(_apply(expected, batch, keys))
    env = _env(spark, scratch, files, records, [("CSV", "none", "id", 1, "int64", "ADD", None, None, 1, T0)])
    env.warehouse.replace(TARGET, spark.createDataFrame(
        [tuple(r.values()) for r in stored], "id string, email string, v string, w string"))
    replace, writes = Warehouse.replace, []
    monkeypatch.setattr(Warehouse, "replace", lambda self, name, df: writes.append(name) or replace(self, name, df))
    out = sorted(runner.run_loads(env, spark.createDataFrame(configs, CONFIG_SCHEMA)).collect())

    def comparable(rows):
        return sorted(tuple(str(r.get(c)) for c in ("id", "email", "v", "w")) for r in rows)

    assert [r.error_message for r in out] == [None] * 40
    assert comparable(r.asDict() for r in env.warehouse.read(TARGET).collect()) == comparable(expected)
    assert [r.insert_count for r in out] == inserts
    assert writes == [TARGET]


def _two_keys(spark, scratch):
    """Three loads of a target, the middle one by another key; made-up files."""
    env = _env(spark, scratch, [(f, "id,email", T0) for f in "abc"], [("a", 1, "1,x"), ("b", 1, "1,y"), ("c", 1, "2,z")],
               [("CSV", "none", "id", 1, "int64", "ADD", None, None, 1, T0)])
    env.warehouse.append(runner.AUDIT, spark.createDataFrame([], runner.AUDIT_SCHEMA))
    return env, spark.createDataFrame([(n, "CSV", None, None, f, f, "POSTGRES", None, None, "t", key, "FULL", True)
                                       for n, f, key in [(1, "a", "id"), (2, "b", "id,email"), (3, "c", "id")]], CONFIG_SCHEMA)


def test_loads_of_a_target_are_logged_together(spark, scratch):
    env, configs = _two_keys(spark, scratch)
    runner.run_loads(env, configs)
    assert len(env.audit_paths) == 1
    assert sorted((r.config_id, r.insert_count) for r in spark.read.parquet(*env.audit_paths).collect()) == [(1, 1), (2, 1), (3, 1)]


def test_resumed_loads_write_their_target_once(spark, scratch, monkeypatch):
    env, configs = _two_keys(spark, scratch)
    replace, writes = Warehouse.replace, []
    monkeypatch.setattr(Warehouse, "replace", lambda self, name, df: writes.append(name) or replace(self, name, df))
    assert [r.status for r in runner.resume_unfinished_loads(env, configs).collect()] == ["SUCCESS"] * 3
    assert writes == [TARGET]
    assert runner.resume_unfinished_loads(env, configs).count() == 0
