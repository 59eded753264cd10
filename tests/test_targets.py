"""Targets of the control table against plain loops over the configs."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from loadstar.operators import targets
from loadstar.plans import jobs
from loadstar.sinks.warehouse import Warehouse
from tests import brute
from tests.compare import spark_rows

CONFIGS = ("id long, source_system string, source_database string, source_table string, file_path string, "
           "target_database string, target_schema string, target_table string, primary_key string, is_active boolean")


def text(value):
    return None if pd.isna(value) else value


def loadable(tables_dir: str) -> list[tuple]:
    """(id, target, column names, key names) of every active config that could load."""
    headers = brute.Landing(tables_dir).readable()
    catalog = pd.read_parquet(f"{tables_dir}/catalog_columns.parquet")
    found = []
    for c in pd.read_parquet(f"{tables_dir}/load_configs.parquet").sort_values("id").to_dict("records"):
        target, system = text(c["target_table"]), (text(c["source_system"]) or "").upper()
        if c["is_active"] is not True or not (target or "").strip():
            continue
        names = headers.get(c["file_path"]) if system == "CSV" else None
        if system == "MYSQL":
            rows = catalog[(catalog.table_schema == c["source_database"]) & (catalog.table_name == c["source_table"])]
            rows = rows[rows.captured_at == rows.captured_at.max()].sort_values("ordinal_position")
            names = [n.lower() for n in rows.drop_duplicates("ordinal_position").column_name] or None
        keys = [k.strip().lower() for k in (text(c["primary_key"]) or "").split(",") if k.strip()]
        if names and len(set(names)) == len(names) and keys and set(keys) <= set(names):
            place = (text(c["target_database"]) or "etl_db", text(c["target_schema"]) or "etl_data", target.lower())
            found.append((int(c["id"]), place, names, keys))
    return found


@pytest.fixture(params=["sf001", "sf01", "odd"])
def tables(request):
    if request.param == "sf01":
        return re.sub(r"sf0\.01$", "sf0.1", request.getfixturevalue("sf001"))
    return request.getfixturevalue(request.param)


def test_evolved_targets_equal_a_loop_over_configs(spark, tables):
    expected = {("etl_db", "etl_data", "customers"): [
        (c, None) for c in pd.read_parquet(f"{tables}/target_customers.parquet").columns]}
    for config, target, names, _ in loadable(tables):
        columns = expected.setdefault(target, [])
        columns += [(name, config) for name in names if name not in [c for c, _ in columns]]
    rows = [(*target, i + 1, *column) for target, columns in expected.items() for i, column in enumerate(columns)]
    assert spark_rows(jobs.evolve_targets(spark, tables))[1] == sorted(rows, key=repr)


def test_key_conflicts_equal_a_loop_over_configs(spark, tables):
    by_target: dict[tuple, dict] = {}
    for config, target, _, keys in loadable(tables):
        by_target.setdefault(target, {}).setdefault(",".join(sorted(set(keys))), []).append(config)
    rows = [(*target, key, tuple(ids)) for target, keys in by_target.items() if len(keys) > 1 for key, ids in keys.items()]
    assert spark_rows(jobs.target_key_conflicts(spark, tables))[1] == sorted(rows, key=repr)


def test_evolving_keeps_rows_and_settles(spark, scratch):
    def config(number, file_path, table, key="id", active=True, database=None):
        return number, "csv", None, "feed", file_path, database, None, table, key, active

    configs = spark.createDataFrame([
        config(3, "b", "People", "ID, id"), config(1, "a", "people"), config(2, "c", "people"), config(4, "b", " "),
        config(5, "b", "people", "mail"), config(6, "b", "new", "id,mail", database="other"), config(7, "a", "off", active=False),
        config(8, "b", "people", "nothing"), config(9, "gone", "people")], CONFIGS)
    files = spark.createDataFrame([("a", "id,Name"), ("b", "mail,ID,name,zip"), ("c", "id,ID")],
                                  "file_path string, header string").selectExpr("*", "timestamp_ntz'2026-01-01' arrived_at")
    catalog = spark.createDataFrame([], "table_schema string, table_name string, column_name string, ordinal_position int, "
                                        "data_type string, captured_at timestamp_ntz")
    could_load = targets.loadable_configs(configs, files, catalog)
    conflicts = targets.target_key_conflicts(could_load).collect()
    assert sorted((r.target_table, r.key_columns, r.config_ids) for r in conflicts) == [
        ("people", "id", [1, 3]), ("people", "mail", [5])]

    warehouse, people = Warehouse(spark, scratch), ("etl_db", "etl_data", "people")
    warehouse.replace(".".join(people), spark.createDataFrame([("1", "x"), ("2", None)], "id string, extra string"))
    rows = targets.evolve_targets(spark, warehouse, could_load, [people]).collect()
    assert sorted(tuple(r)[2:] for r in rows) == [
        ("new", 1, "mail", 6), ("new", 2, "id", 6), ("new", 3, "name", 6), ("new", 4, "zip", 6),
        ("people", 1, "id", None), ("people", 2, "extra", None), ("people", 3, "name", 1), ("people", 4, "mail", 3),
        ("people", 5, "zip", 3)]
    assert sorted(map(tuple, warehouse.read(".".join(people)).collect())) == [("1", "x", None, None, None), ("2", None, None, None, None)]
    before = warehouse._generations(".".join(people))
    again = targets.evolve_targets(spark, warehouse, could_load, [people]).collect()
    assert [tuple(r)[:5] for r in again] == [tuple(r)[:5] for r in rows] and all(r.added_by is None for r in again)
    assert warehouse._generations(".".join(people)) == before
