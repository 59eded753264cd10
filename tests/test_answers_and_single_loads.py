"""Model calls (one per text, failures kept apart) and loads of single configs."""

from __future__ import annotations

import io
import json
import os
import re
import uuid
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import functions as F
from loadstar.operators import  vectors
from loadstar.plans import jobs


@dataclass(frozen=True)
class CountingModel:
    """A made-up model that leaves one file per call and fails on texts with ``fails_on``."""

    calls: str
    fails_on: str = "\0"
    name = "counting"
    width = 4

    def embed(self, text: str) -> list[float]:
        open(os.path.join(self.calls, uuid.uuid4().hex), "w").close()
        if self.fails_on in text:
            raise ValueError("no vector")
        return [float(len(text)), float("a1" in text), 0.0, 1.0]

    def generate(self, prompt: str, context: list[str]) -> str:
        open(os.path.join(self.calls, uuid.uuid4().hex), "w").close()
        if self.fails_on in prompt:
            raise ValueError("no answer")
        return f"{len(context)} texts, first {context[0]}"


def history(spark):
    # Made-up history: three sources of one column each.
    rows = [("CSV", f"t{i}", f"a{i}", 1, "int64", "ADD", None, None, 1) for i in range(3)]
    names = "source_system string, source_table string, column_name string, ordinal_position int, data_type string, " \
            "action_type string, old_column_name string, new_column_name string, version long"
    return spark.createDataFrame(rows, names).withColumn("recorded_at", F.lit("2026-01-01").cast("timestamp_ntz"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_index_of_the_tables(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    entries = {}
    for r in jobs.table(spark, tables_dir, "schema_vectors").orderBy(F.desc("doc_id")).collect():
        entries[r.text] = r.embedding
    got = {r.doc_id: (r.text, r.embedding, r.is_reused) for r in jobs.refresh_index(spark, tables_dir).collect()}
    documents = {r.doc_id: r.text for r in jobs.table_documents(spark, tables_dir).collect()}
    assert {i: text for i, (text, _, _) in got.items()} == documents
    for text, vector, reused in got.values():
        assert reused == (text in entries) and len(vector) == 768 and (not reused or vector == entries[text])


class Reply(io.BytesIO):
    """A made-up reply of a model server."""

    status = 200


def test_resumed_configs_are_those_without_success(spark, sf0001):
    last = {}
    for run in jobs.table(spark, sf0001, "audit_runs").where("config_id is not null").collect():
        last[run.config_id] = max(last.get(run.config_id, (run.pipeline_start, run.run_id, "")),
                                  (run.pipeline_start, run.run_id, run.status or ""))
    active = [r.id for r in jobs.table(spark, sf0001, "load_configs").where("is_active").collect()]
    expected = sorted(i for i in active if last.get(i, (None, None, ""))[2] != "SUCCESS")
    assert sorted(r.config_id for r in jobs.resume_unfinished_loads(spark, sf0001).collect()) == expected


def test_a_new_target_has_the_columns_of_its_source(spark, sf0001):
    rows = sorted(map(tuple, jobs.create_target(spark, sf0001).collect()))
    names = ["order_id", "customer_id", "status", "amount", "currency", "placed_at", "updated_at", "note"]
    assert rows == [(i, name, "string", name == "order_id") for i, name in enumerate(names, 1)]
