"""Searches that keep little in memory, whatever the number of questions."""

from __future__ import annotations

import pyarrow as pa
import pytest

from loadstar.operators import vectors


@pytest.fixture
def small_parts(monkeypatch):
    """Fails a search that scores more than ``SCORED_QUERIES`` queries at a time."""
    original, most = vectors._block_top_k, 4

    def checked(k, **more):
        score = original(k, **more)

        def run(queries, rows):
            assert len(queries) <= most
            return score(queries, rows)
        return run

    monkeypatch.setattr(vectors, "SCORED_QUERIES", most, raising=False)
    monkeypatch.setattr(vectors, "_block_top_k", checked)


def test_nearest_vectors_are_found_for_few_queries_at_a_time(spark, small_parts):
    queries = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(11)], "query_id bigint, embedding array<float>")
    documents = spark.createDataFrame([(f"d{i:02}", f"t{i}", [float(i), 0.0]) for i in range(11)], vectors.COLLECTION_SCHEMA)
    found = vectors.knn_l2(queries, documents, k=2, width=2).filter("rank = 1").collect()
    assert {r.query_id: (r.doc_id, r.distance) for r in found} == {i: (f"d{i:02}", 0.0) for i in range(11)}


def test_only_the_scored_vectors_become_numpy_arrays(spark, monkeypatch):
    original = vectors._block_top_k

    def checked(k, **more):
        score = original(k, chunk_rows=3, **more)

        def run(queries, rows):
            assert isinstance(rows, pa.RecordBatch)
            return score(queries, rows)
        return run

    monkeypatch.setattr(vectors, "_block_top_k", checked)
    queries = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(5)], "query_id bigint, embedding array<float>")
    documents = spark.createDataFrame([(f"d{i:02}", f"t{i}", [float(i), 0.0]) for i in range(11)], vectors.COLLECTION_SCHEMA).coalesce(1)
    found = vectors.knn_l2(queries, documents, k=2, width=2).filter("rank = 1").collect()
    assert {r.query_id: (r.doc_id, r.distance) for r in found} == {i: (f"d{i:02}", 0.0) for i in range(5)}
