"""Hand-written drift and vector cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark import SparkContext
from pyspark.core.broadcast import Broadcast

from loadstar.operators import drift, vectors

T0 = dt.datetime(2026, 1, 1)


def history(spark, rows):
    """A schema history of one made-up CSV source ``t``, for the test."""
    return spark.createDataFrame(
        [("CSV", "t", c, p, d, a, None, None, v, T0 + dt.timedelta(days=v or 0)) for c, p, d, a, v in rows],
        "source_system string, source_table string, column_name string, ordinal_position int, data_type string, "
        "action_type string, old_column_name string, new_column_name string, version bigint, recorded_at timestamp_ntz")


BASE = [("id", 1, "int64", "ADD", 1), ("name", 2, "object", "ADD", 1), ("age", 3, "int64", "ADD", 1)]


@pytest.mark.parametrize("current,expected", [
    ([("id", "int64"), ("name", "object"), ("age", "int64")], []),
    ([("AGE", "INT64"), ("id", "int64"), ("name", "object")], []),
    ([("id", "int64"), ("name", "object"), ("age", "int64"), ("email", "object")], [("ADD", "email")]),
    ([("id", "int64"), ("name", "object")], [("REMOVE", "age")]),
    ([("id", "int64"), ("name", "object"), ("age", "float64")], [("MODIFY", "age")]),
    ([("id", "int64"), ("full_name", "object"), ("age", "int64")], [("ADD", "full_name"), ("REMOVE", "name")]),
])
def test_diff_cases(spark, current, expected):
    base = drift.schema_baseline(history(spark, BASE)).select("source_table", "column_name", "data_type")
    cur = spark.createDataFrame([("t", c.lower(), i + 1, d) for i, (c, d) in enumerate(current)],
                                "source_table string, column_name string, ordinal_position int, data_type string")
    acts = drift.diff_actions(cur, base, ["source_table"]).orderBy("seq").collect()
    assert [(a["action_type"], a["column_name"]) for a in acts] == expected


def test_baseline_latest_action_wins(spark):
    rows = BASE + [("age", None, None, "REMOVE", 2), ("NAME", 2, "STRING", "MODIFY", 2), ("id", 1, "int64", "ADD", None)]
    base = {r["column_name"]: r["data_type"] for r in drift.schema_baseline(history(spark, rows)).collect()}
    assert base == {"id": "int64", "name": "string"}


def test_recorded_diff_makes_next_diff_empty(spark):
    cur = [("id", 1, "int64"), ("full_name", 2, "object"), ("age", 3, "float64")]
    base = drift.schema_baseline(history(spark, BASE)).select("source_table", "column_name", "data_type")
    current = spark.createDataFrame([("t", c, p, d) for c, p, d in cur],
                                    "source_table string, column_name string, ordinal_position int, data_type string")
    acts = drift.diff_actions(current, base, ["source_table"]).collect()
    extra = [(a["column_name"], a["ordinal_position"], a["new_type"], a["action_type"], 2) for a in acts]
    new_base = drift.schema_baseline(history(spark, BASE + extra)).select("source_table", "column_name", "data_type")
    assert drift.diff_actions(current, new_base, ["source_table"]).count() == 0


def collection(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, text string, embedding array<float>")


def test_knn_cases(spark):
    # A made-up four-vector collection: a=(1,0), b=(0,1), c=(10,0), d=(0,-1).
    coll = collection(spark, [("a", "a", [1.0, 0.0]), ("b", "b", [0.0, 1.0]), ("c", "c", [10.0, 0.0]),
                              ("d", "d", [0.0, -1.0])])
    q = spark.createDataFrame([(0, [1.0, 0.0])], "query_id bigint, embedding array<float>")
    top3 = [(r["doc_id"], r["distance"]) for r in vectors.knn_l2(q, coll, 3, width=2).orderBy("rank").collect()]
    assert top3 == [("a", 0.0), ("b", 2.0), ("d", 2.0)]
    all_ = [(r["doc_id"], r["distance"]) for r in vectors.knn_l2(q, coll, 25, width=2).orderBy("rank").collect()]
    assert all_ == [("a", 0.0), ("b", 2.0), ("d", 2.0), ("c", 81.0)]
    assert vectors.knn_l2(q, collection(spark, []), 3, width=2).count() == 0
    with pytest.raises(vectors.WidthMismatch):
        vectors.knn_l2(spark.createDataFrame([(0, [1.0, 0.0, 0.0])], "query_id bigint, embedding array<float>"),
                       coll, 3, width=2)


def test_query_blocks_are_released_in_turn(spark, monkeypatch):
    events = []
    send, release = SparkContext.broadcast, Broadcast.destroy
    monkeypatch.setattr(SparkContext, "broadcast", lambda *given: events.append("send") or send(*given))
    monkeypatch.setattr(Broadcast, "destroy", lambda *given: events.append("release") or release(*given))
    monkeypatch.setattr(vectors, "QUERY_BLOCK_ROWS", 5)
    points = [[float(i), 0.0] for i in range(20)]
    q = spark.createDataFrame(list(enumerate(points)), "query_id long, embedding array<float>")
    coll = spark.createDataFrame([(f"d{i:02}", "", point) for i, point in enumerate(points)], vectors.COLLECTION_SCHEMA)
    nearest = vectors.knn_l2(q, coll, 1, width=2).collect()
    assert sorted((r.query_id, r.doc_id) for r in nearest) == [(i, f"d{i:02}") for i in range(20)]
    assert events[:2] == ["send", "release"] and events == events[:2] * (len(events) // 2) and len(events) > 2


def test_knn_matches_numpy(spark, sf001):
    import numpy as np
    import pandas as pd
    v = pd.read_parquet(f"{sf001}/schema_vectors.parquet")
    q = pd.read_parquet(f"{sf001}/questions.parquet").dropna(subset=["embedding"])
    coll = spark.read.parquet(f"{sf001}/schema_vectors.parquet")
    queries = spark.read.parquet(f"{sf001}/questions.parquet").filter("embedding is not null").selectExpr(
        "question_id as query_id", "embedding")
    got = {}
    for r in vectors.knn_l2(queries, coll, 5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["doc_id"]))
    mat = np.stack(v["embedding"].to_numpy()).astype(np.float64)
    for _, row in q.iterrows():
        d = ((mat - np.asarray(row["embedding"], dtype=np.float64)) ** 2).sum(axis=1)
        order = sorted(zip(d.tolist(), v["doc_id"].tolist()))[:5]
        assert [doc for _, doc in order] == [doc for _, doc in sorted(got[row["question_id"]])]


def test_approx_recall(spark, sf001):
    coll = spark.read.parquet(f"{sf001}/schema_vectors.parquet")
    queries = spark.read.parquet(f"{sf001}/questions.parquet").filter("embedding is not null").selectExpr(
        "question_id as query_id", "embedding")
    exact = {(r["query_id"], r["doc_id"]) for r in vectors.knn_l2(queries, coll, 10).collect()}
    approx = vectors.knn_l2_approx(queries, coll, 10).collect()
    found = {(r["query_id"], r["doc_id"]) for r in approx}
    assert len(exact & found) >= 0.9 * len(exact)
    assert len(approx) == len(exact)


def test_save_load(spark, scratch):
    coll = collection(spark, [("a", "x", [0.1, 0.2]), ("b", "y", [0.3, 0.4])])
    with pytest.raises(vectors.CollectionNotFound):
        vectors.load_collection(spark, scratch, "nothing")
    vectors.save_collection(spark, scratch, "c", coll, "m", 2)
    vectors.save_collection(spark, scratch, "c", coll.limit(1), "m", 2)
    assert vectors.load_collection(spark, scratch, "c", width=2).count() == 1
    with pytest.raises(vectors.WidthMismatch):
        vectors.load_collection(spark, scratch, "c", width=3)


def test_block_scoring_in_chunks_matches_one_pass():
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(3)
    # Made-up random vectors for the test, with exact duplicates to exercise ties.
    vecs = rng.normal(size=(50, 4)).astype(np.float32)
    vecs[10] = vecs[3]
    block = pd.DataFrame({"doc_id": [f"d{i:02d}" for i in range(50)], "embedding": list(vecs)})
    queries = pd.DataFrame({"query_id": [1, 2], "q_embedding": [vecs[3], rng.normal(size=4).astype(np.float32)]})
    one = vectors._block_top_k(5, chunk_rows=1000)(queries, block)
    chunked = vectors._block_top_k(5, chunk_rows=7)(queries, block)
    assert one.values.tolist() == chunked.values.tolist()
    assert one[one.query_id == 1].doc_id.tolist()[:2] == ["d03", "d10"]

