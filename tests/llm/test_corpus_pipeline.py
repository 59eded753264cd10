"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import DOCUMENTS, tokenizer_file

WORDS = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu", "ha", "le", "mi", "no", "pu") for b in ("ran", "sel", "tin", "vor", "wul", "xa", "y", "zon")]
MENU = "home about contact and all the rest of the menu"


def prose(rng, words=60):
    return " ".join(" ".join(rng.choices(WORDS, k=10)).capitalize() + "." for _ in range(words // 10))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and the documents by the fate that awaits them."""
    rng = random.Random(8)
    texts = {i: prose(rng) for i in range(600)}
    fate = {"junk": range(600, 700), "menu": range(100, 120), "copies": [200, 701, 702, 703], "leaks": [300, 301]}
    texts |= {i: " ".join(rng.choices(["$$", "!!!", "BUY", "#1", "=>"], k=40)) for i in fate["junk"]}
    for i in fate["menu"]:
        texts[i] += f"\n{MENU}"
    texts |= {701: texts[200], 702: texts[200].replace(". ", ".\n"), 703: texts[200] + " More."}
    item = f"{prose(rng, 20)}\n{prose(rng, 10)}"
    for i in fate["leaks"]:
        texts[i] += " " + item.replace("\n", " ")
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", f"site{i % 30}", len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows + rows[:1], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 600), 0) for i in range(700) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, fate


def test_each_stage_keeps_and_drops_what_it_should(spark, corpus):
    tokenizer_file("")
    folder, texts, fate = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept[name] = {row.doc_id: row for row in docs.collect()}
    clean = set(kept["quality"])
    assert clean == set(kept["line_dedup"]) and not clean & set(fate["junk"]) and len(clean) > 0.99 * (len(texts) - 100)
    with_menu = [i for i in fate["menu"] if MENU in kept["line_dedup"][i].text]
    assert with_menu == [100] and all(row.n_chars == len(row.text) for row in kept["line_dedup"].values())
    assert set(fate["copies"]) <= clean and set(kept["near_dedup"]) == clean - {701, 702, 703}
    assert set(kept["decontamination"]) == clean - {701, 702, 703} - set(fate["leaks"])
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in tokens) == sorted(kept["decontamination"])
    assert all(row.exact and row.n_tokens == len(row.token_ids) // 4 > 0 for row in tokens)
