"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, credentials, personal data and chat turns here are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from loadstar.llm import (boilerplate, byte_bpe, chat, decontamination, licenses, near_duplicates, permutation_index,
                          pseudonyms, quality, secret_scan)
from loadstar.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def documents(spark, texts):
    """Documents numbered from 0, on three sites in turn."""
    return spark.createDataFrame([(i, text, "en", f"site{i % 3}", len(text or "")) for i, text in enumerate(texts)], DOCUMENTS)


def test_licence_places_and_expressions(spark):
    texts = ["Used under the MIT license. CC-BY-NC cc by nc", "SPDX-License-Identifier: (MIT OR GPL-3.0) AND Apache-2.0",
             "SPDX-License-Identifier: (MIT", None, "", "x " * 50_000 + "Apache License, Version 2.0"]
    rows = [tuple(r)[1:] for r in licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert rows == [
        (11, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit", 0.2), (12, 0, None, None, "", "apache-2,gpl-3,mit", 0.9),
        (4, 0, None, None, "", "unreadable-expression", 0.0), (0, 0, None, None, "", "", 0.0), (0, 0, None, None, "", "", 0.0),
        (50_005, 1, 50_000, 50_000, "apache-2", "apache-2", 0.9)]
    assert licenses.parse("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]


def test_licences_in_running_text():
    def labels_and_score(text):
        return licenses.scan(text)[-2:]

    tag = "SPDX-License-Identifier: "
    assert labels_and_score(f"{tag}MIT Copyright 2024 Foo") == ("mit", 0.9)
    assert labels_and_score(f"{tag}(MIT OR GPL-2.0) AND Apache-2.0 (c) Foo") == ("apache-2,gpl-2,mit", 0.9)
    assert labels_and_score(f"{tag}(MIT Copyright 2024") == ("unreadable-expression", 0.0)
    header = "the GNU General Public License as published by the Free Software Foundation; either version 2"
    assert labels_and_score(header) == ("gpl", 0.4)
    assert labels_and_score("GNU General Public License, version 3") == ("gpl-3", 0.4)


def test_licences_that_look_alike():
    def labels_and_score(text):
        return licenses.scan(text)[-2:]

    tag = "SPDX-License-Identifier: "
    assert labels_and_score("Creative Commons Attribution-NonCommercial 4.0") == ("cc-by-nc", 0.2)
    assert labels_and_score("Creative Commons Attribution 4.0") == ("cc-by", 0.9)
    assert labels_and_score(f"{tag}CC-BY-ND-4.0") == ("cc-by-nd", 0.3)
    assert labels_and_score(f"{tag}MITNFA") == ("mitnfa", 0.1) and labels_and_score(f"{tag}MIT-0") == ("mit", 0.9)
    assert labels_and_score(f"{tag}Apache-2.0 and the rest") == ("apache-2", 0.9)


def test_boilerplate_goes_where_a_page_has_more_to_say(spark):
    own = "a long line that only this page has, with much more to say than the others"
    rows = [(i, f"{own} {i}\nshared line\n\nend {i}", "en", f"site{i % 12}", 0) for i in range(24)]
    rows += [(30, "shared line", "en", "site1", 0), (31, None, "en", None, 0), (32, "", None, "site2", 0), rows[0]]
    cut = boilerplate.remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS), min_sites=10)
    got = sorted((r.doc_id, r.text, r.n_removed) for r in cut.where("text is not null").collect())
    expected = [(0, rows[0][1], 0)] + [(i, f"{own} {i}\n\nend {i}", 1) for i in range(1, 24)] + [
        (30, "shared line", 0), (32, "", 0)]
    assert got == sorted(expected + expected[:1])
    few = boilerplate.remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS), min_sites=13)
    assert few.where("n_removed > 0").count() == 0


def test_boilerplate_goes_from_short_pages_too(spark):
    passage = " ".join(WORDS[:60])
    rows = [(i, f"own {i}\n{passage}\n ", "en", f"site{i}", 0) for i in range(12)] + [(20, f"{passage}\n\n", "en", "site1", 0)]
    cut = boilerplate.remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in cut) == [(i, f"own {i}\n ", 1) if i else (
        0, rows[0][1], 0) for i in range(12)] + [(20, f"{passage}\n\n", 0)]


def test_boilerplate_goes_from_repeated_rows(spark):
    rows = [(i, f"a line that only this page has {i}\na line of many", "en", f"site{i}", 0) for i in range(12)]
    rows += rows[:1] * 3 + [(None, "a line that no other page has\na line of many", "en", "site1", 0)] * 5
    cut = boilerplate.remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(cut) == 20 and all(r.n_removed == (r.doc_id != 0) == ("many" not in r.text) for r in cut)


def test_an_article_on_many_sites_survives_once(spark):
    article = [" ".join(WORDS[i:i + 20]) for i in range(0, 200, 20)]
    rows = [(i, "\n".join([f"page {i}", *article]), "en", f"site{i}", 0) for i in range(3, 15)] + [
        (None, "\n".join(["no number", *article]), "en", "site40", 0)]
    cut = {r.doc_id: r.text for r in boilerplate.remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert cut == {3: rows[0][1], None: "no number"} | {i: f"page {i}" for i in range(4, 15)}


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(3)
    texts = ["", None, "one two", "one two", "ONE two"]
    for _ in range(25):
        base = random.choices(WORDS, k=random.randint(5, 150))
        texts.append(" ".join(base))
        for _ in range(random.randint(0, 12)):
            texts.append(" ".join(random.choice(WORDS) if random.random() < 0.04 else word for word in base))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    rows = near_duplicates.near_duplicates(documents(spark, texts), words=4).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(sets[i]), smallest[i], smallest[i] == i) for i in range(len(texts))]


def test_long_texts_are_compared_in_smaller_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 2000)
    test_near_duplicates_equal_all_pairs(spark)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", 3)
    test_near_duplicates_equal_all_pairs(spark)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select((F.col("id") * 7 % 41).alias("a"), ((F.col("id") + 1) * 7 % 41).alias("b"))
    rows = connected_components(links.union(spark.createDataFrame([(100, 101), (101, 101)], "a long, b long"))).collect()
    assert {(r.node, r.component) for r in rows} == {(i, 1) for i in range(1, 41)} | {(100, 100), (101, 100)}


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels.where("quality = 1")), ["doc_id"]).join(labels, "doc_id")
    fold = scored.where(quality.held_out(F.col("doc_id"))).collect()
    assert len(fold) > 50 and np.mean([r.predicted == r.quality for r in fold]) > 0.95
    nothing = quality.train_quality_model(docs.limit(0), labels.limit(0))
    assert quality.score_quality(documents(spark, [None, ""]), nothing, ["doc_id"]).where("predicted = 1").count() == 2


def test_quality_learns_from_rare_labels(spark):
    random.seed(10)
    texts = [" ".join(random.choices(WORDS, k=40)).capitalize() + "." if i % 2 else
             " ".join(random.choices(["$$", "!!!", "BUY", "#1", "=>"], k=40)) for i in range(4000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    docs = documents(spark, texts)
    # A sample of all documents this small seldom holds a labelled one.
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels, sample_rows=100), ["doc_id"])
    # So few labels don't tell the share of good texts well, but they do tell good from bad.
    bad, good = (scored.where(f"doc_id % 2 = {label}").agg(F.max("score"), F.min("score")).first() for label in (0, 1))
    assert bad[0] < good[1]


def test_vector_search_reads_few_postings():
    vectors = np.random.default_rng(2).normal(size=(3000, 16))
    pivots = permutation_index.Pivots(vectors[:permutation_index.PIVOTS], 0)
    ranked = pivots.ranked(vectors)
    files = permutation_index.post(ranked, len(pivots.vectors))
    assert len(files.rows) == ranked.size
    read = np.diff(files.start)[ranked[::30]].sum(1)
    assert read.mean() < 0.2 * ranked.size
    order = ranked[7].tolist()
    closeness = [sum(len(order) - max(place, order.index(pivot)) for place, pivot in enumerate(other) if pivot in order)
                 for other in ranked[:50].tolist()]
    assert files.closeness(ranked[7], len(vectors))[:50].tolist() == closeness


def test_vector_search_sends_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "QUERY_BLOCK", 8)
    vectors = np.random.default_rng(3).normal(size=(60, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(table, table.union(table), 59).collect()
    assert len({(r.query_id, r.vec_id) for r in found}) == len(found) == 60 * 59


def test_vector_search_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).round(3)
    vectors[5:30] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found = permutation_index.nearest_neighbours(table, table.where("vec_id % 100 = 4"), 10).collect()
    hits = 0
    for query in range(4, 1500, 100):
        distance = permutation_index.distances(vectors, vectors[query])
        distance[query] = np.inf
        expected = np.lexsort((np.arange(1500), distance))[:10].tolist()
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        assert len(got) == 10
        hits += len(set(got) & set(expected))
        if query == 4:
            assert got == list(range(5, 15))
    assert hits >= 0.9 * 150
    few = table.where("vec_id < 3 or vec_id >= 2000")
    assert permutation_index.nearest_neighbours(few, few.where("vec_id = 0"), 10).count() == 2
    assert permutation_index.nearest_neighbours(few.limit(0), few.limit(0), 10).count() == 0


def test_block_max_wand_equals_full_scores(monkeypatch):
    random.seed(4)
    monkeypatch.setattr(decontamination, "POSTINGS_BLOCK", 3)
    index = decontamination.ItemIndex([(i, " ".join(random.choices(WORDS[:80], k=12))) for i in range(60)])
    for threshold in (0.2, 0.4, 0.7):
        monkeypatch.setattr(decontamination, "THRESHOLD", threshold)
        for _ in range(40):
            words = [word.encode() for word in random.choices(WORDS[:90], k=30)]
            scores = np.zeros(60)
            for term in {index.terms[word] for word in words if word in index.terms}:
                part = slice(index.start[term], index.start[term + 1])
                scores[index.item[part]] += index.weight[part]
            assert sorted(index.retrieve(words)) == np.flatnonzero(scores >= threshold - 1e-9).tolist()


def test_one_changed_word_hides_no_leak():
    random.seed(12)
    for length in (5, 10, 20, 28, 60):
        question, answer = (random.sample(WORDS, k=size) for size in (length, 3))
        index = decontamination.ItemIndex([(7, f"{' '.join(question)}?\n{' '.join(answer)}."), (8, "some other item of words")])
        noise = " ".join(random.choices(WORDS, k=300))
        for changed in ([], ["changed"], ["two", "words"]):
            middle = length // 2
            said = " ".join(question[:middle] + changed + question[middle + len(changed):])
            leaks = len(changed) <= length / 5
            assert index.leaked(f"{noise} {said} {' '.join(answer)} {noise}") == [7] * leaks
        assert index.leaked(f"{noise} {' '.join(question)} {noise}") == []
    assert decontamination.fewest_changes(list("abcdef"), list("xxabdexf")) == 2
    assert decontamination.fewest_changes(list("ab"), []) == 2


def test_leaks_need_question_and_answer(spark):
    random.seed(5)
    question, answer, other = (" ".join(random.choices(WORDS, k=20)) for _ in range(3))
    benchmark = spark.createDataFrame([(7, f"{question}?\n{answer}."), (8, None), (9, "")], "item_id long, text string")
    noise = " ".join(random.choices(WORDS, k=500))
    texts = [f"{noise} {question.upper()} {answer} {noise}", f"{noise} {question} {other}", None, "", noise]
    rows = decontamination.find_leaks(documents(spark, texts), benchmark, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.leaked_items for r in rows] == [[7], [], [], [], []]
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0), ["doc_id"]).count() == 5


def test_chat_round_trip_and_mask(spark):
    random.seed(6)
    pieces = ["### ", "</turn>", "\\", " ", "\n", "é", "😀", "日", "#", "<", "word", "!", "<|endoftext|>"]
    rows, expected = [], {}
    for conversation in range(60):
        turns = [(random.choice(["user", "assistant"]), "".join(random.choices(pieces, k=random.randint(0, 9)))) for _ in range(4)]
        rows += [(conversation, i, role, text or None) for i, (role, text) in enumerate(turns)]
        expected[conversation] = (turns, "".join(text for role, text in turns if role == "assistant"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").orderBy(F.rand(1))
    for row in chat.format_conversations(table, tokenizer_file("byte_bpe_50k.json")).collect():
        turns, trained = expected[row.conv_id]
        assert chat.read_turns(row.formatted) == turns
        assert chat.unescaped(chat.masked_text(row.formatted, row.loss_from, row.loss_to)) == trained


def test_secret_positions_equal_regular_expressions(spark):
    random.seed(7)
    pieces = ["password", "Token", "api_key", "=", ":", " ", '"', "AKIA", "ABCD1234", "deadbeef0123", "é", "😀", ".", "\n",
              "0123456789abcdef01234567"]
    texts = ["".join(random.choices(pieces, k=random.randint(0, 20))) for _ in range(400)] + [None, ""]
    shapes = [("assign", re.compile(secret_scan.ASSIGN.replace("(?i)", ""), re.I | re.A), 6, 2),
              ("access", re.compile("AKIA[A-Z0-9]+"), 20, 0), ("hex", re.compile("[0-9a-f]+"), 24, 0)]
    for row in secret_scan.find_secrets(documents(spark, texts)).collect():
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, least, group) in enumerate(shapes)
                       for m in pattern.finditer(texts[row.doc_id] or "") if len(m[group]) >= least)
        assert [tuple(span) for span in row.known] == spans


def test_random_strings_stand_out_from_names(spark):
    random.seed(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [f"see user-guide-section-12-of-the-manual {''.join(random.choices(letters, k=40))}" for _ in range(200)]
    rows = secret_scan.find_secrets(documents(spark, texts)).collect()
    starts = [span.start for row in rows for span in row.spans]
    assert set(starts) == {40} and len(starts) > 180


def test_copies_hide_no_random_strings(spark):
    random.seed(8)
    strings = ["".join(random.choices("0123456789ABCDEF", k=40)) for _ in range(200)]
    scanned = documents(spark, strings).select("doc_id", F.explode(secret_scan.tested_runs(F.col("text"), F.array().cast(
        "array<struct<start:int,end:int>>"))).alias("run"))
    copied = strings[scanned.where("run.chance between 0.4 and 0.49").orderBy("doc_id").first().doc_id]
    rows = secret_scan.find_secrets(documents(spark, strings + [copied] * 1000)).where("doc_id < 200").collect()
    assert sum(bool(row.spans) for row in rows) >= 190
    assert secret_scan.find_secrets(documents(spark, [copied])).first().spans


def test_random_letters_stand_out_from_long_words(spark):
    random.seed(11)
    lower = "abcdefghijklmnopqrstuvwxyz"
    keys = ["".join(random.choices(alphabet, k=length)) for alphabet, length in (
        (lower + lower.upper(), 24), (lower + lower.upper(), 40), (lower, 40), (lower.upper(), 24)) for _ in range(60)]
    parts = ["inter", "nation", "al", "counter", "revolution", "ary", "tele", "communication", "s", "under", "standing", "ness"]
    words = ["".join(random.choices(parts, k=5)) for _ in range(400)]
    words = [word for word in words if 20 <= len(word) < 32]
    rows = secret_scan.find_secrets(documents(spark, keys + words)).collect()
    found = [bool(row.spans) for row in sorted(rows, key=lambda row: row.doc_id)]
    assert min(sum(found[i:i + 60]) for i in range(0, 240, 60)) >= 50
    assert sum(found[240:]) <= 0.05 * len(words)


def test_pseudonyms_keep_format_and_links():
    key = b"test"
    assert sorted(pseudonyms.permute(i, 1000, key) for i in range(1000)) == list(range(1000))
    text = "mail ann.b7@host.example, call +1 (528) 555-3435, card 4111 1111 1111 1111, born 2001-02-03, from 10.1.2.3"
    changed, replaced = pseudonyms.pseudonymise(text, key)
    assert replaced == 5 and pseudonyms.pseudonymise(text, key) == (changed, 5)
    assert re.sub("[0-9]", "0", re.sub("[a-z]+[.][a-z][0-9]@", "@", changed))[:60] == re.sub(
        "[0-9]", "0", text.replace("ann.b7@", "@"))[:60]
    card = re.search(r"card ([\d ]+),", changed)[1].replace(" ", "")
    assert pseudonyms.check_digit(card[:-1]) == card[-1] and card != "4111111111111111"
    for same in (None, "", "card 4111 1111 1111 1112, 2001-02-30, 999.1.1.1, version 1.2"):
        assert pseudonyms.pseudonymise(same, key) == (same, 0)


def test_pseudonyms_of_other_numbers():
    key = b"a key for the test"

    def changed(text):
        return pseudonyms.pseudonymise(text, key)[0]

    spaced, plain = changed("to GB82 WEST 1234 5698 7654 32 now"), changed("GB82WEST12345698765432")
    assert spaced.replace(" ", "") == f"to{plain}now" and plain != "GB82WEST12345698765432" and plain[4:8] == "WEST"
    assert pseudonyms.account_check(plain[:2], plain[4:]) == plain[2:4]
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", changed("123-45-6789")) and changed("123-45-6789") != "123-45-6789"
    month, number, year = re.fullmatch(r"born (\w+) (\d+), (\d{4})\.", changed("born March 3, 1980.")).groups()
    assert changed("1980-03-03") == f"{year}-{pseudonyms.MONTHS.index(month):02}-{int(number):02}"
    assert changed("2001:db8::ff00:42:8329") != "2001:db8::ff00:42:8329" and ":" in changed("2001:db8::ff00:42:8329")
    for same in ("000-12-3456", "GB83 WEST 1234 5698 7654 32", "version 4.10.2.1", "at 12:30:45", "std::vector", "May 40, 2001"):
        assert changed(same) == same
    numbers = [n for n in range(1000000, 1200000, 7919) if pseudonyms.valid_ssn(n)]
    assert len({pseudonyms.walk(n, 10 ** 9, key, pseudonyms.valid_ssn) for n in numbers}) == len(numbers)


def test_pseudonyms_in_common_forms():
    key = b"test"

    def changed(text):
        return pseudonyms.pseudonymise(text, key)[0]

    card = changed("4111 1111 1111 1111")
    for before, after in (("", " 12/27"), ("", " 123"), ("12 ", ""), ("12 34 56 ", " 123")):
        assert changed(f"{before}4111 1111 1111 1111{after}") == f"{before}{card}{after}"
    assert changed("4111111111111111 123") == card.replace(" ", "") + " 123"
    phone = changed("+1 (407) 555-7710")
    assert phone != "+1 (407) 555-7710" and changed("+1 (407) 555-7710 2021") == phone + " 2021"
    assert changed("call (407) 555-7710.") == f"call {phone[3:]}."
    assert changed("1-407-555-7710") == "1-" + re.sub("[()]", "", phone[3:]).replace(" ", "-")
    assert changed("030 1234567") == "0" + changed("+49 30 1234567")[4:] != "030 1234567"
    day = changed("1980-02-03")
    assert day != "1980-02-03" and changed("1980-02-03T00:00:00Z") == day + "T00:00:00Z"
    year, month, date = day.split("-")
    assert changed("2/3/1980") == f"{int(month)}/{int(date)}/{year}" and changed("03.02.1980") == f"{date}.{month}.{year}"


def test_tokens_equal_the_reference_encoder(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(9)
    texts = ["".join(random.choices("abcdefgh iné中😀'\n\t 12!?", k=300)) for _ in range(60)] + ["a" * 5000, "", None, " \n \n"]
    encoded = byte_bpe.encode_texts(documents(spark, texts), path, ["doc_id"])
    for row in byte_bpe.decode_ids(encoded, path, ["doc_id", "token_ids"]).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoder.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


@pytest.mark.parametrize("operator", [
    licenses.scan_licenses, boilerplate.remove_boilerplate, near_duplicates.near_duplicates, secret_scan.find_secrets,
    lambda docs: pseudonyms.replace_personal_data(docs, b"k", ["doc_id"])])
def test_empty_tables_and_clashing_columns(spark, operator):
    docs = documents(spark, ["some text", None]).withColumns(
        {name: F.lit("x") for name in ("component_id", "kept", "score", "n_removed", "spans", "node", "a", "b")})
    assert operator(docs.limit(0)).count() == 0
    assert operator(docs).count() == 2
