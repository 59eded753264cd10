"""Near-duplicate documents: MinHash with tensored banding, confirmed on full shingle sets.

Classic banding with L tables of four minhashes computes 4 * L minhashes per text.
Here two small collections of ``BANDS`` minhash pairs each are computed, and table
(i, j) has the key (pair i of the first collection, pair j of the second): 144 tables
from 48 minhashes.  Texts are shuffled by the first half of the key only, 12 rows per
text; the second half is matched inside the group.

Candidates never leave a task as pairs.  Each group passes on, per text, one link to
a text of its family (texts connected by candidate pairs).  Families are then
compared on full shingle sets, and again one link per text and block leaves the task.
Groups larger than a block are cut into blocks that meet pairwise in separate tasks,
so neither a hot bucket nor a huge family gathers in one place, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstar.llm.components import connected_components
from loadstar.llm.text_rows import add_columns, arrow_schema

#: Minhash pairs in each of the two collections.  A pair of texts of similarity 0.8 misses
#: all tables with probability 2 * (1 - 0.8 ** 2) ** 12 = 1e-5, a more similar one more rarely.
BANDS = 12
MINHASHES = 4 * BANDS
#: Of 48 minhashes, as many must agree; at similarity 0.8 fewer do with probability 2e-6.
AGREEING = 25
#: Members of a bucket or family that one task compares with as many others.
BUCKET_BLOCK = 1024
FAMILY_BLOCK = 256
#: Bytes of minhashes or shingles in a block, on average.
BLOCK_BYTES = 32 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


FACTORS = mixed(np.arange(1, MINHASHES + 1, dtype="u8") * MIX) | np.uint64(1)
OFFSETS = mixed(FACTORS)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``words`` words.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), "u8", len(found))
    length = min(words, len(hashes))
    shingles = np.full(len(hashes) - length + 1, length, "u8")
    for i in range(length):
        shingles = mixed(shingles * MIX + hashes[i:len(hashes) - length + 1 + i])
    return np.unique(shingles)


def minhashes(shingles: np.ndarray) -> bytes:
    """``MINHASHES`` 32-bit minima of the set under different hash functions."""
    parts = (shingles[i:i + 8192, None] for i in range(0, len(shingles), 8192))
    return np.min([(part * FACTORS + OFFSETS >> np.uint64(32)).min(0) for part in parts], 0).astype("<u4").tobytes()


def describe(text: str | None, words: int) -> tuple[int, bytes | None, bytes | None]:
    """Set size, a 128-bit name of the set, and its minhashes (nulls for an empty set)."""
    shingles = shingle_set(text, words)
    if not len(shingles):
        return 0, None, None
    return len(shingles), xxhash.xxh128_digest(shingles.tobytes()), minhashes(shingles)


def in_block_pairs(members: DataFrame, group: str, value: str, block: int) -> DataFrame:
    """Deal the members of each group of two or more to tasks in which all its pairs meet.

    Adds ``_deal``: its group and a pair of blocks.  A group of at most ``block`` members
    with ``BLOCK_BYTES`` of values is one block; a larger one is cut by a hash of the
    member, and each member goes along to every pair that its block is part of.
    """
    blocks = F.ceil(F.greatest(F.count("*") / block, F.sum(F.octet_length(value)) / BLOCK_BYTES)).cast("int")
    cut = members.join(members.groupBy(group).agg(F.count("*").alias("_n"), blocks.alias("_blocks")).where("_n > 1"), group)
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    dealt = cut.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).where(
        "_blocks = 1 or _own != _other")
    return dealt.withColumn("_deal", F.concat_ws(
        ":", F.col(group).cast("string"), F.least("_own", "_other"), F.greatest("_own", "_other"))).drop(
        "_n", "_blocks", "_own", "_other")


def links_within(dealt: DataFrame, value: str, linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """(a, b) links that connect the members of each deal as ``linked`` finds them similar.

    ``linked`` gets the members' values and returns their similarity as a square
    boolean array.  Members of a deal follow one another in a sorted partition.
    """
    rows = dealt.select("_deal", "node", value).repartition("_deal").sortWithinPartitions("_deal")
    schema = arrow_schema(rows, [], "a long, b long")

    def flush(nodes: list[int], values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(nodes) < 2:
            return np.empty(0, "i8"), np.empty(0, "i8")
        order = np.argsort(nodes, kind="stable")
        ids = np.array(nodes, "i8")[order]
        similar = linked([values[i] for i in order]) | np.eye(len(ids), dtype=bool)
        labels = np.arange(len(ids))
        while True:
            least = np.where(similar, labels, len(ids)).min(1)
            if (least == labels).all():
                return ids[labels != np.arange(len(ids))], ids[labels[labels != np.arange(len(ids))]]
            labels = least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deal, nodes, values = None, [], []
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def batch() -> pa.RecordBatch:
            columns = [np.concatenate([pair[i] for pair in found]) for i in (0, 1)]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=schema)

        for part in batches:
            for name, node, item in zip(*(part.column(i).to_pylist() for i in range(3))):
                if name != deal:
                    found.append(flush(nodes, values))
                    deal, nodes, values = name, [], []
                nodes.append(node)
                values.append(item)
            if found:
                yield batch()
        found.append(flush(nodes, values))
        yield batch()

    return rows.mapInArrow(run, StructType.fromDDL("a long, b long"))


def candidates(signatures: list[bytes]) -> np.ndarray:
    """Which members of a first-half bucket share a table and agree in enough minhashes."""
    values = np.frombuffer(b"".join(signatures), "<u4").reshape(len(signatures), MINHASHES).T
    agreeing = np.zeros((len(signatures),) * 2, "u1")
    table = np.zeros(agreeing.shape, bool)
    for i in range(0, MINHASHES, 2):
        first, second = (row[:, None] == row for row in values[i:i + 2])
        agreeing += first
        agreeing += second
        if i >= MINHASHES // 2:
            table |= first & second
    return table & (agreeing >= AGREEING)


def similar_sets(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    """Which sets have an intersection of at least ``percent`` per cent of their union."""

    def linked(packed: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(item, "u8") for item in packed]
        sizes = np.array([len(item) for item in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        owner, (_, column) = owner[shared], np.unique(column[shared], return_inverse=True)
        common = np.zeros((len(sets),) * 2, "f4")
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            low, high = np.searchsorted(column, [start, start + 4096])
            present = np.zeros((len(sets), 4096), "f4")
            present[owner[low:high], column[low:high] - start] = 1
            common += present @ present.T
        return 100 * common >= percent * (sizes[:, None] + sizes - common)

    return linked


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``documents``.

    Texts are linked if 100 * intersection >= percent * union of their shingle sets;
    ``component_id`` is the smallest doc_id reachable over links, and the document
    bearing it is ``kept``.  Texts without words are linked with nothing.  Exact
    copies (equal sets) are represented by their smallest doc_id from the start.
    A row without doc_id never represents others; alone, it has no component and is kept.
    """
    described = add_columns(
        documents.select("doc_id", "text"), ["doc_id"], ["text"], "n_shingles long, _set binary, _minhashes binary",
        lambda texts: (describe(text, words) for text in texts)).checkpoint()
    sets = described.where("_set is not null and doc_id is not null").groupBy("_set").agg(
        F.min("doc_id").alias("node"), F.first("_minhashes").alias("_minhashes")).checkpoint()
    buckets = sets.select("node", "_minhashes", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("_band")).select(
        "node", "_minhashes",
        F.xxhash64("_band", F.substring("_minhashes", F.col("_band") * 8 + 1, F.lit(8))).alias("_bucket"))
    families = connected_components(links_within(
        in_block_pairs(buckets, "_bucket", "_minhashes", BUCKET_BLOCK), "_minhashes", candidates))
    texts = documents.select(F.col("doc_id").alias("node"), "text").join(families, "node")
    members = add_columns(texts, ["node", "component"], ["text"], "_shingles binary",
                          lambda rows: ((shingle_set(text, words).tobytes(),) for text in rows))
    links = links_within(in_block_pairs(members.checkpoint(), "component", "_shingles", FAMILY_BLOCK), "_shingles",
                         similar_sets(percent))
    linked = connected_components(links)
    classes = sets.join(linked, "node", "left").select("_set", F.coalesce("component", "node").alias("component_id"))
    return described.drop("_minhashes").join(classes, "_set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("_set").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
