"""Byte-level BPE over whole texts, by the ranks of a tiktoken vocabulary file.

Each piece of a text (a match of the split pattern) starts as single bytes.  A
segment tree over its byte positions holds, for every live token, the rank of the
merge with its right neighbour; the root is the leftmost minimum.  A merge changes
three leaves and their ancestors, so a piece of n bytes takes O(n log n) steps.
Many pieces are encoded side by side: their trees are the rows of one NumPy array.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.llm.text_rows import add_columns

#: The vocabulary's split pattern; words come first, being the most frequent pieces.
SPLIT_PATTERN = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a worker remembers before it starts over.
REMEMBERED_PIECES = 300_000
#: Bytes of padded pieces encoded side by side.
SIDE_BY_SIDE = 1 << 19
NONE = np.iinfo(np.int64).max


class BytePairs:
    """A rank file's tokens, its merges as sorted pairs, and recently encoded pieces."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], "i8")
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = (np.array(column, "i8") for column in zip(*pairs))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of neighbours; NONE where there is no such merge or neighbour."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], NONE)

    def encode_pieces(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids (packed as little-endian unsigned 32-bit) of pieces of at most ``width`` bytes.

        ``width`` is a power of two.  Leaves hold rank * width + position, so that the
        smallest key of a tree is its leftmost minimum rank.  Arrays are flat: a row
        has ``width`` + 1 cells for its tokens, the last of which stands for "no
        neighbour", and 2 * ``width`` cells for its tree.
        """
        count, cells = len(pieces), width + 1
        joined = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), "u1").reshape(-1, width)
        lengths = np.array([len(piece) for piece in pieces])
        live = np.arange(width) < lengths[:, None]
        ids = np.full((count, cells), -1, "i8")
        ids[:, :width][live] = self.byte_ids[joined[live]]
        after = np.tile(np.arange(1, width + 2), (count, 1))
        after[np.arange(count), lengths - 1] = width
        before = np.tile(np.arange(-1, width), (count, 1))
        before[:, 0] = width
        tree = np.full((count, 2 * width), NONE, "i8")
        ranks = np.full((count, width), NONE, "i8")
        paired = np.arange(1, width + 1) < lengths[:, None]
        ranks[paired] = self.rank(ids[:, :width][paired], ids[:, 1:][paired])
        tree[:, width:] = np.where(ranks == NONE, NONE, ranks * width + np.arange(width))
        size = width
        while size > 1:
            tree[:, size // 2:size] = np.minimum(tree[:, size:2 * size:2], tree[:, size + 1:2 * size:2])
            size //= 2
        ids, after, before, tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        rows = np.flatnonzero(tree[1::2 * width] != NONE)
        while rows.size:
            row, root = rows * cells, rows * (2 * width)
            best = tree[root + 1]
            rank, at = best // width, best % width
            gone = after[row + at]
            right, left = after[row + gone], before[row + at]
            ids[row + at], ids[row + gone] = rank, -1
            after[row + at], before[row + right] = right, at
            merges = self.rank(np.concatenate([ids[row + left], rank]), np.concatenate([rank, ids[row + right]]))
            places = np.concatenate([left, at])
            merges = np.where((merges == NONE) | (places == width), NONE, merges * width + places)
            nodes = np.concatenate([np.where(left == width, gone, left), at, gone]) + width
            root = np.tile(root, 3)
            tree[root + nodes] = np.concatenate([merges, np.full(rows.size, NONE)])
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                children = root + 2 * nodes
                tree[root + nodes] = np.minimum(tree[children], tree[children + 1])
            rows = rows[tree[rows * (2 * width) + 1] != NONE]
        flat = ids.reshape(count, cells)
        packed = flat[flat >= 0].astype("<u4").tobytes()
        ends = (4 * np.cumsum((flat >= 0).sum(1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces, those of like length side by side."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            by_width.setdefault(max(2, 1 << (len(piece.encode()) - 1).bit_length()), []).append(piece)
        for width, group in by_width.items():
            step = max(1, SIDE_BY_SIDE // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.known.update(zip(part, self.encode_pieces([piece.encode() for piece in part], width)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text."""
        split = [self.split(text or "") for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(ranks_path: str) -> BytePairs:
    """One vocabulary per worker and file."""
    return BytePairs(ranks_path)


def encode_texts(documents: DataFrame, ranks_path: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``token_ids``: each whole text's ids as packed little-endian u32.

    A null or empty text has no tokens (an empty value, not null).  Rows are
    encoded one by one, so repeated rows and ties need no rule.  ``ranks_path``
    must be readable on every machine.
    """
    return add_columns(documents, keep, ["text"], "token_ids binary",
                       lambda texts: ((ids,) for ids in byte_pairs(ranks_path).encode(texts)))


def decode_ids(encoded: DataFrame, ranks_path: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``decoded``: the UTF-8 bytes of each row's ``token_ids``."""
    return add_columns(encoded, keep, ["token_ids"], "decoded binary",
                       lambda rows: ((byte_pairs(ranks_path).decode(ids),) for ids in rows))


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of ids and of decoded bytes, per document."""
    encoded = encode_texts(documents, ranks_path, ["doc_id"])
    decoded = decode_ids(encoded, ranks_path, ["doc_id", "token_ids"])
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
