"""Finds benchmark items inside training texts.

The items form a small BM25 inverted index.  Every passage of every training text is
a query against it, answered by block-max WAND: postings are skipped wherever the
upper bounds of their blocks can't reach the threshold, and every item above the
threshold is retrieved.  A retrieved item counts as leaked if the passage holds both
its question and its answer, word for word or with a few words changed.
"""

from __future__ import annotations

import re
from itertools import repeat
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.llm.licenses import words_of
from loadstar.llm.text_rows import add_columns

#: Share of an item's BM25 weight that a passage must cover to retrieve it.
THRESHOLD = 0.7
#: Words in a shingle, and the share of a part's shingles, or of its words in order, that a passage must hold.
SHINGLE_WORDS = 5
OVERLAP = 0.8
POSTINGS_BLOCK = 64
#: Items indexed and sent to the workers at a time.
INDEXED_ITEMS = 20_000
#: Passages times items up to which their bounds are summed in a plain array.
DENSE_CELLS = 1 << 20
K1, B = 1.2, 0.75


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's words before its last sentence or line, and those of it (the answer).

    An item of one sentence is all question.
    """
    parts = [words for words in map(words_of, re.split(r"(?<=[.?!])\s+|\n", text)) if words]
    if len(parts) < 2:
        return (parts or [[]])[0], []
    return [word for part in parts[:-1] for word in part], parts[-1]


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``SHINGLE_WORDS`` words; all words as one run if there are fewer."""
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


def fewest_changes(part: list[bytes], passage: list[bytes]) -> int:
    """Least number of words to replace, leave out or add for ``part`` to stand somewhere in ``passage``."""
    numbers = {word: i for i, word in enumerate(part)}
    given = np.array([numbers.get(word, -1) for word in passage])
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, "i8")
    for word in part:
        replaced = np.minimum(row[1:] + 1, row[:-1] + (given != numbers[word]))
        # Words added to the part cost one each: a running minimum along the passage.
        row = np.minimum.accumulate(np.concatenate([[row[0] + 1], replaced]) - steps) + steps
    return int(row.min())


class ItemIndex:
    """BM25 postings of items, each item's weights scaled to a sum of 1."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [item for item in sorted(items) if words_of(item[1])]
        texts = [words_of(text) for _, text in self.items]
        self.longest = max(map(len, texts), default=1)
        self.terms = {word: i for i, word in enumerate(sorted(set().union(*texts)))}
        places = sorted((self.terms[word], i, text.count(word)) for i, text in enumerate(texts) for word in set(text))
        term, item, times = np.array(places, "i8").reshape(-1, 3).T
        found_in = np.bincount(term, minlength=len(self.terms))
        lengths = np.array([len(text) for text in texts])
        rarity = np.log1p((len(texts) - found_in + 0.5) / (found_in + 0.5))
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / max(1, lengths.mean() if texts else 1)))
        self.weight = weight / np.bincount(item, weight, len(texts))[item]
        self.item, self.start = item, np.concatenate([[0], np.cumsum(found_in)])
        self.parts = [question_and_answer(text) for _, text in self.items]
        self._bound_blocks()
        self._set_frequent_terms_apart(term, found_in)

    def _bound_blocks(self) -> None:
        """Highest weight of each term, and of each block of its postings."""
        self.highest, self.blocks = [], []
        for a, b in zip(self.start[:-1].tolist(), self.start[1:].tolist()):
            cuts = range(a, b, POSTINGS_BLOCK)
            self.blocks.append([(int(self.item[min(cut + POSTINGS_BLOCK, b) - 1]),
                                 float(self.weight[cut:min(cut + POSTINGS_BLOCK, b)].max())) for cut in cuts])
            self.highest.append(max((bound for _, bound in self.blocks[-1]), default=0.0))

    def _set_frequent_terms_apart(self, term: np.ndarray, found_in: np.ndarray) -> None:
        """Terms in so many items that they alone can't reach the threshold need no look-up at first."""
        for limit in np.unique(found_in):
            frequent = found_in[term] > limit
            self.frequent_share = np.bincount(self.item[frequent], self.weight[frequent], len(self.items))
            if self.frequent_share.max(initial=0) < THRESHOLD / 2:
                self.is_rare = found_in <= limit
                return

    def passages(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Overlapping passages, so wide that any item lies within one, that may reach the threshold.

        Adds up the weights of the rarer terms for each passage and item, repeats
        included, on top of all that frequent terms could give: an upper bound.
        """
        step = self.longest
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), "i8", len(words))
        at = np.flatnonzero(terms >= 0)
        at = at[self.is_rare[terms[at]]]
        first, count = self.start[terms[at]], self.start[terms[at] + 1] - self.start[terms[at]]
        posting = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        passage = np.repeat(at // step, count)
        key = np.concatenate([passage, passage - 1]) * len(self.items) + np.tile(self.item[posting], 2)
        weight = np.tile(self.weight[posting], 2)
        if len(words) // step * len(self.items) < DENSE_CELLS:
            bound = np.bincount(key + len(self.items), weight)
            pairs = np.flatnonzero(bound)
            bound, pairs = bound[pairs], pairs - len(self.items)
        else:
            pairs, inverse = np.unique(key, return_inverse=True)
            bound = np.bincount(inverse, weight, len(pairs))
        bound = bound + self.frequent_share[pairs % len(self.items)]
        numbers = np.unique(pairs[bound >= THRESHOLD - 1e-9] // len(self.items))
        return [(max(0, n * step), (n + 2) * step) for n in numbers.tolist()]

    def retrieve(self, words: list[bytes]) -> list[int]:
        """All items of whose weight the words cover at least ``THRESHOLD`` (block-max WAND)."""
        found = []
        # A cursor: current item, term, place in the postings.
        cursors = [[int(self.item[self.start[t]]), t, int(self.start[t])]
                   for t in {self.terms[word] for word in set(words) if word in self.terms}]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for i, (_, term, _) in enumerate(cursors):
                bound += self.highest[term]
                if bound >= THRESHOLD - 1e-9:
                    pivot = i
                    break
            if pivot is None:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            blocks = [next(block for block in self.blocks[term][(place - self.start[term]) // POSTINGS_BLOCK:]
                           if block[0] >= item) if self.item[self.start[term + 1] - 1] >= item else (item, 0.0)
                      for _, term, place in cursors[:pivot + 1]]
            if sum(bound for _, bound in blocks) < THRESHOLD - 1e-9:
                following = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.items)
                target = max(item + 1, min(following, min(last for last, _ in blocks) + 1))
            else:
                target = item
                if cursors[0][0] == item:
                    if sum(self.weight[place] for _, _, place in cursors[:pivot + 1]) >= THRESHOLD - 1e-9:
                        found.append(item)
                    target = item + 1
            cursors = [moved for cursor in cursors if (moved := self._advance(cursor, target))]
        return found

    def _advance(self, cursor: list[int], target: int) -> list[int] | None:
        """The cursor at its first item from ``target`` on; None past its last."""
        current, term, place = cursor
        if current >= target:
            return cursor
        end = self.start[term + 1]
        place += int(np.searchsorted(self.item[place:end], target))
        return [int(self.item[place]), term, place] if place < end else None

    def leaked(self, text: str | None) -> list[int]:
        """Ids of the items whose question and answer both stand in one passage of the text."""
        words = words_of(text)
        if not words or not self.items:
            return []
        found = set()
        for start, end in self.passages(words):
            passage = words[start:end]
            present = shingles(passage)
            for item in self.retrieve(passage):
                if all(self._overlaps(part, present, passage) for part in self.parts[item]):
                    found.add(self.items[item][0])
        return sorted(found)

    @staticmethod
    def _overlaps(part: list[bytes], present: set[tuple[bytes, ...]], passage: list[bytes]) -> bool:
        """Whether enough of a part stands in the passage: of its shingles, or of its words in order."""
        own = shingles(part)
        if len(part) >= SHINGLE_WORDS and len(own & present) >= OVERLAP * len(own):
            return True
        return fewest_changes(part, passage) <= (1 - OVERLAP) * len(part) + 1e-9


def find_leaks(documents: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``leaked_items``: sorted ids of the items each whole text holds.

    ``benchmark`` has item_id and text; items without words or id can't leak.  It is
    indexed ``INDEXED_ITEMS`` at a time, so what a worker holds has a fixed bound; each
    index is a further step over the same rows.  Null and empty texts hold no items.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = max(1, ceil(items.count() / INDEXED_ITEMS))
    context = documents.sparkSession.sparkContext
    found = documents
    columns = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        index = context.broadcast(ItemIndex([tuple(row) for row in part.collect()]))
        column = f"_leaked{block}"
        found = add_columns(found, list(dict.fromkeys(keep + ["text"] + columns)), ["text"], f"{column} array<long>",
                            lambda texts, index=index: ((index.value.leaked(text),) for text in texts))
        columns.append(column)
    return found.select(*keep, F.array_sort(F.array_distinct(F.concat(*columns))).alias("leaked_items"))
