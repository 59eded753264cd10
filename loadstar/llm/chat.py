"""Renders conversations as training text with a loss mask aligned to tokens.

A turn is ``### role: text</turn>`` and a line break.  Backslashes before every ``#``
and inside ``</turn>`` keep texts free of control strings; reading back removes them.  The rendered conversation is
encoded once, with character offsets; binary search finds the tokens that meet each
assistant text, and each keeps the characters that it shares with that text.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers, processors

from loadstar.llm.text_rows import add_columns

START, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"


def escaped(text: str) -> str:
    """Text in which neither a turn's start nor its end can be read."""
    return text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>").replace("#", "\\#")


def unescaped(text: str) -> str:
    """The text as it was before ``escaped``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and the place of each assistant text in it."""
    parts: list[str] = []
    spans: list[tuple[int, int]] = []
    length = 0
    for role, text in turns:
        head, body = START + escaped(role).replace(AFTER_ROLE, ":\\ ") + AFTER_ROLE, escaped(text)
        if role == TRAINED_ROLE:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    turns = [turn[len(START):].partition(AFTER_ROLE) for turn in formatted.split(END)[:-1]]
    return [(unescaped(role), unescaped(text)) for role, _, text in turns]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer whose offsets include the spaces that its tokens hold."""
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True
    loaded.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    loaded.post_processor = processors.ByteLevel(trim_offsets=False)
    return loaded


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Per token, the characters from and to which it bears loss (equal if it bears none).

    Tokens that share one character, as the bytes of an emoji do, all get it.
    """
    starts, ends = offsets[:, 0], offsets[:, 1]
    loss_from, loss_to = starts.copy(), starts.copy()
    for start, end in spans:
        tokens = slice(np.searchsorted(ends, start, "right"), np.searchsorted(starts, end, "left"))
        loss_from[tokens] = np.maximum(starts[tokens], start)
        loss_to[tokens] = np.minimum(ends[tokens], end)
    return loss_from, loss_to


def masked_text(formatted: str, loss_from: list[int], loss_to: list[int]) -> str:
    """All characters under the loss mask, once each and in order."""
    parts, at = [], 0
    for start, end in zip(loss_from, loss_to):
        if end > max(start, at):
            parts.append(formatted[max(start, at):end])
            at = end
    return "".join(parts)


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """conv_id, formatted, token_ids, loss_from and loss_to: one row per conversation.

    Turns are ordered by ``turn``, ties by role and text; repeated rows are repeated
    turns.  A null role or text counts as empty, and rows without conv_id form one
    conversation.  A conversation is one training text and must fit in a task, as any
    document does.  A token straddling an assistant text's edge bears loss for the
    characters inside it.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    grouped = conversations.groupBy("conv_id").agg(turns.alias("_turns"))

    def compute(groups: list[list[dict]]) -> list[tuple]:
        rendered = [render([(turn["role"], turn["text"]) for turn in group]) for group in groups]
        rows = []
        for (text, spans), encoding in zip(rendered, tokenizer(tokenizer_path).encode_batch(
                [text for text, _ in rendered], add_special_tokens=False)):
            loss_from, loss_to = loss_mask(np.array(encoding.offsets, "i8").reshape(-1, 2), spans)
            rows.append((text, encoding.ids, loss_from, loss_to))
        return rows

    return add_columns(grouped, ["conv_id"], ["_turns"],
                       "formatted string, token_ids array<int>, loss_from array<int>, loss_to array<int>", compute)


def sha256(text: str) -> str:
    """Lower-case hexadecimal digest of a text's UTF-8 bytes."""
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says when read back: its turns and its trained text."""

    def compute(texts: list[str], starts: list[list[int]], ends: list[list[int]]) -> list[tuple]:
        rows = []
        for text, loss_from, loss_to in zip(texts, starts, ends):
            turns, trained = read_turns(text), unescaped(masked_text(text, loss_from, loss_to))
            rows.append((len(turns), sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                         len(trained), sha256(trained), len(text)))
        return rows

    return add_columns(formatted, ["conv_id"], ["formatted", "loss_from", "loss_to"],
                       "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
                       compute)
