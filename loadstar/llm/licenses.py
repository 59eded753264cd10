"""Finds licences in whole texts: notice phrases and licence-expression tags.

An Aho-Corasick automaton runs once over each text's words and reports every
notice phrase and every expression tag.  The expression after a tag, such as
``(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0``, is read by a
shunting-yard parser and evaluated: ``or`` lets the reader choose the freer side,
``and`` binds to both, ``with`` adds an exception to the licence before it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from loadstar.llm.text_rows import add_columns

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notice phrases and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Label and freedom of reuse (1: any use, 0: none) by the start of a licence identifier, longest first.
FREEDOM = {
    "cc-by-nc": 0.2, "cc-by-nd": 0.3, "cc-by-sa": 0.6, "cc-by": 0.9, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
    "apache-2": 0.9, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "zlib": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6,
    "agpl": 0.3, "gpl-2": 0.4, "gpl-3": 0.4, "gpl": 0.4, "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.1
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([a-z0-9.+\-() \t]*)")
TOKEN = re.compile(r"[()]|[a-z0-9.+\-]+")
#: Where running text goes on after an expression with a word that also joins licences.
PROSE = re.compile(r"\b(?:and|or|with)\s+(?:the|an|this|that|these|those|all|any|other|its|is|are|see|in|to|for|you|your)\b.*")
#: Notices that a more exact one of the same family replaces.
FAMILIES = {"gpl": {"gpl-2", "gpl-3"}, "cc-by": {"cc-by-sa", "cc-by-nd", "cc-by-nc"}}


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z only) of ASCII letters, digits and all other scripts."""
    return (text or "").encode("utf-8", "replace").lower().translate(WORD_BYTES).split()


@lru_cache(maxsize=1)
def phrases() -> ahocorasick.Automaton:
    """Automaton over words joined and framed by single spaces."""
    automaton = ahocorasick.Automaton()
    for kind, table in (("base", BASE_PHRASES), ("notice", NOTICES), ("tag", {TAG: ""})):
        for phrase, label in table.items():
            automaton.add_word(f" {phrase} ", (kind, label, len(phrase.split())))
    automaton.make_automaton()
    return automaton


def well_formed_start(tokens: list[str]) -> list[str]:
    """The longest well-formed expression that ``tokens`` start with; empty if there is none."""
    length = depth = 0
    operand_next = True
    for at, token in enumerate(tokens, 1):
        if token == "(" and operand_next:
            depth += 1
        elif token == ")" and not operand_next and depth:
            depth -= 1
        elif token not in "()" and (token in PRECEDENCE) != operand_next:
            operand_next = not operand_next
        else:
            break
        if not operand_next and not depth:
            length = at
    return tokens[:length]


def parse(text: str) -> list[str] | None:
    """Tokens of the expression that ``text`` starts with, in postfix order; None if there is none.

    Other words may follow it, as in a page without line breaks.
    """
    output: list[str] = []
    waiting: list[str] = []
    for token in well_formed_start(TOKEN.findall(text.lower())):
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
        elif token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
        else:
            output.append(token)
    return output + waiting[::-1] or None


def license_label(identifier: str) -> tuple[str, float]:
    """Label and freedom of one licence identifier; unknown ones keep their own name."""
    return next(((name, free) for name, free in FREEDOM.items()
                 if identifier.startswith(name) and not identifier[len(name):len(name) + 1].isalnum()),
                (identifier, UNKNOWN_FREEDOM))


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """Labels named by an expression, and the freedom it grants."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(({token}, 0.0))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(left)
            continue
        left, right = resolved(left), resolved(right)
        stack.append((left[0] | right[0], (max if token == "or" else min)(left[1], right[1])))
    return resolved(stack.pop())


def resolved(operand: tuple[set[str], float]) -> tuple[set[str], float]:
    """A bare identifier as label and freedom; anything evaluated already as it is."""
    names, freedom = operand
    if len(names) == 1 and not freedom:
        label, freedom = license_label(next(iter(names)))
        return {label}, freedom
    return operand


def scan(text: str | None) -> tuple:
    """Word count, base places (count, first, last), base labels, all labels, score."""
    words = words_of(text)
    framed = (b" " + b" ".join(words) + b" ").decode("latin-1")
    starts: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    grants: list[float] = []
    tagged = False
    at = spaces = 0
    for end, (kind, label, length) in phrases().iter(framed):
        spaces += framed.count(" ", at, end + 1)
        at = end + 1
        if kind == "tag":
            tagged = True
            continue
        if kind == "base":
            starts.append(spaces - 1 - length)
            base.add(label)
        labels.add(label)
        grants.append(FREEDOM[label])
    labels -= {general for general, exact in FAMILIES.items() if labels & exact}
    if tagged:
        for expression in EXPRESSION.findall(text.lower()):
            postfix = parse(PROSE.sub("", expression))
            named, freedom = evaluate(postfix) if postfix else ({"unreadable-expression"}, 0.0)
            labels |= named
            grants.append(freedom)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(grants, default=0.0))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences of every whole text, one row per row of ``documents``.

    ``n_base`` counts every place of a base phrase, overlapping ones included;
    ``first_word`` and ``last_word`` are the first words of the first and last
    place (from 0).  ``score`` is the freedom of reuse that all notices of the
    text leave together: the least of them, 0 where there is none.  A null text
    counts as empty; repeated rows give repeated results.
    """
    return add_columns(
        documents, ["doc_id"], ["text"],
        "n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
        lambda texts: map(scan, texts))
