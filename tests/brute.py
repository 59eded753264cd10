"""Brute-force Python versions of the landing-file queries, for differential tests.

They parse with Python's csv module, record by record, in plain loops: slow,
but independent of the Spark expressions they check.
"""

from __future__ import annotations

import csv
import io
import re

import pandas as pd

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def split(line: str) -> list[str]:
    rows = list(csv.reader(io.StringIO(line, newline=""), strict=False))
    if not rows:
        return [""]
    fields = [f for row in rows for f in row] if len(rows) == 1 else None
    if fields is None:
        # A line break outside quotes cannot occur in one record; join defensively.
        fields = rows[0]
    return fields


def header_names(header: str) -> list[str]:
    return [n.lower() for n in split(header.lstrip("﻿"))]


def header_status(header):
    if header is None:
        return None, "EMPTY_FILE"
    names = header_names(header)
    if any(re.fullmatch(r"\s*", n) for n in names):
        return names, "BLANK_NAME"
    if len(set(names)) != len(names):
        return names, "DUPLICATE_NAME"
    return names, None


class Landing:
    def __init__(self, tables_dir: str):
        self.files = pd.read_parquet(f"{tables_dir}/csv_files.parquet")
        records = pd.read_parquet(f"{tables_dir}/csv_records.parquet")
        self.records = records.drop_duplicates(["file_path", "record_no"])
        self.headers = {}
        for row in self.files.itertuples(index=False):
            names, reason = header_status(row.header)
            self.headers[row.file_path] = (names, reason, row.arrived_at)

    def readable(self):
        return {f: v[0] for f, v in self.headers.items() if v[1] is None}

    def parsed(self, key: str | None = "id"):
        """Per record of readable files (with the key column): dict of fields and status."""
        readable = self.readable()
        out = []
        for row in self.records.itertuples(index=False):
            names = readable.get(row.file_path)
            if names is None or (key is not None and key not in names):
                continue
            raw = split(row.record)
            values = [None if v in MISSING else v for v in raw]
            too_many = len(raw) > len(names)
            padded = values[:len(names)] + [None] * (len(names) - len(values))
            rec = dict(zip(names, padded))
            reason = "TOO_MANY_FIELDS" if too_many else ("NULL_KEY" if key and rec.get(key) is None else None)
            out.append({"file_path": row.file_path, "record_no": int(row.record_no), "values": rec,
                        "n_fields": len(raw), "n_header": len(names), "reason": reason, "record": row.record})
        return out


def csv_scan(landing: Landing, path: str) -> list[tuple]:
    names = landing.readable()[path]
    rows = [r for r in landing.parsed(key=None) if r["file_path"] == path and r["reason"] is None]
    return [tuple([r["record_no"]] + [r["values"][n] for n in names]) for r in rows]


def last_write_wins(landing: Landing, path: str) -> list[tuple]:
    names = landing.readable()[path]
    best = {}
    for r in landing.parsed():
        if r["file_path"] == path and r["reason"] is None:
            k = r["values"]["id"]
            if k not in best or r["record_no"] > best[k]["record_no"]:
                best[k] = r
    return [tuple([k, r["record_no"]] + [r["values"][n] for n in names if n != "id"]) for k, r in best.items()]


_INT = re.compile(r"\s*[+-]?[0-9]+\s*")
_FLOAT = re.compile(r"\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*")


def label(values: list) -> str:
    if not values:
        return "object"
    nulls = sum(v is None for v in values)
    present = [v for v in values if v is not None]
    if nulls == 0 and all(_INT.fullmatch(v) and -2**63 <= int(v) < 2**63 for v in present):
        return "int64"
    if nulls == 0 and all(v in ("True", "False", "true", "false", "TRUE", "FALSE") for v in present):
        return "bool"
    if nulls == 0 and all(_INT.fullmatch(v) for v in present):
        return "object"
    if nulls == len(values):
        return "float64"
    if all(_FLOAT.fullmatch(v) for v in present):
        return "float64"
    return "object"


def csv_schema(landing: Landing) -> list[tuple]:
    by_file: dict[str, list] = {}
    for r in landing.parsed(key=None):
        if r["reason"] != "TOO_MANY_FIELDS":
            by_file.setdefault(r["file_path"], []).append(r)
    out = []
    for path, names in landing.readable().items():
        recs = by_file.get(path, [])
        for i, n in enumerate(names):
            out.append((path, i + 1, n, label([r["values"][n] for r in recs])))
    return out
