"""Column expressions that read CSV text held in string columns.

Landed files arrive as one row per record (the raw text of the record) plus one
header line per file.  These expressions split such text into fields under
standard CSV quoting entirely on the JVM, so a record of any length is handled
inside whole-stage code generation without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that stand for "missing" when a CSV file is read; these are the default
# missing-value tokens of pandas.read_csv, compared after unquoting.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# The spellings of a boolean that a CSV reader types as bool.
BOOL_WORDS = ["True", "False", "true", "false", "TRUE", "FALSE"]

# One field, preceded by the separator.  A quoted field is a double quote, then
# runs of non-quote characters or doubled quotes, then a closing quote and whatever
# follows it up to the next comma; without a closing quote it runs to the end.
# Anything else runs to the next comma.  Possessive quantifiers keep the Java regex
# engine from backtracking, so fields thousands of characters long are safe.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)'
# The quoted part of such a field, and what follows its closing quote.
_QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'

BYTE_ORDER_MARK = "﻿"


def raw_fields(text: Column) -> Column:
    """Fields of a CSV line as written, quotes included (empty line: one field)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes.

    Text after the closing quote belongs to the field and stays as written.
    """
    quoted = F.replace(F.regexp_extract(field, _QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(quoted, F.regexp_extract(field, _QUOTED_PATTERN, 2))).otherwise(field)


def csv_fields(text: Column) -> Column:
    """Unquoted fields of a CSV line, as an array of strings."""
    return F.transform(raw_fields(text), unquote)


def null_if_missing(value: Column) -> Column:
    """NULL when the value is one of the missing-value tokens, else the value."""
    return F.when(value.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def header_names(header: Column) -> Column:
    """Column names of a header line: byte-order mark removed, unquoted, lower-cased."""
    without_bom = F.regexp_replace(header, "^" + BYTE_ORDER_MARK, "")
    return F.transform(csv_fields(without_bom), lambda name: F.lower(name))


# ---------------------------------------------------------------- type labels

_INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
_FLOAT_PATTERN = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\s*$"
_INT64_MAX = "9223372036854775807"
_INT64_MIN_ABS = "9223372036854775808"


def is_int64_text(value: Column) -> Column:
    """True for an optionally signed run of digits (spaces around allowed) within 64 bits."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    digits = F.regexp_replace(trimmed, r"^[+-]?0*", "")
    negative = trimmed.startswith("-")
    fits = (F.length(digits) < 19) | (
        (F.length(digits) == 19)
        & ((digits <= F.lit(_INT64_MAX)) | (negative & (digits <= F.lit(_INT64_MIN_ABS))))
    )
    return value.rlike(_INT_PATTERN) & fits


def is_float_text(value: Column) -> Column:
    """True for a decimal number: fraction, exponent and inf allowed."""
    return value.rlike(_FLOAT_PATTERN)


def is_bool_text(value: Column) -> Column:
    return value.isin(BOOL_WORDS)


def dtype_label(value: Column) -> Column:
    """Aggregate expression giving the dtype-style label of a column of CSV values.

    Use inside ``agg`` over the values of one column of one file (NULL for a
    missing value): int64, bool, float64 or object.  Integers beyond 64 bits
    without a gap are object.
    """
    n_rows = F.count(F.lit(1))
    n_null = F.count_if(value.isNull())
    all_int = F.bool_and(F.coalesce(is_int64_text(value), F.lit(True)))
    all_whole = F.bool_and(F.coalesce(value.rlike(_INT_PATTERN), F.lit(True)))
    all_bool = F.bool_and(F.coalesce(is_bool_text(value), F.lit(True)))
    all_float = F.bool_and(F.coalesce(is_float_text(value), F.lit(True)))
    return (
        F.when(n_rows == 0, "object")
        .when((n_null == 0) & all_int, "int64")
        .when((n_null == 0) & all_bool, "bool")
        .when((n_null == 0) & all_whole, "object")
        .when(n_null == n_rows, "float64")
        .when(all_float, "float64")
        .otherwise("object")
    )
