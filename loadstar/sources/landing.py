"""Landed CSV files.

A landing area is described by two tables: ``files`` (one row per landed file:
``file_path``, the raw ``header`` line, ``arrived_at``) and ``records`` (one row
per record: ``file_path``, ``record_no``, the raw ``record`` text).  Reading a
file means splitting its header and records under standard CSV quoting, naming
the fields by the lower-cased header names, turning missing-value tokens into
NULL, padding short records and setting aside records with too many fields.

Everything here is a DataFrame plan: the split runs per record on executors, and
the per-file information (names, positions) is joined in, never looped over.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.functions.csv_text import dtype_label, header_names, null_if_missing, raw_fields, unquote


class CsvReadError(ValueError):
    """A landed file cannot be read: empty path, unknown file or bad header."""


# Most bytes of paths and headers that are broadcast to the record scan; above it
# the join shuffles by file path and adaptive execution splits a hot file's partition.
BROADCAST_BYTES = 100_000_000


def headers_fit(files: DataFrame) -> bool:
    """Whether the per-file header table is small enough to broadcast."""
    size = F.octet_length("file_path") + F.coalesce(F.octet_length("header"), F.lit(0))
    return (files.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES


@dataclass(frozen=True)
class Landing:
    files: DataFrame
    records: DataFrame
    small: bool | None = None

    @functools.cached_property
    def broadcast_headers(self) -> bool:
        """Whether the per-file header table is small enough to broadcast (measured once)."""
        return headers_fit(self.files) if self.small is None else self.small


def restrict(landing: Landing, paths: DataFrame) -> Landing:
    """The part of a landing area whose files are in ``paths`` (a file_path column).

    Applied before any parsing, so work follows the files a job uses rather
    than everything ever landed.  The paths of a small landing area's files are
    broadcast, so that records of other files are dropped where they are read
    and none is shuffled; a subset of a small landing area is small too, so its
    header decision carries over.
    """
    wanted = paths.select("file_path").filter(F.col("file_path").isNotNull()).distinct()
    files = landing.files.join(wanted, "file_path", "left_semi")
    held = files.select("file_path")
    return Landing(files, landing.records.join(F.broadcast(held) if landing.broadcast_headers else held, "file_path", "left_semi"),
                   small=True if landing.broadcast_headers else None)


def header_report(files: DataFrame) -> DataFrame:
    """Per file: the header names, their count, and whether the file can be read.

    reason is the first that applies: EMPTY_FILE (no header line at all),
    BLANK_NAME (a name empty or only white space), DUPLICATE_NAME (two names
    equal ignoring case); status is FAILED when a reason is set, else OK.
    """
    names = F.when(F.col("header").isNotNull(), header_names(F.col("header")))
    checked = files.select("file_path", "arrived_at", names.alias("names"))
    blank = F.exists("names", lambda n: n.rlike(r"^\s*$"))
    duplicate = F.size(F.array_distinct("names")) < F.size("names")
    reason = (
        F.when(F.col("names").isNull(), "EMPTY_FILE")
        .when(blank, "BLANK_NAME")
        .when(duplicate, "DUPLICATE_NAME")
    )
    return checked.select(
        "file_path", "arrived_at", "names",
        F.when(F.col("names").isNotNull(), F.size("names")).cast("int").alias("n_columns"),
        F.when(reason.isNotNull(), "FAILED").otherwise("OK").alias("status"),
        reason.alias("reason"),
    )


def csv_header_check(files: DataFrame) -> DataFrame:
    """Validate every landed file's header before loading."""
    return header_report(files).select("file_path", "n_columns", "status", "reason")


def readable_files(files: DataFrame) -> DataFrame:
    """Files whose header passes the check, with their names."""
    return (header_report(files).filter(F.col("status") == "OK")
            .select("file_path", "arrived_at", "names", F.size("names").alias("n_header")))


def file_columns(landing: Landing, file_path: str | None) -> list[str]:
    """The column names of one file, or CsvReadError when it cannot be read."""
    if file_path is None or file_path == "":
        raise CsvReadError("file path is empty")
    rows = (header_report(landing.files).filter(F.col("file_path") == file_path)
            .select("names", "reason").limit(2).collect())
    if not rows:
        raise CsvReadError(f"file not found: {file_path}")
    if rows[0]["reason"] == "EMPTY_FILE":
        raise CsvReadError(f"file is empty (no header): {file_path}")
    if rows[0]["reason"] is not None:
        raise CsvReadError(f"bad header ({rows[0]['reason']}): {file_path}")
    return list(rows[0]["names"])


def split_records(records: DataFrame, files: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Records of readable files split into fields.

    Columns: file_path, record_no, record, names, n_header, fields (unquoted,
    missing tokens nulled), n_fields, too_many (more fields than the header).
    The per-file table is small (one row per file) and is joined by AQE's
    size-checked broadcast when it fits.
    """
    headers = readable_files(files).select("file_path", "names", "n_header")
    if broadcast is None:
        broadcast = headers_fit(files)
    if broadcast:
        headers = F.broadcast(headers)
    # Split before the join so the long-record test reads the split array and
    # the regular expression runs once per record.
    raw = records.select("file_path", "record_no", "record", raw_fields(F.col("record")).alias("_raw"))
    split = raw.join(headers, "file_path")
    return split.select(
        "file_path", "record_no", "record", "names", "n_header",
        F.transform(F.transform("_raw", unquote), null_if_missing).alias("fields"),
        F.size("_raw").alias("n_fields"),
        (F.size("_raw") > F.col("n_header")).alias("too_many"),
    )


def spread(df: DataFrame, max_partitions: int = 64) -> DataFrame:
    """Spread a table that arrives in fewer splits than the session has cores.

    Per-record parsing is the heavy work here; a large landing area arrives
    in many splits and is left as it is.  A small table is spread over at
    most ``max_partitions`` tasks, however large the cluster.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, max_partitions)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def csv_scan(landing: Landing, file_path: str) -> DataFrame:
    """Read one landed file into rows of text: record_no, then its header's columns.

    Repeated (file_path, record_no) rows are one record; records with more
    fields than the header are left out (see ``csv_long_records``).
    """
    names = file_columns(landing, file_path)
    records = landing.records.filter(F.col("file_path") == file_path)
    split = split_records(records, landing.files.filter(F.col("file_path") == file_path), broadcast=True)
    kept = split.filter(~F.col("too_many"))
    out = kept.select(
        "record_no",
        *[F.try_element_at(F.col("fields"), F.lit(i + 1)).alias(name) for i, name in enumerate(names)],
    )
    return out.dropDuplicates(["record_no"])


def csv_long_records(landing: Landing) -> DataFrame:
    """Records with more fields than their file's header, over all readable files."""
    split = split_records(landing.records, landing.files, landing.broadcast_headers)
    return (split.filter("too_many")
            .select("file_path", "record_no", F.col("n_fields").cast("int"),
                    F.col("n_header").cast("int"), "record")
            .dropDuplicates(["file_path", "record_no"]))


def csv_scan_all_files(landing: Landing) -> DataFrame:
    """Every readable file in one scan: (file_path, record_no, column_name, value).

    One row per kept record and header column, NULL values included.  Repeated
    (file_path, record_no) rows are one record.
    """
    records = landing.records.dropDuplicates(["file_path", "record_no"])
    kept = split_records(records, landing.files, landing.broadcast_headers).filter(~F.col("too_many"))
    # The zip runs over the longer side, so fields that a short record lacks come out as NULL.
    return kept.select("file_path", "record_no", F.inline(F.arrays_zip("names", "fields"))).select(
        "file_path", "record_no", F.col("names").alias("column_name"), F.col("fields").alias("value"))


def csv_schema(landing: Landing) -> DataFrame:
    """Column list of every readable file with a dtype-style label per column.

    Labels come from the values over the file's kept records (long records
    excluded): int64, bool, float64 or object; a header-only file is object
    throughout.  Values are exploded to (file, position, value) and reduced by a
    partial aggregate, so a large file is summarised before any shuffle.
    """
    split = split_records(landing.records, landing.files, landing.broadcast_headers).filter(~F.col("too_many"))
    values = split.select(
        "file_path",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.col("n_header")),
                                 lambda i: F.try_element_at(F.col("fields"), i))),
    ).select("file_path", (F.col("pos") + 1).alias("ordinal_position"), F.col("col").alias("value"))
    labels = values.groupBy("file_path", "ordinal_position").agg(dtype_label(F.col("value")).alias("label"))
    columns = readable_files(landing.files).select(
        "file_path", F.posexplode("names").alias("pos", "column_name"),
    ).select("file_path", (F.col("pos") + 1).alias("ordinal_position"), "column_name")
    return (columns.join(labels, ["file_path", "ordinal_position"], "left")
            .select("file_path", F.col("ordinal_position").cast("int"), "column_name",
                    F.coalesce("label", F.lit("object")).alias("data_type")))


__all__ = [
    "CsvReadError", "Landing", "csv_header_check", "csv_long_records",
    "csv_scan", "csv_scan_all_files", "csv_schema", "file_columns", "header_report", "readable_files",
    "split_records",
]
