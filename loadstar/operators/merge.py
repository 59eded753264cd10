"""Keyed loading: reject split, last-write-wins dedupe, upsert and its counts.

Targets are text-only tables keyed by one or more columns compared as exact
text.  Loading a batch follows these rules:

* a record with more fields than its header, or a NULL in a key column, is
  rejected with a reason;
* when a key repeats within a file, the record with the highest ``record_no``
  wins and all its values are kept, NULLs included;
* a batch key absent from the target is inserted; a key in both takes every
  batch column's value; target columns the batch lacks keep their values and
  batch columns the target lacks are added.

Repeated keys are reduced with aggregates (``max`` over a struct led by the
record order), which Spark combines map-side before the shuffle, so one key
holding a large share of the records never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.session import materialize
from loadstar.sources.landing import Landing, file_columns, restrict, split_records

DEFAULT_KEY = ("id",)

TOO_MANY_FIELDS = "TOO_MANY_FIELDS"
NULL_KEY = "NULL_KEY"


def _value_of(name: str | Column) -> Column:
    """Value of header column ``name`` in a split record (NULL if the file lacks it)."""
    position = F.array_position(F.col("names"), F.lit(name))
    return F.when(position > 0, F.try_element_at(F.col("fields"), position.cast("int")))


def keyed_records(landing: Landing, keys: Sequence[str] = DEFAULT_KEY,
                  file_path: str | None = None) -> DataFrame:
    """Split records of every readable file that has all key columns.

    Adds the key values (as columns named by the keys), ``reject_reason``
    (TOO_MANY_FIELDS, else NULL_KEY, else NULL) and ``accepted``.
    """
    records, files = landing.records, landing.files
    if file_path is not None:
        records = records.filter(F.col("file_path") == file_path)
        files = files.filter(F.col("file_path") == file_path)
    split = split_records(records, files, True if file_path is not None else landing.broadcast_headers)
    has_keys = F.lit(True)
    for key in keys:
        has_keys = has_keys & F.array_contains("names", key)
    split = split.filter(has_keys)
    any_null_key = F.lit(False)
    for key in keys:
        any_null_key = any_null_key | _value_of(key).isNull()
    reason = F.when(F.col("too_many"), TOO_MANY_FIELDS).when(any_null_key, NULL_KEY)
    return split.select(
        "*", *[_value_of(k).alias(k) for k in keys], reason.alias("reject_reason"),
    ).withColumn("accepted", F.col("reject_reason").isNull())


def load_records(landing: Landing, loads: DataFrame) -> DataFrame:
    """Split records of the files that ``loads`` names, once per load and from one scan.

    ``loads`` has a file_path, the names of its key columns (``_keys``) and any other
    columns, which are kept.  ``accepted`` and ``reject_reason`` are those of ``keyed_records``.
    Only accepted records keep their fields, and only rejected ones their text.
    """
    part = restrict(landing, loads)
    split = split_records(part.records, part.files, part.broadcast_headers).join(loads, "file_path")
    null_key = F.exists("_keys", lambda key: _value_of(key).isNull())
    reason = F.when(F.col("too_many"), TOO_MANY_FIELDS).when(null_key, NULL_KEY)
    checked = split.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    return checked.select(
        *loads.columns, "record_no", "names", F.when(F.col("accepted"), F.col("fields")).alias("fields"),
        "accepted", "reject_reason", F.when(~F.col("accepted"), F.col("record")).alias("record"))


def reject_rows(landing: Landing, file_path: str, keys: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """One row per record of a file: record_no, accepted, reject_reason."""
    names = file_columns(landing, file_path)
    missing = [k for k in keys if k not in names]
    if missing:
        raise KeyError(f"key column(s) {missing} not in {file_path}")
    return (keyed_records(landing, keys, file_path)
            .select("record_no", "accepted", "reject_reason")
            .dropDuplicates(["record_no"]))


def rejected_records(landing: Landing, file_path: str | None,
                     keys: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """Rejected records with their raw text, for the reject table."""
    return (keyed_records(landing, keys, file_path).filter(~F.col("accepted"))
            .select("file_path", "record_no", "reject_reason", "record")
            .dropDuplicates(["file_path", "record_no"]))


def last_write_wins(landing: Landing, file_path: str, keys: Sequence[str] = DEFAULT_KEY,
                    keep_record_no: bool = True) -> DataFrame:
    """One row per distinct key of a file's accepted records, the last record winning."""
    winners, others = _latest_records(landing, file_path, keys)
    return winners.select(*keys, *[F.col("_w")[c].alias(c) for c in ["record_no"] * keep_record_no + others])


def _latest_records(landing: Landing, file_path: str, keys: Sequence[str], *more: Column) -> tuple[DataFrame, list[str]]:
    """Per key, the last accepted record (``_w``) and any ``more`` aggregates; and the columns beside the keys."""
    names = file_columns(landing, file_path)
    missing = [k for k in keys if k not in names]
    if missing:
        raise KeyError(f"key column(s) {missing} not in {file_path}")
    others = [n for n in names if n not in keys]
    latest = F.max(F.struct(F.col("record_no"), *[_value_of(n).alias(n) for n in others]))
    accepted = keyed_records(landing, keys, file_path).filter("accepted")
    return accepted.groupBy(*keys).agg(latest.alias("_w"), *more), others


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equal keys, those of ``right`` being prefixed with ``_b_``."""
    return reduce(and_, [left[k] == right[f"_b_{k}"] for k in keys])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """Merge a deduplicated batch into a target by key.

    A presence flag (never ``coalesce``) decides which side a column comes
    from, so a NULL in the batch overwrites a stored value.  Target rows that
    share a key all stay and take the batch's values.  Columns: the target's,
    then batch columns it lacks.
    """
    renamed = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns], F.lit(True).alias("_in_batch"))
    joined = target.join(renamed, _same_key(target, renamed, keys), "full")
    in_batch = F.col("_in_batch").isNotNull()
    return joined.select(
        *[F.when(in_batch, F.col(f"_b_{c}")).otherwise(target[c]).alias(c) if c in batch.columns else target[c]
          for c in target.columns],
        *[F.col(f"_b_{c}").alias(c) for c in batch.columns if c not in target.columns])


def load_counts(landing: Landing, file_path: str, target: DataFrame,
                keys: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """Insert, update and reject counts of loading one file into a target.

    insert_count: distinct accepted keys absent from the target; update_count:
    the other accepted records (repeats and unchanged rows included);
    reject_count: rejected records.  Records are distinct (file_path, record_no).
    """
    file_columns(landing, file_path)
    # Rejected records share one group, that of the NULL key, which no target row equals.
    per_key = (keyed_records(landing, keys, file_path)
               .select(*[F.when(F.col("accepted"), F.col(k)).alias(k) for k in keys], "accepted", "record_no")
               .groupBy(*keys, "accepted").agg(F.count_distinct("record_no").alias("n")))
    present = target.select(*keys).distinct().withColumn("_present", F.lit(True))
    counted = per_key.join(present, list(keys), "left")
    inserts = F.count_if(F.col("accepted") & F.col("_present").isNull())

    def records(kind: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind, F.col("n"))), F.lit(0))

    return counted.agg(
        inserts.alias("insert_count"), (records(F.col("accepted")) - inserts).alias("update_count"),
        records(~F.col("accepted")).alias("reject_count"))


def batch_effect_preview(landing: Landing, file_path: str, target: DataFrame,
                         keys: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """What loading one file would do to each key of the target, without writing.

    action: INSERTED (batch only), UNTOUCHED (target only), CHANGED (some batch
    value differs from the stored one; a column the target lacks is NULL there)
    or UNCHANGED.  n_records: accepted records of the key in the file.
    """
    batch, value_cols = _latest_records(landing, file_path, keys, F.count_distinct("record_no").alias("_n_records"))
    b = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys], *[F.col("_w")[c].alias(f"_b_{c}") for c in value_cols],
                     "_n_records", F.lit(True).alias("_in_batch"))
    t = target.select(*keys, *[c for c in value_cols if c in target.columns]).withColumn("_in_target", F.lit(True))
    condition = None
    for k in keys:
        term = t[k] == b[f"_b_{k}"]
        condition = term if condition is None else condition & term
    joined = t.join(b, condition, "full")
    differs = F.lit(False)
    for c in value_cols:
        stored = t[c] if c in target.columns else F.lit(None).cast("string")
        differs = differs | ~F.col(f"_b_{c}").eqNullSafe(stored)
    action = (F.when(F.col("_in_target").isNull(), "INSERTED")
              .when(F.col("_in_batch").isNull(), "UNTOUCHED")
              .when(differs, "CHANGED").otherwise("UNCHANGED"))
    return joined.select(
        *[F.coalesce(F.col(f"_b_{k}"), t[k]).alias(k) for k in keys],
        action.alias("action"),
        F.coalesce(F.col("_n_records"), F.lit(0)).cast("bigint").alias("n_records"),
    )


# ------------------------------------------------------- ordered multi-batch merge

def _columns_together(columns: Sequence[str], headers: Iterable[Sequence[str]] | None) -> list[list[str]]:
    """The columns in groups that every header has or lacks as a whole; without headers, each on its own."""
    if headers is None:
        return [[c] for c in columns]
    distinct = list({frozenset(h) for h in headers})
    groups: dict[tuple[bool, ...], list[str]] = {}
    for c in columns:
        groups.setdefault(tuple(c in h for h in distinct), []).append(c)
    return list(groups.values())


def merge_latest(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                 columns: Sequence[str], headers: Iterable[Sequence[str]] | None = None) -> DataFrame:
    """Apply ordered changes to a target, column by column, the latest change winning.

    ``changes`` has the key columns, an orderable ``_stamp``, and per row the
    header ``names`` and ``fields`` of its file.  Every target row is kept; for
    each column it takes the value of the latest change of its key whose file
    has that column.  Keys that the target lacks are added once.  Because the
    rule is a per-column maximum it gives the same result whatever order or
    grouping the changes arrive in, so sequential loads, replays and
    micro-batches all reduce to it.  Output columns: keys, the given
    ``columns``, ``_first_stamp`` (earliest change of the key, NULL when only
    the target has it) and ``_in_target``.

    The changes are first reduced per key (partial aggregation, so a hot key
    is combined before the shuffle) and then joined to the target.  ``headers``
    are all that occur among the changes: columns that always come together have
    their latest change in common, so one stamp is shuffled for them, not one each.
    """
    groups = _columns_together(columns, headers)
    place = {c: (f"_g{i}", f"v{j}") for i, group in enumerate(groups) for j, c in enumerate(group)}
    reduced = changes.select(
        *keys, "_stamp",
        *[F.when(F.array_contains("names", group[0]),
                 F.struct(F.col("_stamp").alias("s"), *[_value_of(c).alias(place[c][1]) for c in group])).alias(f"_g{i}")
          for i, group in enumerate(groups)],
    ).groupBy(*keys).agg(*[F.max(f"_g{i}").alias(f"_g{i}") for i in range(len(groups))], F.min("_stamp").alias("_first_stamp"))
    if target is None:
        return reduced.select(*keys, *[F.col(place[c][0])[place[c][1]].alias(c) for c in columns], "_first_stamp",
                              F.lit(False).alias("_in_target"))
    latest = reduced.select(*[F.col(c).alias(f"_b_{c}") for c in reduced.columns])
    stored = target.withColumn("_in_target", F.lit(True))
    joined = stored.join(latest, _same_key(stored, latest, keys), "full")
    return joined.select(
        *[F.coalesce(stored[k], F.col(f"_b_{k}")).alias(k) for k in keys],
        *[F.when(F.col(f"_b_{place[c][0]}").isNotNull(), F.col(f"_b_{place[c][0]}")[place[c][1]])
          .otherwise(stored[c].cast("string") if c in target.columns else F.lit(None).cast("string")).alias(c)
          for c in columns],
        F.col("_b__first_stamp").alias("_first_stamp"), F.coalesce("_in_target", F.lit(False)).alias("_in_target"))


def merge_latest_by_two_keys(target: DataFrame | None, changes: DataFrame, keys: Sequence[str], extra: str,
                             columns: Sequence[str]) -> DataFrame:
    """``merge_latest`` for loads of which some match by ``keys`` and others by ``keys`` and ``extra``.

    ``changes`` also has ``_wide``, true for the latter; ``_stamp`` is led by the load's
    number ``o``.  The result is that of applying the loads one after another, found
    without storing the target in between:

    * a narrow load changes all rows of its key.  If it delivers ``extra``, they all have
      that value from then on, which begins a new epoch of the key;
    * a wide load with the value that its epoch began with changes all rows older than the epoch;
    * any other wide change belongs to one row of its epoch, a stored one or one that it adds.

    So each value is the latest of the row's own changes and of those to its key that
    came after the row.
    """
    def cells(stamp: Column, *more: Column) -> list[Column]:
        return [F.when(F.array_contains("names", c), F.struct(stamp.alias("s"), _value_of(c).alias("v"), *more)).alias(f"_c_{c}")
                for c in columns]

    # Of each load, the last record of a key counts.
    last = F.max(F.struct("_stamp", "names", "fields")).alias("_last")
    loads = materialize(changes.select(*keys, "_stamp", "_wide", "names", "fields", _value_of(extra).alias("_extra"))
                        .groupBy(*keys, F.col("_stamp.o").alias("_o"), "_wide", F.when(F.col("_wide"), F.col("_extra")).alias("_part"))
                        .agg(last).select(*keys, "_o", "_wide", "_part", "_last.*"))
    # One row per key and load, so that a key with very many records is a short line.
    begins = ~F.col("_wide") & F.array_contains("names", extra)
    line = Window.partitionBy(*keys).orderBy("_o")
    epochs = loads.groupBy(*keys, "_o", "_wide").agg(
        F.max(F.when(begins, F.struct(F.col("_o").alias("epoch"), _value_of(extra).alias("value")))).alias("_begun")).select(
        *keys, "_o", F.last("_begun", ignorenulls=True).over(line).alias("_begun"),
        F.first(F.struct("_o", "_wide")).over(line).alias("_opened"))
    placed = loads.join(epochs, [*keys, "_o"]).withColumn("_epoch", F.coalesce("_begun.epoch", F.lit(-1))).withColumn(
        "_common", F.coalesce(F.col("_part") == F.col("_begun.value"), F.lit(False)))

    own = placed.filter(F.col("_wide") & ~F.col("_common")).select(
        *keys, F.col("_part").alias(extra), "_epoch", "_stamp", *cells(F.col("_stamp"))).groupBy(*keys, extra, "_epoch").agg(
        *[F.max(f"_c_{c}").alias(f"_c_{c}") for c in columns], F.min("_stamp").alias("_first_stamp"))
    shared = placed.filter(~F.col("_wide") | F.col("_common")).select(
        *keys, "_wide", "_opened", *cells(F.col("_stamp"), F.col("_epoch").alias("epoch"))).groupBy(*keys).agg(
        *[F.max(F.when(F.col("_wide") == wide, F.col(f"_c_{c}"))).alias(f"_{kind}_{c}")
          for c in columns for kind, wide in (("narrow", False), ("wide", True))], F.min("_opened").alias("_opened"))

    names = [*keys, *columns]
    if target is None:
        target = changes.limit(0).select(*[F.lit(None).cast("string").alias(c) for c in names])
    stored = target.select(*[(F.col(c).cast("string") if c in target.columns else F.lit(None).cast("string")).alias(c) for c in names],
                           F.lit(True).alias("_in_target"), F.lit(-1).cast("bigint").alias("_epoch"))
    changed = own.select(*[F.col(c).alias(f"_b_{c}") for c in own.columns])
    rows = stored.join(changed, _same_key(stored, changed, [*keys, extra, "_epoch"]), "full").select(
        *[F.coalesce(stored[k], F.col(f"_b_{k}")).alias(k) for k in keys], *[stored[c] for c in columns],
        *[F.col(f"_b__c_{c}").alias(f"_c_{c}") for c in columns], F.coalesce(stored["_epoch"], "_b__epoch").alias("_epoch"),
        F.col("_b__first_stamp").alias("_first_stamp"), F.coalesce("_in_target", F.lit(False)).alias("_in_target"))
    # Keys that a narrow load added.
    added = shared.filter(~F.col("_opened._wide")).join(stored, list(keys), "left_anti").select(
        *keys, F.lit(-1).cast("bigint").alias("_epoch"), F.lit(False).alias("_in_target"),
        F.struct(F.col("_opened._o").alias("o"), F.lit(None).cast("bigint").alias("r")).alias("_first_stamp"))
    joined = rows.unionByName(added, allowMissingColumns=True).join(shared, list(keys), "left")
    since = F.when(F.col("_in_target"), F.lit(-1)).otherwise(F.col("_first_stamp.o"))

    def latest(c: str) -> Column:
        narrow, wide = F.col(f"_narrow_{c}"), F.col(f"_wide_{c}")
        best = F.greatest(F.col(f"_c_{c}"), F.when(narrow["s"]["o"] >= since, F.struct(narrow["s"].alias("s"), narrow["v"].alias("v"))),
                          F.when(wide["epoch"] > F.col("_epoch"), F.struct(wide["s"].alias("s"), wide["v"].alias("v"))))
        return F.when(best.isNotNull(), best["v"]).otherwise(F.col(c)).alias(c)

    return joined.select(*keys, *[latest(c) for c in columns], "_first_stamp", "_in_target")
