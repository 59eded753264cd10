"""A versioned store of named Parquet tables.

Each table is a folder of numbered generations.  A *snapshot* generation
(``s000042``) holds the whole table; an *append* generation (``a000043``) holds
rows added on top of the latest snapshot before it.  A generation only counts
once its write committed (``_SUCCESS``), so a replacement is atomic: readers see
the old table until the new snapshot is complete, and a failed write leaves the
old rows readable.  A table may start from an external, read-only Parquet path
(generation 0), so loading into an existing table never copies it first.

One writer per table is assumed; readers can be many.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstar.sinks import filesystem


class TableNotFound(LookupError):
    """Raised when reading a table that was never written or attached."""


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    external: dict[str, str] = field(default_factory=dict)
    _lock: threading.RLock = field(default_factory=threading.RLock, repr=False)
    _reserved: dict[str, int] = field(default_factory=dict, repr=False)
    _schemas: dict[str, StructType] = field(default_factory=dict, repr=False)

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def attach(self, name: str, path: str) -> None:
        """Let ``name`` start from the rows of an existing Parquet path."""
        self.external[name] = path

    def _generations(self, name: str) -> list[tuple[int, str, str]]:
        """Committed generations as (number, kind, path), oldest first."""
        return filesystem.numbered_folders(self.spark, self._dir(name), "sa")

    def exists(self, name: str) -> bool:
        return name in self.external or bool(self._generations(name))

    def _next_number(self, name: str) -> int:
        """Reserve the next generation number (also against concurrent writers in this process)."""
        with self._lock:
            children = filesystem.child_dirs(self.spark, self._dir(name))
            numbers = [int(c[1:]) for c in children if c[:1] in ("s", "a") and c[1:].isdigit()]
            number = max(max(numbers, default=0), self._reserved.get(name, 0)) + 1
            self._reserved[name] = number
            return number

    def read(self, name: str) -> DataFrame:
        generations = self._generations(name)
        snapshots = [g for g in generations if g[1] == "s"]
        if snapshots:
            start, _, path = snapshots[-1]
            base = self.spark.read.parquet(path)
        elif name in self.external:
            start, base = 0, self.spark.read.parquet(self.external[name])
        else:
            raise TableNotFound(f"table {name!r} does not exist")
        appends = [g[2] for g in generations if g[1] == "a" and g[0] > start]
        if appends:
            added = self.spark.read.schema(base.schema).parquet(*appends)
            base = base.unionByName(added)
        return base

    def schema(self, name: str) -> StructType:
        if name not in self._schemas:
            self._schemas[name] = self.read(name).schema
        return self._schemas[name]

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the new content of ``name``; returns the generation path."""
        path = f"{self._dir(name)}/s{self._next_number(name):06d}"
        df.write.mode("errorifexists").parquet(path)
        self._schemas.pop(name, None)
        return path

    def append(self, name: str, df: DataFrame) -> str:
        """Add the rows of ``df`` to ``name``, cast to the table's columns.

        Appends from several threads may run at once; each writes its own
        generation, so their order does not matter.
        """
        with self._lock:
            if not self.exists(name):
                # The first write creates the table; hold the lock so that a
                # concurrent first append does not start a rival snapshot.
                path = f"{self._dir(name)}/s{self._next_number(name):06d}"
                df.write.mode("errorifexists").parquet(path)
                return path
            target = self.schema(name)
        df = df.select([
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ])
        path = f"{self._dir(name)}/a{self._next_number(name):06d}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def replace_at(self, name: str, number: int, df: DataFrame) -> str:
        """Write generation ``number`` of ``name`` as a full snapshot.

        Rewriting the same number replaces it, so a retried micro-batch that
        writes under its batch number is idempotent.
        """
        path = f"{self._dir(name)}/s{number:06d}"
        df.write.mode("overwrite").parquet(path)
        return path

    def read_before(self, name: str, number: int) -> DataFrame | None:
        """The latest committed snapshot numbered below ``number`` (None if none)."""
        snapshots = [g for g in self._generations(name) if g[1] == "s" and g[0] < number]
        if snapshots:
            return self.spark.read.parquet(snapshots[-1][2])
        if name in self.external:
            return self.spark.read.parquet(self.external[name])
        return None
