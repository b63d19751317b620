"""Versioned tables that stay consistent when a job is interrupted or retried.

Every write goes to a new subfolder and is committed by a numbered manifest in ``_versions``.
Readers never see partial writes, earlier versions stay readable, and no file is ever deleted or
overwritten. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelproof.functions import derive, project, stack
from parcelproof.operators.joins import anti_join
from parcelproof.sources.folders import Folder

# Appends and merges write only their own rows. Above this limit, the newest subfolders are
# compacted together with preceding ones of similar size, which keeps write amplification low.
MAX_SUBFOLDERS = 16


class Step(NamedTuple):
    """Idempotency key for a write, such as a micro-batch. A table applies each step only once."""

    series: str
    number: int


@dataclass(frozen=True)
class Layout:
    """A table's key, partition columns and Bloom filters, which let lookups skip most files."""

    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()


@dataclass(frozen=True)
class Version:
    """A table snapshot: subfolders of base data (``rows``) and of later deltas (``merges``)."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    rows: list[str] = field(default_factory=list)
    merges: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)

    def includes(self, step: Step | None) -> bool:
        return step is not None and self.steps.get(step.series, -1) >= step.number


class StoredTable:
    """A versioned Parquet table that supports replace, append and merge by key.

    ``on_commit`` is called after each new version is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout = Layout(),
        on_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.layout = layout
        self._on_commit = on_commit
        self._versions = Folder(spark, f"{self.location}/_versions")

    def version(self, number: int | None = None) -> Version:
        """Return the given version, by default the latest. An unwritten table is at version 0."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Version()
        return Version(**json.loads(self._versions.read_text(_file_name(number))))

    def exists(self) -> bool:
        return self._versions.has(_file_name(1))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, by default the latest."""
        return self._rows_of(self._finished(version))

    def as_sql(self) -> str:
        """Return a standalone Spark SQL query over the latest version, for defining a view."""
        snapshot = self._finished()
        folder = Folder(self.spark, self.location)
        schema = StructType.fromJson(snapshot.schema)

        def build_scan_sql(subfolders: Sequence[str], columns: StructType) -> str:
            typed_nulls = ", ".join(
                f"NULL::{c.dataType.simpleString()} AS {c.name}" for c in columns
            )
            selects = (
                f"SELECT {', '.join(columns.names)} FROM parquet.`{self.location}/{name}`"
                for name in subfolders
                if any(not entry.startswith("_") for entry in folder.names(name))
            )
            return f"({' UNION ALL '.join([f'SELECT {typed_nulls} WHERE false', *selects])})"

        select_list = ", ".join(schema.names)
        key = ", ".join(snapshot.key)
        base_sql = f"SELECT {select_list} FROM {build_scan_sql(snapshot.rows, schema)}"
        if not snapshot.merges:
            return base_sql
        changes_sql = build_scan_sql(snapshot.merges, _with_merge_metadata(snapshot))
        return (
            f"{base_sql} ANTI JOIN {changes_sql} USING ({key}) UNION ALL SELECT {select_list} "
            f"FROM (SELECT *, {_age(snapshot)} AS _age FROM {changes_sql}) WHERE _age = 1 AND NOT _removed"
        )

    def folders(self) -> list[str]:
        """Return the latest version's Parquet folders, for readers without this library."""
        snapshot = self._finished()
        if snapshot.merges:
            raise ValueError(f"{self.location} has pending merges: compact it first")
        return [f"{self.location}/{folder}" for folder in snapshot.rows]

    def superseded_folders(self) -> list[str]:
        """Return subfolders the latest version does not use, for a retention job to expire."""
        snapshot = self.version()
        data_folders = [
            name
            for name in Folder(self.spark, self.location).names()
            if name[:8].isdigit()
        ]
        return [
            f"{self.location}/{name}"
            for name in data_folders
            if int(name[:8]) <= snapshot.number
            and name not in snapshot.rows + snapshot.merges
        ]

    def replace(
        self,
        rows: DataFrame,
        step: Step | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the table with ``rows``, unless ``validate`` raises on the staged data."""
        snapshot = self.version()
        if snapshot.includes(step):
            return
        folder = self._write(snapshot, rows, self.layout)
        staged_snapshot = replace(
            snapshot, schema=rows.schema.jsonValue(), rows=[folder], merges=[]
        )
        if validate:
            validate(self._rows_of(staged_snapshot))
        self._commit(staged_snapshot, step)

    def compact(self) -> None:
        """Rewrite the table as one subfolder."""
        self.replace(self.read())

    def append(self, rows: DataFrame, step: Step | None = None) -> None:
        """Append rows to a table that has no key."""
        if self.layout.key:
            raise ValueError(
                f"{self.location} is arranged by key: merge into it or replace it"
            )
        snapshot = self.version()
        if snapshot.number == 0:
            self.replace(rows, step)
        elif not snapshot.includes(step):
            self._require_same_columns(snapshot, rows)
            folder = self._write(snapshot, rows, self.layout)
            self._commit(
                self._folded(replace(snapshot, rows=[*snapshot.rows, folder])), step
            )

    def merge(
        self,
        rows: DataFrame,
        covering: DataFrame | None = None,
        step: Step | None = None,
    ) -> None:
        """Upsert ``rows``, whose keys must be unique and non-null.

        Keys present in ``covering`` but not in ``rows`` are deleted from the table.
        """
        key = list(self.layout.key)
        if not key:
            raise ValueError(f"{self.location} has no key to merge by")
        snapshot = self.version()
        if snapshot.number == 0:
            self.replace(rows, step)
        elif not snapshot.includes(step):
            self._require_same_columns(snapshot, rows)
            changes_df = derive(rows, _removed="false")
            if covering is not None:
                tombstones_df = project(covering, *key, _removed="true")
                changes_df = changes_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                )
            changes_df = derive(changes_df, _merge=f"{snapshot.number}L")
            folder = self._write(
                snapshot, changes_df, replace(self.layout, partition_by=())
            )
            staged_snapshot = replace(
                snapshot, key=key, merges=[*snapshot.merges, folder]
            )
            self._commit(self._folded(staged_snapshot), step)

    def _folded(self, snapshot: Version) -> Version:
        """Return the snapshot, compacting its newest subfolders if there are too many."""
        if len(snapshot.merges or snapshot.rows) <= MAX_SUBFOLDERS:
            return snapshot
        sizes = list(
            map(Folder(self.spark, self.location).size, snapshot.rows + snapshot.merges)
        )
        start_index = len(sizes) - 2
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1

        if start_index >= len(snapshot.rows):
            num_retained = start_index - len(snapshot.rows)
            changes_df = self._latest_changes(
                replace(snapshot, merges=snapshot.merges[num_retained:])
            )
            folder = self._write(
                snapshot, changes_df, replace(self.layout, partition_by=())
            )
            return replace(snapshot, merges=[*snapshot.merges[:num_retained], folder])
        num_retained = 0 if snapshot.merges else start_index
        df = self._rows_of(replace(snapshot, rows=snapshot.rows[num_retained:]))
        folder = self._write(snapshot, df, self.layout)
        return replace(
            snapshot, rows=[*snapshot.rows[:num_retained], folder], merges=[]
        )

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search.

        Numbers are contiguous, so a few probes suffice even for a stream's thousands of versions.
        """

        def is_missing(number: int) -> bool:
            return not self._versions.has(_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _finished(self, number: int | None = None) -> Version:
        snapshot = self.version(number)
        if snapshot.number == 0:
            raise FileNotFoundError(f"there is no finished table in {self.location}")
        return snapshot

    def _require_same_columns(self, snapshot: Version, rows: DataFrame) -> None:
        stored_schema = StructType.fromJson(snapshot.schema)
        if {
            column.name: column.dataType.simpleString() for column in stored_schema
        } != dict(rows.dtypes):
            raise ValueError(f"the rows' columns differ from those of {self.location}")

    def _rows_of(self, snapshot: Version) -> DataFrame:
        base_df = self._scan(snapshot.rows, StructType.fromJson(snapshot.schema))
        if not snapshot.merges:
            return base_df
        changes_df = self._latest_changes(snapshot)
        changed_keys_df = self._scan(
            snapshot.merges, _with_merge_metadata(snapshot)
        ).selectExpr(*snapshot.key)
        return anti_join(base_df, changed_keys_df).union(
            changes_df.filter("NOT _removed").selectExpr(*base_df.columns)
        )

    def _latest_changes(self, snapshot: Version) -> DataFrame:
        changes_df = derive(
            self._scan(snapshot.merges, _with_merge_metadata(snapshot)),
            _age=_age(snapshot),
        )
        return changes_df.filter("_age = 1").drop("_age")

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read subfolders separately and union them, as partition discovery needs a single root."""
        reader = self.spark.read.schema(schema)
        df = stack(reader.parquet(f"{self.location}/{folder}") for folder in folders)
        return df.selectExpr(*schema.names)

    def _write(self, snapshot: Version, rows: DataFrame, layout: Layout) -> str:
        folder = f"{snapshot.number + 1:08}-{uuid.uuid4().hex[:12]}"
        if layout.key:
            rows = rows.sortWithinPartitions(*layout.partition_by, *layout.key)
        writer = rows.write.option("parquet.bloom.filter.adaptive.enabled", "true")
        for column in layout.bloom_filters:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.parquet(
            f"{self.location}/{folder}", partitionBy=list(layout.partition_by) or None
        )
        return folder

    def _commit(self, snapshot: Version, step: Step | None) -> None:
        steps = {**snapshot.steps, step.series: step.number} if step else snapshot.steps
        version = replace(snapshot, number=snapshot.number + 1, steps=steps)
        self._versions.add_text(_file_name(version.number), json.dumps(asdict(version)))
        self._on_commit()


def _with_merge_metadata(snapshot: Version) -> StructType:
    return (
        StructType.fromJson(snapshot.schema)
        .add("_removed", "boolean")
        .add("_merge", "long")
    )


def _age(snapshot: Version) -> str:
    """Return SQL ranking each key's changes: latest merge first, then upserts before tombstones."""
    return f"row_number() OVER (PARTITION BY {', '.join(snapshot.key)} ORDER BY _merge DESC, _removed)"


def _file_name(version_number: int) -> str:
    return f"{version_number:08}.json"
