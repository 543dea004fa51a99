"""Versioned Parquet tables maintained by the jobs: the catalog, the chunk index, collected files and logs.

A table is a list of plain Parquet folders, hash-partitioned by key. An upsert reads the affected partitions, removes
the matching keys with an anti-join, adds the new rows and writes the result to new folders. A small versioned manifest
then lists the folders of every table, so a job's changes become visible atomically. Stored files are never modified or
deleted.

The partition count doubles as a table grows, so partitions stay small regardless of history. A folder written before
a doubling covers several of the new partitions, and is split the next time it is rewritten.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, xxhash64

from gleanery.errors import ConcurrentRunError, GleaneryError
from gleanery.execution import (
    run_concurrently,
    file_bytes,
    coalesce_if_tiny,
    create_local_dataframe,
    observe_metrics,
    null_safe_anti_join,
)
from gleanery.functions.columns import union_all
from gleanery.sources.filesystem import Folder
from gleanery.sources.run_lock import run_lock
from gleanery.sources.tables import PARTITION_KEYS, SCHEMAS

PARTITION_BYTES = 32 << 20
# Also bounds how many partition numbers are collected to the driver for partition pruning.
MAX_PARTITIONS = 1 << 16
# Once a partition has accumulated this many small folders, the next append compacts them into one.
MAX_SMALL_FOLDERS = 8

_NOTES, _PARTITION = "_notes", "partition"


@dataclass(frozen=True)
class Overwrite:
    """Overwrite the whole table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Upsert ``rows``, replacing all existing rows with the same key. Only the affected partitions are rewritten.

    ``cleared`` lists additional keys to delete even if no new row matches them. If ``rows`` is expensive to compute,
    ``within`` can supply the affected keys instead; it must include every key in ``rows``.
    """

    rows: DataFrame
    key: Sequence[str]
    cleared: DataFrame | None = None
    within: DataFrame | None = None


Change = Overwrite | Append | Replace


class Partition(NamedTuple):
    """A folder of ``size`` bytes containing rows where ``hash(key) % of == number``."""

    folder: str
    number: int
    of: int
    size: int


class _Table(NamedTuple):
    schema: str
    version: int
    partition_key: str | None
    partitions: list[Partition]


def _partition_number(key_expr: str, num_partitions: int) -> Column:
    # Cast to string so that a number hashes the same regardless of the width of its type.
    return pmod(xxhash64(expr(key_expr).cast("string")), num_partitions).alias(
        _PARTITION
    )


def _find_overlapping_partitions(
    partitions: Sequence[Partition],
    partition_numbers: Collection[int],
    num_partitions: int,
) -> list[Partition]:
    """Return the partitions that overlap ``partition_numbers``.

    ``num_partitions`` must be at least as large as every partition's ``of``.
    """
    numbers_by_modulus = {
        modulus: {number % modulus for number in partition_numbers}
        for modulus in {partition.of for partition in partitions} | {num_partitions}
    }
    return [
        partition
        for partition in partitions
        if partition.number in numbers_by_modulus[partition.of]
    ]


def _find_partitions_for_keys(table: _Table, *key_dfs: DataFrame) -> list[Partition]:
    """Return the partitions that may contain the given keys."""
    num_partitions = max((partition.of for partition in table.partitions), default=1)
    if num_partitions == 1:
        return table.partitions
    partition_numbers_df = union_all(
        *(
            df.select(_partition_number(table.partition_key, num_partitions))
            for df in key_dfs
        )
    )
    return _find_overlapping_partitions(
        table.partitions,
        [row[0] for row in coalesce_if_tiny(partition_numbers_df).distinct().collect()],
        num_partitions,
    )


def _find_partitions_to_compact(table: _Table) -> list[Partition]:
    small_partitions = [
        partition for partition in table.partitions if partition.size < PARTITION_BYTES
    ]
    folder_counts = Counter(
        (partition.number, partition.of) for partition in small_partitions
    )
    return [
        partition
        for partition in small_partitions
        if folder_counts[partition.number, partition.of] >= MAX_SMALL_FOLDERS
    ]


class Warehouse:
    """A consistent snapshot of the tables under ``root``, as of this instance's creation or last refresh or commit.

    ``notes`` holds numeric progress markers that jobs commit together with their tables for later runs to resume from.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.version = 0
        self.notes: dict[str, int] = {}
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._tables: dict[str, _Table] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest published version."""
        previous_version, step = self.version, 1
        while step:
            if self._versions.has(f"{self.version + step}.json"):
                self.version, step = self.version + step, step * 2
            else:
                step //= 2
        if self.version > previous_version:
            self._tables, self.notes = self._listing(self.version)

    @contextmanager
    def exclusive_run(self) -> Iterator[None]:
        """Hold the run lock, rejecting other runs, while the block reads the latest version and commits the next."""
        with run_lock(Folder(self.spark, f"{self.root}/_runs")):
            self.refresh()
            yield

    def has(self, name: str) -> bool:
        """Return whether the named table has been written."""
        return name in self._tables

    def changed_in(self, name: str) -> int:
        """Return the version in which the named table last changed, or 0 if it has not been written."""
        return self._tables[name].version if self.has(name) else 0

    def read(self, name: str, holding: DataFrame | None = None) -> DataFrame:
        """Read the named table. A table with a declared schema is empty until it is first written.

        Pass a DataFrame of keys as ``holding`` to prune partitions. The result may still include rows with other keys.
        """
        table = self._table(name)
        return self._scan(
            table.schema,
            (
                table.partitions
                if holding is None
                else _find_partitions_for_keys(table, holding)
            ),
        )

    def read_changed(self, since_version: int, *names: str) -> list[DataFrame]:
        """Read from each table the partitions that changed in any of them after ``since_version``.

        The tables must share a partition key.
        """
        tables, (previous_tables, _) = {
            name: self._table(name) for name in names
        }, self._listing(since_version)
        old_partitions = {
            partition
            for name in names
            if name in previous_tables
            for partition in previous_tables[name].partitions
        }
        current_partitions = {
            partition for table in tables.values() for partition in table.partitions
        }
        num_partitions = max(
            (partition.of for partition in old_partitions | current_partitions),
            default=1,
        )
        changed_numbers = sorted(
            {
                number
                for partition in old_partitions ^ current_partitions
                for number in range(partition.number, num_partitions, partition.of)
            }
        )

        def read_changed_partitions(table: _Table) -> DataFrame:
            df = self._scan(
                table.schema,
                _find_overlapping_partitions(
                    table.partitions, changed_numbers, num_partitions
                ),
            )
            if len(changed_numbers) in (0, num_partitions):
                return df
            return df.filter(
                _partition_number(table.partition_key, num_partitions).isin(
                    changed_numbers
                )
            )

        return list(map(read_changed_partitions, tables.values()))

    def highest_id(self, name: str, column: str) -> int:
        """Return an id column's high-water mark, or 0. It is computed once, then updated from each write's metrics."""
        if (note_key := f"highest {name}.{column}") not in self.notes:
            df = coalesce_if_tiny(self.read(name))
            self.notes[note_key] = (
                (df.agg(F.max(column)).first()[0] or 0) if self.has(name) else 0
            )
        return self.notes[note_key]

    def adopt(self, **folders: str) -> None:
        """Register existing Parquet folders as tables with a declared schema. The folders are never modified.

        The first upsert into such a table writes a partitioned copy of it.
        """
        if existing_names := [name for name in folders if self.has(name)]:
            raise GleaneryError(
                f"The warehouse at {self.root} has {', '.join(existing_names)} already."
            )

        def build_table_metadata(name: str, folder: Folder) -> _Table:
            partition = Partition(folder.uri, 0, 1, folder.size())
            return self._table(name)._replace(
                version=self.version + 1, partitions=[partition]
            )

        self._publish(
            {
                name: build_table_metadata(name, Folder(self.spark, folder))
                for name, folder in folders.items()
            },
            {},
        )

    def commit(
        self, notes: Mapping[str, int] | None = None, /, **changes: Change
    ) -> None:
        """Write the changes to the named tables concurrently, then publish them and the notes atomically."""
        results = run_concurrently(
            self.spark,
            *(partial(self._write, name, change) for name, change in changes.items()),
        )
        max_ids = {
            note_key: value
            for _, metrics in results
            for note_key, value in metrics.items()
        }
        self._publish(
            {name: table for name, (table, _) in zip(changes, results)},
            {**max_ids, **(notes or {})},
        )

    def compact(self, *names: str) -> None:
        """Rewrite tables with one folder per partition."""
        with self.exclusive_run():
            self.commit(**{name: Overwrite(self.read(name)) for name in names})

    def _table(self, name: str) -> _Table:
        if not self.has(name) and name not in SCHEMAS:
            raise GleaneryError(f"The warehouse at {self.root} has no table {name!r}.")
        return self._tables.get(name) or _Table(
            SCHEMAS[name], 0, PARTITION_KEYS.get(name), []
        )

    def _scan(self, schema: str, partitions: Sequence[Partition]) -> DataFrame:
        folders = [partition.folder for partition in partitions]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_local_dataframe(self.spark, [], schema)
        )

    def _write(self, name: str, change: Change) -> tuple[_Table, dict[str, int]]:
        """Write one change and return the updated table metadata and id high-water marks."""
        new_df = change.rows
        schema = change.rows.schema.toNullable().toDDL()
        table = self._tables.get(name) or _Table(
            schema, 0, PARTITION_KEYS.get(name), []
        )
        match change:
            case Overwrite():
                table, partitions_to_rewrite, retained_df = (
                    table._replace(partitions=[]),
                    [],
                    None,
                )
            case Append():
                partitions_to_rewrite = _find_partitions_to_compact(table)
                retained_df = (
                    self._scan(schema, partitions_to_rewrite)
                    if partitions_to_rewrite
                    else None
                )
            case Replace(
                key=key_columns, cleared=delete_keys_df, within=affected_keys_df
            ):
                table = table._replace(
                    partition_key=table.partition_key
                    or f"struct({', '.join(key_columns)})"
                )
                key_dfs = [
                    df
                    for df in (
                        new_df if affected_keys_df is None else affected_keys_df,
                        delete_keys_df,
                    )
                    if df is not None
                ]
                partitions_to_rewrite = _find_partitions_for_keys(table, *key_dfs)
                all_keys_df = union_all(*(df.select(*key_columns) for df in key_dfs))
                retained_df = (
                    null_safe_anti_join(
                        self._scan(schema, partitions_to_rewrite), all_keys_df
                    )
                    if partitions_to_rewrite
                    else None
                )

        total_bytes = file_bytes(new_df) + sum(
            partition.size for partition in table.partitions
        )
        num_partitions = (
            min(MAX_PARTITIONS, 1 << (total_bytes // PARTITION_BYTES).bit_length())
            if table.partition_key
            else 1
        )
        new_partitions, max_ids = self._write_partitions(
            name,
            new_df if retained_df is None else new_df.union(retained_df),
            table,
            num_partitions,
        )
        partitions = sorted(
            {*table.partitions, *new_partitions} - {*partitions_to_rewrite}
        )
        return (
            _Table(schema, self.version + 1, table.partition_key, partitions),
            max_ids,
        )

    def _write_partitions(
        self, name: str, df: DataFrame, table: _Table, num_partitions: int
    ) -> tuple[list[Partition], dict]:
        folder = Folder(
            self.spark, f"{self.root}/{name}/{self.version + 1}-{uuid.uuid4().hex}"
        )
        if num_partitions > 1:
            # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
            df = df.select(
                "*", _partition_number(table.partition_key, num_partitions)
            ).hint("rebalance", _PARTITION)
        columns_by_note = {f"highest {name}.{column}": column for column in df.columns}
        max_id_exprs = {
            note_key: f"greatest(max({columns_by_note[note_key]}), {value})"
            for note_key, value in self.notes.items()
            if note_key in columns_by_note
        }
        df, get_metrics = observe_metrics(df, **max_id_exprs)
        df.write.parquet(
            folder.uri, partitionBy=[_PARTITION] if num_partitions > 1 else None
        )
        if num_partitions == 1:
            return [Partition(folder.uri, 0, 1, folder.size())], get_metrics()
        folder_sizes = folder.subfolder_sizes().items()
        return [
            Partition(uri, int(uri.rpartition("=")[2]), num_partitions, size)
            for uri, size in folder_sizes
        ], get_metrics()

    def _listing(self, version: int) -> tuple[dict[str, _Table], dict[str, int]]:
        manifest = (
            json.loads(self._versions.read(f"{version}.json")) if version > 0 else {}
        )
        notes, tables = manifest.pop(_NOTES, {}), {}
        for name, fields in manifest.items():
            tables[name] = _Table(
                **fields
                | {"partitions": [Partition(*entry) for entry in fields["partitions"]]}
            )
        return tables, notes

    def _publish(
        self, changed_tables: dict[str, _Table], notes: Mapping[str, int]
    ) -> None:
        tables = self._tables | changed_tables
        notes = {**self.notes, **notes}
        manifest_json = json.dumps(
            {name: table._asdict() for name, table in tables.items()} | {_NOTES: notes}
        )
        if not self._versions.publish(f"{self.version + 1}.json", manifest_json):
            raise ConcurrentRunError(
                f"Another run changed {self.root} meanwhile; this one had no effect."
            )
        self.version, self._tables, self.notes = self.version + 1, tables, notes
