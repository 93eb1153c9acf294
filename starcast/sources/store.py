"""A versioned store of Parquet tables with atomic multi-table commits.

Each change is written to a new folder, then committed by a numbered JSON manifest that lists each
table's folders. Readers see the previous version until the manifest exists, so a job can safely
be interrupted at any point. Nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.operators.records import get_latest_per_key, upsert_by_key, filter_by_keys
from starcast.sources import filesystem
from starcast.workspace import map_concurrently

# Upserts are merge-on-read: each writes only its own rows until the folder count exceeds this.
MAX_UPSERT_FOLDERS = 16
# The newest folders are then compacted into one. An older folder is included only if it is at most
# this many times their total size, so a large table is rewritten only after comparably large upserts.
COMPACTION_RATIO = 2


@dataclass(frozen=True)
class Replace:
    """Replace the table's contents with ``rows``."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing stored rows with the same ``key``. Keys in ``rows`` must be unique."""

    table: str
    rows: DataFrame
    key: str


Change = Replace | Append | Upsert


@dataclass(frozen=True)
class Store:
    """An immutable snapshot of the tables under ``root``. Supports one writer at a time."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        """Open the latest published version, or an empty store if there is none."""
        manifest_paths = filesystem.glob_paths(
            spark, f"{root}/_versions/*.json", last=1
        )
        manifest = (
            json.loads(filesystem.read_text(spark, manifest_paths[0]))
            if manifest_paths
            else {}
        )
        return cls(spark, str(root), **manifest)

    def read(self, table: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read ``table`` at this version, optionally filtered to the keys in ``keys_df``.

        The filter is applied to each folder before merging, so looking up a small batch of keys
        scans the table without shuffling it.
        """
        if table not in self.tables:
            raise KeyError(
                f"{self.root} holds no table {table}; it has {sorted(self.tables)}."
            )
        return self._merged(self.tables[table], keys_df)

    def includes(self, table: str, source: str) -> bool:
        """Return whether ``source`` has been applied to ``table`` since it was last replaced."""
        return table in self.tables and source in self.tables[table]["sources"]

    def stage(self, *changes: Change, sources: Sequence[str] = ()) -> "Store":
        """Write changes to distinct tables concurrently, visible only in the returned store.

        ``sources`` identifies where the changes came from and is recorded in each table's metadata.
        """
        entries = map_concurrently(
            self.spark, lambda change: self._write(change, sources), changes
        )
        staged_tables = {
            change.table: entry for change, entry in zip(changes, entries, strict=True)
        }
        return replace(self, tables={**self.tables, **staged_tables})

    def without(self, *tables: str) -> "Store":
        """Stage dropping ``tables`` from the next version. Their files remain for earlier versions."""
        remaining_tables = {
            name: entry for name, entry in self.tables.items() if name not in tables
        }
        return replace(self, tables=remaining_tables)

    def with_properties(self, **properties: Any) -> "Store":
        """Stage small JSON-serializable metadata values to be committed with the tables."""
        return replace(self, properties={**self.properties, **properties})

    def publish(self) -> "Store":
        """Atomically commit all staged changes. Fails if another writer published first."""
        version = self.version + 1
        manifest = {
            "version": version,
            "tables": self.tables,
            "properties": self.properties,
        }
        temp_path = f"{self.root}/_versions/{uuid.uuid4().hex}.draft"
        filesystem.write_text(self.spark, temp_path, json.dumps(manifest))
        filesystem.rename(
            self.spark, temp_path, f"{self.root}/_versions/{version:012d}.json"
        )
        return replace(self, version=version)

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for the next version of ``name``, relative to the root."""
        return f"{name}/{self.version + 1:012d}-{uuid.uuid4().hex}"

    def path_of(self, folder: str) -> str:
        """Return the full path of a folder in this store."""
        return f"{self.root}/{folder}"

    def _write(self, change: Change, new_sources: Sequence[str]) -> dict:
        key = change.key if isinstance(change, Upsert) else None
        df, folders, sources = change.rows, [], []
        if change.table in self.tables and not isinstance(change, Replace):
            existing_entry = self.tables[change.table]
            if existing_entry["key"] not in (None, key):
                raise ValueError(
                    f"{change.table} can only be upserted by {existing_entry['key']}."
                )
            df = df.select(*StructType.fromJson(existing_entry["schema"]).names)
            folders = existing_entry["folders"]
            sources = existing_entry["sources"]
        entry = {
            "schema": df.schema.jsonValue(),
            "key": key,
            "folders": [*folders, self._written(change.table, df)],
            "sources": [*sources, *new_sources],
        }
        needs_compaction = key and len(entry["folders"]) > MAX_UPSERT_FOLDERS
        return self._folded(change.table, entry) if needs_compaction else entry

    def _folded(self, table: str, entry: dict) -> dict:
        folders = entry["folders"]
        sizes = [
            filesystem.get_size_bytes(self.spark, self.path_of(folder))
            for folder in folders
        ]
        start_index = len(folders) - 2
        while start_index and sizes[start_index - 1] <= COMPACTION_RATIO * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        compacted_folder = self._written(
            table, self._merged({**entry, "folders": folders[start_index:]})
        )
        return {**entry, "folders": [*folders[:start_index], compacted_folder]}

    def _written(self, table: str, df: DataFrame) -> str:
        folder = self.new_folder(table)
        df.write.parquet(self.path_of(folder))
        return folder

    def _merged(self, entry: dict, keys_df: DataFrame | None = None) -> DataFrame:
        def read_folders(*folders: str) -> DataFrame:
            reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
            df = reader.parquet(*map(self.path_of, folders))
            return df if keys_df is None else filter_by_keys(df, keys_df)

        if entry["key"] is None or len(entry["folders"]) == 1:
            return read_folders(*entry["folders"])
        base_df, *upsert_dfs = map(read_folders, entry["folders"])
        return upsert_by_key(
            base_df, _merge_upserts(upsert_dfs, entry["key"]), entry["key"]
        )


def _merge_upserts(upsert_dfs: list[DataFrame], key: str) -> DataFrame:
    if len(upsert_dfs) == 1:
        return upsert_dfs[0]
    indexed_dfs = [
        df.withColumn("_upsert", F.lit(index)) for index, df in enumerate(upsert_dfs)
    ]
    return get_latest_per_key(
        reduce(DataFrame.unionByName, indexed_dfs), key, "_upsert"
    ).drop("_upsert")
