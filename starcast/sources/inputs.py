"""A common interface for reading inputs from Parquet tables or raw JSON Lines and CSV files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starcast.sources import filesystem
from starcast.sources.json_records import FieldAliases, read_record_file
from starcast.sources.line_numbers import read_lines
from starcast.sources.pair_files import read_pair_csv
from starcast.sources.schemas import JSON_LINES, RECORD_TABLES, TEST_PAIRS, Table
from starcast.workspace import map_concurrently


class SourceTables(NamedTuple):
    """The five record tables that the model's features are derived from."""

    users: DataFrame
    businesses: DataFrame
    checkins: DataFrame
    photos: DataFrame
    tips: DataFrame


class InputFolder:
    """Reads each input from a directory as ``<table>.parquet``, falling back to its raw file.

    Tables are opened lazily, so the directory only needs those that a job reads.
    ``other_names`` provides aliases for JSON fields whose names differ from the declared schema.
    """

    def __init__(
        self, spark: SparkSession, path: str, other_names: FieldAliases | None = None
    ):
        self.spark = spark
        self.other_names = other_names
        self.path = str(path)
        self._opened: dict[str, DataFrame] = {}

    def parquet_path(self, table: Table) -> str:
        """Return the Parquet path for ``table``."""
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table`` with its declared schema."""
        if table.name not in self._opened:
            self._opened[table.name] = self._open(table)
        return self._opened[table.name]

    def site(self) -> SourceTables:
        """Read all five record tables concurrently."""
        return SourceTables(*map_concurrently(self.spark, self.read, RECORD_TABLES))

    def _open(self, table: Table) -> DataFrame:
        parquet_path = self.parquet_path(table)
        if table.file_name is None or filesystem.exists(self.spark, parquet_path):
            return self.spark.read.schema(table.schema).parquet(parquet_path)
        raw_paths = filesystem.glob_paths(self.spark, f"{self.path}/{table.file_name}")
        if len(raw_paths) != 1:
            raise FileNotFoundError(
                f"{self.path} needs {table.name}.parquet or exactly one {table.file_name}; "
                f"found {len(raw_paths)}."
            )
        if table.file_name.endswith(".csv"):
            return read_pair_csv(self.spark, raw_paths[0])
        return read_record_file(self.spark, raw_paths[0], table, self.other_names)


def open_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read line-numbered pairs from a CSV file, or from Parquet if the path ends in ``.parquet``."""
    if _is_parquet(path):
        return spark.read.schema(TEST_PAIRS.schema).parquet(path)
    return read_pair_csv(spark, path)


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from text files, or from Parquet if the path ends in ``.parquet``.

    Each of the five record files may also be a directory of part files.
    """
    if _is_parquet(path):
        return spark.read.schema(JSON_LINES.schema).parquet(path)
    return read_lines(spark, path, parted=[table.file_name for table in RECORD_TABLES])


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
