"""Assign line numbers in file order, even though Spark reads file splits in parallel."""

import posixpath
import re
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.workspace import materialize

POSITION_COLUMNS = ("split", "row_id")


def add_position_columns(raw_df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS``. ``raw_df`` must come directly from a file reader."""
    return raw_df.select(
        "*",
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def assign_line_numbers(df: DataFrame) -> DataFrame:
    """Replace ``POSITION_COLUMNS`` with a unique ``line_no`` that increases by file, then by line.

    The rows are materialized to keep their IDs stable and avoid reparsing. They are never sorted
    or moved to a single partition: only a summary with one row per file split is sorted.
    """
    materialized_df = materialize(df)
    splits_df = materialized_df.groupBy("split").agg(
        F.max("row_id").alias("last_id"),
        (F.max("row_id") - F.min("row_id") + 1).alias("span"),
    )
    last_line_no = F.sum("span").over(Window.orderBy("split"))
    offsets_df = materialize(
        splits_df.select("split", (last_line_no - F.col("last_id")).alias("shift"))
    )
    return materialized_df.join(offsets_df, "split").select(
        (F.col("row_id") + F.col("shift")).alias("line_no"),
        *[name for name in materialized_df.columns if name not in POSITION_COLUMNS],
    )


def read_lines(spark: SparkSession, path: str, parted: Sequence[str] = ()) -> DataFrame:
    """Read a file, folder or glob into ``line_no``, ``file_name`` and ``raw_line`` columns.

    ``file_name`` is relative to the files' deepest common folder, so same-named files in different
    folders stay distinct. Part files in a folder listed in ``parted`` are treated as a single file.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True)
    common_prefix = urlparse(posixpath.commonprefix(raw_df.inputFiles())).path
    common_folder = common_prefix[: common_prefix.rfind("/") + 1]
    relative_path = F.regexp_extract(
        "split.file_path", f"{re.escape(common_folder)}(.*)", 1
    )
    parent_name = F.split_part("split.file_path", F.lit("/"), F.lit(-2))
    encoded_name = F.when(parent_name.isin(*parted), parent_name).otherwise(
        relative_path
    )
    # Paths are percent-encoded. Escape plus signs first, or URL decoding turns them into spaces.
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )
    lines_df = add_position_columns(raw_df).select(
        *POSITION_COLUMNS, file_name, F.col("value").alias("raw_line")
    )
    return assign_line_numbers(lines_df)
