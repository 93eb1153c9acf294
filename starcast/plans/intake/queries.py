"""Ingestion of raw lines from incremental batches into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs import tables
from starcast.operators.activity import ACTIVITY_STATISTIC_COLUMNS
from starcast.operators.attributes import add_attribute_count
from starcast.operators.features import unpack_vector
from starcast.operators.pairs import PAIR_ROW_COLUMNS
from starcast.operators.records import union_by_name
from starcast.sources.inputs import InputFolder
from starcast.sources.pair_files import STATUS_BAD_HEADER
from starcast.sources.schemas import CSV_LINES, JSON_LINES, TEST_PAIRS
from starcast.workspace import new_scratch_path


def read_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs from all incoming CSV files, each with its label and parse status."""
    lines = InputFolder(spark, data_dir).read(CSV_LINES)
    store = tables.load_pair_files(lines, new_scratch_path(spark, "pair_files"))
    quarantined = store.read("quarantined_files").filter(
        "NOT is_header AND trim(raw_line) != ''"
    )
    return union_by_name(
        store.read("pairs"),
        quarantined.select(
            "line_no", "file_name", F.lit(STATUS_BAD_HEADER).alias("status")
        ),
    )
