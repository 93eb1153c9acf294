"""Data quality checks to run on the inputs before relying on a model trained on them."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import tables
from starcast.operators import quality, sketches
from starcast.operators.records import union_by_name
from starcast.sources.inputs import InputFolder
from starcast.sources.schemas import BUSINESSES, TEST_PAIRS, TRAIN_PAIRS, USERS
from starcast.workspace import new_scratch_path


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each input that would be rejected, superseded or silently zero-filled."""
    path = new_scratch_path(spark, "validation")
    return tables.validate_inputs(InputFolder(spark, data_dir), path).read(
        "validation_report"
    )


def conflicting_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records with superseded versions, and whether those versions conflict."""
    inputs = InputFolder(spark, data_dir)
    versioned_tables = quality.VERSIONED_TABLES
    return union_by_name(
        *[
            quality.find_conflicting_versions(inputs.read(table), table)
            for table in versioned_tables
        ]
    )


def unknown_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user and business IDs that are referenced but have no profile."""
    inputs = InputFolder(spark, data_dir)
    return quality.find_unknown_ids(
        inputs.site(), inputs.read(TRAIN_PAIRS), inputs.read(TEST_PAIRS)
    )


def near_miss_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown IDs in the pairs that match a profile when spaces and case are ignored."""
    inputs = InputFolder(spark, data_dir)
    pairs = union_by_name(inputs.read(TRAIN_PAIRS), inputs.read(TEST_PAIRS))
    return quality.find_near_miss_ids(
        pairs, inputs.read(USERS), inputs.read(BUSINESSES)
    )


def repeated_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate pairs across the training and test sets, and how much their ratings differ."""
    inputs = InputFolder(spark, data_dir)
    return quality.find_duplicate_pairs(
        inputs.read(TRAIN_PAIRS), inputs.read(TEST_PAIRS)
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each of the five feature lookups misses, for training and test pairs."""
    inputs = InputFolder(spark, data_dir)
    pair_tables = {
        table.name: inputs.read(table) for table in (TRAIN_PAIRS, TEST_PAIRS)
    }
    return quality.compute_lookup_coverage(inputs.site(), pair_tables)


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user and business IDs that account for at least 0.1% of the training pairs."""
    return sketches.find_hot_ids(InputFolder(spark, data_dir).read(TRAIN_PAIRS))
