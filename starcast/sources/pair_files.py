"""Read CSV files of user-business pairs, resolving columns by header name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.csv_fields import split_csv_line
from starcast.functions.ratings import parse_rating
from starcast.operators.joins import join_lookup_tables
from starcast.operators.sizing import repartition_across_cores
from starcast.sources.line_numbers import (
    POSITION_COLUMNS,
    assign_line_numbers,
    add_position_columns,
)

STATUS_BAD_HEADER = "bad_header"

_ID_COLUMNS = ("user_id", "business_id")
_PAIR_COLUMNS = (*_ID_COLUMNS, "stars")


def read_pair_csv(
    spark: SparkSession, path: str, value_column: str = "stars"
) -> DataFrame:
    """Read pairs from a CSV file, or from part files with the same header.

    The result has ``line_no``, both ID columns and ``value_column`` as a string. Rows are numbered
    consecutively from 1. ``value_column`` is all null if it is missing from the header.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    missing_columns = [name for name in _ID_COLUMNS if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"The header of {path} lacks {' and '.join(missing_columns)}.")
    raw_value = (
        F.col(value_column)
        if value_column in raw_df.columns
        else F.lit(None).cast("string")
    )
    pairs_df = add_position_columns(
        raw_df.select(*_ID_COLUMNS, raw_value.alias(value_column), "_metadata")
    )
    return assign_line_numbers(
        pairs_df.select(*POSITION_COLUMNS, *_ID_COLUMNS, value_column)
    )


def parse_pair_lines(lines_df: DataFrame) -> DataFrame:
    """Parse pairs from the lines of multiple CSV files, using each file's first line as its header.

    Blank lines are skipped and duplicates are kept. ``status`` is ``bad_header`` (the header lacks
    an ID column, so the values are null), ``unlabelled``, ``bad_label`` or ``labelled``.
    """
    non_blank_df = repartition_across_cores(lines_df).filter(F.trim("raw_line") != "")
    df = join_lookup_tables(
        non_blank_df, {"file_name": _parse_header_layouts(lines_df)}
    )
    df = df.filter(F.col("line_no") > F.col("header_line_no"))
    df = df.withColumn(
        "fields", F.when(F.col("readable"), split_csv_line(F.col("raw_line")))
    )
    df = df.withColumns(
        {name: F.get("fields", f"{name}_index") for name in _PAIR_COLUMNS}
    )
    df = df.withColumn("label", parse_rating(F.col("stars")))
    status = (
        F.when(~F.col("readable"), STATUS_BAD_HEADER)
        .when(F.isnull("stars"), "unlabelled")
        .when(F.isnull("label"), "bad_label")
        .otherwise("labelled")
    )
    return df.select(
        "line_no", "file_name", *_ID_COLUMNS, "label", status.alias("status")
    )


def select_bad_header_file_lines(lines_df: DataFrame) -> DataFrame:
    """Return all lines, including the header, of files whose header lacks an ID column."""
    bad_headers_df = (
        _parse_header_layouts(lines_df)
        .filter(~F.col("readable"))
        .select("file_name", "header_line_no")
    )
    return join_lookup_tables(
        lines_df, {"file_name": bad_headers_df}, how="inner"
    ).select(
        "line_no",
        "file_name",
        "raw_line",
        (F.col("line_no") == F.col("header_line_no")).alias("is_header"),
    )


def _parse_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line number and the index of each pair column (-1 if missing)."""

    def get_column_index(name: str) -> Column:
        return (F.array_position("names", name) - 1).cast("int")

    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        F.min_by("raw_line", "line_no").alias("header"),
    )
    return headers_df.withColumn("names", split_csv_line(F.col("header"))).select(
        "file_name",
        "header_line_no",
        (F.least(*map(get_column_index, _ID_COLUMNS)) >= 0).alias("readable"),
        *[get_column_index(name).alias(f"{name}_index") for name in _PAIR_COLUMNS],
    )
