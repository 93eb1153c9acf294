"""Read JSON Lines record files using their declared schemas."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions import json_values
from starcast.operators.sizing import repartition_across_cores
from starcast.sources import schemas
from starcast.sources.line_numbers import (
    POSITION_COLUMNS,
    assign_line_numbers,
    add_position_columns,
)
from starcast.sources.schemas import RECORD_TABLES, REVIEWS, Field, Table
from starcast.workspace import materialize

STATUS_OK = "ok"
STATUS_BLANK = "blank"
QUARANTINE_NAME = "quarantine"

# Per-file aliases for declared fields, e.g. {"checkin.json": {"time_slots": "time"}}. Aliases are
# resolved per line: the declared name takes precedence if present, even when its value is null.
FieldAliases = Mapping[str, Mapping[str, str]]

_BLANK_LINE_PATTERN = r"\A[ \t\r\n]*\z"
_PARSERS_BY_TYPE = {
    schemas.STRING: json_values.as_string,
    schemas.INTEGER: json_values.as_integer,
    schemas.NUMBER: json_values.as_number,
    schemas.TIMESTAMP: json_values.as_timestamp,
    schemas.COUNT_MAP: json_values.as_counts,
    schemas.JSON_TEXT: json_values.as_json_text,
}


def read_record_file(
    spark: SparkSession,
    path: str,
    table: Table,
    other_names: FieldAliases | None = None,
) -> DataFrame:
    """Parse a JSON Lines file into the columns of ``table`` and materialize the result.

    The job fails if a line is not exactly one JSON object. Blank lines and extra fields are
    ignored. A missing or mistyped field becomes null, so the record is rejected downstream as
    incomplete if the field is required.
    """
    raw_df = json_values.allow_duplicate_keys(spark.read.text(path))
    field_reader = _JsonFieldReader([table], other_names or {})
    line = F.col("value")
    error_message = F.concat(
        F.lit("Malformed JSON line in "), "split.file_path", F.lit(": "), line
    )
    records_df = (
        add_position_columns(raw_df)
        .filter(~line.rlike(_BLANK_LINE_PATTERN))
        .withColumn(
            "members",
            F.coalesce(field_reader.parse(line), F.raise_error(error_message)),
        )
        .select(*POSITION_COLUMNS, *field_reader.typed_fields(table))
    )
    return (
        assign_line_numbers(records_df)
        if table.numbered
        else materialize(records_df.drop(*POSITION_COLUMNS))
    )


def classify_lines(
    lines_df: DataFrame,
    tables: Sequence[Table] = RECORD_TABLES,
    other_names: FieldAliases | None = None,
) -> DataFrame:
    """Validate and parse interleaved lines (``line_no``, ``file_name``, ``raw_line``) in one pass.

    ``status`` is the first match among ``unknown_file``, ``blank``, ``malformed`` (not exactly
    one JSON object), ``missing_field`` (a used field is absent), ``bad_value`` (a required field
    is null or mistyped) and ``ok``. Valid lines get a ``record_id`` and a struct named after their
    table, with ``mapped`` set if a field was read from its alias. Invalid lines keep their
    ``raw_line``. The result is partitioned by ``route``, so each table can be read separately.
    """
    file_name = F.col("file_name")
    raw_line = F.col("raw_line")
    is_ok = F.col("status") == STATUS_OK
    field_reader = _JsonFieldReader(tables, other_names or {})

    def dispatch_by_file(build_expr: Callable[[Table], Column]) -> Column:
        return F.coalesce(
            *[F.when(file_name == t.file_name, build_expr(t)) for t in tables]
        )

    record_structs = {
        table.name: F.when(
            file_name == table.file_name, F.struct(*field_reader.typed_fields(table))
        )
        for table in tables
    }
    status = (
        F.when(~file_name.isin([table.file_name for table in tables]), "unknown_file")
        .when(raw_line.rlike(_BLANK_LINE_PATTERN), STATUS_BLANK)
        .when(F.isnull("members"), "malformed")
        .otherwise(dispatch_by_file(field_reader.record_status))
    )
    classified_df = (
        json_values.allow_duplicate_keys(repartition_across_cores(lines_df))
        .withColumn("members", field_reader.parse(raw_line))
        .withColumns(record_structs)
        .withColumn("status", status)
        .select(
            "line_no",
            "file_name",
            "status",
            F.when(is_ok, dispatch_by_file(lambda t: F.col(t.name)[t.key])).alias(
                "record_id"
            ),
            F.when(~is_ok, raw_line).alias("raw_line"),
            (is_ok & dispatch_by_file(field_reader.uses_other_name)).alias("mapped"),
            *record_structs,
            F.when(is_ok, file_name).otherwise(QUARANTINE_NAME).alias("route"),
        )
    )
    return materialize(classified_df, "route")


def select_accepted_records(
    classified_df: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Return the valid records for ``table``, with ``line_no`` and the table's columns."""
    accepted_df = classified_df.filter(F.col("route") == table.file_name)
    return accepted_df.select("line_no", f"{table.name}.*", *extra_columns)


def select_quarantined_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and status."""
    return classified_df.filter(F.col("route") == QUARANTINE_NAME).select(
        "line_no", "file_name", "status", "raw_line"
    )


class _JsonFieldReader:
    """Extracts the fields of ``tables`` from the ``members`` column produced by ``parse``."""

    def __init__(self, tables: Sequence[Table], other_names: FieldAliases):
        self._others = {
            (file_name, declared_name): alias
            for file_name, aliases in other_names.items()
            for declared_name, alias in aliases.items()
        }
        declared_fields = {
            (t.file_name, field.name)
            for t in (*RECORD_TABLES, REVIEWS)
            for field in t.fields
        }
        if unknown_fields := self._others.keys() - declared_fields:
            raise ValueError(
                f"These aren't declared fields of a JSON file: {sorted(unknown_fields)}."
            )
        candidate_names = [
            self._spellings(table, field) for table in tables for field in table.fields
        ]
        self._names = sorted(set().union(*candidate_names))

    def parse(self, line: Column) -> Column:
        return json_values.parse_object(line, self._names)

    def typed_fields(self, table: Table) -> list[Column]:
        return [
            _PARSERS_BY_TYPE[f.kind](self._value(table, f)).alias(f.name)
            for f in table.fields
        ]

    def record_status(self, table: Table) -> Column:
        missing_checks = [
            self._value(table, field).isNull() for field in table.used_fields
        ]
        invalid_checks = [
            F.isnull(f"{table.name}.{field.name}") for field in table.required_fields
        ]
        return (
            F.when(reduce(or_, missing_checks), "missing_field")
            .when(reduce(or_, invalid_checks), "bad_value")
            .otherwise(STATUS_OK)
        )

    def uses_other_name(self, table: Table) -> Column:
        conditions = [
            f"{declared_path} IS NULL AND {alias_path} IS NOT NULL"
            for declared_path, *alias_paths in (
                self._places(table, field) for field in table.fields
            )
            for alias_path in alias_paths
        ]
        return F.expr(" OR ".join(conditions) or "false")

    def _value(self, table: Table, field: Field) -> Column:
        return F.expr(f"coalesce({', '.join(self._places(table, field))})")

    def _places(self, table: Table, field: Field) -> list[str]:
        return [
            f"members.member_{self._names.index(n)}"
            for n in self._spellings(table, field)
        ]

    def _spellings(self, table: Table, field: Field) -> list[str]:
        alias = self._others.get((table.file_name, field.name))
        return [field.name] if alias is None else [field.name, alias]
