"""Strict parsing of JSON text whose type varies from row to row.

Values are stored as variants, which distinguish the number ``7`` from the string ``"7"``. The
``as_`` functions return null on a JSON type mismatch instead of coercing the value.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arithmetic import finite_or_null
from starcast.functions.binding import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_keys(df: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys in ``df``'s session, keeping the last value of each key.

    Spark rejects such objects by default, and only exposes this option as a session config.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_json(
    text: Column, options: Mapping[str, str] = STRICT_JSON_OPTIONS
) -> Column:
    """Parse ``text`` into a variant, or null unless it is exactly one JSON value."""
    return _parse_strict(text, "variant", ("", ""), F.to_json, options)


def parse_object(text: Column, names: Sequence[str]) -> Column:
    """Parse ``text`` into a struct of variants, or null unless it is exactly one JSON object.

    The key that exactly matches ``names[i]`` becomes the field ``member_i``. A missing key yields
    SQL null, which is distinct from JSON null. Other members are validated but not materialized.
    """
    named_fields = ", ".join(f"`{name.replace('`', '``')}` variant" for name in names)
    indexed_fields = ", ".join(f"member_{index} variant" for index in range(len(names)))
    schema = f"struct<{named_fields}, _seal string>"
    parsed = _parse_strict(text, schema, ('{"_seal":', "}"), lambda item: item["_seal"])
    return parsed.cast(f"struct<{indexed_fields}, _seal string>")


def array_length(text: Column) -> Column:
    """Return the number of elements, or null unless ``text`` is exactly one JSON array."""
    elements = _parse_strict(
        text, "array<string>", ("[", "]"), lambda item: F.get(item, 0)
    )
    return F.array_size(elements).cast("bigint")


def distinct_strings(text: Column) -> Column:
    """Return the distinct string elements, or null unless ``text`` is exactly one JSON array."""
    strings = F.transform(_cast(parse_json(text), "array<variant>"), as_string)
    return F.array_distinct(F.array_compact(strings))


def get_json_type(value: Column) -> Column:
    """Return ``string``, ``boolean``, ``null``, ``nested`` (object or array) or ``number``."""
    return let(
        F.schema_of_variant(value),
        lambda schema: F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.rlike("^(OBJECT|ARRAY)"), "nested")
        .when(schema.isNotNull(), "number"),
    )


def as_string(value: Column) -> Column:
    """Extract the content of a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", _cast(value, "string"))


def as_integer(value: Column) -> Column:
    """Extract an integer literal that fits in 64 bits; ``7.0`` returns null."""
    # Casting via a string is several times faster than Spark's direct cast from a variant.
    return F.when(_is_integer(value), F.to_json(value).try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Extract any finite JSON number as a double."""
    return finite_or_null(F.to_json(value).try_cast("double"))


def as_timestamp(value: Column) -> Column:
    """Parse a JSON string as a timestamp without time zone."""
    return as_string(value).try_cast("timestamp_ntz")


def as_variant_map(value: Column) -> Column:
    """Extract the top-level members of a JSON object as a map of key to variant."""
    return _cast(value, "map<string,variant>")


def as_counts(value: Column) -> Column:
    """Extract a JSON object as a map if it is empty or all its values are integers."""
    all_integers = F.forall(F.map_values(as_variant_map(value)), _is_integer)
    return F.when(
        all_integers,
        F.from_json(F.to_json(value), "map<string,bigint>", STRICT_JSON_OPTIONS),
    )


def as_json_text(value: Column) -> Column:
    """Serialize any value as JSON text, mapping JSON null to SQL null."""
    return F.when(~F.is_variant_null(value), F.to_json(value))


def _parse_strict(
    text: Column,
    sql_type: str,
    sentinel_wrapper: tuple[str, str],
    extract_sentinel: Callable[[Column], Column],
    options: Mapping[str, str] = STRICT_JSON_OPTIONS,
) -> Column:
    """Parse ``text`` as ``sql_type``, returning null if there is trailing content.

    Spark's parsers stop after the first value and ignore the rest, so the text is parsed as
    ``[text, sentinel]``. The sentinel is a hash of the text, wrapped to match ``sql_type``. It is
    the second element only if there is no trailing content.
    """
    prefix, suffix = sentinel_wrapper
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), sentinel, F.lit(f"{suffix}]")
    )
    return let(
        F.from_json(wrapped, f"array<{sql_type}>", dict(options)),
        lambda items: F.when(
            extract_sentinel(F.get(items, 1)) == sentinel, F.get(items, 0)
        ),
    )


def _is_integer(value: Column) -> Column:
    return F.schema_of_variant(value) == "BIGINT"


def _cast(value: Column, sql_type: str) -> Column:
    return F.try_variant_get(value, "$", sql_type)
