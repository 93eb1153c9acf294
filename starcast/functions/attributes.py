"""Parse business attributes and encode their values as numeric features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.arithmetic import finite_or_null
from starcast.functions.binding import let
from starcast.functions.json_values import (
    as_variant_map,
    as_string,
    get_json_type,
    parse_json,
)
from starcast.functions.python_literals import parse_python_literal

# Attribute values treated as true and false, matched case-insensitively.
TRUTHY_VALUES = ("true", "yes", "free", "full_bar", "beer_and_wine")
FALSY_VALUES = ("false", "no", "none")

NESTED_PLACEHOLDER = "<nested>"

_DIGITS = "[0-9]+"


def parse_attribute_map(attributes: Column) -> Column:
    """Parse JSON text into a map of attribute name to variant, or null if it has no attributes.

    Accepts a JSON object, or a JSON string containing a Python dict literal.
    """
    return let(
        parse_json(attributes),
        lambda value: F.coalesce(
            as_variant_map(value),
            as_variant_map(let(as_string(value), parse_python_literal)),
        ),
    )


def encode_attribute(value: Column) -> Column:
    """Encode an attribute value as a non-null double.

    Booleans map to 1 or 0, truthy strings to 1, and numbers and digit strings to their numeric
    value. Everything else maps to 0, including missing attributes. Strings aren't trimmed and
    nested values aren't flattened.
    """
    truthy_patterns = ["true", *[f'"{word}"' for word in TRUTHY_VALUES]]
    encoded = let(
        F.to_json(value),
        lambda json_text: F.when(_matches_any(json_text, *truthy_patterns), 1.0).when(
            _matches_any(json_text, f"-?{_DIGITS}.*", f'"{_DIGITS}"'),
            finite_or_null(F.btrim(json_text, F.lit('"')).try_cast("double")),
        ),
    )
    return F.coalesce(encoded, F.lit(0.0))


def encode_attributes(attributes: Column, vocabulary: Sequence[str]) -> Column:
    """Return the encoded value of each vocabulary attribute, in vocabulary order."""
    return F.transform(get_vocabulary_values(attributes, vocabulary), encode_attribute)


def get_vocabulary_values(attributes: Column, vocabulary: Sequence[str]) -> Column:
    """Return the variant for each attribute in vocabulary order, with null for missing ones."""
    names = F.lit(list(vocabulary)).cast("array<string>")
    return let(
        parse_attribute_map(attributes),
        lambda attribute_map: F.transform(
            names, lambda name: F.try_element_at(attribute_map, name)
        ),
    )


def get_unrecognized_value(value: Column) -> Column:
    """Return the text of a value that defaults to 0, or null if an encoding rule matches it."""
    text = as_string(value)
    return F.when(
        (get_json_type(value) == "nested") | text.startswith("{"), NESTED_PLACEHOLDER
    ).when(~_matches_any(text, _DIGITS, *TRUTHY_VALUES, *FALSY_VALUES), text)


def _matches_any(text: Column, *patterns: str) -> Column:
    return text.rlike(rf"(?i)\A(?:{'|'.join(patterns)})\z")
