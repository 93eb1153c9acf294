import ast
import json
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.functions import attributes, json_values
from starcast.functions.arithmetic import safe_ratio, is_finite
from starcast.functions.csv_fields import split_csv_line
from starcast.functions.dates import tenure_days
from starcast.functions.python_literals import parse_python_literal
from starcast.functions.ratings import clip_rating, format_rating, parse_rating
from tests.builders import apply_column_function


@pytest.fixture(autouse=True, scope="module")
def repeated_keys(spark):
    json_values.allow_duplicate_keys(spark.range(1))


def assert_column_function_outputs(
    spark, function, cases: dict, sql_type: str = "string"
):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, sql_type)))
        == cases
    )


def parse_to_python(spark, parse, texts) -> list:
    serialized = apply_column_function(
        spark, lambda text: F.to_json(parse(text)), texts
    )
    return ["unreadable" if text is None else json.loads(text) for text in serialized]


def test_parse_rating_accepts_only_finite_decimals(spark):
    valid = {
        "4": 4.0,
        " 4.0 ": 4.0,
        "0": 0.0,
        "6.0": 6.0,
        "-1": -1.0,
        ".5": 0.5,
        "4e0": 4.0,
    }
    invalid = [
        None,
        "",
        " ",
        "four",
        "4,0",
        "NaN",
        "Infinity",
        "1e999",
        "4f",
        "0x4p0",
        "4 0",
        "４",
    ]
    assert_column_function_outputs(
        spark, parse_rating, {**valid, **dict.fromkeys(invalid)}
    )


def test_clip_rating_clamps_scores_and_returns_null_for_missing(spark):
    scores = [0.2, 5.7, 3.3, math.inf, -math.inf, math.nan, None]
    assert apply_column_function(spark, clip_rating, scores, "double") == [
        1,
        5,
        3.3,
        5,
        1,
        None,
        None,
    ]


def test_format_rating_matches_python_formatting(spark):
    ratings = [1 + step / 2000 for step in range(8001)]
    assert apply_column_function(spark, format_rating, ratings, "double") == [
        f"{r:.2f}" for r in ratings
    ]


def test_is_finite_never_returns_null(spark):
    numbers = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert (
        apply_column_function(spark, is_finite, numbers, "double")
        == [True] * 2 + [False] * 4
    )


def test_safe_ratio_clamps_divisor_to_at_least_one(spark):
    cases = {0.0: 6.0, 0.5: 6.0, -3.0: 6.0, 4.0: 1.5}
    assert_column_function_outputs(
        spark, lambda divisor: safe_ratio(F.lit(6), divisor), cases, "double"
    )


def test_tenure_days_requires_valid_date_only_string(spark):
    invalid = [None, "", "2015", "2015-02-30", "15-01-01", "2015/01/01", "0000-01-01"]
    invalid += [" 2015-01-01", "2015-01-01\n", "2015-01-01 10:00:00", "２０１５-01-01"]
    cases = {
        "2023-12-31": 1,
        "2015-9-8": 3037,
        "2025-01-01": 0,
        **dict.fromkeys(invalid, 0),
    }
    assert_column_function_outputs(spark, tenure_days, cases)
    assert_column_function_outputs(
        spark, lambda text: tenure_days(text, date(2025, 1, 2)), {"2025-01-01": 1}
    )


def test_parse_json_requires_exactly_one_standard_value(spark):
    valid = ['{"a": 1}', " [1] ", "null", '"x"', '{"a": {"b": 1, "b": 2}}']
    # Synthetic, deliberately malformed JSON.
    malformed = [
        "",
        "{",
        '{"a": 1} x',
        "{}{}",
        "{}]",
        "1,2",
        "{'a': 1}",
        "NaN",
        "[1,]",
        "01",
        None,
    ]
    expected = [json.loads(text) for text in valid] + ["unreadable"] * len(malformed)
    assert parse_to_python(spark, json_values.parse_json, valid + malformed) == expected


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (json_values.as_string, {'"7"': "7", "7": None, "null": None, "true": None}),
        (
            json_values.as_integer,
            {"7": 7, "7.0": None, "7e0": None, '"7"': None, str(2**63): None},
        ),
        (
            json_values.as_number,
            {"7": 7.0, "2.5": 2.5, "1e999": None, '"7"': None, "true": None},
        ),
        (
            json_values.as_counts,
            {"{}": {}, '{"a": 1}': {"a": 1}, '{"a": "1"}': None, '"{}"': None},
        ),
    ],
)
def test_json_readers_do_not_coerce_types(spark, reader, cases):
    assert_column_function_outputs(
        spark, lambda text: reader(json_values.parse_json(text)), cases
    )


def test_array_length_is_null_for_non_arrays(spark):
    non_arrays = ['"[1,2]"', '"a, b"', "{}", "[1", "['a']", "[1] 2", None]
    assert_column_function_outputs(
        spark,
        json_values.array_length,
        {"[2015,null]": 2, "[]": 0, **dict.fromkeys(non_arrays)},
    )


def test_distinct_strings_skips_non_string_elements(spark):
    cases = {'["a", 7, null, "a", ["b"], "7"]': ["a", "7"], '"[\\"a\\"]"': None}
    assert_column_function_outputs(spark, json_values.distinct_strings, cases)


def test_parse_python_literal_matches_literal_eval(spark):
    texts = [
        "{u'Kids': True, 'Price': '2', \"x\": None}",
        "{'a': 'True blue: {hats}', 'b': \"chef's call\", 'c': 'it\\'s \"so\"'}",
        " { 'a' : [1, 2,], 'b': {'c': False,}, } ",
        "{'a': 1, 'a': 2}",
        "{'a': .5, 'b': 1., 'c': +1, 'd': -2e3, 'e': 00}",
        r"{'\xc9tage': 'é\U0001f600\101\a\v\t\\x41'}",
    ]
    assert parse_to_python(spark, parse_python_literal, texts) == list(
        map(ast.literal_eval, texts)
    )


def test_parse_python_literal_keeps_unknown_escapes_and_stringifies_keys(spark):
    texts = [r"{'a': '\d'}", "{'a': {1: 2, None : 3}}"]
    expected = [{"a": "\\d"}, {"a": {"1": 2, "None": 3}}]
    assert parse_to_python(spark, parse_python_literal, texts) == expected


def test_parse_python_literal_never_evaluates_expressions(spark):
    # Synthetic, deliberately malformed and malicious input.
    texts = [
        "{'a': 1 + 1}",
        "{'a': print(1)}",
        "{'a': true}",
        "{'a': (1, 2)}",
        "{'a'}",
        "{a: 1}",
    ]
    texts += [
        "{'a': 'cut",
        "{'a': 1} or {}",
        "{'a': 1 2}",
        "{'a': 01}",
        "{'a': 1}]",
        "'",
        "",
    ]
    assert set(parse_to_python(spark, parse_python_literal, texts)) == {"unreadable"}


NUMBERS = st.integers(-(10**9), 10**9) | st.floats(-1e9, 1e9)
TEXTS = st.text(max_size=12)
JSON_SCALARS = st.none() | st.booleans() | NUMBERS | TEXTS
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(TEXTS, inner, max_size=3),
    max_leaves=6,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(TEXTS, JSON_VALUES, max_size=4), min_size=3, max_size=10)
)
def test_parse_python_literal_round_trips_dict_reprs(spark, dicts):
    texts = [serialize(value) for serialize in (repr, ascii) for value in dicts]
    assert parse_to_python(spark, parse_python_literal, texts) == dicts * 2


def test_parse_python_literal_handles_very_long_input(spark):
    large_dict = {
        "long": "it's \\ " * 20_000,
        **{f"name {number}": number for number in range(2000)},
    }
    assert parse_to_python(spark, parse_python_literal, [repr(large_dict)]) == [
        large_dict
    ]


def test_encode_attribute_maps_values_to_numbers(spark):
    nonzero = {
        "true": 1,
        '"YES"': 1,
        '"beer_and_wine"': 1,
        '"02"': 2,
        "2.5": 2.5,
        "-1": -1,
    }
    zeros = [
        "false",
        "null",
        *map(json.dumps, ["2.5", "-1", " yes", "yes\n", "2\n", "²", ""]),
    ]
    zeros += ['"paid"', "\"u'free'\"", '{"x": 1}', "[1]", "1e999", None]
    cases = {**nonzero, **dict.fromkeys(zeros, 0)}
    assert_column_function_outputs(
        spark,
        lambda text: attributes.encode_attribute(json_values.parse_json(text)),
        cases,
    )


def test_encode_attributes_follows_vocabulary_order(spark):
    cases = {
        '{"b": 2, "a": true, "A": 9, "b": 3}': [1, 3],
        json.dumps("{'b': 'free'}"): [0, 1],
        **dict.fromkeys([None, '"None"', "[1]", '"[1]"', "{'a': 1}"], [0, 0]),
    }
    assert_column_function_outputs(
        spark, lambda text: attributes.encode_attributes(text, ["a", "b"]), cases
    )
    assert_column_function_outputs(
        spark,
        lambda text: attributes.encode_attributes(text, []),
        {'{"a": 1}': [], None: []},
    )


def test_split_csv_line_preserves_spaces_and_quoted_commas(spark):
    cases = {
        "a, b ,": ["a", " b ", None],
        '"a,b","",c': ["a,b", None, "c"],
        '"say ""hi""",x"y': ['say "hi"', 'x"y'],
        "": [None],
    }
    assert_column_function_outputs(spark, split_csv_line, cases)
