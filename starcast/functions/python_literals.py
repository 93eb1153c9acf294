"""Parse Python dict literals, such as ``{u'Kids': True}``, without evaluating them.

The text is translated to JSON token by token, and Spark's JSON parser validates the structure.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.binding import let
from starcast.functions.json_values import parse_json

_PYTHON_STRING_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "false",
}

_STRING = r"""(?:'(?:[^'\\\n]++|\\.)*+'|"(?:[^"\\\n]++|\\.)*+")"""
_TRAILING_COMMA = r",\s*+[}\]]"
# Strings and punctuation need no translation to JSON, so a run of them is matched as one token.
_PLAIN_RUN = (
    rf"(?:[uU](?={_STRING}))?(?:{_STRING}|(?!{_TRAILING_COMMA})[{{}}\[\]:,\s])++"
)
_WORD_OR_BARE_KEY = r"[\w.+-]++(?:\s*+:)?"
_TOKEN = rf"{_PLAIN_RUN}|{_WORD_OR_BARE_KEY}|{_TRAILING_COMMA}|\S"
_CONSTANT = "True|False|None"
_NUMBER = r"[+-]?(?!0+[1-9][0-9]*\z)(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_HEX_ESCAPE = r"\\x\p{XDigit}{2}|\\U00(?:0\p{XDigit}|10)\p{XDigit}{4}"
_OCTAL_ESCAPE = r"\\[0-7]{1,3}"
_ESCAPE_OR_PLAIN_RUN = rf"(?s){_HEX_ESCAPE}|{_OCTAL_ESCAPE}|\\.?|[^\\]++"


def parse_python_literal(text: Column) -> Column:
    """Parse a literal made of strings, numbers, constants, dicts and lists into a variant.

    Returns null for anything else, including text with identifiers, calls, operators, tuples
    or sets.
    """
    escaped = F.when(
        text.contains("\\"),
        _rewrite_tokens(text, _ESCAPE_OR_PLAIN_RUN, _to_json_escape, ""),
    ).otherwise(text)
    return let(
        _rewrite_tokens(escaped, _TOKEN, _to_json_token, " "),
        lambda json_text: parse_json(json_text, _PYTHON_STRING_OPTIONS),
    )


def _rewrite_tokens(
    text: Column, pattern: str, rewrite: Callable[[Column], Column], separator: str
) -> Column:
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), rewrite), separator
    )


def _to_json_token(token: Column) -> Column:
    """Translate a token to JSON. Unsupported tokens become ``?``, which makes parsing fail."""
    return (
        F.when(
            token.rlike(rf"\A(?:[uU]['\"]|{_TRAILING_COMMA})"),
            F.substr(token, F.lit(2)),
        )
        .when(token.rlike(r"\A(?:[{}\[\]:,\s]|['\"][\s\S])"), token)
        .when(token == "True", "true")
        .when(token == "False", "false")
        .when(token == "None", "null")
        .when(token.rlike(rf"\A{_NUMBER}\z"), token.try_cast("double").cast("string"))
        .when(
            token.rlike(rf"\A(?:{_CONSTANT}|{_NUMBER})\s*:"),
            F.regexp_replace(token, r"([^\s:]+)", '"$1"'),
        )
        .otherwise("?")
    )


def _to_json_escape(token: Column) -> Column:
    """Translate a Python escape sequence to JSON. Unknown escapes keep their backslash."""
    code_point = (
        F.when(token.rlike(_HEX_ESCAPE), F.conv(F.substr(token, F.lit(3)), 16, 10))
        .when(token.rlike(_OCTAL_ESCAPE), F.conv(F.substr(token, F.lit(2)), 8, 10))
        .when(token == r"\a", str(ord("\a")))
        .when(token == r"\v", str(ord("\v")))
    )
    return F.coalesce(
        let(code_point.cast("int"), _to_unicode_escape),
        F.regexp_replace(token, r"""\A\\([^\\'"bfnrtuxU])""", r"\\\\$1"),
    )


def _to_unicode_escape(code_point: Column) -> Column:
    offset = code_point - 0x10000
    surrogates = (F.shiftright(offset, 10) + 0xD800, offset % 0x400 + 0xDC00)
    return F.when(offset < 0, F.format_string(r"\u%04x", code_point)).when(
        offset >= 0, F.format_string(r"\u%04x\u%04x", *surrogates)
    )
