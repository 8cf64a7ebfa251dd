"""Parse JSON Lines records into string values with Spark's JSON parser.

Members are extracted as strings: a JSON string yields its content, and any other value yields compact JSON with
floating-point literals preserved. Each value is cast separately afterwards, so a failed cast affects no other value.
"""

import json
import string
from collections.abc import Collection, Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lakesift.functions.sql import let, literal, matches

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"
_NO_ERROR_COLUMN_OPTIONS = "map('columnNameOfCorruptRecord', 'lakesift_error')"
_TEXT_MAP = MapType(StringType(), StringType())

# Listed individually: Java matches a class that mixes ranges and single characters several times more slowly.
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in range(32))
_STRING = rf'"(?:[^"\\{_CONTROL_CHARS}]++|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"'
# Captures everything up to the next string that is not a key, then matches that string.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'

# Digits that do not affect a number's kind: an integer part guaranteed to fit 32 bits, and fractional digits.
_NUMBER_END = r"[\s,\]}]"
_DECIMALS = "[0-9]{1,32}+"
_REPLACEABLE_DIGITS = rf"(?:(?<=\.){_DECIMALS}|0|1[0-9]{{0,9}}+|[2-9][0-9]{{0,8}}+)(?=(?:\.{_DECIMALS})?+{_NUMBER_END})"
# An integer that needs 64 bits regardless of the digits after the first.
_UNAMBIGUOUS_LONG = rf"(?:[1-9][0-9]{{10,17}}+|[3-9][0-9]{{9}}){_NUMBER_END}"
_OTHER_NUMBER = (
    rf"(?=[0-9])(?!{_REPLACEABLE_DIGITS}|{_UNAMBIGUOUS_LONG})[-+.eE{string.digits}]++"
)
_UP_TO_VALUE = rf'(?:[^"{string.digits}]++|{_STRING}\s*+:|{_OTHER_NUMBER})*+'
# Matches the next digit of such a long, or everything up to the next value plus that value's replaceable part.
_NEXT_REPLACEABLE_VALUE = rf'\G(?:(?<=[0-9])[0-9]|({_UP_TO_VALUE})(?:(?=(")){_STRING}|{_REPLACEABLE_DIGITS}|(?={_UNAMBIGUOUS_LONG})([0-9])[0-9]))'

# A character outside the Basic Multilingual Plane, either literal or as an escaped surrogate.
_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]|(?<!\\)(?:\\\\)*+\\u[dD][89abAB]"
# Such a character as a double-escaped surrogate pair, after any literal backslashes.
_DOUBLE_ESCAPED_SURROGATE_PAIR = (
    r"(?<!\\)((?:\\{4})*+)\\(\\uD[89AB][0-9A-F]{2})\\(\\uD[C-F][0-9A-F]{2})"
)

_FRACTION = r"-?+(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_TO_PRESERVE = rf"{_FRACTION}(?=\s*+[,\]}}])"
_NEXT_NUMBER_TO_PRESERVE = rf'\G((?:{_STRING}|[^"0-9-]++|(?!{_NUMBER_TO_PRESERVE})[-+.0-9eE]++)*+)({_NUMBER_TO_PRESERVE})'
# A number that a round trip through double would reformat: many digits, very small, a trailing zero or an exponent.
_REFORMATTED_NUMBER = (
    r"[:,\[]\s*+-?+(?=\d)(?:[.\d]{17}|\d{8,}+\.|0\.000|\d++\.\d+0(?!\d)|[.\d]++[eE])"
)
_NUMBER_MARKER = "lakesift-number-5f0c:"
_QUOTED_NUMBER = rf'\\"{_NUMBER_MARKER}([^\\]++)\\"|{_NUMBER_MARKER}'


def parse_object(
    line: str,
    keys: Sequence[str] | None = None,
    verbatim: Collection[str] | None = None,
) -> str:
    """Parse a line's members as strings, or return null unless the line is exactly one valid JSON object.

    With ``keys`` the result is a struct whose fields ``_0``, ``_1``, ... hold those members; without, a map
    of all members in document order. Spark reformats floating-point literals, which takes a second parse to undo;
    ``verbatim`` limits that to the keys whose exact text matters.

    Spark's parser recovers from errors inside a value and ignores anything after the first value. So the line is
    parsed inside a wrapper object that reports errors, and must be followed directly by a sentinel holding its hash.
    """
    if keys is None:
        parsed_type = result_type = _TEXT_MAP
    else:
        parsed_type = _text_struct(keys)
        result_type = _text_struct([f"_{index}" for index in range(len(keys))])
    sentinel = f"string(xxhash64({line}))"
    wrapper_prefix = literal('{"lakesift_items":[')
    sentinel_prefix = literal(",{" + json.dumps(keys[0] if keys else "_0") + ":")
    wrapped = (
        f"concat({wrapper_prefix}, {line}, {sentinel_prefix}, {sentinel}, '}}]}}')"
    )
    parsed = f"from_json({wrapped}, {literal(_wrapper_schema(parsed_type).json())}, {_STRICT_OPTIONS})"
    renamed = f"CAST({parsed} AS {_wrapper_schema(result_type).simpleString()})"
    items = "envelope.lakesift_items"
    is_valid = f"envelope.error IS NULL AND array_size({items}) = 2 AND get({items}, 1)['_0'] = {sentinel}"
    has_fraction = "true"
    if verbatim is not None:
        concatenated_values = f"concat_ws(''{''.join(f', {items}[0]._{keys.index(key)}' for key in verbatim)})"
        has_fraction = let(
            "texts",
            concatenated_values,
            "contains(texts, '.') OR contains(texts, 'Infinity')",
        )
    reparsed = f"from_json({_quote_numbers(line)}, {literal(parsed_type.json())}, {_NO_ERROR_COLUMN_OPTIONS})"
    verbatim_result = _restore_verbatim(
        f"CAST({reparsed} AS {result_type.simpleString()})", result_type
    )
    result = f"IF({_needs_verbatim_parsing(line, has_fraction)}, {verbatim_result}, {items}[0])"
    return let("envelope", renamed, f"IF({is_valid}, {result}, NULL)")


def is_object(line: str) -> str:
    """Check whether a line is exactly one valid JSON object, without extracting its members."""
    return f"({parse_object(line, ['_0'], verbatim=())} IS NOT NULL)"


def members(text: str) -> str:
    """Parse a nested object into a map of strings, in document order."""
    return _parse_nested(text, _TEXT_MAP)


def skeleton_members(text: str) -> str:
    """Return a skeleton's members, or null if it is not an object. Only each value's first character is reliable."""
    return (
        f"from_json(IF(startswith({text}, '{{'), {text}, NULL), 'map<string,string>')"
    )


def get_member(text: str, key: str) -> str:
    """Return one member of a nested value as a string, or null if the value is not an object."""
    return let(
        "holder",
        text,
        f"IF(startswith(holder, '{{'), {members('holder')}[{key}], NULL)",
    )


def get_elements(text: str) -> str:
    """Return the elements of a nested array as strings."""
    return _parse_nested(text, ArrayType(StringType()))


def to_skeleton(line: str) -> str:
    """Replace every string value in the line with an empty string, preserving keys.

    In this skeleton a value's first character identifies its kind: ``"5"`` can no longer be mistaken for ``5``.
    """
    return f"""regexp_replace({line}, {literal(_NEXT_STRING_VALUE)}, '$1""')"""


def mask_values(line: str) -> str:
    """Replace the line's strings and numbers with placeholders of the same kind, preserving keys.

    Lines that differ only in their values then compare equal, and can be counted instead of parsed. Masking does not
    change whether the JSON is valid. Numbers with an exponent or near a type's limit are left unchanged.
    """
    # The backslash prevents the placeholder digit from being read as part of a group number.
    return f"regexp_replace({line}, {literal(_NEXT_REPLACEABLE_VALUE)}, {literal(r'$1$2$3\1$2')})"


def shape(text: str) -> str:
    """Return an object or array skeleton, collapsing an all-string array to one element; null for a scalar."""
    return f"""CASE
        WHEN startswith({text}, '[') AND replace({text}, '"",') = '[""]' THEN '[""]'
        WHEN startswith({text}, '[') OR startswith({text}, '{{') THEN {text}
    END"""


def skeleton_if_ambiguous(line: str) -> str:
    """Return the line's skeleton in the rare case that a string could be mistaken for an object or array, else null."""
    is_ambiguous = " OR ".join(
        f"contains({line}, {literal(prefix)})" for prefix in ('"{', '"[', "\\u00")
    )
    return f"IF({is_ambiguous}, ltrim(' \\t', {to_skeleton(line)}), NULL)"


def _wrapper_schema(item_type: DataType) -> StructType:
    return (
        StructType()
        .add("lakesift_items", ArrayType(item_type))
        .add("error", StringType())
    )


def _text_struct(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _parse_nested(text: str, parsed_type: DataType) -> str:
    schema = literal(parsed_type.simpleString())
    verbatim_result = _restore_verbatim(
        f"from_json({_quote_numbers(text)}, {schema})", parsed_type
    )
    return f"IF({_needs_verbatim_parsing(text)}, {verbatim_result}, from_json({text}, {schema}))"


def _needs_verbatim_parsing(text: str, has_fraction: str = "true") -> str:
    """Check whether Spark would alter values when rendering them as strings: it reformats numbers and escapes emoji."""
    may_have_non_ascii = (
        f"(octet_length({text}) > length({text}) OR contains({text}, '\\\\u'))"
    )
    has_reformatted_number = f"{has_fraction} AND {matches(text, _REFORMATTED_NUMBER)}"
    return f"({has_reformatted_number} OR {may_have_non_ascii} AND {matches(text, _SUPPLEMENTARY)})"


def _quote_numbers(text: str) -> str:
    """Wrap floating-point literals in marker-prefixed strings. This does not change whether the JSON is valid."""
    return f"""regexp_replace({text}, {literal(_NEXT_NUMBER_TO_PRESERVE)}, '$1"{_NUMBER_MARKER}$2"')"""


def _restore_verbatim(parsed: str, parsed_type: DataType) -> str:
    """Strip the markers and quotes added by :func:`_quote_numbers`, and unescape surrogate pairs."""
    unescaped = f"regexp_replace(to_json({parsed}), {literal(_DOUBLE_ESCAPED_SURROGATE_PAIR)}, '$1$2$3')"
    unquoted = f"regexp_replace({unescaped}, {literal(_QUOTED_NUMBER)}, '$1')"
    return f"from_json({unquoted}, {literal(parsed_type.simpleString())})"
