"""Classify values by kind and infer a column type from the observed kinds.

Each kind is a bit flag, so a column's kinds can be merged with ``bit_or`` across records, files and crawls.
Null sets no bit and never affects the inferred type.
"""

from lakesift.functions import json_text
from lakesift.functions.numbers import is_decimal, is_plain_number, parse_integer

NULL = 0
INT = 1
LONG = 2
DOUBLE = 4
BOOLEAN = 8
STRING = 16
ARRAY = 32
OBJECT = 64
NUMBER = INT | LONG | DOUBLE


def csv_kind(field: str) -> str:
    """Return the kind of a CSV field. Even small integers are longs; dates and booleans are strings.

    Every character that can start a number sorts before the colon, so most strings skip regex matching.
    """
    return f"""CASE
        WHEN {field} = '' THEN {NULL}
        WHEN {field} >= ':' THEN {STRING}
        WHEN {is_plain_number(field)} THEN IF(contains({field}, '.'), {DOUBLE}, {LONG})
        WHEN NOT {is_decimal(field)} THEN {STRING}
        WHEN {parse_integer(field)} IS NULL THEN {DOUBLE}
        ELSE {LONG}
    END"""


def json_kind(text: str) -> str:
    """Return the kind of an object member or array element in a record's skeleton."""
    long_value = f"try_cast({text} AS bigint)"
    return f"""CASE
        WHEN {text} IS NULL THEN {NULL}
        WHEN {text} = '' THEN {STRING}
        WHEN startswith({text}, '{{') THEN {OBJECT}
        WHEN startswith({text}, '[') THEN {ARRAY}
        WHEN {text} IN ('true', 'false') THEN {BOOLEAN}
        WHEN contains({text}, '.') OR {long_value} IS NULL THEN {DOUBLE}
        WHEN {long_value} >= {-(2**31)} AND {long_value} < {2**31} THEN {INT}
        ELSE {LONG}
    END"""


def json_element_kinds(text: str) -> str:
    """Return the bitmask of element kinds in an array skeleton, or 0 for any other value."""
    merged = f"aggregate({json_text.get_elements(text)}, {NULL}, (seen, item) -> seen | {json_kind('item')})"
    return f"IF(startswith({text}, '['), {merged}, {NULL})"


def type_name(kinds: str) -> str:
    """Return the narrowest type that holds all the kinds. Incompatible kinds or an empty bitmask give ``string``."""
    return f"""CASE
        WHEN {kinds} = {NULL} THEN 'string'
        WHEN {kinds} = {INT} THEN 'int'
        WHEN {kinds} <= {INT | LONG} THEN 'long'
        WHEN {kinds} <= {NUMBER} THEN 'double'
        WHEN {kinds} = {BOOLEAN} THEN 'boolean'
        WHEN {kinds} = {ARRAY} THEN 'array'
        WHEN {kinds} = {OBJECT} THEN 'struct'
        ELSE 'string'
    END"""
