"""Strict validation and parsing of numeric strings.

Spark's casts also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats. In a delivered file those are
invalid sensor values, so strings are validated before casting. Leading and trailing spaces are allowed.
"""

from lakesift.functions.sql import matches

_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# The common number format. It needs no range check: it fits a double, and also a long if it has no decimal point.
PLAIN_NUMBER = r"-?+[0-9]{1,18}+(?:\.[0-9]++)?+"


def is_plain_number(text: str) -> str:
    return matches(text, rf"^{PLAIN_NUMBER}\z")


def is_integer(text: str) -> str:
    """Check for an optional sign followed by ASCII digits, without a range check."""
    return matches(text, _INTEGER_PATTERN)


def is_decimal(text: str) -> str:
    """Check for digits with an optional decimal point and exponent that parse to a finite double."""
    is_finite = f"abs(try_cast({text} AS double)) < double('Infinity')"
    return f"({is_plain_number(text)} OR ({matches(text, _DECIMAL_PATTERN)} AND {is_finite}))"


def parse_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse ``text`` as an integer, or return null if it is invalid or overflows ``sql_type``."""
    return f"IF({is_integer(text)}, try_cast({text} AS {sql_type}), NULL)"


def parse_decimal(text: str) -> str:
    """Parse ``text`` as a double, or return null if it is not a valid decimal number."""
    return f"IF({is_decimal(text)}, try_cast({text} AS double), NULL)"
