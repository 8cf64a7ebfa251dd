"""Strict parsing and serialization of delimited lines.

Spark's CSV parser repairs malformed quoting and needs one schema per scan. Discovery must detect malformed lines
and handles every layout in a directory tree in a single scan, so it splits lines with these expressions.
"""

import re

from pyspark.sql import DataFrame

from lakesift.functions.sql import let, literal, matches

# Supported delimiters, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces and tabs."""
    return f"(ltrim(' \\t', {line}) = '')"


def is_record(line: str, header: str) -> str:
    """Check whether a line is a data record, i.e. neither blank nor identical to the header."""
    return f"(NOT {is_blank(line)} AND NOT {line} <=> {header})"


def split_fields(line: str, separator: str = ",") -> str:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is malformed.

    A quoted field must close immediately before a separator or the end of the line, and escapes embedded
    quotes by doubling them. Unquoted fields are returned as is.
    """
    separator_pattern = re.escape(separator)
    field_pattern = f'(?:{_QUOTED_FIELD}|(?!")[^{separator_pattern}]*+)'
    has_valid_quoting = matches(
        line, rf"^{field_pattern}(?:{separator_pattern}{field_pattern})*+\z"
    )
    next_field_pattern = literal(rf"\G({field_pattern}){separator_pattern}")
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, {literal(separator_pattern)}, -1)
        WHEN {has_valid_quoting} THEN transform(
            regexp_extract_all(concat({line}, {literal(separator)}), {next_field_pattern}, 1),
            raw -> IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw))
    END"""


def split_by_row_separator(df: DataFrame | None, line: str) -> str:
    """Apply :func:`split_fields` using each row's ``separator`` if ``df`` has that column, otherwise a comma."""
    if df is None or "separator" not in df.columns:
        return split_fields(line)
    when_clauses = (
        f"WHEN {literal(separator)} THEN {split_fields(line, separator)}"
        for separator in DELIMITERS.values()
    )
    return f"CASE separator {' '.join(when_clauses)} END"


def column_names(header: str, df: DataFrame | None = None) -> str:
    """Parse a header into catalog column names: unquoted and lowercased, otherwise unchanged."""
    return (
        f"transform({split_by_row_separator(df, header)}, raw_name -> lower(raw_name))"
    )


def join_fields(fields: str) -> str:
    """Serialize an array of strings as one CSV record. Nulls become empty fields.

    A record with a single blank field is quoted, because readers skip blank lines.
    """
    needs_quoting = " OR ".join(
        f"contains(field, {literal(char)})" for char in ',"\n\r'
    )
    quoted = (
        f"""IF({needs_quoting}, concat('"', replace(field, '"', '""'), '"'), field)"""
    )
    joined = f"array_join(transform({fields}, field -> {quoted}), ',', '')"
    return let(
        "record",
        joined,
        f"""IF(btrim(record, ' \\t') = '', concat('"', record, '"'), record)""",
    )
