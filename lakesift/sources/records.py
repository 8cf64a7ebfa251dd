"""Parse record lines into typed columns, using a schema known at planning time."""

import csv
import itertools
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from lakesift.functions import json_text
from lakesift.functions.casts import cast_from_text, source_key
from lakesift.functions.csv_text import column_names, split_fields
from lakesift.functions.numbers import PLAIN_NUMBER
from lakesift.functions.sql import (
    identifier,
    let,
    literal,
    literals,
    matches,
    aliased_columns,
    with_computed,
)
from lakesift.sources.fileset import FileSet, unique

FieldPath = Sequence[str]
RequestedFields = Sequence[tuple[FieldPath, DataType]]

_NOT_JSON_OBJECT = "'not_json_object'"
# Spark's CSV parser returns a text field unchanged if it has none of these characters and no end-of-record sentinel.
_SPECIAL_CHARS = r'"\r\x00'
_END_SENTINEL = literal(chr(0xFFFF))
# Capped because the regex engine recurses once per field.
_MAX_FAST_PATH_FIELDS = 500


class RecordReader(ABC):
    """Parses the ``line`` column once. ``values`` holds a SQL expression for each requested path and type.

    A value that is missing or cannot be cast to its type is null.
    """

    values: list[str]

    @abstractmethod
    def parse(self, records: DataFrame) -> DataFrame:
        """Add the columns that ``values`` depend on, plus ``defect``, which is null for a well-formed record."""


class CsvReader(RecordReader):
    """Reads CSV fields by lowercase header name. If a name is duplicated, the first occurrence is used.

    Most records have no quotes and only plain numeric literals. A single check per line routes them to a fast path
    using Spark's CSV parser, which matches the strict rules on such records and is faster than per-field validation.
    """

    def __init__(
        self, header: str, requested_fields: RequestedFields, separator: str = ","
    ):
        names = [
            name.lower() for name in next(csv.reader([header], delimiter=separator))
        ]
        index_by_name = {
            name: index for index, name in reversed(list(enumerate(names)))
        }
        self._width = len(names)
        self._separator = separator
        self._wanted = [
            (index_by_name.get(".".join(path), -1), data_type)
            for path, data_type in requested_fields
        ]
        text_indexes = {
            index
            for index, data_type in self._wanted
            if not isinstance(data_type, DoubleType)
        }
        self._doubles = {index for index, _ in self._wanted} - text_indexes
        fast_path_values = itertools.starmap(_fast_path_value, self._wanted)
        self.values = [
            f"IF(plain IS NULL, checked._{i}, {value})"
            for i, value in enumerate(fast_path_values)
        ]

    def parse(self, records: DataFrame) -> DataFrame:
        schema = ", ".join(
            f"_{i} {'double' if i in self._doubles else 'string'}"
            for i in range(self._width)
        )
        from_csv_expr = (
            f"from_csv(line, '{schema}', map('sep', {literal(self._separator)}))"
        )
        parsed = with_computed(
            records, plain=f"IF({self._is_plain()}, {from_csv_expr}, NULL)"
        )
        parsed = with_computed(
            parsed, checked=f"IF(plain IS NULL, {self._strictly_parsed()}, NULL)"
        )
        defect_expr = let("fields", self._fields(), _csv_defect_expr(str(self._width)))
        return with_computed(
            parsed, defect=f"IF(plain IS NULL AND checked IS NULL, {defect_expr}, NULL)"
        )

    def _fields(self) -> str:
        return split_fields("line", self._separator)

    def _strictly_parsed(self) -> str:
        struct_expr = _build_positional_struct(
            cast_from_text(field_text(str(index)), data_type)
            for index, data_type in self._wanted
        )
        return let(
            "fields",
            self._fields(),
            f"IF(array_size(fields) = {self._width}, {struct_expr}, NULL)",
        )

    def _is_plain(self) -> str:
        if self._width > _MAX_FAST_PATH_FIELDS:
            return "false"
        numeric_indexes = {
            index
            for index, data_type in self._wanted
            if isinstance(data_type, NumericType)
        }
        sep_pattern = re.escape(self._separator)
        field_patterns = (
            (
                f"(?:{PLAIN_NUMBER})?+"
                if i in numeric_indexes
                else f"[^{sep_pattern}{_SPECIAL_CHARS}]*+"
            )
            for i in range(self._width)
        )
        return (
            matches("line", "^" + sep_pattern.join(field_patterns) + r"\z")
            + f" AND NOT contains(line, {_END_SENTINEL})"
        )


class JsonReader(RecordReader):
    """Reads JSON members by exact key, skipping top-level keys that no requested path starts with.

    Each nested object along a requested path is parsed once, into its own column. Array elements must be scalars.
    """

    def __init__(self, requested_fields: RequestedFields):
        self._keys = unique(*(path[0] for path, _ in requested_fields))
        self._objects: dict[tuple[str, ...], str] = {}
        self._verbatim = unique(
            *(
                path[0]
                for path, data_type in requested_fields
                if "string" in data_type.simpleString()
            )
        )
        self.values = [
            self._value(tuple(path), data_type) for path, data_type in requested_fields
        ]

    def parse(self, records: DataFrame) -> DataFrame:
        parsed = with_computed(
            records,
            members=json_text.parse_object("line", self._keys, self._verbatim),
            outline=let(
                "outlined",
                json_text.skeleton_if_ambiguous("line"),
                json_text.skeleton_members("outlined"),
            ),
        )
        for _, paths_at_depth in itertools.groupby(sorted(self._objects, key=len), len):
            columns = {}
            for path in paths_at_depth:
                columns[self._objects[path]] = self._if_opens(
                    path, "{", json_text.members(self._text(path))
                )
                columns[f"{self._objects[path]}_outline"] = json_text.skeleton_members(
                    self._outline(path)
                )
            parsed = with_computed(parsed, **columns)
        return parsed.selectExpr(
            "*", f"IF(members IS NULL, {_NOT_JSON_OBJECT}, NULL) AS defect"
        )

    def _value(self, path: tuple[str, ...], data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            values = (
                self._value((*path, source_key(field)), field.dataType)
                for field in data_type
            )
            struct_args = ", ".join(
                f"{literal(name)}, {value}"
                for name, value in zip(data_type.names, values)
            )
            return self._if_opens(path, "{", f"named_struct({struct_args})")
        if isinstance(data_type, ArrayType):
            elements = json_text.get_elements(self._text(path))
            if not isinstance(data_type.elementType, StringType):
                elements = f"transform({elements}, item -> {cast_from_text('item', data_type.elementType)})"
            return self._if_opens(path, "[", elements)
        return cast_from_text(self._text(path), data_type)

    def _object(self, path: tuple[str, ...]) -> str:
        """Register a nested object and its ancestors for parsing, and return the name of its members column."""
        if len(path) > 1:
            self._object(path[:-1])
        return self._objects.setdefault(path, f"object_{len(self._objects)}")

    def _text(self, path: tuple[str, ...]) -> str:
        if len(path) == 1:
            return f"members._{self._keys.index(path[0])}"
        return f"{self._object(path[:-1])}[{literal(path[-1])}]"

    def _outline(self, path: tuple[str, ...]) -> str:
        parent_col = (
            "outline" if len(path) == 1 else f"{self._object(path[:-1])}_outline"
        )
        return f"{parent_col}[{literal(path[-1])}]"

    def _if_opens(self, path: tuple[str, ...], bracket: str, value: str) -> str:
        """Return an expression that is ``value`` if the JSON at ``path`` starts with ``bracket``, and null otherwise.

        The skeleton (``outline``), when present, distinguishes real objects and arrays from strings that resemble them.
        """
        return f"IF(startswith(coalesce({self._outline(path)}, {self._text(path)}), '{bracket}'), {value}, NULL)"


def create_record_reader(
    header: str, requested_fields: RequestedFields, separator: str = ","
) -> RecordReader:
    """Return a CSV reader for ``header``, or a JSON Lines reader if the header is empty."""
    return (
        CsvReader(header, requested_fields, separator)
        if header
        else JsonReader(requested_fields)
    )


def parse_typed_records(
    records: DataFrame, header: str, schema: StructType, separator: str = ","
) -> tuple[DataFrame, list[str]]:
    """Return the parsed records and the select expressions that project them to ``schema``."""
    reader = create_record_reader(
        header, [((field.name,), field.dataType) for field in schema], separator
    )
    return reader.parse(records), [
        f"{value} AS {identifier(name)}"
        for value, name in zip(reader.values, schema.names)
    ]


def with_defects(records: DataFrame, header: str) -> DataFrame:
    """Add a ``defect`` column, which is null for well-formed records, without casting any values."""
    if header:
        return parse_csv(records, str(len(next(csv.reader([header]))))).drop("fields")
    return with_computed(
        records, defect=f"IF({json_text.is_object('line')}, NULL, {_NOT_JSON_OBJECT})"
    )


def parse_csv(records: DataFrame, field_count: str = "field_count") -> DataFrame:
    """Split each line into ``fields`` and set ``defect`` for bad quoting or an unexpected field count."""
    return with_computed(records, fields=split_fields("line")).selectExpr(
        "*", f"{_csv_defect_expr(field_count)} AS defect"
    )


def field_text(place: str) -> str:
    """Return an expression for the field at zero-based index ``place``, which is null if empty or missing."""
    field = f"get(fields, {place})"
    return f"IF({field} = '', NULL, {field})"


def filter_well_formed(
    parsed: DataFrame, counts: Observation | None = None
) -> DataFrame:
    """Drop malformed records. ``counts`` receives the ``records`` and ``left_out`` metrics when an action runs."""
    if counts is not None:
        parsed = parsed.observe(
            counts, *aliased_columns(records="count(*)", left_out="count(defect)")
        )
    return parsed.where("defect IS NULL")


def read_csv_rows(files: FileSet, *passthrough_cols: str) -> DataFrame:
    """Return the well-formed records of all CSV files, regardless of header, with their ``fields``."""
    return filter_well_formed(
        parse_csv(
            files.of_format("csv").records(*unique(*passthrough_cols, "field_count"))
        )
    )


def scan_csv(
    files: FileSet,
    schema: StructType,
    *extra_exprs: str,
    counts: Observation | None = None,
) -> DataFrame:
    """Read CSV files with differing headers as one table, matching columns by lowercase name.

    Each header is resolved once per file. ``extra_exprs`` adds expressions over ``key``, ``file_name`` and ``line``.
    """
    indexes_expr = f"transform(array({literals(schema.names)}), wanted -> int(array_position(names, wanted)) - 1)"
    files = files.of_format("csv").with_columns(
        places=let("names", column_names("header"), indexes_expr)
    )
    valid_df = filter_well_formed(
        parse_csv(files.records("key", "file_name", "field_count", "places")), counts
    )
    columns = [
        f"{cast_from_text(field_text(f'places[{index}]'), field.dataType)} AS {identifier(field.name)}"
        for index, field in enumerate(schema)
    ]
    return valid_df.selectExpr(*extra_exprs, *columns)


def scan_json(
    files: FileSet,
    schema: StructType,
    *extra_exprs: str,
    counts: Observation | None = None,
) -> DataFrame:
    """Read JSON Lines files with an explicit schema, preserving structs, arrays and nulls.

    ``extra_exprs`` adds expressions over ``key``, ``file_name`` and ``line``.
    """
    parsed, columns = parse_typed_records(
        files.of_format("json").records("key", "file_name"), "", schema
    )
    return filter_well_formed(parsed, counts).selectExpr(*extra_exprs, *columns)


def _csv_defect_expr(field_count: str) -> str:
    return f"""CASE
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN array_size(fields) < {field_count} THEN 'too_few_fields'
        WHEN array_size(fields) > {field_count} THEN 'too_many_fields'
    END"""


def _fast_path_value(place: int, data_type: DataType) -> str:
    field = f"plain._{place}" if place >= 0 else "string(NULL)"
    if isinstance(data_type, IntegralType):
        return f"IF(contains({field}, '.'), NULL, try_cast({field} AS {data_type.simpleString()}))"
    return (
        f"double({field})"
        if isinstance(data_type, DoubleType)
        else cast_from_text(field, data_type)
    )


def _build_positional_struct(values: Iterable[str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'_{i}', {value}" for i, value in enumerate(values))
        + ")"
    )
