"""Declarative column mappings: select, rename, cast, flatten and nest in one projection."""

import collections
import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructField, StructType

from lakesift.functions.casts import (
    SCALAR_TYPES,
    convert,
    source_key,
    mapping_type_name,
)
from lakesift.functions.paths import format_path, parse_path
from lakesift.functions.sql import field_ref, identifier, literal, names_where


class MappingError(ValueError):
    """Raised when a mapping or a set of column names is invalid."""


class MappingEntry(NamedTuple):
    """One output column. Unless backtick-quoted, dots access struct fields in ``source`` and nest them in ``target``."""

    source: str
    source_type: str
    target: str
    target_type: str

    @property
    def source_path(self) -> tuple[str, ...]:
        return parse_path(self.source)

    @property
    def target_path(self) -> tuple[str, ...]:
        return parse_path(self.target)

    @property
    def column_name(self) -> str:
        """The target as it appears in a CSV header."""
        return ".".join(self.target_path)

    @property
    def data_type(self) -> DataType:
        return SCALAR_TYPES[self.target_type]

    def fitting(self, source_expr: str, cast_expr: str) -> str:
        """Wrap ``cast_expr`` so that it raises an error when a non-null ``source_expr`` is cast to null."""
        error_message = f"concat({literal(f'{self.source} does not fit {self.target_type}: ')}, string({source_expr}))"
        return f"coalesce({cast_expr}, IF({source_expr} IS NULL, NULL, raise_error({error_message})))"


class Mapping:
    """An ordered list of ``(source, source type, target, target type)``. Unlisted fields are dropped."""

    def __init__(self, entries: Iterable[Sequence[str]]):
        self.entries = [MappingEntry(*entry) for entry in entries]
        if not self.entries:
            raise MappingError("a mapping needs at least one entry")
        if unknown_types := sorted(
            {entry.target_type for entry in self} - set(SCALAR_TYPES)
        ):
            raise MappingError(
                f"unknown target types {unknown_types}; choose from {list(SCALAR_TYPES)}"
            )
        if conflicts := _find_conflicting_targets(self.entries):
            raise MappingError(f"duplicate targets {conflicts}")

    def __iter__(self):
        return iter(self.entries)

    def __len__(self) -> int:
        return len(self.entries)

    @property
    def sources(self) -> list[tuple[tuple[str, ...], DataType]]:
        """The source path and target data type of each entry."""
        return [(entry.source_path, entry.data_type) for entry in self]

    @property
    def flat_schema(self) -> StructType:
        """The schema of the mapping's CSV output."""
        return StructType(
            [StructField(entry.column_name, entry.data_type) for entry in self]
        )

    @property
    def header(self) -> str:
        """The header line of the mapping's CSV output."""
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerow(
            entry.column_name for entry in self
        )
        return buffer.getvalue().removesuffix("\n")

    def columns(self, value_exprs: Sequence[str]) -> list[str]:
        """Build the select expressions that place each entry's converted value at its target path."""
        tree: dict = {}
        for entry, value_expr in zip(self, value_exprs, strict=True):
            *parents, leaf = entry.target_path
            subtree = tree
            for parent in parents:
                subtree = subtree.setdefault(parent, {})
            subtree[leaf] = value_expr
        return [
            f"{_build_struct_expr(node)} AS {identifier(name)}"
            for name, node in tree.items()
        ]


def apply_mapping(
    df: DataFrame,
    mapping: Iterable[Sequence[str]],
    strict: bool = False,
    lost_column: str | None = None,
) -> DataFrame:
    """Apply a mapping to a typed DataFrame, casting from each source column's actual type.

    A missing source produces a null column, and a value that cannot be cast to its target type becomes null. With
    ``strict``, both raise errors, as does a source whose type differs from the declared one. ``lost_column`` names
    an extra column that lists the targets whose cast failed in each row.
    """
    mapping = Mapping(mapping)
    value_exprs, failure_conditions = [], {}
    for entry in mapping:
        source_expr, source_type = _resolve_source(df.schema, entry, strict)
        cast_expr = convert(source_expr, source_type, entry.data_type)
        failure_conditions[entry.column_name] = (
            f"{source_expr} IS NOT NULL AND {cast_expr} IS NULL"
        )
        value_exprs.append(
            entry.fitting(source_expr, cast_expr) if strict else cast_expr
        )
    audit_exprs = (
        [f"{names_where(failure_conditions)} AS {identifier(lost_column)}"]
        if lost_column
        else []
    )
    return df.selectExpr(*mapping.columns(value_exprs), *audit_exprs)


def build_flat_mapping(schema: StructType, **type_overrides: str) -> Mapping:
    """Build a mapping that flattens leaves to dotted names, casts arrays to strings and applies ``type_overrides``."""

    def iter_entries(
        struct: StructType, parents: tuple[StructField, ...]
    ) -> Iterator[MappingEntry]:
        for field in struct:
            path = (*parents, field)
            if isinstance(field.dataType, StructType):
                yield from iter_entries(field.dataType, path)
                continue
            name = ".".join(part.name for part in path)
            source_type = mapping_type_name(field.dataType)
            target_type = type_overrides.get(
                name, "string" if source_type == "array" else source_type
            )
            yield MappingEntry(
                format_path([source_key(part) for part in path]),
                source_type,
                format_path([name]),
                target_type,
            )

    return Mapping(iter_entries(schema, ()))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names to match the catalog, raising ``MappingError`` with any names that would collide."""
    counts = collections.Counter(name.lower() for name in df.columns)
    if colliding_cols := [name for name in df.columns if counts[name.lower()] > 1]:
        raise MappingError(f"the columns {colliding_cols} collide in lower case")
    return df.toDF(*(name.lower() for name in df.columns))


def _resolve_source(
    schema: StructType, entry: MappingEntry, strict: bool
) -> tuple[str, DataType]:
    """Return the SQL expression and actual type of an entry's source. Name matching is case-sensitive."""
    data_type: DataType = schema
    for name in entry.source_path:
        if not isinstance(data_type, StructType) or name not in data_type.names:
            if strict:
                raise MappingError(f"the source {entry.source} does not exist")
            return "string(NULL)", StringType()
        data_type = data_type[name].dataType
    if strict and mapping_type_name(data_type) != entry.source_type:
        raise MappingError(
            f"the source {entry.source} is {data_type.simpleString()}, not {entry.source_type}"
        )
    return field_ref(entry.source_path), data_type


def _find_conflicting_targets(entries: Sequence[MappingEntry]) -> list[str]:
    """Return the targets that collide, ignoring case, with another target or one of its parent structs."""
    paths = [tuple(name.lower() for name in entry.target_path) for entry in entries]
    prefix_counts = collections.Counter(
        path[:length] for path in paths for length in range(1, len(path) + 1)
    )
    return [
        entry.target for entry, path in zip(entries, paths) if prefix_counts[path] > 1
    ]


def _build_struct_expr(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    return (
        "named_struct("
        + ", ".join(
            f"{literal(name)}, {_build_struct_expr(child)}"
            for name, child in node.items()
        )
        + ")"
    )
