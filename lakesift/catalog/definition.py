"""Catalog metadata for tables defined over raw files."""

import collections
import dataclasses
import json
from collections.abc import Iterable
from typing import Self

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from lakesift.functions.casts import SCALAR_TYPES, mapping_type_name
from lakesift.storage import locations


@dataclasses.dataclass(frozen=True)
class Field:
    """A top-level column or a nested struct field."""

    path: list[str]
    data_type: str
    element_type: str | None = None


@dataclasses.dataclass(frozen=True)
class TableDefinition:
    """A table over the files in ``folder`` under ``root`` that share ``header``, which is empty for JSON Lines.

    ``owner`` identifies the crawler that maintains the table, and ``manifest`` identifies its stored file list.
    ``files_beyond_spark`` is the number of files that Spark's built-in readers would skip or misread.
    """

    owner: str
    table_id: str
    root: str
    folder: str
    header: str
    fields: list[Field]
    partition_keys: list[str] = dataclasses.field(default_factory=list)
    multiline: bool = False
    separator: str = ","
    manifest: str = ""
    files_digest: int = 0
    file_count: int = 0
    file_bytes: int = 0
    files_beyond_spark: int = 0
    record_count: int | None = None
    record_bytes: int | None = None

    @property
    def location(self) -> str:
        return locations.join_path(self.root, self.folder)

    @property
    def classification(self) -> str:
        return "csv" if self.header else "json"

    @property
    def schema(self) -> StructType:
        """The Spark schema. Arrays are not traversed, so complex elements are typed as JSON strings."""
        fields_by_parent = collections.defaultdict(list)
        for field in self.fields:
            fields_by_parent[tuple(field.path[:-1])].append(field)

        def build_struct(path: tuple[str, ...]) -> StructType:
            # The catalog cannot store field names that differ only by case, so later duplicates get a suffix.
            struct = StructType()
            keys = [field.path[-1] for field in fields_by_parent[path]]
            for field, key, name in zip(
                fields_by_parent[path], keys, _disambiguate_names(keys, "_")
            ):
                struct.add(
                    name,
                    to_spark_type(field),
                    metadata={"key": key} if name != key else None,
                )
            return struct

        def to_spark_type(field: Field) -> DataType:
            if field.data_type == "struct":
                return build_struct(tuple(field.path))
            if field.data_type == "array":
                return ArrayType(SCALAR_TYPES.get(field.element_type, StringType()))
            return SCALAR_TYPES[field.data_type]

        return build_struct(())

    @property
    def partition_columns(self) -> list[str]:
        """The partition column names. A key that collides with another column name gets a suffix."""
        names = [field.path[0] for field in self.fields if len(field.path) == 1]
        return _disambiguate_names([*names, *self.partition_keys], "_partition")[
            len(names) :
        ]

    @property
    def folder_column(self) -> str:
        """A collision-free name for the synthetic partition column that selects an unpartitioned table's folder."""
        return _disambiguate_names([*self.schema.names, "lakesift_folder"], "_")[-1]

    @property
    def full_schema(self) -> StructType:
        return StructType(
            [
                *self.schema,
                *(StructField(name, StringType()) for name in self.partition_columns),
            ]
        )

    def to_json(self) -> str:
        """Serialize the definition to JSON, adding a derived ``columns`` list for reports."""
        columns = [
            {
                "column_name": field.name,
                "data_type": mapping_type_name(field.dataType),
                "full_type": _format_data_type(field.dataType),
            }
            for field in self.full_schema
        ]
        return json.dumps(
            dataclasses.asdict(self) | {"columns": columns}, separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        values = json.loads(text)
        del values["columns"]
        return cls(
            **values | {"fields": [Field(**field) for field in values["fields"]]}
        )


def reachable_fields(fields: Iterable[Field]) -> list[Field]:
    """Drop nested fields with a non-struct ancestor, such as a mixed-type field that was widened to string."""
    fields = list(fields)
    struct_paths = {
        tuple(field.path) for field in fields if field.data_type == "struct"
    }
    return [
        field
        for field in fields
        if all(tuple(field.path[:n]) in struct_paths for n in range(1, len(field.path)))
    ]


def fields_from_schema(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> list[Field]:
    """Flatten a declared schema into a list of fields, recursing into structs."""
    fields = []
    for struct_field in schema:
        path = (*parent_path, struct_field.name)
        data_type = struct_field.dataType
        element_type = (
            mapping_type_name(data_type.elementType)
            if isinstance(data_type, ArrayType)
            else None
        )
        fields.append(Field(list(path), mapping_type_name(data_type), element_type))
        if isinstance(data_type, StructType):
            fields += fields_from_schema(data_type, path)
    return fields


def _disambiguate_names(names: list[str], suffix: str) -> list[str]:
    """Append ``suffix`` to each case-insensitive duplicate of an earlier name until it is unique."""
    reserved = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        if name.lower() in unique_names:
            while name.lower() in reserved or name.lower() in unique_names:
                name += suffix
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _format_data_type(data_type: DataType) -> str:
    if not isinstance(data_type, StructType):
        return data_type.simpleString()
    field_ddls = (
        f"`{field.name.replace('`', '``')}`:{_format_data_type(field.dataType)}"
        for field in data_type
    )
    return f"struct<{','.join(field_ddls)}>"
