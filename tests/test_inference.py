"""Tests of schema inference and flattening on randomly generated JSON, using a recursive reference implementation."""

import json
import random

import pytest

from lakesift.catalog.crawler import Crawler
from lakesift.discovery.schemas import infer_json_fields
from lakesift.plans.bulk import convert_tree
from lakesift.sources.folder import open_folder
from tests.helpers import read_csv_records, sort_rows, rows, write_tree

KEYS = ["a", "B", "x.y", "n,5,", 'q":1}', "é🚧", "b\\", "[7]"]
SCALARS = {
    "int": [0, -7, 1999999999, 2**31 - 1, -(2**31)],
    "long": [3, 2**31, -(2**31) - 1, 10**17, 2**63 - 1],
    "double": [1, 2.0, -0.25, 2**63],
    "boolean": [True, False],
    "string": ["", "5", "true", '{"a": 1}', "[1]", 'a": "b', "\\", "🚧\n"],
}


def make_value_generator(rng, depth):
    """Return a function that generates values of one random type, with occasional nulls and type mismatches."""
    kind = rng.choice(
        [*SCALARS, *(["array", "struct", "struct", "struct"] if depth else [])]
    )
    child_generators = (
        [make_value_generator(rng, depth - 1) for _ in range(3)]
        if kind in ("array", "struct")
        else []
    )
    keys = rng.sample(KEYS, 3)

    def generate_value():
        if rng.random() < 0.1:
            return rng.choice([None] * 12 + ["stray"])
        if kind == "array":
            return [child_generators[0]() for _ in range(rng.randrange(3))]
        if kind == "struct":
            return {
                key: generate()
                for key, generate in rng.sample(
                    list(zip(keys, child_generators)), rng.randint(0, 3)
                )
            }
        return rng.choice(SCALARS[kind])

    return generate_value


@pytest.fixture
def documents():
    rng = random.Random(21)
    generators_by_folder = {
        f"t{i}": {key: make_value_generator(rng, 6) for key in KEYS} for i in range(12)
    }
    return {
        folder: [
            {
                key: generate()
                for key, generate in rng.sample(list(generators.items()), 6)
            }
            for _ in range(30)
        ]
        for folder, generators in generators_by_folder.items()
    }


@pytest.fixture
def tree(root, documents):
    files = {
        f"{folder}/{part}": "\n".join(
            json.dumps(record, ensure_ascii=part == 0) for record in records[part::2]
        )
        for folder, records in documents.items()
        for part in (0, 1)
    }
    return write_tree(root, files)


def reference_type(values):
    values = [value for value in values if value is not None]
    value_types = {type(value) for value in values}
    for name, bits in (("int", 32), ("long", 64)):
        if value_types == {int} and all(
            -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) for value in values
        ):
            return name
    if value_types and value_types <= {int, float}:
        return "double"
    type_names = {bool: "boolean", dict: "struct", list: "array"}
    return (
        type_names.get(value_types.pop(), "string")
        if len(value_types) == 1
        else "string"
    )


def reference_fields(objects, parent_path=()):
    """Yield (path, ordinal among siblings, type, element type) for each field, with nested fields after their struct."""
    min_positions = {}
    for obj in objects:
        for position, key in enumerate(obj):
            min_positions[key] = min(position, min_positions.get(key, position))
    for ordinal, key in enumerate(
        sorted(min_positions, key=lambda name: (min_positions[name], name)), 1
    ):
        values = [obj[key] for obj in objects if obj.get(key) is not None]
        data_type = reference_type(values)
        element_type = (
            reference_type(item for value in values for item in value)
            if data_type == "array"
            else None
        )
        yield (*parent_path, key), ordinal, data_type, element_type
        if data_type == "struct":
            yield from reference_fields(values, (*parent_path, key))


def test_inferred_fields_match_reference_implementation(spark, tree, documents):
    fields = [
        (folder, *field)
        for folder, records in documents.items()
        for field in reference_fields(records)
    ]
    assert max(len(path) for _, path, *_ in fields) > 5
    expected = [
        (folder, ".".join(f"`{key}`" if "." in key else key for key in path), *rest)
        for folder, path, *rest in fields
    ]
    assert rows(
        infer_json_fields(open_folder(spark, tree, block_bytes=500))
    ) == sort_rows(expected)


def test_flattening_preserves_all_values(database, tree, documents, tmp_path):
    def get_expected_value(record, path, data_type):
        value = record
        for key in path:
            value = value.get(key) if value else None
        if value is None or isinstance(value, str):
            return value or ""
        return (
            float(value)
            if data_type == "double"
            else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        )

    convert_tree(Crawler(database), tree, "", str(tmp_path / "out"))

    for folder, records in documents.items():
        leaf_fields = [
            (path, data_type)
            for path, _, data_type, _ in reference_fields(records)
            if data_type != "struct"
        ]
        output_records = read_csv_records(
            tmp_path / f"out/tree=converted/target={folder}"
        )
        assert list(output_records[0]) == [".".join(path) for path, _ in leaf_fields]
        actual = [
            [
                float(text) if text and leaf[1] == "double" else text
                for text, leaf in zip(row.values(), leaf_fields)
            ]
            for row in output_records
        ]
        assert sort_rows(actual) == sort_rows(
            [get_expected_value(record, *leaf) for leaf in leaf_fields]
            for record in records
        )
