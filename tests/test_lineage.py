"""Tests for column lineage across several versions of a folder's header."""

import collections
import json

from pyspark.sql import Observation

from lakesift.discovery.lineage import column_lineage, align_to_current_names
from lakesift.queries import mapping
from lakesift.sources.folder import open_folder
from lakesift.storage.workspace import materialize
from tests.helpers import sort_rows, rows, write_tree

FILES = {
    "town/1": "MeterID,Speed,Note\n9001,44.5,fine\n9002,,\ncut short\n",
    "town/2": "Meter_No,Speed\n9003,51.5\n",
    "town/3": 'Speed,Meter Nr,Note,NOTE\n60.5,9004,"a, b",second\n',
    "town/4-late": "MeterID,Speed,Note\n9005,30.5,late\n",
    "town/5-headerless": "9006,20.5\n",
    "village/1": "MeterID,Depth\n",
}


def test_old_files_are_aligned_to_latest_column_names(spark, root):
    files = open_folder(spark, write_tree(root, FILES))
    lineage = materialize(column_lineage(files, "key"))
    assert rows(
        lineage, "folder", "age", "column_name", "latest_name", "is_current"
    ) == sort_rows(
        [
            ("town", 2, "meterid", "meter nr", True),
            ("town", 2, "speed", "speed", True),
            ("town", 2, "note", "note", False),
            ("town", 1, "meter_no", "meter nr", True),
            ("town", 1, "speed", "speed", True),
            *(("town", 0, name, name, True) for name in ("speed", "meter nr", "note")),
            *(("village", 0, name, name, True) for name in ("meterid", "depth")),
        ]
    )

    counts = Observation()
    actual = align_to_current_names(files, lineage, "key", counts=counts).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]["meter nr"]) == [
        ("town/1", {"meter nr": "9001", "speed": "44.5"}, {"note": "fine"}),
        ("town/1", {"meter nr": "9002", "speed": None}, {"note": None}),
        ("town/2", {"meter nr": "9003", "speed": "51.5"}, {}),
        ("town/3", {"meter nr": "9004", "speed": "60.5", "note": "a, b"}, {}),
        ("town/4-late", {"meter nr": "9005", "speed": "30.5"}, {"note": "late"}),
    ]
    assert counts.get == {"records": 6, "left_out": 1}


def test_exports_use_column_names_from_latest_folder_header(spark, sample_tables):
    latest_columns = collections.defaultdict(set)
    lineage = mapping.trace_export_columns(spark, sample_tables).collect()
    for column in lineage:
        if column.age == 0:
            latest_columns[column.folder].add(column.column_name)
    assert any(
        column.is_current and column.latest_name != column.column_name
        for column in lineage
    )

    records = mapping.scan_evolving_exports(spark, sample_tables).collect()
    assert records and all(
        json.loads(record.current).keys() <= latest_columns[record.folder]
        for record in records
    )
