"""Tests for listing, reading and writing files on disk, using tiny block sizes to cover every boundary case."""

import csv
import datetime
import math
import random

import pytest
from pyspark.errors import PySparkException

from lakesift.datasets import build_schema
from lakesift.discovery.evidence import csv_evidence
from lakesift.plans.outputs import read_output_rows
from lakesift.queries.inputs import load_lake_archive
from lakesift.sinks import assembly
from lakesift.sinks.assembly import assemble_files
from lakesift.sinks.csv import format_csv_record, read_csv, write_csv
from lakesift.sinks.files import write_files
from lakesift.sources.archive import Archive
from lakesift.sources.folder import list_folder, open_folder
from lakesift.sources.listing import list_tree
from lakesift.sources.multiline import MultilineFiles
from lakesift.sources.records import scan_csv, scan_json
from lakesift.storage import locations
from lakesift.storage.workspace import create_small_dataframe
from tests.helpers import (
    assert_same_rows,
    read_csv_records,
    sort_rows,
    get_query_plan,
    read_tree,
    rows,
    settings,
    write_tree,
)

FILE_CONTENTS = {
    "lf": "h,i\n\n1,é\n  \n" + "x" * 40 + "\nh,i\n2,🚧\n",
    "crlf": "\r\nh,i\r\n1,2\r\n\r\n3,4",
    "_hidden.gz": '{"a": 1}\n{"a": 1}\n{"a": 2}',
    "blank": "\n\n",
    "empty": "",
}


def split_lines(text):
    return text.replace("\r\n", "\n").removesuffix("\n").split("\n") if text else []


def collect_lines_by_file(df):
    lines_by_file = {}
    for key, _, line in sorted(df.select("key", "position", "line").collect()):
        lines_by_file.setdefault(key, []).append(line)
    return lines_by_file


def test_lists_deep_directory_tree_in_parallel(spark, root):
    files = {
        f"in/{a}/{b}/{name}": "x" * b
        for a in "pq"
        for b in range(3)
        for name in ("_SUCCESS", "a b%20.csv")
    }
    write_tree(
        root, files | {"in_old/a": "", f"in/{locations.STAGING_PREFIX}1/draft": "x"}
    )
    listing = list_tree(spark, root, "in", folders_per_visit=2)
    assert rows(listing.files, "key", "size_bytes") == sort_rows(
        (key, len(text)) for key, text in files.items()
    )
    assert listing[1:] == (12, 12)
    assert list_tree(spark, root, "in", recursive=False).files.isEmpty()
    assert list_tree(spark, root, "missing").files.isEmpty()


@pytest.mark.parametrize("recursive", [False, True])
def test_large_flat_folder_distributes_size_lookups_across_tasks(
    spark, root, recursive
):
    flat_files = {f"in/_file {i}": "x" * i for i in range(30)}
    nested_files = {f"in/sub{i}/file": "xy" for i in range(5)}
    listing = list_tree(
        spark,
        write_tree(root, flat_files | nested_files),
        "in",
        recursive,
        lookups_per_folder=2,
    )
    expected = {
        key: len(text)
        for key, text in (
            flat_files | nested_files if recursive else flat_files
        ).items()
    }
    assert rows(
        listing.files.where("modified_ms > 0"), "key", "size_bytes"
    ) == sort_rows(expected.items())
    assert listing[1:] == (len(expected), sum(expected.values()))
    assert len(listing.files.inputFiles()) > 2


def test_multiline_record_size_is_checked_before_assembly(spark, root):
    # Synthetic malformed input: two unescaped quotes (inch marks) many lines apart.
    record = '1,5" pipe\n' + "2,plain\n" * 20 + '3,7" pipe'
    folder = list_folder(spark, write_tree(root, {"stray": f"n,text\n{record}\n"}))
    files_within_limit = MultilineFiles(
        folder.files, folder, max_record_bytes=len(record)
    )
    assert collect_lines_by_file(files_within_limit.lines("key")) == {
        "stray": ["n,text", record]
    }
    with pytest.raises(ValueError, match=f"stray has a record of {len(record)} bytes"):
        MultilineFiles(folder.files, folder, max_record_bytes=len(record) - 1).lines(
            "key"
        )


@pytest.mark.parametrize("block_bytes", [1, 3, 16, 4096])
def test_lines_and_ranks_are_independent_of_block_size(spark, root, block_bytes):
    files = list_folder(spark, write_tree(root, FILE_CONTENTS), block_bytes=block_bytes)
    assert collect_lines_by_file(files.lines("key")) == {
        key: split_lines(text) for key, text in FILE_CONTENTS.items() if text
    }
    expected = [
        (key, *pair)
        for key, text in FILE_CONTENTS.items()
        for pair in enumerate(filter(None, split_lines(text)))
    ]
    assert rows(
        files.ranked_lines("key", where="line != ''"), "key", "line_rank", "line"
    ) == sort_rows(expected)


def test_ranks_are_unchanged_when_file_metadata_exceeds_broadcast_threshold(
    spark, root, monkeypatch, capsys
):
    files = open_folder(spark, write_tree(root, FILE_CONTENTS), block_bytes=16)
    expected = rows(
        files.ranked_lines("key", "header"), "key", "header", "line_rank", "line"
    )
    # The patch target is a string and must be kept in sync with joins.BROADCAST_BYTES.
    for module in ("sources.folder", "operators.joins"):
        monkeypatch.setattr(f"lakesift.{module}.BROADCAST_BYTES", 0)
    assert "Broadcast" not in get_query_plan(files.lines("header"), capsys)
    assert (
        rows(files.ranked_lines("key", "header"), "key", "header", "line_rank", "line")
        == expected
    )


def test_large_file_set_returns_same_rows_without_collecting_paths_to_driver(
    spark, root, monkeypatch
):
    contents = FILE_CONTENTS | {
        "returns": "h,i\n1,2\r\r\n3,4\r",
        "written": 'n,note\n1,"two\r\nlines"\n2,\n',
    }
    files = open_folder(spark, write_tree(root, contents))

    def build_scans():
        ranked_df = files.ranked_lines("key", "header").select(
            "key", "header", "line_rank", "line"
        )
        return ranked_df, read_output_rows(
            files.where("key IN ('written', 'empty')"), 3, "key"
        )

    expected = [rows(scan_df) for scan_df in build_scans()]
    monkeypatch.setattr("lakesift.sources.folder._FILES_PLANNED_CENTRALLY", 0)
    for scan_df, expected_rows in zip(build_scans(), expected):
        assert rows(scan_df) == expected_rows
        assert all(name.endswith(".parquet") for name in scan_df.inputFiles())


def test_python_reader_is_used_only_for_files_spark_cannot_read(spark, root, capsys):
    files = open_folder(
        spark, write_tree(root, FILE_CONTENTS | {"a b+%41.json": '{"a": 3}'})
    )
    schema = build_schema({"a": "long"})
    spark_readable_files = files.where("key != '_hidden.gz'")
    for scan_df in (
        scan_csv(files, schema),
        scan_json(spark_readable_files, schema),
        csv_evidence(files),
    ):
        plan = get_query_plan(scan_df, capsys)
        assert "FileScan text" in plan and "Arrow" not in plan
    mixed_scan_df = scan_json(files, schema, "key")
    assert "MapInArrow" in get_query_plan(mixed_scan_df, capsys)
    assert rows(mixed_scan_df.distinct()) == [
        ("_hidden.gz", 1),
        ("_hidden.gz", 2),
        ("a b+%41.json", 3),
    ]


@pytest.mark.parametrize("block_bytes", [1, 5, 23, 4096])
def test_reads_multiline_records_across_block_boundaries(spark, root, block_bytes):
    rng = random.Random(3)
    contents = {f"f{i}": "".join(rng.choices('a"\n\n,', k=60)) for i in range(40)}
    expected = {}
    for key, text in contents.items():
        pending_lines = []
        for line in split_lines(text):
            pending_lines.append(line)
            if "".join(pending_lines).count('"') % 2 == 0:
                expected.setdefault(key, []).append("\n".join(pending_lines))
                pending_lines = []

    files = MultilineFiles.of(
        list_folder(spark, write_tree(root, contents), block_bytes=block_bytes)
    )
    actual = collect_lines_by_file(files.lines("key"))
    for key, text in contents.items():
        if text.count('"') % 2:
            assert actual[key].pop().count('"') % 2 == 1
        assert actual[key] == expected.get(key, [])


@pytest.mark.parametrize("ample_bytes", [0, 1 << 30])
def test_archive_and_extracted_files_return_same_rows(
    spark, root, awkward_tables, monkeypatch, ample_bytes
):
    monkeypatch.setattr("lakesift.sources.archive._AMPLE_BYTES_PER_CORE", ample_bytes)
    archive = load_lake_archive(spark, awkward_tables)
    archive.extract(root)
    archived = archive.open()
    extracted = open_folder(spark, root)
    metadata_columns = ("key", "size_bytes", "classification", "header", "table_id")
    assert rows(extracted.files, *metadata_columns) == rows(
        archived.files, *metadata_columns
    )
    assert rows(extracted.first_records(2, "key")) == rows(
        archived.first_records(2, "key")
    )
    ranked_rows = [
        rows(files.ranked_lines("key"), "key", "line_rank", "line")
        for files in (extracted, archived)
    ]
    assert ranked_rows[0] == ranked_rows[1]


def test_assembles_file_from_blocks_written_by_multiple_tasks(spark, root):
    lines_df = spark.range(1000).selectExpr(
        "'a/big' AS key", "id DIV 50 AS block", "id AS position", "string(id) AS line"
    )
    files_df = create_small_dataframe(
        spark, [("a/big", 1), ("only header", 0)], "key string, cut_bytes int"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for _ in range(2):
            write_files(lines_df.repartition(5, "block"), root, files_df, header="n")
    write_files(
        lines_df.limit(0),
        root,
        create_small_dataframe(spark, [("nothing",)], "key string"),
    )
    expected_text = "\n".join(["n", *map(str, range(1000))])
    assert read_tree(root) == {
        "a/big": expected_text,
        "only header": "n\n",
        "nothing": "",
    }


def test_single_partition_file_is_written_once(spark, root, monkeypatch):
    def fail_on_read(*_):
        raise OSError("a draft was read again")

    # The patched helper is serialized with the tasks, so any copy of a staged file fails the job.
    monkeypatch.setattr(assembly, "_read", fail_on_read)
    lines_df = spark.range(90).selectExpr(
        "string(id % 3) AS key", "0 AS block", "id AS position", "string(id) AS line"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_files(lines_df.repartition("key"), root, header="n")
    assert read_tree(root) == {
        str(key): "n\n" + "".join(f"{i}\n" for i in range(key, 90, 3))
        for key in range(3)
    }


def test_extraction_preserves_line_endings(spark, root):
    file_rows = [
        (1, "lf", False, True),
        (2, "crlf", True, True),
        (3, "open lf", False, False),
        (4, "open", True, False),
    ]
    files_df = create_small_dataframe(
        spark,
        file_rows,
        "file_id long, key string, crlf boolean, final_newline boolean",
    )
    lines_df = files_df.selectExpr(
        "file_id", "stack(3, 9000L, 'é', 1L, 'a', 5L, '') AS (line_no, line_text)"
    )
    Archive(files_df, lines_df).extract(root)
    assert read_tree(root) == {
        "lf": "a\n\né\n",
        "crlf": "a\r\n\r\né\r\n",
        "open lf": "a\n\né",
        "open": "a\r\n\r\né",
    }


def test_assembles_large_file_in_parallel(spark, root, tmp_path):
    text = "".join(f"{i:04d}" for i in range(500))
    source = write_tree(tmp_path / "source", {"text": text})
    reversed_segments_df = spark.range(1900, -1, -100, 1).selectExpr(
        "'big' key", "'text' source", "id start", "100L length"
    )
    assemble_files(reversed_segments_df, source, str(root), bytes_per_task=250)
    assert read_tree(root) == {
        "big": "".join(text[start : start + 100] for start in range(1900, -1, -100))
    }


def test_write_files_rejects_path_traversal(spark, root):
    lines_df = spark.range(1).selectExpr(
        "'../escaped' AS key", "0 AS block", "0 AS position", "'x' AS line"
    )
    with pytest.raises(PySparkException, match="not a path below the root"):
        write_files(lines_df, root)
    assert read_tree(root.parent) == {}


def test_csv_round_trip_preserves_edge_case_values(spark, root):
    texts = [
        None,
        "",
        "NULL",
        " ",
        "#",
        '"',
        '""',
        "\\",
        'a\\"',
        "a,b",
        "\r",
        "\n",
        "\r\n",
        "\t",
        "007",
        "🚧" * 50_000,
    ]
    numbers = [0.1 + 0.2, 5e-324, math.inf, -math.inf, math.nan, None]
    timestamp = datetime.datetime(2024, 3, 10, 2, 30, 0, 1)
    records = [
        (text, numbers[i % len(numbers)], timestamp) for i, text in enumerate(texts)
    ]
    df = create_small_dataframe(
        spark, records, "`a.b` string, number double, moment timestamp_ntz"
    )
    write_csv(df, str(root))
    assert_same_rows(
        read_csv(spark, root, df.schema, keep_empty_strings=True).collect(), records
    )
    assert sorted(record["a.b"] for record in read_csv_records(root)) == sorted(
        text or "" for text in texts
    )

    csv_lines = [
        line
        for (line,) in df.selectExpr(format_csv_record(["`a.b`", "`a.b`"])).collect()
    ]
    assert list(csv.reader(csv_lines)) == [[text or ""] * 2 for text in texts]


def test_csv_round_trip_preserves_single_column_null_rows(spark, root):
    df = create_small_dataframe(spark, [(None,), (" ",), ("x",)], "only string")
    write_csv(df, str(root))
    assert rows(read_csv(spark, root, df.schema)) == rows(df)


def test_write_csv_rejects_nested_columns(spark, root):
    with pytest.raises(ValueError, match="tags"):
        write_csv(spark.range(1).selectExpr("id", "array(id) AS tags"), str(root))


def test_reading_large_output_file_in_blocks_preserves_rows(spark, root, capsys):
    large_csv = "n,note\n" + "".join(f'{i},"two\n""lines"""\n{i},\n' for i in range(40))
    files = list_folder(
        spark,
        write_tree(root, {"large": large_csv, "small": "n,note,more\n1,,x\n"}),
        block_bytes=100,
    )
    expected = [
        ("large", [str(i), note, ""])
        for i in range(40)
        for note in ('two\n"lines"', "")
    ]
    assert rows(read_output_rows(files, 3, "key")) == sort_rows(
        [*expected, ("small", ["1", "", "x"])]
    )
    assert "FileScan csv" not in get_query_plan(
        read_output_rows(files.where("key = 'large'"), 3), capsys
    )
