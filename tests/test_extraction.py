"""Tests for extracting files from an archive that stores them as table rows."""

import pytest

from lakesift.queries import inputs
from lakesift.sinks import files as file_sink
from lakesift.sources.archive import Archive
from lakesift.storage import locations
from lakesift.storage.workspace import create_small_dataframe
from tests.helpers import read_tree, rows, settings

FILES_SCHEMA = "file_id long, key string, crlf boolean, final_newline boolean"
LINES_SCHEMA = "file_id long, line_no long, line_text string"


@pytest.mark.parametrize("rows_per_batch", [2, 1000])
def test_only_multi_block_or_empty_files_need_assembly_pass(
    spark, root, monkeypatch, rows_per_batch
):
    files = [
        (1, "a/open", True, False),
        (2, "a/closed", False, True),
        (3, "long", True, False),
        (4, "no", True, False),
    ]
    lines = [
        (1, 3, "é"),
        (1, 1, "a"),
        (1, 2, ""),
        (2, 1, "b"),
        (3, 9000, "d"),
        (3, 1, "c"),
        (9, 1, "stray"),
    ]
    assembled_keys = set()
    original_assemble = file_sink.assemble_files

    def spy_assemble(segments_df, *args, **kwargs):
        assembled_keys.update(rows(segments_df, "key"))
        original_assemble(segments_df, *args, **kwargs)

    monkeypatch.setattr(file_sink, "assemble_files", spy_assemble)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        Archive(
            create_small_dataframe(spark, files, FILES_SCHEMA),
            create_small_dataframe(spark, lines, LINES_SCHEMA),
        ).extract(str(root))
    assert read_tree(root) == {
        "a/open": "a\r\n\r\né",
        "a/closed": "b\n",
        "long": "c\r\nd",
        "no": "",
    }
    assert assembled_keys == {("long",), ("no",)}


def test_extracts_all_snapshots_in_single_pass(spark, tmp_path, monkeypatch):
    files = [(file_id, f"data/input/{file_id}", False, True) for file_id in (1, 2, 3)]
    create_small_dataframe(
        spark, files, FILES_SCHEMA.replace("key", "object_key")
    ).write.parquet(str(tmp_path / "lake_files.parquet"))
    create_small_dataframe(
        spark, [(1, 1, "a"), (2, 1, "b")], LINES_SCHEMA
    ).write.parquet(str(tmp_path / "lake_lines.parquet"))
    extract_calls = []
    original_extract = Archive.extract
    monkeypatch.setattr(
        Archive,
        "extract",
        lambda archive, root: extract_calls.append(root)
        or original_extract(archive, root),
    )
    roots = inputs.extract_snapshots(
        spark, str(tmp_path), "file_id < 3", "file_id > 1", "false"
    )
    trees = [read_tree(locations.path_of(f"{root}/data/input")) for root in roots]
    assert trees == [{"1": "a\n", "2": "b\n"}, {"2": "b\n", "3": ""}, {}]
    assert len(extract_calls) == 1
