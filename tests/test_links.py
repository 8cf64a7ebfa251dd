"""Tests that files shared by several directory trees are hard-linked and stored once."""

import os

from lakesift.queries import inputs
from lakesift.sinks import links
from lakesift.storage import locations
from lakesift.storage.workspace import create_small_dataframe
from tests.helpers import read_tree, write_tree


def test_snapshots_hard_link_common_files(spark, tmp_path):
    files_schema = (
        "file_id long, object_key string, crlf boolean, final_newline boolean"
    )
    lines_schema = "file_id long, line_no long, line_text string"
    create_small_dataframe(
        spark, [(1, "data/input/é/a", True, True)], files_schema
    ).write.parquet(str(tmp_path / "lake_files.parquet"))
    create_small_dataframe(spark, [(1, 1, "a")], lines_schema).write.parquet(
        str(tmp_path / "lake_lines.parquet")
    )
    first_root, *later_roots = map(
        locations.path_of,
        inputs.extract_snapshots(spark, str(tmp_path), "false", "true", "true"),
    )
    assert read_tree(first_root) == {}
    assert [read_tree(root) for root in later_roots] == [
        {"data/input/é/a": "a\r\n"}
    ] * 2
    assert os.path.samefile(*(f"{root}/data/input/é/a" for root in later_roots))


def test_link_files_is_idempotent(spark, root):
    write_tree(root, {"old/a": "text"})
    for _ in range(2):
        links.link_files(
            create_small_dataframe(
                spark, [("old/a", "new/a")], "source string, key string"
            ),
            root,
        )
    assert read_tree(root) == {"old/a": "text", "new/a": "text"}


def test_falls_back_to_copy_when_hard_links_are_unsupported(root, monkeypatch):
    def raise_permission_error(*_):
        raise PermissionError

    monkeypatch.setattr(os, "link", raise_permission_error)
    links._link_partition(write_tree(root, {"old/a": "text"}), [("old/a", "new/a")])
    assert read_tree(root) == {"old/a": "text", "new/a": "text"}
