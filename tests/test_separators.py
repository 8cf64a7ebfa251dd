"""Tests for detecting each file's separator before a crawl reads it."""

from lakesift.discovery.headers import with_separators
from lakesift.sources.folder import open_folder
from tests.helpers import rows, write_tree


def test_comma_only_header_determines_separator_without_rereading_file(spark, root):
    files = {
        "plain": "a,b\n1;2;3\n",
        "mixed": "a,b;c;d\n1,5;2;3\n",
        "named": "a,b|c\n1,2\n",
        "tabs": "a\tb\n1\t2\n",
    }
    folder = open_folder(spark, write_tree(root, files))
    # Delete the file so that any attempt to reopen it fails.
    (root / "plain").unlink()
    actual = rows(with_separators(folder), "key", "separator", "field_count")
    assert actual == [
        ("mixed", ";", 3),
        ("named", ",", 2),
        ("plain", ",", 2),
        ("tabs", "\t", 2),
    ]
