"""Tests for the changes reported by a dry run of a crawl."""

from lakesift.catalog.crawler import Crawler
from lakesift.catalog.preview import preview_crawl
from tests.helpers import sort_rows, rows, write_tree

CSV_TEXT = "n,m\n1,2\n"


def test_preview_reports_every_status_without_modifying_catalog(database, root):
    crawler = Crawler(database, partitioned=True)
    keys = (
        "steady/a",
        "grown/year=2023/a",
        "resized/a",
        "gone/a",
        "back/a",
        "long_gone/a",
    )
    crawler.crawl(
        write_tree(root, dict.fromkeys(keys, CSV_TEXT) | {"steady/notes": "no table\n"})
    )
    for table in ("back", "long_gone"):
        database.deprecate(table, database.lookup(table))
    for key in ("gone/a", "long_gone/a"):
        (root / key).unlink()
    write_tree(
        root,
        {
            "grown/year=2024/a": CSV_TEXT,
            "resized/a": CSV_TEXT + "3,4\n",
            "fresh/a": '{"n": 1}\n',
        },
    )
    # The file size is unchanged, so this would show up as a different table only if the preview opened the file.
    write_tree(root, {"steady/a": CSV_TEXT.upper()})

    tables_before = rows(database.tables())
    assert rows(preview_crawl(crawler, root).drop("header")) == sort_rows(
        [
            ("steady", "steady", "unchanged", 1, 0, 0),
            ("grown", "grown", "changed", 1, 1, 0),
            ("resized", "resized", "changed", 0, 1, 1),
            ("gone", "gone", "vanished", 0, 0, 1),
            ("back", "back", "returned", 0, 1, 0),
            ("fresh", None, "uncataloged", 0, 1, 0),
        ]
    )
    assert rows(database.tables()) == tables_before
