"""Test crawling directory trees that are modified in place and reading the registered tables by name."""

import os
import re

import pytest

from lakesift.catalog.crawler import Crawler
from tests.helpers import count_discovered_files, rows, write_tree


def get_changed_tables(crawl_result):
    return rows(crawl_result.tables.where("status != 'kept'"), "table_name", "status")


def test_registration_does_not_list_shared_directory_once_per_table(
    spark, database, root
):
    files = {f"mixed/{i}": f"lakesift_folder,c{i}\n1,2\n" for i in range(12)}
    crawler = Crawler(database, table_names={("mixed", "lakesift_folder,c0"): "first"})
    discovered_before = count_discovered_files(spark)
    crawler.crawl(write_tree(root, files))
    (root / "mixed/11").unlink()
    crawler.crawl(
        write_tree(
            root, {f"mixed/{i}": f"lakesift_folder,c{i}\n1,2.5\n" for i in range(6)}
        )
    )
    assert count_discovered_files(spark) - discovered_before < len(files) ** 2
    assert spark.table(database.qualify("first")).first().asDict() == {
        "lakesift_folder": 1,
        "c0": 2.5,
    }
