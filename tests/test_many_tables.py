"""Tests that trees with many tables do not need several SQL statements or a full file listing per table."""

from pyspark.sql import SparkSession

from lakesift.catalog.crawler import Crawler
from lakesift.catalog.database import Database
from lakesift.plans.bulk import convert_tree
from tests.helpers import (
    read_csv_records,
    count_discovered_files,
    read_tree,
    rows,
    write_tree,
)

TOWN_FILES = {f"town{number}/a": f"a,b\n{number},1\n" for number in range(12)}


def test_tables_with_same_schema_need_one_statement_each_and_stay_isolated(
    spark, database, root, monkeypatch
):
    crawler = Crawler(database, name="towns")
    statements = []
    original_sql = SparkSession.sql
    monkeypatch.setattr(
        SparkSession,
        "sql",
        lambda session, text: statements.append(text) or original_sql(session, text),
    )
    crawler.crawl(write_tree(root / "old", TOWN_FILES))
    assert sum(text.split()[0] in ("CREATE", "ALTER") for text in statements) < 2 * len(
        TOWN_FILES
    )
    discovered_before = count_discovered_files(spark)
    assert rows(spark.table(database.qualify("town3"))) == [(3, 1)]
    assert count_discovered_files(spark) - discovered_before < len(TOWN_FILES)
    crawler.crawl(write_tree(root / "old", {"town3/late": "a,b\n7,7\n"}))
    assert rows(spark.table(database.qualify("town3"))) == [(3, 1), (7, 7)]
    (root / "old/town3/late").unlink()

    crawler.crawl(
        write_tree(
            root / "new",
            TOWN_FILES | {"town3/b": "a,b\n0.5,2\n", "town4/b": "a,b\n5,2\n"},
        )
    )
    assert rows(spark.table(database.qualify("town3"))) == [(0.5, 2), (3.0, 1)]
    assert rows(spark.table(database.qualify("town4"))) == [(4, 1), (5, 2)]
    shared_table = database.source_of("town4", database.lookup("town4"))
    assert spark.sql(f"SHOW PARTITIONS {shared_table}").count() == len(TOWN_FILES) - 1
    assert read_tree(root / "old") == TOWN_FILES


def test_bulk_conversion_writes_one_file_per_small_table(
    database, root, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "lakesift.plans.bulk._TARGETS_COMMITTED_CENTRALLY", 1, raising=False
    )
    files = {f"rain/{number}": f"a,b\n{number},\n" for number in range(12)}
    files |= {"rain/cut": "a,b\n1\n", "bare/a": "x,y\n"}
    output = tmp_path / "output"
    summary = convert_tree(
        Crawler(database), write_tree(root, files), "", str(output)
    ).summary
    assert rows(summary, "target", "rows_written", "filled_cells") == [
        ("bare", 0, 0),
        ("rain", 12, 12),
    ]
    assert list(read_tree(output / "tree=converted/target=bare").values()) == ["x,y\n"]
    assert len(read_tree(output / "tree=converted/target=rain")) == 1
    assert read_csv_records(output / "tree=malformed/target=rain") == [
        {"key": "rain/cut", "line": "1"}
    ]


def test_batch_looks_up_only_tables_in_its_folders(spark, database, root, monkeypatch):
    crawler = Crawler(database)
    lookup_counts = []
    original_tables = Database.tables
    crawl = crawler.crawl(write_tree(root, TOWN_FILES))

    def tables_spy(*args):
        lookup_counts.append((tables_df := original_tables(*args)).count())
        return tables_df

    monkeypatch.setattr(Database, "tables", tables_spy)
    for town in ("town1", "town2", "nowhere"):
        changed_df = crawl.files.files.where(f"folder = '{town}'")
        batch = crawler.register(
            crawl.files.root, "", crawl.files, crawl.evidence, changed_df
        )
        assert rows(batch.tables, "table_name", "status") == (
            [] if town == "nowhere" else [(town, "kept")]
        )
    assert lookup_counts == [len(TOWN_FILES), 1, 0]
