"""Incrementally sync converted CSV output with an input tree as files are added and deleted.

Each input file is converted to its own part, and a ledger records which parts make up the output. A run converts
the files that are missing from the ledger under their table's current mapping, then commits a new ledger that
excludes the parts of deleted files and outdated mappings. Readers see the previous output until that commit, so an
interrupted run neither loses nor duplicates rows. Nothing is deleted: withdrawn parts are listed for a retention
policy to clean up.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakesift.catalog.crawler import Crawler
from lakesift.functions.sql import aliased_columns
from lakesift.operators.joins import join_summary
from lakesift.plans.bulk import (
    convert_by_entries,
    list_converted_files,
    build_table_mappings,
)
from lakesift.plans.outputs import read_output_rows
from lakesift.sources.folder import FolderFiles
from lakesift.storage import locations
from lakesift.storage.parquet import read_parquet, write_and_read_parquet
from lakesift.storage.versioned import CommitLog
from lakesift.storage.workspace import create_small_dataframe

_TABLE_KEY_COLUMNS = ["table_id", "folder", "header"]
_LEDGER_SCHEMA = (
    "table_id string, folder string, header string, target string, mapping_digest bigint, column_count int, "
    "key string, size_bytes bigint, part string"
)


class SyncedOutput:
    """An output tree with one folder per table, plus a ledger of the input file and mapping for each ``part``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = locations.qualify_location(spark, location)
        self._commits = CommitLog(self._location)

    def ledger(self) -> DataFrame:
        if commit := self._commits.latest():
            return read_parquet(
                self._spark,
                _LEDGER_SCHEMA,
                locations.join_path(self._location, commit["ledger"]),
            )
        return create_small_dataframe(self._spark, [], _LEDGER_SCHEMA)

    def sync(self, crawler: Crawler, root: str, subfolder: str = "") -> DataFrame:
        """Crawl the tree, update the output and return each table's ``action``.

        The action is ``created``, ``withdrawn``, ``rebuilt`` (mapping changed), ``patched`` (files changed) or
        ``unchanged``.
        """
        crawl = crawler.crawl(root, subfolder)
        old_ledger = self.ledger()
        run_id = uuid.uuid4().hex
        mappings = build_table_mappings(crawl)
        digest_expr = "bit_xor(xxhash64(entry_no, source_path, source_type))"
        digests = mappings.groupBy("table_id").agg(
            *aliased_columns(mapping_digest=digest_expr, column_count="int(count(*))")
        )
        tables = crawl.tables.where("registered").selectExpr(
            "table_id", "table_name AS target"
        )
        desired_entries = crawl.files.files.select(
            *_TABLE_KEY_COLUMNS, "key", "size_bytes"
        )
        desired_entries = join_summary(
            desired_entries,
            tables.join(digests, "table_id", "left").fillna(0),
            ["table_id"],
        )
        new_ledger = desired_entries.join(
            old_ledger, desired_entries.columns, "left"
        ).selectExpr(
            "* EXCEPT (part)", f"coalesce(part, md5(concat('{run_id}', key))) AS part"
        )
        new_ledger = write_and_read_parquet(
            new_ledger, locations.join_path(self._location, "ledgers", run_id)
        )

        new_parts = new_ledger.join(old_ledger, "part", "left_anti").select(
            "key", "part"
        )
        new_files = crawl.files.with_files(crawl.files.files.join(new_parts, "key"))
        convert_by_entries(new_files, mappings, self._location, apart_by="part")
        self._commits.append({"ledger": f"ledgers/{run_id}"})
        return _plan_sync_actions(old_ledger, new_ledger)

    def files(self) -> FolderFiles:
        """Return the CSV files that make up the current output."""
        return self._files("left_semi")

    def withdrawn_files(self) -> FolderFiles:
        """Return the CSV files that are obsolete, or were never committed because their run was interrupted."""
        return self._files("left_anti")

    def rows(self) -> DataFrame:
        """Return the current rows as ``target``, ``part`` and ``fields``."""
        return read_output_rows(
            self.files(),
            self.ledger().selectExpr("max(column_count)").first()[0],
            "target",
            "part",
        )

    def _files(self, join_type: str) -> FolderFiles:
        files = list_converted_files(self._spark, self._location, "part")
        return files.with_files(files.files.join(self.ledger(), "part", join_type))


def _plan_sync_actions(old_ledger: DataFrame, new_ledger: DataFrame) -> DataFrame:
    def summarize_tables(ledger: DataFrame, alias: str) -> DataFrame:
        state_expr = (
            "struct(max(mapping_digest) AS mapping, bit_xor(xxhash64(part)) AS parts)"
        )
        return ledger.groupBy(*_TABLE_KEY_COLUMNS).agg(
            *aliased_columns(**{alias: state_expr})
        )

    action_expr = """CASE
        WHEN old IS NULL THEN 'created'
        WHEN new IS NULL THEN 'withdrawn'
        WHEN old.mapping != new.mapping THEN 'rebuilt'
        WHEN old.parts != new.parts THEN 'patched'
        ELSE 'unchanged'
    END AS action"""
    return (
        summarize_tables(old_ledger, "old")
        .join(summarize_tables(new_ledger, "new"), _TABLE_KEY_COLUMNS, "full")
        .selectExpr(*_TABLE_KEY_COLUMNS, action_expr)
    )
