"""Crawl a directory tree into catalog tables and keep them up to date across crawls."""

import dataclasses
import functools
import itertools
import logging
import posixpath
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from lakesift.catalog.database import Database, Partition, TableChange, TableFolderCache
from lakesift.catalog.definition import (
    Field,
    TableDefinition,
    fields_from_schema,
    reachable_fields,
)
from lakesift.catalog.membership import file_aggregates, manifest_rows, table_membership
from lakesift.concurrency import run_concurrently
from lakesift.discovery.evidence import collect_evidence
from lakesift.discovery.headers import with_separators
from lakesift.discovery.schemas import summarize_tables
from lakesift.discovery.tables import merge_partition_folders
from lakesift.functions.sql import literal, aliased_columns
from lakesift.sources.fileset import IS_HIDDEN, FileSet, table_id
from lakesift.sources.folder import FolderFiles, open_folder
from lakesift.sources.multiline import MultilineFiles
from lakesift.storage import locations
from lakesift.storage.workspace import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

STATUSES = ("created", "kept", "restored", "deprecated", "unregistered")


@dataclasses.dataclass(frozen=True)
class CrawlResult:
    """The result of a single crawl.

    ``tables`` has one row per table found by this crawl or registered by an earlier one, with its ``table_name``, its
    ``status`` (one of :data:`STATUSES`) and the columns of :func:`~lakesift.discovery.schemas.summarize_tables`.
    """

    files: FileSet
    evidence: DataFrame
    tables: DataFrame

    @property
    def found_tables(self) -> DataFrame:
        return self.tables.where("registered IS NOT NULL")

    @property
    def unregistered_tables(self) -> DataFrame:
        return self.tables.where("NOT registered").select(
            "folder", "header", "file_count", "record_count"
        )

    @property
    def unrecognised_files(self) -> DataFrame:
        return self.files.files.where("table_id IS NULL").select(
            "key", "classification", "size_bytes"
        )

    @functools.cached_property
    def partitions(self) -> DataFrame:
        """Partition values, file count and record count per partition folder. Requires a ``partitioned`` crawl."""
        key_columns = ["table_id", "partition_folder"]
        record_counts_df = (
            self.evidence.where("place < 0")
            .groupBy(*key_columns)
            .agg(*aliased_columns(record_count="sum(value_count)"))
        )
        return materialize(
            self.files.in_tables()
            .files.where("array_size(partition_keys) > 0")
            .groupBy(
                *key_columns, "header", "folder", "partition_keys", "partition_values"
            )
            .agg(*aliased_columns(file_count="count(*)"))
            .join(record_counts_df, key_columns)
        )


@dataclasses.dataclass(frozen=True)
class Crawler:
    """Registers each dataset in a directory tree as a table named ``table_prefix`` plus its folder's base name.

    Later crawls update changed definitions under the same names, deprecate tables whose data is missing and
    restore them if it reappears. A crawler modifies only the tables it owns. The owner is ``name`` and defaults to
    the crawled location, so a named crawler retains ownership when the tree is moved.

    ``table_names`` overrides table names, keyed by folder and header. ``multiline`` allows quoted CSV fields to
    span lines. ``partitioned`` treats trailing ``name=value`` folders as partitions of one table. ``skip_hidden``
    ignores names that start with ``_`` or ``.``, such as the marker and checksum files that Spark writes.
    ``detect_separators`` also detects semicolon-, tab- and pipe-delimited tables, whose files are then read twice.
    """

    database: Database
    table_prefix: str = ""
    name: str | None = None
    table_names: Mapping[tuple[str, str], str] = dataclasses.field(default_factory=dict)
    multiline: bool = False
    partitioned: bool = False
    skip_hidden: bool = False
    detect_separators: bool = False

    def crawl(self, root: str, subfolder: str = "") -> CrawlResult:
        """Scan every file in ``subfolder`` of ``root`` once, updating the catalog only after the scan completes."""
        folder = open_folder(self.database.spark, root, subfolder)
        files = self.arrange(folder)
        return self.register(
            folder.root, subfolder, files, collect_evidence(files, self.evidence_keys)
        )

    @property
    def evidence_keys(self) -> list[str]:
        """The file columns that schema evidence must remain grouped by until registration."""
        return ["table_id", "partition_folder"] if self.partitioned else ["table_id"]

    def owner_of(self, root: str, subfolder: str) -> str:
        """Return the owner identifier stored on the tables this crawler registers for the given tree."""
        return self.name or locations.join_path(root, subfolder)

    def arrange(self, folder: FolderFiles) -> FileSet:
        """Apply this crawler's filtering, grouping and read options to the classified files."""
        if self.skip_hidden:
            folder = folder.where(f"NOT {IS_HIDDEN}")
        if self.detect_separators:
            folder = folder.with_files(materialize(with_separators(folder)))
        if self.partitioned:
            folder = folder.with_files(
                materialize(merge_partition_folders(folder.files))
            )
        return MultilineFiles.of(folder) if self.multiline else folder

    def register(
        self,
        root: str,
        subfolder: str,
        files: FileSet,
        evidence: DataFrame,
        changed_files: DataFrame | None = None,
    ) -> CrawlResult:
        """Sync the catalog with all files in the tree and their schema evidence.

        If ``changed_files`` is given, only tables in those files' folders are looked up, updated and reported.
        """
        owner = self.owner_of(root, subfolder)
        self.database.create()
        discovered_df = summarize_tables(table_membership(files.files, root), evidence)
        if changed_files is None:
            diff_df = self._compare_with_catalog(
                discovered_df, self.database.tables(), root, owner
            )
        else:
            folder_rows = changed_files.select("folder").distinct().collect()
            catalog_df = self._tables_by_folder.tables(
                {row.folder for row in folder_rows}
            )
            changed_folders_df = create_small_dataframe(
                self.database.spark, folder_rows, "folder string"
            )
            diff_df = self._compare_with_catalog(
                discovered_df, catalog_df, root, owner
            ).join(changed_folders_df, "folder", "left_semi")
        status_metrics = {
            status: f"count_if(status = '{status}')" for status in STATUSES
        }
        tables_df, status_counts = materialize_with_metrics(diff_df, **status_metrics)
        result = CrawlResult(files, evidence, tables_df)
        changes_df = tables_df.where("registered OR NOT was_deprecated").drop("columns")
        needs_manifest_df = changes_df.where(
            "registered AND NOT files_digest <=> known_digest"
        )
        manifest = self.database.add_manifest(
            manifest_rows(files.files).join(needs_manifest_df, "table_id", "left_semi")
        )
        active_rows = changes_df.where("status != 'deprecated'").toLocalIterator()
        self.database.define_all(
            filter(
                None, (self._change(root, owner, manifest, row) for row in active_rows)
            )
        )
        if status_counts["deprecated"]:
            deprecated_rows = (
                changes_df.where("status = 'deprecated'")
                .select("table_name", "known_definition")
                .toLocalIterator()
            )
            self.database.deprecate_all(
                (table, TableDefinition.from_json(definition_json))
                for table, definition_json in deprecated_rows
            )
        if self.partitioned:
            self.database.add_partitions(
                self._partitions(root, owner, manifest, result)
            )
        log.info(
            "crawled %s into %s: %s",
            locations.join_path(root, subfolder),
            self.database.name,
            status_counts,
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%d files are empty or neither CSV nor JSON Lines",
                result.unrecognised_files.count(),
            )
        return result

    @functools.cached_property
    def _tables_by_folder(self) -> TableFolderCache:
        return TableFolderCache(self.database)

    def _compare_with_catalog(
        self, discovered_df: DataFrame, catalog_df: DataFrame, root: str, owner: str
    ) -> DataFrame:
        """Assign each table a status and a name. Tables that are already registered keep their names."""
        existing_df = catalog_df.where(catalog_df.owner == owner).selectExpr(
            "table_id",
            "table_name AS known_name",
            "deprecated AS was_deprecated",
            "definition AS known_definition",
            "files_digest AS known_digest",
        )
        status_expr = """CASE
            WHEN registered IS NOT TRUE THEN IF(known_name IS NULL, 'unregistered', 'deprecated')
            WHEN known_name IS NULL THEN 'created'
            WHEN was_deprecated THEN 'restored'
            ELSE 'kept'
        END"""
        return (
            self._with_new_names(discovered_df, catalog_df, root)
            .join(existing_df, "table_id", "full")
            .selectExpr(
                "*",
                "coalesce(known_name, new_name) AS table_name",
                f"{status_expr} AS status",
            )
            .drop("new_name", "known_name")
        )

    def _with_new_names(
        self, discovered_df: DataFrame, catalog_df: DataFrame, root: str
    ) -> DataFrame:
        """Add ``new_name``: the override if any, else the base name, suffixed with part of the id on a collision."""
        overrides_df = create_small_dataframe(
            self.database.spark,
            [
                (table_id(folder, header), name)
                for (folder, header), name in self.table_names.items()
            ],
            "table_id string, fixed_name string",
        )
        used_names_df = catalog_df.select("table_name").union(
            overrides_df.select("fixed_name")
        )
        reserved_names_df = used_names_df.selectExpr(
            "lower(table_name) AS base_name", "true AS is_taken"
        ).distinct()
        folder_name_expr = f"substring_index(IF(folder = '', {literal(posixpath.basename(root))}, folder), '/', -1)"
        sanitized_name_expr = (
            f"regexp_replace(lower({folder_name_expr}), '[^a-z0-9]', '_')"
        )
        is_available = "is_taken IS NULL AND count_if(registered) OVER (PARTITION BY base_name) = 1"
        new_name_expr = f"coalesce(fixed_name, IF({is_available}, base_name, concat(base_name, '_', left(table_id, 16))))"
        return (
            discovered_df.selectExpr(
                "*",
                f"concat({literal(self.table_prefix.lower())}, {sanitized_name_expr}) AS base_name",
            )
            .join(reserved_names_df, "base_name", "left")
            .join(overrides_df, "table_id", "left")
            .selectExpr(
                "* EXCEPT (is_taken, fixed_name)",
                f"IF(registered, {new_name_expr}, NULL) AS new_name",
            )
        )

    def _change(
        self, root: str, owner: str, manifest: str, table: Row
    ) -> TableChange | None:
        old_definition = table.known_definition and TableDefinition.from_json(
            table.known_definition
        )
        manifest = (
            old_definition.manifest
            if table.files_digest == table.known_digest
            else manifest
        )
        definition = self._definition(root, owner, manifest, table)
        is_unchanged = table.status == "kept" and definition == old_definition
        return (
            None
            if is_unchanged
            else TableChange(table.table_name, definition, old_definition)
        )

    def _definition(
        self, root: str, owner: str, manifest: str, table: Row
    ) -> TableDefinition:
        return TableDefinition(
            owner=owner,
            table_id=table.table_id,
            root=root,
            folder=table.folder,
            header=table.header,
            fields=reachable_fields(
                Field(field.path, field.data_type, field.element_type)
                for field in table.fields
            ),
            partition_keys=table.partition_keys,
            multiline=self.multiline,
            separator=table.separator,
            manifest=manifest,
            files_digest=table.files_digest,
            file_count=table.file_count,
            file_bytes=table.file_bytes,
            files_beyond_spark=table.files_beyond_spark,
            record_count=table.record_count,
            record_bytes=table.record_bytes,
        )

    def _partitions(
        self, root: str, owner: str, manifest: str, result: CrawlResult
    ) -> Iterator[Partition]:
        """Yield the partitions to register. Each table row sorts before its partitions, avoiding catalog lookups."""
        tables_df = result.tables.where(
            "registered AND array_size(partition_keys) > 0"
        ).drop("columns", "known_definition")
        partitions_df = result.partitions.select(
            "table_id", "partition_values", "partition_folder"
        )
        combined_df = tables_df.unionByName(
            partitions_df.join(tables_df, "table_id", "left_semi"),
            allowMissingColumns=True,
        )
        sorted_rows = combined_df.orderBy(
            "table_id", "partition_folder"
        ).toLocalIterator()
        for _, table_rows in itertools.groupby(sorted_rows, lambda row: row.table_id):
            table = next(table_rows)
            definition = self._definition(root, owner, manifest, table)
            for row in table_rows:
                yield Partition(
                    table.table_name,
                    definition,
                    row.partition_values,
                    row.partition_folder,
                )


def declare_table(
    database: Database,
    table: str,
    files: FolderFiles,
    folder: str,
    header: str,
    schema: StructType,
    owner: str = "",
) -> None:
    """Register a table over a folder's files with a known header and schema, reading only their first lines.

    ``owner`` names the crawler that will maintain the table afterwards.
    """
    # The lookup raises for tables not created by lakesift, since replacing one could destroy its data.
    old_definition = database.lookup(table) if database.has_table(table) else None
    table_files_df = manifest_rows(files.files).where(
        f"table_id = '{table_id(folder, header)}'"
    )
    manifest, file_stats = run_concurrently(
        database.spark,
        lambda: database.add_manifest(table_files_df),
        table_files_df.agg(*aliased_columns(**file_aggregates(files.root))).first,
    )
    definition = TableDefinition(
        owner,
        table_id(folder, header),
        files.root,
        folder,
        header,
        fields_from_schema(schema),
    )
    locations.create_folder(definition.location)
    database.define(
        table,
        dataclasses.replace(definition, manifest=manifest, **file_stats.asDict()),
        old_definition,
    )
