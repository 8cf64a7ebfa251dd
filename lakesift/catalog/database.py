"""Manage table definitions in Spark's catalog.

A Spark external table covers a whole folder, but a dataset may be a subset of its files. Each table is therefore a
view over an external *source* table, filtered to the files in the table's manifest. Source tables and manifests
are stored in a companion database. Replacing the view swaps the schema, files and statistics atomically.

Spark lists an unpartitioned table's folder for every statement that references it, and many tables may share a large
folder. All source tables are therefore partitioned, so only reads trigger a file listing. Tables without partition
keys share one source table per layout (schema and reader options), with each table's folder as a partition, so an
additional table costs only the statement that creates its view.
"""

import collections
import dataclasses
import datetime
import functools
import hashlib
import itertools
import re
import threading
import urllib.parse
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lakesift.catalog.definition import TableDefinition
from lakesift.catalog.membership import MANIFEST_COLUMNS
from lakesift.concurrency import parallel_for_each_batched
from lakesift.functions.sql import columns_ddl, identifier, literal
from lakesift.sources.text import is_unsupported_by_spark, scanned_key_expr
from lakesift.storage import locations
from lakesift.storage.workspace import create_small_dataframe

# Hex-encoded because Spark redacts property values containing words such as "url" or "token", which can
# appear in headers and folder names.
_DEFINITION_PROPERTY = "lakesift.definition"
_DEPRECATED_PROPERTY = "lakesift.deprecated"
_UPDATED_AT_PROPERTY = "lakesift.updatedAt"

_DEFINITION_COLUMNS = (
    "owner string, table_id string, root string, folder string, header string, separator string, multiline boolean, "
    "partition_keys array<string>, fields array<struct<path: array<string>, data_type: string>>, "
    "columns array<struct<column_name: string, data_type: string, full_type: string>>, manifest string, "
    "files_digest bigint, file_count bigint, file_bytes bigint, record_count bigint, record_bytes bigint"
)
# Disable glob expansion so that brackets in a location are treated literally.
_NO_GLOB_OPTIONS = {"__globPaths__": "false"}
_PARTITIONS_PER_STATEMENT = 100
_TABLE_BATCH_SIZE = 2000
_PARTITION_BATCH_SIZE = 10_000
_STATEMENTS_PER_SCRIPT = 32
_setup_lock = threading.Lock()


class TableChange(NamedTuple):
    """A table's new definition and, if the table already exists, its previous one."""

    table: str
    definition: TableDefinition
    replaced: TableDefinition | None = None


class Partition(NamedTuple):
    """An existing partition folder of a registered table and its values. Empty values are registered as null."""

    table: str
    definition: TableDefinition
    values: Sequence[str]
    folder: str


@dataclasses.dataclass(frozen=True)
class Database:
    """A database in the session's catalog. Its methods never read, move or delete data files."""

    spark: SparkSession
    name: str

    def create(self, location: str | None = None) -> None:
        location_clause = f" LOCATION {literal(location)}" if location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)}{location_clause}"
        )

    def qualify(self, table: str) -> str:
        return f"{identifier(self.name)}.{identifier(table)}"

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualify(table))

    def table_names(self) -> list[str]:
        """Return all table names. This is much faster than fetching their definitions."""
        rows = self.spark.sql(f"SHOW TABLES IN {identifier(self.name)}").collect()
        return [row.tableName for row in rows if not row.isTemporary]

    def tables(self, names: Iterable[str] = ("*",)) -> DataFrame:
        """Return a snapshot of the named tables (all by default) and their definitions.

        The definition is null for tables not created by lakesift. The result is empty if the database does not exist.
        """
        if self.spark.catalog.databaseExists(identifier(self.name)):
            statement = f"SHOW TABLE EXTENDED IN {identifier(self.name)} LIKE {literal('|'.join(names))}"
            tables_df = self.spark.sql(statement).where("NOT isTemporary")
        else:
            tables_df = create_small_dataframe(
                self.spark, [], "tableName string, information string"
            )

        def extract_property(name: str) -> str:
            pattern = rf"(?m)^Table Properties: .*?\b{re.escape(name)}=([^,\]]*)"
            return f"nullif(regexp_extract(information, {literal(pattern)}, 1), '')"

        return tables_df.selectExpr(
            "tableName AS table_name",
            f"{extract_property(_DEPRECATED_PROPERTY)} IS NOT NULL AS deprecated",
            f"timestamp({extract_property(_UPDATED_AT_PROPERTY)}) AS updated_at",
            f"string(unhex({extract_property(_DEFINITION_PROPERTY)})) AS definition",
        ).selectExpr(
            "*",
            f"inline_outer(array(from_json(definition, {literal(_DEFINITION_COLUMNS)})))",
        )

    def live_tables(self) -> DataFrame:
        """Return the :meth:`tables` that are defined over raw files and are not deprecated."""
        return self.tables().where("definition IS NOT NULL AND NOT deprecated")

    def lookup(self, table: str) -> TableDefinition:
        """Return a table's definition, with no files if it is deprecated. Raise if the table is unknown."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualify(table)}").collect()
        )
        if _DEFINITION_PROPERTY not in properties:
            raise LookupError(
                f"{self.name}.{table} was not registered by a crawl or declared over raw files"
            )
        definition = TableDefinition.from_json(
            bytes.fromhex(properties[_DEFINITION_PROPERTY]).decode()
        )
        return (
            dataclasses.replace(definition, manifest="", file_count=0)
            if _DEPRECATED_PROPERTY in properties
            else definition
        )

    def manifests(self) -> DataFrame:
        """Return the files of every ``manifest`` and ``table_id``. Each definition references its current manifest."""
        return self.spark.table(self._manifests)

    def add_manifest(self, files: DataFrame) -> str:
        """Write a manifest and return its id. It is stored under the database location, so it shares its lifetime."""
        manifests_dir = locations.join_path(self._home, "lakesift-manifests")
        manifest = uuid.uuid4().hex
        with _setup_lock:
            self._companion.create(manifests_dir)
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {self._manifests} ({MANIFEST_COLUMNS}, manifest string) USING parquet
                OPTIONS ({_format_key_values(_NO_GLOB_OPTIONS)}) PARTITIONED BY (manifest) LOCATION {literal(manifests_dir)}
            """)
        files.hint("rebalance", "table_id").write.parquet(
            locations.join_path(manifests_dir, f"manifest={manifest}")
        )
        self.spark.sql(
            f"ALTER TABLE {self._manifests} ADD PARTITION (manifest = '{manifest}')"
        )
        return manifest

    def source_of(self, table: str, definition: TableDefinition) -> str:
        """Return the name of a table's external source table. For unpartitioned tables it depends only on the layout."""
        layout = (definition.schema.json(), _reader_options(definition))
        if not definition.partition_keys:
            return self._companion.qualify(f"layout_{_digest(*layout)}")
        return self._companion.qualify(
            f"{table}_{_digest(definition.location, *layout, definition.files_digest)[:12]}"
        )

    def define(
        self,
        table: str,
        definition: TableDefinition,
        old_definition: TableDefinition | None = None,
    ) -> None:
        """Create a table or replace its definition. On failure, the old definition remains in effect."""
        self.define_all([TableChange(table, definition, old_definition)])

    def define_all(self, changes: Iterable[TableChange]) -> None:
        """:meth:`define` tables in bulk, batching statements for tables with the same layout."""
        for batch in itertools.batched(changes, _TABLE_BATCH_SIZE):
            changes_by_source, stale_by_source = collections.defaultdict(
                list
            ), collections.defaultdict(list)
            for change in batch:
                table, definition, old_definition = change
                changes_by_source[source := self.source_of(table, definition)].append(
                    change
                )
                old_source = old_definition and self.source_of(table, old_definition)
                if old_definition and (old_source, old_definition.location) != (
                    source,
                    definition.location,
                ):
                    stale_by_source[old_source].append(change)
            with _setup_lock:
                self._run_side_by_side(
                    itertools.starmap(self._attaching, changes_by_source.items())
                )
            self._run_side_by_side(
                [self._view(source, *change)]
                for source in changes_by_source
                for change in changes_by_source[source]
            )
            self._run_side_by_side(
                _detach_statements(source, stale_by_source[source])
                for source in self._existing(stale_by_source)
            )

    def add_partitions(self, partitions: Iterable[Partition]) -> None:
        """Register partitions in bulk, batching statements per table."""
        for batch in itertools.batched(partitions, _PARTITION_BATCH_SIZE):
            clauses = collections.defaultdict(list)
            for (table, definition), table_partitions in itertools.groupby(
                batch, lambda partition: partition[:2]
            ):
                clauses[self.source_of(table, definition)] += map(
                    _partition_clause, table_partitions
                )
            self._run_side_by_side(
                _alter_partition_statements(
                    source, "ADD IF NOT EXISTS", clauses[source]
                )
                for source in clauses
            )

    def add_parquet_table(
        self, table: str, location: str, schema: StructType, *partition_by: str
    ) -> DataFrame:
        """Register a Parquet folder as a new external table and return the table."""
        self.register_parquet_table(table, location, schema, *partition_by)
        return self.spark.table(self.qualify(table))

    def register_parquet_table(
        self, table: str, location: str, schema: StructType, *partition_by: str
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(f"""
            CREATE TABLE {self.qualify(table)} ({columns_ddl(schema)}) USING parquet OPTIONS ({_format_key_values(_NO_GLOB_OPTIONS)})
            {partition_clause} LOCATION {literal(locations.qualify_location(self.spark, location))}
        """)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.qualify(table))

    def forget_external_table(self, table: str) -> None:
        """Drop an external table if it exists. Raise for other table types, since dropping would delete their data."""
        if not self.has_table(table):
            return
        if self.spark.catalog.getTable(self.qualify(table)).tableType != "EXTERNAL":
            raise LookupError(f"{self.name}.{table} is not an external table")
        self.spark.sql(f"DROP TABLE {self.qualify(table)}")

    def deprecate(self, table: str, definition: TableDefinition) -> None:
        """Flag a table whose data is missing as deprecated. Redefining the table clears the flag."""
        self.deprecate_all([(table, definition)])

    def deprecate_all(self, tables: Iterable[tuple[str, TableDefinition]]) -> None:
        """:meth:`deprecate` tables in bulk, invalidating Spark's cached file listing once per source table."""
        for batch in itertools.batched(tables, _TABLE_BATCH_SIZE):
            properties_clause = f"TBLPROPERTIES ({_format_key_values({_DEPRECATED_PROPERTY: 'true', _UPDATED_AT_PROPERTY: _utc_now_iso()})})"
            self._run_side_by_side(
                [f"ALTER VIEW {self.qualify(table)} SET {properties_clause}"]
                for table, _ in batch
            )
            sources = self._existing(set(itertools.starmap(self.source_of, batch)))
            self._run_side_by_side([f"REFRESH TABLE {source}"] for source in sources)

    @property
    def _companion(self) -> "Database":
        return Database(self.spark, f"{self.name}__sources")

    @property
    def _manifests(self) -> str:
        return self._companion.qualify("manifests")

    @property
    def _home(self) -> str:
        return urllib.parse.unquote(
            self.spark.catalog.getDatabase(identifier(self.name)).locationUri
        )

    @functools.cached_property
    def _empty_folder(self) -> str:
        locations.create_folder(
            folder := locations.join_path(self._home, "lakesift-no-files")
        )
        return folder

    def _existing(self, sources: Collection[str]) -> list[str]:
        """Return the source tables that exist in the catalog, using a single table listing."""
        companion = self._companion
        if not sources or not self.spark.catalog.databaseExists(
            identifier(companion.name)
        ):
            return []
        existing_names = {
            companion.qualify(name).lower() for name in companion.table_names()
        }
        return [source for source in sources if source.lower() in existing_names]

    def _run(self, statements: Iterable[str]) -> None:
        """Run statements in order, batched into SQL scripts if enabled: per-call overhead rivals a short statement."""
        scripting_enabled = (
            self.spark.conf.get("spark.sql.scripting.enabled").lower() == "true"
        )
        for batch in itertools.batched(
            statements, _STATEMENTS_PER_SCRIPT if scripting_enabled else 1
        ):
            self.spark.sql(
                f"BEGIN {'; '.join(batch)}; END" if len(batch) > 1 else batch[0]
            )

    def _run_side_by_side(self, sequences: Iterable[Iterable[str]]) -> None:
        """Run independent statement sequences concurrently."""
        parallel_for_each_batched(
            self.spark,
            lambda batch: self._run(itertools.chain.from_iterable(batch)),
            list(sequences),
        )

    def _attaching(self, source: str, changes: Sequence[TableChange]) -> Iterator[str]:
        """Yield the DDL that creates a source table and points it at its tables' folders.

        The source is created over an empty folder; otherwise Spark would list the tree and reject other tables'
        folders in it. Altering the source also invalidates Spark's cached file listing.
        """
        definition = changes[0].definition
        partition_columns = definition.partition_columns or [definition.folder_column]
        schema = StructType(
            [
                *definition.schema,
                *(StructField(name, StringType()) for name in partition_columns),
            ]
        )
        yield f"""
            CREATE TABLE IF NOT EXISTS {source} ({columns_ddl(schema)})
            USING {definition.classification} OPTIONS ({_format_key_values(_reader_options(definition))})
            PARTITIONED BY ({", ".join(map(identifier, partition_columns))}) LOCATION {literal(self._empty_folder)}
        """
        if definition.partition_keys:
            yield f"ALTER TABLE {source} SET LOCATION {literal(definition.location)}"
        else:
            clauses = (
                f"{_table_partition_spec(table, new)} LOCATION {literal(new.location)}"
                for table, new, _ in changes
            )
            yield from _alter_partition_statements(source, "ADD IF NOT EXISTS", clauses)

    def _view(
        self,
        source: str,
        table: str,
        definition: TableDefinition,
        old_definition: TableDefinition | None,
    ) -> str:
        columns = "*"
        condition = self._is_own_file(definition)
        if not definition.partition_keys:
            folder_column = definition.folder_column
            columns = f"* EXCEPT ({folder_column})"
            condition = f"{folder_column} = '{_folder_partition_value(table, definition)}' AND {condition}"
        return f"""
            CREATE {"OR REPLACE" if old_definition else ""} VIEW {self.qualify(table)}
            TBLPROPERTIES ({_format_key_values(_table_properties(definition))})
            AS SELECT {columns} FROM {source} WHERE {condition}
        """

    def _is_own_file(self, definition: TableDefinition) -> str:
        """Build the view's file predicate, which raises at query time if Spark cannot read the whole table."""
        if definition.files_beyond_spark or "_metadata" in map(
            str.lower, definition.full_schema.names
        ):
            error_message = "'Spark SQL cannot select the files of this table; use lakesift.catalog.scan.read_table'"
            return (
                f"(SELECT IF(id = 0, raise_error({error_message}), true) FROM range(1))"
            )
        manifest_filter = f"manifest = {literal(definition.manifest)} AND table_id = {literal(definition.table_id)}"
        is_in_manifest = f"{scanned_key_expr(definition.root)} IN (SELECT key FROM {self._manifests} WHERE {manifest_filter})"
        # Skip sibling files that Spark would misread. They share the table's folder, so checking the name is enough.
        return f"NOT {is_unsupported_by_spark(definition.root, '_metadata.file_name')} AND {is_in_manifest}"


class TableFolderCache:
    """Caches each table's folder, for jobs that repeatedly look up a few folders in a large catalog."""

    def __init__(self, database: Database):
        self._database = database
        self._folders: dict[str, str | None] = {}

    def tables(self, folders: Collection[str]) -> DataFrame:
        """Like :meth:`Database.tables`, but fetch only the name for tables known to be in other folders."""
        names = set(self._database.table_names())
        skipped_names = {
            name
            for name in names & self._folders.keys()
            if self._folders[name] not in folders
        }
        fetched_df = (
            self._database.tables(names - skipped_names)
            if skipped_names
            else self._database.tables()
        )
        self._folders = {name: self._folders[name] for name in skipped_names}
        self._folders.update(fetched_df.select("table_name", "folder").collect())
        skipped_df = create_small_dataframe(
            self._database.spark,
            [(name,) for name in skipped_names],
            "table_name string",
        )
        return fetched_df.unionByName(skipped_df, allowMissingColumns=True)


def _alter_partition_statements(
    source: str, action: str, partitions: Iterable[str], separator: str = " "
) -> Iterator[str]:
    for batch in itertools.batched(partitions, _PARTITIONS_PER_STATEMENT):
        yield f"ALTER TABLE {source} {action} {separator.join(batch)}"


def _detach_statements(source: str, changes: Sequence[TableChange]) -> Iterable[str]:
    """Build the DDL that detaches tables from their old source. Shared sources are kept, as others may be attaching."""
    if changes[0].replaced.partition_keys:
        return [f"DROP TABLE IF EXISTS {source}"]
    return _alter_partition_statements(
        source,
        "DROP IF EXISTS",
        (_table_partition_spec(table, old) for table, _, old in changes),
        ", ",
    )


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def _folder_partition_value(table: str, definition: TableDefinition) -> str:
    """Return a table's partition value in a shared source. It changes with the location, so the old view stays valid."""
    return _digest(table.lower(), definition.location)


def _table_partition_spec(table: str, definition: TableDefinition) -> str:
    return f"PARTITION ({definition.folder_column} = '{_folder_partition_value(table, definition)}')"


def _partition_clause(partition: Partition) -> str:
    pairs = zip(partition.definition.partition_columns, partition.values)
    spec = ", ".join(
        f"{identifier(key)} = {literal(value) if value else 'NULL'}"
        for key, value in pairs
    )
    return f"PARTITION ({spec}) LOCATION {literal(locations.join_path(partition.definition.root, partition.folder))}"


def _reader_options(definition: TableDefinition) -> dict[str, str]:
    """Return a source table's reader options. Recursive lookup is off, as subfolders belong to other tables."""
    options = _NO_GLOB_OPTIONS | {"recursiveFileLookup": "False"}
    if definition.classification == "json":
        return options | {"allowSingleQuotes": "false"}
    options |= {"header": "true", "escape": '"'}
    return options | {
        "sep": definition.separator,
        "multiLine": str(definition.multiline),
    }


def _table_properties(definition: TableDefinition) -> dict[str, str]:
    properties = {
        "classification": definition.classification,
        _DEFINITION_PROPERTY: definition.to_json().encode().hex(),
        _UPDATED_AT_PROPERTY: _utc_now_iso(),
    }
    if definition.record_count is not None:
        properties["recordCount"] = str(definition.record_count)
    if definition.record_count:
        properties["averageRecordSize"] = str(
            definition.record_bytes / definition.record_count
        )
    return properties


def _format_key_values(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{literal(name)} = {literal(value)}" for name, value in values.items()
    )


def _utc_now_iso() -> str:
    return datetime.datetime.now(datetime.UTC).isoformat()
