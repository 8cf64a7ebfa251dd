"""Publish crawled tables as Parquet tables for analysis, preserving their catalog types and nested structure."""

import dataclasses
import functools
import itertools
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lakesift.catalog.database import Database
from lakesift.catalog.definition import TableDefinition
from lakesift.catalog.scan import read_nested_tables, read_tables
from lakesift.concurrency import parallel_map, run_concurrently
from lakesift.functions.casts import mapping_type_name
from lakesift.functions.paths import format_path
from lakesift.functions.sql import aliased_columns
from lakesift.sinks.parquet import write_parquet_folders
from lakesift.sources.layouts import nested_fields
from lakesift.storage import locations
from lakesift.storage.workspace import create_small_dataframe, estimate_task_count

MALFORMED_TABLE = "lakesift_malformed_records"

_METRICS_SCHEMA = pa.schema(
    {"table_name": pa.string(), "leaf_no": pa.int32(), "data_type": pa.string()}
    | dict.fromkeys(("row_count", "filled"), pa.int64())
    | dict.fromkeys(("total", "min_number", "max_number"), pa.float64())
)


@dataclasses.dataclass(frozen=True)
class PublishResult:
    """Result of a publish run. ``tables`` has the ``table_name``, ``folder`` and ``header`` of each published table.

    ``files`` has each file's ``key`` relative to ``root``, and ``leaves`` has each leaf column's ``source_path``.
    """

    source: Database
    target: Database
    tables: DataFrame
    root: str
    files: DataFrame
    leaves: DataFrame

    def leaf_measures(self) -> DataFrame:
        """Compute counts, a checksum and min/max for each leaf column in one scan of the published tables.

        ``total`` is the sum of numeric values, the count of true values, or the sum of string or array lengths.
        """
        sum_exprs = {name: f"sum({name})" for name in ("row_count", "filled", "total")}
        metrics = (
            self.files.repartition(estimate_task_count(self.target.spark))
            .mapInArrow(
                functools.partial(_measure_files, self.root),
                from_arrow_schema(_METRICS_SCHEMA),
            )
            .groupBy("table_name", "leaf_no", "data_type")
            .agg(
                *aliased_columns(
                    **sum_exprs,
                    min_number="min(min_number)",
                    max_number="max(max_number)",
                )
            )
        )
        return self.tables.join(
            self.leaves.join(metrics, ["table_name", "leaf_no"]), "table_name"
        ).drop("leaf_no")


def publish_tables(source: Database, target: Database, folder: str) -> PublishResult:
    """Write each live table of ``source`` under ``folder`` and register it with the same name in ``target``.

    Malformed records go to a separate table, along with their source table and file. Empty structs hold no data
    and are dropped. Each run writes to new folders and then repoints the tables, so a rerun never duplicates rows.
    All tables are processed together in a few Spark jobs.
    """
    spark = source.spark
    run_id = f"run-{uuid.uuid4().hex}"
    folder = locations.qualify_location(spark, folder)
    target.create()
    live_tables = source.live_tables()
    tables = live_tables.where("exists(fields, field -> field.data_type != 'struct')")
    definition_rows = tables.select("table_name", "definition").toLocalIterator()
    definitions = {
        table: TableDefinition.from_json(definition)
        for table, definition in definition_rows
    }
    schemas = {
        table: _prune_empty_structs(definition.full_schema)
        for table, definition in definitions.items()
    }

    def register_table(table: str, schema: StructType) -> None:
        target.forget_external_table(table)
        target.register_parquet_table(
            table, locations.join_path(folder, table, run_id), schema
        )

    def write_tables() -> DataFrame:
        records = read_nested_tables(
            source,
            {
                table: _prune_empty_structs(definition.schema)
                for table, definition in definitions.items()
            },
        )
        rows = records.where("values IS NOT NULL").selectExpr(
            f"concat(table_name, '/{run_id}') AS folder", "values"
        )
        files = write_parquet_folders(
            rows,
            folder,
            {f"{table}/{run_id}": schema for table, schema in schemas.items()},
        )
        parallel_map(
            spark, lambda table: register_table(table, schemas[table]), schemas
        )
        return files.selectExpr("substring_index(folder, '/', 1) AS table_name", "key")

    def write_malformed_records() -> None:
        rows = (
            read_tables(source, live_tables)
            .where("values IS NULL")
            .drop("values")
            .hint("rebalance")
        )
        rows.write.parquet(locations.join_path(folder, MALFORMED_TABLE, run_id))
        register_table(MALFORMED_TABLE, rows.schema)

    files, _ = run_concurrently(spark, write_tables, write_malformed_records)
    paths = [
        (table, _leaf_paths(definition)) for table, definition in definitions.items()
    ]
    leaves = create_small_dataframe(
        spark, paths, "table_name string, paths array<string>"
    )
    leaves = leaves.selectExpr(
        "table_name", "posexplode(paths) AS (leaf_no, source_path)"
    )
    return PublishResult(
        source,
        target,
        tables.select("table_name", "folder", "header"),
        folder,
        files,
        leaves,
    )


def _prune_empty_structs(schema: StructType) -> StructType:
    """Recursively drop struct fields that contain no leaf columns."""
    pruned = StructType()
    for field in schema:
        data_type = (
            _prune_empty_structs(field.dataType)
            if isinstance(field.dataType, StructType)
            else field.dataType
        )
        if data_type != StructType():
            pruned.add(field.name, data_type, metadata=field.metadata)
    return pruned


def _leaf_paths(definition: TableDefinition) -> list[str]:
    paths = (
        path
        for path, data_type in nested_fields(definition.full_schema)
        if not isinstance(data_type, StructType)
    )
    return [path[0] if definition.header else format_path(path) for path in paths]


def _measure_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield leaf column metrics for each record batch of each file. A file with no rows counts as one empty batch."""
    filesystem, root_path = locations.resolve_filesystem(root)
    for file in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{root_path}/{file['key']}") as source:
            parquet_file = pq.ParquetFile(source)
            empty_batches = [pa.RecordBatch.from_pylist([], parquet_file.schema_arrow)]
            for record_batch in (
                parquet_file.iter_batches(use_threads=False)
                if parquet_file.metadata.num_rows
                else empty_batches
            ):
                leaves = enumerate(_leaf_columns(record_batch.columns))
                metrics = [
                    (file["table_name"], leaf_no, *_compute_leaf_metrics(leaf))
                    for leaf_no, leaf in leaves
                ]
                yield pa.record_batch(list(zip(*metrics)), schema=_METRICS_SCHEMA)


def _leaf_columns(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield from (
            _leaf_columns(column.flatten())
            if pa.types.is_struct(column.type)
            else [column]
        )


def _compute_leaf_metrics(leaf: pa.Array) -> tuple:
    data_type = from_arrow_type(leaf.type)
    type_name = mapping_type_name(data_type)
    length_fn = {"string": pc.utf8_length, "array": pc.list_value_length}.get(type_name)
    numeric_values = (length_fn(leaf) if length_fn else leaf).cast(
        pa.float64(), safe=False
    )
    min_max = (
        pc.min_max(numeric_values).as_py().values()
        if isinstance(data_type, NumericType)
        else (None, None)
    )
    return (
        type_name,
        len(leaf),
        len(leaf) - leaf.null_count,
        pc.sum(numeric_values, min_count=0).as_py(),
        *min_max,
    )
