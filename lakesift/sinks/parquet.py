"""Write Parquet tables with different schemas in a single job.

Spark's writer supports only one schema, and a job per table has the same overhead for ten rows as for a million. Here
Spark shuffles the rows by table, splitting large tables across many tasks, and each task encodes its rows with Arrow.
"""

import functools
import itertools
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakesift.sinks.assembly import assemble_files
from lakesift.storage import locations
from lakesift.storage.workspace import materialize, create_small_dataframe

_ROW_GROUP_BYTES = 32 << 20


def write_parquet_folders(
    rows: DataFrame, root: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Write each row to its ``folder`` under ``root``, and return the ``folder`` and ``key`` of every new file.

    ``values`` holds an array of strings for each field of the folder's schema, with a struct preceding its nested
    fields: one string for a scalar, one per element for an array, and none for a struct. A folder with no rows still
    gets an empty file with its schema.
    """
    placeholder_rows = create_small_dataframe(
        rows.sparkSession, [(folder,) for folder in schemas], "folder string"
    )
    rows = rows.select("folder", "values").unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    rebalanced = rows.hint("rebalance", "folder").sortWithinPartitions("folder")
    with locations.temporary_folder(root) as staging:
        json_schemas = {
            folder: schema.jsonValue() for folder, schema in schemas.items()
        }
        write_partition = functools.partial(_write_staged_files, staging, json_schemas)
        # Materialize first so that files staged by failed or duplicate task attempts are never committed.
        staged_files = materialize(
            rebalanced.mapInArrow(write_partition, "folder string, source string")
        )
        files = staged_files.selectExpr(
            "*", "concat(folder, '/part-', source, '.parquet') AS key"
        )
        assemble_files(
            files.selectExpr("*", "0L AS start", "0L AS length", "true AS is_whole"),
            staging,
            root,
        )
    return files.select("folder", "key")


def _write_staged_files(
    staging: str, schemas: Mapping[str, dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, staging_path = locations.resolve_filesystem(staging)
    for folder, runs in itertools.groupby(
        _iter_folder_runs(batches), operator.itemgetter(0)
    ):
        staged_name = uuid.uuid4().hex
        schema = to_arrow_schema(StructType.fromJson(schemas[folder]))
        with pq.ParquetWriter(
            f"{staging_path}/{staged_name}", schema, filesystem=filesystem
        ) as writer:
            buffered_batches, buffered_bytes = [], 0
            for values in filter(len, (values.drop_null() for _, values in runs)):
                buffered_batches.append(
                    pa.record_batch(
                        list(_build_columns(schema, _split_by_field(values))),
                        schema=schema,
                    )
                )
                buffered_bytes += buffered_batches[-1].nbytes
                if buffered_bytes >= _ROW_GROUP_BYTES:
                    writer.write_table(pa.Table.from_batches(buffered_batches))
                    buffered_batches, buffered_bytes = [], 0
            if buffered_batches:
                writer.write_table(pa.Table.from_batches(buffered_batches))
        yield pa.record_batch({"folder": [folder], "source": [staged_name]})


def _iter_folder_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        for folder, (start, end) in zip(
            runs.values.to_pylist(), itertools.pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield folder, batch["values"][start:end]


def _split_by_field(values: pa.Array) -> Iterator[pa.Array]:
    flattened = values.flatten()
    field_count = len(values[0])
    return (
        flattened.take(np.arange(i, len(flattened), field_count))
        for i in range(field_count)
    )


def _build_columns(
    fields: Iterable[pa.Field], raw_columns: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for field, column in zip(fields, raw_columns):
        if pa.types.is_struct(field.type):
            nested_fields = list(field.type)
            yield pa.StructArray.from_arrays(
                list(_build_columns(nested_fields, raw_columns)),
                fields=nested_fields,
                mask=column.is_null(),
            )
        else:
            yield (
                column if isinstance(field.type, pa.ListType) else column.flatten()
            ).cast(field.type)
