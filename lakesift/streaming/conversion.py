"""Streaming conversion of incoming files, with exactly-once output across restarts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from lakesift.datasets import Dataset
from lakesift.functions.csv_text import is_record
from lakesift.functions.sql import literal, aliased_columns
from lakesift.plans.routing import is_routed_to
from lakesift.sinks.csv import write_csv
from lakesift.sources import fetch
from lakesift.sources.records import create_record_reader
from lakesift.storage import locations
from lakesift.storage.journal import Journal, Writer
from lakesift.storage.workspace import materialize
from lakesift.streaming.runner import TriggerConfig, WatchedFolder, large_state_defaults


def start_conversion_stream(
    spark: SparkSession,
    dataset: Dataset,
    landing_dir: str,
    output_dir: str,
    state_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that appends every well-formed record in the dataset's incoming files to a CSV folder.

    Malformed records go to ``<state_dir>/malformed``, and files with a different layout are listed in
    ``<state_dir>/other_files``. The three outputs of a batch are published as one journal step.
    """
    watched_folder = WatchedFolder(
        spark, landing_dir, "", state_dir, trigger, dataset.name_fragment
    )
    journal = Journal(spark, locations.join_path(state_dir, "journal"))
    incoming_files = watched_folder.files().where(is_routed_to(dataset))

    def convert_batch(batch_df: DataFrame, batch_name: str) -> None:
        files = incoming_files.with_files(batch_df).classified()
        writers = _build_writers(
            files.where(dataset.has_layout).records("key"),
            dataset,
            output_dir,
            state_dir,
            "key AS file_name",
        )
        other_files_df = files.files.where(f"NOT {dataset.has_layout}").select(
            "key", "classification", "header"
        )
        journal.publish(
            batch_name,
            writers
            | {
                locations.join_path(state_dir, "other_files"): other_files_df.hint(
                    "rebalance"
                ).write.parquet
            },
        )

    return watched_folder.start(incoming_files.files, convert_batch)


def start_deduplicated_conversion_stream(
    spark: SparkSession,
    dataset: Dataset,
    landing_dir: str,
    output_dir: str,
    state_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Like :func:`start_conversion_stream`, but deduplicate lines across the entire history of the stream.

    Spark's state store keeps a SHA-256 digest per distinct line.
    """
    watched_folder = WatchedFolder(
        spark, landing_dir, "", state_dir, trigger, dataset.name_fragment
    )
    journal = Journal(spark, locations.join_path(state_dir, "journal"))
    deduplicated_df = (
        watched_folder.lines(is_routed_to(dataset))
        .where(is_record("line", literal(dataset.header)))
        .selectExpr("*", "unhex(sha2(line, 256)) AS digest")
        .where(_build_state_prefilter(watched_folder.root, dataset.header))
        .dropDuplicates(["digest"])
    )

    def convert_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Replayed batches are materialized too: the state store only advances when a batch is fully computed.
        journal.publish(
            batch_name, _build_writers(batch_df, dataset, output_dir, state_dir)
        )

    with large_state_defaults(spark):
        return watched_folder.start(deduplicated_df, convert_batch)


def _build_writers(
    records_df: DataFrame,
    dataset: Dataset,
    output_dir: str,
    state_dir: str,
    *extra_columns: str,
) -> dict[str, Writer]:
    """Parse the records once and return writers for the valid and malformed rows, keyed by destination."""
    reader = create_record_reader(dataset.header, dataset.mapping.sources)
    values = {f"value_{index}": value for index, value in enumerate(reader.values)}
    columns = aliased_columns(line="IF(defect IS NULL, NULL, line)", **values)
    parsed_df = materialize(reader.parse(records_df).select("key", "defect", *columns))
    valid_df = parsed_df.where("defect IS NULL").selectExpr(
        *extra_columns, *dataset.mapping.columns(list(values))
    )
    malformed_df = (
        parsed_df.where("defect IS NOT NULL")
        .select("key", "line", "defect")
        .hint("rebalance")
    )
    return {
        output_dir: lambda folder: write_csv(valid_df, folder),
        locations.join_path(state_dir, "malformed"): malformed_df.write.parquet,
    }


def _build_state_prefilter(root: str, header: str) -> Column:
    """Build a filter that keeps lines from files with the expected layout, deduplicated within each Arrow batch.

    Streamed lines do not carry their file's header, so it is fetched separately. Deduplicating early keeps a line
    that is sent millions of times from skewing one state partition. Only keys and digests are passed to Python.
    """

    @arrow_udf("boolean")
    def should_keep_line(keys: pa.Array, digests: pa.Array) -> pa.Array:
        matching_keys = [
            key
            for key in keys.unique().to_pylist()
            if fetch.has_layout(root, key, header)
        ]
        row_indices = np.flatnonzero(pc.is_in(keys, pa.array(matching_keys, keys.type)))
        _, first_indices = np.unique(
            digests.take(row_indices).dictionary_encode().indices, return_index=True
        )
        return pa.array(np.isin(np.arange(len(keys)), row_indices[first_indices]))

    return should_keep_line("key", "digest")
