"""Queries that read the delivered files and convert them to flat CSV."""

import dataclasses
import functools
import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from lakesift.catalog.crawler import Crawler
from lakesift.datasets import (
    DATASETS,
    INCIDENTS,
    INPUT_FOLDER,
    TABLE_PREFIX,
    WEATHER,
    WEATHER_TYPES,
    Dataset,
    build_schema,
)
from lakesift.functions.sql import literal
from lakesift.plans.conversion import convert_dataset
from lakesift.plans.incremental_load import load_new_files
from lakesift.plans.ingest import ingest
from lakesift.plans.outputs import dataset_by_header, measure_output, open_output
from lakesift.plans.per_file import convert_file_by_file, measure_file_outputs
from lakesift.plans.routing import is_routed_to
from lakesift.queries import inputs
from lakesift.queries.inputs import (
    MID_2023,
    MID_2024,
    START_OF_2024,
    create_dataset_tables,
    load_landing_archive,
    extract_and_open,
)
from lakesift.sinks.csv import read_csv, write_csv
from lakesift.sources.fileset import has_column
from lakesift.sources.folder import open_folder
from lakesift.sources.multiline import MultilineFiles
from lakesift.sources.records import scan_csv, scan_json
from lakesift.storage.workspace import new_scratch_location, create_small_dataframe

log = logging.getLogger(__name__)

# Columns where the merged schema of all stations differs from the standard schema.
_DRIFTED_WEATHER_TYPES = {
    "rain": "double",
    "rainrate": "double",
    "cooldd": "double",
    "solarrad": "long",
    "uvdose": "double",
}
# Header fields and types of the road complaints.
_COMPLAINT_COLUMNS = {
    "TicketID": "long",
    "OpenedAt": "string",
    "Street": "string",
    "Details": "string",
    "Status": "string",
}


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and crawl the deliveries, convert both datasets, and return a summary of their files and records."""
    landing_folder = inputs.extract_archive(load_landing_archive(spark, data_dir))
    return ingest(
        inputs.create_scratch_database(spark),
        landing_folder,
        new_scratch_location(spark, "bucket"),
    ).summary


def etl_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the weather table to CSV with ``arcint`` narrowed to 16 bits, and read the output back."""
    return _convert_and_read_back(spark, data_dir, WEATHER)


def etl_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested crash reports to 48 CSV columns, and read the output back."""
    return _convert_and_read_back(spark, data_dir, INCIDENTS)


def scan_csv_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all weather parts that have a ``rowid`` column as one table, regardless of header drift."""
    files = extract_and_open(
        load_landing_archive(spark, data_dir).where(is_routed_to(WEATHER))
    ).where(has_column("rowid"))
    return scan_csv(
        files, build_schema(WEATHER_TYPES | _DRIFTED_WEATHER_TYPES), "file_name"
    )


def scan_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the road complaints, whose quoted details field may span multiple lines."""
    root = inputs.extract_archive(inputs.load_lake_archive(spark, data_dir))
    counts = Observation()
    files = open_folder(spark, root, f"{INPUT_FOLDER}/road_complaints", recursive=False)
    files = MultilineFiles.of(
        files.where(f"header = {literal(','.join(_COMPLAINT_COLUMNS))}")
    )
    schema = build_schema(
        {name.lower(): type_name for name, type_name in _COMPLAINT_COLUMNS.items()}
    )
    rows = scan_csv(
        files,
        schema,
        "key AS object_key",
        "regexp_count(line, '\\n') + 1 AS line_count",
        counts=counts,
    )
    return _log_record_counts(
        rows.select("object_key", *schema.names, "line_count"), counts
    )


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered crash reports using their declared nested schema."""
    files = extract_and_open(
        load_landing_archive(spark, data_dir).where(is_routed_to(INCIDENTS))
    )
    counts = Observation()
    return _log_record_counts(
        scan_json(files, INCIDENTS.schema, "file_name", counts=counts), counts
    )


def sink_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write crash records with edge-case strings to CSV and read them back unchanged."""
    rows = inputs.table(spark, data_dir, "crash_incidents").select(
        "record_id",
        "received_at",
        "tamainid",
        "zone",
        "weather",
        "vehicleconcat3",
        "location_description",
        "numpassengers",
        "lat",
        "lon",
    )
    output_path = new_scratch_location(spark, "output")
    write_csv(rows, output_path)
    return read_csv(spark, output_path, rows.schema, keep_empty_strings=True)


def sink_file_per_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery to its own CSV file, and return metrics for each output file."""
    output_path = new_scratch_location(spark, "output")
    convert_file_by_file(
        extract_and_open(load_landing_archive(spark, data_dir)), output_path
    )
    return measure_file_outputs(spark, output_path).withColumnRenamed(
        "input_key", "file_name"
    )


def sink_append_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append weather, incidents and weather again to a shared output folder, and return its metrics after each run."""
    database = create_dataset_tables(spark, data_dir, *DATASETS)
    output_path = new_scratch_location(spark, "output")
    run_metrics = []
    for run_no, dataset in enumerate((WEATHER, INCIDENTS, WEATHER), 1):
        convert_dataset(database, dataset, output_path)
        run_metrics.append(
            measure_output(open_output(spark, output_path)).selectExpr(
                f"{run_no} AS run_no",
                "dataset",
                "row_count AS rows_in_folder",
                "filled_cells",
                "file_count AS files_in_folder",
            )
        )
    return functools.reduce(DataFrame.union, run_metrics)


def crawl_converted_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the shared output folder, and compare each column's mapped type with the type inferred from the CSV."""
    database = create_dataset_tables(spark, data_dir, *DATASETS)
    output_path = new_scratch_location(spark, "output")
    for dataset in DATASETS:
        convert_dataset(database, dataset, output_path)
    table_names = {
        ("", dataset.mapping.header): f"{dataset.table}_output" for dataset in DATASETS
    }
    crawl = Crawler(
        database,
        TABLE_PREFIX,
        table_names=table_names,
        multiline=True,
        skip_hidden=True,
    ).crawl(output_path)
    mapped_types = create_small_dataframe(
        spark,
        [
            (ds.name, position, entry.target_type)
            for ds in DATASETS
            for position, entry in enumerate(ds.mapping)
        ],
        "dataset string, place int, mapped_type string",
    )
    return (
        crawl.found_tables.selectExpr(
            f"{dataset_by_header()} AS dataset", "inline(columns)"
        )
        .join(mapped_types, ["dataset", "place"])
        .selectExpr(
            "dataset",
            "place + 1 AS column_no",
            "path[0] AS column_name",
            "mapped_type",
            "data_type AS inferred_type",
            "value_count AS filled",
        )
    )


def incremental_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five incremental weather loads as files arrive in the landing folder. The last run finds no new files."""
    deliveries = load_landing_archive(spark, data_dir).where(is_routed_to(WEATHER))
    landing_folder, output_path, state_path = (
        new_scratch_location(spark, purpose)
        for purpose in ("landing", "output", "load-state")
    )
    runs = []
    for run_no, period_filter in enumerate(
        [
            *inputs.build_period_filters(
                "arrived_at", MID_2023, START_OF_2024, MID_2024
            ),
            None,
        ],
        1,
    ):
        if period_filter:
            deliveries.where(period_filter).extract(landing_folder)
        report = load_new_files(spark, WEATHER, landing_folder, output_path, state_path)
        total_rows = read_csv(spark, output_path, WEATHER.mapping.flat_schema).count()
        runs.append((run_no, *dataclasses.astuple(report), total_rows))
    schema = "run_no int, new_files bigint, new_rows bigint, min_rowid string, max_rowid string, total_rows bigint"
    return create_small_dataframe(spark, runs, schema)


def _convert_and_read_back(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    output_path = new_scratch_location(spark, "output")
    convert_dataset(
        create_dataset_tables(spark, data_dir, dataset), dataset, output_path
    )
    return inputs.replace_dots_in_names(
        read_csv(spark, output_path, dataset.mapping.flat_schema)
    )


def _log_record_counts(rows: DataFrame, counts: Observation) -> DataFrame:
    if log.isEnabledFor(logging.INFO):
        rows.count()
        log.info(
            "left out %(left_out)d of %(records)d records as malformed", counts.get
        )
    return rows
