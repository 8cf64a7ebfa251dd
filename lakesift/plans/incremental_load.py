"""Incremental conversion for scheduled runs, tracking which landing files have already been processed."""

import dataclasses
import logging
import uuid

from pyspark.sql import Observation, SparkSession

from lakesift.datasets import Dataset
from lakesift.functions.sql import identifier, aliased_columns
from lakesift.plans.conversion import map_records
from lakesift.plans.routing import is_routed_to
from lakesift.sinks.csv import write_csv
from lakesift.sources.folder import list_folder
from lakesift.storage import locations
from lakesift.storage.journal import Journal
from lakesift.storage.parquet import read_parquet

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class LoadReport:
    """File and row counts for one run, and the range of the dataset's time column in the new rows."""

    new_files: int = 0
    new_rows: int = 0
    min_time: str | None = None
    max_time: str | None = None


def load_new_files(
    spark: SparkSession, dataset: Dataset, landing_dir: str, output: str, state_dir: str
) -> LoadReport:
    """Convert and append the dataset's unprocessed landing files. Files are identified by name.

    The rows and the manifest of processed files are committed in one journal step, so an interruption never loses
    or duplicates rows. Files with a different layout are also added to the manifest, so they are opened only once.
    """
    state_dir = locations.qualify_location(spark, state_dir)
    journal = Journal(spark, locations.join_path(state_dir, "journal"))
    manifest_path = locations.join_path(state_dir, "files")
    journal.recover()

    files = list_folder(spark, landing_dir, recursive=False).where(
        is_routed_to(dataset)
    )
    if locations.exists(manifest_path):
        processed_keys = read_parquet(spark, "key string", manifest_path)
        files = files.with_files(files.files.join(processed_keys, "key", "left_anti"))
    files = files.classified().with_columns(converted=dataset.has_layout)
    if files.files.isEmpty():
        return LoadReport()

    file_metrics = Observation()
    row_metrics = Observation()
    time_expr = f"nullif({identifier(dataset.time_column)}, '')"
    manifest = files.files.select("key", "converted").hint("rebalance")
    manifest = manifest.observe(
        file_metrics, *aliased_columns(new_files="count_if(converted)")
    )
    rows = map_records(
        files.where("converted").records(), dataset.header, dataset.mapping
    )
    rows = rows.observe(
        row_metrics,
        *aliased_columns(
            new_rows="count(*)",
            min_time=f"min({time_expr})",
            max_time=f"max({time_expr})",
        ),
    )
    journal.publish(
        uuid.uuid4().hex,
        {
            output: lambda folder: write_csv(rows, folder),
            manifest_path: manifest.write.parquet,
        },
    )
    report = LoadReport(**file_metrics.get, **row_metrics.get)
    log.info("%s: %s", dataset.name, report)
    return report
