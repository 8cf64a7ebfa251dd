"""End-to-end pipeline from a landing folder to converted CSV: route, crawl, report, convert and list the output."""

import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakesift.catalog.crawler import CrawlResult, Crawler
from lakesift.catalog.database import Database
from lakesift.catalog.report import describe_columns, describe_tables
from lakesift.datasets import (
    DATASETS,
    INPUT_FOLDER,
    OUTPUT_FOLDER,
    TABLE_PREFIX,
    Dataset,
)
from lakesift.functions.sql import aliased_columns
from lakesift.plans.conversion import (
    ConversionReport,
    convert_dataset,
    register_dataset,
)
from lakesift.plans.outputs import measure_output, open_output
from lakesift.plans.routing import route_deliveries
from lakesift.sources.fileset import table_id
from lakesift.sources.folder import FolderFiles
from lakesift.storage import locations
from lakesift.storage.workspace import create_small_dataframe

log = logging.getLogger(__name__)

_CRAWLER_NAME = "ingest"


@dataclasses.dataclass(frozen=True)
class IngestReport:
    """Results from each stage of a completed ingest run."""

    datasets: Sequence[Dataset]
    routed: DataFrame
    crawl: CrawlResult
    tables: DataFrame
    columns: DataFrame
    conversions: list[ConversionReport]
    output: FolderFiles

    @property
    def unrouted_files(self) -> DataFrame:
        return self.routed.where("dataset IS NULL").select("file_name")

    @property
    def output_files(self) -> DataFrame:
        return self.output.files.select("key", "dataset", "size_bytes")

    @property
    def summary(self) -> DataFrame:
        """One row per dataset, with file and record counts from routing through to the output folder."""
        datasets = create_small_dataframe(
            self.routed.sparkSession,
            [
                (
                    dataset.name,
                    table_id(dataset.folder, dataset.header),
                    dataset.table,
                    dataset.header,
                    len(dataset.mapping),
                )
                for dataset in self.datasets
            ],
            "dataset string, table_id string, table_name string, header string, output_columns int",
        )
        routed_counts = self.routed.groupBy("dataset").agg(
            *aliased_columns(routed_files="count(*)")
        )
        crawled_counts = self.crawl.tables.selectExpr(
            "table_id", "file_count AS table_files", "record_count"
        )
        return (
            datasets.join(routed_counts, "dataset", "left")
            .join(crawled_counts, "table_id", "left")
            .join(measure_output(self.output, self.datasets), "dataset")
            .fillna(0)
            .selectExpr(
                "table_name",
                "IF(header = '', 'json', 'csv') AS classification",
                "routed_files",
                "table_files",
                "record_count",
                "row_count AS rows_written",
                "output_columns",
                "file_count AS output_files",
            )
        )


def ingest(
    database: Database,
    landing_dir: str,
    root: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> IngestReport:
    """Ingest the files in ``landing_dir`` into a new directory tree at ``root``. Any stage failure aborts the run.

    An existing ``root`` is rejected, because a rerun into it would duplicate every row. Tables that an earlier run
    registered in the same database are repointed to the new tree.
    """
    spark = database.spark
    root = locations.qualify_location(spark, root)
    if locations.exists(root):
        raise FileExistsError(f"the target root {root} already exists")
    if not locations.exists(locations.qualify_location(spark, landing_dir)):
        raise FileNotFoundError(f"the landing folder {landing_dir} does not exist")

    routed = route_deliveries(
        spark,
        landing_dir,
        root,
        [(dataset.name_fragment, dataset.name) for dataset in datasets],
    )
    table_names = {
        (dataset.folder, dataset.header): dataset.table for dataset in datasets
    }
    crawl = Crawler(database, TABLE_PREFIX, _CRAWLER_NAME, table_names).crawl(
        root, INPUT_FOLDER
    )
    for dataset in datasets:
        if (
            not database.has_table(dataset.table)
            or database.lookup(dataset.table).root != root
        ):
            log.warning(
                "the crawl found no usable schema for %s; using the declared one",
                dataset.name,
            )
            register_dataset(database, crawl.files, dataset, _CRAWLER_NAME)
    tables = describe_tables(database)
    columns = describe_columns(database)

    output = locations.join_path(root, OUTPUT_FOLDER)
    conversions = [convert_dataset(database, dataset, output) for dataset in datasets]
    return IngestReport(
        datasets,
        routed,
        crawl,
        tables,
        columns,
        conversions,
        open_output(spark, output, datasets),
    )
