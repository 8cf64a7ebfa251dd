"""Conversion job: scan a catalog table, apply a mapping and write CSV.

Mappings cast from the raw source text rather than from the catalog's inferred types, so the output does not
change when an anomalous value in one file widens a column's type.
"""

import dataclasses
import functools
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StringType

from lakesift.catalog.crawler import declare_table
from lakesift.catalog.database import Database
from lakesift.catalog.scan import table_records
from lakesift.concurrency import run_concurrently
from lakesift.datasets import DATASETS, Dataset
from lakesift.functions.casts import cast_from_text
from lakesift.operators.mapping import Mapping
from lakesift.sinks.csv import write_csv
from lakesift.sources.folder import FolderFiles
from lakesift.sources.listing import list_tree
from lakesift.sources.records import create_record_reader, filter_well_formed
from lakesift.storage.journal import Journal

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class ConversionReport:
    """File and record counts for a conversion job.

    ``files_left_out`` counts files in the table's folder that do not belong to the table.
    ``records_left_out`` counts malformed records that were dropped.
    """

    job_name: str
    files_read: int
    files_left_out: int
    rows_written: int
    records_left_out: int


def map_records(
    records: DataFrame,
    header: str,
    mapping: Iterable[Sequence[str]],
    *keep: str,
    counts: Observation | None = None,
    separator: str = ",",
) -> DataFrame:
    """Parse records that share a layout, drop malformed ones and apply the mapping.

    The expressions in ``keep`` are selected before the mapped columns. ``header`` is empty for JSON Lines.
    ``counts`` collects the ``records`` (total) and ``left_out`` (malformed) metrics.
    """
    mapping = Mapping(mapping)
    reader = create_record_reader(header, mapping.sources, separator)
    return filter_well_formed(reader.parse(records), counts).selectExpr(
        *keep, *mapping.columns(reader.values)
    )


def map_records_strictly(
    records: DataFrame,
    header: str,
    mapping: Iterable[Sequence[str]],
    counts: Observation | None = None,
    separator: str = ",",
) -> DataFrame:
    """Like :func:`map_records`, but fail the job on a malformed record or a value that does not fit its type."""
    mapping = Mapping(mapping)
    reader = create_record_reader(
        header, [(entry.source_path, StringType()) for entry in mapping], separator
    )
    value_exprs = [
        entry.fitting(
            f"nullif({text_expr}, '')", cast_from_text(text_expr, entry.data_type)
        )
        for entry, text_expr in zip(mapping, reader.values)
    ]
    fail_on_defect_expr = (
        "IF(defect IS NULL, defect, raise_error(concat(defect, ': ', line))) AS defect"
    )
    validated_df = reader.parse(records).selectExpr(
        "* EXCEPT (defect)", fail_on_defect_expr
    )
    return filter_well_formed(validated_df, counts).selectExpr(
        *mapping.columns(value_exprs)
    )


def convert_table(
    job_name: str,
    database: Database,
    table: str,
    output: str,
    mapping: Iterable[Sequence[str]],
    strict: bool = False,
) -> ConversionReport:
    """Append a table's mapped records to a CSV folder. Errors propagate without retries.

    With ``strict``, the job fails without writing any output instead of dropping a record or losing a value.
    """
    definition = database.lookup(table)
    counts = Observation()
    records = table_records(database, definition)
    to_rows = map_records_strictly if strict else map_records
    mapped_df = to_rows(
        records,
        definition.header,
        mapping,
        counts=counts,
        separator=definition.separator,
    )
    _, listing = run_concurrently(
        database.spark,
        lambda: write_csv(mapped_df, output),
        lambda: list_tree(
            database.spark,
            definition.location,
            recursive=bool(definition.partition_keys),
        ),
    )
    skipped_files = listing.file_count - definition.file_count
    num_read = counts.get["records"]
    num_dropped = counts.get["left_out"]
    report = ConversionReport(
        job_name,
        definition.file_count,
        skipped_files,
        num_read - num_dropped,
        num_dropped,
    )
    log.info("%s", report)
    return report


def convert_dataset(
    database: Database, dataset: Dataset, output: str
) -> ConversionReport:
    """Convert a dataset's table using its predefined mapping."""
    return convert_table(
        f"convert_{dataset.name}", database, dataset.table, output, dataset.mapping
    )


def register_dataset(
    database: Database, files: FolderFiles, dataset: Dataset, owner: str = ""
) -> None:
    """Register a dataset's table over a routed directory tree, using its known schema to avoid a crawl."""
    declare_table(
        database,
        dataset.table,
        files,
        dataset.folder,
        dataset.header,
        dataset.schema,
        owner,
    )


def convert_idempotently(
    database: Database,
    output: str,
    journal: Journal,
    datasets: Sequence[Dataset] = DATASETS,
    convert: Callable[[Database, Dataset, str], object] = convert_dataset,
) -> list[str]:
    """Convert the datasets sequentially into one folder. The run can be interrupted at any point and resumed.

    ``journal`` is scoped to the run. Jobs it records as completed are skipped and an incomplete job is rerun,
    so each record is written to the folder exactly once. ``convert`` writes a single dataset to the given folder.
    Returns the names of the datasets converted in this attempt.
    """
    converted = []
    for dataset in datasets:
        if journal.publish(
            dataset.name, {output: functools.partial(convert, database, dataset)}
        ):
            converted.append(dataset.name)
    return converted
