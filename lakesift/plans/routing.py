"""Stage raw files by copying each one from the landing folder to its dataset's folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakesift.datasets import DATASETS, INPUT_FOLDER, Dataset
from lakesift.functions.sql import literal
from lakesift.sinks.assembly import assemble_files
from lakesift.sources.fileset import FILE_NAME
from lakesift.sources.folder import list_folder
from lakesift.storage import locations

Routes = Sequence[tuple[str, str]]

DEFAULT_ROUTES: Routes = tuple(
    (dataset.name_fragment, dataset.name) for dataset in DATASETS
)


def routed_dataset(routes: Routes = DEFAULT_ROUTES) -> str:
    """Return a SQL expression for the dataset of the first matching route, or null if none matches.

    A route matches if its fragment is a case-sensitive substring of the file name.
    """
    when_clauses = (
        f"WHEN contains({FILE_NAME}, {literal(fragment)}) THEN {literal(dataset)}"
        for fragment, dataset in routes
    )
    return f"CASE {' '.join(when_clauses)} END"


def is_routed_to(dataset: Dataset) -> str:
    return f"{routed_dataset()} = {literal(dataset.name)}"


def is_delivery_of(*datasets: Dataset) -> str:
    """Return a SQL predicate for classified files whose name and layout both match one of the datasets."""
    return " OR ".join(
        f"({is_routed_to(dataset)} AND {dataset.has_layout})" for dataset in datasets
    )


def route_deliveries(
    spark: SparkSession, landing_dir: str, root: str, routes: Routes = DEFAULT_ROUTES
) -> DataFrame:
    """Copy the landing files to ``data/input/<dataset>`` under ``root``, preserving their names and contents.

    Returns ``file_name``, ``dataset``, ``target_key`` and ``copied_bytes`` for every landing file; the last three
    are null if no route matches. Copying runs on the executors. A rerun skips completed copies and replaces
    partial or stale ones.
    """
    root = locations.qualify_location(spark, root)
    landing_files = list_folder(spark, landing_dir, recursive=False)
    routed_files = landing_files.with_columns(dataset=routed_dataset(routes))
    routed_files = routed_files.with_columns(
        target_key=f"concat('{INPUT_FOLDER}/', dataset, '/', key)"
    )

    def join_existing_copies() -> DataFrame:
        copies = list_folder(spark, root, INPUT_FOLDER).files.toDF(
            "target_key", "copied_bytes", "copied_ms"
        )
        # Force a sort-merge join: file names compress so well that Spark would broadcast even a very large listing.
        return routed_files.files.join(copies.hint("merge"), "target_key", "left")

    is_up_to_date = (
        "coalesce(copied_bytes = size_bytes AND copied_ms >= modified_ms, false)"
    )
    byte_ranges = (
        routed_files.with_files(
            join_existing_copies().where(f"dataset IS NOT NULL AND NOT {is_up_to_date}")
        )
        .byte_ranges("target_key")
        .selectExpr(
            "target_key AS key",
            "key AS source",
            "block AS start",
            f"least(size_bytes - block, {landing_files.range_bytes}) AS length",
        )
    )
    assemble_files(
        byte_ranges.repartition(landing_files.tasks, "key").sortWithinPartitions(
            "key", "start"
        ),
        landing_files.root,
        root,
    )
    return join_existing_copies().selectExpr(
        "key AS file_name", "dataset", "target_key", "copied_bytes"
    )
