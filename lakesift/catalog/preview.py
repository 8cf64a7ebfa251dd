"""Dry-run a crawl to check whether it is needed and preview its effects, such as deprecating many tables."""

from pyspark.sql import DataFrame

from lakesift.catalog.crawler import Crawler
from lakesift.catalog.incremental import FILE_IDENTITY
from lakesift.catalog.membership import MANIFEST_COLUMNS
from lakesift.functions.sql import aliased_columns
from lakesift.sources.folder import list_folder
from lakesift.storage.workspace import materialize_with_metrics, create_small_dataframe

_TABLE_KEY = ["table_id", "folder", "header"]
_OUTLOOK_EXPR = """CASE
    WHEN table_name IS NULL THEN 'uncataloged'
    WHEN deprecated THEN 'returned'
    WHEN files_kept + files_added = 0 THEN 'vanished'
    WHEN files_added + files_removed > 0 THEN 'changed'
    ELSE 'unchanged'
END AS outlook"""


def preview_crawl(crawler: Crawler, root: str, subfolder: str = "") -> DataFrame:
    """Return each table's ``outlook`` and its kept, added and removed file counts without modifying the catalog.

    The directory listing is compared with the manifests, and only unregistered files are opened for classification.
    A file whose size has changed counts as both removed and added. Only a real crawl can determine whether an
    ``uncataloged`` table has a usable schema. Deprecated tables are included only if they have files again.
    """
    listing = list_folder(crawler.database.spark, root, subfolder)
    tables, registered_files = _get_owned_tables_and_files(
        crawler, crawler.owner_of(listing.root, subfolder)
    )
    registered_counts = (
        registered_files.join(listing.files, FILE_IDENTITY, "left")
        .groupBy("table_id")
        .agg(
            *aliased_columns(
                files_kept="count(modified_ms)",
                files_removed="count_if(modified_ms IS NULL)",
            )
        )
    )
    new_files = listing.with_files(
        listing.files.join(registered_files, FILE_IDENTITY, "left_anti")
    ).classified()
    new_files_by_table = (
        crawler.arrange(new_files).in_tables().files.groupBy(*_TABLE_KEY)
    )
    count_columns = ["files_kept", "files_added", "files_removed"]
    return (
        tables.join(registered_counts, "table_id", "left")
        .join(
            new_files_by_table.agg(*aliased_columns(files_added="count(*)")),
            _TABLE_KEY,
            "full",
        )
        .fillna(0, count_columns)
        .where("NOT deprecated OR files_added > 0")
        .selectExpr("folder", "header", "table_name", _OUTLOOK_EXPR, *count_columns)
    )


def _get_owned_tables_and_files(
    crawler: Crawler, owner: str
) -> tuple[DataFrame, DataFrame]:
    """Return the owner's tables and the manifest entries of those that are not deprecated."""
    catalog = crawler.database.tables()
    owned_tables = catalog.where(catalog.owner == owner).select(
        *_TABLE_KEY, "table_name", "deprecated", "manifest"
    )
    tables, metrics = materialize_with_metrics(owned_tables, tables="count(*)")
    if not metrics["tables"]:
        return tables, create_small_dataframe(tables.sparkSession, [], MANIFEST_COLUMNS)
    files = crawler.database.manifests().join(
        tables.where("NOT deprecated"), ["manifest", "table_id"], "left_semi"
    )
    return tables, files
