"""Convert any number of tables in a single Spark job.

The mappings are held in a DataFrame and joined to the files. A single expression applies each file's mapping to
its records, and the output is partitioned by target.
"""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from lakesift.catalog.crawler import CrawlResult, Crawler
from lakesift.discovery.schemas import default_mappings
from lakesift.functions.csv_text import column_names, join_fields
from lakesift.functions.sql import matches, aliased_columns, with_computed
from lakesift.plans.outputs import NON_EMPTY_FIELD_COUNT, read_output_rows
from lakesift.sinks.csv import write_csv_folders, write_many_csv_folders
from lakesift.sources.fileset import IS_HIDDEN, FileSet
from lakesift.sources.folder import FolderFiles, list_folder
from lakesift.sources.layouts import records_with_values
from lakesift.storage.workspace import materialize, materialize_with_metrics

CONVERTED, MALFORMED = "converted", "malformed"

# Spark's writer creates one file per task and partition folder, and the driver then moves each one on commit.
_TARGETS_COMMITTED_CENTRALLY = 128


def convert_by_entries(
    files: FileSet, entries: DataFrame, output: str, apart_by: str | None = None
) -> None:
    """Append to ``tree=converted/target=<target>/``, and malformed records to the same below ``tree=malformed``.

    ``entries`` has a row per ``target``, source ``table_id`` and output column: ``entry_no``, the source ``path``
    (JSON keys, or one lower-case CSV name), ``column_name`` and ``target_type``. A target may draw on several
    tables with the same output columns. ``apart_by`` is a column of the files that gives one more level of folders;
    without it, a target that gets no rows still gets a file with its header.
    """
    needs_escaping = f"{matches('target', r'^\w+\z')} IS NOT TRUE"
    plans, metrics = materialize_with_metrics(
        _build_conversion_plan(files, entries),
        plans="count(*)",
        escaped=f"count_if({needs_escaping})",
    )
    partition_cols = ["target", apart_by] if apart_by else ["target"]
    planned_files = files.with_files(files.files.join(plans, "table_id"))
    lines = records_with_values(
        planned_files, "key", "output_header", *partition_cols
    ).selectExpr(
        f"IF(values IS NULL, '{MALFORMED}', '{CONVERTED}') AS tree",
        *partition_cols,
        "IF(values IS NULL, 'key,line', output_header) AS header",
        f"{join_fields('coalesce(values, array(key, line))')} AS line",
    )
    if apart_by:
        write_many_csv_folders(lines, output, "tree", *partition_cols)
        return
    write = write_csv_folders
    if metrics["plans"] > _TARGETS_COMMITTED_CENTRALLY:
        # Rebalance so that a small target ends up in one file while a large one is still split across tasks.
        lines = lines.hint("rebalance", "tree", "target")
        write = write_csv_folders if metrics["escaped"] else write_many_csv_folders
    write(lines, output, "tree", "target")
    empty_targets = plans.join(
        list_converted_files(plans.sparkSession, output).files, "target", "left_anti"
    )
    empty_targets = empty_targets.selectExpr(
        f"'{CONVERTED}' AS tree",
        "target",
        "output_header AS header",
        "string(NULL) AS line",
    )
    write(empty_targets.distinct(), output, "tree", "target")


def list_converted_files(
    spark: SparkSession, output: str, *partition_cols: str
) -> FolderFiles:
    """List the converted files with their ``target`` and the values of any additional partition columns."""
    partition_exprs = {
        name: f"regexp_extract(key, '/{name}=([^/]*)', 1)"
        for name in ("target", *partition_cols)
    }
    return (
        list_folder(spark, output, f"tree={CONVERTED}")
        .where(f"NOT {IS_HIDDEN}")
        .with_columns(**partition_exprs)
    )


def read_converted_rows(entries: DataFrame, output: str) -> DataFrame:
    """Read the output of :func:`convert_by_entries` as ``target`` and ``fields``, padded to the widest target."""
    column_counts = entries.groupBy("target").agg(
        *aliased_columns(width="count(DISTINCT entry_no)")
    )
    (max_columns,) = column_counts.selectExpr("max(width)").first()
    return read_output_rows(
        list_converted_files(entries.sparkSession, output), max_columns, "target"
    )


@dataclasses.dataclass(frozen=True)
class TreeConversionResult:
    """Result of converting a directory tree. Tables that were not converted are in ``crawl.unregistered_tables``."""

    crawl: CrawlResult
    mappings: DataFrame
    output: str

    @property
    def summary(self) -> DataFrame:
        """Row and non-empty cell counts per converted table, computed from the output CSV."""
        column_counts = self.mappings.groupBy("target").agg(
            *aliased_columns(column_count="int(count(*))")
        )
        metrics = (
            read_converted_rows(self.mappings, self.output)
            .groupBy("target", *aliased_columns(filled=NON_EMPTY_FIELD_COUNT))
            .count()
            .join(column_counts, "target")
            .groupBy("target")
            .agg(
                *aliased_columns(
                    rows_written="sum(count)",
                    filled_cells="sum(count * filled)",
                    complete_rows="sum(IF(filled = column_count, count, 0))",
                )
            )
        )
        tables = self.crawl.tables.where("registered").selectExpr(
            "table_name AS target", "folder", "header"
        )
        return (
            tables.join(column_counts, "target", "left")
            .join(metrics, "target", "left")
            .fillna(0)
        )


def convert_tree(
    crawler: Crawler, root: str, subfolder: str, output: str
) -> TreeConversionResult:
    """Crawl a directory tree and flatten each registered table with its default mapping, into a folder named after it."""
    crawl = crawler.crawl(root, subfolder)
    mappings = build_table_mappings(crawl)
    convert_by_entries(crawl.files, mappings, output)
    return TreeConversionResult(crawl, mappings, output)


def build_table_mappings(crawl: CrawlResult) -> DataFrame:
    """Build the mapping entries that flatten each registered table into a target of the same name."""
    targets = crawl.tables.selectExpr("table_id", "table_name AS target")
    entries = default_mappings(crawl.tables).join(targets, "table_id")
    return materialize(entries.selectExpr("*", "array_join(path, '.') AS column_name"))


def _build_conversion_plan(files: FileSet, entries: DataFrame) -> DataFrame:
    """Return one row per target and table, with the output header and the source field of each output column."""
    tables = files.files.select("table_id", *files.layout).distinct()
    source_expr = "struct(entry.path, int(array_position(names, entry.path[0])) - 1 AS place, entry.type)"
    return (
        entries.groupBy("target", "table_id")
        .agg(
            *aliased_columns(
                entries="sort_array(collect_list(struct(entry_no, path, column_name, target_type AS type)))"
            )
        )
        .join(tables, "table_id")
        .transform(with_computed, names=column_names("header", tables))
        .selectExpr(
            "target",
            "table_id",
            f"transform(entries, entry -> {source_expr}) AS sources",
            f"{join_fields('entries.column_name')} AS output_header",
        )
    )
