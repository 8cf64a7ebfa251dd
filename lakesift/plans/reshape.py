"""Split large files and compact small ones without changing their records."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.functions.sql import aliased_columns
from lakesift.operators.running import with_exclusive_cumsum_by_range
from lakesift.sinks.files import write_files
from lakesift.sources.fileset import IS_RECORD
from lakesift.sources.folder import FolderFiles, open_folder
from lakesift.storage.workspace import BYTES_PER_TASK, materialize

_PART_SUFFIX = "-part"


def split_files(files: FolderFiles, output: str, records_per_part: int) -> None:
    """Split each CSV file, in order, into ``<key>-part0``, ``<key>-part1``, ..., repeating the header in each part."""
    if records_per_part < 1:
        raise ValueError("a part must hold at least one record")
    lines = (
        files.of_format("csv")
        .ranked_lines("key", "header", where=IS_RECORD)
        .selectExpr(
            f"concat(key, '{_PART_SUFFIX}', line_rank DIV {records_per_part}) AS key",
            "block",
            "position",
            f"IF(line_rank % {records_per_part} = 0, concat(header, '\\n', line), line) AS line",
        )
    )
    write_files(lines, output)


def measure_parts(spark: SparkSession, output: str) -> DataFrame:
    """Return the record count, record bytes, and first and last record of each part file."""
    return (
        open_folder(spark, output)
        .records("key")
        .groupBy(
            *aliased_columns(
                source_key=f"regexp_replace(key, '{_PART_SUFFIX}[0-9]+$', '')",
                part_no=f"int(substring_index(key, '{_PART_SUFFIX}', -1))",
                part_name="key",
            )
        )
        .agg(
            *aliased_columns(
                record_count="int(count(*))",
                record_bytes="sum(octet_length(line))",
                first_record="min_by(line, position)",
                last_record="max_by(line, position)",
            )
        )
    )


def compact_files(files: FolderFiles, output: str, target_bytes: int) -> DataFrame:
    """Compact each table's files into bundles of about ``target_bytes`` under ``output`` and return per-bundle stats.

    Files are assigned in key order and never split: a file's bundle number is the cumulative size of the preceding
    records divided by the target size. The returned record counts are computed from the written files.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    records_by_file = (
        files.in_tables().records("table_id", "key").groupBy("table_id", "key")
    )
    file_offsets = with_exclusive_cumsum_by_range(
        materialize(
            records_by_file.agg(*aliased_columns(weight="sum(octet_length(line))"))
        ),
        "weight",
        name="weight_before",
        group="table_id",
        order="key",
    )
    bundle_key_expr = "concat_ws('/', nullif(folder, ''), format_string('%s-%012d.%s', table_id, bundle_no, classification))"
    assignments = materialize(
        files.files.join(file_offsets.select("key", "weight", "weight_before"), "key")
        .selectExpr("*", f"weight_before DIV {target_bytes} AS bundle_no")
        .selectExpr("*", f"{bundle_key_expr} AS bundle_key")
    )
    bundles = assignments.groupBy("folder", "header", "bundle_no", "bundle_key").agg(
        *aliased_columns(
            source_files="count(*)", first_key="min(key)", last_key="max(key)"
        )
    )
    bundles = bundles.withColumnRenamed("bundle_key", "key")
    write_files(_bundle_lines(files.with_files(assignments)), output)
    records_by_bundle = (
        open_folder(assignments.sparkSession, output).records("key").groupBy("key")
    )
    return bundles.join(
        records_by_bundle.agg(
            *aliased_columns(
                record_count="count(*)", record_bytes="sum(octet_length(line))"
            )
        ),
        "key",
    )


def _bundle_lines(assigned_files: FolderFiles) -> DataFrame:
    """Return each bundle's header and records, repartitioned into task-sized blocks.

    Adjacent small files share a block, so most bundles are written in one pass. A large file keeps its own blocks.
    """
    headers = assigned_files.files.where("header != ''").groupBy("bundle_key", "header")
    headers = headers.agg(
        *aliased_columns(
            first_file="min_by(struct(weight, weight_before), weight_before)"
        )
    )
    headers = headers.selectExpr(
        "bundle_key", "first_file.*", "0L AS block", "-1L AS position", "header AS line"
    )
    lines = assigned_files.records("bundle_key", "weight", "weight_before").unionByName(
        headers
    )
    block_expr = f"IF(weight < {BYTES_PER_TASK}, array(weight_before DIV {BYTES_PER_TASK}), array(weight_before, block))"
    sort_key_exprs = [f"{block_expr} AS block", "(weight_before, position) AS position"]
    return lines.selectExpr("bundle_key AS key", *sort_key_exprs, "line").repartition(
        assigned_files.tasks, "key", "block"
    )
