"""Schema inference from type evidence: field types, field order and the default mapping to flat CSV."""

from pyspark.sql import DataFrame

from lakesift.discovery.evidence import (
    csv_evidence,
    collect_csv_line_evidence,
    collect_json_evidence,
    merge_evidence,
)
from lakesift.discovery.tables import group_tables
from lakesift.functions import kinds
from lakesift.functions.csv_text import column_names
from lakesift.functions.paths import join_path, quote_dotted
from lakesift.functions.sql import aliased_columns, with_computed
from lakesift.sources.fileset import FileSet

# Field name used in mappings and reports: the CSV column name, or the JSON keys joined by dots.
FIELD_NAME = f"IF(header = '', {join_path('path')}, path[0])"

_TYPE_EXPRS = (
    f"{kinds.type_name('kinds')} AS data_type",
    f"IF(kinds = {kinds.ARRAY}, {kinds.type_name('element_kinds')}, NULL) AS element_type",
)


def typed_fields(tables: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return one row per table and observed field, with its ``path``, ``data_type`` and ``element_type``."""
    named_tables = with_computed(tables, csv_names=column_names("header"))
    return named_tables.join(
        merge_evidence(evidence.where("place >= 0")), "table_id"
    ).selectExpr(
        "table_id",
        "folder",
        "header",
        "IF(header = '', path, array(csv_names[place])) AS path",
        "place",
        *_TYPE_EXPRS,
        "value_count",
    )


def schema_fields(fields: DataFrame) -> DataFrame:
    """Return the typed fields that belong to the schema, i.e. those whose ancestors are all structs.

    Sorting by the added ``schema_order`` orders siblings by earliest position, then key, with parents before children.
    """
    path_segments = fields.selectExpr("*", "posexplode(path) AS (level, step_key)")
    is_last_segment = "level = array_size(path) - 1"
    prefix_window = "OVER (PARTITION BY table_id, slice(path, 1, level + 1), IF(header = '', 0, place))"
    return (
        path_segments.selectExpr(
            "*",
            f"max(IF({is_last_segment}, struct(place, data_type), NULL)) {prefix_window} AS step",
        )
        .groupBy(*fields.columns)
        .agg(
            *aliased_columns(
                is_reachable=f"bool_and({is_last_segment} OR step.data_type = 'struct')",
                schema_order="sort_array(collect_list(struct(level, step.place, step_key)))",
            )
        )
        .where("is_reachable")
        .drop("is_reachable")
    )


def summarize_tables(tables: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add statistics, all typed ``fields`` and the ordered top-level ``columns`` to each table.

    ``registered`` is false if a table has no columns, an empty column name, or case-insensitive duplicate names.
    """
    typed_field = f"struct(place, path, {', '.join(_TYPE_EXPRS)}, value_count)"
    aggregations = aliased_columns(
        record_count="sum(IF(place < 0, value_count, 0))",
        record_bytes="sum(byte_count)",
        found=f"sort_array(collect_list(IF(place < 0, NULL, {typed_field})))",
    )
    table_stats = merge_evidence(evidence).groupBy("table_id").agg(*aggregations)
    # In multiline mode, a header with an unclosed quote produces no evidence for its columns.
    csv_field = """struct(
        place,
        array(name) AS path,
        coalesce(get(found, place).data_type, 'string') AS data_type,
        string(NULL) AS element_type,
        coalesce(get(found, place).value_count, 0) AS value_count)"""
    fields = f"IF(header = '', found, transform({column_names('header', tables)}, (name, place) -> {csv_field}))"
    distinct_names = (
        "array_except(transform(columns, field -> lower(field.path[0])), array(''))"
    )
    return (
        with_computed(tables.join(table_stats, "table_id"), fields=fields)
        .selectExpr(
            "* EXCEPT (found)",
            "filter(fields, field -> array_size(field.path) = 1) AS columns",
        )
        .transform(
            with_computed,
            registered=f"array_size({distinct_names}) = greatest(array_size(columns), 1)",
        )
    )


def infer_csv_columns(files: FileSet, sample_records: int | None = None) -> DataFrame:
    """Infer the columns of every CSV table, with their type and ``value_count``.

    By default all records are scanned, so a single value can widen a type. ``sample_records`` reads only that
    many records from the start of each file, which is faster but may infer a type that is too narrow.
    """
    files = files.of_format("csv")
    if sample_records is None:
        evidence = csv_evidence(files)
    else:
        layout_columns = ["table_id", "header", "field_count"]
        headers = files.files.selectExpr(*layout_columns, "header AS line")
        evidence = collect_csv_line_evidence(
            files.first_records(sample_records, *layout_columns).union(headers),
            ["table_id"],
        )
    return typed_fields(group_tables(files.files), evidence).selectExpr(
        "folder",
        "header",
        "place + 1 AS column_no",
        "path[0] AS column_name",
        "data_type",
        "value_count",
    )


def infer_json_fields(files: FileSet) -> DataFrame:
    """Infer the nested fields of every JSON Lines table, numbering sibling fields in document order."""
    fields = schema_fields(
        typed_fields(group_tables(files.files), collect_json_evidence(files))
    )
    sibling_window = "PARTITION BY table_id, slice(path, 1, array_size(path) - 1) ORDER BY place, path"
    return fields.selectExpr(
        "folder",
        f"{FIELD_NAME} AS field_path",
        f"row_number() OVER ({sibling_window}) AS field_no",
        "data_type",
        "element_type",
    )


def default_mappings(summaries: DataFrame) -> DataFrame:
    """Build the default mapping entries for each registrable table: flatten structs and map arrays to strings."""
    fields = summaries.where("registered").selectExpr(
        "table_id", "folder", "header", "inline(fields)"
    )
    leaf_fields = schema_fields(fields).where("data_type != 'struct'")
    flat_name = quote_dotted("array_join(path, '.')")
    return leaf_fields.selectExpr(
        "table_id",
        "folder",
        "header",
        "path",
        "row_number() OVER (PARTITION BY table_id ORDER BY schema_order) AS entry_no",
        f"{FIELD_NAME} AS source_path",
        "data_type AS source_type",
        f"{flat_name} AS target_name",
        "IF(data_type = 'array', 'string', data_type) AS target_type",
    )
