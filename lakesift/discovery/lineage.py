"""Track column lineage across a folder's header versions and read older files using the current column names.

Each column is linked to the column in the next header that has the same name or is its suggested rename. The links
form connected components, and every column in a component maps to the name of its newest member.
"""

from pyspark.sql import DataFrame, Observation

from lakesift.discovery.renames import MIN_SCORE, header_history, suggest_renames
from lakesift.functions.sql import aliased_columns
from lakesift.operators.components import connected_components
from lakesift.operators.joins import join_summary
from lakesift.sources.fileset import FileSet, unique
from lakesift.sources.records import field_text, parse_csv, filter_well_formed
from lakesift.storage.workspace import materialize

# Node IDs sort the columns of newer headers first.
_NODE_ID_EXPR = "format_string('%010d:%s:%d', age, table_id, place) AS node"


def column_lineage(
    files: FileSet, arrival_column: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Map each header's ``column_name`` to its ``latest_name``, with ``is_current`` false for dropped columns.

    A folder's headers are ordered by the ``arrival_column`` of their first file, and ``age`` is the number of newer
    headers. If a header has duplicate names, the first occurrence is used. A name that is dropped and later
    reappears is treated as a new column.
    """
    age_expr = "row_number() OVER (PARTITION BY folder ORDER BY first_seen DESC, header DESC) - 1 AS age"
    position_expr = "int(array_position(names, column_name)) - 1 AS place"
    columns = materialize(
        header_history(files, arrival_column)
        .selectExpr("*", age_expr)
        .selectExpr("*", "explode(array_distinct(names)) AS column_name")
        .selectExpr("table_id", "folder", "header", "age", position_expr, "column_name")
        .selectExpr("*", _NODE_ID_EXPR)
    )
    components = connected_components(
        _steps(columns, suggest_renames(files, arrival_column, min_score))
    )
    name_lookup = columns.selectExpr(
        "node AS chain", "column_name AS latest_name", "age = 0 AS is_current"
    )
    labeled_columns = columns.join(components, "node", "left").selectExpr(
        *columns.columns, "coalesce(component, node) AS chain"
    )
    return labeled_columns.join(name_lookup, "chain").drop("chain", "node")


def align_to_current_names(
    files: FileSet,
    lineage: DataFrame,
    *passthrough_columns: str,
    counts: Observation | None = None,
) -> DataFrame:
    """Return the well-formed records of every header in the lineage, with their values in two string maps.

    ``current`` is keyed by the names in the folder's newest header. ``dropped`` holds the removed columns, keyed by
    their names in the source file. Empty fields are null. Files without a header have no lineage and yield no rows.
    """
    lineage_entries_expr = (
        "sort_array(collect_list(struct(place, column_name, latest_name, is_current)))"
    )
    lineage_by_table = lineage.groupBy("table_id").agg(
        *aliased_columns(traced=lineage_entries_expr)
    )
    files = files.with_files(
        materialize(join_summary(files.files, lineage_by_table, ["table_id"]))
    )
    records = filter_well_formed(
        parse_csv(
            files.records(*unique(*passthrough_columns, "field_count", "traced"))
        ),
        counts,
    )

    def build_map_expr(key_field: str, condition: str) -> str:
        entry_expr = f"struct(entry.{key_field}, {field_text('entry.place')})"
        return f"map_from_entries(transform(filter(traced, entry -> {condition}), entry -> {entry_expr}))"

    current_expr = build_map_expr("latest_name", "entry.is_current")
    dropped_expr = build_map_expr("column_name", "NOT entry.is_current")
    return records.select(
        *passthrough_columns,
        *aliased_columns(current=current_expr, dropped=dropped_expr),
    )


def _steps(columns: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the edges from each column's node to its successor in the next header."""
    successors = columns.selectExpr(
        "folder", "age + 1 AS age", "column_name", "node AS new_node"
    )
    same_name_edges = columns.join(successors, ["folder", "age", "column_name"]).select(
        "node", "new_node"
    )
    nodes = columns.select("folder", "header", "column_name", "node")
    for side in ("old", "new"):
        join_keys = ["folder", f"{side}_header", f"{side}_column"]
        renames = renames.join(nodes.toDF(*join_keys, f"{side}_node"), join_keys)
    return same_name_edges.union(renames.select("old_node", "new_node"))
