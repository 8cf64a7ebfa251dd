"""Collect the mergeable field statistics ("evidence") that a crawl needs in a single scan of the files.

Merged evidence has one row per group (a table or a file) and field:

* ``path``: the JSON key path of the field, or a CSV column's position as a string. The empty path represents the
  records themselves.
* ``place``: the field's lowest zero-based position among its siblings.
* ``kinds`` and ``element_kinds``: bitmasks of the types of its values and of their array elements.
* ``value_count``: the number of non-null values; for the empty path, the number of records, including malformed ones.
* ``byte_count``: for the empty path, the total size of those records.

Values are aggregated map-side, so shuffle size depends on the number of distinct record structures rather than on
the number of records.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakesift.concurrency import parallel_map
from lakesift.functions import json_text, kinds
from lakesift.functions.csv_text import is_blank, split_by_row_separator
from lakesift.functions.sql import let, aliased_columns, with_computed
from lakesift.sources.fileset import FileSet, unique
from lakesift.storage.workspace import materialize_with_metrics, estimate_task_count

# Number of JSON nesting levels expanded per pass. Deeper objects are deferred to the next pass.
_LEVELS_PER_PASS = 4


def collect_evidence(files: FileSet, by: Sequence[str] = ("table_id",)) -> DataFrame:
    """Return materialized evidence for all CSV and JSON Lines files. A JSON field may have several single-type rows."""
    csv_df, json_df = parallel_map(
        files.files.sparkSession,
        lambda build_plan: build_plan(files, by),
        (csv_evidence, _first_json_pass),
    )
    return _expand_deep_objects(
        csv_df.unionByName(json_df, allowMissingColumns=True), by
    )


def collect_json_evidence(
    files: FileSet, by: Sequence[str] = ("table_id",)
) -> DataFrame:
    """Return materialized evidence for the JSON Lines files only."""
    return _expand_deep_objects(_first_json_pass(files, by), by)


def csv_evidence(files: FileSet, by: Sequence[str] = ("table_id",)) -> DataFrame:
    """Return evidence for the CSV files only."""
    return collect_csv_line_evidence(
        files.of_format("csv").lines(*unique(*by, *files.layout)), by
    )


def collect_csv_line_evidence(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate evidence from CSV lines, treating the header as a row of nulls so that empty columns are included.

    Cells are exploded into rows, typed and aggregated map-side. That uses codegen; a lambda would be interpreted.
    """
    non_blank_lines = lines.where(f"NOT {is_blank('line')}")
    fields_expr = f"IF(line = header, array_repeat('', field_count), {split_by_row_separator(lines, 'line')})"
    # Cell 0 represents the whole record. It is a malformed record's only cell, and its size is 0 only for headers.
    cells_expr = (
        "concat(array(''), IF(array_size(fields) = field_count, fields, array()))"
    )
    records = with_computed(
        non_blank_lines,
        fields=fields_expr,
        size="IF(line = header, 0, octet_length(line))",
    )
    cells = records.selectExpr(*by, "size", f"posexplode({cells_expr}) AS (cell, text)")
    kind_expr = f"IF(cell = 0 AND size > 0, {kinds.OBJECT}, {kinds.csv_kind('text')})"
    return (
        cells.selectExpr(*by, "size", "cell", f"{kind_expr} AS kind")
        .groupBy(*by, "cell")
        .agg(
            *aliased_columns(
                kinds="bit_or(kind)",
                value_count=f"count_if(kind != {kinds.NULL})",
                byte_count="sum(IF(cell = 0, size, 0))",
            )
        )
        .selectExpr(
            *by,
            "IF(cell = 0, array(), array(string(cell - 1))) AS path",
            "cell - 1 AS place",
            "kinds",
            f"{kinds.NULL} AS element_kinds",
            "value_count",
            "byte_count",
        )
    )


def merge_evidence(evidence: DataFrame, by: Sequence[str] = ("table_id",)) -> DataFrame:
    """Merge evidence into one row per group and field. The result is independent of merge order."""
    return evidence.groupBy(*by, "path").agg(
        *aliased_columns(
            place="min(place)",
            kinds="bit_or(kinds)",
            element_kinds="bit_or(element_kinds)",
            value_count="sum(value_count)",
            byte_count="sum(byte_count)",
        )
    )


def _first_json_pass(files: FileSet, by: Sequence[str]) -> DataFrame:
    """Collect evidence for the top JSON levels, masking values so that each distinct structure is parsed once."""
    members_expr = let(
        "outline",
        json_text.to_skeleton("form"),
        json_text.parse_object("outline", verbatim=()),
    )
    masked_records = (
        files.of_format("json")
        .records(*by)
        .groupBy(*by, *aliased_columns(form=json_text.mask_values("line")))
        .agg(*aliased_columns(copies="count(*)", size="sum(octet_length(line))"))
    )
    # Masked records compress so well that Spark would otherwise coalesce their parsing into one or two tasks.
    masked_records = masked_records.repartition(
        estimate_task_count(masked_records.sparkSession), *by, "form"
    )
    return _expand_objects(
        masked_records.selectExpr(*by, f"{members_expr} AS members", "copies", "size"),
        by,
    )


def _expand_deep_objects(evidence: DataFrame, by: Sequence[str]) -> DataFrame:
    pass_results = []
    while True:
        evidence, metrics = materialize_with_metrics(
            evidence, unopened="count(unopened)"
        )
        pass_results.append(evidence.drop("unopened"))
        if not metrics["unopened"]:
            return functools.reduce(DataFrame.unionByName, pass_results)
        nested_objects = evidence.where("unopened IS NOT NULL").selectExpr(
            *by,
            "path AS parent",
            f"{json_text.members('unopened')} AS members",
            "value_count AS copies",
            "0 AS size",
        )
        nested_evidence = _expand_objects(nested_objects, [*by, "parent"]).where(
            "place >= 0"
        )
        evidence = nested_evidence.selectExpr(
            "* EXCEPT (parent, path)", "concat(parent, path) AS path"
        )


def _expand_objects(objects: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return evidence for the next levels of each object, keeping the text of last-level objects in ``unopened``.

    Top-level members are first aggregated by type and shape, so only distinct shapes are expanded down to their
    leaves. The row for each enclosing object is then derived from its first leaf.
    """
    key_columns, position_columns = (
        [f"{prefix}_{level}" for level in range(_LEVELS_PER_PASS)]
        for prefix in ("key", "place")
    )
    leaves = (
        objects.selectExpr(
            "*",
            f"posexplode_outer(members) AS ({position_columns[0]}, {key_columns[0]}, member)",
        )
        .selectExpr(
            "* EXCEPT (member)",
            f"IF({key_columns[0]} IS NULL, '{{}}', member) AS member",
        )
        .groupBy(
            *by,
            key_columns[0],
            position_columns[0],
            *aliased_columns(
                kind=kinds.json_kind("member"), text=json_text.shape("member")
            ),
        )
        .agg(*aliased_columns(copies="sum(copies)", size="sum(size)"))
    )
    nested_members_expr = (
        f"IF(kind = {kinds.OBJECT}, {json_text.members('text')}, NULL)"
    )
    for key, position in zip(key_columns[1:], position_columns[1:]):
        leaves = leaves.selectExpr(
            "*",
            f"posexplode_outer({nested_members_expr}) AS ({position}, {key}, member)",
        ).selectExpr(
            "* EXCEPT (kind, text, member)",
            f"IF({key} IS NULL, kind, {kinds.json_kind('member')}) AS kind",
            f"IF({key} IS NULL, text, member) AS text",
        )
    is_leaf = "depth = array_size(steps)"
    # A leaf is the first leaf of every ancestor at or below the deepest path element with a non-zero position.
    non_first_depths = (
        f"IF({position} > 0, {depth}, 0)"
        for depth, position in enumerate(position_columns, 1)
    )
    depths_expr = (
        f"sequence(greatest({', '.join(non_first_depths)}), array_size(steps))"
    )
    return (
        leaves.selectExpr(
            "*", f"array_compact(array({', '.join(key_columns)})) AS steps"
        )
        .selectExpr(
            "*",
            f"array({', '.join(position_columns)}) AS places",
            f"explode({depths_expr}) AS depth",
        )
        .selectExpr(
            *by,
            "slice(steps, 1, depth) AS path",
            "coalesce(get(places, depth - 1), -1) AS place",
            f"IF({is_leaf}, kind, {kinds.OBJECT}) AS kinds",
            f"IF({is_leaf}, {kinds.json_element_kinds('text')}, {kinds.NULL}) AS element_kinds",
            f"IF({is_leaf} AND kind = {kinds.NULL}, 0, copies) AS value_count",
            "IF(depth = 0, size, 0) AS byte_count",
            f"IF(depth = {_LEVELS_PER_PASS} AND kind = {kinds.OBJECT}, text, NULL) AS unopened",
        )
    )
