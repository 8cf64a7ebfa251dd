"""Cluster tables with similar schemas to find candidates for merging into one table."""

from pyspark.sql import DataFrame

from lakesift.discovery.tables import group_tables
from lakesift.functions import json_text
from lakesift.functions.csv_text import column_names
from lakesift.functions.sql import aliased_columns
from lakesift.operators.joins import join_summary
from lakesift.operators.similar_sets import group_similar_sets
from lakesift.sources.fileset import FileSet


def cluster_tables_by_schema(
    files: FileSet, min_similarity_percent: int = 70
) -> DataFrame:
    """Cluster tables that share ``min_similarity_percent`` of their lowercase column names, directly or transitively.

    Each cluster (``family``) is identified by the member that sorts first by folder, then header.
    """
    json_field_names = (
        files.of_format("json")
        .records("table_id")
        .selectExpr(
            "table_id",
            f"explode(map_keys({json_text.parse_object('line', verbatim=())})) AS name",
        )
        .distinct()
        .groupBy("table_id")
        .agg(*aliased_columns(json_names="collect_set(lower(name))"))
    )
    names_expr = f"IF(header = '', coalesce(json_names, array()), array_distinct({column_names('header')}))"
    tables = group_tables(files.files).join(json_field_names, "table_id", "left")
    cluster_members = group_similar_sets(
        tables.selectExpr(
            "table_id AS member_id", "folder", "header", f"{names_expr} AS items"
        ),
        min_similarity_percent,
    )
    clusters = cluster_members.groupBy("family").agg(
        *aliased_columns(head="min(struct(folder, header))", family_size="count(*)")
    )
    return join_summary(cluster_members, clusters, ["family"]).selectExpr(
        "folder",
        "header",
        "array_size(items) AS name_count",
        "close_members AS close_tables",
        "head.folder AS family_folder",
        "head.header AS family_header",
        "family_size",
    )
