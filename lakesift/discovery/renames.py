"""Suggest column renames between consecutive versions of a folder's header.

Each header is compared with the previous one in its folder. Removed and added columns are described by weighted
features of their name, values and position, and only columns that share a feature are compared.
"""

from pyspark.sql import DataFrame

from lakesift.functions.csv_text import column_names
from lakesift.functions.numbers import parse_decimal, is_decimal, is_integer
from lakesift.functions.sql import literal, aliased_columns, with_computed
from lakesift.sources.fileset import FileSet
from lakesift.sources.records import read_csv_rows
from lakesift.storage.workspace import materialize

# Weight of each feature group in the match score. No single group can reach the default threshold.
SIMILARITY_WEIGHTS = {"name": 0.35, "value": 0.45, "place": 0.2}
MIN_SCORE = 0.5

_HEADER_CHANGE_KEY = ("folder", "old_header", "new_header")
_CHANGED_COLUMN_KEY = (*_HEADER_CHANGE_KEY, "side", "column_name")


def suggest_renames(
    files: FileSet, arrival_column: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return pairs of removed and added columns that are mutual best matches, with scores from 0 to 1.

    ``arrival_column`` is the file metadata column that orders a folder's headers chronologically.
    """
    changed_columns = materialize(_changed_columns(files, arrival_column))
    features = materialize(
        _name_features(changed_columns)
        .union(_value_features(files, changed_columns))
        .union(
            changed_columns.selectExpr(
                *_CHANGED_COLUMN_KEY,
                "'place' AS aspect",
                "string(place) AS trait",
                "1D AS weight",
            )
        )
    )
    old_features, new_features = (
        features.where(f"side = '{side}'").selectExpr(
            "*", f"column_name AS {side}_column", f"weight AS {side}_weight"
        )
        for side in ("old", "new")
    )
    similarity_exprs = {
        f"{feature_group}_similarity": f"round(sum(IF(aspect = '{feature_group}', old_weight * new_weight, 0)), 4)"
        for feature_group in SIMILARITY_WEIGHTS
    }
    score_expr = " + ".join(
        f"{weight}D * {feature_group}_similarity"
        for feature_group, weight in SIMILARITY_WEIGHTS.items()
    )

    def is_best_match(column: str, tiebreaker: str) -> str:
        return f"row_number() OVER (PARTITION BY {', '.join(_HEADER_CHANGE_KEY)}, {column} ORDER BY score DESC, {tiebreaker}) = 1"

    is_mutual = f"{is_best_match('old_column', 'new_column')} AND {is_best_match('new_column', 'old_column')}"
    return (
        old_features.join(new_features, [*_HEADER_CHANGE_KEY, "aspect", "trait"])
        .groupBy(*_HEADER_CHANGE_KEY, "old_column", "new_column")
        .agg(*aliased_columns(**similarity_exprs))
        .selectExpr("*", f"round({score_expr}, 4) AS score")
        .selectExpr("*", f"{is_mutual} AS is_mutual")
        .where(f"is_mutual AND score >= {min_score}")
        .drop("is_mutual")
    )


def header_history(files: FileSet, arrival_column: str) -> DataFrame:
    """Return each folder's headers with ``names`` and ``first_seen``, skipping mostly numeric first lines as data."""
    is_mostly_numeric = f"2 * array_size(filter(names, name -> {is_decimal('name')})) >= array_size(names)"
    return (
        files.of_format("csv")
        .files.groupBy("table_id", "folder", "header")
        .agg(*aliased_columns(first_seen=f"min({arrival_column})"))
        .transform(with_computed, names=column_names("header"))
        .where(f"NOT {is_mostly_numeric}")
    )


def _changed_columns(files: FileSet, arrival_column: str) -> DataFrame:
    """Return the columns removed or added by each header change."""
    previous_header_expr = "lag(struct(table_id, header, names)) OVER (PARTITION BY folder ORDER BY first_seen, header)"
    sides_expr = "stack(2, 'old', old.table_id, old.names, names, 'new', table_id, names, old.names)"
    return (
        header_history(files, arrival_column)
        .selectExpr("*", f"{previous_header_expr} AS old", "header AS new_header")
        .where("old IS NOT NULL")
        .selectExpr(
            "folder",
            "old.header AS old_header",
            "new_header",
            f"{sides_expr} AS (side, table_id, own, other)",
        )
        .selectExpr(
            *_HEADER_CHANGE_KEY,
            "side",
            "table_id",
            "own",
            "explode(array_except(own, other)) AS column_name",
        )
        .selectExpr(
            *_CHANGED_COLUMN_KEY,
            "table_id",
            "int(array_position(own, column_name)) - 1 AS place",
        )
    )


def _name_features(changed_columns: DataFrame) -> DataFrame:
    """Return character trigram features, weighted so that the dot product of two names is their cosine similarity."""
    non_alphanumeric_pattern = literal(r"[^\p{L}\p{N}]")
    padded_name_expr = (
        f"concat('^', regexp_replace(column_name, {non_alphanumeric_pattern}, ''), '$')"
    )
    trigrams_expr = "array_distinct(transform(sequence(1, greatest(length(padded) - 2, 1)), at -> substr(padded, at, 3)))"
    return (
        changed_columns.selectExpr("*", f"{padded_name_expr} AS padded")
        .transform(with_computed, triples=trigrams_expr)
        .selectExpr("*", "1 / sqrt(array_size(triples)) AS weight")
        .selectExpr(
            *_CHANGED_COLUMN_KEY,
            "'name' AS aspect",
            "explode(triples) AS trait",
            "weight",
        )
    )


def _value_features(files: FileSet, changed_columns: DataFrame) -> DataFrame:
    """Return value bucket features, weighted so that the dot product of two columns is their Bhattacharyya coefficient.

    Numbers are bucketed by notation and magnitude, and strings by their pattern of uppercase, lowercase and digits.
    """
    number_expr = parse_decimal("text")
    pattern_expr = "text"
    for regex, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{L}&&\P{Lu}]+", "a"),
        ("[0-9]+", "9"),
        ("(?: [Aa]+)++", " a"),
    ):
        pattern_expr = f"regexp_replace({pattern_expr}, {literal(regex)}, '{symbol}')"
    bucket_expr = f"coalesce(concat(IF({is_integer('text')}, 'whole:', 'decimal:'), floor(2 * asinh({number_expr}))), {pattern_expr})"
    positions_by_table = changed_columns.groupBy("table_id").agg(
        *aliased_columns(places="collect_set(place)")
    )
    bucket_weights = (
        read_csv_rows(
            files.with_files(files.files.join(positions_by_table, "table_id")),
            "table_id",
            "places",
        )
        .selectExpr(
            "table_id",
            "inline(transform(places, at -> named_struct('place', at, 'text', fields[at])))",
        )
        .where("text != ''")
        .groupBy("table_id", "place", *aliased_columns(trait=bucket_expr))
        .count()
        .selectExpr(
            "*",
            "sqrt(count / sum(count) OVER (PARTITION BY table_id, place)) AS weight",
        )
    )
    return changed_columns.join(bucket_weights, ["table_id", "place"]).selectExpr(
        *_CHANGED_COLUMN_KEY, "'value' AS aspect", "trait", "weight"
    )
