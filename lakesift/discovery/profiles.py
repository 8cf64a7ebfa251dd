"""Single-pass column profiling, exact or sketch-based, for all CSV tables in a directory tree."""

from pyspark.sql import DataFrame

from lakesift.discovery.tables import group_tables
from lakesift.functions.csv_text import column_names
from lakesift.functions.numbers import parse_decimal, parse_integer
from lakesift.functions.sql import aliased_columns, with_computed
from lakesift.sources.fileset import FileSet
from lakesift.sources.records import read_csv_rows

# 2^14 HyperLogLog registers give a standard error below 1 percent; the quantile rank error is at most 1/1000.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000
_WHOLE_LINE_INDEX = -1
_COLUMN_LABELS = ("folder", "header", "place + 1 AS column_no", "column_name")


def csv_columns(files: FileSet) -> DataFrame:
    """Return one row per CSV table and header field, with its zero-based position (``place``) and ``column_name``."""
    return group_tables(files.of_format("csv").files).selectExpr(
        "table_id",
        "folder",
        "header",
        f"posexplode({column_names('header')}) AS (place, column_name)",
    )


def exact_profile(files: FileSet) -> DataFrame:
    """Compute each column's null count, distinct count, range and narrowest safe type, and flag candidate keys.

    A hash of the whole line is profiled as an extra column, so distinct records are counted in the same shuffle.
    Numbers are parsed once per distinct value.
    """
    value_counts = (
        read_csv_rows(files, "table_id")
        .selectExpr(
            "table_id",
            "posexplode(concat(array(sha2(line, 256)), fields)) AS (cell, text)",
        )
        .groupBy("table_id", *aliased_columns(place="cell - 1"), "text")
        .agg(*aliased_columns(copies="count(*)"))
        .transform(
            with_computed, whole=parse_integer("text"), number=parse_decimal("text")
        )
    )
    column_stats = value_counts.groupBy("table_id", "place").agg(
        *aliased_columns(
            filled="sum(IF(text != '', copies, 0))",
            null_count="sum(IF(text = '', copies, 0))",
            distinct_values="count_if(text != '')",
            max_length="nullif(max(length(text)), 0)",
            all_whole="count(whole) = greatest(count_if(text != ''), 1)",
            all_numbers="count(number) = greatest(count_if(text != ''), 1)",
            min_number="min(number)",
            max_number="max(number)",
        )
    )
    distinct_lines_expr = f"max(IF(place = {_WHOLE_LINE_INDEX}, distinct_values, 0)) OVER (PARTITION BY table_id)"
    narrowest_type_expr = f"""CASE
        WHEN all_whole AND min_number >= {-(2**15)} AND max_number < {2**15} THEN 'short'
        WHEN all_whole AND min_number >= {-(2**31)} AND max_number < {2**31} THEN 'int'
        WHEN all_whole THEN 'long'
        WHEN all_numbers THEN 'double'
        ELSE 'string'
    END"""
    return (
        csv_columns(files)
        .join(
            column_stats.selectExpr("*", f"{distinct_lines_expr} AS distinct_lines"),
            ["table_id", "place"],
            "left",
        )
        .fillna(0, ["filled", "null_count", "distinct_values"])
        .selectExpr(
            *_COLUMN_LABELS,
            "filled",
            "null_count",
            "distinct_values",
            "max_length",
            f"{narrowest_type_expr} AS narrowest_type",
            "IF(all_numbers, min_number, NULL) AS min_number",
            "IF(all_numbers, max_number, NULL) AS max_number",
            "filled > 0 AND null_count = 0 AND distinct_values = distinct_lines AS is_key",
        )
    )


def approximate_profile(files: FileSet) -> DataFrame:
    """Estimate each column's distinct count and quantiles. Only fixed-size sketches are shuffled."""
    column_stats = (
        read_csv_rows(files, "table_id")
        .selectExpr("table_id", "posexplode(fields) AS (place, text)")
        .where("text != ''")
        .transform(with_computed, number=parse_decimal("text"))
        .groupBy("table_id", "place")
        .agg(
            *aliased_columns(
                filled="count(*)",
                number_count="count(number)",
                approx_distinct=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(text), {_DISTINCT_SKETCH_BITS}))",
                quantiles=f"percentile_approx(number, array(0.05D, 0.5D, 0.95D), {_QUANTILE_ACCURACY})",
            )
        )
    )
    count_columns = ["filled", "number_count", "approx_distinct"]
    return (
        csv_columns(files)
        .join(column_stats, ["table_id", "place"], "left")
        .fillna(0, count_columns)
        .selectExpr(
            *_COLUMN_LABELS,
            *count_columns,
            "quantiles[0] AS p05",
            "quantiles[1] AS p50",
            "quantiles[2] AS p95",
        )
    )
