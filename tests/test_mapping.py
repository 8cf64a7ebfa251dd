import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from lakesift.datasets import INCIDENTS, WEATHER
from lakesift.operators.mapping import (
    Mapping,
    MappingError,
    apply_mapping,
    lowercase_column_names,
)
from lakesift.storage.workspace import create_small_dataframe
from tests.helpers import sort_rows, get_query_plan, rows


@pytest.fixture
def reports(spark):
    records = [
        (32767, {"lat": 1.5}, ["é", None], 2.0),
        (32768, None, [], 2.5),
        (None, {"lat": None}, None, math.nan),
    ]
    return create_small_dataframe(
        spark,
        records,
        "n bigint, geo struct<lat: double>, tags array<string>, lat double",
    )


def test_builtin_mappings_apply_only_required_changes():
    type_changes = {
        entry.source: entry.target_type
        for entry in WEATHER.mapping
        if entry.source_type != entry.target_type
    }
    assert (len(WEATHER.mapping), type_changes) == (30, {"arcint": "short"})
    assert (len(INCIDENTS.schema), len(INCIDENTS.mapping)) == (47, 48)
    assert (
        ",contributing_factor,geo_location.lat,geo_location.lon,rdconfigur,"
        in INCIDENTS.mapping.header
    )


def test_lossy_casts_become_null(reports):
    mapping = [
        ("n", "long", "n", "short"),
        ("lat", "double", "whole", "int"),
        ("tags", "array", "tags", "string"),
    ]
    assert rows(apply_mapping(reports, mapping, lost_column="lost")) == sort_rows(
        [
            (32767, 2, '["é",null]', []),
            (None, None, "[]", ["n", "whole"]),
            (None, None, None, ["whole"]),
        ]
    )


def test_backticks_distinguish_flat_names_from_struct_paths(reports):
    mapping = [
        ("geo.lat", "double", "`geo.lat`", "double"),
        ("lat", "double", "at.point.lat", "double"),
        ("LAT", "double", "wrong_case", "double"),
        ("n", "long", "at.n", "string"),
    ]
    mapped_df = apply_mapping(reports.where("n = 32767"), mapping)
    assert mapped_df.columns == ["geo.lat", "at", "wrong_case"]
    assert rows(mapped_df) == [(1.5, Row(point=Row(lat=2.0), n="32767"), None)]


@pytest.mark.parametrize(
    "targets", [("a", "A"), ("`a`", "a"), ("a", "a.b"), ("a.b", "A.B")]
)
def test_rejects_duplicate_targets(targets):
    with pytest.raises(MappingError, match="duplicate targets"):
        Mapping(("n", "long", target, "long") for target in targets)


def test_rejects_unknown_target_types():
    with pytest.raises(MappingError, match="fraction"):
        Mapping([("n", "long", "n", "fraction")])


def test_strict_mode_fails_instead_of_losing_values(reports):
    narrowing_mapping = [("n", "long", "n", "short")]
    assert rows(
        apply_mapping(reports.where("NOT n <=> 32768"), narrowing_mapping, strict=True)
    ) == [(32767,), (None,)]
    with pytest.raises(PySparkException, match="n does not fit short: 32768"):
        apply_mapping(reports, narrowing_mapping, strict=True).collect()
    with pytest.raises(MappingError, match="does not exist"):
        apply_mapping(reports, [("geo.lon", "double", "lon", "double")], strict=True)
    with pytest.raises(MappingError, match="not int"):
        apply_mapping(reports, [("n", "int", "n", "long")], strict=True)


def test_lowercase_column_names_reports_collisions(spark):
    df = spark.sql("SELECT 1, 2, 3")
    assert lowercase_column_names(df.toDF("RowID", "Ü. x", "b")).columns == [
        "rowid",
        "ü. x",
        "b",
    ]
    with pytest.raises(MappingError, match="'Temp', 'TEMP'"):
        lowercase_column_names(df.toDF("Temp", "b", "TEMP"))


def test_mapping_prunes_unreferenced_fields(spark, sample_tables, capsys):
    feed_df = spark.read.parquet(f"{sample_tables}/crash_incidents.parquet")
    plan = get_query_plan(
        apply_mapping(feed_df, [("geo_location.lat", "double", "lat", "double")]),
        capsys,
    )
    assert "ReadSchema: struct<geo_location:struct<lat:double>>" in plan
    assert "Exchange" not in plan
