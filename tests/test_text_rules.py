"""Test number, CSV, JSON and timestamp parsing against plain Python, on synthetic and deliberately corrupted text."""

import datetime
import itertools
import json
import math
import random

import pytest
from pyspark.sql.types import DoubleType, LongType, ShortType, StringType

from lakesift.functions import csv_text, json_text, numbers, paths, times
from lakesift.functions.sql import literal
from lakesift.sources.records import CsvReader
from lakesift.storage.workspace import create_small_dataframe


def evaluate(spark, expression, values, value_type="string"):
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"place int, text {value_type}"
    ).repartition(2)
    return [value for _, value in sorted(df.selectExpr("place", expression).collect())]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(parts)
        for length in range(max_length + 1)
        for parts in itertools.product(alphabet, repeat=length)
    ]


def read_whole(text, bits=64):
    digits = text.strip(" ")
    digits = digits[1:] if digits[:1] in ("+", "-") else digits
    if not (digits.isascii() and digits.isdigit()):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def parse_double(text):
    if set(text) - set(" +-.eE0123456789"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def reference_split_line(line, separator=","):
    fields, field, state = [], "", "start"
    for character in line + separator:
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, "quoted")
            )
        elif character == separator:
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character == '"' and state != "bare":
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif state == "closed":
            return None
        else:
            field, state = field + character, "bare"
    return fields if state == "start" else None


def is_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(line, parse_constant=reject_constant), dict)
    except ValueError:
        return False


NUMERIC_STRINGS = [
    *generate_all_strings(" +-.e07", 4),
    *(
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e309",
        "1e-400",
        "\t1",
        "1\n",
        "٣",
        "9" * 400,
        "0" * 30 + "1",
    ),
    *(
        str(bound + offset)
        for bound in (2**15, -(2**15), 2**63, -(2**63))
        for offset in (-1, 0)
    ),
]


def test_number_parsing_matches_reference(spark):
    assert evaluate(spark, numbers.parse_decimal("text"), NUMERIC_STRINGS) == [
        parse_double(t) for t in NUMERIC_STRINGS
    ]
    for sql_type, bits in (("bigint", 64), ("smallint", 16)):
        expected = [read_whole(text, bits) for text in NUMERIC_STRINGS]
        assert (
            evaluate(spark, numbers.parse_integer("text", sql_type), NUMERIC_STRINGS)
            == expected
        )


@pytest.mark.parametrize("separator", [",", "|", "\t"])
def test_split_fields_matches_reference_on_all_short_lines(spark, separator):
    lines = generate_all_strings(['"', separator, "é", " "], 6)
    expected = [reference_split_line(line, separator) for line in lines]
    assert evaluate(spark, csv_text.split_fields("text", separator), lines) == expected


def test_split_fields_handles_very_long_quoted_line(spark):
    line = '"' + 'a""' * 200_000 + '",' + "," * 20_000
    assert evaluate(spark, f"size({csv_text.split_fields('text')})", [line]) == [20_002]


def test_join_fields_round_trips_and_never_produces_blank_line(spark):
    texts = [None, "", " ", '"', "a,b", "\r\n", "x"]
    records = [
        list(fields)
        for width in (1, 2)
        for fields in itertools.product(texts, repeat=width)
    ]
    lines = evaluate(spark, csv_text.join_fields("text"), records, "array<string>")
    assert [reference_split_line(line) for line in lines] == [
        [field or "" for field in fields] for fields in records
    ]
    assert all(line.strip(" \t") for line in lines)


def test_csv_reader_fast_path_matches_strict_parsing(spark):
    texts = [
        "",
        " ",
        "a ",
        "#",
        "\\",
        "\x00",
        "\x01",
        "\r",
        chr(0xFFFF),
        chr(0xFEFF),
        '"q"',
        'a"',
        "null",
    ]
    values = [
        "",
        "0",
        "-0",
        "007",
        "1.50",
        "-2.0",
        "32768",
        "1e3",
        " 4",
        "NaN",
        "9" * 18,
        "9" * 19,
        "1,2",
    ]
    lines = [f"{text},{value},{value}" for text in texts for value in values]
    columns = [
        ("t", StringType()),
        ("d", DoubleType()),
        ("n", ShortType()),
        ("n", DoubleType()),
    ]
    reader = CsvReader(
        "T,D,N",
        [
            ((name,), data_type)
            for name, data_type in [*columns, ("absent", LongType())]
        ],
    )
    parsed_df = reader.parse(
        create_small_dataframe(
            spark, [(line,) for line in lines], "line string"
        ).repartition(2)
    )

    def reference_parse(line):
        text, double, number, *extra = reference_split_line(line)
        if extra:
            return ["too_many_fields", *[None] * 5]
        return [
            None,
            text or None,
            parse_double(double),
            read_whole(number, 16),
            parse_double(number),
            None,
        ]

    actual = {
        line: rest
        for line, *rest in parsed_df.selectExpr(
            "line", "defect", *reader.values
        ).collect()
    }
    assert actual == {line: reference_parse(line) for line in lines}


def test_json_validity_matches_python_on_corrupted_lines(spark):
    valid_json = '{"a": [1, -2.5e3, {"b": null}], "c\\"": "x\\u00e9\\\\", "d": {"e": true}, "_0": ""}'
    rng = random.Random(7)
    lines = [valid_json[:length] for length in range(1, len(valid_json) + 1)]
    lines += [
        valid_json + suffix
        for suffix in (" ", "x", "}", "]", ",{}", ",null]}", '],[{"_0":1}', "{}", "//")
    ]
    lines += [
        '{"a":NaN}',
        '{"_0":NaN}',
        '{"a":01}',
        "{a:1}",
        "{'a':1}",
        '{"a":1,}',
        '{"a":1,"a":2}',
        "[]",
        "1",
        '""',
    ]
    for _ in range(6000):
        position = rng.randrange(len(valid_json))
        lines.append(
            valid_json[:position]
            + rng.choice([*'{}[]",:\\ \t0e.-un', ""])
            + valid_json[position + rng.randrange(3) :]
        )
    expected = [is_json_object(line) for line in lines]
    for parse_expr in (
        json_text.parse_object("text"),
        json_text.parse_object("text", ['c"', "a"]),
        json_text.parse_object(json_text.to_skeleton("text")),
    ):
        actual = evaluate(spark, f"{parse_expr} IS NOT NULL", lines)
        assert [
            line
            for line, spark_valid, python_valid in zip(lines, actual, expected)
            if spark_valid != python_valid
        ] == []


def test_object_members_are_compact_json_with_unescaped_unicode(spark):
    values = [["é", "🚧🚧", "\\uD83D", None], {"b": 1, "a": [True]}, 2.0, 10**30]
    lines = [
        json.dumps({"k": value, "K": 0}, ensure_ascii=escape)
        for value in values
        for escape in (True, False)
    ]
    expected = [
        json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        for value in values
        for _ in range(2)
    ]
    assert (
        evaluate(spark, f"{json_text.parse_object('text', ['K', 'k'])}._1", lines)
        == expected
    )


def test_json_float_literals_are_preserved_verbatim(spark):
    float_literals = [
        "0.0001",
        "1e400",
        "1.50",
        "2.0",
        "-0.0",
        "-0.5E+3",
        "12345678.5",
        "0.12345678901234567890123",
        "35.78",
    ]
    values = [
        *float_literals,
        *(f'{{"a":[{number}],"s":":{number},"}}' for number in float_literals),
    ]
    lines = [f'{{"k": {value} }}' for value in values]
    assert (
        evaluate(
            spark, f"{json_text.parse_object('text', ['k'], verbatim=['k'])}._0", lines
        )
        == values
    )
    assert evaluate(spark, f"{json_text.parse_object('text')}['k']", lines) == values
    assert (
        evaluate(
            spark,
            f"{json_text.get_elements('text')}[0]",
            [f"[{value}]" for value in values],
        )
        == values
    )


def test_path_splitting_matches_between_python_and_spark(spark):
    texts = ["a", "a.b", "`a.b`", "x.`a.b`.c", "a b", "a..b", "`a"]
    expected = [
        ["a"],
        ["a", "b"],
        ["a.b"],
        ["x", "a.b", "c"],
        ["a b"],
        ["a", "", "b"],
        ["`a"],
    ]
    assert [list(paths.parse_path(text)) for text in texts] == expected
    assert evaluate(spark, paths.split_path("text"), texts) == expected
    assert evaluate(spark, paths.join_path(paths.split_path("text")), texts) == texts


def test_sql_literals_round_trip_special_characters(spark):
    texts = ["it's", "\\", "\\%", "${spark.app.name}", "\n🚧", "''"]
    assert list(spark.sql("SELECT " + ", ".join(map(literal, texts))).first()) == texts


def test_timestamp_parsing_is_strict_and_ignores_dst(spark):
    dst_gap_time = datetime.datetime(2024, 3, 10, 2, 30)
    texts = [
        "2024-03-10T02:30:00",
        "2023-02-29T00:00:00",
        "2024-03-10T2:30:00",
        "2024-03-10T02:30:00\n",
        None,
    ]
    assert evaluate(spark, times.parse_local_timestamp("text"), texts) == [
        dst_gap_time,
        None,
        None,
        None,
        None,
    ]

    time_texts = ["2:30 AM", "12:00:05 AM", "12:00 PM", "0:30 AM", "2:30 am"]
    actual = evaluate(
        spark, times.parse_date_and_time("'2024-03-10'", "text"), time_texts
    )
    assert [timestamp and timestamp.time().isoformat() for timestamp in actual] == [
        "02:30:00",
        "00:00:05",
        "12:00:00",
        None,
        None,
    ]

    offset_texts = [
        "2024-03-10T08:00:00+05:30",
        "2024-03-10T02:00:00-00:30",
        "2024-03-10T02:30:00+19:00",
    ]
    assert evaluate(spark, times.parse_utc_timestamp("text"), offset_texts) == [
        dst_gap_time,
        dst_gap_time,
        None,
    ]
