"""Small input tables that cover edge cases. All data is synthetic, and much of it is deliberately malformed."""

import datetime
import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakesift.datasets import REPORT_FIELDS, WEATHER, WEATHER_TYPES, build_schema

EARLY = datetime.datetime(2023, 3, 12, 2, 30)
NEW_YEAR = datetime.datetime(2024, 1, 1)
SPRING = datetime.datetime(2024, 3, 10, 2, 30, 0, 123456)
AUTUMN = datetime.datetime(2024, 11, 3, 1, 30)
_TIMESTAMP_TYPE = pa.timestamp("us")
_LINE_ENDING_FIELDS = [("crlf", pa.bool_()), ("final_newline", pa.bool_())]
_DELIVERY_FIELDS = [
    ("record_id", pa.int64()),
    ("town_id", pa.int64()),
    ("received_at", _TIMESTAMP_TYPE),
]
_DOUBLE_TYPE_OVERRIDES = {"rain": "double", "rainrate": "double", "cooldd": "double"}
READING_SCHEMA = pa.schema(
    [
        *_DELIVERY_FIELDS,
        *to_arrow_schema(build_schema(WEATHER_TYPES | _DOUBLE_TYPE_OVERRIDES)),
    ]
)
CRASH_SCHEMA = pa.schema(
    [
        *_DELIVERY_FIELDS,
        *to_arrow_schema(build_schema(REPORT_FIELDS | {"tamainid": "long"})),
    ]
)


def weather_line(rowid: str, **fields: str) -> str:
    values = (
        dict.fromkeys(WEATHER_TYPES, "1") | {"rowid": rowid, "winddir": "---"} | fields
    )
    return ",".join(values.values())


def write_edge_case_tables(folder: Path) -> str:
    landing_files = [
        (name, (arrived_at,), lines)
        for name, arrived_at, lines in _build_landing_files()
    ]
    _write_file_tables(
        folder,
        "landing",
        [("file_name", pa.string()), ("arrived_at", _TIMESTAMP_TYPE)],
        landing_files,
    )
    lake_files = [
        (key, (created_at, deleted_at), lines)
        for key, created_at, deleted_at, lines in _build_lake_files()
    ]
    _write_file_tables(
        folder,
        "lake",
        [
            ("object_key", pa.string()),
            ("created_at", _TIMESTAMP_TYPE),
            ("deleted_at", _TIMESTAMP_TYPE),
        ],
        lake_files,
    )
    pq.write_table(
        pa.Table.from_pylist(_readings(), READING_SCHEMA),
        folder / "weather_readings.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(_build_crash_records(), CRASH_SCHEMA),
        folder / "crash_incidents.parquet",
    )

    jobs = list(enumerate(_build_stored_jobs()))
    job_columns = [
        ("job_id", pa.int64()),
        ("job_name", pa.string()),
        ("source_folder", pa.string()),
    ]
    _write_table(
        folder,
        "mapping_jobs",
        job_columns,
        [(job_id, name, source) for job_id, (name, source, _) in jobs],
    )
    string_columns = [
        (name, pa.string())
        for name in ("source_path", "source_type", "target_name", "target_type")
    ]
    entries = [
        (job_id, 10 * index - 10, *entry)
        for job_id, job in jobs
        for index, entry in enumerate(job[2])
    ]
    entries.append((99, 1, "orphan", "string", "orphan", "string"))
    _write_table(
        folder,
        "mapping_entries",
        [("job_id", pa.int64()), ("entry_no", pa.int32()), *string_columns],
        entries,
    )
    return str(folder)


def _build_landing_files() -> list[tuple]:
    header = WEATHER.header
    day1, day2, day3, day4 = (
        weather_line(f"2023-01-0{day}T00:00:00") for day in range(1, 5)
    )
    edge_case_lines = [
        weather_line(
            "#first",
            tempout=" 5. ",
            bar="1e400",
            rain="2.0",
            outhum="+007",
            arcint="32768",
        ),
        weather_line(
            '"x,""y"""',
            tempout="NaN",
            bar=".5E+1",
            rain="0.01",
            outhum="9223372036854775808",
        ),
        weather_line(
            "", tempout="1d", bar='"5,1"', rain='""', hidir=' a"b ', arcint="-32768"
        ),
        weather_line(
            "né🚧",
            tempout="-0",
            bar="12345678901",
            rain="\t1",
            hidir="\\",
            arcint="-32769",
        ),
        "," * 29,
    ]
    reports = [
        json.dumps(
            {
                "tamainid": 1,
                "ta_date": "2024-02-30",
                "location_description": ' a\r\nb,"c"\n',
                "zone": "",
            }
        ),
        json.dumps(
            {
                "tamainid": "2",
                "vehicle_type": ["🚧", None, "é", ""],
                "month": 7,
                "workarea": False,
            }
        ),
        json.dumps(
            {
                "tamainid": 5000000000,
                "rdclass": "[1]",
                "geo_location": '{"lat": 1}',
                "lat": " 2.5",
            }
        ),
        json.dumps(
            {
                "tamainid": 3,
                "geo_location": {"lat": "1.5", "lon": None},
                "numpassengers": 2.0,
                "LAT": 4,
            }
        ),
        json.dumps(
            {
                "geo_location": [1, 2],
                "rdconfigur": [[1], {"a": "🚧"}, 3],
                "zone": {"b": {"c": 1}},
            }
        ),
        json.dumps(
            {"tamainid": 4, "zone": {"b": {"c": "x"}}, "a.b": 1, "rdcharacter": []},
            ensure_ascii=False,
        ),
        '  {"a.b": true, "crash_date": "z"} ',
        "{}",
    ]
    malformed_reports = [
        '{"tamainid": 9',
        '{"tamainid": 9} x',
        "{}{}",
        "[{}]",
        "null",
        "{'tamainid': 9}",
    ]
    return [
        (
            "weather-1.csv",
            EARLY,
            [
                "",
                " \t",
                header,
                day1,
                header,
                day1,
                "",
                day2,
                day1 + ",1",
                day1[:30],
                '"' + day1,
                *edge_case_lines,
            ],
        ),
        ("_weather hidden", NEW_YEAR, [header, day2, day3]),
        ("weather {a,b} [1] 50%25+é^*?.json", SPRING, [header, day3, day4]),
        ("weather-copy", SPRING, [header, "", day3, day4, ""]),
        ("weather-swapped", AUTUMN, [header, day4, day3]),
        (
            "weather-long.gz",
            AUTUMN,
            [header, *(weather_line(f"r{index}") for index in range(401))],
        ),
        ("weather-header-only", EARLY, [header]),
        ("weather-empty", EARLY, []),
        ("weather-blank", EARLY, [""]),
        ("weather-lower", EARLY, [header.lower(), day1]),
        (
            "weather-reordered",
            EARLY,
            [
                ",".join(reversed(header.split(","))),
                ",".join(reversed(day1.split(","))),
            ],
        ),
        ("weather-narrow", EARLY, ["RowID,x,UVDose,rowid,X", "1,2,3,4,5", "1"]),
        ("weather-headless", EARLY, [day1, day2]),
        ("incident-weather.json", EARLY, reports[:1]),
        ("Weather.csv", EARLY, [header, day1]),
        ("incidents-1", EARLY, [*reports, *malformed_reports, reports[0]]),
        (
            ".incidents-2",
            SPRING,
            [malformed_reports[0], *reports[:4], '{"tamainid": 4, "injuries": "late"}'],
        ),
        ("incidents 10:30", SPRING, ['{"tamainid": 3}', '{"tamainid":3}']),
        ("incident-list.csv", AUTUMN, ["a,b", "1,2"]),
    ]


def _build_lake_files() -> list[tuple]:
    gauge_header = "GaugeID,ReadAt,Rain,Tips,Battery,Status"
    complaint_header = "TicketID,OpenedAt,Street,Details,Status"
    ticket_header = "TicketNo,IssuedAt,Street,PostCode,Fine,Paid"
    deep_json_template = (
        '{"a":{"b":{"c":{"d":{"e":{"f":{"g":{"h":{"i":%s},"z":[]}}}}}}}}'
    )
    nested_json_lines = [
        '{"id": 1, "p": {"y": 1, "x": {"k.k": 2147483648}}, "mix": {"in": 1}, "none": null, "hollow": {}}',
        '{"p": null, "id": 2.0, "mix": "{\\"in\\": 5}", "tags": [1, null, 2.5], "lists": [[1]], "ok": true, "s": ""}',
        '{"big": 123456789012345678901, "p": {"X": 1}, "s": "a\\r\\nb", "tags": [], "ok": null}',
        '{"id": 3',
    ]
    multiline_csv = [
        '1,t,s,"one',
        "",
        complaint_header,
        '""two""",ok',
        "",
        complaint_header,
        'x,,"",a"b',
        'c",',
        "2,t",
        '3,"open',
    ]
    static_files = {
        "top.csv": ["a,b", "1,x"],
        "rain_gauges/": [],
        "rain_gauges/_SUCCESS": [],
        "rain_gauges/hourly": [
            gauge_header,
            "1,t,0,007,12,ok",
            gauge_header,
            "2,t,0,,12,",
            "3,t",
        ],
        "rain_gauges/swapped": [
            "GaugeID,ReadAt,Tips,Rain,Battery,Status",
            "9,t,9,9,9,x",
        ],
        "rain_gauges/lines.json": ['{"gaugeid": 5, "rain": "0.5"}'],
        "rain_gauges/old/hourly": [gauge_header, "8,t,8,8,8,x"],
        "rain_gauges/k=v/hourly": [gauge_header, "7,t,7,7,7,x"],
        "road_complaints/a": ["", complaint_header, *multiline_csv],
        "nested/a": nested_json_lines,
        "deep/a": [deep_json_template % "1", deep_json_template % '"x"'],
        "hollow/a": ['{"a": {}}'],
        "no_keys/a": ["{}", "{"],
        "case/a": ['{"siteId": 1, "siteid": "x"}'],
        "single/a": ['{"only": null}', '{"only": " "}', '{"only": "only"}'],
        "names/a": [
            'Ü,"x, ""y""", a.b,`url`,it\'s',
            "1,2,3,4,5",
            "1,2,3,4,5",
            "40000,3000000000,.5,NaN, ",
        ],
        "names/b": ["t,T,", "1,2,3"],
        "North [1]/Cams 5%/a": ["p,q"],
        "at 10:30/a:b": [" ,q", "1,2"],
        "at 10:30/{x}/a": ["p,q", "1,2"],
        "_private/.deep/a": ["p,q", "1,2"],
        "back\\slash ü/a": ["\ufeffp,q", "1,2"],
        "south/cams_5_/_a": ["p,q", "1,2"],
        "parts/y=2024/w=07/a": ["y,n", "1,2", "3"],
        "parts/y=2024/w=a=b c/a": ["y,n", "1,x"],
        "parts/y=2024/w=/a": ["y,n"],
        "parts/y=2024/a": ['{"n": 1}'],
        "parts/=x/a": ["y,n", "1,2"],
        "separators/semicolon": ['a;"b;c";d,e', "1;2;3", "1;2"],
        "separators/tab": ["a\tb", "1", "2", "3\t4"],
        "separators/pipe": ["a|b"],
        "separators/typed": ["N;Rain;Level", "1;0,5;2.5", ";1;"],
        "separators/nameless": ["a||b", "1|2|3"],
        "parking_tickets/year=2024/ward=7/a": [
            ticket_header,
            "1,t,s,007,2.5,",
            "2.0,t,,x,3,no",
            "cut",
        ],
        "parking_tickets/year=2023/ward=07/_a": [ticket_header, "3,t,s,1,N/A,yes"],
        "parking_tickets/year=2023/ward=east/a": [
            ticket_header,
            "9007199254740993,t,s,1,1,yes",
        ],
        "parking_tickets/year=2024/a": [ticket_header, "5,t,s,1,1,yes"],
        "separators/broken": ['"a,b', "1,2"],
        "separators/list": [" [1,2]"],
        "separators/markup": ["<a>,</a>"],
    }
    changing_files = [
        (
            "rain_gauges/fractions",
            SPRING,
            None,
            [gauge_header, "4,t,0.25,1.0,12,ok", "5,t,.5,2,12,ok"],
        ),
        ("rain_gauges/words", AUTUMN, None, [gauge_header, "6,t,N/A,x,low,ok"]),
        ("rain_gauges/gone", EARLY, SPRING, [gauge_header, "x,t,0,0,0,ok"]),
        ("nested/gone", NEW_YEAR, AUTUMN, ['{"id": "x", "legacy": {"a": 1}}']),
        ("returns/a", EARLY, SPRING, ["a,b", "1,2"]),
        ("returns/b", AUTUMN, None, ["a,b"]),
        ("spoiled/a", EARLY, None, ['{"a": 1}']),
        ("spoiled/b", AUTUMN, None, ['{"A": 1}']),
        ("vanishes/a", EARLY, SPRING, ['{"a": 1}']),
        ("never/a", EARLY, NEW_YEAR, ["a,b"]),
    ]
    files = [
        *((key, EARLY, None, lines) for key, lines in static_files.items()),
        *changing_files,
    ]
    return [
        *((f"data/input/{key}", *rest) for key, *rest in files),
        ("data/input_old/a", EARLY, None, ["a,b"]),
    ]


def _readings() -> list[dict]:
    def make_reading(record_id, rowid, received_at=SPRING, town_id=1, **fields):
        return {
            "record_id": record_id,
            "town_id": town_id,
            "received_at": received_at,
            "rowid": rowid,
        } | fields

    readings = [
        make_reading(
            1,
            "2024-03-10T02:30:00",
            datetime="03/10/2024 02:30:00 AM",
            tempout=-80.0,
            winddir="S",
            outhum=50,
        ),
        make_reading(
            2,
            "2024-03-10T02:30:00",
            datetime="03/10/2024 2:30:00 AM",
            tempout=None,
            winddir=" n",
            rain=-1.0,
        ),
        make_reading(
            3,
            "2024-03-10T02:45:01",
            tempout=math.nan,
            hitemp=1.0,
            rain=math.inf,
            winddir="E",
            arcint=40000,
        ),
        make_reading(
            4,
            "2024-03-10T00:00:00",
            tempout=1.0,
            lowtemp=math.nan,
            hitemp=0.0,
            outhum=101,
            rain=0.5,
        ),
        make_reading(
            5,
            "2024-03-09T23:45:00",
            tempout=140.5,
            rain=math.nan,
            windspeed=3,
            hispeed=2,
            outhum=0,
        ),
        make_reading(
            6,
            "2023-12-30T00:00:00",
            NEW_YEAR,
            tempout=5.0,
            hispeed=-32769,
            arcint=1440,
            outhum=70,
        ),
        make_reading(7, "2023-12-30T00:00:00", AUTUMN, tempout=9.0),
        make_reading(8, "2023-12-29T23:59:59", NEW_YEAR, inhum=-1),
        make_reading(
            9,
            "2023-03-12T02:15:00",
            EARLY,
            town_id=2,
            datetime="03/12/2023 02:15:00 AM",
            tempout=7.0,
        ),
        make_reading(10, "2023-03-12T02:15:00", town_id=None),
    ]
    invalid_timestamps = [
        None,
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:60",
    ]
    readings += [
        make_reading(20 + index, rowid, datetime="x")
        for index, rowid in enumerate(invalid_timestamps)
    ]
    return readings + readings[5:8]


def _build_crash_records() -> list[dict]:
    def make_crash(record_id, tamainid, received_at=SPRING, town_id=1, **fields):
        return {
            "record_id": record_id,
            "town_id": town_id,
            "received_at": received_at,
            "tamainid": tamainid,
        } | fields

    invalid_point = {"lat": math.nan, "lon": None}
    crashes = [
        make_crash(
            1,
            1,
            EARLY,
            injuries="Yes",
            possblinj=0,
            location_description="",
            year=" 2024 ",
            zone="007",
        ),
        make_crash(
            2,
            1,
            ta_date="2024-03-10",
            ta_time="2:30 AM",
            month="03",
            year="2023",
            location_description="NULL",
        ),
        make_crash(
            3,
            2,
            ta_date="2024-03-10",
            ta_time="12:00:00 AM",
            injuries=" NO ",
            possblinj=2,
            weather=" fog",
        ),
        make_crash(
            4,
            2,
            ta_date="2024-03-10",
            ta_time="01:00 AM",
            lat=math.nan,
            geo_location=invalid_point,
            weather="",
        ),
        make_crash(
            5,
            3,
            AUTUMN,
            ta_date="2024-03-10",
            ta_time="1:00:01 AM",
            vehicle_type=["🚧", None, ""],
            vehicle1="🚧",
        ),
        make_crash(
            6,
            4,
            EARLY,
            None,
            ta_date="2024-02-30",
            ta_time="1:00 PM",
            month="x",
            vehicle_type=[],
            vehicle2="a",
        ),
        make_crash(
            7,
            None,
            ta_date="2024-03-10",
            ta_time="13:00 PM",
            location_description='# a\\"b",\t\r\n\r ',
        ),
        make_crash(
            8,
            5,
            crash_date="2024-03-10T02:30:00-18:00",
            numpedestrians="2147483648",
            year="32768",
            lon=1e-7,
        ),
        make_crash(
            9,
            6,
            crash_date="2024-03-10T02:30:00+18:01",
            fatalities="yes",
            fatality=0,
            injuries="no",
        ),
        make_crash(
            10,
            7,
            crash_date="2024-03-10T02:30:00Z",
            ta_date="2024-03-10",
            ta_time="12:60 PM",
            workarea="Yes ",
        ),
    ]
    return crashes + crashes[1:3]


def _build_stored_jobs() -> list[tuple]:
    gauge_entries = [
        ("gaugeid", "long", "id", "short"),
        ("rain", "long", "a,b", "double"),
        ("Tips", "long", "t", "int"),
    ]
    nested_entries = [
        ("p.x.`k.k`", "long", "`p.k`", "long"),
        ("p", "struct", "whole", "string"),
        ("mix.in", "int", "inner", "int"),
        ("id", "double", "id", "int"),
        ("s", "string", "s", "string"),
    ]
    return [
        ("gauges/../x", "data/input/rain_gauges", gauge_entries),
        ("nested", "data/input/nested", nested_entries),
        ("one column", "data/input/names", [("t", "long", "t", "string")]),
        (
            "twice",
            "data/input/names",
            [("t", "long", "`A`", "string"), ("ü", "long", "a", "long")],
        ),
        (
            "bad type",
            "data/input/case",
            [("siteId", "int", "a", "Int"), ("siteid", "string", "b", "string")],
        ),
        ("gone", "data/input/vanishes", [("a", "int", "a", "int")]),
        ("draft", "data/input/nested", []),
    ]


def _write_file_tables(
    folder: Path, table_prefix: str, columns: list, files: list[tuple]
) -> None:
    file_rows = [
        (file_id, key, *timestamps, file_id % 2 == 0, file_id % 3 > 0)
        for file_id, (key, timestamps, _) in enumerate(files)
    ]
    _write_table(
        folder,
        f"{table_prefix}_files",
        [("file_id", pa.int64()), *columns, *_LINE_ENDING_FIELDS],
        file_rows,
    )
    line_rows = [
        (file_id, 700 * index - 900, text)
        for file_id, file in enumerate(files)
        for index, text in enumerate(file[2])
    ]
    line_rows.append((999, 1, "a line of no file"))
    line_columns = [
        ("file_id", pa.int64()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ]
    _write_table(folder, f"{table_prefix}_lines", line_columns, line_rows[::-1])


def _write_table(folder: Path, name: str, columns: list, rows: list[tuple]) -> None:
    pq.write_table(
        pa.table(list(zip(*rows)), schema=pa.schema(columns)),
        folder / f"{name}.parquet",
    )
