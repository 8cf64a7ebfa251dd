"""Tests of batch job output on disk, including after an interruption and rerun. All input files are synthetic."""

import contextlib
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lakesift.catalog.crawler import Crawler
from lakesift.datasets import DATASETS, INCIDENTS, WEATHER
from lakesift.plans import reshape
from lakesift.plans.bulk import convert_by_entries, convert_tree
from lakesift.plans.conversion import (
    ConversionReport,
    convert_dataset,
    convert_idempotently,
    convert_table,
    register_dataset,
)
from lakesift.plans.incremental_load import LoadReport, load_new_files
from lakesift.plans.ingest import ingest
from lakesift.plans.per_file import convert_file_by_file
from lakesift.plans.publish import MALFORMED_TABLE, publish_tables
from lakesift.plans.routing import route_deliveries
from lakesift.plans.stored_jobs import StoredJobs
from lakesift.plans.sync import SyncedOutput
from lakesift.plans.validation import (
    ReconciliationError,
    convert_with_quarantine,
    reconcile,
)
from lakesift.queries.inputs import load_lake_archive, create_scratch_database, table
from lakesift.sources.folder import open_folder
from lakesift.storage.journal import Journal
from tests.awkward_tables import weather_line
from tests.helpers import read_csv_records, sort_rows, read_tree, rows, write_tree


def make_weather_csv(*rowids):
    return "\n".join([WEATHER.header, *map(weather_line, rowids)]) + "\n"


LANDING_FILES = {
    "weather-1.gz": make_weather_csv("a", "b") + "cut,short\n",
    "weather-2": make_weather_csv(),
    "incident-weather": "other,layout\r\n",
    "incidents.json": '{"tamainid": 1, "geo_location": {"lat": 2.5}, "rdclass": ["a,b"]}\n{"tamainid"',
    "Weather notes": "",
}


@pytest.fixture
def landing(tmp_path):
    return write_tree(tmp_path / "landing", LANDING_FILES)


def stop(*_):
    raise InterruptedError


def test_routing_copies_bytes_and_completes_partial_copies(spark, landing, root):
    write_tree(root, {"data/input/weather/weather-1.gz": "Row"})
    for _ in range(2):
        routed_df = route_deliveries(spark, landing, root)
        assert rows(routed_df.where("dataset IS NULL")) == [
            ("Weather notes", None, None, None)
        ]
        assert read_tree(root) == {
            f"data/input/{'weather' if 'weather' in name else 'incidents'}/{name}": text
            for name, text in LANDING_FILES.items()
            if text
        }
    assert read_tree(landing) == LANDING_FILES


def test_ingest_reports_skipped_input_and_rejects_existing_root(
    database, landing, root
):
    result = ingest(database, landing, root)
    assert result.conversions == [
        ConversionReport(
            "convert_weather",
            files_read=2,
            files_left_out=1,
            rows_written=2,
            records_left_out=1,
        ),
        ConversionReport(
            "convert_incidents",
            files_read=1,
            files_left_out=0,
            rows_written=1,
            records_left_out=1,
        ),
    ]
    assert rows(result.unrouted_files) == [("Weather notes",)]
    (incident,) = (
        record
        for record in read_csv_records(root / "data/output")
        if "tamainid" in record
    )
    assert (incident["geo_location.lat"], incident["rdclass"], incident["lat"]) == (
        "2.5",
        '["a,b"]',
        "",
    )
    with pytest.raises(FileExistsError):
        ingest(database, landing, root)

    assert ingest(database, landing, root / "again").conversions == result.conversions
    assert database.lookup(WEATHER.table).root.endswith("again")


@pytest.mark.parametrize(
    ("record", "problem"),
    [
        (weather_line("a", bar=""), None),
        (weather_line("a", rain="0.01"), "rain does not fit long: 0.01"),
        ("cut,short", "too_few_fields: cut,short"),
    ],
)
def test_strict_conversion_fails_on_data_loss(
    spark, database, root, tmp_path, record, problem
):
    write_tree(root, {f"{WEATHER.folder}/a": make_weather_csv("b") + record})
    register_dataset(database, open_folder(spark, root), WEATHER)
    with (
        pytest.raises(PySparkException, match=problem)
        if problem
        else contextlib.nullcontext()
    ):
        convert_table(
            "strict",
            database,
            WEATHER.table,
            str(tmp_path / "out"),
            WEATHER.mapping,
            strict=True,
        )
    assert len(read_csv_records(tmp_path / "out")) == (0 if problem else 2)


@pytest.mark.parametrize("stage", ["writing", "publishing"])
def test_rerun_after_interruption_writes_each_record_exactly_once(
    spark, database, landing, root, tmp_path, monkeypatch, stage
):
    route_deliveries(spark, landing, root)
    files = open_folder(spark, root)
    output_dir = str(tmp_path / "output")
    for dataset in DATASETS:
        register_dataset(database, files, dataset)
    first_run_journal = Journal(spark, tmp_path / "journal")

    def convert_then_interrupt(source, dataset, folder):
        convert_dataset(source, dataset, folder)
        if dataset is INCIDENTS and stage == "writing":
            stop()
        elif dataset is INCIDENTS:
            monkeypatch.setattr(first_run_journal, "_move_files", stop)

    with pytest.raises(InterruptedError):
        convert_idempotently(
            database, output_dir, first_run_journal, convert=convert_then_interrupt
        )
    assert first_run_journal.status("incidents") == (
        "failed" if stage == "writing" else "staged"
    )
    assert len(read_csv_records(output_dir)) == 2

    reprocessed_datasets = convert_idempotently(
        database, output_dir, Journal(spark, tmp_path / "journal")
    )
    assert reprocessed_datasets == (["incidents"] if stage == "writing" else [])
    assert sorted(
        record.get("rowid") or record["tamainid"]
        for record in read_csv_records(output_dir)
    ) == ["1", "a", "b"]


def test_interruption_between_data_and_state_commits_creates_no_duplicates(
    spark, landing, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "output")
    state_dir = str(tmp_path / "state")
    original_move_files = Journal._move_files

    def move_output_files_only(journal, staging_dir, target_dir):
        if not target_dir.endswith("output"):
            stop()
        original_move_files(journal, staging_dir, target_dir)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "_move_files", move_output_files_only)
        load_new_files(spark, WEATHER, landing, output_dir, state_dir)

    write_tree(Path(landing), {"weather-3": make_weather_csv("c", "a")})
    assert load_new_files(spark, WEATHER, landing, output_dir, state_dir) == LoadReport(
        1, 2, "a", "c"
    )
    assert (
        load_new_files(spark, WEATHER, landing, output_dir, state_dir) == LoadReport()
    )
    assert sorted(record["rowid"] for record in read_csv_records(output_dir)) == [
        "a",
        "a",
        "b",
        "c",
    ]


def test_convert_split_and_compact_preserve_row_order_across_blocks(
    spark, root, tmp_path
):
    rowids = [f"r{i}" for i in range(25)]
    files = open_folder(
        spark, write_tree(root, {"weather": make_weather_csv(*rowids)}), block_bytes=200
    )

    convert_file_by_file(files, tmp_path / "converted")
    assert list(read_tree(tmp_path / "converted")) == ["weather/weather.csv"]
    assert [
        record["rowid"] for record in read_csv_records(tmp_path / "converted/weather")
    ] == rowids

    reshape.split_files(files, tmp_path / "parts", records_per_part=10)
    expected_parts = {
        f"weather-part{i}": make_weather_csv(*rowids[10 * i : 10 * i + 10])
        for i in range(3)
    }
    assert read_tree(tmp_path / "parts") == expected_parts

    reshape.compact_files(
        open_folder(spark, tmp_path / "parts", block_bytes=200),
        tmp_path / "bundles",
        1 << 20,
    )
    assert list(read_tree(tmp_path / "bundles").values()) == [make_weather_csv(*rowids)]
    assert read_tree(tmp_path / "parts") == expected_parts


def test_quarantine_reports_line_numbers_and_reconciliation_detects_missing_rows(
    spark, landing, tmp_path
):
    files = open_folder(spark, landing, block_bytes=64)
    rejected_df = convert_with_quarantine(
        files, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert rows(rejected_df, "source_file", "line_place", "reason") == [
        ("incidents.json", 2, "not_json_object"),
        ("weather-1.gz", 4, "too_few_fields"),
    ]
    assert len(read_csv_records(tmp_path / "good/weather")) == 2
    source_counts_df = (
        files.of_format("json")
        .records("key")
        .selectExpr("key AS source_file", "1 AS records")
    )
    with pytest.raises(ReconciliationError, match="1 rows short for incidents.json"):
        reconcile(source_counts_df, rejected_df.where("dataset = 'incidents'"))


def test_convert_tree_quarantines_malformed_records_with_source_file(
    database, root, tmp_path
):
    write_tree(
        root,
        {
            "air/a": '{"pm2.5": 1, "at": {"lat": 2}, "flags": []}\n{"cut, "\n',
            "soil/a": "t,T\n",
        },
    )
    result = convert_tree(Crawler(database), root, "", str(tmp_path / "out"))
    assert read_csv_records(tmp_path / "out/tree=converted/target=air") == [
        {"pm2.5": "1", "at.lat": "2", "flags": "[]"}
    ]
    assert read_csv_records(tmp_path / "out/tree=malformed/target=air") == [
        {"key": "air/a", "line": '{"cut, "'}
    ]
    assert rows(result.crawl.unregistered_tables, "folder") == [("soil",)]


def test_large_table_is_written_as_multiple_part_files(spark, root, tmp_path):
    files = open_folder(
        spark, write_tree(root, {"a": "n,m\n" + "1,2\n" * 500}), block_bytes=410
    )
    entry_exprs = (
        "1 AS entry_no",
        "array('m') AS path",
        "'x' AS column_name",
        "'double' AS target_type",
    )
    entries_df = files.files.selectExpr("'t' AS target", "table_id", *entry_exprs)
    convert_by_entries(files, entries_df, tmp_path / "out")
    assert len(list(tmp_path.glob("out/tree=converted/target=t/part-*"))) == 5
    assert (
        read_csv_records(tmp_path / "out/tree=converted/target=t")
        == [{"x": "2.0"}] * 500
    )


def test_sync_avoids_sequential_partition_commits_on_driver(
    spark, database, root, tmp_path
):
    output = SyncedOutput(spark, str(tmp_path / "synced"))
    output.sync(
        Crawler(database),
        write_tree(root, {"rain/a": "a,b\n1,2\n3,4\n", "rain/b": "a,b\n5,6\ncut\n"}),
    )
    part_contents = [
        path.read_text()
        for path in (tmp_path / "synced").glob("tree=*/target=rain/part=*/*.txt")
    ]
    assert sorted(part_contents) == [
        "a,b\n1,2\n3,4\n",
        "a,b\n5,6\n",
        "key,line\nrain/b,cut\n",
    ]
    assert not (tmp_path / "synced/_SUCCESS").exists()


def test_republishing_overwrites_tables(spark, database, root, tmp_path):
    Crawler(database).crawl(
        write_tree(
            root, {"air/a": '{"at": {"lat": 2, "none": {}}, "flags": [1]}\n{"cut"\n'}
        )
    )
    target_database = create_scratch_database(spark)
    for _ in range(2):
        publish_tables(database, target_database, str(tmp_path / "published"))
    published_df = spark.table(target_database.qualify("air"))
    assert (
        published_df.schema.simpleString()
        == "struct<at:struct<lat:int>,flags:array<int>>"
    )
    assert rows(published_df, "at.lat", "flags") == [(2, [1])]
    assert rows(spark.table(target_database.qualify(MALFORMED_TABLE))) == [
        ("air", "air/a", '{"cut"')
    ]


def test_publishing_runs_fewer_spark_jobs_than_tables(spark, database, root, tmp_path):
    files = {f"t{i}/a": f"n,c{i}\n{i},x\n" for i in range(60)}
    Crawler(database).crawl(write_tree(root, files))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", database.name)
    try:
        metrics_df = publish_tables(
            database, create_scratch_database(spark), str(tmp_path / "published")
        ).leaf_measures()
        assert rows(metrics_df.where("source_path = 'n'"), "total") == sort_rows(
            (float(n),) for n in range(60)
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(
        spark.sparkContext.statusTracker().getJobIdsForGroup(database.name)
    ) < len(files)


def test_rejected_stored_job_does_not_block_other_jobs(spark, awkward_tables, tmp_path):
    jobs = StoredJobs(
        table(spark, awkward_tables, "mapping_jobs"),
        table(spark, awkward_tables, "mapping_entries"),
    )
    files = load_lake_archive(spark, awkward_tables).open()
    outcomes_df = jobs.run(files, str(tmp_path / "all")).outcomes
    assert rows(
        outcomes_df.where("outcome != 'written'"), "job_name", "outcome"
    ) == sort_rows(
        [
            ("twice", "refused"),
            ("bad type", "refused"),
            ("gone", "no_input"),
            ("draft", "no_entries"),
        ]
    )
    assert len(list((tmp_path / "all/tree=converted").iterdir())) == 3

    jobs.only("nested").run(files, str(tmp_path / "one"))
    (folder,) = (tmp_path / "one/tree=converted").iterdir()
    assert list(read_csv_records(folder)[0]) == ["p.k", "whole", "inner", "id", "s"]
    with pytest.raises(LookupError):
        jobs.only("unheard of")
