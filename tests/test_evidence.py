"""Tests that type inference evidence is pre-aggregated without losing accuracy."""

from lakesift.discovery.evidence import collect_evidence, csv_evidence, merge_evidence
from lakesift.functions import json_text, kinds
from lakesift.sources.folder import open_folder
from lakesift.storage.workspace import create_small_dataframe
from tests.helpers import sort_rows, get_query_plan, rows, write_tree


def test_records_differing_only_in_values_mask_to_same_text(spark):
    lines = [
        ('{"k2": "a", "n,5,": [7, -0.25], "at": 1700000000123, "id": 9305058192}',),
        (
            r'{"k2": "\"b\": 3,", "n,5,": [1999999999, -38.5], "at": 1699999999999, "id": 9000000000}',
        ),
    ]
    masked = '{"k2": "1", "n,5,": [1, -1.1], "at": 1111111111111, "id": 9111111111}'
    assert rows(
        create_small_dataframe(spark, lines, "line string"),
        json_text.mask_values("line"),
    ) == [(masked,), (masked,)]


def test_masking_preserves_inferred_type_and_record_validity(spark, root):
    values_by_kind = {
        kinds.INT: ["0", "-0", "999999999", "1999999999", "2147483647", "-2147483648"],
        kinds.LONG: [
            "2147483648",
            "-2147483649",
            "3000000000",
            "10000000000",
            "9" * 18,
            str(2**63 - 1),
        ],
        kinds.DOUBLE: [
            "0.0",
            "-12.500",
            "1e5",
            "2.5E-3",
            "30000000000.5",
            "0." + "7" * 40,
            str(2**63),
        ],
        kinds.STRING: ['""', '"12"', r'"\\"', r'"é"'],
        # Synthetic values that are intentionally malformed.
        None: [
            "007",
            "012345678901",
            "1.",
            ".5",
            "1.2.3",
            "+1",
            "1 2",
            "1e",
            r'"\x"',
            '"open',
            '"a"1',
            '1"a"',
        ],
    }
    cases = {
        f"{kind}-{i}": (kind, f'{{"v": {value}}}')
        for kind in values_by_kind
        for i, value in enumerate(values_by_kind[kind])
    }
    files = open_folder(
        spark,
        write_tree(
            root, {key: f"{line}\n{line}\n" for key, (_, line) in cases.items()}
        ),
    )
    evidence_df = merge_evidence(collect_evidence(files, ["key"]), ["key"])
    expected_kinds = sort_rows(
        (key, kind, 2) for key, (kind, _) in cases.items() if kind
    )
    assert (
        rows(evidence_df.where("place = 0"), "key", "kinds", "value_count")
        == expected_kinds
    )
    expected_sizes = sort_rows(
        (key, 2, 2 * len(line.encode())) for key, (_, line) in cases.items()
    )
    assert (
        rows(evidence_df.where("place < 0"), "key", "value_count", "byte_count")
        == expected_sizes
    )


def test_csv_type_inference_uses_whole_stage_codegen(spark, root, capsys):
    evidence_df = csv_evidence(
        open_folder(
            spark,
            write_tree(root, {"a": 'n,x,s,e\n 9,.5,é,\nn,x,s,e\n"+1",,:,\ncut\n'}),
        )
    )
    assert rows(evidence_df, "place", "kinds", "value_count", "byte_count") == [
        (-1, kinds.OBJECT, 3, 20),
        (0, kinds.LONG, 2, 0),
        (1, kinds.DOUBLE, 1, 0),
        (2, kinds.STRING, 2, 0),
        (3, kinds.NULL, 0, 0),
    ]
    evidence_df.collect()
    final_plan = get_query_plan(evidence_df, capsys).partition("== Initial Plan ==")[0]
    inference_nodes = [node for node in final_plan.splitlines() if "{1,18}" in node]
    assert inference_nodes and all(
        node.lstrip(" :+-").startswith("*") for node in inference_nodes
    )
