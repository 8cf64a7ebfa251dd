"""Tests that routing keeps its file lists on the executors."""

from lakesift.plans.routing import route_deliveries
from tests.helpers import get_query_plan, rows, write_tree


def test_copied_file_list_is_not_broadcast(spark, root, tmp_path, capsys):
    landing_dir = write_tree(
        tmp_path / "landing", {"weather-1": "a,b\n", "notes": "text"}
    )
    routed_df = route_deliveries(spark, landing_dir, str(root))
    assert "Broadcast" not in get_query_plan(routed_df, capsys)
    assert rows(routed_df, "file_name", "copied_bytes") == [
        ("notes", None),
        ("weather-1", 4),
    ]
