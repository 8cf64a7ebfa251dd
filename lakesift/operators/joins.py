"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakesift.functions.sql import aliased_columns
from lakesift.functions.times import timestamp_to_seconds

BROADCAST_BYTES = 256 << 20


def estimate_row_bytes(*columns: str) -> str:
    """Return a SQL expression that conservatively estimates the per-row size of ``columns`` in a hash table."""
    return f"(octet_length(string(struct({', '.join(columns)}))) + 64L)"


def join_by_size(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], lookup_bytes: int
) -> DataFrame:
    """Broadcast ``lookup_df`` if its measured size is within the threshold; otherwise use a skew-aware shuffle join."""
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(lookup_df.hint("broadcast"), list(on))
    return join_summary(rows, lookup_df, on)


def filter_by_null_safe_join(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` with a semi or anti join that treats null keys as equal."""
    join_key_expr = f"struct({', '.join(on)}) AS join_key"
    return (
        rows.selectExpr("*", join_key_expr)
        .join(other_df.selectExpr(join_key_expr), "join_key", how)
        .drop("join_key")
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate of any size to rows whose keys may be skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but an aggregate
    is already partitioned by the key and would not be shuffled. Wrapping the join key in a struct forces that shuffle.
    """
    join_key_expr = f"struct({', '.join(on)}) AS join_key"
    keyed_summary_df = summary.selectExpr("*", join_key_expr).drop(*on).hint("merge")
    return (
        rows.selectExpr("*", join_key_expr)
        .join(keyed_summary_df, "join_key", how)
        .drop("join_key")
    )


def asof_join(
    events_df: DataFrame,
    readings_df: DataFrame,
    *,
    key: str,
    event_time: str,
    reading_time: str,
    within_seconds: int,
) -> DataFrame:
    """Left-join each event with its key's latest reading at or before it, at most ``within_seconds`` earlier.

    Time is bucketed by ``within_seconds``, and each reading is assigned to its own bucket and the next. Readings
    must be unique per key and second, which bounds the bucket size. Each event joins to a single bucket row,
    however dense the feed is.
    """
    payload_cols = [
        reading_time,
        *(name for name in readings_df.columns if name not in (key, reading_time)),
    ]
    bucket_expr = f"{timestamp_to_seconds(reading_time)} DIV {within_seconds}"
    buckets_df = (
        readings_df.where(f"{key} IS NOT NULL AND {reading_time} IS NOT NULL")
        .selectExpr("*", f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS slot")
        .groupBy(key, "slot")
        .agg(
            *aliased_columns(offered=f"collect_list(struct({', '.join(payload_cols)}))")
        )
    )
    bucketed_events_df = events_df.selectExpr(
        "*", f"{timestamp_to_seconds(event_time)} DIV {within_seconds} AS slot"
    )
    lower_bound = f"{event_time} - INTERVAL {within_seconds} SECONDS"
    within_tolerance = f"offer.{reading_time} <= {event_time} AND offer.{reading_time} >= {lower_bound}"
    return (
        join_summary(bucketed_events_df, buckets_df, [key, "slot"], "left")
        .selectExpr(
            *events_df.columns,
            f"array_max(filter(offered, offer -> {within_tolerance})) AS latest",
        )
        .select(*events_df.columns, "latest.*")
    )
