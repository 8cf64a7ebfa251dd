"""Deduplication by key for feeds that contain duplicate and updated records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakesift.functions.sql import identifier, aliased_columns

# Keep the most recently received record, breaking ties by the highest record id.
DELIVERY_ORDER = ("received_at", "record_id")


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = DELIVERY_ORDER,
    **aggregates: str,
) -> DataFrame:
    """Return the full row with the greatest ``order`` for each key, including nulls.

    ``aggregates`` are computed over all rows of the key and replace columns of the same name. This uses an
    aggregation rather than a window, so a key with many versions is partially aggregated before the shuffle.
    """
    payload_cols = ", ".join(
        identifier(name)
        for name in rows.columns
        if name not in key and name not in aggregates
    )
    latest_df = rows.groupBy(*key).agg(
        *aliased_columns(
            winner=f"max_by(struct({payload_cols}), struct({', '.join(order)}))",
            **aggregates,
        )
    )
    return latest_df.select(*key, "winner.*", *aggregates)


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Return one row per ``record_id``. Redelivered records are assumed to be exact duplicates."""
    return latest_per_key(df, ["record_id"], ["record_id"])
