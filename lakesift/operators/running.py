"""Cumulative sums that scale to groups of any size.

A plain window function sorts each group in a single task. Here, sums are computed within bounded blocks, and
only one row per block enters the group-wide window.
"""

from pyspark.sql import DataFrame

from lakesift.functions.sql import aliased_columns
from lakesift.storage.workspace import materialize


def with_exclusive_cumsum(
    df: DataFrame, value_col: str, *, name: str, group: str, block: str, order: str
) -> DataFrame:
    """Add ``name``, the sum of ``value_col`` over the group's preceding rows. ``block`` must not decrease with ``order``."""
    offsets_df = (
        df.groupBy(group, block)
        .agg(*aliased_columns(block_total=f"sum({value_col})"))
        .selectExpr(
            group,
            block,
            f"sum(block_total) OVER (PARTITION BY {group} ORDER BY {block}) - block_total AS block_offset",
        )
    )
    local_sum_expr = f"sum({value_col}) OVER (PARTITION BY {group}, {block} ORDER BY {order} ROWS UNBOUNDED PRECEDING) - {value_col}"
    joined_df = df.join(offsets_df.hint("shuffle_hash"), [group, block])
    return joined_df.selectExpr(
        *df.columns, f"block_offset + {local_sum_expr} AS {name}"
    )


def with_exclusive_cumsum_by_range(
    df: DataFrame, value_col: str, *, name: str, group: str, order: str
) -> DataFrame:
    """Apply :func:`with_exclusive_cumsum` using range partitions as blocks, for data with no natural block column.

    Range boundaries are sampled, so the partitioned rows are materialized to keep them consistent across both reads.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group, order).selectExpr(
            "*", "spark_partition_id() AS key_range"
        )
    )
    return with_exclusive_cumsum(
        partitioned_df,
        value_col,
        name=name,
        group=group,
        block="key_range",
        order=order,
    ).drop("key_range")
