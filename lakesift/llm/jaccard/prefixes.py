"""Prefix filtering: count shingle frequencies across the corpus and truncate each set to its rarest shingles.

Each block of documents sends every counting bucket one packed row (a *cell*), using six bytes per shingle. The
bucket returns frequencies only for shingles that occur more than once, and the block derives its prefixes from
them. Singleton shingles sort first and cannot match anything, so most documents are pruned at this stage.

Very common shingles would skew their buckets. A first pass finds them, and they are never sent to a bucket.

A *term* is a shingle's bucket plus 32 bits of its hash. Shingles with the same term share a count and a posting
list, so collisions can add candidates but never cause false negatives.
"""

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from lakesift.functions.sql import aliased_columns
from lakesift.llm.jaccard.threshold import Threshold
from lakesift.llm.shingles import ShingleSets, build_shingle_sets
from lakesift.llm.texts import (
    expand_ranges,
    build_list_array,
    lengths_to_offsets,
    release_memory,
    releasing,
    iter_text_blocks,
)
from lakesift.storage.workspace import materialize_with_metrics

_BLOCK_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 2 << 20
# A shingle is common if it accounts for more than 1/N of all occurrences, so fewer than N are broadcast.
_MAX_COMMON_SHINGLES = 1 << 20
_MIN_COMMON_COUNT_PER_BLOCK = 8
_LEVELS_PER_DOUBLING = 4
# Sentinel bucket for the home cell, which carries a block's set metadata and common shingles through the shuffle.
_HOME_BUCKET = -1

_CELL_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "block": pa.int64(),
        "bucket": pa.int64(),
        "owners": pa.list_(pa.int16()),
        "residues": pa.list_(pa.int32()),
        "levels": pa.list_(pa.int8()),
        "digests": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
    }
)


class ShingleStats(NamedTuple):
    """Corpus-wide shingle statistics.

    ``rows`` has the ``digest`` and ``size`` of each row's shingle set. ``common`` holds the sorted hashes of the
    common shingles, and ``levels`` their log-quantized frequencies in the same order.
    """

    rows: DataFrame
    shingle_count: int
    common: np.ndarray
    levels: np.ndarray


def compute_shingle_stats(texts_df: DataFrame, width: int) -> ShingleStats:
    schema = "doc_id bigint, text_hash bigint, digest bigint, size bigint, repeated array<bigint>, counts array<bigint>"
    set_stats_df = texts_df.mapInArrow(functools.partial(_describe_sets, width), schema)
    rows_df, metrics = materialize_with_metrics(set_stats_df, size="sum(size)")
    shingle_count = metrics["size"] or 0
    counts_df = (
        rows_df.selectExpr("inline(arrays_zip(repeated, counts))")
        .groupBy("repeated")
        .agg(*aliased_columns(n="sum(counts)"))
    )
    common = (
        counts_df.where(col("n") > shingle_count // _MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("repeated")
    )
    levels = _log_quantize(common["n"].to_numpy())
    return ShingleStats(
        rows_df.drop("repeated", "counts"),
        shingle_count,
        common["repeated"].to_numpy(),
        levels,
    )


def shared_prefixes(
    texts_df: DataFrame, stats: ShingleStats, width: int, threshold: Threshold
) -> DataFrame:
    """Return the prefix ``terms``, starting at ``first_position``, of each distinct set that may have a match.

    ``family`` is the first term in the prefix's highest frequency band. Near-duplicates usually share it.
    """
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(num_partitions, math.ceil(stats.shingle_count / _SHINGLES_PER_BUCKET))
    cell_schema = from_arrow_schema(_CELL_SCHEMA)
    # Sort so that a retried task builds the same blocks regardless of input row order.
    lookups_df = texts_df.sortWithinPartitions("text_hash").select("text")
    lookups_df = lookups_df.mapInArrow(
        functools.partial(
            _emit_frequency_lookups, width, buckets, stats.common, stats.levels
        ),
        cell_schema,
    )
    resolved_df = lookups_df.groupBy("route").applyInArrow(
        lambda cells: _release_working_memory(_resolve_frequency_lookups(cells)),
        cell_schema,
    )
    prefixes_df = resolved_df.groupBy("block").applyInArrow(
        lambda cells: _release_working_memory(_extract_prefixes(cells, threshold)),
        "digest bigint, size bigint, family bigint, first_position bigint, terms array<bigint>",
    )
    return prefixes_df.dropDuplicates(["digest", "size"])


@releasing
def _describe_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's set digest and size, storing a block's frequent shingles and counts on its first row."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        sets = build_shingle_sets(block["text"], width)
        shingles, counts = _frequent_values(sets.hashes, _MIN_COMMON_COUNT_PER_BLOCK)
        lengths = np.pad([len(shingles)], (0, len(block) - 1))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "digest": sets.digests(),
                "size": sets.sizes,
                "repeated": build_list_array(shingles, lengths),
                "counts": build_list_array(counts, lengths),
            }
        )


@releasing
def _emit_frequency_lookups(
    width: int,
    buckets: int,
    common: np.ndarray,
    levels: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(iter_text_blocks(batches, _BLOCK_BYTES)):
        block_id = partition_id << 32 | block_index
        sets = build_shingle_sets(block["text"], width).distinct()
        set_indices = np.repeat(np.arange(len(sets.sizes), dtype=np.int16), sets.sizes)
        common_indices = (
            pc.index_in(sets.hashes, pa.array(common, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        is_rare = common_indices < 0
        yield _build_home_cell(
            (partition_id + block_index) % buckets,
            block_id,
            sets,
            set_indices[~is_rare],
            common_indices[~is_rare],
            levels,
        )
        yield _build_bucket_cells(
            block_id, buckets, set_indices[is_rare], sets.hashes[is_rare]
        )


def _build_home_cell(
    route: int,
    block_id: int,
    sets: ShingleSets,
    set_indices: np.ndarray,
    common_indices: np.ndarray,
    levels: np.ndarray,
) -> pa.RecordBatch:
    values = [
        route,
        block_id,
        _HOME_BUCKET,
        set_indices,
        common_indices,
        levels[common_indices],
        sets.digests(),
        sets.sizes,
    ]
    return pa.record_batch([[value] for value in values], schema=_CELL_SCHEMA)


def _build_bucket_cells(
    block_id: int, buckets: int, set_indices: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    bucket_ids = ((hashes >> 32) * buckets >> 31).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, lengths = np.unique(bucket_ids[order], return_counts=True)
    packed = [
        build_list_array(values[order], lengths)
        for values in (set_indices, hashes.astype(np.int32))
    ]
    return pa.record_batch(
        [
            used_buckets,
            np.full(len(used_buckets), block_id),
            used_buckets,
            *packed,
            *[[None] * len(used_buckets)] * 3,
        ],
        schema=_CELL_SCHEMA,
    )


def _resolve_frequency_lookups(cells: pa.Table) -> pa.Table:
    """Keep shingles that occur more than once and add their frequency level. Home cells pass through unchanged."""
    is_home = pc.equal(cells["bucket"], _HOME_BUCKET)
    lookups = cells.filter(pc.invert(is_home))
    residues = _flatten_lists(lookups["residues"])
    repeated, counts = _frequent_values(residues, 2)
    repeated_indices = (
        pc.index_in(residues, pa.array(repeated)).fill_null(-1).to_numpy()
    )
    is_shared = repeated_indices >= 0
    lengths = np.diff(
        lengths_to_offsets(is_shared)[
            lengths_to_offsets(_list_lengths(lookups["residues"]))
        ]
    )
    results = (
        _flatten_lists(lookups["owners"])[is_shared],
        residues[is_shared],
        _log_quantize(counts)[repeated_indices[is_shared]],
    )
    columns = [
        *lookups.columns[:3],
        *(build_list_array(values, lengths) for values in results),
        *lookups.columns[6:],
    ]
    return pa.concat_tables(
        [
            cells.filter(is_home),
            pa.table(columns, schema=cells.schema).filter(lengths > 0),
        ]
    )


def _extract_prefixes(cells: pa.Table, threshold: Threshold) -> pa.Table:
    digests, sizes, set_indices, levels = (
        _flatten_lists(cells[name]) for name in ("digests", "sizes", "owners", "levels")
    )
    buckets = np.repeat(cells["bucket"].to_numpy(), _list_lengths(cells["owners"]))
    terms = buckets << 32 | _flatten_lists(cells["residues"]).view(np.uint32)
    shared_counts = np.bincount(set_indices, minlength=len(sizes))
    first_positions = sizes - shared_counts
    lengths = np.minimum(threshold.prefix_length(sizes), sizes) - first_positions
    is_candidate = lengths > 0

    entries = np.flatnonzero(is_candidate[set_indices])
    entries = entries[
        np.lexsort((terms[entries], levels[entries], set_indices[entries]))
    ]
    entries = entries[
        expand_ranges(
            lengths_to_offsets(shared_counts[is_candidate])[:-1], lengths[is_candidate]
        )
    ]
    bands = set_indices[entries].astype(np.int64) << 8 | levels[entries] // (
        2 * _LEVELS_PER_DOUBLING
    )
    family_entries = entries[
        np.searchsorted(bands, bands[np.cumsum(lengths[is_candidate]) - 1])
    ]
    return pa.table(
        {
            "digest": digests[is_candidate],
            "size": sizes[is_candidate],
            "family": terms[family_entries],
            "first_position": first_positions[is_candidate],
            "terms": build_list_array(terms[entries], lengths[is_candidate]),
        }
    )


def _release_working_memory(result: pa.Table) -> pa.Table:
    """Release the memory used by a group's intermediate arrays and return its result unchanged."""
    release_memory()
    return result


def _frequent_values(
    values: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values that occur at least ``min_count`` times, and their counts."""
    sorted_values = np.sort(values)
    lag = min_count - 1
    repeated, excess_counts = np.unique(
        sorted_values[lag:][sorted_values[lag:] == sorted_values[:-lag]],
        return_counts=True,
    )
    return repeated, excess_counts + lag


def _log_quantize(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to a logarithmic scale that fits in one byte."""
    return np.minimum(_LEVELS_PER_DOUBLING * np.log2(counts), 127).astype(np.int8)


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
