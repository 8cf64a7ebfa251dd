"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are distributed across the cluster. Each chunk is pre-tokenized
independently. Its first boundaries may be wrong, but a few characters into the overlap they align with those of
the previous chunk. Each chunk then encodes the pre-tokens on its side of the first shared boundary. The merge
step checks that adjacent encoded ranges are contiguous. A pre-token that extends past the overlap leaves a gap,
which is rebuilt from the chunks' unencoded leading and trailing text and encoded as a whole. Token ids therefore
never depend on the chunk size. A text that fits in one chunk is encoded without a shuffle.
"""

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from pyspark.sql.pandas.types import from_arrow_type

from lakesift.functions.sql import literal, aliased_columns, with_computed
from lakesift.llm.pretokens import LOOKAHEAD, SETTLING, SPLIT_PATTERN, PreTokenizer
from lakesift.llm.texts import (
    BLOCK_BYTES,
    iter_bounded_slices,
    select_id_and_text,
    build_list_array,
    releasing,
    iter_text_blocks,
)
from lakesift.llm.vocabulary import ID_BYTES, PieceEncoder, Ranks

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_PART_TYPE = pa.struct(
    {
        "offset": pa.int64(),
        "lead": pa.string(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "stop": pa.int64(),
        "trail": pa.string(),
    }
)


def encode(
    docs: DataFrame,
    ranks: Ranks,
    *,
    round_trip: bool = False,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of every row, including duplicate rows and rows with a null id.

    Null and empty texts produce no tokens, and special-token strings are encoded as ordinary text. Other columns
    are ignored, and empty input gives an empty result. ``round_trip`` adds a ``decoded`` column equal to the output
    of :func:`decode`, without the second Python worker per task that a separate call would need.
    """
    if not SETTLING + LOOKAHEAD <= overlap_chars <= chunk_chars:
        raise ValueError(
            f"the overlap must lie between {SETTLING + LOOKAHEAD} characters and the chunk size"
        )

    def run_encoding(df: DataFrame, task: Callable) -> DataFrame:
        if round_trip:
            return df.mapInArrow(
                functools.partial(_encode_and_decode, task, ranks),
                f"{_ENCODED_SCHEMA}, decoded binary",
            )
        return df.mapInArrow(functools.partial(task, ranks), _ENCODED_SCHEMA)

    texts_df = select_id_and_text(docs)
    fits_one_chunk = octet_length("text") <= chunk_chars
    parts_df = _split_into_chunks(
        texts_df.where(~fits_one_chunk), chunk_chars, overlap_chars
    ).mapInArrow(
        functools.partial(_encode_chunks, ranks, chunk_chars),
        f"doc_id bigint, digest string, repeats bigint, part {from_arrow_type(_PART_TYPE).simpleString()}",
    )
    grouped_df = parts_df.groupBy("doc_id", "digest", "repeats").agg(
        *aliased_columns(parts="sort_array(collect_list(part))")
    )
    return run_encoding(texts_df.where(fits_one_chunk), _encode_texts).union(
        run_encoding(grouped_df, _merge_encoded_chunks)
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to their concatenated raw bytes. A slice of a text's ids may not decode to valid UTF-8.

    An empty list decodes to empty bytes. A null list, or one containing a null or unknown id, decodes to null.
    """
    tokens = _tokens_by_id(ranks)

    @arrow_udf("binary")
    @releasing
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in iter_bounded_slices(
                _list_lengths(id_lists), BLOCK_BYTES // ID_BYTES
            ):
                yield _decode_block(tokens, id_lists[row_slice])

    return token_bytes(ids)


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _decode_block(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    flat_ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
        flat_ids,
        None,
    )
    decoded = pc.binary_join(
        build_list_array(tokens.take(valid_ids), _list_lengths(id_lists)), b""
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def _encode_and_decode(
    task: Callable, ranks: Ranks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens = _tokens_by_id(ranks)
    for encoded in task(ranks, batches):
        yield encoded.append_column("decoded", _decode_block(tokens, encoded["ids"]))


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per chunk, partitioned by content. Chunks of duplicate rows are collapsed into a count."""
    split_expr = f"regexp_extract_all(text, {literal(f'(?s).{{1,{chunk_chars}}}+')}, 0)"
    chunk_expr = f"""named_struct(
        'offset', bigint(i) * {chunk_chars},
        'text', concat(own, left(coalesce(get(cuts, i + 1), ''), {overlap_chars})),
        'is_last', i + 1 = size(cuts))"""
    chunks_df = with_computed(
        texts_df, digest="sha2(text, 256)", cuts=split_expr
    ).selectExpr(
        "doc_id", "digest", f"inline(transform(cuts, (own, i) -> {chunk_expr}))"
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(
        *aliased_columns(repeats="count(*)")
    )


@releasing
def _encode_texts(
    ranks: Ranks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splitter = PreTokenizer()
    encoder = PieceEncoder(ranks)
    for block in iter_text_blocks(batches):
        pieces = splitter.split(block["text"])
        ids, offsets = encoder.encode_block(pieces.values)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "ids": build_list_array(ids, np.diff(offsets[pieces.firsts])),
            }
        )


@releasing
def _encode_chunks(
    ranks: Ranks, chunk_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode_chunk = functools.partial(
        _encode_between_boundaries, PreTokenizer(), PieceEncoder(ranks), chunk_chars
    )
    for block in iter_text_blocks(batches):
        chunks = block.select(["offset", "text", "is_last"]).to_pylist()
        parts = pa.array([encode_chunk(**chunk) for chunk in chunks], _PART_TYPE)
        yield block.select(["doc_id", "digest", "repeats"]).append_column("part", parts)


def _encode_between_boundaries(
    splitter: PreTokenizer,
    encoder: PieceEncoder,
    chunk_chars: int,
    offset: int,
    text: str,
    is_last: bool,
) -> dict:
    """Encode from this chunk's first stable boundary to the next chunk's, or to its last reliable one if earlier.

    ``lead`` and ``trail`` hold the unencoded text before ``start`` and after ``stop``.
    """
    pieces, boundaries, _ = splitter.split(pa.array([text], pa.string()))
    start_idx = boundaries.searchsorted(SETTLING if offset else 0)
    stop_idx = len(pieces)
    if not is_last:
        last_reliable_idx = boundaries.searchsorted(len(text) - LOOKAHEAD, "right") - 1
        stop_idx = min(
            boundaries.searchsorted(chunk_chars + SETTLING), last_reliable_idx
        )
    if start_idx >= stop_idx:
        return {
            "offset": offset,
            "lead": text,
            "start": offset,
            "ids": b"",
            "stop": offset,
            "trail": "",
        }
    return {
        "offset": offset,
        "lead": text[: boundaries[start_idx] + LOOKAHEAD],
        "start": offset + boundaries[start_idx],
        "ids": encoder.encode_block(pieces[start_idx:stop_idx])[0].tobytes(),
        "stop": offset + boundaries[stop_idx],
        "trail": text[boundaries[stop_idx] :],
    }


@releasing
def _merge_encoded_chunks(
    ranks: Ranks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(ranks)
    for batch in batches:
        for i, repeats in enumerate(batch["repeats"].to_pylist()):
            ids = np.frombuffer(
                b"".join(_merge_parts(encoder, batch["parts"][i].as_py())), np.int32
            )
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"][i : i + 1],
                    "ids": build_list_array(ids, [len(ids)]),
                }
            )
            yield from itertools.repeat(encoded, repeats)


def _merge_parts(encoder: PieceEncoder, parts: list[dict]) -> Iterator[bytes]:
    """Yield a text's token ids in order. ``buffer`` holds the unencoded text from ``encoded_end`` to ``buffer_end``."""
    encoded_end, buffer_end, buffer = 0, 0, []
    for part in parts:
        buffer.append(part["lead"][buffer_end - part["offset"] :])
        buffer_end += len(buffer[-1])
        if part["ids"]:
            if gap := part["start"] - encoded_end:
                yield encoder.encode(
                    piece[0]
                    for piece in SPLIT_PATTERN.finditer("".join(buffer))
                    if piece.end() <= gap
                )
            yield part["ids"]
            encoded_end, buffer_end, buffer = (
                part["stop"],
                part["stop"] + len(part["trail"]),
                [part["trail"]],
            )
    yield encoder.encode(SPLIT_PATTERN.findall("".join(buffer)))
