"""Tests that chunked BPE encoding matches tiktoken on full texts and that decoding round-trips exactly."""

import hashlib
import random

import pytest

from lakesift.llm import bpe, queries
from lakesift.llm.vocabulary import merge_by_rank
from lakesift.queries.inputs import table
from lakesift.storage.workspace import create_small_dataframe
from tests.helpers import sort_rows, rows
from tests.llm.corpora import generate_edge_case_text, make_documents_df, generate_prose


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(6, 6), (11, 7), (64, 32)])
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, ranks, tokenize, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    documents = [
        (doc_id, generate_edge_case_text(rng, rng.randrange(80)))
        for doc_id in range(400)
    ]
    documents += [
        documents[7],
        (7, "one id, another text " * 9),
        (None, "no id " * 30),
        (400, None),
        (401, "<|endoftext|>"),
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, documents),
        ranks,
        chunk_chars=chunk_chars,
        overlap_chars=overlap_chars,
    )
    assert rows(encoded_df) == sort_rows(
        (doc_id, tokenize(text or "")) for doc_id, text in documents
    )


def test_long_texts_and_pretokens_round_trip(spark, ranks, tokenize):
    texts = [
        generate_prose(random.Random(8), 200_000),
        "ab" * 60_000,
        "a🚧" * 40_000,
        "x" + " " * 70_000 + "y",
    ]
    encoded_df = bpe.encode(make_documents_df(spark, list(enumerate(texts))), ranks)
    actual = sorted(
        encoded_df.withColumn("decoded", bpe.decode("ids", ranks)).collect()
    )
    assert [
        row.ids == tokenize(text) and row.decoded == text.encode()
        for row, text in zip(actual, texts)
    ] == [True] * 4


def test_round_trip_decodes_single_and_multi_chunk_texts(spark, ranks, tokenize):
    documents = [
        (1, None),
        (2, ""),
        (3, "it's short"),
        *[(4, "long enough for seams 🚧 " * 9)] * 2,
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, documents),
        ranks,
        round_trip=True,
        chunk_chars=32,
        overlap_chars=8,
    )
    assert rows(encoded_df) == sort_rows(
        (doc_id, tokenize(text or ""), (text or "").encode())
        for doc_id, text in documents
    )


def test_merge_by_rank_matches_tiktoken(ranks, tokenize):
    rng = random.Random(9)
    for _ in range(300):
        pretoken = "".join(
            rng.choices(["a", "a", "e", "th", "ing", "é"], k=rng.randint(1, 60))
        )
        assert merge_by_rank(pretoken.encode(), ranks) == tokenize(pretoken)


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, ranks):
    id_lists = [[ranks[b"\xf0"], ranks[b"a"]], [], None, [5, None], [-1], [10**6]]
    df = create_small_dataframe(
        spark, list(enumerate(id_lists)), "place int, ids array<int>"
    )
    actual = sorted(df.select("place", bpe.decode("ids", ranks)).collect())
    assert [decoded for _, decoded in actual] == [b"\xf0a", b"", None, None, None, None]


def test_empty_input(spark, ranks):
    assert bpe.encode(make_documents_df(spark, []), ranks).isEmpty()


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample_tables, tokenize):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (row, tokenize(row.text))
        for row in table(spark, sample_tables, "documents").collect()
    )
    expected = [
        (
            row.doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(row.text),
        )
        for row, ids in encoded
    ]
    assert rows(queries.bpe_round_trip(spark, sample_tables)) == sort_rows(expected)
