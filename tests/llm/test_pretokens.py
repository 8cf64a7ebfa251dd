"""Test the batch pre-tokenizer against the split regex, and against tiktoken on every Unicode character."""

import itertools
import random
import sys

import pyarrow as pa
import pytest

from lakesift.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from lakesift.llm.vocabulary import PieceEncoder
from tests.llm.corpora import generate_edge_case_text


def pretokenize_batch(texts):
    pretokens = PreTokenizer().split(
        pa.array(["not in the slice", *texts], pa.string())[1:]
    )
    values = pretokens.values.to_pylist()
    assert pretokens.bounds.tolist() == [0, *itertools.accumulate(map(len, values))]
    return [values[start:stop] for start, stop in itertools.pairwise(pretokens.firsts)]


def test_split_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("'ls7 \n\u2003🚧", repeat=length)
    ]
    random.Random(3).shuffle(texts)
    assert pretokenize_batch(texts) == list(map(SPLIT_PATTERN.findall, texts))


def test_split_matches_regex_on_edge_case_texts():
    rng = random.Random(4)
    texts = [generate_edge_case_text(rng, rng.randrange(60)) for _ in range(2000)]
    assert pretokenize_batch(texts) == list(map(SPLIT_PATTERN.findall, texts))


@pytest.mark.parametrize(
    "texts", [[], [""], ["", ""], ["a"], ["we'", "ll"], ["a  ", "", "b"]]
)
def test_pretokens_do_not_cross_text_boundaries(texts):
    assert pretokenize_batch(texts) == list(map(SPLIT_PATTERN.findall, texts))


@pytest.mark.parametrize(
    "texts",
    [[""], ["\0"], ["a" * 300], ["a\0\0b !\0", "", "b" * 300 + " b", "<|endoftext|>"]],
)
def test_individually_encoded_pretokens_preserve_order(ranks, tokenize, texts):
    pretokens = PreTokenizer().split(pa.array(texts))
    ids, offsets = PieceEncoder(ranks).encode_block(pretokens.values)
    ids_by_text = [
        ids[start:stop].tolist()
        for start, stop in itertools.pairwise(offsets[pretokens.firsts])
    ]
    assert ids_by_text == list(map(tokenize, texts))


def test_token_ids_match_tiktoken_for_every_character(ranks, tokenize):
    # A contraction is a single token after a letter or number, but is split after a symbol.
    code_points = itertools.chain(range(0xD800), range(0xE000, sys.maxunicode + 1))
    pretokenizer = PreTokenizer()
    encoder = PieceEncoder(ranks)
    for batch in itertools.batched(code_points, 1 << 15):
        text = "".join(f"{chr(code_point)}'s" for code_point in batch)
        ids, _ = encoder.encode_block(pretokenizer.split(pa.array([text])).values)
        assert ids.tolist() == tokenize(text)
