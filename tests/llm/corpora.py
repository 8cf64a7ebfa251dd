"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
import re
import string

import duckdb
import tiktoken

from lakesift.queries.statements import duckdb_sql
from lakesift.storage.workspace import create_small_dataframe
from tests.helpers import assert_same_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "content",
        "length",
        "count",
        "size",
        "digest",
        "text_hash",
        "row_key",
        "contested",
        "filter_bits",
    ),
    *(
        "item",
        "queue",
        "words",
        "repeats",
        "offset",
        "cuts",
        "score",
        "span",
        "found",
        "has_digit",
        "i",
        "a.b",
    ),
)

# The pre-tokenization pattern that matches the BPE rank files.
_REFERENCE_PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "en": "th er ing wh ou ed sh ly the and",
    "de": "sch ung keit ei ch ver ü ß tz der",
    "es": "ción ado ue os ñ ez mente ja el que",
}


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    extra_columns = (f"'x' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_edge_case_text(rng: random.Random, num_fragments: int) -> str:
    """Generate a random mix of contractions, whitespace runs, digits and characters of every UTF-8 byte length."""
    fragments = [
        "'",
        "s",
        "ll",
        "'re",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        " ",
        "a",
        "word",
        "é",
        "7",
        "!",
        "🚧",
        "語",
    ]
    return "".join(
        rng.choice(fragments) * rng.choice([1, 1, 1, 1, 1, 2, 19])
        for _ in range(num_fragments)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def shingles_of(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def build_reference_tokenizer(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "whole",
        pat_str=_REFERENCE_PRETOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def assert_query_matches_sql(spark, query, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(duckdb_sql(query))
    actual_df = query(spark, data_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_no_python_udfs(plan: str) -> None:
    assert not re.search("Python|Pandas|Arrow", plan)
