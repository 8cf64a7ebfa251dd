"""Test the corpus pipeline on data with injected duplicates and edge-case rows."""

import collections
import hashlib
import json
import random

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from lakesift.storage.workspace import materialize
from tests.helpers import sort_rows, rows
from tests.llm.corpora import make_documents_df, generate_prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(21)
    clean_rows = [
        (doc_id, generate_prose(rng, 80, lang), lang, f"s{doc_id % 3}", 0)
        for doc_id, lang in enumerate(["en", "de"] * 15)
    ]
    injected_rows = [
        (100, clean_rows[0][1], "en", "s0", 0),
        (101, clean_rows[1][1] + " und", "de", "s1", 0),
        (102, None, "en", "s0", None),
        (103, "12 34", None, None, 5),
        (104, generate_prose(rng, 12_000), None, None, None),
        (None, generate_prose(rng, 80), "en", "s0", 0),
    ]
    return [*clean_rows, clean_rows[2], *injected_rows]


def test_each_stage_processes_previous_stage_output(spark, corpus, tokenize):
    docs_df, id_counts_by_stage = make_documents_df(spark, corpus, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert set(map(tuple, docs_df.collect())) <= set(corpus)
        id_counts_by_stage[name] = collections.Counter(
            row.doc_id for row in docs_df.collect()
        )

    assert collections.Counter(row[0] for row in corpus) - id_counts_by_stage[
        "language_id"
    ] == {102: 1, 103: 1}
    assert id_counts_by_stage["language_id"] - id_counts_by_stage["exact_dedup"] == {
        0: 1,
        2: 1,
    }
    assert id_counts_by_stage["exact_dedup"] - id_counts_by_stage["jaccard_join"] == {
        101: 1
    }
    assert (
        id_counts_by_stage["source_mix"].keys()
        <= id_counts_by_stage["jaccard_join"].keys()
    )
    assert max(id_counts_by_stage["source_mix"].values()) == 2

    texts = rows(docs_df, "doc_id", "text")
    expected = [
        (doc_id, tokenize(text), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in texts
    ]
    assert rows(
        corpus_pipeline.encode_tokens(spark, docs_df, ""),
        "doc_id",
        "ids",
        "decoded_sha256",
    ) == sort_rows(expected)


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    make_documents_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_from_last_checkpoint(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    make_documents_df(spark, corpus, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = [str(tmp_path), str(tmp_path / "run [1]")]
    started_stages = []

    def drop_null_text(_, docs_df, __):
        started_stages.append("with_text")
        return materialize(docs_df.where("text IS NOT NULL"))

    def filter_german(_, docs_df, __):
        started_stages.append("german")
        return docs_df.where(
            "lang = 'de'"
            if started_stages.count("german") > 1
            else "isnull(raise_error(lang))"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("with_text", drop_null_text), ("german", filter_german)],
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.main(argv)
    assert not (tmp_path / "run [1]/german").exists()

    capsys.readouterr()
    corpus_pipeline.main(argv)
    assert started_stages == ["with_text", "german", "german"]
    assert json.loads(capsys.readouterr().out) == {
        "report": "rows",
        "with_text": len(corpus) - 1,
        "german": 16,
    }
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path / "other tables"), argv[1]
        )
