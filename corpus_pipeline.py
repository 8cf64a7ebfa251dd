"""From raw documents to token ids: identify languages, remove copies and near copies, mix the sources, encode.

Each stage takes the Spark session, the previous stage's output and the input table directory, and its result is
checkpointed before the next stage reads it. All stages except the last return only the document columns.
Every stage handles nulls in any column, texts of any length and duplicate rows. Empty input gives empty output.

Submit this file with an input and an output directory. Rerun the same command to resume an interrupted run.
"""

import argparse
import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakesift.llm import bpe
from lakesift.llm.exact_dedup import drop_exact_duplicates
from lakesift.llm.jaccard.join import JaccardJoin
from lakesift.llm.language import filter_by_language_score, train_language_model
from lakesift.llm.mixing import mix
from lakesift.llm.queries import STANDARD_MIX
from lakesift.llm.vocabulary import load_ranks
from lakesift.queries.inputs import table
from lakesift.sinks.reports import Reports
from lakesift.storage import locations
from lakesift.storage.journal import Journal
from lakesift.storage.workspace import new_scratch_location, short_lived_scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Well below 0.5, so that documents mixing two known languages pass the filter.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled documents, then drop documents with no letters or recognisable language.

    A null label does not exclude a document. If all labels are null, only texts without letters are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are never clustered."""
    return JaccardJoin(docs.select(DOCUMENT_COLUMNS)).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard mix, which excludes texts without words. Null counts as a source."""
    return mix(docs.select(DOCUMENT_COLUMNS), STANDARD_MIX).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, ``n_tokens`` and a hash of the decoded text. Null text is treated as empty."""
    encoded_df = bpe.encode(docs, load_ranks(), round_trip=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    *_, encoded_df = run_with_checkpoints(
        spark, sf_dir, new_scratch_location(spark, "corpus")
    ).values()
    return encoded_df


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Checkpoint each stage's result to ``<output>/<stage>`` and return the results keyed by stage name.

    Stages completed by a previous attempt are skipped, so an output directory created for a different input is
    rejected. A stage's scratch tables are released as soon as its result is written.
    """
    output = locations.qualify_location(spark, output)
    _claim_output_dir(output, locations.qualify_location(spark, sf_dir))
    journal = Journal(spark, locations.join_path(output, "journal"))
    results = {}

    def write_stage(stage: Callable, docs: DataFrame, stage_dir: str) -> None:
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)

    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = locations.join_path(output, name)
        journal.publish(name, {stage_dir: functools.partial(write_stage, stage, docs)})
        docs = results[name] = spark.read.parquet(locations.escape_glob(stage_dir))
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the results of the stages")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("lakesift corpus pipeline").getOrCreate()
    results = run_with_checkpoints(spark, args.tables, args.output)
    Reports(rows={name: result.count() for name, result in results.items()}).print()


def _claim_output_dir(output: str, tables: str) -> None:
    marker_path = locations.join_path(output, "input.txt")
    if not locations.exists(marker_path):
        locations.write_text_atomic(marker_path, tables)
    if (recorded_input := locations.read_text(marker_path)) != tables:
        raise FileExistsError(f"{output} holds a run over {recorded_input}")


if __name__ == "__main__":
    main()
