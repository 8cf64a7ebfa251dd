"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query takes a Spark session and the data directory, and applies one operator to the full ``documents`` table.
Where the result can be expressed in SQL, a ``.sql`` file of the same name provides an independent DuckDB reference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, sha2, size

from lakesift.llm import bpe
from lakesift.llm.exact_dedup import find_exact_duplicates
from lakesift.llm.jaccard.join import JaccardJoin
from lakesift.llm.language import identify_languages, train_language_model
from lakesift.llm.mixing import MixConfig, plan_mix
from lakesift.llm.vocabulary import load_ranks
from lakesift.queries.inputs import table

STANDARD_MIX = MixConfig(weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return plan_mix(table(spark, data_dir, "documents"), STANDARD_MIX)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the 20% of documents marked ``held_out``."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 5 <=> 0")
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the document retained from that group, and a hash of the text."""
    digest = expr("sha2(coalesce(string(text), ''), 256)")
    docs = table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, carry=["text_sha256"])


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and its connected component of near-duplicates."""
    return JaccardJoin(table(spark, data_dir, "documents")).components()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded bytes."""
    return bpe.encode(
        table(spark, data_dir, "documents"), load_ranks(), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
