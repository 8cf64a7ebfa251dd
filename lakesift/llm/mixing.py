"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the source's
cumulative size through that document, divided by the source's target. All queues are range-sorted by that time and
truncated at the total budget, so every prefix of the mix is also proportional. Running totals are computed per
range, so neither a large source nor a large number of sources is processed by a single task.

Sizes are word counts. A null source is treated as a separate source, and a null id as an ordinary id. Documents
without words are never selected. Rows with the same id, source and text are queued as one item and selected equally
often. The order depends only on row hashes, so it has no ties and is deterministic regardless of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, try_divide

from lakesift.functions.sql import literal, aliased_columns
from lakesift.operators.joins import join_summary
from lakesift.operators.running import with_exclusive_cumsum_by_range
from lakesift.storage.workspace import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Null-safe join key that sorts by code point with nulls last.
_SOURCE_KEY = "struct(source IS NULL AS unnamed, string(source) AS source) AS queue"
_DOCUMENT_KEY = (
    "struct(doc_id, xxhash64(string(source), string(text)) AS content_hash) AS item"
)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and budget for a mix.

    ``weights`` is either a DataFrame of ``source`` and ``weight`` or a sequence of numbers. In a DataFrame, duplicate
    sources are summed, and a missing, null or negative weight counts as zero. A sequence is assigned round-robin to
    the sorted sources. The budget is ``budget_share`` times the corpus size. No source is read more than
    ``max_epochs`` times; any shortfall is redistributed among the other sources by weight.
    """

    weights: DataFrame | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs a budget share of zero or more and at least one epoch"
            )


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``copies``.

    The total taken from a source differs from its target by less than the size of its largest document.
    """
    items_df, schedule_df = _build_schedule(docs_df, config)
    counts_df = items_df.join(schedule_df.groupBy("item").count(), "item", "left")
    exploded_df = counts_df.selectExpr(
        "*", "coalesce(count, 0) AS copies", "explode(sequence(1L, repeats))"
    )
    return exploded_df.selectExpr(
        "item.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the selected rows with all their columns, repeated once for each time they are selected.

    Adds ``mix_offset``, the number of words preceding the row in the mix, replacing any existing column with that
    name. Sort by it to get the interleaved order.
    """
    _, schedule_df = _build_schedule(docs_df, config)
    keyed_df = docs_df.drop("mix_offset").selectExpr("struct(*) AS row", _DOCUMENT_KEY)
    return keyed_df.join(schedule_df.hint("shuffle_hash"), "item").select(
        "row.*", "mix_offset"
    )


def _build_schedule(
    docs_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct items with their sizes and targets, and the ``mix_offset`` of each scheduled copy."""
    size_sql = f"bigint(regexp_count(coalesce(string(text), ''), {literal(WORD_PATTERN)})) AS size"
    sized_df = (
        docs_df.selectExpr(_DOCUMENT_KEY, _SOURCE_KEY, size_sql)
        .groupBy("item", "queue", "size")
        .agg(*aliased_columns(repeats="count(*)"))
    )
    items_df, metrics = materialize_with_metrics(
        sized_df.selectExpr("*", "size * repeats AS words"), words="sum(words)"
    )
    budget = config.budget_share * (metrics["words"] or 0)
    sources_df = materialize(
        items_df.groupBy("queue").agg(*aliased_columns(source_size="sum(words)"))
    )
    items_df = materialize(
        join_summary(
            items_df,
            _allocate_budget(_with_weights(sources_df, config.weights), budget, config),
            ["queue"],
        )
    )

    epoch_items_df = items_df.selectExpr(
        "*", f"explode(sequence(1, {config.max_epochs})) AS epoch"
    ).selectExpr(
        "queue",
        "words",
        "target",
        f"struct(epoch, xxhash64({config.seed}, epoch, item) AS draw, item) AS turn",
    )
    queued_df = with_exclusive_cumsum_by_range(
        epoch_items_df.where("words > 0"),
        "words",
        name="served",
        group="queue",
        order="turn",
    )
    finish_times_df = queued_df.where("served < target").selectExpr(
        "words", "struct((served + words) / target AS finish_time, turn) AS place"
    )
    offsets_df = _running_total(
        materialize(finish_times_df), "words", name="mix_offset", order="place"
    )
    return items_df, offsets_df.where(expr("mix_offset + words") <= budget).select(
        "place.turn.item", "mix_offset"
    )


def _with_weights(
    sources_df: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = (
            weights.selectExpr(_SOURCE_KEY, "weight")
            .groupBy("queue")
            .agg(*aliased_columns(weight="sum(double(weight))"))
        )
        return sources_df.join(weights_df, "queue", "left").withColumn(
            "weight", expr("greatest(weight, 0D)")
        )
    ranked_df = _running_total(sources_df, "1", name="rank", order="queue")
    weight_array = lit([max(float(weight), 0.0) for weight in weights])
    return ranked_df.withColumn(
        "weight", weight_array[(col("rank") % len(weights)).cast("int")]
    ).drop("rank")


def _allocate_budget(
    sources_df: DataFrame, budget: float, config: MixConfig
) -> DataFrame:
    """Allocate the budget by weight, capped at each source's supply (water-filling).

    Sources are exhausted in order of supply per unit of weight. For each source, assuming all earlier ones are
    exhausted gives a candidate fill level (words per unit of weight) for the rest. The largest is the true level.
    """
    supply_df = sources_df.selectExpr(
        "*", f"IF(weight > 0, source_size * {config.max_epochs}, 0) AS supply"
    )
    ranked_df = materialize(
        supply_df.selectExpr(
            "*", "struct(try_divide(supply, weight) AS lasts, queue) AS runs_dry"
        )
    )
    ranked_df = _running_total(
        ranked_df, "supply", name="supply_before", order="runs_dry"
    )
    ranked_df = _running_total(
        materialize(ranked_df), "weight", name="weight_before", order="runs_dry"
    )
    ranked_df, metrics = materialize_with_metrics(ranked_df, weight="sum(weight)")
    candidate_level = try_divide(
        budget - col("supply_before"), (metrics["weight"] or 0.0) - col("weight_before")
    )
    fill_level = (
        ranked_df.where("weight > 0").agg(F.max(candidate_level)).first()[0] or 0.0
    )
    return ranked_df.select(
        "queue",
        "source_size",
        least("supply", col("weight") * fill_level).alias("target"),
    )


def _running_total(df: DataFrame, value: str, *, name: str, order: str) -> DataFrame:
    single_group_df = df.withColumn("everything", lit(0))
    return with_exclusive_cumsum_by_range(
        single_group_df, value, name=name, group="everything", order=order
    ).drop("everything")
