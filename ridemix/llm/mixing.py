"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target word count divided by its actual word count. Each document
is emitted ``floor(rate)`` times, plus once more with probability equal to the fractional part.
Sampling uses a hash of the document, so it is deterministic across reruns and task retries. Only
built-in Spark functions are used and the source table stays distributed, so it scales to
high-cardinality sources such as every host in a web crawl.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from ridemix.llm.expressions import WORD_PATTERN, row_struct, text_or_empty
from ridemix.llm.staging import stage
from ridemix.operators.joins import LookupTable
from ridemix.sources.storage import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    Attributes:
        weights: Either a mapping from source to weight, where unlisted sources get 0, or a sequence
            of weights assigned round-robin to sources in code point order, nulls last.
        budget: Target word count of the mix, as a multiple of the corpus word count.
        max_repeats: Cap on each source's target, as a multiple of its size. The excess is
            redistributed to the other sources.
        seed: Seed for sampling the documents that get an extra copy.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each
    input row.

    Null and empty texts have size 0, and a source with no words gets no copies. A null source is
    treated like any other. Long texts are not truncated. Rows with the same id (including null)
    and text are counted separately but share a random draw. Other columns are ignored. Empty input
    produces an empty result.
    """
    doc_sizes = stage(
        docs.select("doc_id", "source", _word_count(), _uniform_hash(config)),
        "document-sizes",
    )
    with_targets = _compute_source_targets(doc_sizes, config).join(doc_sizes)
    return with_targets.select(
        "doc_id", "source", "size", "source_size", "target", _num_copies()
    )


def mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample rows according to :func:`plan_mix`, preserving all columns regardless of name."""
    packed_docs = docs.select(
        row_struct(docs.columns).alias("document"), "source", _uniform_hash(config)
    )
    return (
        _compute_source_targets(docs.select("source", _word_count()), config)
        .join(packed_docs)
        .select("document", explode(array_repeat(lit(0), _num_copies())))
        .select("document.*")
    )


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")


def _uniform_hash(config: MixConfig) -> Column:
    """Map the top 53 bits of the document's hash to a uniform value in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 11)
    return (bits / float(1 << 53)).alias("draw")


def _num_copies() -> Column:
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    return (
        (floor(rate) + (col("draw") < rate % 1).cast("int")).cast("int").alias("copies")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> LookupTable:
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    assign_weights = (
        _assign_named_weights
        if isinstance(config.weights, Mapping)
        else _assign_cyclic_weights
    )
    max_words = col("source_size") * float(config.max_repeats)
    weighted = materialize(
        assign_weights(sources, config.weights).withColumn("ceiling", max_words)
    )
    target = least(
        "ceiling", col("weight") * _solve_words_per_weight(weighted, config.budget)
    )
    return LookupTable(
        weighted.select("source", "source_size", target.alias("target")), ["source"]
    )


def _assign_named_weights(
    sources: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    rows = [(source, float(weight)) for source, weight in weights.items()]
    source_weights = sources.sparkSession.createDataFrame(
        rows, "source string, weight double"
    )
    return (
        LookupTable(source_weights, ["source"])
        .join(sources, "left")
        .fillna({"weight": 0.0})
    )


def _assign_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sorted sources.

    Sources are ranked within range partitions, so only partition sizes are collected to the driver.
    """
    order = asc_nulls_last("source")
    partitioned = materialize(
        sources.repartitionByRange(order).withColumn("slice", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    cycle_offset = lit([offset % len(cycle) for offset in offsets])[col("slice")]
    index = (
        cycle_offset + row_number().over(Window.partitionBy("slice").orderBy(order)) - 1
    )
    return partitioned.withColumn(
        "weight", lit(list(map(float, cycle)))[index % len(cycle)]
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit weight by water-filling, redistributing capped sources' excess."""
    words_per_weight = 0.0
    while True:
        is_capped = col("ceiling") <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("ceiling")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (budget * total_words - capped_words) / uncapped_weight
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
