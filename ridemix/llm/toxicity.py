"""Deobfuscate texts and score them for toxicity.

A deobfuscated text is represented by binary features (``cues``): one for each word or stem it
contains, and another for each that it uses frequently. Spark counts the features of the labelled
examples and selects those significantly associated with toxic labels. Selection then repeats on the
examples that no selected feature covers yet, which surfaces insults in rare languages.

A logistic regression learns the feature weights. Insults tend to co-occur and would split their
weight, so a text's maximum feature precision is also used as an input. A single insult therefore
counts in a text of any length, while a stem that also has benign uses counts only when frequent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, log, when, xxhash64

from ridemix.llm.deobfuscation import (
    BLOCK_BYTES,
    TEXT_DELIMITER,
    Deobfuscator,
    join_lowercase_texts,
    train_character_model,
)
from ridemix.llm.expressions import text_or_empty
from ridemix.llm.staging import stage
from ridemix.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    list_array,
    map_batches,
    mix_hash64,
)
from ridemix.operators.joins import LookupTable
from ridemix.operators.tally import sum_columns
from ridemix.sources.storage import materialize_with_metrics

_STEM_BYTES = range(4, 9)
_LETTER_TABLE = bytes(
    97 <= byte <= 122 or 128 <= byte < TEXT_DELIMITER for byte in range(256)
)

# A term is frequent in a text if it occurs at least twice, and at least once per this many words.
_DWELLING_WORDS = 128

# Low bits of a feature hash reserved for the index of its text within a block.
_TEXT_BITS = 16
_L2_PENALTY = 0.3

# An example is covered if it has a selected feature with at least this precision.
_MIN_EXPLAINING_PRECISION = 0.5

# Per-feature total and toxic counts, over all examples and over uncovered ("open") examples.
_COUNT_COLUMNS = ("examples", "toxic", "open_examples", "open_toxic")
_ALL_EXAMPLES_KEY = -1


class Lexicon:
    """Sorted features, each with its precision: the fraction of its examples that are toxic."""

    def __init__(self, precisions: Mapping[int, float]) -> None:
        self.cues = np.array(sorted(precisions), np.int64)
        self.precisions = np.array(
            [precisions[feature] for feature in self.cues.tolist()]
        )

    def find(
        self, text_indices: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and lexicon indices of (text, feature) pairs with a known feature."""
        feature_indices = np.searchsorted(self.cues, features)
        in_lexicon = np.append(self.cues, -1)[feature_indices] == features
        return text_indices[in_lexicon], feature_indices[in_lexicon]

    def strongest(
        self, text_indices: np.ndarray, feature_indices: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Return the maximum feature precision for each text, or 0 if it has no matches."""
        max_precisions = np.zeros(num_texts)
        np.maximum.at(max_precisions, text_indices, self.precisions[feature_indices])
        return max_precisions


@dataclass(frozen=True)
class ToxicityModel:
    """A character model of the corpus and a logistic regression over lexicon features."""

    character_costs: np.ndarray
    lexicon: Lexicon
    cue_weights: np.ndarray
    strongest_weight: float
    intercept: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a character model on every ``text`` and a classifier on the labelled documents.

    Labels with a null ``doc_id`` or ``toxic`` value are dropped. Identical texts are deduplicated
    into one example, which is toxic if more than half of their labels are. With no examples, every
    text scores 0.1.

    Args:
        max_examples: Maximum number of labelled rows to use, sampled by a hash of their ids.
    """
    costs = train_character_model(docs)
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_examples)
    )
    deduplicated = (
        LookupTable(sampled_labels, ["doc_id"])
        .join(docs.select("doc_id", text_or_empty().alias("text")))
        .groupBy("text")
        .agg((avg(col("toxic").cast("int")) > 0.5).alias("toxic"))
    )
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(costs)
    deobfuscated = map_batches(
        deduplicated,
        _deobfuscate_batches,
        "text string, toxic boolean",
        costs=broadcast_costs,
    )
    examples = stage(deobfuscated, "toxicity-examples")
    lexicon = _learn_lexicon(examples)
    grouped_examples = (
        map_batches(
            examples,
            _featurize_examples,
            "cues array<long>, toxic boolean",
            lexicon=lexicon,
        )
        .groupBy("cues")
        .agg(count_if("toxic"), count("*"))
        .collect()
    )
    *weights, max_precision_weight, intercept = _fit_logistic_regression(
        sorted(grouped_examples), lexicon.precisions
    )
    return ToxicityModel(
        costs, lexicon, np.array(weights), max_precision_weight, intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, with_text: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` of the full text for each row.

    If ``with_text`` is set, the deobfuscated text is included as ``restored``.

    Scores range from 0 to 1 and depend only on the text, so duplicate texts score the same. A null
    or empty text scores like any text with no lexicon features. Ids may be null or duplicated, and
    other columns are ignored. Empty input produces an empty result.
    """
    return map_batches(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        _score_batches,
        "doc_id long, score double" + ", restored string" * with_text,
        model=docs.sparkSession.sparkContext.broadcast(model),
        with_text=with_text,
    )


def _extract_features(joined_texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature hash) pairs of joined texts as parallel arrays."""
    is_letter = np.frombuffer(joined_texts.translate(_LETTER_TABLE), bool)
    starts, ends = (np.flatnonzero(np.diff(is_letter)) + 1).reshape(-1, 2).T
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(joined_texts, np.uint8) == TEXT_DELIMITER
    )
    word_counts = np.diff(np.searchsorted(starts, delimiter_offsets))
    word_to_text = np.repeat(np.arange(len(word_counts), dtype=np.uint64), word_counts)
    lengths = (ends - starts).astype(np.uint64)

    byte_windows = np.ndarray(
        len(joined_texts), "<u8", joined_texts + bytes(7), strides=(1,)
    )
    prefixes = byte_windows[starts]
    suffixes = np.where(lengths > 8, byte_windows[np.maximum(ends - 8, 0)], 0)
    terms = [
        (
            (prefixes << 64 - 8 * np.minimum(lengths, 8))
            + mix_hash64(suffixes + lengths),
            word_to_text,
        )
    ]
    for stem_length in _STEM_BYTES:
        is_long_enough = lengths >= stem_length
        terms.append(
            (
                prefixes[is_long_enough] << 64 - 8 * stem_length,
                word_to_text[is_long_enough],
            )
        )
    packed_keys = np.concatenate(
        [mix_hash64(term) << _TEXT_BITS | text_index for term, text_index in terms]
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    text_indices = (packed_keys % (1 << _TEXT_BITS)).astype(np.int64)
    features = (packed_keys >> _TEXT_BITS).astype(np.int64) << 1
    is_frequent = (counts > 1) & (counts * _DWELLING_WORDS >= word_counts[text_indices])
    return np.concatenate([text_indices, text_indices[is_frequent]]), np.concatenate(
        [features, features[is_frequent] + 1]
    )


def _split_texts(joined_texts: bytes) -> pa.Array:
    return pa.array(joined_texts.split(bytes([TEXT_DELIMITER]))[1:-1], pa.string())


def _deobfuscate_batches(batches: Batches, costs: Broadcast) -> Batches:
    deobfuscator = Deobfuscator(costs.value)
    for examples in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        texts = _split_texts(
            deobfuscator.restore(join_lowercase_texts(examples["text"]))
        )
        yield pa.record_batch({"text": texts, "toxic": examples["toxic"].to_numpy()})


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Iteratively add features that are significant among uncovered examples until none remain."""
    precisions: dict[int, float] = {}
    while new_precisions := _select_significant_features(examples, Lexicon(precisions)):
        precisions |= new_precisions
    return Lexicon(precisions)


def _count_features(batches: Batches, lexicon: Lexicon) -> Batches:
    """Count examples per feature not yet in the lexicon, with totals under a sentinel key."""
    for examples in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        text_indices, features = _extract_features(
            join_lowercase_texts(examples["text"])
        )
        max_precisions = lexicon.strongest(
            *lexicon.find(text_indices, features), len(examples)
        )
        is_uncovered = max_precisions < _MIN_EXPLAINING_PRECISION
        is_toxic = examples["toxic"].to_numpy()
        features, inverse_indices = np.unique(features, return_inverse=True)
        is_new = ~np.isin(features, lexicon.cues, assume_unique=True)
        columns = {"cue": np.append(features[is_new], _ALL_EXAMPLES_KEY)}
        masks = (
            np.ones_like(is_uncovered),
            is_toxic,
            is_uncovered,
            is_uncovered & is_toxic,
        )
        for name, mask in zip(_COUNT_COLUMNS, masks):
            counts = np.bincount(
                inverse_indices[mask[text_indices]], minlength=len(features)
            )
            columns[name] = np.append(counts[is_new], mask.sum())
        yield pa.record_batch(columns)


def _select_significant_features(
    examples: DataFrame, lexicon: Lexicon
) -> dict[int, float]:
    """Select new toxicity features using a likelihood-ratio test on the uncovered examples.

    Returns each feature's precision, smoothed with two non-toxic pseudo-examples so that a rare
    feature never reaches a precision of 1.
    """
    schema = ", ".join(f"{name} long" for name in ("cue", *_COUNT_COLUMNS))
    is_total = col("cue") == _ALL_EXAMPLES_KEY
    counts, totals = materialize_with_metrics(
        map_batches(examples, _count_features, schema, lexicon=lexicon)
        .groupBy("cue")
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .filter("open_toxic > 0"),
        toxic=F.max(when(is_total, col("open_toxic"))),
        examples=F.max(when(is_total, col("open_examples"))),
    )
    total_toxic = totals["toxic"]
    total_examples = totals["examples"]
    if not total_toxic:
        return {}

    def log_likelihood(num_toxic: Column, num_examples: Column) -> Column:
        terms = (
            when(n > 0, n * log(n / num_examples))
            for n in (num_toxic, num_examples - num_toxic)
        )
        return sum(term.otherwise(0.0) for term in terms)

    num_toxic = col("open_toxic")
    num_examples = col("open_examples")
    split_log_likelihood = log_likelihood(num_toxic, num_examples) + log_likelihood(
        total_toxic - num_toxic, total_examples - num_examples
    )
    gain = split_log_likelihood - log_likelihood(lit(total_toxic), lit(total_examples))
    significant_features = (
        counts.filter(num_toxic * total_examples > num_examples * total_toxic)
        .filter(gain > 1.5 * math.log(total_examples + 1))
        .select("cue", col("toxic") / (col("examples") + 2))
    )
    return dict(significant_features.collect())


def _featurize_examples(batches: Batches, lexicon: Lexicon) -> Batches:
    for examples in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        text_indices, feature_indices = lexicon.find(
            *_extract_features(join_lowercase_texts(examples["text"]))
        )
        lengths = np.bincount(text_indices, minlength=len(examples))
        feature_lists = list_array(
            feature_indices[np.lexsort([feature_indices, text_indices])], lengths
        )
        yield pa.record_batch(
            {"cues": feature_lists, "toxic": examples["toxic"].to_numpy()}
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    grouped_examples: list[tuple[list[int], int, int]], precisions: np.ndarray
) -> list[float]:
    """Fit an L2-regularized logistic regression using damped Newton steps.

    Returns the feature weights, the maximum-precision weight and the intercept. Each entry of
    ``grouped_examples`` holds a feature set with its toxic and total example counts. Only the
    feature weights are regularized. Two pseudo-examples keep the other weights finite: one with no
    features and a soft label of 0.1, and one with only a maximum precision of 1 and a soft label of
    0.9.

    Features are stored sparsely, so a large lexicon does not require a large design matrix.
    """
    feature_sets, toxic_counts, total_counts = zip(
        *grouped_examples, ([], 0.1, 1), ([], 0.9, 1)
    )
    toxic_counts, total_counts = np.array(toxic_counts), np.array(total_counts)
    penalty = np.append(np.full(len(precisions), _L2_PENALTY), [0, 0])
    row_indices = np.repeat(np.arange(len(feature_sets)), list(map(len, feature_sets)))
    feature_indices = np.fromiter(
        (index for feature_set in feature_sets for index in feature_set), np.int64
    )
    max_precisions = np.array(
        [precisions[feature_set].max(initial=0) for feature_set in feature_sets]
    )
    max_precisions[-1] = 1

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_indices, weights[feature_indices], len(feature_sets))
            + weights[-2] * max_precisions
            + weights[-1]
        )

    def transpose_matvec(values: np.ndarray) -> np.ndarray:
        feature_sums = np.bincount(
            feature_indices, values[row_indices], len(precisions)
        )
        return np.append(feature_sums, [values @ max_precisions, values.sum()])

    def hessian_matvec(variances: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return (
            transpose_matvec(variances * compute_logits(direction))
            + penalty * direction
        )

    def compute_loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (
            total_counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(len(penalty))
    while True:
        probs = _sigmoid(compute_logits(weights))
        gradient = (
            transpose_matvec(total_counts * probs - toxic_counts) + penalty * weights
        )
        step = _solve_conjugate_gradient(
            partial(hessian_matvec, total_counts * probs * (1 - probs)), gradient
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if gradient @ step < 1e-9:
            return weights.tolist()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` by the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    error = initial_error = rhs @ rhs
    while error > 1e-16 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ residual, error
        direction = residual + error / prev_error * direction
    return solution


def _score_batches(batches: Batches, model: Broadcast, with_text: bool) -> Batches:
    trained_model: ToxicityModel = model.value
    deobfuscator = Deobfuscator(trained_model.character_costs)
    for docs in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        deobfuscated = deobfuscator.restore(join_lowercase_texts(docs["text"]))
        text_indices, feature_indices = trained_model.lexicon.find(
            *_extract_features(deobfuscated)
        )
        logits = (
            np.bincount(
                text_indices, trained_model.cue_weights[feature_indices], len(docs)
            )
            + trained_model.strongest_weight
            * trained_model.lexicon.strongest(text_indices, feature_indices, len(docs))
            + trained_model.intercept
        )
        columns = {"doc_id": docs["doc_id"].combine_chunks(), "score": _sigmoid(logits)}
        if with_text:
            columns["restored"] = _split_texts(deobfuscated)
        yield pa.record_batch(columns)
