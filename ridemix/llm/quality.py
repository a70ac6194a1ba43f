"""Rule-based quality filtering at the document and host level.

A host that mostly serves low-quality pages also serves some that no rule catches. Rule failures are
therefore counted per host, and each host's failure rate is shrunk towards the corpus rate using a
beta prior fitted to all hosts, so that a small host is not rejected over two bad pages. Only
built-in Spark functions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
)

from ridemix.llm.expressions import (
    WORD_PATTERN,
    let,
    extract_matches,
    row_struct,
    text_or_empty,
    total,
)
from ridemix.llm.staging import stage
from ridemix.operators.joins import LookupTable

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
WINDOW_WORDS = 5

# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 5.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Attributes:
        min_words: Base rule: minimum number of words in a document.
        max_repeat_percent: Base rule: maximum percentage of words in repeated word 5-grams.
        max_symbols_percent: Maximum number of ``#*$%&|<>`` characters per 100 words. A standalone
            symbol also counts as a word, so a menu such as ``a | b | c`` scores just under 50.
        max_dup_line_percent: Maximum percentage of lines that duplicate an earlier line.
        max_host_rate: A host is rejected only if its smoothed failure rate exceeds this value.
        min_host_excess: Margin by which a rejected host's rate must also exceed the corpus rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5
    min_host_excess: float = 0.05


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over failure rates, defined by its mean and effective sample size."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit a beta-binomial model to per-host ``docs`` and ``failures`` by the method of moments.

        The less overdispersion there is across hosts, the stronger the prior.
        """
        host_docs = col("docs").cast("double")
        host_failures = col("failures").cast("double")
        num_hosts, num_docs, num_failures, sum_sq_sizes, weighted_sq_rates = (
            host_stats.agg(
                count("*"),
                F.sum(host_docs),
                F.sum(host_failures),
                F.sum(host_docs**2),
                F.sum(host_failures**2 / host_docs),
            ).first()
        )
        if not num_hosts:
            return cls(0.0, _STRONGEST_PRIOR)
        mean = num_failures / num_docs
        variance = mean * (1 - mean)
        overdispersion = (
            weighted_sq_rates - num_docs * mean**2 - variance * (num_hosts - 1)
        )
        max_overdispersion = variance * (
            num_docs - sum_sq_sizes / num_docs - (num_hosts - 1)
        )
        if min(overdispersion, max_overdispersion) <= 1e-9:
            return cls(mean, _STRONGEST_PRIOR)
        return cls(
            mean,
            min(
                max(max_overdispersion / overdispersion - 1, _WEAKEST_PRIOR),
                _STRONGEST_PRIOR,
            ),
        )

    def shrink(self, num_failures: Column, num_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (num_failures + self.mean * self.strength) / (num_docs + self.strength)


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercase hostname without a leading ``www.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    passthrough_cols: Sequence[str] = ("doc_id",),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics for each ``text``, evaluate each host, and join the results back.

    Returns one row per input row: a ``document`` struct of ``passthrough_cols`` (nested to avoid
    name collisions), the :data:`QUALITY_METRICS`, ``base_failed``, ``rule_failed`` (any rule),
    ``host``, ``host_rate``, ``host_rejected`` and ``kept`` (no rule failed and the host passed).

    Null or empty text has no words and fails. Long text is never truncated. Rows without a host are
    checked against the document rules only. Duplicate rows are counted separately, a value equal to
    its threshold passes, and empty input returns an empty result.
    """
    doc_metrics = docs.select(
        row_struct(passthrough_cols).alias("document"),
        (col(host) if isinstance(host, str) else host).alias("host"),
        let(text_or_empty(), _compute_metrics).alias("measures"),
    )
    num_words = col("n_words")
    too_short = num_words < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * num_words
    too_many_symbols = 100 * col("n_symbols") > rules.max_symbols_percent * num_words
    too_many_dup_lines = 100 * col("n_dup_lines") > rules.max_dup_line_percent * col(
        "n_lines"
    )
    evaluated_docs = (
        stage(doc_metrics, "quality-measures")
        .select("document", "measures.*", "host")
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn(
            "rule_failed", col("base_failed") | too_many_symbols | too_many_dup_lines
        )
    )
    host_stats = LookupTable(
        evaluated_docs.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("docs"), count_if("rule_failed").alias("failures")),
        ["host"],
    )
    prior = BetaPrior.fit(host_stats.rows)
    threshold = max(rules.max_host_rate, prior.mean + rules.min_host_excess)
    return (
        host_stats.join(evaluated_docs, "left")
        .withColumn("host_rate", prior.shrink(col("failures"), col("docs")))
        .withColumn("host_rejected", coalesce(col("host_rate") > threshold, lit(False)))
        .withColumn("kept", ~col("rule_failed") & ~col("host_rejected"))
        .drop("docs", "failures")
    )


def filter_quality_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns unchanged."""
    return (
        evaluate_quality(docs, host, docs.columns, rules)
        .filter("kept")
        .select("document.*")
    )


def _compute_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit("[#*$%&|<>]")),
            size(lines) - size(array_distinct(lines)),
            when(
                size(words) > WINDOW_WORDS,
                let(_word_ngrams(words), _count_repeated_words),
            ).otherwise(0),
            size(lines),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            )
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _word_ngrams(words: Column) -> Column:
    return transform(
        sequence(lit(0), size(words) - WINDOW_WORDS),
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                get(sorted_entries, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(WINDOW_WORDS))

        return total(transform(starts, count_new_words))

    entries = transform(
        windows,
        lambda window, index: struct(window.alias("window"), index.alias("start")),
    )
    num_covered = let(
        let(sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), num_covered).otherwise(0)
