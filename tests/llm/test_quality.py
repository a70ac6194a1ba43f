"""Tests for quality metrics against brute force, and for host-level filtering."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from ridemix.llm import queries
from ridemix.llm.quality import (
    QUALITY_METRICS,
    BetaPrior,
    extract_domain,
    evaluate_quality,
    filter_quality_documents,
)
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    records,
    collect_sorted_rows,
    settings,
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "a ", "A\n", "\n", " \n", "\r\n", "#<", "𝔘 "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(300)]
    texts += [
        f"a b c d e {generate_text(rng, num_words)} a b c d e" for num_words in (39, 40)
    ]
    rows = (
        make_document_rows([*texts, "x " * 5, "x " * 6, "ha " * 50_000])
        + make_edge_case_rows()
    )
    quality_df = evaluate_quality(documents(spark, rows))
    assert_same_rows(
        collect_sorted_rows(
            quality_df.select("document.doc_id", *QUALITY_METRICS[:5], "base_failed")
        ),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text, _ in rows],
    )


@pytest.mark.parametrize(
    "changes", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_rejects_entire_low_quality_host_but_not_small_host(spark, changes):
    rng = Random(1)
    hosts = {f"site{i}": (45, 5) for i in range(12)}
    hosts |= {"farm": (5, 45), "tiny": (1, 2), None: (3, 30)}
    rows = [
        (i, generate_text(rng, 30 if i < num_good else 3), host)
        for host, (num_good, num_bad) in hosts.items()
        for i in range(num_good + num_bad)
    ]
    docs_df = documents(spark, rows)
    with settings(spark, changes):
        filtered_df = filter_quality_documents(docs_df)
        assert filtered_df.columns == docs_df.columns
        counts = Counter(
            source for (source,) in collect_sorted_rows(filtered_df, "source")
        )
    assert counts == {
        host: num_good for host, (num_good, _) in hosts.items() if host != "farm"
    }


def generate_navigation_page(rng: Random, num_items: int) -> str:
    """Generate a synthetic navigation page of pipe-separated menu items."""
    return " | ".join(split_words(generate_text(rng, num_items)))


def test_navigation_pages_fail_at_any_length_and_low_symbol_ratio_passes(spark):
    rng = Random(3)
    texts = [generate_navigation_page(rng, num_items) for num_items in (6, 40, 5000)]
    texts += [
        "#" * num_symbols + generate_text(rng, 100) for num_symbols in (11, 10, 0)
    ]
    quality_df = evaluate_quality(documents(spark, make_document_rows(texts)))
    actual = collect_sorted_rows(
        quality_df.select("document.doc_id", "base_failed", "rule_failed")
    )
    assert actual == [(doc_id, False, doc_id < 4) for doc_id in range(len(texts))]


def test_host_of_navigation_pages_is_rejected(spark):
    rng = Random(4)
    rows = [(i, generate_text(rng, 30), f"site{i % 5}") for i in range(100)]
    rows += [(100 + i, generate_navigation_page(rng, 30), "menus") for i in range(20)]
    quality_df = evaluate_quality(
        documents(spark, [*rows, (120, generate_text(rng, 30), "menus")])
    )
    actual = set(collect_sorted_rows(quality_df, "host", "host_rejected", "kept"))
    assert actual == {
        ("menus", True, False),
        *((f"site{i}", False, True) for i in range(5)),
    }


def test_beta_prior_fit_recovers_host_failure_rate_distribution(spark):
    rng = Random(2)
    host_sizes = [rng.randint(20, 200) for _ in range(3000)]
    rows = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in host_sizes
    ]
    prior = BetaPrior.fit(spark.createDataFrame(rows, "docs long, failures long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)


def test_extracts_domain_from_url(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.Example.org:80/a",), ("no url",), (None,)], ["url"]
    )
    assert collect_sorted_rows(urls_df.select(extract_domain(col("url")))) == [
        (None,),
        (None,),
        ("example.org",),
    ]


def test_empty_table(spark):
    assert filter_quality_documents(documents(spark, [])).isEmpty()


def test_quality_query_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, sample_dir
):
    rows = collect_sorted_rows(queries.quality_verdicts(spark, sample_dir))
    docs = records(sample_dir, "documents")
    assert [row[:7] for row in rows] == sorted(
        (d["doc_id"], *compute_expected_metrics(d["text"])) for d in docs
    )
    kept_by_doc_id = {row[0]: row[7] for row in rows}
    confusion_matrix = Counter(
        (label["quality"], kept_by_doc_id[label["doc_id"]])
        for label in records(sample_dir, "labels")
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
