"""Tests for source mixing: target sizes against exact arithmetic, and output copy counts."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from ridemix.llm import queries
from ridemix.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import NO_BROADCAST_CONF, records, collect_sorted_rows, settings


def compute_expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets, excess = dict.fromkeys(sources, Fraction(0)), Fraction(sizes.total())
    while excess:
        below_cap = [
            source for source in sources if targets[source] < 3 * sizes[source]
        ]
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, below_cap))
            )
        excess = sum(max(0, targets[source] - 3 * sizes[source]) for source in sources)
        targets = {
            source: min(targets[source], 3 * sizes[source]) for source in sources
        }
    return targets


def compute_sizes(rows) -> Counter:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    counts = {"hot": 4000, "B": 30, "a": 700, "": 1, "\uffff": 900, "𝔘": 400, None: 600}
    sources = [source for source, count in counts.items() for _ in range(count)]
    regular_rows = [
        (i, generate_text(rng, rng.randint(5, 15)), source)
        for i, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        (-1, " ", "wordless"),
        *make_edge_case_rows(long_words=20_000),
    ]


def test_targets_are_capped_redistributed_and_approximately_met(spark, rows):
    sizes = compute_sizes(rows)
    targets = compute_expected_targets(sizes)
    sampled_sizes = Counter()
    for row in plan_mix(documents(spark, rows)).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        sampling_rate = targets[row.source] / max(row.source_size, 1)
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 3
        sampled_sizes[row.source] += row.size * row.copies
    for source in sizes.keys() - {"odd"}:
        assert sampled_sizes[source] == pytest.approx(float(targets[source]), rel=0.1)


def test_mix_emits_planned_copies_regardless_of_partitioning(spark, rows):
    docs_df = documents(spark, rows)
    planned_copies = Counter()
    for doc_id, copies in collect_sorted_rows(plan_mix(docs_df), "doc_id", "copies"):
        planned_copies[doc_id] += copies
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        mixed_df = mix(docs_df.repartition(5))
        assert mixed_df.columns == docs_df.columns
        assert (
            Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
            == planned_copies
        )


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs_df = documents(
        spark, [(1, "a b", "one"), (2, "c d", None), (3, "e f g h", "other")]
    )
    assert collect_sorted_rows(
        mix(docs_df, MixConfig({"one": 1, None: 3})), "doc_id"
    ) == [(1,), (2,), (2,), (2,)]


@pytest.mark.parametrize("some", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_mix_is_empty_when_input_has_no_words(spark, some):
    assert mix(documents(spark, some)).isEmpty()


def test_source_mix_query_matches_exact_targets(spark, sample_dir):
    docs = sorted(
        (d["doc_id"], d["text"], d["source"]) for d in records(sample_dir, "documents")
    )
    targets = compute_expected_targets(compute_sizes(docs))
    result = collect_sorted_rows(queries.source_mix(spark, sample_dir))
    assert [row[3] for row in result] == pytest.approx(
        [float(targets[doc[2]]) for doc in docs]
    )
    assert all(
        sampled_size == size * copies for _, size, _, _, sampled_size, copies in result
    )
