"""Tests for min-max hashing, candidate linking and connected components against brute force."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from ridemix.llm import linking
from ridemix.llm.components import connected_components
from ridemix.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    brute_force_components,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
)

SIMILARITY_CONFIG = MinHashConfig(shingle_words=3, percent=85)


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def replace_random_words(rng: Random, text: str, count: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), count):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def assert_matches_brute_force(spark, rows: list[tuple]) -> None:
    shingle_sets = {
        doc_id: get_shingles(text, 3) for doc_id, text, _ in rows if doc_id is not None
    }
    labels = brute_force_components(
        shingle_sets, lambda a, b: bool(a) and 100 * len(a & b) >= 85 * len(a | b)
    )
    expected = [
        (
            doc_id,
            len(get_shingles(text, 3)),
            labels.get(doc_id),
            doc_id == labels.get(doc_id),
        )
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_near_duplicates(documents(spark, rows), SIMILARITY_CONFIG)
        ),
        expected,
    )


def test_duplicates_chains_and_threshold_pairs_match_brute_force(spark):
    rng = Random(0)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    rng.shuffle(chain)
    at_threshold = generate_text(rng, 22).split()
    below_threshold = generate_text(rng, 21).split()
    texts = [
        *chain,
        *map(
            " ".join,
            (at_threshold, at_threshold[:19], below_threshold, below_threshold[:18]),
        ),
    ]
    texts += [
        "Two Words",
        "two\n\twords ",
        "two",
        "É b c",
        "é b c",
        "a b a b a b",
        "b a b a",
    ]
    assert_matches_brute_force(spark, make_document_rows(texts) + make_edge_case_rows())


def test_finds_non_pivot_links_across_tiles(spark, monkeypatch):
    rng = Random(1)
    base_text = generate_text(rng, 120)
    variants = [
        replace_random_words(rng, base_text, rng.randint(3, 6)) for _ in range(50)
    ]
    texts = [
        base_text,
        *variants,
        *(replace_random_words(rng, text, 3) for text in variants),
        *[base_text] * 60,
    ]
    monkeypatch.setattr(linking, "_SIDE_BYTES", 100_000)
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_brute_force(spark, make_document_rows(texts))


def test_varied_shingle_set_sizes_near_threshold_match_brute_force(spark):
    rng = Random(5)
    base_words = generate_text(Random(6), 100).split()
    excerpts = (
        " ".join(base_words[rng.randint(0, 12) : rng.randint(80, 100)])
        for _ in range(150)
    )
    texts = [
        f"{replace_random_words(rng, excerpt, 1)} {generate_text(rng, rng.randint(1, 12))}"
        for excerpt in excerpts
    ]
    assert_matches_brute_force(spark, make_document_rows(texts))


def test_templated_pages_are_not_compared_pairwise(spark, monkeypatch):
    template = generate_text(Random(7), 40)
    docs_df = documents(
        spark,
        make_document_rows(f"{template} a{i} b{i} c{i} d{i}" for i in range(1500)),
    )
    monkeypatch.setattr(linking, "_SIDE_BYTES", 10_000)
    result_rows = []
    num_shuffled_rows = count_shuffled_rows(
        spark,
        lambda: result_rows.extend(
            find_near_duplicates(docs_df, SIMILARITY_CONFIG).collect()
        ),
    )
    assert [row.kept for row in result_rows] == [True] * 1500
    assert num_shuffled_rows < 200 * 1500


def test_min_and_max_hashes_give_unbiased_jaccard_estimates():
    rng = Random(2)
    config = MinHashConfig(shingle_words=1)
    estimates = []
    for _ in range(60):
        words = [f"{rng.random()}".encode() for _ in range(100)]
        left, right = (
            config.shingles(b" ".join(part)) for part in (words[:80], words[20:])
        )
        estimates.append(
            (config.signature(left) == config.signature(right)).mean(axis=0)
        )
    assert np.mean(estimates, axis=0) == pytest.approx([0.6, 0.6], abs=0.015)
    assert np.var(np.mean(estimates, axis=1)) < 0.8 * np.var(estimates, axis=0).min()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(3), 200)
    docs_df = documents(
        spark,
        make_document_rows([text, text, f"{text} more"])
        + make_edge_case_rows(long_words=10),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        {row for row in collect_sorted_rows(docs_df) if row[0] not in (1, 2)},
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = Random(4).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (5000, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    expected = dict.fromkeys(range(-29, 30), -30) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())
