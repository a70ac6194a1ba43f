"""Tests for the edit-distance embedding: fingerprints, similarity and near-duplicate detection."""

from __future__ import annotations

from random import Random
from statistics import mean

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ridemix.llm.fingerprints import (
    EmbeddingConfig,
    fingerprint_similarity,
    find_near_duplicates_by_edit_distance,
    within_edit_distance,
)
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def apply_random_insertions(rng: Random, text: str, count: int) -> str:
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = f"{text[:pos]}#{text[pos:]}"
    return text


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab𝔘", max_size=9), st.text("ab𝔘", max_size=9), st.integers(0, 9))
def test_within_edit_distance_matches_reference(left, right, limit):
    code_points = (np.array(list(map(ord, text))) for text in (left, right))
    assert within_edit_distance(*code_points, limit) == (
        edit_distance(left, right) <= limit
    )


def test_within_edit_distance_is_exact_on_long_texts():
    rng = Random(4)
    for num_edits in (1, 3, 10, 30, 100) * 4:
        original = edited = "".join(rng.choices("abc", k=rng.randint(130, 450)))
        for _ in range(num_edits):
            pos = rng.randrange(len(edited))
            edited = (
                edited[:pos]
                + "b" * rng.randint(0, 4)
                + edited[pos + rng.randint(0, 4) :]
            )
        edited = f"#{edited}"
        code_points = [np.array(list(map(ord, text))) for text in (original, edited)]
        distance = edit_distance(original, edited)
        limits = (distance - 1, distance, 5000)
        assert [within_edit_distance(*code_points, limit) for limit in limits] == [
            False,
            True,
            True,
        ]


def test_fingerprint_depends_only_on_text(spark):
    rng = Random(0)
    rows = (
        make_document_rows(generate_text(rng, rng.randint(1, 300)) for _ in range(200))
        + make_edge_case_rows()
    )

    def collect_fingerprints(input_rows: list[tuple]) -> dict:
        docs_df = documents(spark, input_rows)
        return dict(
            docs_df.select("text", EmbeddingConfig().fingerprint(col("text"))).collect()
        )

    all_fingerprints = collect_fingerprints(rows)
    assert collect_fingerprints(rows[::20]).items() <= all_fingerprints.items()
    assert all_fingerprints[None] == all_fingerprints[""]
    assert len(set(all_fingerprints.values())) == len(all_fingerprints) - 1


def test_similarity_decreases_with_edits_at_any_position(spark):
    rng, pairs = Random(1), []
    for _ in range(40):
        text = generate_text(rng, 600)
        half = len(text) // 2
        pairs += [
            ("equal", text, text),
            ("shifted", text, f"#{text}"),
            ("edited", text, apply_random_insertions(rng, text, 12)),
            ("new ending", text, text[:half] + generate_text(rng, 600)[:half]),
            ("unrelated", text, generate_text(rng, 600)),
        ]
    fingerprints = [
        EmbeddingConfig().fingerprint(col(name)).alias(name)
        for name in ("one", "other")
    ]
    pairs_df = spark.createDataFrame(pairs, "kind string, one string, other string")
    scores = pairs_df.select("kind", *fingerprints).select(
        "kind", fingerprint_similarity(col("one"), col("other"))
    )
    scores = scores.collect()
    mean_similarity = {
        kind: mean(score for row_kind, score in scores if row_kind == kind)
        for kind, _ in scores
    }
    assert mean_similarity["equal"] == 1
    assert mean_similarity["shifted"] > 0.9 > mean_similarity["edited"] > 0.6
    assert 0.45 < mean_similarity["new ending"] < 0.6
    assert mean_similarity["unrelated"] < 0.08


def test_near_duplicates_are_verified_by_edit_distance(spark):
    rng = Random(2)
    originals = [generate_text(rng, 300) for _ in range(40)]
    within_limit, over_limit = (
        [apply_random_insertions(rng, text, n) for text in originals] for n in (8, 17)
    )
    docs_df = documents(
        spark,
        make_document_rows(originals + within_limit + over_limit)
        + make_edge_case_rows(),
    )
    components = dict(
        find_near_duplicates_by_edit_distance(docs_df, max_edits=8)
        .select("doc_id", "component_id")
        .collect()
    )
    duplicates = {
        doc_id: component
        for doc_id, component in components.items()
        if doc_id != component
    }
    expected = {40 + i: i for i in range(40)} | {9001: 9000, 9002: 9000}
    # The text "x" is one edit away from the empty texts.
    assert duplicates.items() <= (expected | {9004: 9000}).items()
    assert len(duplicates.items() & expected.items()) >= 0.95 * len(expected)


def test_explicit_pairs_are_banded_and_verified(spark):
    text = generate_text(Random(3), 300)
    pairs = [
        (text, text + "x" * 8, True),
        (text, text + "x" * 9, False),
        (text, text[::-1], False),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, "", True)], ["one", "other", "expected"]
    )
    texts = [col("one"), col("other")]
    fingerprints = list(map(EmbeddingConfig().fingerprint, texts))
    is_near_duplicate = EmbeddingConfig().are_near_copies(
        texts, fingerprints, max_edits=8
    )
    assert all(
        actual == expected
        for actual, expected in pairs_df.select(is_near_duplicate, "expected").collect()
    )


def test_long_text_with_three_changed_words_is_near_duplicate(spark):
    rng = Random(5)
    words = generate_text(rng, 600).split()
    reworded = [
        "replacement" if i % 200 == 100 else word for i, word in enumerate(words)
    ]
    new_ending = [*words[:450], generate_text(rng, 150)]
    docs_df = documents(
        spark, make_document_rows(map(" ".join, (words, reworded, new_ending)))
    )
    assert dict(
        find_near_duplicates_by_edit_distance(docs_df)
        .select("doc_id", "component_id")
        .collect()
    ) == {0: 0, 1: 0, 2: 2}


def test_edit_limit_is_fraction_of_longer_text(spark):
    text = generate_text(Random(3), 400)[:1800]
    pairs = [(text, text + "x" * 200, True), (text, text + "x" * 201, False)]
    pairs_df = spark.createDataFrame(pairs, ["one", "other", "expected"])
    texts = [col("one"), col("other")]
    is_near_duplicate = EmbeddingConfig().are_near_copies(
        texts, list(map(EmbeddingConfig().fingerprint, texts))
    )
    assert all(
        actual == expected
        for actual, expected in pairs_df.select(is_near_duplicate, "expected").collect()
    )


def test_empty_table(spark):
    assert find_near_duplicates_by_edit_distance(documents(spark, [])).isEmpty()
