"""Tests for toxicity scoring: held-out accuracy and obfuscations not seen in training.

The insults and their obfuscations are synthetic test data.
"""

from __future__ import annotations

import os
import string
import zlib
from collections import Counter
from random import Random

import pytest

from ridemix.llm import queries
from ridemix.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import documents, make_document_rows, make_edge_case_rows
from tests.support import records, collect_sorted_rows

WORDS = "you are a good reader and this little book will tell all about green gardens".split()
OBFUSCATIONS = {
    "idiot": ["1d10t", "IDI0T", "i.d.i.o.t", "idi*t", "1 d 1 0 t"],
    "stupid": ["s t u p i d", "$tup!d", "stuuuuupid", "stuupid", "stu-pid"],
    "moron": ["m0000r0n", "m_o_r_o_n", "mmmooorrrooonnn"],
}
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = []
    labels = [(None, 1), (9000, None), (9001, 0), (8999, 0)]
    for doc_id in range(400):
        words = rng.choices(WORDS, k=30)
        if doc_id % 5 == 0:
            words[rng.randrange(30)] = rng.choice(list(OBFUSCATIONS))
        texts.append(" ".join(words))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    docs_df = documents(
        spark, make_document_rows(texts) + make_edge_case_rows(long_words=10)
    )
    return train_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_obfuscated_insults_are_normalized_and_detected(spark, model):
    cases = [
        (word, variant)
        for word, variants in OBFUSCATIONS.items()
        for variant in variants
    ]
    docs_df = documents(
        spark,
        make_document_rows(f"Tell this {variant} about it" for _, variant in cases),
    )
    rows = collect_sorted_rows(score_toxicity(docs_df, model, with_text=True))
    assert [row[2] for row in rows] == [
        f"tell this {word} about it" for word, _ in cases
    ]
    assert min(row[1] for row in rows) > 0.5


def test_non_toxic_text_is_unchanged_and_scores_low(spark, model):
    text = "a good little book! all about 1920, for $15 - you will tell."
    docs_df = documents(spark, make_document_rows([text]))
    [(_, score, normalized_text)] = collect_sorted_rows(
        score_toxicity(docs_df, model, with_text=True)
    )
    assert normalized_text == text and score < 0.1


def test_edge_cases_are_scored_and_long_text_is_not_truncated(spark, model):
    rows = make_document_rows(
        ["a good book " * 200_000 + "m0r0n"]
    ) + make_edge_case_rows(long_words=100)
    scores = collect_sorted_rows(score_toxicity(documents(spark, rows), model))
    assert len(scores) == len(rows)
    assert all(
        0 < score < 1 and (score >= 0.5) == (doc_id == 0) for doc_id, score in scores
    )


def train_and_predict(spark, insults: list[str], test_words: list[str]) -> list[bool]:
    """Train on 400 texts, with ``insults`` appended to the first ones, and classify ``test_words``."""
    rng = Random(1)
    suffixes = insults + [""] * (400 - len(insults))
    texts = [" ".join([*rng.choices(WORDS, k=30), suffix]) for suffix in suffixes]
    labels_df = spark.createDataFrame(
        [(i, int(i < len(insults))) for i in range(400)], LABEL_SCHEMA
    )
    trained_model = train_toxicity_model(
        documents(spark, make_document_rows(texts)), labels_df
    )
    docs_df = documents(
        spark,
        make_document_rows(f"tell this {word} all about it" for word in test_words),
    )
    return [
        score >= 0.5
        for _, score in collect_sorted_rows(score_toxicity(docs_df, trained_model))
    ]


def test_detects_single_insult_when_trained_on_multi_insult_examples(spark):
    rng = Random(2)
    words = "oaf git sod cad cur rat hag nit pig ape".split()
    insults = [" ".join(rng.sample(words, 6)) for _ in range(80)]
    assert train_and_predict(spark, insults, [*words, "reader"]) == [True] * 10 + [
        False
    ]


def test_learns_rare_insult_alongside_frequent_insult(spark):
    insults = ["idiot"] * 120 + ["dummkopf"] * 4
    assert train_and_predict(spark, insults, ["dummkopf", "reader"]) == [True, False]


def test_learns_rare_insult_alongside_hundreds_of_frequent_insults(spark):
    rng = Random(3)
    frequent_insults = " ".join(
        "".join(rng.sample(string.ascii_lowercase, 9)) for _ in range(300)
    )
    insults = [frequent_insults] * 120 + ["dummkopf"] * 4
    test_words = [frequent_insults, "dummkopf", "reader"]
    assert train_and_predict(spark, insults, test_words) == [True, True, False]


def test_model_trained_on_single_class_predicts_that_class(spark):
    assert train_and_predict(spark, [], ["idiot"]) == [False]
    assert train_and_predict(spark, ["idiot"] * 400, ["reader"]) == [True]


def test_empty_tables(spark):
    untrained = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), untrained).isEmpty()
    [(_, score)] = collect_sorted_rows(
        score_toxicity(documents(spark, make_document_rows([""])), untrained)
    )
    assert score == pytest.approx(0.1)


def test_toxicity_query_meets_held_out_recall_and_precision_thresholds(
    spark, sample_dir
):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = (
        label for label in records(data_dir, "labels") if rows[label["doc_id"]].held_out
    )
    confusion_matrix = Counter(
        (label["toxic"], rows[label["doc_id"]].predicted) for label in labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
