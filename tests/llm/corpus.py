"""Small test corpora. All texts, addresses and credentials in them are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, source string"

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "spans",
        "kept",
        "size",
        "draw",
        "copies",
        "host",
        "measures",
        "component_id",
    ),
    *(
        "text_key",
        "entities",
        "owner",
        "data",
        "ids",
        "score",
        "toxic",
        "key",
        "digest",
        "a.b`c",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of random words that is unlikely to contain repeated word n-grams."""
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000, long_words: int = 60_000) -> list[tuple]:
    """Build edge-case document rows.

    Covers nulls in every column, a duplicate row, and empty, blank, non-ASCII and very long texts.
    """
    rng = Random(first_id)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "Ünï 𝔘 漢字\u00a0\u2028 \x00 ▁ İ \ufffd",
    ]
    texts += [generate_text(rng, long_words), "z" * 5000]
    duplicate_row = (first_id - 1, generate_text(rng, 60), None)
    rows = [(first_id + i, text, "odd") for i, text in enumerate(texts)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 60), "odd"),
        (None, None, None),
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with :data:`CONFLICTING_COLUMNS` added."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def brute_force_components(
    items: Mapping[int, object], is_linked: Callable[..., bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    labels = {doc_id: doc_id for doc_id in items}
    for left in items:
        for right in items:
            if (
                left < right
                and labels[left] != labels[right]
                and is_linked(items[left], items[right])
            ):
                low, high = sorted((labels[left], labels[right]))
                labels = {
                    key: low if label == high else label
                    for key, label in labels.items()
                }
    return labels
