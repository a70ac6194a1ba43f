"""Tests that encoding via the chunk table matches encoding each text with SentencePiece."""

from __future__ import annotations

import hashlib
import os
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from ridemix.llm import pieces, queries
from tests.llm.corpus import documents, make_document_rows, make_edge_case_rows
from tests.support import assert_same_rows, records, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    )


@pytest.mark.parametrize("block_bytes", [2000, pieces.BLOCK_BYTES])
def test_token_ids_and_decoded_texts_match_sentencepiece(spark, library, block_bytes):
    rng = Random(0)
    fragments = [*"  \n\r\t▁a.1𝔘漢\x00\u00a0", "the", "ing"]
    fragments += [" " * 14, " " * 17, "<s>", "<0x0A>", ");\r"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    rows = (
        make_document_rows([*texts, *(" " * size for size in range(40))])
        + make_edge_case_rows()
    )
    encoded_df = pieces.encode(
        documents(spark, rows), with_decoded=True, block_bytes=block_bytes
    )
    expected_ids = [(doc_id, library.encode(text or "")) for doc_id, text, _ in rows]
    assert_same_rows(
        collect_sorted_rows(encoded_df),
        [(*row, library.decode(row[1])) for row in expected_ids],
    )


def test_decode_matches_sentencepiece(spark, library):
    rows = [(0, None), (1, []), (2, library.encode("a 𝔘  b")), (3, [1, 200, 0, 2])]
    decoded_df = pieces.decode(
        spark.createDataFrame(rows, "doc_id int, ids array<int>")
    )
    expected = [(doc_id, library.decode(token_ids or [])) for doc_id, token_ids in rows]
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == expected


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input_produces_no_tokens(spark, texts):
    encoded_df = pieces.encode(documents(spark, make_document_rows(texts)))
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, []) for doc_id in range(len(texts))
    ]


def test_round_trip_query_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc["doc_id"],
            len(token_ids),
            compute_digest(",".join(map(str, token_ids))),
            compute_digest(library.decode(token_ids)),
        )
        for doc in records(sample_dir, "documents")
        for token_ids in [library.encode(doc["text"])]
    ]
    assert_same_rows(
        collect_sorted_rows(queries.piece_round_trip(spark, sample_dir)), expected
    )
