"""Tests for PII detection against reference regexes, and for redaction of identifying terms.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

import hashlib
import re
from random import Random

import pytest

from ridemix.llm import queries
from ridemix.llm.pii import BASE_KINDS, sanitise
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    records,
    collect_sorted_rows,
    settings,
)


def find_expected_entities(text: str | None) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", match)))

    def is_card_number(match: str) -> bool:
        luhn_digits = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_digits) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    entities = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(entities, key=lambda span: span[1])


def test_entities_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [*"@.-+ (_a1𝔘é\n", "b.c", "a@b", "10.0.", "0255", "256"]
    fragments += ["4111 1111 1111 1111", "+49 30"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.99999999999999999999",
        "0" * 12 + "@a.b",
    ]
    texts += [
        "7" * 3000 + " 1.2.3.4",
        " 𝔘 ".join(f"u{i}@example.org" for i in range(1500)),
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    actual = [
        (
            row.doc_id,
            [
                (span.kind, span.start, span.end)
                for span in row.spans
                if span.kind in BASE_KINDS
            ],
        )
        for row in sanitise(documents(spark, rows)).collect()
    ]
    assert {span[0] for _, spans in actual for span in spans} == set(BASE_KINDS)
    assert_same_rows(
        actual, [(doc_id, find_expected_entities(text)) for doc_id, text, _ in rows]
    )


@pytest.mark.parametrize(
    "changes", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_identifying_terms_are_generalised_or_removed(spark, changes):
    rng = Random(1)
    expected = {f"the marble clinic, {generate_text(rng, 3)}": None for _ in range(60)}
    expected |= {
        f"the Marlowe clinic: Zyxt {day} Ann@example.org": (
            f"the mar* clinic: [REMOVED] {day} [EMAIL]"
        )
        for day in ("monday", "tuesday", "friday")
    }
    duplicate_text = "quokka 10.1.2.3 or +4111 1111 1117"
    expected |= {
        duplicate_text: "quokka [IP] or [PHONE]",
        "a" * 300_000 + "@ " + "1 " * 200_000: None,
    }
    texts = [*expected, *[duplicate_text] * 5]
    with settings(spark, changes):
        result = collect_sorted_rows(
            sanitise(documents(spark, make_document_rows(texts))), "doc_id", "text"
        )
    assert result == [
        (doc_id, expected[text] or text) for doc_id, text in enumerate(texts)
    ]


def test_removes_name_cooccurring_with_email_in_only_two_texts(spark):
    expected = {f"we wrote on monday to room {number}": None for number in range(60)}
    expected |= {
        f"Zyxt wrote on {day} to ann@example.org": f"[REMOVED] wrote on {day} to [EMAIL]"
        for day in ("monday", "friday")
    }
    result = collect_sorted_rows(
        sanitise(documents(spark, make_document_rows(expected))), "doc_id", "text"
    )
    assert result == [
        (doc_id, redacted or text)
        for doc_id, (text, redacted) in enumerate(expected.items())
    ]


def test_empty_table(spark):
    assert sanitise(documents(spark, [])).isEmpty()


def test_pii_query_reports_all_entities_and_no_spans_for_clean_texts(spark, sample_dir):
    expected = {
        d["doc_id"]: find_expected_entities(d["text"])
        for d in records(sample_dir, "documents")
    }
    rows = collect_sorted_rows(queries.personal_data(spark, sample_dir))
    assert len(rows) == len(expected)
    for doc_id, *counts, digest, spans in rows:
        base_spans = [":".join(map(str, span)) for span in expected[doc_id]]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(spans.split(",")) and bool(spans) == bool(
            base_spans
        )
