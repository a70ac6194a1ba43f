"""Detect credentials using known patterns and token efficiency.

A byte-pair encoding (BPE) vocabulary encodes natural language and code in few tokens, but needs
almost one token per character for a random key. Long strings with few characters per token are
therefore reported as ``random``, unless they match a digest or identifier format. Uppercase letters
and separators also add tokens, so a string that looks like a name, path or constant is reported
only if it also compresses poorly as plain lowercase words. The scan requires no shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from ridemix.llm.tasks import ship_library

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that the vocabulary was trained with.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Known secret patterns: credential assignments, cloud access keys and long hex strings.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

# Strings that look random but are not secrets.
_ALLOWLIST_ALTERNATIVES = (
    r"(?i:(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}))",  # MD5 to SHA-256
    r"(?i:[0-9a-f]{96}|[0-9a-f]{128})",  # SHA-384 and SHA-512
    r"(md5|sha1|sha256|sha384|sha512)[-=][A-Za-z0-9+/_-]+=*",  # integrity hashes
    r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUID
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULID
    r"[0-9a-f]{24}",  # ObjectId
    r"[0-9TZ+/_=-]++",  # numbers, dates and separator lines
)

# Strings that are harmless if they consist of real words, which a regex alone cannot determine.
_WORDLIKE_ALTERNATIVES = (
    r"[+/_=-]*+([A-Z]?[a-z]{2,30}+(?![a-z])[+/_=-]*+)++[0-9]{0,4}",  # words, names and paths
    r"[_-]*+([A-Z]{1,30}+(?![A-Z])[_-]*+)++",  # constants
)
_LABEL_OR_PATH_PREFIX = r"[A-Za-z_/-]{1,80}[=/]"
_ALLOWLIST_PATTERN = re.compile(
    f"({_LABEL_OR_PATH_PREFIX})?({'|'.join(_ALLOWLIST_ALTERNATIVES)})"
)
_WORDLIKE_PATTERN = re.compile(
    f"({_LABEL_OR_PATH_PREFIX})?({'|'.join(_WORDLIKE_ALTERNATIVES)})"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A detected secret. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class TokenEfficiencyConfig:
    """Vocabulary and thresholds for classifying a string as random.

    Attributes:
        vocabulary: Path to a tiktoken rank file. Defaults to the one in ``TOKENIZER_DIR``.
        min_length: Minimum candidate length. Shorter strings cannot be classified reliably.
        max_chars_per_token: Strings strictly below this ratio are random. Base64 averages about
            1.4 and prose about 4.
        max_letters_per_token: The equivalent threshold for word-like strings, since random
            single-case letters compress better, at about 1.7 per token.
    """

    vocabulary: str | None = None
    min_length: int = 20
    max_chars_per_token: float = 1.9
    max_letters_per_token: float = 2.1

    def ranks(self) -> dict[bytes, int]:
        """Load the vocabulary as a mapping from token to merge rank."""
        path = self.vocabulary or os.path.join(
            os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
        )
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}


def find_secrets(
    docs: DataFrame, config: TokenEfficiencyConfig = TokenEfficiencyConfig()
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Spans are sorted by start, with ties broken in :data:`KINDS` order. Known-pattern spans may
    overlap; a ``random`` span is omitted if a known-pattern span covers it. Texts are never
    truncated, and null or empty texts have no spans. Duplicate rows and all other columns are
    preserved, including nulls, but an existing ``spans`` column is replaced. Empty input produces
    an empty result.
    """
    return docs.withColumn(
        "spans",
        _scan_text(docs.sparkSession, config, lambda _, spans: spans, _SPANS_TYPE),
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    config: TokenEfficiencyConfig = TokenEfficiencyConfig(),
) -> DataFrame:
    """Redact the spans detected by :func:`find_secrets`, merging overlaps and preserving nulls."""

    def redact(text: str | None, spans: list[Span]) -> str | None:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], placeholder]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if spans else text

    return docs.withColumn(
        "text", _scan_text(docs.sparkSession, config, redact, pa.string())
    )


def _scan_text(
    spark: SparkSession,
    config: TokenEfficiencyConfig,
    build_result: Callable[[str | None, list[Span]], Any],
    result_type: pa.DataType,
) -> Column:
    ship_library(spark)
    broadcast_ranks = spark.sparkContext.broadcast(config.ranks())

    @arrow_udf(from_arrow_type(result_type))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(config, broadcast_ranks.value)
        for batch in batches:
            texts = (text.as_py() for text in batch)
            yield pa.array(
                [build_result(text, scanner.spans(text or "")) for text in texts],
                result_type,
            )

    return scan("text")


class _SecretScanner:
    # BPE merging is quadratic in the length of a letter run, so tokenize long strings in chunks.
    _STRETCH = 1024

    def __init__(self, config: TokenEfficiencyConfig, ranks: dict[bytes, int]) -> None:
        self._test = config
        self._candidate = re.compile(rf"[A-Za-z0-9+/_=-]{{{config.min_length},}}")
        self._encode = tiktoken.Encoding(
            "secret-scan",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary

    def spans(self, text: str) -> list[Span]:
        assignments = (
            m
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= _MIN_VALUE_LENGTH
        )
        random_matches = (
            m for m in self._candidate.finditer(text) if self._is_random(m[0])
        )
        matches = (
            assignments,
            _ACCESS_KEY_PATTERN.finditer(text),
            _HEX_PATTERN.finditer(text),
            random_matches,
        )
        findings = [
            Span(kind, *m.span())
            for kind, kind_matches in zip(KINDS, matches)
            for m in kind_matches
        ]
        spans, max_end = [], 0
        for span in sorted(findings, key=lambda span: span.start):
            if span.kind != "random" or span.end > max_end:
                spans.append(span)
            max_end = max(max_end, span.end)
        return spans

    def _is_random(self, candidate: str) -> bool:
        if allowlist_match := _ALLOWLIST_PATTERN.fullmatch(candidate):
            prefix = allowlist_match[1] or ""
            return len(prefix) >= self._test.min_length and self._has_random_letters(
                prefix
            )
        if _WORDLIKE_PATTERN.fullmatch(candidate):
            return self._has_random_letters(candidate)
        return self._compresses_badly(candidate, self._test.max_chars_per_token)

    def _has_random_letters(self, candidate: str) -> bool:
        threshold = self._test.max_letters_per_token
        words = _WORD_PATTERN.findall(candidate)
        if not self._compresses_badly(candidate, threshold):
            return False
        num_tokens = sum(len(self._encode(f" {word.lower()}")) for word in words)
        return sum(map(len, words)) < threshold * num_tokens

    def _compresses_badly(self, candidate: str, threshold: float) -> bool:
        starts = range(0, len(candidate), self._STRETCH)
        num_tokens = sum(
            len(self._encode(candidate[start : start + self._STRETCH]))
            for start in starts
        )
        return len(candidate) < threshold * num_tokens
