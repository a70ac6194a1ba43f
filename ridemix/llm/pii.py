"""Detect and mask PII, along with terms that could re-identify it after masking.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. Masking
an entity is not enough if the text still contains a term that rarely occurs without it. A term's
*disclosure* score for an entity is their pointwise mutual information (PMI) divided by the entity's
information content, estimated from the distinct texts of the whole corpus:

    log(P(entity | term) / P(entity)) / -log P(entity)

The score is 0 for an unrelated term and 1 for a term that never occurs without the entity. A term
at or above the threshold is generalised to a prefix, or removed if the prefix also reaches it.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ridemix.llm.expressions import (
    let,
    extract_matches,
    part,
    prefix_scan,
    text_or_empty,
    total,
)
from ridemix.llm.staging import stage
from ridemix.operators.joins import LookupTable

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising terms that disclose an entity.

    Attributes:
        max_disclosure: Disclosure score at or above which a term is sanitised.
        min_texts: Minimum number of distinct texts in which a term and an entity must co-occur. One
            is not evidence: every rare word co-occurs once with its text's entities, related or not.
        stem_length: Number of leading characters that a generalised term keeps.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    stem_length: int = 3


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    checksum = total(transform(extract_matches(reverse(match), "[0-9]"), luhn_value))
    return when(length(_extract_digits(match)).between(12, 19), checksum % 10 == 0)


class _EntityPattern(NamedTuple):
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


# `sign` is a cheap prefilter: texts that do not match it are skipped. The patterns never backtrack
# into or restart inside a character run, so they take linear time and constant stack on long runs.
_ENTITY_PATTERNS = {
    "email": _EntityPattern(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
    ),
    "ip": _EntityPattern(
        r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": _EntityPattern("[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number),
    "phone": _EntityPattern(
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
}
BASE_KINDS = tuple(_ENTITY_PATTERNS)
KINDS = (*BASE_KINDS, "generalised", "removed")

_SPANS_TYPE = "array<struct<start: bigint, rank: int, end: bigint, kind: string, replacement: string>>"


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Mask the PII entities in each ``text``, and any terms in that text that disclose them.

    Returns ``doc_id``, the sanitised ``text`` and its ``spans``: ``kind``, ``start`` and ``end`` as
    code point offsets into the input, and ``replacement``. Spans are sorted by start, then in
    :data:`KINDS` order. When spans overlap, the first span's replacement is used.

    Null text is treated as empty, and text without entities is unchanged. Long text is never
    truncated. Duplicate texts count once in the statistics, but each input row produces an output
    row, even if its id is null or duplicated. Other columns are ignored. Empty input returns an
    empty result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {"text_key": unhex(md5("text")), "entities": find_entity_spans(col("text"))}
    )
    span_lookup = LookupTable(_find_disclosing_spans(texts, policy), ["text_key"])
    disclosing_spans = coalesce("revealing", array().cast(_SPANS_TYPE))
    return (
        span_lookup.join(texts, "left")
        .select(
            "doc_id",
            "text",
            sort_array(concat("entities", disclosing_spans)).alias("spans"),
        )
        .select(
            "doc_id",
            _replace_spans(col("text"), col("spans")).alias("text"),
            transform("spans", lambda span: span.dropFields("rank")).alias("spans"),
        )
    )


def find_entity_spans(text: Column) -> Column:
    """Return spans for the valid, leftmost, non-overlapping matches of each entity kind."""

    def find_spans(kind: str, spec: _EntityPattern) -> Column:
        valid_matches = F.filter(
            _locate_matches(text, spec.pattern),
            lambda match: spec.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: _build_span(match, kind, lit(f"[{kind.upper()}]")),
        )
        return when(text.rlike(spec.sign), spans).otherwise(array().cast(_SPANS_TYPE))

    return concat(*(find_spans(kind, spec) for kind, spec in _ENTITY_PATTERNS.items()))


def _build_span(match: Column, kind: str, replacement: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(KINDS.index(kind)).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, by summing match and gap lengths."""

    def build_match(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(values, prefix_scan(strides, operator.add), build_match)

    return let(extract_matches(text, pattern), add_offsets)


def _extract_entities(text: Column) -> Column:
    """Return the distinct entities in a text, with case and separators normalised."""

    def extract_normalised(kind: str, spec: _EntityPattern) -> Column:
        normalise = _extract_digits if kind in ("card", "phone") else lower
        valid_matches = F.filter(extract_matches(text, spec.pattern), spec.is_valid)
        return transform(
            valid_matches, lambda match: concat(lit(f"{kind}:"), normalise(match))
        )

    return array_distinct(
        concat(
            *(extract_normalised(kind, spec) for kind, spec in _ENTITY_PATTERNS.items())
        )
    )


def _stem(term: Column, policy: DisclosurePolicy) -> Column:
    return concat(substring(term, 1, policy.stem_length), lit("*"))


def _extract_terms(text: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct lowercase terms in a text, and their stems."""

    def add_stems(terms: Column) -> Column:
        return array_union(terms, transform(terms, lambda term: _stem(term, policy)))

    raw_terms = array_distinct(extract_matches(text, _TERM_PATTERN))
    return let(transform(raw_terms, lambda term: lower(term)), add_stems)


def _find_disclosing_spans(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """For each ``text_key``, return the spans of terms that disclose one of the text's entities."""
    pii_texts = stage(
        texts.filter(size("entities") > 0)
        .select("text_key", "text")
        .dropDuplicates(["text_key"]),
        "entity-holders",
    )
    mentions = stage(_find_entity_mentions(pii_texts, policy), "entity-mentions")
    cooccurrences = (
        mentions.groupBy("text_key")
        .agg(collect_list(struct("entity", "entity_texts")).alias("mentioned"))
        .join(pii_texts, "text_key")
        .select(
            "text_key",
            "mentioned",
            explode(_extract_terms(col("text"), policy)).alias("term"),
        )
        .select("text_key", "term", inline("mentioned"))
    )
    disclosing_pairs = LookupTable(
        _find_disclosing_terms(cooccurrences, texts, policy), ["entity", "term"]
    )
    disclosing_terms = stage(
        disclosing_pairs.join(cooccurrences, "left_semi")
        .select("text_key", "term")
        .distinct(),
        "risky-terms",
    )
    disclosing_stems = disclosing_terms.select(
        "text_key", col("term").alias("stem"), lit(True).alias("gone")
    )

    match = col("place")
    overlaps_entity = exists(
        "entities",
        lambda entity: (entity.start < match.end) & (match.start < entity.end),
    )
    span = when(
        col("gone") | (length("term") <= policy.stem_length),
        _build_span(match, "removed", lit("[REMOVED]")),
    ).otherwise(_build_span(match, "generalised", col("stem")))
    affected_texts = pii_texts.join(disclosing_terms, "text_key", "left_semi")
    return (
        affected_texts.select(
            "text_key",
            explode(_locate_matches(col("text"), _TERM_PATTERN)).alias("place"),
        )
        .withColumn("term", lower(match["value"]))
        .join(disclosing_terms, ["text_key", "term"], "left_semi")
        .withColumn("stem", _stem(col("term"), policy))
        .join(disclosing_stems, ["text_key", "stem"], "left")
        .join(
            affected_texts.select(
                "text_key", find_entity_spans(col("text")).alias("entities")
            ),
            "text_key",
        )
        .filter(~overlaps_entity)
        .groupBy("text_key")
        .agg(collect_list(span).alias("revealing"))
    )


def _find_entity_mentions(pii_texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the texts that mention each sufficiently frequent ``entity``, and its text count.

    Entities that occur in exactly the same texts have identical statistics and are merged. This
    avoids a cross product of addresses and terms on texts such as directory pages.
    """
    mentions = pii_texts.select(
        "text_key", explode(_extract_entities(col("text"))).alias("name")
    )
    frequent_entities = (
        mentions.groupBy("name")
        .agg(
            bit_xor(xxhash64("text_key")).alias("entity"),
            count("*").alias("entity_texts"),
        )
        .filter(col("entity_texts") >= policy.min_texts)
    )
    return (
        LookupTable(frequent_entities, ["name"]).join(mentions).drop("name").distinct()
    )


def _find_disclosing_terms(
    cooccurrences: DataFrame, texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the ``entity`` and ``term`` pairs whose disclosure score reaches the threshold."""
    pair_counts = stage(
        cooccurrences.groupBy("entity", "entity_texts", "term")
        .agg(count("*").alias("shared_texts"))
        .filter(col("shared_texts") >= policy.min_texts),
        "entity-terms",
    )
    text_counts = stage(
        texts.groupBy("text_key").agg(count("*").alias("copies")), "text-copies"
    )
    # Weight each row by 1 / copies to avoid shuffling the corpus to deduplicate it.
    weighted_terms = (
        LookupTable(text_counts.filter("copies > 1"), ["text_key"])
        .join(texts, "left")
        .withColumn("vote", 1 / coalesce("copies", lit(1)))
        .select("vote", explode(_extract_terms(col("text"), policy)).alias("term"))
    )
    doc_frequencies = (
        LookupTable(pair_counts.select("term").distinct(), ["term"])
        .join(weighted_terms, "left_semi")
        .groupBy("term")
        .agg(F.round(F.sum("vote")).alias("term_texts"))
    )
    information_content = log(text_counts.count() / col("entity_texts"))
    pmi = information_content + log(col("shared_texts") / col("term_texts"))
    return (
        LookupTable(doc_frequencies, ["term"])
        .join(pair_counts)
        .filter(
            (information_content > 0)
            & (pmi >= policy.max_disclosure * information_content)
        )
        .select("entity", "term")
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted spans in the text, merging any that overlap."""

    def rebuild_text(characters: Column, running_max_ends: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            gap = part(characters, prev_end, coalesce(span["start"], size(characters)))
            replacement = when(span["start"] >= prev_end, span["replacement"])
            return concat_ws("", gap, replacement)

        return array_join(
            zip_with(spans, array_prepend(running_max_ends, 0), build_segment), ""
        )

    masked_text = let(
        split(text, ""),
        lambda chars: rebuild_text(chars, prefix_scan(spans["end"], greatest)),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)
