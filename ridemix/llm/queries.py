"""Standard queries that run each operator on a full table and return a per-row summary.

Tables are loaded from a data directory. Large outputs, such as texts and token ids, are returned as
digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ridemix.llm import (
    minhash,
    mixing,
    pieces,
    pii,
    quality,
    repeats,
    secret_scan,
    toxicity,
    warc,
)
from ridemix.llm.expressions import total
from ridemix.sources.storage import scratch_path
from ridemix.sources.tables import load

STRICT_MINHASH_CONFIG = minhash.MinHashConfig(shingle_words=3, percent=85)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report how much was removed per document."""
    return repeats.remove_repeated_substrings(
        load(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        total(transform("spans", lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score all documents."""
    docs = load(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and list its records."""
    path = scratch_path(spark, "archive")
    warc.write_archive(load(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, and the terms that could re-identify it."""
    return _build_span_report(
        pii.sanitise(load(spark, data_dir, "documents")), pii.BASE_KINDS
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and random-looking strings in each document."""
    findings = secret_scan.find_secrets(load(spark, data_dir, "documents"))
    return _build_span_report(findings, secret_scan.BASE_KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 1, 2, 3."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.plan_mix(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, and whether it and its source pass the filter."""
    return quality.evaluate_quality(load(spark, data_dir, "documents")).select(
        "document.doc_id",
        *(name for name in quality.QUALITY_METRICS if name != "n_lines"),
        "base_failed",
        "kept",
        "host_rate",
        "host_rejected",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count and digests of its ids and decoded text."""
    return pieces.encode(load(spark, data_dir, "documents"), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingles have Jaccard similarity >= 85%."""
    return minhash.find_near_duplicates(
        load(spark, data_dir, "documents"), STRICT_MINHASH_CONFIG
    )


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
