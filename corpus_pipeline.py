"""Convert raw documents into a tokenized training mix in five stages.

Each stage reads the full output of the previous stage and materializes its result as Parquet in
the shared directory. All stages but the last preserve the input columns, including extra columns
of any name. Texts are never truncated, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT``
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from ridemix.llm import minhash, mixing, pieces, quality, secret_scan
from ridemix.llm.staging import stage
from ridemix.sources.sinks import output_folder
from ridemix.sources.tables import load


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, fail a quality rule or come from low-quality sources.

    Values equal to a threshold pass. Rows with no source are checked against the rules only, and
    duplicate rows are kept or dropped together. Nulls in other columns have no effect.
    """
    return quality.filter_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match when their five-word shingle similarity is at least 80%. Rows with null or empty
    text or a null id never match and are kept. Exact duplicate rows are reduced to one. Nulls in
    other columns have no effect.
    """
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, merging overlapping matches.

    All rows are kept, including duplicates and rows with nulls. ``n_chars`` is recomputed and is
    null when the text is null.
    """
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that source weights cycle through 1, 2, 3. Copies keep their id.

    The null source sorts last, and null or empty text has a word count of zero. Duplicate rows are
    counted individually and get the same number of copies, even if their id is null.
    """
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for every row, including upsampled copies.

    ``decoded_sha256`` hashes the decoded ids so consumers can check them against the source text.
    Null or empty text yields no tokens, null ids are preserved, and other columns are dropped.
    """
    return pieces.encode(docs, with_decoded=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Extra columns of any name are passed through to the last stage. Texts are never truncated, and
    empty input produces empty output.
    """
    docs = load(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and write the result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder", help="holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with output_folder(spark, args.output) as output_dir:
        run(spark, args.data_folder).write.parquet(output_dir)


if __name__ == "__main__":
    main()
