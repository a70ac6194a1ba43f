"""Near-duplicate detection by min-max hashing (Ji et al., 2013).

Under a random permutation, the probability that two sets share a minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both halves the permutations needed for a
signature and, because the two are never the same element, slightly reduces the estimate's variance.
Documents that match on a whole LSH band become candidates and are verified on their full sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    floor,
    lit,
    log,
    md5,
    min_by,
    sequence,
    xxhash64,
)

from ridemix.llm.expressions import row_struct, text_or_empty
from ridemix.llm.linking import link_documents
from ridemix.llm.staging import stage
from ridemix.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    list_array,
    map_batches,
    lengths_to_offsets,
    random_numbers,
    mix_hash64,
)
from ridemix.operators.joins import LookupTable

_BLOCK_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 512

# Sets are binned by size on a log scale, in steps of about 1.6%.
_SIZE_BINS_PER_LOG_UNIT = 64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity (inclusive) for two shingle sets to match, in percent.
        band_permutations: Number of permutations per band. Each contributes two values.
        miss_chance: False negative rate: the probability that a pair exactly at the threshold
            shares no band. Determines the number of bands and drops sharply for more similar pairs.
        seed: Seed for the permutations.
    """

    shingle_words: int = 5
    percent: int = 80
    band_permutations: int = 4
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.miss_chance < 1
        ):
            raise ValueError(f"not a usable resemblance: {self}")

    @property
    def bands(self) -> int:
        """Minimum number of bands that keeps the false negative rate within ``miss_chance``."""
        match_prob = (self.percent / 100) ** (2 * self.band_permutations)
        return (
            math.ceil(math.log(self.miss_chance, 1 - match_prob))
            if match_prob < 1
            else 1
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random multipliers, forced to be odd so that each permutes the 32-bit integers."""
        return (
            random_numbers(self.bands * self.band_permutations, self.seed).astype(
                np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles, ignoring ASCII case."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = mix_hash64(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(hashes)
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum of a set under each permutation, as two columns."""
        min_hashes = np.full_like(self._multipliers, np.iinfo(np.uint32).max)
        max_hashes = np.zeros_like(self._multipliers)
        values = shingles.astype(np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=0), out=max_hashes)
        return np.column_stack([min_hashes, max_hashes])

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a 64-bit key."""
        bands = signatures.reshape(len(signatures), self.bands, -1)
        factors = random_numbers(bands[0].size, self.seed + 1).reshape(self.bands, -1)
        return (bands * factors).sum(axis=2).view(np.int64)


def find_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    A text shorter than one shingle counts as a single shingle, and long texts are not truncated.
    Null, empty and blank texts are never linked. Rows with a null id are also never linked, and
    are kept with a null component. Rows with the same id are treated as one document and share its
    result. Other columns are ignored. Empty input produces an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    schema = "doc_id long, n_shingles long, content_key binary, bands array<long>"
    signatures = map_batches(
        texts, _compute_signatures, schema, resemblance=resemblance
    )
    clustered = link_documents(
        texts,
        signatures,
        partial(_JaccardVerifier, resemblance),
        partial(_filter_by_set_size, resemblance),
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return clustered.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate to one row per :func:`find_near_duplicates` cluster, preserving all columns.

    If several rows share a kept id and text, the one that sorts first as a string is retained.
    """
    duplicates = LookupTable(
        find_near_duplicates(docs, resemblance)
        .groupBy("doc_id")
        .agg(every("kept").alias("kept"), count("*").alias("copies"))
        .filter("NOT kept OR copies > 1"),
        ["doc_id"],
        repeated=count_if("kept"),
    )
    packed_docs = docs.select("doc_id", row_struct(docs.columns).alias("document"))
    deduplicated = duplicates.join(packed_docs, "left_anti").select("document")
    if duplicates.figures["repeated"]:
        repeated = (
            duplicates.join(packed_docs)
            .filter("kept")
            .groupBy("doc_id", md5("document.text"))
        )
        first_doc = min_by("document", col("document").cast("string")).alias("document")
        deduplicated = deduplicated.union(repeated.agg(first_doc).select("document"))
    return deduplicated.select("document.*")


def _compute_signatures(batches: Batches, resemblance: MinHashConfig) -> Batches:
    for docs in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        shingle_sets = [resemblance.shingles(text) for text in docs["text"].to_pylist()]
        keys = resemblance.band_keys(
            np.stack([resemblance.signature(s) for s in shingle_sets])
        )
        digests = [xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].combine_chunks(),
                "n_shingles": list(map(len, shingle_sets)),
                "content_key": pa.array(digests, pa.binary()),
                "bands": list_array(
                    keys.ravel(), [resemblance.bands] * len(shingle_sets)
                ),
            }
        )


def _filter_by_set_size(
    resemblance: MinHashConfig, teams: DataFrame, texts: DataFrame
) -> DataFrame:
    """Split comparison groups into set size bins and route each probe only to bins it could match.

    Shingles unique to a set within its group limit its overlap with other sets, which bounds the
    size of any match. This prunes pages that share a template but have too much unique content.
    """
    keyed_texts = texts.select("doc_id", xxhash64("text").alias("set_key"), "text")
    members = teams.join(keyed_texts, "doc_id")
    schema = f"{members.drop('text').schema.toNullable().toDDL()}, size long, shingles array<long>"
    shingle_sets = stage(
        map_batches(members, _list_shingles, schema, resemblance=resemblance),
        "open-sets",
    )
    unique_counts = (
        shingle_sets.select("team", "set_key", explode("shingles").alias("shingle"))
        .groupBy("team", "shingle")
        .agg(F.min("set_key").alias("set_key"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("team", "set_key")
        .agg(count("*").alias("private"))
    )
    size, percent = col("size"), resemblance.percent
    max_overlap = size - coalesce("private", lit(0))
    size_bounds = {
        "smallest": ceil(size * percent / 100),
        "largest": floor(max_overlap * (100 + percent) / percent) - size,
    }
    with_bounds = (
        shingle_sets.drop("shingles")
        .join(unique_counts, ["team", "set_key"], "left")
        .withColumns(size_bounds)
    )
    candidates = stage(
        with_bounds.filter("smallest BETWEEN 1 AND largest"), "viable-sets"
    )

    def get_size_bin(column: str) -> Column:
        return floor(log(column) * _SIZE_BINS_PER_LOG_UNIT)

    targets = candidates.withColumns(
        {"size_class": get_size_bin("size"), "is_probe": lit(False)}
    )
    size_bins = targets.groupBy("team", "size_class").agg(
        F.min("size").alias("least_size")
    )
    probe_bin = explode(sequence(get_size_bin("smallest"), get_size_bin("largest")))
    probe_columns = {"size_class": probe_bin, "is_target": lit(False)}
    probes = candidates.filter("is_probe").withColumns(probe_columns)
    routed_probes = (
        LookupTable(size_bins, ["team", "size_class"])
        .join(probes)
        .filter("least_size <= largest")
    )
    combined = targets.unionByName(routed_probes.drop("least_size"))
    return combined.withColumn("team", xxhash64("team", "size_class")).select(
        *teams.columns
    )


def _list_shingles(batches: Batches, resemblance: MinHashConfig) -> Batches:
    for docs in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        shingle_sets = [resemblance.shingles(text) for text in docs["text"].to_pylist()]
        sizes = list(map(len, shingle_sets))
        shingles = list_array(np.concatenate(shingle_sets).view(np.int64), sizes)
        with_sizes = docs.drop_columns("text").append_column("size", pa.array(sizes))
        yield from with_sizes.append_column(
            "shingles", shingles
        ).combine_chunks().to_batches()


class _JaccardVerifier:
    """Verifies candidate pairs within a batch of texts by exact Jaccard similarity."""

    def __init__(self, resemblance: MinHashConfig, texts: list[bytes]) -> None:
        shingle_sets = [resemblance.shingles(text) for text in texts]
        self._percent = resemblance.percent
        self._sizes = np.array(list(map(len, shingle_sets)))
        self._starts = lengths_to_offsets(self._sizes)
        self._codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]

    def __call__(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self._codes), bool)
        in_probe[self._codes[self._starts[probe] : self._starts[probe + 1]]] = True
        intersection = np.diff(
            np.searchsorted(np.flatnonzero(in_probe[self._codes]), self._starts)
        )
        union = self._sizes + self._sizes[probe] - intersection
        return ((intersection > 0) & (100 * intersection >= self._percent * union))[
            candidates
        ]
