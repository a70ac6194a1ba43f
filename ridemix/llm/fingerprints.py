"""Edit distance fingerprints using the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans a text and emits one character per step. A random bit, shared by all texts and
determined by the step and the character, decides whether the walk advances. After an insertion or
deletion, the walks over two texts drift until they realign and emit the same output again. A small
edit distance therefore maps to a small Hamming distance.

A fingerprint holds an 8-bit hash for each of a shared sample of steps from several walks. Texts
that match on a whole band of samples become candidates and are verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    md5,
    sequence,
    size,
    substring,
    unhex,
    when,
    xxhash64,
)

from ridemix.llm.expressions import let, text_or_empty
from ridemix.llm.linking import link_documents
from ridemix.llm.tasks import (
    rebatch_by_bytes,
    lengths_to_offsets,
    random_numbers,
    mix_hash64,
    ship_library,
)

# Each walk hashes characters into four classes with one random bit each, so a group of four
# characters takes one byte and one table lookup. The random bits repeat every _PERIOD steps.
_KINDS, _GROUP, _PERIOD = 4, 4, 1024
_PADDING = "\uffff"
_BLOCK_BYTES = 2 << 20
_MIN_LANES = 48
_STEP_CHOICES = 64

# Number of columns of the edit distance matrix computed per strip.
_STRIP_SIZE = 128


@dataclass(frozen=True)
class EditDistanceLimit:
    """Maximum edit distance between two near duplicates.

    Attributes:
        percent: Edits allowed per 100 code points of the longer text.
        at_least: Edits always allowed, regardless of text length.
    """

    percent: int = 10
    at_least: int = 8

    @classmethod
    def of(cls, max_edits: EditDistanceLimit | int) -> EditDistanceLimit:
        """Convert an integer to a length-independent limit, or return an existing limit as is."""
        return max_edits if isinstance(max_edits, cls) else cls(0, max_edits)

    def for_length(self, length: int) -> int:
        """Return the number of edits allowed when the longer text has ``length`` code points."""
        return max(self.at_least, length * self.percent // 100)


@dataclass(frozen=True)
class EmbeddingConfig:
    """Embedding parameters. Fingerprints are only comparable if built with the same config.

    Attributes:
        walks: Number of independent walks. If one diverges after an edit, the others compensate.
        samples_per_walk: Number of steps sampled per walk, one byte each.
        band_samples: Number of samples per LSH band.
        seed: Seed for the random bits and the sampled steps.
    """

    walks: int = 4
    samples_per_walk: int = 64
    band_samples: int = 8
    seed: int = 0

    def fingerprint(self, text: Column) -> Column:
        """Compute a binary fingerprint of the full, untruncated text. Null is treated as empty."""
        ship_library(SparkSession.active())

        @arrow_udf("binary")
        def fingerprint(texts: pa.Array) -> pa.Array:
            embedder = _get_embedder(self)
            batch = pa.record_batch({"text": texts.fill_null("")})
            chunks = (
                block["text"].to_pylist()
                for block in rebatch_by_bytes([batch], "text", _BLOCK_BYTES)
            )
            return pa.array(
                [bytes(row) for chunk in chunks for row in embedder.sample(chunk)],
                "binary",
            )

        return fingerprint(text)

    def bands(self, fingerprint: Column) -> Column:
        """Return one hash key per LSH band of a fingerprint."""
        keys = (
            xxhash64(lit(start), substring(fingerprint, start, self.band_samples))
            for start in range(
                1, self.walks * self.samples_per_walk + 1, self.band_samples
            )
        )
        return array(*keys)

    def are_near_copies(
        self,
        texts: Sequence[Column],
        fingerprints: Sequence[Column],
        max_edits: EditDistanceLimit | int = EditDistanceLimit(),
    ) -> Column:
        """Check whether :func:`find_near_duplicates_by_edit_distance` would link two texts.

        Only pairs whose fingerprints share a band are verified.
        """
        ship_library(SparkSession.active())
        limit = EditDistanceLimit.of(max_edits)

        @arrow_udf("boolean")
        def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
            is_match = left.is_valid().to_numpy(zero_copy_only=False, writable=True)
            for i in np.flatnonzero(is_match):
                pair = [_code_points(side[i].as_py()) for side in (left, right)]
                is_match[i] = within_edit_distance(
                    *pair, limit.for_length(max(map(len, pair)))
                )
            return pa.array(is_match)

        is_candidate = arrays_overlap(*map(self.bands, fingerprints))
        return verify_pairs(
            *(when(is_candidate, coalesce(text, lit(""))) for text in texts)
        )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples, from 0 to 1, corrected for hash collisions."""

    def match_ratio(pair: Column) -> Column:
        matches = F.filter(
            sequence(lit(1), F.length(pair[0])),
            lambda pos: substring(pair[0], pos, 1) == substring(pair[1], pos, 1),
        )
        return size(matches) / F.length(pair[0])

    return greatest(lit(0.0), (256 * let(array(left, right), match_ratio) - 1) / 255)


def find_near_duplicates_by_edit_distance(
    docs: DataFrame,
    max_edits: EditDistanceLimit | int = EditDistanceLimit(),
    embedding: EmbeddingConfig = EmbeddingConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents by edit distance.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the connected
    component) for each input row.

    Two texts are linked if they share a band and their Levenshtein distance in code points is at
    most ``max_edits`` (inclusive), which defaults to a percentage of the longer text. Identical
    texts, including null and empty ones, are always linked. For other pairs, recall improves with
    text length relative to the number of edits.

    Rows with a null id get a null component, and rows with the same id are treated as one
    document. Other columns are ignored. Empty input produces an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    signatures = texts.select(
        "doc_id",
        unhex(md5("text")).alias("content_key"),
        embedding.fingerprint(col("text")).alias("fingerprint"),
    ).withColumn("bands", embedding.bands(col("fingerprint")))
    binary_texts = texts.withColumn("text", col("text").cast("binary"))
    return link_documents(
        binary_texts,
        signatures,
        partial(_EditDistanceVerifier, EditDistanceLimit.of(max_edits)),
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _RandomWalkEmbedder:
    """Runs an embedding's random walks using precomputed lookup tables and sample steps."""

    def __init__(self, embedding: EmbeddingConfig) -> None:
        self._count = embedding.walks
        seed = 3 * embedding.seed
        self._sorters = random_numbers(self._count, seed).astype(np.uint32) | 1

        # Dwell time (steps spent on a character), indexed by arrival step, walk and class.
        shape = (_PERIOD, self._count, _KINDS)
        advances = (
            (random_numbers(np.prod(shape), seed + 1) & 1).astype(bool).reshape(shape)
        )
        advances[::32] = True
        self._stays = np.ones(shape, np.int64)
        for step in reversed(range(_PERIOD)):
            self._stays[step] += ~advances[step] * self._stays[(step + 1) % _PERIOD]

        # Dwell time per character group, indexed by arrival step and a packed (walk, group) code.
        arrival, walk, group = np.ogrid[:_PERIOD, : self._count, :256]
        time = arrival
        for pos in range(_GROUP):
            time = time + self._stays[time % _PERIOD, walk, (group >> 2 * pos) % _KINDS]
        self._group_stays = (time - arrival).astype(np.uint8).reshape(_PERIOD, -1)
        self._group_rows = list(map(bytes, self._group_stays))

        # Reservoir sampling: for each sample, list the ascending steps at which a size-1 reservoir
        # is replaced. The last such step within a walk is uniformly distributed over that walk,
        # and is the same for walks of similar length.
        shape = (self._count, embedding.samples_per_walk, _STEP_CHOICES)
        draws = ((random_numbers(np.prod(shape), seed + 2) >> 11) + 1).reshape(
            shape
        ) / 2.0**53
        self._steps = np.zeros(shape, np.int64)
        for i in range(1, _STEP_CHOICES):
            next_steps = (self._steps[..., i - 1] + 1) / draws[..., i]
            self._steps[..., i] = np.minimum(next_steps, 2**40)

    def sample(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of sampled fingerprint bytes per text."""
        padded = [text + _PADDING * (_GROUP - len(text) % _GROUP) for text in texts]
        lengths = np.array(list(map(len, padded))) // _GROUP
        code_points = _code_points("".join(padded)).reshape(-1, _GROUP)
        codes = np.zeros((self._count, len(code_points)), np.uint16)
        for walk, multiplier in enumerate(self._sorters):
            classes = (code_points * multiplier >> 30).astype(np.uint16)
            codes[walk] = 256 * walk + sum(
                classes[:, pos] << 2 * pos for pos in range(_GROUP)
            )
        dwell_times = self._walk(codes.ravel(), np.tile(lengths, self._count)).reshape(
            codes.shape
        )
        return np.hstack(
            list(
                self._read(code_points, lengths_to_offsets(lengths), codes, dwell_times)
            )
        )

    def _walk(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each group's dwell time, vectorizing across lanes until only a few remain."""
        dwell_times = np.empty(len(codes), np.uint8)
        order = np.argsort(-lengths)
        positions = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        ends = positions + lengths
        lane_times = np.zeros(len(lengths), np.int64)
        vectorized_length = lengths[_MIN_LANES] if len(lengths) > _MIN_LANES else 0
        table = self._group_stays.ravel()
        width = self._group_stays.shape[1]
        for num_lanes in np.searchsorted(
            -lengths, -np.arange(vectorized_length)
        ).tolist():
            pos, time = positions[:num_lanes], lane_times[:num_lanes]
            dwell_times[pos] = dwell_time = table[
                (time & (_PERIOD - 1)) * width + codes[pos]
            ]
            time += dwell_time
            pos += 1
        rows = self._group_rows
        for lane in np.flatnonzero(positions < ends):
            tail, time = slice(positions[lane], ends[lane]), int(lane_times[lane])
            end_times = [
                time := time + rows[time % _PERIOD][code]
                for code in codes[tail].tolist()
            ]
            dwell_times[tail] = np.diff(end_times, prepend=lane_times[lane])
        return dwell_times

    def _read(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        codes: np.ndarray,
        dwell_times: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield, for each walk, the hashes of its sampled (step, emitted character) pairs."""
        for walk, choices in enumerate(self._steps):
            arrivals = lengths_to_offsets(dwell_times[walk])
            start_times, durations = arrivals[offsets[:-1], None], np.diff(
                arrivals[offsets]
            )
            steps = np.column_stack(
                [row[np.searchsorted(row, durations) - 1] for row in choices]
            )
            groups = np.searchsorted(arrivals, start_times + steps, side="right") - 1
            time = arrivals[groups] - start_times
            char_index = 0
            for pos in range(_GROUP - 1):
                classes = (codes[walk, groups] >> 2 * pos) % _KINDS
                time += self._stays[time % _PERIOD, walk, classes]
                char_index += time <= steps
            samples = (steps << 21 | code_points[groups, char_index]).astype(np.uint64)
            yield mix_hash64(samples + random_numbers(len(choices), walk)).astype(
                np.uint8
            )


@lru_cache(maxsize=2)
def _get_embedder(embedding: EmbeddingConfig) -> _RandomWalkEmbedder:
    return _RandomWalkEmbedder(embedding)


class _EditDistanceVerifier:
    """Verifies candidate pairs within a batch of texts by edit distance."""

    _PROFILE_BINS = 1024

    def __init__(self, limit: EditDistanceLimit, texts: list[bytes]) -> None:
        self._texts = [_code_points(text.decode()) for text in texts]
        self._limits = np.array([limit.for_length(len(text)) for text in self._texts])
        bigram_bins = (
            (text[:-1] * 97 + text[1:]) % self._PROFILE_BINS for text in self._texts
        )
        self._profiles = np.stack(
            [np.bincount(bins, minlength=self._PROFILE_BINS) for bins in bigram_bins]
        )

    def __call__(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        # Prefilter on bigram counts: one edit removes at most two bigrams and adds at most two.
        l1_distances = np.abs(self._profiles[candidates] - self._profiles[probe]).sum(
            axis=1
        )
        limits = np.maximum(self._limits[candidates], self._limits[probe])
        is_match = l1_distances <= 4 * limits
        for i in np.flatnonzero(is_match):
            is_match[i] = within_edit_distance(
                self._texts[probe], self._texts[candidates[i]], int(limits[i])
            )
        return is_match


def within_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Check whether the edit distance is at most ``limit``.

    The common prefix and suffix cost no edits and are stripped. Smaller limits are tried first, so
    the cost for long near duplicates scales with their actual distance.
    """
    short, long = sorted((left, right), key=len)
    if len(long) - len(short) > limit:
        return False
    for _ in ("start", "end"):
        common_length = np.append(short != long[: len(short)], True).argmax()
        short = short[common_length:][::-1]
        long = long[common_length:][::-1]
    trial_limit = len(long) - len(short) + _STRIP_SIZE
    while 4 * trial_limit < limit:
        if _within_banded_edit_distance(short, long, trial_limit):
            return True
        trial_limit *= 4
    return _within_banded_edit_distance(short, long, limit)


def _within_banded_edit_distance(
    short: np.ndarray, long: np.ndarray, limit: int
) -> bool:
    """Run Myers' bit-parallel algorithm on the diagonals reachable within ``limit`` edits.

    Rows ``top`` to ``bottom`` of a matrix column are stored as the first value plus bit vectors of
    the positive (``vp``) and negative (``vn``) vertical deltas. Values never decrease along a
    diagonal, so the check exits early once the diagonal ending in the last cell exceeds the limit.
    """

    def value_at(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_value + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )

    length_diff = len(long) - len(short)
    slack = (limit - length_diff) // 2
    top = bottom = top_value = vp = vn = 0
    for start in range(0, len(short), _STRIP_SIZE):
        end = min(start + _STRIP_SIZE, len(short))
        new_top = max(start - slack, 0)
        new_bottom = min(end + length_diff + slack, len(long))
        vp |= (1 << new_bottom - top) - (1 << bottom - top)
        top_value, vp, vn = value_at(new_top), vp >> new_top - top, vn >> new_top - top
        top, bottom, row_mask = new_top, new_bottom, (1 << new_bottom - new_top) - 1

        alphabet, char_indices = np.unique(short[start:end], return_inverse=True)
        packed = np.packbits(
            alphabet[:, None] == long[top:bottom], axis=1, bitorder="little"
        )
        match_masks = [int.from_bytes(bits.tobytes(), "little") for bits in packed]
        for char_index in char_indices.tolist():
            xv = match_masks[char_index] | vn
            d0 = ((xv & vp) + vp) ^ vp | xv
            hp = (vn | row_mask ^ (d0 | vp)) << 1 | 1
            vp = ((d0 & vp) << 1 | row_mask ^ (d0 | hp)) & row_mask
            vn = d0 & hp & row_mask
        top_value += end - start
        if value_at(end + length_diff) > limit:
            return False
    return True
