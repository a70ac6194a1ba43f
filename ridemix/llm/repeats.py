"""Exact substring deduplication using suffix order and longest common prefixes (LCP).

A corpus-wide suffix array cannot be distributed across machines, so the corpus is first partitioned
such that identical windows always end up together. The *anchor* of a window is its minimizer: the
minimum hash of its fixed-length substrings. Adjacent windows with the same anchor form a
*fragment*.

* A fragment whose anchor occurs once contains no duplicates, so its bytes are never shuffled.
* Identical fragments collapse into one *variant* with a copy count, however many copies exist.
* Variants are batched by anchor, and :mod:`ridemix.llm.bwt` builds the Burrows-Wheeler transform
  (BWT) and LCP array of each batch. A window is repeated if it matches an adjacent window in suffix
  order, or if its variant has multiple copies.
* A skewed anchor with too many variants for one task is split recursively, using anchors computed
  from longer substrings.

Nothing is sampled or capped, so the result matches that of a corpus-wide suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from ridemix.llm import bwt
from ridemix.llm.expressions import text_or_empty
from ridemix.llm.staging import stage
from ridemix.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    resolve_file_system,
    map_batches,
    lengths_to_offsets,
    mix_hash64,
)
from ridemix.operators.joins import LookupTable
from ridemix.sources.storage import StoragePath, scratch_path

WINDOW_BYTES = 200
MAX_VARIANTS = 256

# A text is keyed by its id and content hash. When a variant is split recursively, its anchor and
# hash become the text key.
_TEXT_KEYS = ["owner", "version"]
_VARIANT_KEYS = ["anchor", "variant"]
_FRAGMENT_SCHEMA = (
    "owner long, version long, copies long, start int, length int, anchor long, variant long, "
    "echoes boolean"
)
_SPLIT_BLOCK_BYTES = 1 << 19
_HASH_BATCH_SIZE = 1 << 15
_COLLECTION_BYTES = 1 << 20
_REACH_DIVISOR = 8


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that occurs more than once.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start`` and ``end`` byte offsets) and the remaining bytes as ``kept``. All occurrences are
    removed, including overlapping ones and those within one text, so no tie-breaking is needed.
    Matches never cross text boundaries.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are
    never truncated. Duplicate rows count as repeats of each other. Ids may be null or duplicated,
    and other columns are ignored. Empty input produces an empty result. ``max_variants`` limits the
    variants that one anchor sends to a task and does not affect the result.
    """
    if window < 1 or max_variants < 1:
        raise ValueError("window and max_variants must be positive")
    texts = docs.select(
        "doc_id", text_or_empty().cast("binary").alias("data")
    ).withColumns(
        {
            "owner": coalesce(col("doc_id").cast("long"), lit(0)),
            "version": xxhash64("data"),
            "copies": lit(1).cast("long"),
        }
    )
    reach = (window + 1) // 2
    ranges = _find_repeated_ranges(texts.drop("doc_id"), window, reach, max_variants)
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return (
        LookupTable(ranges.groupBy(*_TEXT_KEYS).agg(spans), _TEXT_KEYS)
        .join(texts, "left")
        .withColumn("spans", coalesce("spans", empty_spans))
        .select(
            "doc_id",
            octet_length("data").cast("long").alias("n_bytes"),
            "spans",
            _remove_spans(col("data"), col("spans")).alias("kept"),
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, reach: int, max_variants: int
) -> DataFrame:
    """Find the maximal repeated byte ranges, using fragments of at most ``reach`` windows."""
    fragments = stage(
        map_batches(
            texts, _split_into_fragments, _FRAGMENT_SCHEMA, window=window, reach=reach
        ),
        "fragments",
    )
    occurrences = F.sum(col("copies") + col("echoes").cast("long")).alias("occurrences")
    shared_anchors = (
        fragments.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    candidates = stage(
        fragments.join(stage(shared_anchors, "shared-anchors"), "anchor", "left_semi"),
        "candidates",
    )
    location = struct(*_TEXT_KEYS, "start", "length")
    variants = stage(
        candidates.groupBy(*_VARIANT_KEYS)
        .agg(F.sum("copies").alias("copies"), F.min(location).alias("at"))
        .select(*_VARIANT_KEYS, "copies", "at.*"),
        "variants",
    )
    variant_bytes = stage(_fetch_variant_bytes(variants, texts), "variant-bytes")
    # When reach is 1, the anchor hashes the whole variant, so it cannot be split further.
    is_skewed = (col("variants") > max_variants) & lit(reach > 1)

    repeated_ranges = variants.filter("copies > 1").select(
        *_VARIANT_KEYS, lit(0), "length"
    )
    repeated_ranges = _search_variants(variant_bytes.filter(~is_skewed), window).union(
        repeated_ranges
    )
    skewed_variants = variant_bytes.filter(is_skewed).select(
        *_VARIANT_KEYS, "copies", "data"
    )
    if not skewed_variants.isEmpty():
        skewed_variants = skewed_variants.withColumnsRenamed(
            dict(zip(_VARIANT_KEYS, _TEXT_KEYS))
        )
        next_reach = max(1, reach // _REACH_DIVISOR)
        repeated_ranges = repeated_ranges.union(
            _find_repeated_ranges(skewed_variants, window, next_reach, max_variants)
        )
    matches = candidates.join(stage(repeated_ranges, "repeated-ranges"), _VARIANT_KEYS)
    return _merge_ranges(
        matches.selectExpr(*_TEXT_KEYS, "start + first AS start", "start + stop AS end")
    )


def _fetch_variant_bytes(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch variant bytes and variant counts for anchors with at least one single-copy variant."""
    unresolved_anchors = (
        variants.groupBy("anchor")
        .agg(count("*").alias("variants"), F.min("copies").alias("fewest"))
        .filter("fewest = 1")
    )
    request = struct(*_VARIANT_KEYS, "copies", "variants", "start", "length")
    requests_by_text = (
        variants.join(stage(unresolved_anchors, "undecided-anchors"), "anchor")
        .groupBy(*_TEXT_KEYS)
        .agg(collect_list(request).alias("at"))
    )
    data = substring("data", col("start") + 1, col("length"))
    return (
        LookupTable(requests_by_text, _TEXT_KEYS)
        .join(texts)
        .select("data", inline("at"))
        .select(*_VARIANT_KEYS, "copies", "variants", data.alias("data"))
    )


def _search_variants(variant_bytes: DataFrame, window: int) -> DataFrame:
    spark = variant_bytes.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        variant_bytes.repartition(num_partitions, "anchor").sortWithinPartitions(
            "anchor"
        ),
        _search_anchor_batches,
        "anchor long, variant long, first int, stop int",
        window=window,
        folder=StoragePath(spark, scratch_path(spark, "transforms")).uri,
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each text."""
    text_window = Window.partitionBy(*_TEXT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = text_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.distinct()
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(cumulative_window))
        .groupBy(*_TEXT_KEYS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_segment(start: Column, end: Column) -> Column:
        return substring(data, start + 1, end - start).cast("string")

    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))
    return array_join(zip_with(starts, ends, extract_segment), "").cast("binary")


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield shifts that double a span from one element up to ``length``; the last may overlap."""
    covered = 1
    while covered < length:
        yield (shift := min(covered, length - covered))
        covered += shift


def _compute_anchors(
    data: np.ndarray, window: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether that anchor is at the start of the window."""
    hashes = data.astype(np.uint64)
    for shift in _doubling_shifts(window - reach + 1):
        mixed = hashes[:-shift] * np.uint64(0x9E3779B97F4A7C15)
        hashes = (mixed ^ (mixed >> 29)) + hashes[shift:]
    min_hashes = hashes = mix_hash64(hashes)
    for shift in _doubling_shifts(reach):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
    return min_hashes, min_hashes == hashes[: len(min_hashes)]


def _split_into_fragments(batches: Batches, window: int, reach: int) -> Batches:
    """Split texts into fragments. ``echoes`` flags those that may contain their anchor twice."""
    for texts in rebatch_by_bytes(batches, "data", _SPLIT_BLOCK_BYTES):
        contents = texts["data"].to_pylist()
        buffer, offsets = b"".join(contents), lengths_to_offsets(
            list(map(len, contents))
        )
        if len(buffer) < window:
            continue
        data = np.frombuffer(buffer, np.uint8)
        anchor_chunks = (
            _compute_anchors(
                data[offset : offset + _HASH_BATCH_SIZE + window - 1], window, reach
            )
            for offset in range(0, len(data) - window + 1, _HASH_BATCH_SIZE)
        )
        anchors, is_anchor_at_start = map(np.concatenate, zip(*anchor_chunks))
        same_as_next = anchors[1:] == anchors[:-1]

        # A run of windows ends when the anchor changes or a window would cross a text boundary.
        limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        split_points = np.union1d(
            np.flatnonzero(~same_as_next) + 1, np.concatenate([offsets[:-1], limits])
        )
        fragment_counts = -(-np.diff(split_points) // reach)
        starts = np.repeat(
            split_points[:-1] - lengths_to_offsets(fragment_counts)[:-1] * reach,
            fragment_counts,
        )
        starts += np.arange(len(starts)) * reach
        stops = np.minimum(starts + reach, np.repeat(split_points[1:], fragment_counts))
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts < limits[row_indices]
        starts, stops, row_indices = (
            starts[in_bounds],
            stops[in_bounds],
            row_indices[in_bounds],
        )

        anchor_repeats = np.flatnonzero(is_anchor_at_start[:-1] & same_as_next)
        ends = stops + window - 1
        digests = [
            xxhash.xxh3_64_intdigest(buffer[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                name: texts[name].to_numpy()[row_indices]
                for name in (*_TEXT_KEYS, "copies")
            }
            | {
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "variant": np.array(digests, np.uint64).view(np.int64),
                "echoes": np.searchsorted(anchor_repeats, starts)
                < np.searchsorted(anchor_repeats, stops - 1),
            }
        )


def _batch_by_anchor(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch anchor-sorted variants into size-bounded tables, keeping each anchor in one table."""
    remainder = None
    for block in rebatch_by_bytes(batches, "data", _COLLECTION_BYTES):
        table = block if remainder is None else pa.concat_tables([remainder, block])
        anchors = table["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start:
            yield table.slice(0, last_anchor_start)
        remainder = table.slice(last_anchor_start)
    if remainder is not None:
        yield remainder


def _search_anchor_batches(batches: Batches, window: int, folder: str) -> Batches:
    """Yield the byte ranges of repeated windows in single-copy variants."""
    store = bwt.RoundFiles(*resolve_file_system(folder))
    for table in _batch_by_anchor(batches):
        strings = table["data"].to_pylist()
        lengths = np.array(list(map(len, strings)))
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        transform = bwt.build_bwt([strings[i] for i in order], window, store)

        matches_previous = transform.common >= window
        is_duplicate = matches_previous | np.append(matches_previous[1:], False)
        is_single_copy = np.repeat(table["copies"].to_numpy()[order] == 1, lengths)
        positions = np.flatnonzero(
            is_duplicate[transform.ranks(lengths)] & is_single_copy
        )
        if not len(positions):
            continue
        offsets = lengths_to_offsets(lengths)
        variant_indices = np.searchsorted(offsets, positions, side="right") - 1
        is_boundary = (np.diff(positions) > 1) | (np.diff(variant_indices) > 0)
        is_run_start, is_run_end = np.append(True, is_boundary), np.append(
            is_boundary, True
        )
        starts = positions - offsets[variant_indices]
        yield pa.record_batch(
            {
                name: table[name].to_numpy()[order[variant_indices[is_run_start]]]
                for name in _VARIANT_KEYS
            }
            | {
                "first": np.int32(starts[is_run_start]),
                "stop": np.int32(starts[is_run_end] + window),
            }
        )
