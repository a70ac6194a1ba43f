"""Cluster verified near duplicates from LSH band keys without enumerating all pairs in a bucket.

1. Exact duplicates are collapsed into one node, so any number of copies costs one comparison.
2. Each bucket's members are compared with its *pivot*, the member with the most bucket collisions
   across all bands. This connects most of a cluster at a cost linear in its size.
3. If a bucket still spans several components, its members outside the pivot's component become
   *probes*. Probes are compared with every other member not pruned by an exact bound, so no link
   between candidates is missed.

Documents to be compared form a comparison group, identified by the ``team`` column. Comparisons
run in tiles of bounded size, and each tile emits only the edges needed to connect its matches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ridemix.llm.components import connected_components
from ridemix.llm.staging import stage
from ridemix.llm.tasks import Batches, map_batches, group_sorted_batches
from ridemix.operators.joins import LookupTable

# Preprocesses a tile's texts and returns a function (probe index, candidate indices) -> match mask.
Verifier = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Takes comparison groups and their texts, and returns smaller groups that retain every true match.
CandidateFilter = Callable[[DataFrame, DataFrame], DataFrame]

# Approximate size in bytes of one side of a tile, including a fixed overhead per text.
_SIDE_BYTES = 1 << 20
_TEXT_OVERHEAD = 8 << 10
_LINKS_PER_BATCH = 10_000


def link_documents(
    texts: DataFrame,
    signatures: DataFrame,
    verifier: Verifier,
    prefilter: CandidateFilter | None = None,
) -> DataFrame:
    """Add ``component_id`` to each signature: the smallest id reachable through verified links.

    Args:
        texts: DataFrame with ``doc_id`` and binary ``text``.
        signatures: DataFrame with ``doc_id``, ``content_key`` and the ``bands`` array. Documents
            with the same content key are always linked. Rows with a null id or key never are.
        verifier: Verifies candidate pairs that share a band.
        prefilter: Optional filter that prunes probe comparisons that cannot match.
    """
    signatures = stage(signatures, "signatures")
    is_linkable = col("doc_id").isNotNull() & col("content_key").isNotNull()
    canonical_ids = (
        signatures.filter(is_linkable)
        .groupBy("content_key")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    docs = LookupTable(canonical_ids, ["content_key"]).join(signatures, "left")
    docs = docs.withColumn("original", coalesce("original", "doc_id"))

    members = _bucket_members(
        docs.filter(is_linkable & (col("doc_id") == col("original")))
    )
    member_texts = LookupTable(members.select("doc_id").distinct(), ["doc_id"]).join(
        texts, "left_semi"
    )
    size_bytes = octet_length("text") + lit(_TEXT_OVERHEAD).cast("long")
    candidates = stage(
        member_texts.distinct().withColumn("weight", size_bytes), "candidate-texts"
    )

    pivot_groups = members.select(
        col("pivot").alias("team"),
        "doc_id",
        col("doc_id").alias("component_id"),
        (col("doc_id") == col("pivot")).alias("is_probe"),
        (col("doc_id") != col("pivot")).alias("is_target"),
    )
    components = connected_components(
        _compare_candidates(pivot_groups, candidates, verifier)
    )
    groups = _get_unresolved_members(members, components)
    probe_edges = _compare_candidates(
        prefilter(groups, candidates) if prefilter else groups, candidates, verifier
    )
    components = connected_components(components.union(probe_edges))

    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "original"))
    return (
        LookupTable(components.withColumnRenamed("doc_id", "original"), ["original"])
        .join(docs, "left")
        .withColumn("component_id", component_id)
        .drop("original", "content_key", "bands")
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``pivot`` for buckets with more than one document."""
    doc_buckets = signatures.select("doc_id", explode("bands").alias("bucket"))
    bucket_sizes = LookupTable(
        doc_buckets.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    collisions = F.sum("count").over(Window.partitionBy("doc_id"))
    members = stage(
        bucket_sizes.join(doc_buckets).withColumn("mates", collisions), "bucket-members"
    )
    pivot = min_by("doc_id", struct(-col("mates"), "doc_id")).alias("pivot")
    pivots = LookupTable(members.groupBy("bucket").agg(pivot), ["bucket"])
    return pivots.join(members.select("bucket", "doc_id"))


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still have unchecked pairs across components.

    Buckets with connected pivots are merged into one comparison group, so a cluster of near
    duplicates is processed once rather than once per band.
    """
    pivot_components = LookupTable(components.toDF("pivot", "team"), ["pivot"])
    non_pivots = members.filter(col("doc_id") != col("pivot"))
    labelled = pivot_components.join(
        LookupTable(components, ["doc_id"]).join(non_pivots, "left"), "left"
    ).withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "team": coalesce("team", "pivot"),
        }
    )
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component_id") < F.max("component_id")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        LookupTable(unresolved_buckets, ["bucket"])
        .join(labelled, "left_semi")
        .selectExpr(
            "team", "doc_id", "component_id", "component_id != team AS is_probe"
        )
        .distinct()
        .withColumn("is_target", lit(True))
    )


def _compare_candidates(
    groups: DataFrame, candidates: DataFrame, verifier: Verifier
) -> DataFrame:
    """Compare each group's probes with its targets and return the edges between components.

    Each group is split into a grid of tiles, with probes hashed to rows and targets to columns.
    """
    roles = groups.groupBy("team", "doc_id", "component_id").agg(
        *(bool_or(role).alias(role) for role in ("is_probe", "is_target"))
    )
    sized_members = stage(
        roles.join(candidates.select("doc_id", "weight"), "doc_id"), "teams"
    )

    def count_splits(role: str) -> Column:
        total_bytes = F.sum(when(col(role), col("weight")))
        return least(ceil(total_bytes / _SIDE_BYTES), count_if(role))

    spans_components = F.min("component_id") < F.max("component_id")
    grids = (
        sized_members.groupBy("team")
        .agg(
            when(spans_components, count_splits("is_probe")).alias("height"),
            count_splits("is_target").alias("width"),
        )
        .filter("height > 0 AND width > 0")
    )
    row = pmod(xxhash64("doc_id", lit("row")), col("height"))
    column = pmod(xxhash64("doc_id", lit("column")), col("width"))

    def assign_tiles(
        role: str, dimension: str, tile_key: Callable[[Column], Column]
    ) -> Column:
        indices = sequence(lit(0).cast("long"), col(dimension) - 1)
        return when(col(role), transform(indices, tile_key)).otherwise(array())

    tiles = array_union(
        assign_tiles("is_probe", "width", lambda i: xxhash64("team", row, i)),
        assign_tiles("is_target", "height", lambda i: xxhash64("team", i, column)),
    )
    tile_members = (
        LookupTable(grids, ["team"])
        .join(sized_members)
        .join(candidates.drop("weight"), "doc_id")
        .select(
            explode(tiles).alias("tile"),
            "component_id",
            "is_probe",
            "is_target",
            "text",
        )
    )
    num_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tile_members.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile"
    )
    return map_batches(
        partitioned, _link_tiles, "one long, other long", verifier=verifier
    )


def _link_tiles(batches: Batches, verifier: Verifier) -> Batches:
    src_ids, dst_ids = [], []
    for _, tile_batches in group_sorted_batches(batches, "tile"):
        tile = pa.Table.from_batches(tile_batches).to_pydict()
        verify = verifier(tile["text"])
        labels = np.array(tile["component_id"])
        is_target = np.array(tile["is_target"])
        for probe in np.flatnonzero(tile["is_probe"]):
            candidates = np.flatnonzero(is_target & (labels != labels[probe]))
            if len(candidates):
                matched_labels = np.unique(
                    labels[candidates[verify(probe, candidates)]]
                )
                src_ids += [int(labels[probe])] * len(matched_labels)
                dst_ids += matched_labels.tolist()
                labels[np.isin(labels, matched_labels)] = labels[probe]
        if len(src_ids) >= _LINKS_PER_BATCH:
            yield pa.record_batch({"one": src_ids, "other": dst_ids})
            src_ids, dst_ids = [], []
    if src_ids:
        yield pa.record_batch({"one": src_ids, "other": dst_ids})
