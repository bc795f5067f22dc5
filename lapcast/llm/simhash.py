"""Near-duplicate detection using SimHash (Charikar, 2002) and BK-trees.

A single tree of all fingerprints would not fit on one machine, so fingerprints are sharded by bit
blocks such that any pair within the Hamming radius shares a shard (Manku et al., 2007). Each tree
is searched in the partition where it was built. A skewed shard is split into trees of bounded size,
which are broadcast to the tasks holding the shard's other fingerprints. The search is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    struct,
)

from lapcast.llm import batches, bk_trees
from lapcast.llm.components import connected_components
from lapcast.llm.corpus import row_key
from lapcast.llm.staging import (
    Workspace,
    fits_broadcast,
    join_salted,
    get_shuffle_partitions,
)
from lapcast.operators.skew import Groups

_BATCH_BYTES = 1 << 20
# Matches up to 1 MB of text, extended to the end of the last word.
_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)
_TARGET_SHARD_SIZE = 64


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, and each connected
    component is identified by its smallest ``doc_id``. Null texts and texts without words have
    fingerprint zero, so they form one group. There is one output row per input row, including
    duplicates. ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input produces empty output.
    """
    members, groups = _grouped(docs, shingle_words, max_distance, tree_size)
    return join_salted(members, groups, "fingerprint", "row_key").select(
        "row_key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 2048,
) -> DataFrame:
    """Deduplicate to one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    _, groups = _grouped(docs, shingle_words, max_distance, tree_size)
    # Compare keys as strings, because a join on structs would not reuse the window's shuffle.
    canonical_keys = groups.select(col("keeper").cast("string").alias("key")).distinct()
    return (
        docs.select(struct("*").alias("doc"), row_key().cast("string").alias("key"))
        .withColumn(
            "copy", row_number().over(Window.partitionBy("key").orderBy(lit(0)))
        )
        .where("copy = 1")
        .join(canonical_keys, "key", "left_semi")
        .select("doc.*")
    )


def simhash(shingle_words: int = 3) -> Column:
    """Compute the text's SimHash as a bigint: the bits set in over half of its shingle hashes.

    Text is split on ASCII whitespace, only A-Z is lowercased, and shingles are hashed with XXH64.
    Repeated shingles count every time. A text shorter than ``shingle_words`` is a single shingle.
    """

    def hash_text(text: bytes) -> bytes:
        votes, n_shingles, words = np.zeros(64, np.int64), 0, []
        for chunk in _CHUNK_PATTERN.finditer(text):
            words = (
                words[max(len(words) - shingle_words + 1, 0) :]
                + chunk[0].lower().split()
            )
            is_short = chunk.end() == len(text) and not n_shingles
            width = min(shingle_words, len(words)) if is_short else shingle_words
            shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8"
            )
            votes += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.int32)
            )
            n_shingles += len(hashes)
        return np.packbits(2 * votes > n_shingles).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, "<i8"))

    return batches.map_text_batches(hash_batch, "bigint", _BATCH_BYTES)


def find_links(
    fingerprints: DataFrame, radius: int, tree_size: int = 2048
) -> DataFrame:
    """Return edges with the same connectivity as all distinct fingerprint pairs within ``radius``.

    Each task reduces its pairs to one edge per fingerprint by union-find. The input is read twice.
    """
    spark = fingerprints.sparkSession
    trees = Workspace(spark).keep(
        "trees", _build_shard_trees(fingerprints, radius, tree_size)
    )
    same_part = trees.select("nodes", "slots", col("nodes").alias("queries"))
    cross_part = _build_cross_part_queries(trees, radius).select(same_part.columns)

    def search_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_bytes(batch_iter, "queries", _BATCH_BYTES):
            nodes, offsets = batches.unpack(batch["nodes"], np.uint64)
            slots, _ = batches.unpack(batch["slots"], np.int32)
            queries, query_offsets = batches.unpack(batch["queries"], np.uint64)
            signed = np.concatenate([nodes, queries]).view(np.int64)
            values, ids = np.unique(signed, return_inverse=True)
            roots = np.arange(len(values))
            tree_idx = batches.offsets_to_row_indices(query_offsets)
            pairs = bk_trees.search(nodes, slots, offsets, queries, tree_idx, radius)
            for query_idx, node_idx in pairs:
                bk_trees.union_sets(roots, ids[len(nodes) + query_idx], ids[node_idx])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"one": values[non_roots], "other": values[roots[non_roots]]}
            )

    return same_part.union(cross_part).mapInArrow(
        search_partition, "one bigint, other bigint"
    )


def shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within ``radius`` match under at least one.

    The 64 bits are split into blocks, and each mask omits ``radius`` blocks. Larger inputs use more
    blocks and therefore longer keys, which keeps shards small without changing which pairs match.
    """
    if not 0 <= radius <= 16:
        raise ValueError("The greatest distance must be from 0 to 16 bits.")
    for n_key_blocks in range(1, 4):
        n_blocks = radius + n_key_blocks
        if n_fingerprints <= _TARGET_SHARD_SIZE * 2 ** (64 * n_key_blocks // n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, n_key_blocks)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Build a BK-tree per sorted ``part`` of each shard, recording the bits common to its nodes."""
    masks = lit(shard_masks(fingerprints.count(), radius)).cast("array<bigint>")
    sharded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    sharded = sharded.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS shard", "fingerprint"
    )
    parts = (
        Groups.measure(sharded, "shard")
        .with_row_number(sharded, ["fingerprint"], "place")
        .groupBy("shard", expr(f"(place - 1) div {tree_size}").alias("part"))
        .agg(
            bit_and("fingerprint").alias("ones"),
            bitwise_not(bit_or("fingerprint")).alias("zeros"),
            collect_list("fingerprint").alias("nodes"),
        )
        .where(f"size(nodes) >= {min(tree_size, 2)} OR part > 0")
    )

    def build_trees(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            sizes = batch["nodes"].value_lengths().to_numpy()
            for row_slice in batches.batch_slices(sizes, _BATCH_BYTES // 8):
                nodes = batch["nodes"][row_slice].flatten().to_numpy().view(np.uint64)
                offsets = batches.sizes_to_offsets(sizes[row_slice])
                slots = batches.pack(bk_trees.build_trees(nodes, offsets), offsets)
                trees = (
                    batch[row_slice].drop_columns("nodes").append_column("slots", slots)
                )
                yield trees.append_column("nodes", batches.pack(nodes, offsets))

    # Repartition by part to distribute a skewed shard, and therefore its searches, across tasks.
    repartitioned = parts.repartition(
        get_shuffle_partitions(parts.sparkSession), "shard", "part"
    )
    schema = "shard bigint, part bigint, ones bigint, zeros bigint, slots binary, nodes binary"
    return repartitioned.mapInArrow(build_trees, schema)


def _build_cross_part_queries(trees: DataFrame, radius: int) -> DataFrame:
    """Pair each shard's overflow trees with every earlier part that could match, as ``queries``."""
    overflow = trees.where("part > 0")
    query_parts = trees.selectExpr(
        "shard", "part AS visitor", "struct(ones, zeros) AS other", "nodes AS queries"
    )
    # Lower bound on Hamming distance: the bits that differ for every pair across the two parts.
    min_distance = expr("bit_count((ones & other.zeros) | (zeros & other.ones))")
    is_candidate = (col("visitor") < col("part")) & (min_distance <= radius)
    if fits_broadcast(overflow):
        return query_parts.join(broadcast(overflow), "shard").where(is_candidate)

    # Joining on shard alone would send every part of a skewed shard to a single task.
    return (
        overflow.drop("nodes", "slots")
        .withColumn("visitor", explode(sequence(lit(0), col("part") - 1)))
        .join(query_parts, ["shard", "visitor"])
        .where(is_candidate)
        .join(overflow.drop("ones", "zeros"), ["shard", "part"])
    )


def _grouped(
    docs: DataFrame, shingle_words: int, radius: int, tree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Map row keys to fingerprints, and fingerprints to their group's canonical row, ``keeper``."""
    workspace = Workspace(docs.sparkSession)
    members = docs.select(row_key(), simhash(shingle_words).alias("fingerprint"))
    members = workspace.keep("members", members)
    sort_key = struct(isnull("row_key.doc_id").alias("has_no_id"), "row_key")
    vertices = members.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    vertices = workspace.keep("classes", vertices)

    components = connected_components(
        find_links(vertices.select("fingerprint"), radius, tree_size)
    )
    joined = vertices.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    labeled = workspace.keep(
        "rooted", joined.withColumn("root", coalesce("root", "fingerprint"))
    )
    workspace.drop("classes")
    canonical_keys = labeled.groupBy("root").agg(
        F.min("rank")["row_key"].alias("keeper")
    )
    groups = join_salted(labeled.drop("rank"), canonical_keys, "root", "fingerprint")
    return members, groups.drop("root")
