"""Test SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from lapcast.llm import bk_trees, queries, simhash
from lapcast.llm.components import connected_components
from lapcast.llm.simhash import (
    drop_near_duplicates,
    find_links,
    near_duplicate_groups,
    shard_masks,
)
from lapcast.llm.staging import Workspace
from lapcast.session import MAX_GROUP_ROWS_KEY
from tests.llm.support import (
    NO_BROADCAST_CONF,
    split_ascii_words,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    table,
    collect_tuples,
    with_colliding_columns,
)


def reference_simhash(text: str | None) -> int:
    words = split_ascii_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(
    fingerprints: list[int], radius: int = 3
) -> dict[int, frozenset]:
    clusters = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(list(clusters), 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in clusters[
            left
        ]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def expected_rows(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = reference_clusters([fp for _, fp in doc_fingerprints])
    min_id_by_cluster = {}
    for doc_id, fp in sorted(row for row in doc_fingerprints if row[0] is not None):
        min_id_by_cluster.setdefault(clusters[fp], doc_id)
    return Counter(
        (doc_id, f"{fp:016x}", min_id_by_cluster.get(clusters[fp]))
        for doc_id, fp in doc_fingerprints
    )


def make_clustered_fingerprints(n: int) -> list[int]:
    """Generate distinct signed fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(3)
    fingerprints = [0, -1, 0x1234_5678_9ABC_DEF0]
    while len(set(fingerprints)) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(fingerprints))


def test_bk_tree_search_matches_brute_force():
    nodes = np.array(make_clustered_fingerprints(900)).view(np.uint64)
    offsets = np.array([0, 1, 500, 900])
    tree_ids = np.repeat([0, 1, 2], np.diff(offsets))
    match_batches = bk_trees.search(
        nodes, bk_trees.build_trees(nodes, offsets), offsets, nodes, tree_ids[::-1], 4
    )
    expected_mask = (np.bitwise_count(nodes[:, None] ^ nodes) <= 4) & (
        tree_ids[::-1, None] == tree_ids
    )
    assert sorted(pair for batch in match_batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(expected_mask))
    )


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_fingerprints_at_hamming_distance_three_share_a_shard_key(
    n_fingerprints, n_masks
):
    masks = shard_masks(n_fingerprints, 3)
    assert len(masks) == n_masks
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(sum(bits) & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "radius, tree_size, settings",
    [
        (3, 2048, {}),
        (3, 5, {}),
        (2, 5, {**NO_BROADCAST_CONF, MAX_GROUP_ROWS_KEY: "10"}),
    ],
    ids=["one tree per shard", "broadcast trees", "shuffled trees"],
)
def test_links_yield_same_components_as_brute_force(
    spark, with_settings, radius, tree_size, settings
):
    fingerprints = make_clustered_fingerprints(400)
    with with_settings(settings):
        fingerprints_df = table(
            spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
        )
        roots = collect_tuples(
            connected_components(find_links(fingerprints_df, radius, tree_size))
        )
    expected_roots = {
        fp: min(cluster)
        for fp, cluster in reference_clusters(fingerprints, radius).items()
    }
    assert sorted(roots) == sorted(
        (fp, root) for fp, root in expected_roots.items() if fp != root
    )


def test_skewed_shard_search_is_spread_across_partitions_without_broadcast(
    spark, with_settings
):
    skewed_shard = spark.range(40).selectExpr(
        "0L shard", "id part", "0L ones", "0L zeros", "X'' slots", "X'' nodes"
    )
    settings = {
        **NO_BROADCAST_CONF,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(settings):
        queries_df = simhash._build_cross_part_queries(
            Workspace(spark).keep("trees", skewed_shard), 3
        )
        actual = collect_tuples(
            queries_df.select("visitor", "part", spark_partition_id())
        )
    assert sorted(row[:2] for row in actual) == list(combinations(range(40), 2))
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 2
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 400)],
        (7, 7),
        (900, None),
    ]
    roots = dict(
        collect_tuples(connected_components(table(spark, edges, "a bigint, b bigint")))
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (20, generate_text(1, 3000)),
        (21, generate_text(1, 3000).replace("ka", "KA") + " more"),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    assert Counter(collect_tuples(near_duplicate_groups(docs))) == expected_rows(rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(collect_tuples(deduped_df.select("doc_id", "text"))) == Counter(
        rows[i] for i in (0, 3, 4, 5, 7, 9, 10, 11, 12)
    )


def test_deduplication_shuffles_documents_once(spark, with_settings, capsys):
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(documents(spark, [(1, "a b c"), (None, "d")])).explain(
            "formatted"
        )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("doc#" in columns for columns in exchange_inputs) == 1


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_corpus_clusters_match_reference(spark, season_dir):
    expected = expected_rows(
        read_stored_rows(season_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(collect_tuples(queries.simhash_groups(spark, season_dir))) == expected
    )
