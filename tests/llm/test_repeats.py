"""Test substring deduplication and the run-length index against brute-force references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapcast.llm import anchors, batches, queries
from lapcast.llm.repeats import deduplicate_substrings
from lapcast.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.llm.support import (
    NO_BROADCAST_CONF,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    collect_tuples,
    with_colliding_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40).map(
    bytes
)


def reference_remove_repeats(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[pos : pos + width]) for pos in range(len(text) - width + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        duplicate_mask = np.zeros(len(text), bool)
        for pos in (
            pos for pos, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            duplicate_mask[pos : pos + width] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduped_text = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), deduped_text)
        )
    return results


def assert_removal_matches_reference(
    spark, rows: list[tuple], width: int, **settings
) -> None:
    result_rows = deduplicate_substrings(
        with_colliding_columns(documents(spark, rows)), width, **settings
    ).collect()
    assert {row.key for row in result_rows} == {"mine"}
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(rows, width))


@given(BYTE_STRINGS)
def test_suffix_array(text):
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(BYTE_STRINGS, st.sampled_from([1, 1, 3])), min_size=1, max_size=5
    )
)
def test_matching_statistics(texts_with_counts):
    texts, copy_counts = zip(*texts_with_counts)
    suffixes = [
        text[pos:]
        for text, n in texts_with_counts
        for pos in range(len(text))
        for _ in range(n)
    ]
    substring_counts = Counter(
        suffix[: size + 1] for suffix in suffixes for size in range(len(suffix))
    )
    expected = [
        sum(
            substring_counts[text[pos:end]] > 1 for end in range(pos + 1, len(text) + 1)
        )
        for text in texts
        for pos in range(len(text))
    ]
    index = RunLengthIndex(*batches.unpack(pa.array(texts)), np.array(copy_counts))
    assert index.matching_statistics().tolist() == expected


def test_repetitive_corpus_compresses_to_few_runs():
    data, offsets = batches.unpack(
        pa.array([f"{n} {generate_text(1, 200)} {n}" for n in range(100)])
    )
    assert RunLengthIndex(data, offsets, np.ones(100, int)).n_runs < len(data) / 50


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS | st.just(b""), min_size=1, max_size=5), st.integers(1, 6))
def test_segments_cover_each_window_once_and_equal_windows_share_a_key(
    texts, n_anchors
):
    data, offsets = batches.unpack(pa.array(texts))
    segments = anchors.split_segments(data, offsets, 6, n_anchors)
    raw = data.tobytes()
    key_by_window = {}
    seen = []
    for (row, start, stop, key), weight in zip(
        zip(*segments), segments.weights(raw, 6)
    ):
        windows = [raw[pos : pos + 6] for pos in range(start, stop - 5)]
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        assert weight == 2 or len(set(windows)) == len(windows)
        seen += [(row, pos - offsets[row]) for pos in range(start, stop - 5)]
    assert seen == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 5)
    ]


def test_handles_edge_case_rows_and_boundary_lengths(spark):
    ascii_text = generate_text(30, 900, "ab c def gh i jk")
    at_threshold = ascii_text[:400]
    below_threshold = ascii_text[500:899]
    split_text = ascii_text[1000:1500]
    rows = make_edge_case_rows()
    rows += [
        (20, f"<{at_threshold}>"),
        (21, f"[{at_threshold}]"),
        (22, f"<{below_threshold}>"),
        (23, f"[{below_threshold}]"),
    ]
    rows += [(24, split_text), (25, split_text[:250]), (26, split_text[250:])]
    rows += [
        (27, "x" * 400),
        (28, "y" * 401),
        (29, "é€" * 30_000),
        (30, f"{generate_text(31, 99)}|" * 2),
    ]
    assert_removal_matches_reference(spark, rows, 400)


@pytest.mark.parametrize("width, settings", [(400, {}), (30, NO_BROADCAST_CONF)])
def test_deduplicates_frequent_passage_with_bounded_group_size(
    spark, with_settings, width, settings
):
    rng = random.Random(0)
    passage = generate_text(0, 130)
    excerpts = [passage[rng.randrange(200) : -rng.randrange(1, 200)] for _ in range(80)]
    rows = [
        (n, f"{generate_text(n, 50)} {excerpt} {generate_text(-n - 99, 50)}")
        for n, excerpt in enumerate(excerpts, 1)
    ]
    with with_settings(settings):
        assert_removal_matches_reference(spark, rows, width, group_bytes=3 * width)


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_empty_or_short_input_is_unchanged(spark, rows):
    result_df = deduplicate_substrings(documents(spark, rows)).select(
        "doc_id", "spans", "kept"
    )
    assert collect_tuples(result_df) == [
        (doc_id, [], text.encode()) for doc_id, text in rows
    ]


def test_corpus_report_matches_reference(spark, season_dir):
    expected = []
    for doc_id, spans, deduped_text in reference_remove_repeats(
        read_stored_rows(season_dir, "documents", "doc_id", "text"), 400
    ):
        removed_bytes = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(deduped_text).hexdigest()
        expected.append(
            (
                doc_id,
                removed_bytes + len(deduped_text),
                removed_bytes,
                len(spans),
                digest,
            )
        )
    assert sorted(
        collect_tuples(queries.repeat_removal_report(spark, season_dir))
    ) == sorted(expected)
