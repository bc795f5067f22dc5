"""Detect benchmark contamination in documents using approximate substring matching.

An item that allows up to k edits is split into k + 1 pieces. By the pigeonhole principle, any
passage within k edits contains at least one piece exactly, and an Aho-Corasick automaton finds all
such hits in one pass. Hits are verified with Myers' (1999) bit-parallel edit distance in two
stages, neither of which has false negatives. A vectorised prefilter checks each piece together
with its neighbours, in groups that fit a machine word (Navarro and Baeza-Yates, 1999). The
remaining candidates are then checked against the full item.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    size,
    sort_array,
    struct,
)

from lapcast.llm import batches
from lapcast.llm.corpus import row_key
from lapcast.llm.staging import Workspace, with_start_offset

_LEAKS_TYPE = "array<struct<item_id: bigint, distance: int>>"
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))
_BATCH_BYTES = 1 << 20
_HITS_PER_BATCH = 1 << 14
_WORD_BITS = 64
# The prefilter hashes characters into this many classes. Collisions can only lower a distance.
_N_CHAR_CLASSES = 64


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and ``distance`` of each matched benchmark item.

    Documents and items are NFKC-normalised and case-folded, and each run of non-alphanumeric
    characters is collapsed to one space. An item of normalised length m matches if some passage is
    within ``floor(error_rate * m)`` edits of it. Very short items therefore match almost anywhere.

    The benchmark is broadcast in blocks of at most ``block_chars`` characters plus one item, and
    each block requires one scan of the documents. A single block needs no shuffle.

    Texts and items that are null or have no alphanumeric characters never match. Matches are
    deduplicated by item id (including null), keeping the minimum distance, and sorted by ascending
    id. Every document row is preserved and evaluated independently, including duplicates and rows
    with a null id. An existing ``leaks`` column is overwritten. Either table may be empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and under 1.")
    workspace = Workspace(docs.sparkSession)
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .where("text != ''")
        .distinct()
    )
    items = with_start_offset(items, ["item_id", "text"], F.length("text"))
    items = workspace.keep(
        "items", items.withColumn("block", expr(f"start div {block_chars}"))
    )
    blocks = sorted(row.block for row in items.select("block").distinct().collect())
    if len(blocks) <= 1:
        return docs.withColumn("leaks", _find_leaks(items, error_rate))

    all_leaks = None
    for block in blocks:
        leaks = _find_leaks(items.where(col("block") == block), error_rate)
        block_leaks = workspace.keep(
            f"leaks-{block}", docs.select(row_key(), inline(leaks))
        )
        all_leaks = block_leaks if all_leaks is None else all_leaks.union(block_leaks)
    leaks_by_row = (
        all_leaks.groupBy("row_key", "item_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy("row_key")
        .agg(sort_array(collect_list(struct("item_id", "distance"))).alias("leaks"))
    )
    keyed_docs = docs.drop("leaks").select(struct("*").alias("doc"), row_key())
    joined = keyed_docs.join(leaks_by_row, "row_key", "left")
    return joined.select(
        "doc.*", coalesce("leaks", array().cast(_LEAKS_TYPE)).alias("leaks")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the rows where ``with_leaks`` finds a match, preserving all input columns."""
    nested = docs.select(struct("*").alias("doc"), "doc_id", "text")
    return (
        with_leaks(nested, benchmark, **settings)
        .where(size("leaks") == 0)
        .select("doc.*")
    )


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    min_distance = distance = len(pattern)
    for h_pos, h_neg in _myers_deltas((masks.get(char, 0) for char in text), full_mask):
        distance += (h_pos >> len(pattern) - 1) - (h_neg >> len(pattern) - 1)
        min_distance = min(min_distance, distance)
    return min_distance


def _myers_deltas(match_masks: Iterator, full_mask) -> Iterator[tuple]:
    """Yield the positive and negative horizontal deltas for each edit distance matrix column.

    Deltas are bit vectors with one bit per row, stored as a Python int or as elements of a
    uint64 array.
    """
    v_pos, v_neg = full_mask, full_mask ^ full_mask
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & full_mask
        h_pos = v_neg | (full_mask ^ (diag_zero | v_pos))
        h_neg = diag_zero & v_pos
        yield h_pos, h_neg
        v_pos = (h_neg << 1 | full_mask ^ (diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1


def _find_leaks(items: DataFrame, error_rate: float) -> Column:
    spark = items.sparkSession
    items_bc = spark.sparkContext.broadcast(
        [(row.item_id, row.text) for row in items.collect()]
    )
    get_matcher = batches.cache_per_worker(
        spark, lambda: _BenchmarkMatcher(items_bc.value, error_rate)
    )
    return batches.map_text_batches(
        lambda texts: get_matcher().leaks(texts), _LEAKS_TYPE, _BATCH_BYTES
    )


class _BenchmarkMatcher:
    """Approximate matcher that indexes one block of items as groups of adjacent pieces."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float):
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._kept = np.where(
            np.strings.isalnum(code_points.view("<U1")), code_points, ord(" ")
        )
        normalised = [
            (item_id, self._normalised([text])[0].strip(" \0"))
            for item_id, text in items
        ]
        self._items = [
            (key, text, int(error_rate * len(text))) for key, text in normalised if text
        ]

        postings: dict[str, list[tuple[int, int]]] = {}
        groups, patterns = [], []
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            bounds = [
                len(text) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ]
            group_size = max(_WORD_BITS // (bounds[-1] - bounds[-2]), 1)
            for pieces in np.array_split(
                np.arange(max_edits + 1), max_edits // group_size + 1
            ):
                for piece in pieces:
                    piece_text = text[bounds[piece] : bounds[piece + 1]]
                    postings.setdefault(piece_text, []).append(
                        (len(groups), bounds[piece + 1] - 1)
                    )
                patterns.append(
                    text[bounds[pieces[0]] : bounds[pieces[-1] + 1]][:_WORD_BITS]
                )
                # Some group must have fewer edits than pieces, or the total would exceed max_edits.
                groups.append(
                    (item_idx, bounds[pieces[0]], len(patterns[-1]), len(pieces) - 1)
                )

        self._groups = np.array(groups, np.int64).reshape(-1, 4)
        self._uses = np.array(
            list(chain.from_iterable(postings.values())), np.int64
        ).reshape(-1, 2)
        self._use_offsets = batches.sizes_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._masks = np.zeros((len(groups), _N_CHAR_CLASSES), np.uint64)
        for masks, pattern in zip(self._masks, patterns):
            bits = np.uint64(1) << np.arange(len(pattern), dtype=np.uint64)
            np.bitwise_or.at(masks, _code_points(pattern) % _N_CHAR_CLASSES, bits)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece_text in enumerate(postings):
            self._automaton.add_word(piece_text, piece_id)
        self._automaton.make_automaton()

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the matched item ids and their edit distances for each text."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        batch_text, offsets = self._normalised(
            [text.decode(errors="replace") for text in raw_texts]
        )
        matches: list[dict] = [{} for _ in raw_texts]
        for row, item_idx, start, stop in self._passages(batch_text, offsets):
            item_id, text, max_edits = self._items[item_idx]
            cutoff = min(matches[row].get(item_id, max_edits + 1), max_edits + 1)
            if (
                cutoff
                and (distance := substring_edit_distance(text, batch_text[start:stop]))
                < cutoff
            ):
                matches[row][item_id] = distance
        ordered = [
            sorted(row.items(), key=lambda kv: (kv[0] is not None, kv))
            for row in matches
        ]
        return pa.array(ordered, _LEAKS_ARROW_TYPE)

    def _normalised(self, texts: list[str]) -> tuple[str, np.ndarray]:
        """Normalise, NUL-terminate and concatenate the texts. Return the string and offsets."""
        casefolded = [
            unicodedata.normalize("NFKC", text).casefold() + " " for text in texts
        ]
        chars = self._kept.take(_code_points("".join(casefolded)))
        chars[np.cumsum([len(text) for text in casefolded]) - 1] = 0
        is_space = chars == ord(" ")
        chars = chars[~(is_space & np.roll(is_space, 1))]
        offsets = np.concatenate([[0], np.flatnonzero(chars == 0) + 1])
        return chars.tobytes().decode("utf-32-le"), offsets

    def _passages(self, batch_text: str, offsets: np.ndarray) -> Iterator[list[int]]:
        """Yield ``[row, item_idx, start, stop]`` for each candidate passage to verify."""
        char_classes = (_code_points(batch_text) % _N_CHAR_CLASSES).astype(np.uint8)
        for ends, groups, item_starts in self._piece_hits(batch_text):
            passed = self._group_matches(char_classes, groups, item_starts)
            rows = np.searchsorted(offsets, ends[passed], "right") - 1
            candidates = np.column_stack(
                [rows, self._groups[groups[passed], 0], item_starts[passed]]
            )
            passages: list[list[int]] = []
            for row, item_idx, item_start in np.unique(candidates, axis=0).tolist():
                _, text, max_edits = self._items[item_idx]
                start = max(item_start - max_edits, offsets[row])
                stop = min(item_start + len(text) + max_edits, offsets[row + 1] - 1)
                if (
                    passages
                    and passages[-1][:2] == [row, item_idx]
                    and start <= passages[-1][3]
                ):
                    passages[-1][3] = stop
                else:
                    passages.append([row, item_idx, start, stop])
            yield from passages

    def _piece_hits(
        self, batch_text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of exact hits as end positions, groups and item starts assuming no edits."""
        hits = self._automaton.iter(batch_text) if self._items else iter(())
        while hit_batch := list(chain.from_iterable(islice(hits, _HITS_PER_BATCH))):
            all_ends, piece_ids = np.array(hit_batch).reshape(-1, 2).T
            posting_starts = self._use_offsets[piece_ids]
            n_postings = self._use_offsets[piece_ids + 1] - posting_starts
            for span in batches.batch_slices(n_postings, _HITS_PER_BATCH):
                ends = np.repeat(all_ends[span], n_postings[span])
                groups, ends_in_item = self._uses[
                    batches.concat_ranges(posting_starts[span], n_postings[span])
                ].T
                yield ends, groups, ends - ends_in_item

    def _group_matches(
        self, char_classes: np.ndarray, groups: np.ndarray, item_starts: np.ndarray
    ) -> np.ndarray:
        """Check whether the text around each hit matches its group within the group's edit limit."""
        _, start_in_item, length, max_edits = self._groups[groups].T
        starts = item_starts + start_in_item - max_edits
        last_row = (length - 1).astype(np.uint64)
        masks = self._masks.ravel()
        mask_offsets = groups * _N_CHAR_CLASSES
        match_masks = (
            masks.take(mask_offsets + char_classes.take(starts + column, mode="clip"))
            for column in range((length + 2 * max_edits).max())
        )
        min_distance = distance = length.astype(np.uint64)
        for h_pos, h_neg in _myers_deltas(
            match_masks, ~np.uint64(0) >> (63 - last_row)
        ):
            distance = distance + (h_pos >> last_row) - (h_neg >> last_row)
            min_distance = np.minimum(min_distance, distance)
        return min_distance <= max_edits


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
