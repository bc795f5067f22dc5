"""Subword lattices that sum over all segmentations of a word using the forward algorithm."""

from __future__ import annotations

import base64
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np

from lapcast.llm import batches


class Vocabulary(NamedTuple):
    """A byte-level trie. Each state's transitions are a 256-bit bitmap stored in four ``masks``."""

    masks: np.ndarray
    first_children: np.ndarray
    piece_of_state: np.ndarray
    size: int

    @classmethod
    def read(cls, rank_file: str) -> Vocabulary:
        """Load a tiktoken rank file, where each line starts with a Base64-encoded piece."""
        lines = Path(rank_file).read_bytes().splitlines()
        return cls.of([base64.b64decode(line.split()[0]) for line in lines if line])

    @classmethod
    def of(cls, pieces: list[bytes]) -> Vocabulary:
        """Build a vocabulary, prepending all 256 single bytes so any word can be segmented."""
        unique_pieces = dict.fromkeys(
            [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(unique_pieces)}
        prefixes = {
            piece[:length] for piece in piece_ids for length in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        edges = np.array(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix]
        )
        masks = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(
            masks, edges // 64, np.uint64(1) << (edges % 64).astype(np.uint64)
        )
        piece_of_state = np.array(
            [piece_ids.get(prefix, -1) for prefix in states], np.int32
        )
        first_children = 1 + batches.sizes_to_offsets(np.bitwise_count(masks)).astype(
            np.int32
        )
        return cls(masks, first_children, piece_of_state, len(piece_ids))


class Lattice:
    """A segmentation lattice for a batch of words, with one edge per piece occurrence.

    The sum over segmentations factorises at any byte boundary that no piece crosses. The
    independent spans between these boundaries are processed together, one byte position per step.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self._size = len(data)
        self._word_of_byte = batches.offsets_to_row_indices(offsets)
        self._n_words = len(offsets) - 1
        word_ends = offsets[self._word_of_byte + 1]
        self._first, self._last, self._pieces = _find_occurrences(
            vocabulary, data, word_ends
        )

        max_ends = np.zeros(self._size, np.int64)
        np.maximum.at(max_ends, self._first, self._last)
        self._ends = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(self._size)
        )
        span_offsets = np.concatenate([[0], self._ends + 1])
        self._stretch = batches.offsets_to_row_indices(span_offsets)[self._first]
        self._stretch_first = span_offsets[self._stretch]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each row of piece log-probabilities."""
        span_logliks = self._forward(log_probabilities)[:, self._ends]
        word_ids = self._word_of_byte[self._ends]
        return np.array(
            [np.bincount(word_ids, row, self._n_words) for row in span_logliks], float
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under one model using forward-backward."""
        model = log_probabilities[None]
        span_ends = self._ends[self._stretch]
        next_pos = np.where(self._last == span_ends, -1, self._last + 1)
        forward = self._forward(model)[0]
        backward = self._sweep(model, span_ends - self._first, next_pos, self._first)[0]
        log_joint = (
            forward[self._before()]
            + log_probabilities[self._pieces]
            + backward[next_pos]
        )
        posteriors = np.exp(log_joint - forward[span_ends])
        edge_counts = posteriors * word_counts[self._word_of_byte[self._first]]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _before(self) -> np.ndarray:
        return np.where(self._first == self._stretch_first, -1, self._first - 1)

    def _forward(self, models: np.ndarray) -> np.ndarray:
        return self._sweep(
            models, self._last - self._stretch_first, self._before(), self._last
        )

    def _sweep(
        self,
        models: np.ndarray,
        steps: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the log-sum-exp over paths to each byte. The extra last column is the start node."""
        order = np.argsort(steps * self._size + targets)
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        target_offsets = batches.group_offsets(targets)
        log_sums = np.zeros((len(models), self._size + 1))
        for start, stop in pairwise(
            batches.group_offsets(steps[order[target_offsets[:-1]]]).tolist()
        ):
            group_starts = target_offsets[start:stop]
            edges = slice(target_offsets[start], target_offsets[stop])
            path_scores = log_sums.take(sources[edges], 1) + models.take(
                piece_ids[edges], 1
            )
            log_sums[:, targets[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts - edges.start, 1
            )
        return log_sums


def _find_occurrences(
    vocabulary: Vocabulary, data: np.ndarray, word_ends: np.ndarray
) -> list[np.ndarray]:
    """Walk the trie from every byte and return each match's start, inclusive end and piece id."""
    matches = []
    starts = np.arange(len(data))
    states = np.zeros(len(data), np.int32)
    for depth in count():
        byte = data[starts + depth]
        slot = 4 * states + (byte >> 6)
        bit = np.uint64(1) << (byte & 63)
        masks = vocabulary.masks[slot]
        states = vocabulary.first_children[slot] + np.bitwise_count(masks & (bit - 1))
        has_child = masks & bit > 0
        starts = starts[has_child]
        states = states[has_child]
        piece_ids = vocabulary.piece_of_state[states]
        match_starts = starts[piece_ids >= 0]
        matches.append((match_starts, match_starts + depth, piece_ids[piece_ids >= 0]))
        has_next_byte = starts + depth + 1 < word_ends[starts]
        starts = starts[has_next_byte]
        states = states[has_next_byte]
        if not len(starts):
            return [np.concatenate(column) for column in zip(*matches)]
