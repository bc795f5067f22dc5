"""Run-length Burrows-Wheeler transform (BWT) index of strings (Gagie, Navarro and Prezza, 2018).

The BWT lists the byte preceding each suffix, in suffix array order. Repeated substrings produce
long runs, so the index stores a few values per run and none per byte: the run's start row, its
LF-mapping target, and longest common prefix (LCP) lengths derived from the suffix array samples
at its two boundaries.
"""

from __future__ import annotations

import numpy as np

from lapcast.llm import batches


class RunLengthIndex:
    """Index of non-empty strings, each occurring ``copies`` times. Copies only lengthen runs."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        self._offsets, sizes = offsets, np.diff(offsets)
        text = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        suffixes = build_suffix_array(text)
        row_offsets = batches.sizes_to_offsets(copies.repeat(sizes + 1)[suffixes])
        self._end_rows = row_offsets[np.argsort(suffixes[: len(sizes)])]

        bwt = text[suffixes - 1]
        run_offsets = batches.group_offsets(bwt)
        self._run_starts = row_offsets[run_offsets]
        lf_order = np.argsort(bwt[run_offsets[:-1]], kind="stable")
        self._targets, self._above, self._below = np.zeros((3, len(lf_order)), np.int64)
        self._targets[lf_order] = batches.sizes_to_offsets(
            np.diff(self._run_starts)[lf_order]
        )[:-1]

        # LF-mapping places a run's first row directly after the last row of the previous run in
        # lf_order. The boundary samples give the LCP of those two suffixes.
        first_samples = suffixes[run_offsets[:-1]][lf_order]
        last_samples = suffixes[run_offsets[1:] - 1][lf_order]
        boundary_lcp = _common_prefix_lengths(
            text, last_samples[:-1] - 1, first_samples[1:] - 1
        )
        self._above[lf_order[1:]], self._below[lf_order[:-1]] = (
            boundary_lcp,
            boundary_lcp,
        )

    @property
    def n_runs(self) -> int:
        """The number of BWT runs. Index size is proportional to this."""
        return len(self._targets)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte position.

        All strings are traversed backward in lockstep. A suffix's longest match is in the row just
        above or below its own. Within a run, that neighbour has the same preceding byte, so the
        LCP grows by one. At a run boundary, the precomputed LCP is used instead.
        """
        sizes = np.diff(self._offsets)
        longest_first = np.argsort(-sizes)
        n_active = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max()))
        rows = self._end_rows[longest_first]
        ends = self._offsets[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(sizes), np.int64)
        match_lengths = np.zeros(self._offsets[-1], np.int64)
        run_starts = self._run_starts[:-1]
        run_stops = self._run_starts[1:]
        for step, n in enumerate(n_active.tolist(), 1):
            rows = rows[:n]
            run_ids = run_stops.searchsorted(rows, "right")
            offset_in_run = rows - run_starts[run_ids]
            lcp_above = np.where(
                offset_in_run > 0, lcp_above[:n] + 1, self._above[run_ids]
            )
            lcp_below = np.where(
                rows + 1 < run_stops[run_ids], lcp_below[:n] + 1, self._below[run_ids]
            )
            match_lengths[ends[:n] - step] = np.maximum(lcp_above, lcp_below)
            rows = self._targets[run_ids] + offset_in_run
        return match_lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Symbol values must be at most 256."""
    size, prefix_len = len(text), 7
    padded = np.pad(text.astype(np.int64) + 1, (0, prefix_len))
    keys = sum(
        padded[i : i + size] << 9 * (prefix_len - 1 - i) for i in range(prefix_len)
    )
    suffixes = np.arange(size)
    unresolved = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(unresolved):
        order = np.argsort(keys)
        suffixes[unresolved] = starts = suffixes[unresolved][order]
        group_offsets = batches.group_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[starts] = new_ranks = (
            unresolved[group_offsets[:-1]].repeat(group_sizes) + 1
        )
        is_tied = (group_sizes > 1).repeat(group_sizes)
        unresolved = unresolved[is_tied]
        keys = new_ranks[is_tied] * (size + 1) + ranks.take(
            starts[is_tied] + prefix_len, mode="clip"
        )
        prefix_len *= 2
    return suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, stopping at the end of either string."""
    left, right = left % len(text), right % len(text)
    terminators = np.flatnonzero(text == 0)
    string_ends = terminators.repeat(np.diff(terminators, prepend=-1))
    max_lengths = np.minimum(string_ends[left] - left, string_ends[right] - right)
    padded = np.pad(text.astype(np.uint8), (0, 7))
    words64 = np.ndarray(len(text), "<u8", padded, strides=1).copy()

    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(max_lengths)
    while len(active_pairs):
        n_matched = lengths[active_pairs]
        diff_bits = (
            words64[left[active_pairs] + n_matched]
            ^ words64[right[active_pairs] + n_matched]
        )
        lengths[active_pairs] = (
            n_matched + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        )
        active_pairs = active_pairs[
            (diff_bits == 0) & (n_matched + 8 < max_lengths[active_pairs])
        ]
    return np.minimum(lengths, max_lengths)
