"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is split into chunks, low bits first. Level 0 holds the first chunk of every id,
level 1 the second chunk of the ids that need one, and so on. A continuation bitmap marks the
entries that continue into the next level. An entry's rank (the number of set bits before it) is its
index in that level. A rank directory reduces this to one lookup and at most eight word popcounts.

All fields are little-endian 64-bit words::

    "DACTOK01", document count, null id count, level count, (chunk width, entry count) per level
    document ids, nulls first; document offsets, ending with the total
    per level: chunks, then (except on the last level) continuation bitmap and rank directory
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapcast.llm.batches import sizes_to_offsets

_MAGIC = b"DACTOK01"
_WORDS_PER_RANK = 8


def encode_file(
    doc_ids: list[int | None], sizes: np.ndarray, token_ids: np.ndarray
) -> Iterator[bytes]:
    """Yield the encoded sections of a token file. Documents with null ids must come first."""
    widths = optimal_chunk_widths(token_ids)
    header = [len(doc_ids), doc_ids.count(None), len(widths)]
    sections = [
        np.array([doc_id or 0 for doc_id in doc_ids], np.int64),
        sizes_to_offsets(sizes),
    ]
    for level, width in enumerate(widths, 1):
        header += [width, len(token_ids)]
        sections.append(_pack_words(token_ids & np.uint32(2**width - 1), width))
        if level < len(widths):
            has_next = token_ids >= 2**width
            padded_bits = np.pad(has_next, (0, -len(token_ids) % 64))
            bitmap = np.packbits(padded_bits, bitorder="little").view("<u8")
            sections += [
                bitmap,
                sizes_to_offsets(np.bitwise_count(bitmap))[::_WORDS_PER_RANK],
            ]
            token_ids = token_ids[has_next] >> width
    yield _MAGIC
    yield from (
        words.astype("<u8").tobytes() for words in [np.array(header), *sections]
    )


def optimal_chunk_widths(token_ids: np.ndarray) -> list[int]:
    """Find the per-level bit widths that minimize file size, using dynamic programming."""
    n_bits = max(int(token_ids.max(initial=0)).bit_length(), 1)
    entry_counts = [len(token_ids)] + [
        np.count_nonzero(token_ids >= 2**bit) for bit in range(1, n_bits)
    ]
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        candidates = []
        for high, (suffix_cost, suffix_widths) in best.items():
            entry_bits = 64 / (64 // (high - low)) + (high < n_bits) * (
                1 + 1 / _WORDS_PER_RANK
            )
            candidates.append(
                (
                    entry_counts[low] * entry_bits + suffix_cost,
                    [high - low, *suffix_widths],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class TokenFileReader:
    """Random-access reader for an open token file. Reads only the words each request needs."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        if source.read_at(8, 0) != _MAGIC:
            raise ValueError("This is not a token file.")
        self._n_docs, self._n_without_id, n_levels = self._words(1, 4).tolist()
        self._docs_at = 4 + 2 * n_levels
        self._levels = []
        offset = self._docs_at + 2 * self._n_docs + 1
        for width, n_entries in self._words(4, self._docs_at).reshape(-1, 2).tolist():
            bitmap_offset = offset - (-n_entries // (64 // width))
            bitmap_words = -(-n_entries // 64)
            self._levels.append(
                _Level(width, offset, bitmap_offset, bitmap_offset + bitmap_words)
            )
            offset = bitmap_offset + bitmap_words + bitmap_words // _WORDS_PER_RANK + 1

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets within this file."""
        table = self._words(self._docs_at, self._levels[0].chunks_at).astype(np.int64)
        is_null = np.arange(self._n_docs) < self._n_without_id
        return pa.array(table[: self._n_docs], mask=is_null), table[self._n_docs :]

    def tokens(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, or their remaining high bits if ``depth > 0``."""
        level = self._levels[depth]
        token_ids = self._fields(level.chunks_at, level.width, start, stop)
        if depth + 1 < len(self._levels):
            continued_idx = np.flatnonzero(
                self._fields(level.bitmap_at, 1, start, stop) > 0
            )
            if len(continued_idx):
                rank = self._rank(level, start)
                token_ids[continued_idx] |= (
                    self.tokens(rank, rank + len(continued_idx), depth + 1)
                    << level.width
                )
        return token_ids

    def _rank(self, level: _Level, position: int) -> int:
        word, bit = divmod(position, 64)
        block = word // _WORDS_PER_RANK
        (block_rank,) = self._words(
            level.ranks_at + block, level.ranks_at + block + 1
        ).tolist()
        block_words = self._words(
            level.bitmap_at + block * _WORDS_PER_RANK, level.bitmap_at + word + 1
        )
        return (
            block_rank
            + int(np.bitwise_count(block_words).sum())
            - (int(block_words[-1]) >> bit).bit_count()
        )

    def _fields(self, offset: int, width: int, start: int, stop: int) -> np.ndarray:
        per_word = 64 // width
        words = self._words(offset + start // per_word, offset - (-stop // per_word))
        shifted = words[:, None] >> np.arange(
            0, per_word * width, width, dtype=np.uint64
        )
        fields = shifted.astype(np.uint32).ravel() & np.uint32(2**width - 1)
        return fields[start % per_word :][: stop - start]

    def _words(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(8 * (stop - start), 8 * start), "<u8")


def _pack_words(fields: np.ndarray, width: int) -> np.ndarray:
    per_word = 64 // width
    words = np.zeros(-(-len(fields) // per_word), np.uint64)
    for slot in range(per_word):
        slot_values = fields[slot::per_word].astype(np.uint64)
        words[: len(slot_values)] |= slot_values << (slot * width)
    return words
