"""Lossless serialization of a model's trees to a single compressed binary value.

A race's trees are thousands of times larger than its rows. Most repeat the structure and splits of
an earlier tree, so they compress to little more than their leaf values.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from lapcast.models.trees import LEAF

NODE_FIELDS = ("tree_no", "node_no", "slot", "threshold", "step_s", "n_rows")
NODES_TYPE = """array<struct<
    tree_no: bigint, node_no: bigint, slot: bigint, threshold: double, step_s: double,
    n_rows: bigint>>"""

# Node count, distinct threshold count, leaf count, and integer width in bytes.
_HEADER_FORMAT = "<4I"


def pack_nodes(node_no, slot, threshold, step_s, n_rows) -> bytes:
    """Serialize one model's nodes. Trees must be in order from 0, each starting with its root."""
    unique_bits, threshold_no = np.unique(threshold.view(np.int64), return_inverse=True)
    int_fields = np.column_stack([node_no, slot - LEAF, threshold_no, n_rows]).astype(
        np.uint64
    )
    width = np.min_scalar_type(int_fields.max()).itemsize
    leaf_values = step_s[slot == LEAF]
    # Only the high-order bytes of doubles repeat, so group them by byte position to compress better.
    doubles = (
        np.append(unique_bits.view(float), leaf_values)
        .astype("<f8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    parts = int_fields.astype(f"<u{width}"), doubles[:, :6], doubles[:, 6:].T
    frames = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts]
    return b"".join(
        [
            struct.pack(
                _HEADER_FORMAT,
                len(int_fields),
                len(unique_bits),
                len(leaf_values),
                width,
            ),
            *frames,
        ]
    )


def unpack_nodes(packed: bytes) -> pa.StructArray:
    """Deserialize the output of ``pack_nodes``, preserving node order."""
    n_nodes, n_thresholds, n_leaves, width = struct.unpack_from(_HEADER_FORMAT, packed)
    end_offsets = np.cumsum(
        [
            4 * width * n_nodes,
            6 * (n_thresholds + n_leaves),
            2 * (n_thresholds + n_leaves),
        ]
    )
    raw = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], end_offsets[-1], "zstd"
    )
    int_bytes, low_bytes, high_bytes = np.split(
        np.frombuffer(raw, np.uint8), end_offsets[:-1]
    )
    node_no, slot, threshold_no, n_rows = (
        int_bytes.view(f"<u{width}").reshape(-1, 4).T.astype(np.int64, "C")
    )
    doubles = (
        np.hstack([low_bytes.reshape(-1, 6), high_bytes.reshape(2, -1).T])
        .ravel()
        .view("<f8")
    )
    slot, step_s = slot + LEAF, np.zeros(n_nodes)
    step_s[slot == LEAF] = doubles[n_thresholds:]
    fields = (
        (node_no == 1).cumsum() - 1,
        node_no,
        slot,
        doubles[threshold_no],
        step_s,
        n_rows,
    )
    return pa.StructArray.from_arrays(fields, NODE_FIELDS)
