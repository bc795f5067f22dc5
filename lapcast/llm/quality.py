"""Document quality classifier using attention-based multiple-instance learning.

Labels apply to whole documents, but quality problems are often confined to one passage. The model
therefore encodes each passage, learns attention weights from the document labels, and scores the
attention-weighted mean of the passages.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from lapcast.llm import attention, batches
from lapcast.llm.corpus import doc_id, text_or_empty
from lapcast.llm.staging import Workspace, with_start_offset

PASSAGE_BYTES = 512

# Byte classes. Unlisted bytes (other symbols and control codes) form one additional class.
_BYTE_CLASSES = (
    b"\n\r\v\f",
    b" \t",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".?",
    b",;:'\"()-",
    bytes(range(128, 256)),
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_N_FEATURES = _N_BYTE_CLASSES**2 + _WORD_LENGTHS + _WORD_BUCKETS + 4
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityModel:
    """Feature standardization parameters and network weights, with a fixed size of 60 kB."""

    centre: np.ndarray
    spread: np.ndarray
    weights: attention.Weights

    def score(self) -> Column:
        """Return the probability of label 1, using all passages of ``text`` and no other column.

        Null text is scored as an empty string, i.e. one empty passage. The score is a column
        expression, so rows are preserved regardless of nulls, duplicates or column name collisions.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            # Round off floating-point noise: a matrix product's last bits depend on row position.
            return pa.array(self._run(texts)[0].probability.round(10))

        return batches.map_text_batches(score_batch, "double", _BATCH_BYTES)

    def passage_weights(self) -> Column:
        """Return the attention weight of each equal-length passage, to help explain a score."""

        def compute_attention(texts: pa.Array) -> pa.Array:
            output, offsets = self._run(texts)
            return pa.ListArray.from_arrays(offsets.astype(np.int32), output.attention)

        return batches.map_text_batches(
            compute_attention, "array<double>", _BATCH_BYTES
        )

    def _run(self, texts: pa.Array) -> tuple[attention.ForwardOutput, np.ndarray]:
        features, offsets = extract_passage_features(texts)
        scaled = (features - self.centre) / self.spread
        return attention.forward(self.weights, scaled, offsets), offsets


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 5000,
    max_passages: int = 50_000,
    n_steps: int = 1000,
    seed: int = 0,
) -> QualityModel:
    """Train on a seeded sample of documents with a 0/1 label in ``labels``, joined on ``doc_id``.

    The sample has at most ``max_documents`` ids and ``max_passages`` passages. Documents are never
    truncated, and any that exceeds a tenth of ``max_passages`` is skipped.

    Null ids and labels are ignored, and multiple labels for an id are averaged. Duplicate rows
    count once. With no labelled documents, the model scores every text 0.5.
    """
    targets = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy(doc_id())
        .agg(avg(label_col).alias("target"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    n_passages = greatest(ceil(octet_length("text") / PASSAGE_BYTES), lit(1))
    labelled_docs = docs.select(doc_id(), text_or_empty()).join(
        broadcast(targets), "doc_id"
    )
    workspace = Workspace(docs.sparkSession)
    labelled_docs = workspace.keep(
        "sample", labelled_docs.where(n_passages * 10 <= max_passages).distinct()
    )
    sample = with_start_offset(labelled_docs, ["draw", "text"], n_passages)
    sample = sample.where(col("start") + n_passages <= max_passages)
    features, offsets, targets = _build_training_set(sample)
    pa.default_memory_pool().release_unused()
    workspace.drop("sample")

    # Keep the scale away from zero so near-constant features can't dominate at inference time.
    mean = features.mean(0)
    scale = features.std(0) + 0.05
    weights = attention.train(
        (features - mean) / scale, offsets, targets, n_steps, seed
    )
    return QualityModel(mean, scale, weights)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offset into it.

    Features are the log passage size and the square-rooted relative frequencies of byte-class
    bigrams, word lengths, word hash buckets and three types of repetition.
    """
    data, byte_offsets = batches.unpack(texts)
    text_sizes = np.diff(byte_offsets)
    n_passages = _count_passages(texts)
    offsets = batches.sizes_to_offsets(n_passages)
    text_ids = batches.offsets_to_row_indices(offsets)
    index_in_text = np.arange(len(text_ids)) - offsets[text_ids]
    starts = (
        byte_offsets[text_ids]
        + index_in_text * text_sizes[text_ids] // n_passages[text_ids]
    )
    passage_sizes = np.diff(starts, append=len(data))
    byte_passage_ids = np.arange(len(starts), dtype=np.int32).repeat(passage_sizes)

    def sqrt_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + values, minlength=len(starts) * n_bins
        )
        counts = counts.reshape(-1, n_bins).astype(np.float32)
        return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))

    class_lookup = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        class_lookup[list(members)] = class_id
    classes = class_lookup[data]
    prev_classes = np.roll(classes, 1)
    prev_classes[byte_offsets[:-1][text_sizes > 0]] = 0

    vocab, word_ids, _ = batches.split_words(texts)
    passage_ids = byte_passage_ids[(classes > 1) & (prev_classes <= 1)]
    vocab_bytes = vocab.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        word_ids
    ]
    length_bins = (
        np.minimum(pc.binary_length(vocab).to_numpy(), _WORD_LENGTHS)[word_ids] - 1
    )
    repeat_masks = _flag_repeated_words(word_hashes, passage_ids, text_ids[passage_ids])
    features = [
        np.log1p(passage_sizes, dtype=np.float32)[:, None],
        sqrt_frequencies(
            byte_passage_ids,
            prev_classes * _N_BYTE_CLASSES + classes,
            _N_BYTE_CLASSES**2,
        ),
        sqrt_frequencies(passage_ids, length_bins, _WORD_LENGTHS),
        sqrt_frequencies(
            passage_ids, (word_hashes % _WORD_BUCKETS).astype(np.int32), _WORD_BUCKETS
        ),
        *[
            sqrt_frequencies(passage_ids, is_repeat, 2)[:, 1:]
            for is_repeat in repeat_masks
        ],
    ]
    return np.hstack(features), offsets


def _build_training_set(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the sample and return its passage features, per-document offsets and targets."""
    table = sample.toArrow().sort_by("start")
    texts = table["text"].combine_chunks()
    feature_batches = [
        extract_passage_features(texts[batch])[0]
        for batch in batches.text_batch_slices(texts, _BATCH_BYTES)
    ]
    features = np.concatenate(
        feature_batches or [np.zeros((1, _N_FEATURES), np.float32)]
    )
    return (
        features,
        batches.sizes_to_offsets(_count_passages(texts)),
        np.array(table["target"]),
    )


def _count_passages(texts: pa.Array) -> np.ndarray:
    return np.maximum(-(-pc.binary_length(texts).to_numpy() // PASSAGE_BYTES), 1)


def _flag_repeated_words(
    word_hashes: np.ndarray, passage_ids: np.ndarray, text_ids: np.ndarray
) -> list[np.ndarray]:
    """Flag consecutive repeats, words repeated in a passage, and bigrams repeated in a text."""

    def is_duplicate(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        codes = (
            pa.array(batches.combine_hashes(group_ids.astype(np.uint64), keys))
            .dictionary_encode()
            .indices
        )
        return np.diff(np.maximum.accumulate(codes.to_numpy()), prepend=-1) == 0

    prev_hashes = np.where(
        np.diff(text_ids, prepend=-1) == 0, np.roll(word_hashes, 1), 0
    )
    bigrams = batches.combine_hashes(prev_hashes, word_hashes)
    return [
        word_hashes == prev_hashes,
        is_duplicate(word_hashes, passage_ids),
        is_duplicate(bigrams, text_ids),
    ]
