"""N-gram language model scoring with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of each n-gram order. Mixture weights are bucketed by the longest context seen in training and the
log2 of its count. They are fitted by expectation-maximisation on leave-one-out counts: each
training document is subtracted from the counts in turn and predicted from the rest.

The counts stay distributed. The corpus is split into chunks, and each chunk's distinct n-grams are
shuffled as 64-bit hashes to the shards that aggregate them. A shard's responses preserve request
order, so they need no keys. Even the most frequent n-gram is shuffled only once per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lapcast.llm import batches
from lapcast.llm.corpus import doc_id, text_or_empty
from lapcast.llm.staging import Workspace, get_shuffle_partitions

_CHUNK_SCHEMA = (
    "chunk bigint, doc_ids array<bigint>, trains array<boolean>, sizes array<bigint>, "
    "words binary, tokens binary, n_tokens bigint, train_tokens bigint, train_docs bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
# Nearly all counts fit in one byte. The rest store the sentinel 255 and overflow into `large`.
_COUNT_SCHEMA = "small binary, large binary"
_TOKENS_PER_SHARD = 1 << 20
_BUCKETS_PER_ORDER = 64
# Held-out tokens are binned by the log2 ratio of their best estimate to each estimate, capped at
# this value. This bounds the size of a bucket's table regardless of corpus size.
_MAX_HALVINGS = 12


class _CorpusStats(NamedTuple):
    tokens: int
    documents: int
    distinct_tokens: int


@dataclass(frozen=True)
class InterpolatedModel:
    """A fitted model, with the training counts of every n-gram in its input documents.

    ``weights[k, b]`` holds the mixture weights of the uniform distribution and orders 1, 2, ...
    for a token whose longest seen context is that of order ``k``, with a count in
    ``[2**b, 2**(b + 1))``.
    """

    weights: np.ndarray
    _totals: _CorpusStats
    _chunks: DataFrame
    _counts: DataFrame

    def scores(self) -> DataFrame:
        """Return one row of scores per document.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram
        model with add-one smoothing. ``n_known`` is how many of the document's ``n_tokens`` occur
        in the training set, whose size is ``train_tokens``. ``trained`` flags training documents.
        """
        weights = self.weights.reshape(-1, len(self.weights))
        totals = self._totals

        def score_chunk(chunk: _Chunk, counts: list[np.ndarray]) -> pa.Table:
            buckets, estimates = chunk.estimates(counts, totals)
            probs = sum(
                weights[buckets, k] * estimate for k, estimate in enumerate(estimates)
            )
            unigram_probs = (counts[0] + 1) / (
                totals.tokens + totals.distinct_tokens + 1
            )
            columns = {
                "doc_id": chunk.doc_ids,
                "trained": chunk.trains,
                "n_tokens": chunk.sizes,
                "n_known": np.add.reduceat(counts[0] > 0, chunk.starts, dtype=np.int64),
                "train_tokens": np.full(len(chunk.sizes), totals.tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs), chunk.starts),
                "score": np.add.reduceat(np.log10(probs), chunk.starts),
            }
            return pa.table(columns)

        return _map_chunks_with_counts(
            self._chunks, self._counts, score_chunk, _SCORE_SCHEMA
        )


def fit_language_model(
    docs: DataFrame, is_train: Column, order: int = 3, chunk_bytes: int = 8 << 20
) -> InterpolatedModel:
    """Fit on the rows where ``is_train`` is true and return a model that scores all of ``docs``.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-document
    token. A null or empty text has only that token. Every row is counted and scored independently,
    including duplicates and rows with a null id. A null ``is_train`` is treated as false. If there
    are no training tokens, all scores are 0. Other columns are ignored, and empty input produces
    no scores.
    """
    if not 1 <= order <= 5:
        raise ValueError("The order must be from 1 to 5.")
    spark = docs.sparkSession
    workspace = Workspace(spark)
    flagged_docs = docs.select(
        doc_id(), text_or_empty(), is_train.eqNullSafe(True).alias("trains")
    )
    chunks = workspace.keep("chunks", _split_into_chunks(flagged_docs, chunk_bytes))
    sums = chunks.agg(
        F.sum("n_tokens"), F.sum("train_tokens"), F.sum("train_docs")
    ).first()
    n_tokens, train_tokens, train_docs = (total or 0 for total in sums)

    n_shards = max(n_tokens // _TOKENS_PER_SHARD, get_shuffle_partitions(spark))
    counts_by_order = [
        workspace.keep(f"counts-{n}", _count_ngrams(chunks, n, n_shards))
        for n in range(order, 0, -1)
    ]
    totals = _CorpusStats(
        train_tokens,
        train_docs,
        counts_by_order[-1].agg(F.sum("n_seen")).first()[0] or 0,
    )
    counts = reduce(DataFrame.union, counts_by_order).drop("n_seen")
    weight_rows = workspace.keep(
        "weights", _fit_bucket_weights(chunks, counts, totals, order)
    ).collect()
    return InterpolatedModel(
        _fill_missing_buckets(dict(weight_rows), order), totals, chunks, counts
    )


class _Chunk:
    """A few megabytes of whole documents, processed as flat arrays with one entry per token."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["chunk"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.sizes = row["sizes"][0].values.to_numpy()
        self.starts = batches.sizes_to_offsets(self.sizes)[:-1]
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_py()), np.uint8
        )
        tokens = byte_planes.reshape(4, -1).T.copy().view("<u4").ravel()
        self._hashes = np.frombuffer(row["words"][0].as_py(), np.uint64)[tokens]

    @staticmethod
    def encode(chunk_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Tokenize the documents and serialise them as a single chunk row."""
        unique_words, word_ids, offsets = batches.split_words(
            pc.ascii_lower(docs["text"])
        )
        vocabulary = [*unique_words.cast(pa.large_binary()).to_pylist(), b""]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        tokens = np.insert(word_ids, offsets[1:], len(unique_words))
        # Give frequent words small ids and split the ids into byte planes to improve compression.
        by_frequency = np.argsort(-np.bincount(tokens))
        byte_planes = (
            np.argsort(by_frequency)
            .astype("<u4")[tokens]
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        sizes = np.diff(offsets) + 1
        is_train = docs["trains"].to_numpy(zero_copy_only=False)
        columns = {
            "chunk": [chunk_id],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "trains": [is_train],
            "sizes": [sizes],
            "words": [hashes[by_frequency].tobytes()],
            "tokens": [zstandard.compress(byte_planes.tobytes(), 1)],
            "n_tokens": [len(tokens)],
            "train_tokens": [sizes[is_train].sum()],
            "train_docs": [is_train.sum()],
        }
        return pa.record_batch(columns)

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per token."""
        return np.repeat(doc_values, self.sizes)

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, left-padding each document."""
        if order == 1:
            return self._hashes
        return batches.combine_hashes(
            self._one_back(self.ngrams(order - 1), 0), self._hashes
        )

    def own_counts(self, order: int) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        doc_indices = self.per_token(np.arange(len(self.sizes), dtype=np.uint64))
        keys = batches.combine_hashes(doc_indices, self.ngrams(order))
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse]

    def estimates(
        self, counts: list[np.ndarray], totals: _CorpusStats
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its uniform and per-order probability estimates."""
        buckets = np.zeros(len(self._hashes), np.int32)
        estimates = np.full(
            (len(counts) + 1, len(buckets)), 1 / (totals.distinct_tokens + 1)
        )
        context_counts = np.broadcast_to(totals.tokens, buckets.shape)
        for order, ngram_counts in enumerate(counts, 1):
            estimates[order] = ngram_counts / np.maximum(context_counts, 1)
            bucket = order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1] - 1
            buckets = np.where(context_counts > 0, bucket, buckets)
            # Only the end token has no successor, so n-gram counts can serve as context counts.
            context_counts = self._one_back(ngram_counts, totals.documents)
        return buckets, estimates

    def _one_back(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted


def _split_into_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    def encode_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_ids = count(TaskContext.get().partitionId() << 32)
        return map(
            _Chunk.encode,
            chunk_ids,
            batches.rebatch_by_bytes(partition, "text", chunk_bytes),
        )

    return docs.mapInArrow(encode_partition, _CHUNK_SCHEMA)


def _count_ngrams(chunks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the training counts of the distinct n-grams per chunk and shard, sorted by hash."""

    def build_requests(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            _Chunk(batch[i : i + 1]) for batch in partition for i in range(len(batch))
        ):
            keys, inverse = np.unique(chunk.ngrams(order), return_inverse=True)
            counts = np.bincount(
                inverse[chunk.per_token(chunk.trains)], minlength=len(keys)
            )
            shards = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
            offsets = batches.group_offsets(shards)
            columns = {
                "chunk": np.full(len(offsets) - 1, chunk.number),
                "shard": shards[offsets[:-1]],
                "keys": batches.pack(keys, offsets),
                **_pack_counts(counts, offsets),
            }
            yield pa.record_batch(columns)

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        keys, offsets = batches.unpack(requests["keys"], np.uint64)
        _, inverse = np.unique(keys, return_inverse=True)
        sums = np.bincount(inverse, _unpack_counts(requests)).astype(np.int64)
        columns = {
            "chunk": requests["chunk"],
            "shard": requests["shard"],
            **_pack_counts(sums[inverse], offsets),
            # Store the shard's number of distinct training n-grams on its first row only.
            "n_seen": np.pad([np.count_nonzero(sums)], (0, len(requests) - 1)),
        }
        return pa.table(columns)

    return (
        chunks.mapInArrow(
            build_requests, f"chunk bigint, shard bigint, keys binary, {_COUNT_SCHEMA}"
        )
        .groupBy("shard")
        .applyInArrow(
            aggregate_shard,
            f"chunk bigint, shard bigint, {_COUNT_SCHEMA}, n_seen bigint",
        )
        .withColumn("order", lit(order))
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    large_indices = np.flatnonzero(counts >= 255)
    return {
        "small": batches.pack(np.minimum(counts, 255).astype(np.uint8), offsets),
        "large": batches.pack(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    counts = batches.unpack(packed["small"])[0].astype(np.int64)
    counts[counts == 255] = batches.unpack(packed["large"], np.int64)[0]
    return counts


def _map_chunks_with_counts(
    chunks: DataFrame,
    counts: DataFrame,
    compute: Callable[[_Chunk, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each chunk and its per-token training counts (one array per order)."""

    def process_chunk(row: pa.Table, responses: pa.Table) -> pa.Table:
        chunk, counts_by_order = _Chunk(row), []
        for order in range(1, pc.max(responses["order"]).as_py() + 1):
            packed = responses.filter(pc.equal(responses["order"], order)).sort_by(
                "shard"
            )
            _, inverse = np.unique(chunk.ngrams(order), return_inverse=True)
            counts_by_order.append(_unpack_counts(packed)[inverse])
        return compute(chunk, counts_by_order)

    cogrouped = chunks.groupBy("chunk").cogroup(counts.groupBy("chunk"))
    return cogrouped.applyInArrow(process_chunk, schema)


def _fit_bucket_weights(
    chunks: DataFrame, counts: DataFrame, totals: _CorpusStats, order: int
) -> DataFrame:
    """Fit the mixture ``weights`` of each ``bucket`` that has held-out tokens."""
    estimate_cols = [f"estimate_{k}" for k in range(order + 1)]

    def bin_held_out_tokens(chunk: _Chunk, counts: list[np.ndarray]) -> pa.Table:
        is_train = chunk.per_token(chunk.trains)
        for n, ngram_counts in enumerate(counts, 1):
            ngram_counts -= chunk.own_counts(n) * is_train
        remaining_tokens = totals.tokens - chunk.per_token(chunk.sizes)
        remaining_totals = _CorpusStats(
            remaining_tokens, totals.documents - 1, totals.distinct_tokens
        )
        buckets, estimates = chunk.estimates(counts, remaining_totals)
        buckets, estimates = buckets[is_train], estimates[:, is_train]
        estimates /= estimates.max(axis=0)
        cells = buckets.astype(np.int64)
        for ratio in estimates:
            log2_bins = 1 - np.frexp(np.maximum(ratio, 0.5**_MAX_HALVINGS))[1]
            cells = cells * (_MAX_HALVINGS + 1) + log2_bins
        cells, inverse = np.unique(cells, return_inverse=True)
        sums = [np.bincount(inverse, ratio).astype(np.float64) for ratio in estimates]
        bucket = cells // (_MAX_HALVINGS + 1) ** len(estimate_cols)
        return pa.table(
            [bucket, cells, np.bincount(inverse), *sums],
            ["bucket", "cell", "n", *estimate_cols],
        )

    def fit_bucket(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        n = cells["n"].to_numpy()
        active_cols = estimate_cols[: bucket // _BUCKETS_PER_ORDER + 1]
        weights = fit_mixture_weights(
            np.array([cells[name].to_numpy() / n for name in active_cols]), n
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    estimate_schema = ", ".join(f"{name} double" for name in estimate_cols)
    return (
        _map_chunks_with_counts(
            chunks,
            counts,
            bin_held_out_tokens,
            f"bucket bigint, cell bigint, n bigint, {estimate_schema}",
        )
        .groupBy("bucket", "cell")
        .agg(*[F.sum(name).alias(name) for name in ["n", *estimate_cols]])
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
    )


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per row of ``estimates`` by expectation-maximisation.

    ``counts`` gives the frequency of each event (column). Add-one smoothing keeps every weight
    above zero.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(2000):
        expected_counts = weights * (estimates @ (counts / (weights @ estimates))) + 1
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < 1e-9:
            break
    return weights


def _fill_missing_buckets(
    fitted_weights: dict[int, list[float]], order: int
) -> np.ndarray:
    """Fill unfitted buckets from the nearest fitted one of the same order, else uniformly."""
    weights = np.zeros((order + 1, _BUCKETS_PER_ORDER, order + 1))
    for bucket, (bucket_order, log2_count) in enumerate(np.ndindex(weights.shape[:2])):
        candidates = sorted(
            b for b in fitted_weights if b // _BUCKETS_PER_ORDER == bucket_order
        )
        nearest = min(candidates, key=lambda b: abs(b - bucket), default=None)
        weights[bucket_order, log2_count, : bucket_order + 1] = fitted_weights.get(
            nearest, 1 / (bucket_order + 1)
        )
    return weights
