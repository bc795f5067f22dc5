"""Read and write training token ids in files that support random access to any token.

A token folder contains ``*.dac`` files of directly addressable codes and a Parquet ``manifest``
with each file's offset in the global token stream.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, xxhash64
from tokenizers import Tokenizer

from lapcast.llm import batches
from lapcast.llm.addressable_codes import TokenFileReader, encode_file
from lapcast.llm.corpus import doc_id, text_or_empty
from lapcast.llm.staging import Workspace, get_shuffle_partitions, with_start_offset
from lapcast.llm.task_files import TaskFileWriter, resolve_empty_folder, open_file
from lapcast.sources.files import qualify_path

_MANIFEST_SCHEMA = "file string, n_tokens bigint, start bigint"
_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 18
_WORD_CACHE_BYTES = 48 << 20
# Positions are bucketed into chunks of this many tokens so an equi-join can match them to files.
_CHUNK_SIZE = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    drops_spaces: bool = False,
    tokens_per_file: int = 1 << 23,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer_path`` is a JSON file for the tokenizers library; the tokenizer adds no special
    tokens. Set ``drops_spaces`` if it splits on whitespace and discards it: each distinct word is
    then encoded only once, producing the same ids several times faster. Documents never span files.

    Null or empty text is encoded as just ``eos_id``. Null ids sort first. All rows are written,
    including duplicates, and rows with the same id are ordered by text hash. Other columns are
    ignored. Empty input produces an empty manifest. The folder must be new or empty.
    """
    spark = docs.sparkSession
    uri = resolve_empty_folder(spark, folder)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    encoder_cls = _WordEncoder if drops_spaces else _TextEncoder
    get_encoder = batches.cache_per_worker(
        spark, lambda: encoder_cls(tokenizer_json.value)
    )

    def tokenize_and_split(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, list, list]]:
        doc_ids, sizes, ids = [], [], []
        for batch in batches.rebatch_by_bytes(
            batch_iter, "text", min(_BATCH_BYTES, tokens_per_file)
        ):
            tokens, offsets = get_encoder().encode(batch["text"])
            doc_ids += batch["doc_id"].to_pylist()
            sizes.append(np.diff(offsets) + 1)
            ids.append(np.insert(tokens, offsets[1:], eos_id))
            if sum(map(len, ids)) >= tokens_per_file:
                yield doc_ids, sizes, ids
                doc_ids, sizes, ids = [], [], []
        if doc_ids:
            yield doc_ids, sizes, ids

    def write(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, (doc_ids, sizes, ids) in enumerate(
            tokenize_and_split(batch_iter)
        ):
            writer = TaskFileWriter(uri)
            for section in encode_file(
                doc_ids, np.concatenate(sizes), np.concatenate(ids)
            ):
                writer.append(section)
            filename = writer.publish(file_index, "dac")
            yield pa.record_batch(
                {"file": [filename], "n_tokens": [sum(map(len, ids))]}
            )

    sort_cols = ["doc_id", "text_hash"]
    df = docs.select(
        doc_id(), text_or_empty(), xxhash64(text_or_empty()).alias("text_hash")
    )
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    workspace = Workspace(spark)
    manifest = workspace.keep(
        "files", sorted_df.mapInArrow(write, "file string, n_tokens bigint")
    )
    # File names start with the partition id and file index, so they sort in document order.
    with_start_offset(manifest, ["file"], col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )
    workspace.drop("files")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    The ids are packed as little-endian uint32 values, readable with ``numpy.frombuffer``.
    """
    uri = qualify_path(spark, folder)

    def read(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batch_iter for entry in batch.to_pylist()):
            with open_file(uri, entry["file"]) as source:
                reader = TokenFileReader(source)
                doc_ids, offsets = reader.documents()
                for row_slice in batches.batch_slices(np.diff(offsets), _BATCH_TOKENS):
                    bounds = offsets[row_slice.start : row_slice.stop + 1]
                    ids = reader.tokens(int(bounds[0]), int(bounds[-1])).astype(
                        "<u4", copy=False
                    )
                    columns = {
                        "doc_id": doc_ids[row_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": batches.pack(ids, bounds - bounds[0]),
                    }
                    yield pa.record_batch(columns)

    manifest = _read_manifest(spark, folder)
    n_partitions = max(min(manifest.count(), get_shuffle_partitions(spark)), 1)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest.repartition(n_partitions).mapInArrow(read, schema)


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position`` without decoding adjacent tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    uri = qualify_path(spark, folder)

    def read(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            ids = []
            for filename, file_rows in groupby(
                batch.to_pylist(), lambda row: row["file"]
            ):
                with open_file(uri, filename) as source:
                    reader = TokenFileReader(source)
                    ids += [
                        int(reader.tokens(row["at"], row["at"] + 1)[0])
                        for row in file_rows
                    ]
            yield pa.record_batch({"position": batch["position"], "token_id": ids})

    chunk_ids = expr(
        f"sequence(start div {_CHUNK_SIZE}, (start + n_tokens) div {_CHUNK_SIZE})"
    )
    file_chunks = _read_manifest(spark, folder).withColumn(
        "stretch", explode(chunk_ids)
    )
    return (
        positions.select(col("position").cast("bigint"))
        .distinct()
        .withColumn("stretch", expr(f"position div {_CHUNK_SIZE}"))
        .join(file_chunks, "stretch")
        .where("position >= start AND position < start + n_tokens")
        .selectExpr("file", "position", "position - start AS at")
        .sortWithinPartitions("position")
        .mapInArrow(read, "position bigint, token_id bigint")
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them."""
        encoded = self._lists_of_ids(texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _lists_of_ids(self, texts: pa.Array) -> pa.Array:
        ids = []
        # Tokenizer output takes at least 100 bytes per token, so use small batches to limit memory.
        for row_slice in batches.text_batch_slices(texts, 1 << 12):
            raw = texts[row_slice].cast(pa.binary()).to_pylist()
            decoded = [text.decode(errors="replace") for text in raw]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.chunked_array(ids, pa.list_(pa.uint32())).combine_chunks()


class _WordEncoder(_TextEncoder):
    """Encodes text word by word, using a size-bounded cache of recently used words."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        empty = pa.array([], pa.string())
        self._known = pa.record_batch({"word": empty, "ids": self._lists_of_ids(empty)})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct_words, word_indices, offsets = batches.split_words(
            texts.cast(pa.string())
        )
        encoded = self._look_up(distinct_words).take(word_indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets]

    def _look_up(self, words: pa.Array) -> pa.Array:
        idx = pc.index_in(self._known["word"], words)
        hits = idx.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        arrays = [
            self._known["ids"].filter(idx.is_valid()),
            self._lists_of_ids(words.take(misses)),
        ]
        ids = pa.concat_arrays(arrays).take(np.argsort(np.concatenate([hits, misses])))

        latest = pa.record_batch({"word": words, "ids": ids})
        cache = pa.concat_batches([latest, self._known.filter(idx.is_null())])
        self._known = cache[: len(cache) * _WORD_CACHE_BYTES // max(cache.nbytes, 1)]
        pa.default_memory_pool().release_unused()
        return ids
