"""Language identification using unigram models marginalised over segmentations.

Each language has its own distribution over the subword pieces of a fixed public vocabulary. A
text's likelihood is summed over all segmentations, so tokenization cannot favour a language. The
distributions are fitted by expectation-maximisation of the same marginal likelihood (Kudo, 2018).

Only letters are used as features: each run of letters is lowercased and prefixed with a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from lapcast.llm import batches
from lapcast.llm.lattice import Lattice, Vocabulary
from lapcast.llm.staging import Workspace

UNDETERMINED = "und"

_LETTERS = r"\p{L}\p{M}"
_SMOOTHING = 0.01
# Batches are sized so that bytes * languages stays within these limits.
_TEXT_CELLS = 1 << 26
_LATTICE_CELLS = 1 << 17
_MAX_BATCH_BYTES = 12 << 20
_MAX_TRAINING_TASKS = 64


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a log-prior and a row of piece log-probabilities per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_languages(
    docs: DataFrame,
    rank_file: str,
    documents_per_language: int = 500,
    n_iterations: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a classifier on the ``lang`` labels, using the vocabulary in a tiktoken rank file.

    Priors are computed from all labelled rows. Piece probabilities are fitted on a deterministic
    random sample of at most ``documents_per_language`` full texts per language. Unlabelled rows
    are ignored, and null texts contribute only to the priors. The model is broadcast and grows by
    four bytes per piece for each language, so exceeding ``max_languages`` raises ``ValueError``.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(rank_file)
    labelled = docs.where(col("lang").isNotNull()).select("doc_id", "lang", "text")
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages.")
    languages = list(doc_counts)
    counts = np.zeros((len(doc_counts), vocabulary.size))

    if languages:
        workspace = Workspace(spark)
        words = workspace.keep(
            "words", _sample_word_counts(labelled, doc_counts, documents_per_language)
        )
        words = words.repartition(
            min(spark.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS)
        )
        trie_bc = spark.sparkContext.broadcast(tuple(vocabulary))
        for _ in range(n_iterations):
            counts = _expected_counts(
                words, trie_bc, _smoothed_log_probabilities(counts)
            )
        workspace.drop("words")
    log_priors = np.log(
        [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
    )
    return LanguageModel(
        vocabulary, languages, log_priors, _smoothed_log_probabilities(counts)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's predicted language as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Ties go to the first language by name. Predictions depend only on the
    text, and all rows are preserved, including duplicates. Existing ``lang_pred`` and ``score``
    columns are overwritten.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    sc = docs.sparkSession.sparkContext
    model_bc = sc.broadcast((tuple(model.vocabulary), model.log_probabilities))

    def predict_batch(texts: pa.Array) -> pa.Array:
        trie, log_probabilities = model_bc.value
        unique_words, word_ids, offsets = batches.split_words(texts)
        word_logliks = np.zeros((len(log_priors), len(unique_words)))
        for span, lattice in _build_lattices(
            Vocabulary(*trie), unique_words, len(log_priors)
        ):
            word_logliks[:, span] = lattice.log_likelihoods(log_probabilities)
        text_indices = batches.offsets_to_row_indices(offsets)
        text_logliks = [
            np.bincount(text_indices, row[word_ids], len(texts)) for row in word_logliks
        ]
        log_joint = log_priors[:, None] + text_logliks
        posterior = 1 / np.exp(log_joint - log_joint.max(0)).sum(0)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predicted = pa.array(labels).take(
            np.where(has_letter, log_joint.argmax(0), len(log_priors))
        )
        return pa.StructArray.from_arrays(
            [predicted, posterior * has_letter], ["lang", "score"]
        )

    batch_bytes = min(_TEXT_CELLS // len(labels), _MAX_BATCH_BYTES)
    prediction = batches.map_text_batches(
        predict_batch, "lang string, score double", batch_bytes
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _sample_word_counts(
    labelled: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Count the words in a sample of each language, with languages encoded as indices."""
    lang_idx = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    sample_key = shiftrightunsigned(xxhash64("doc_id", "text"), 1) / 2.0**63
    # Prefilter to about twice the sample size so a common language does not skew one task.
    is_candidate = (
        sample_key * lit(list(doc_counts.values()))[lang_idx] < 2 * sample_size + 20
    )
    words = regexp_extract_all(lower("text"), lit(f"[{_LETTERS}]+"), 0)
    return (
        labelled.where(is_candidate)
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy(sample_key))
        )
        .where(col("place") <= sample_size)
        .select(lang_idx.alias("language"), explode(words).alias("word"))
        .groupBy("language", "word")
        .count()
    )


def _expected_counts(
    words: DataFrame, trie_bc: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    log_probs_bc = words.sparkSession.sparkContext.broadcast(log_probabilities)

    def run_e_step(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs_bc.value.shape)
        for batch in partition:
            for lang_idx in batch["language"].unique().to_pylist():
                model = log_probs_bc.value[lang_idx]
                lang_rows = batch.filter(pc.equal(batch["language"], lang_idx))
                for span, lattice in _build_lattices(
                    Vocabulary(*trie_bc.value), lang_rows["word"], 1
                ):
                    counts[lang_idx] += lattice.expected_counts(
                        model, lang_rows["count"][span].to_numpy()
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "uses": counts.flat[cells]})

    partial_counts = words.mapInArrow(run_e_step, "cell bigint, uses double")
    sums = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(log_probabilities.shape)
    counts.flat[sums["cell"].to_numpy()] = sums["uses"].to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert counts to smoothed log-probabilities.

    Every language gets the same uniform smoothing mass, so unseen pieces favour none of them.
    """
    smoothed = (
        counts
        + _SMOOTHING * np.maximum(counts.sum(1, keepdims=True), 1) / counts.shape[1]
    )
    return np.log(smoothed / smoothed.sum(1, keepdims=True)).astype(np.float32)


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array, n_languages: int
) -> Iterator[tuple[slice, Lattice]]:
    for span in batches.text_batch_slices(
        words, max(_LATTICE_CELLS // n_languages, 4096)
    ):
        prefixed = pc.utf8_replace_slice(pc.utf8_lower(words[span]), 0, 0, " ")
        letters = pc.utf8_rtrim(
            pc.replace_substring_regex(prefixed, f"[^{_LETTERS}]+", " "), " "
        )
        yield span, Lattice(vocabulary, *batches.unpack(letters))
