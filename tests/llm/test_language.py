"""Test the forward algorithm against brute-force enumeration, and language ID accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapcast.llm import batches, queries
from lapcast.llm.corpus import get_tokenizer_path
from lapcast.llm.language import fit_languages, with_language
from lapcast.llm.lattice import Lattice, Vocabulary
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    expected_fold,
    read_stored_rows,
    collect_tuples,
    with_colliding_columns,
)

TOKEN_VOCAB = {
    b"a": 97,
    b"b": 98,
    b"c": 99,
    b"ab": 256,
    b"aa": 257,
    b"bab": 258,
    b"abca": 259,
}
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Syllables for three synthetic languages.
SYLLABLES = {"one": "ka lo mi ne", "two": "sch ung ei ö", "three": "да ру ко ли"}


def enumerate_tokenizations(word: bytes) -> list[list[int]]:
    prefixes = [token for token in TOKEN_VOCAB if word.startswith(token)]
    tokenizations = [
        [TOKEN_VOCAB[token], *rest]
        for token in prefixes
        for rest in enumerate_tokenizations(word[len(token) :])
    ]
    return tokenizations if word else [[]]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=10).map(str.encode), min_size=1, max_size=5))
def test_lattice_sums_over_all_tokenizations(words):
    vocabulary = Vocabulary.of(list(TOKEN_VOCAB))
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(vocabulary.size), 2))
    lattice = Lattice(vocabulary, *batches.unpack(pa.array(words)))

    likelihoods = np.zeros((2, len(words)))
    expected_counts = np.zeros(vocabulary.size)
    for i, word in enumerate(words):
        probs = np.array(
            [
                np.exp(log_probs[:, token_ids].sum(1))
                for token_ids in enumerate_tokenizations(word)
            ]
        )
        likelihoods[:, i] = probs.sum(0)
        for token_ids, prob in zip(enumerate_tokenizations(word), probs[:, 0]):
            np.add.at(
                expected_counts,
                np.array(token_ids, int),
                (i + 1) * prob / likelihoods[0, i],
            )
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(
        log_probs[0], np.arange(len(words)) + 1
    ) == pytest.approx(expected_counts)


def test_handles_edge_case_rows(spark):
    train_rows = [
        (n, generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    train_rows += [(None, None, "one"), (1, "no language", None), train_rows[0]]
    model = fit_languages(
        with_colliding_columns(documents(spark, train_rows)),
        get_tokenizer_path(BPE_RANKS_FILE),
        5,
        2,
    )
    assert np.exp(model.log_probabilities).sum(1) == pytest.approx(1, abs=1e-3)

    expected = {
        generate_text(50, 4, syllables).upper() + "!": lang
        for lang, syllables in SYLLABLES.items()
    }
    expected |= dict.fromkeys([None, "", " \n", "12 + 3 🙂"], "und")
    expected["kalo" * 50_000] = "one"
    expected[
        f"{generate_text(1, 2000, SYLLABLES['one'])} {generate_text(1, 200_000, SYLLABLES['two'])}"
    ] = "two"
    docs = with_colliding_columns(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    predictions = with_language(docs, model).collect()
    assert Counter((row.text, row.lang_pred) for row in predictions) == dict.fromkeys(
        expected.items(), 2
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    assert (
        len(with_language(documents(spark, make_edge_case_rows(9)), model).collect())
        == 12
    )
    assert with_language(documents(spark, []), model).collect() == []


def test_handles_empty_training_set_ties_and_language_limit(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    for train_df, expected in [(docs.limit(0), ("und", 0)), (docs, ("a", 0.5))]:
        result_df = with_language(
            docs,
            fit_languages(train_df, get_tokenizer_path(BPE_RANKS_FILE), n_iterations=1),
        )
        assert collect_tuples(result_df.select("lang_pred", "score")) == [expected] * 2
    with pytest.raises(ValueError):
        fit_languages(docs, get_tokenizer_path(BPE_RANKS_FILE), max_languages=1)


def test_held_out_accuracy(spark, season_dir):
    languages = dict(read_stored_rows(season_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, season_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, expected_fold(doc_id, 3) == 1) for doc_id in sorted(languages)
    ]
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
