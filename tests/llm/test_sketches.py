"""Test threshold-scaled sketches against a reference implementation using Python sets."""

from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from lapcast.llm import sketches
from tests.llm.support import (
    NO_BROADCAST_CONF,
    split_ascii_words,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    collect_tuples,
    with_colliding_columns,
)


def reference_sketch(text: str | None) -> tuple[int, ...]:
    words = split_ascii_words((text or "").lower())
    shingles = {
        " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }
    hashes = (xxhash.xxh64_intdigest(shingle.encode(), 42) >> 1 for shingle in shingles)
    return tuple(sorted(h for h in hashes if h < 2**60))


def test_sketch_keeps_all_hashes_below_threshold(spark):
    rows = make_edge_case_rows() + [(n, generate_text(n, n % 7)) for n in range(100)]
    sketched_df = sketches.with_sketch(
        with_colliding_columns(documents(spark, rows)).repartition(2)
    )
    actual = [
        (r.doc_id, tuple(r.sketch), r.fingerprint, r.key) for r in sketched_df.collect()
    ]
    expected_sketches = [(doc_id, reference_sketch(text)) for doc_id, text in rows]
    assert Counter(actual) == Counter(
        (doc_id, hashes, "".join(f"{h:016x}" for h in hashes), "mine")
        for doc_id, hashes in expected_sketches
    )
    assert "Python" not in sketched_df._jdf.queryExecution().executedPlan().toString()
    assert sketches.with_sketch(documents(spark, [])).count() == 0


def test_similarity_estimates_for_very_different_text_lengths(spark):
    excerpt = generate_text(1, 1500)
    unrelated = generate_text(2, 1500)
    texts = [
        (
            excerpt,
            unrelated,
            f"{excerpt} {unrelated}",
            f"{generate_text(3, 60_000)} {excerpt}",
            None,
        )
    ]
    excerpt, unrelated, combined, full, empty = (
        sketches.sketch(col(name)) for name in "abcde"
    )
    estimates_df = table(
        spark, texts, "a string, b string, c string, d string, e string"
    ).select(
        sketches.containment(excerpt, full),
        sketches.containment(combined, full),
        sketches.containment(unrelated, full),
        sketches.jaccard_similarity(excerpt, full),
        sketches.containment(combined, sketches.merge_sketches(full, unrelated)),
        sketches.containment(empty, full),
        sketches.containment(empty, empty),
        sketches.jaccard_similarity(empty, empty),
    )
    assert tuple(estimates_df.first()) == pytest.approx(
        (1, 0.5, 0, 0.024, 1, 0, 1, 1), abs=0.06
    )


def test_downsampling_matches_sketching_with_smaller_fraction(spark):
    text = lit(generate_text(1, 2000))
    downsampled = sketches.downsample_sketch(sketches.sketch(text, 1), 0.01)
    assert spark.range(1).select(downsampled == sketches.sketch(text, 0.01)).first()[0]
    with pytest.raises(ValueError):
        sketches.sketch(text, 0)


def test_containment_in_merged_corpus(spark, with_settings):
    corpus = [(n, generate_text(n % 10, 400)) for n in range(30)]
    mixed_text = (
        f"{generate_text(1, 400)} {generate_text(2, 400)} {generate_text(99, 400)}"
    )
    inputs = [
        [(1, mixed_text), (1, mixed_text), (None, generate_text(3, 200)), (2, None)],
        corpus,
    ]
    docs_df, corpus_df = (
        sketches.with_sketch(documents(spark, rows)) for rows in inputs
    )
    corpus_hashes = {h for _, text in corpus for h in reference_sketch(text)}
    doc_hashes = set(reference_sketch(mixed_text))
    with with_settings(NO_BROADCAST_CONF):
        assert Counter(
            collect_tuples(sketches.containment_in_corpus(docs_df, corpus_df))
        ) == {
            (1, len(doc_hashes), len(doc_hashes & corpus_hashes) / len(doc_hashes)): 1,
            (None, len(reference_sketch(generate_text(3, 200))), 1.0): 1,
            (2, 0, None): 1,
        }
