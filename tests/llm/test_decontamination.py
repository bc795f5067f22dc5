"""Test pigeonhole matching against brute-force edit distance. All benchmark items are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapcast.llm import queries
from lapcast.llm.corpus import SCHEMAS
from lapcast.llm.decontamination import (
    drop_contaminated,
    substring_edit_distance,
    with_leaks,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    table,
    collect_tuples,
    with_colliding_columns,
)


def reference_edit_distance(pattern: str, text: str) -> int:
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in pattern:
        dp_row = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[:-1] + (text_chars != char), dp_row[1:] + 1),
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return dp_row.min()


def normalize_text(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.casefold())


def add_typos(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply ``n_edits`` random character deletions, substitutions or insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "rate, block_chars", [(0, 10**6), (0.1, 10**6), (0.1, 400), (0.3, 10**6)]
)
def test_finds_exactly_the_leaks_within_max_edit_distance(spark, rate, block_chars):
    rng = random.Random(1)
    items = [
        (n, generate_text(n, n_words))
        for n, n_words in enumerate([2, 4, 11, 12, 25, 40, 70])
    ]
    rows = []
    for n in range(150):
        _, item = items[n % len(items)]
        leak = add_typos(item, rng.randint(0, int(1.6 * rate * len(item)) + 1), rng)
        rows.append(
            (
                n,
                generate_text(100 + n, n % 3 * 9)
                + leak
                + generate_text(300 + n, n % 5 * 4),
            )
        )
    expected = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text in rows:
        for item_id, item in items:
            if (distance := reference_edit_distance(item, normalize_text(text))) <= int(
                rate * len(item)
            ):
                expected[doc_id].append((item_id, distance))

    benchmark = table(spark, items, SCHEMAS["benchmark"])
    result_df = with_leaks(
        with_colliding_columns(documents(spark, rows)), benchmark, rate, block_chars
    )
    assert dict(collect_tuples(result_df.select("doc_id", "leaks"))) == expected
    assert 40 < sum(map(bool, expected.values())) < len(rows)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "Welche Straße führt nach Oberdorf, und wie lang ist sie?"
    items = [(1, item), (1, item), (None, item + " Nun"), (2, None), (3, ""), (4, "?!")]
    benchmark = table(spark, items, SCHEMAS["benchmark"])
    contaminated_rows = [
        (None, generate_text(1, 200_000) + item.upper().replace(" ", "!!\n"))
    ]
    clean_rows = [*make_edge_case_rows(), (8, item[:28]), (9, item[28:])]
    docs = with_colliding_columns(
        documents(spark, clean_rows + contaminated_rows * 2)
    ).coalesce(1)

    contaminated_df = with_leaks(docs, benchmark).where("size(leaks) > 0")
    assert [row.leaks for row in contaminated_df.collect()] == [[(None, 3), (1, 0)]] * 2
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert Counter(
        collect_tuples(clean_df.select("doc_id", "text", "leaks"))
    ) == Counter((*row, "mine") for row in clean_rows)


def test_handles_empty_tables(spark):
    benchmark = table(spark, [(1, "some item")], SCHEMAS["benchmark"])
    assert with_leaks(documents(spark, []), benchmark).count() == 0
    assert (
        drop_contaminated(
            documents(spark, make_edge_case_rows(5)), benchmark.limit(0)
        ).count()
        == 12
    )


def test_flags_exact_leaks_in_corpus_without_false_positives(spark, season_dir):
    items = [
        normalize_text(text).strip()
        for (text,) in read_stored_rows(season_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_stored_rows(season_dir, "documents", "doc_id", "text")
    }
    flags = dict(
        collect_tuples(queries.benchmark_leaks(spark, season_dir).drop("leaks"))
    )
    exact_matches = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        flags.keys() == texts.keys()
        and exact_matches
        and all(flags[doc_id] for doc_id in exact_matches)
    )
    for doc_id in {doc_id for doc_id in flags if flags[doc_id]} - exact_matches:
        assert any(
            reference_edit_distance(item, texts[doc_id]) <= len(item) // 10
            for item in items
        )
