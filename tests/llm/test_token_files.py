"""Test that token files round-trip the exact tokenizer output for each full document."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapcast.llm import queries
from lapcast.llm.addressable_codes import (
    TokenFileReader,
    optimal_chunk_widths,
    encode_file,
)
from lapcast.llm.corpus import get_tokenizer_path
from lapcast.llm.token_files import read_documents, lookup_tokens, write_tokens
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    table,
    collect_tuples,
    with_colliding_columns,
)


def encode_token_ids(ids) -> bytes:
    return b"".join(encode_file([7], np.array([len(ids)]), np.array(ids, np.uint32)))


def expected_ids(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1),
    st.integers(1, 40),
)
def test_ids_round_trip_with_full_read_and_random_access(ids, repeats):
    ids = ids * repeats
    reader = TokenFileReader(pa.BufferReader(encode_token_ids(ids)))
    assert reader.tokens(0, len(ids)).tolist() == ids
    assert [reader.tokens(i, i + 1)[0] for i in range(len(ids))] == ids


def test_skewed_ids_use_multiple_levels_and_point_lookup_reads_few_bytes():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 300_000), 60_000)
    content, read_sizes = encode_token_ids(ids), []

    class RecordingReader:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return content[offset : offset + size]

    assert len(optimal_chunk_widths(ids)) > 2 and len(content) < 1.1 * len(ids)
    position = int(np.flatnonzero(ids == 60_000)[-1])
    assert TokenFileReader(RecordingReader()).tokens(
        position, position + 1
    ).tolist() == [60_000]
    assert sum(read_sizes) < 1000


def test_reader_rejects_invalid_file_format():
    with pytest.raises(ValueError):
        TokenFileReader(pa.BufferReader(bytes(100)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 300)) for n in range(50, 10, -1)
    ]
    output_dir = str(tmp_path)
    docs_df = with_colliding_columns(documents(spark, rows))
    write_tokens(
        docs_df,
        output_dir,
        get_tokenizer_path(name),
        1,
        "word" in name,
        tokens_per_file=4000,
    )
    stored_rows = read_documents(spark, output_dir).orderBy("start").collect()

    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    expected = zip(
        [row[0] for row in rows],
        map(tuple, expected_ids(name, [row[1] for row in rows])),
    )
    assert Counter(actual) == Counter(expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row.doc_id for row in stored_rows[2:]),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    assert len(list(tmp_path.glob("*.dac"))) > 3

    tokens = [token for _, ids in actual for token in ids]
    valid_positions = [*range(0, len(tokens), 997), len(tokens) - 1]
    positions_df = table(
        spark,
        [(i,) for i in [*valid_positions, 0, None, -1, len(tokens)]],
        "position long",
    )
    assert sorted(collect_tuples(lookup_tokens(positions_df, output_dir))) == [
        (i, tokens[i]) for i in valid_positions
    ]


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert (
        queries.write_and_list_tokens(documents(spark, []), str(tmp_path)).count() == 0
    )
    with pytest.raises(FileExistsError):
        queries.write_and_list_tokens(documents(spark, []), str(tmp_path))


def test_corpus_token_digests_match_reference(spark, season_dir):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(season_dir, "documents", "doc_id", "text"))
    )
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, expected_ids("word_bpe_49k.json", texts)):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert sorted(collect_tuples(queries.token_digests(spark, season_dir))) == expected
