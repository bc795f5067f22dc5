"""Test the pipeline stages on a corpus with injected spam, duplicates and contamination."""

from collections import Counter

import pytest

import corpus_pipeline
from lapcast.llm.corpus import SCHEMAS
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_colliding_columns,
)

# The spam documents and the benchmark item are synthetic.
SPAM_DOCS = [(n, f"BUY {n} NOW!!! $$$ " * 60, "en", "src0") for n in range(100, 120)]
BENCHMARK_ITEM = generate_text(999, 40)
CLEAN_DOCS = [
    (n, generate_text(n, 900), "en", "src12" if n < 15 else "src0")
    for n in range(10, 50)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "en", "src0"),
    (201, CLEAN_DOCS[1][1].replace(" ", "  ", 3), "en", "src0"),
]
CONTAMINATED_DOCS = [
    (
        300,
        f"{generate_text(300, 400)} {BENCHMARK_ITEM[:60]}x{BENCHMARK_ITEM[62:]} {generate_text(301, 400)}",
        "en",
        "src0",
    )
]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("planted"))
    labels = [(row[0], 1) for row in CLEAN_DOCS[::2]] + [
        (row[0], 0) for row in SPAM_DOCS[::2]
    ]
    tables = {
        "documents": CLEAN_DOCS + SPAM_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        "labels": labels,
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def test_each_stage_receives_previous_stage_output(spark, planted_dir, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == corpus_pipeline.COLUMNS
            stage_inputs.append(Counter(row.doc_id for row in docs.collect()))
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output_rows = corpus_pipeline.run(spark, planted_dir).orderBy("start").collect()

    expected_inputs = [
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    assert stage_inputs[1:4] == [
        Counter(row[0] for row in rows) for rows in expected_inputs
    ]
    sampled_counts = stage_inputs[4]
    assert [sampled_counts[n] for n in range(10, 15)] == [
        2
    ] * 5 and sampled_counts.total() == 36
    assert [row.doc_id for row in output_rows] == sorted(sampled_counts.elements())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, planted_dir, name, stage):
    rows = make_edge_case_rows() + CLEAN_DOCS
    result_df = stage(
        spark, with_colliding_columns(documents(spark, rows)), planted_dir
    )
    assert name == "token_output" or result_df.columns == corpus_pipeline.COLUMNS
    assert (
        set() < {row.doc_id for row in result_df.collect()} <= {row[0] for row in rows}
    )
    assert stage(spark, documents(spark, []), planted_dir).collect() == []
