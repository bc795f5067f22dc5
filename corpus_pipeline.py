"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Every stage takes ``(spark, docs, data_dir)``. All but the last return the columns of ``documents``
and drop any others. Nulls, empty texts and duplicate rows are handled as documented by each stage's
operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapcast.llm import queries
from lapcast.llm.corpus import read_table
from lapcast.llm.decontamination import drop_contaminated
from lapcast.llm.mixing import sample_mixture
from lapcast.llm.simhash import drop_near_duplicates
from lapcast.llm.staging import Workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, all are kept."""
    score = queries.fit_quality_score(docs, read_table(spark, data_dir, "labels"))
    return docs.select(COLUMNS).where(score >= queries.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), **queries.SIMHASH_PARAMS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, data_dir, "benchmark")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight, with one row per sampled copy."""
    return sample_mixture(docs.select(COLUMNS), queries.training_mixture()).select(
        COLUMNS
    )


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write each row's token ids to token files in the shared folder and list their contents."""
    return queries.write_and_list_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = []
    for name, stage in STAGES:
        docs = workspace.keep(name, stage(spark, docs, sf_dir))
        workspace.drop(*previous_tables)
        previous_tables = [name]
    return docs
