"""Jobs that run the operators with production settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    when,
)

from lapcast.llm import token_files, warc
from lapcast.llm.corpus import in_fold, read_table, get_tokenizer_path
from lapcast.llm.decontamination import with_leaks
from lapcast.llm.interpolated_lm import fit_language_model
from lapcast.llm.language import fit_languages, with_language
from lapcast.llm.mixing import MixtureLevel, Mixture, sample_mixture
from lapcast.llm.quality import fit_quality_model
from lapcast.llm.repeats import deduplicate_substrings
from lapcast.llm.simhash import near_duplicate_groups
from lapcast.session import resolve_output_dir

EOS_TOKEN_ID = 1
MIN_QUALITY = 0.5
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}

# Sources in each curated domain. All other sources belong to the "web" domain.
DOMAIN_SOURCES = {
    "books": ["src12", "src13", "src14", "src15", "src16"],
    "reference": ["src17", "src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.25, "reference": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.02

# DuckDB SQL equivalent of the ``archived_pages`` output.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM (SELECT page_id,
             strlen(coalesce(html, '')) AS payload_bytes,
             sha1(coalesce(html, '')) AS payload_digest,
             max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
             payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
      FROM pages)
"""


def token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each document's offset, length and checksum."""
    return write_and_list_tokens(read_table(spark, data_dir, "documents"), output_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    model = fit_language_model(read_table(spark, data_dir, "documents"), ~in_fold(2, 7))
    scores = model.scores()
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per sampled occurrence of a document."""
    docs = read_table(spark, data_dir, "documents")
    return sample_mixture(docs, training_mixture()).withColumn("domain", _domain())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matches with edit distances."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contaminated = (size("leaks") > 0).alias("contaminated")
    return with_leaks(docs, benchmark).select("doc_id", contaminated, "leaks")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels for 2/3 of the corpus."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = fit_quality_score(docs, labels).alias("score")
    scored_docs = docs.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored_docs.withColumn(
        "predicted", (col("score") >= MIN_QUALITY).cast("int")
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on 2/3 of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    tokenizer_path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    model = fit_languages(docs.where("NOT held_out"), tokenizer_path)
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate substrings (400+ bytes) and a hash of the rest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, look up each URL in the index, and return the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = resolve_output_dir(spark, output_dir)
    warc.write_archive(pages, archive_dir)
    return warc.read_urls(pages, archive_dir).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def write_and_list_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token files, and read back ``start``, ``n_tokens`` and ``ids_crc32``."""
    token_dir = resolve_output_dir(docs.sparkSession, output_dir)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    token_files.write_tokens(
        docs, token_dir, tokenizer_path, EOS_TOKEN_ID, drops_spaces=True
    )
    tokenized_docs = token_files.read_documents(docs.sparkSession, token_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def fit_quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a quality model without the held-out labels and return its score column."""
    return fit_quality_model(docs, labels.where(~_is_held_out())).score()


def training_mixture() -> Mixture:
    """Build a mixture of 90% of corpus size, weighted by domain and language, uniform by source."""
    levels = [
        MixtureLevel(_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(levels, share=0.9, max_epochs=2)


def _domain() -> Column:
    domain_cases = [
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return coalesce(*domain_cases, lit("web"))


def _is_held_out() -> Column:
    return in_fold(1, 3)
