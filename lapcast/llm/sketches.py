"""Document fingerprints as FracMinHash sketches, using only built-in Spark SQL functions.

A sketch keeps every distinct shingle hash in the lowest ``fraction`` of the hash range (Broder,
1997; Irber et al., 2022). Unlike fixed-size MinHash it grows with the text, so it can detect a
short text contained in a long one. The union of sketches is the sketch of their combined shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from lapcast.llm.corpus import WORD_PATTERN, row_key
from lapcast.llm.staging import Workspace, join_salted

DEFAULT_SAMPLE_FRACTION = 1 / 8
DEFAULT_SHINGLE_WORDS = 5


def sketch(
    text: Column,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> Column:
    """Return the sampled shingle hashes of the full text in ascending order.

    A shingle is ``shingle_words`` lowercase words joined by spaces, hashed to the upper 63 bits of
    its XXH64. A shorter text is a single shingle. Null or blank text produces an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = least(
            size(words), greatest(size(words) - shingle_words + 1, lit(1))
        )

        def hash_at(_: Column, index: Column) -> Column:
            shingle = concat_ws(" ", F.slice(words, index + 1, shingle_words))
            return shiftrightunsigned(xxhash64(shingle), 1)

        return transform(array_repeat(lit(0), n_shingles), hash_at)

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    return sort_array(
        array_distinct(
            downsample_sketch(_evaluate_once(words, hash_shingles), fraction)
        )
    )


def with_sketch(
    docs: DataFrame,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> DataFrame:
    """Add a ``sketch`` column and its hex-encoded ``fingerprint``, without a shuffle.

    Both depend only on the text. All rows and their order are preserved, including nulls and
    duplicates, and empty input stays empty. Existing columns with these names are replaced.
    """
    sketched = docs.withColumn("sketch", sketch(col("text"), fraction, shingle_words))
    return sketched.withColumn("fingerprint", fingerprint(col("sketch")))


def fingerprint(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def downsample_sketch(hashes: Column, fraction: float) -> Column:
    """Downsample a sketch to the hashes in the lowest ``fraction`` of the hash range."""
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1.")
    return F.filter(hashes, lambda h: h <= int(fraction * 2**63) - 1)


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles that also occur in the reference.

    An empty query sketch carries no information: it scores 1 if the reference is empty, else 0.
    """
    ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Two empty sketches score 1."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def containment_in_corpus(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate the containment of each sketched document in a sketched corpus of any size.

    The corpus sketches are merged into a table of hashes, never a single array. The result has
    ``doc_id``, ``n_hashes`` and ``containment``, which is null for an empty sketch. Rows with the
    same id and text are deduplicated.
    """
    lookup = corpus.select(
        explode("sketch").alias("hash"), lit(1).alias("known")
    ).distinct()
    doc_hashes = docs.select(
        row_key(), explode_outer("sketch").alias("hash")
    ).distinct()
    doc_hashes = Workspace(docs.sparkSession).keep("hashes", doc_hashes)
    return (
        join_salted(doc_hashes, lookup, "hash", "row_key", "left")
        .groupBy("row_key")
        .agg(count("hash").alias("n_hashes"), count("known").alias("n_known"))
        .selectExpr(
            "row_key.doc_id", "n_hashes", "try_divide(n_known, n_hashes) AS containment"
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    # Bind the value once, because Spark re-evaluates an expression in a lambda for every element.
    return transform(array(value), func)[0]
