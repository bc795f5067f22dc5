"""Staging tables in the cluster's shared storage, and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from lapcast.operators.skew import Groups
from lapcast.session import freeing_shuffles, get_checkpoint_dir
from lapcast.sources.files import ScratchDirectory

MAX_BROADCAST_BYTES_CONF = "spark.lapcast.maxBroadcastBytes"

# Rows can be several megabytes, so the writer must check the row group size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


class Workspace:
    """Manages the named staging tables for a single operator run.

    A staging table truncates lineage and survives executor loss. Unlike a checkpoint, it is
    compressed, has a known size and supports column pruning in downstream steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ScratchDirectory(spark, get_checkpoint_dir(spark))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a staging table and return a DataFrame that reads from it."""
        path = f"{self._folder.path}/{name}"
        with freeing_shuffles(self._spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete staging tables that no downstream step reads."""
        for name in names:
            self._folder.remove(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's JSON size is within the session's broadcast limit."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_CONF, str(8 << 20))
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the join key with a hash of ``salt_by``.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead. ``df`` is read twice.
    """
    n_salts = lit(4 * get_shuffle_partitions(df.sparkSession))
    df = df.withColumn("salt", pmod(xxhash64(salt_by), n_salts))
    salted_lookup = df.select(key, "salt").distinct().join(lookup, key)
    return df.join(salted_lookup, [key, "salt"], how).drop("salt")


def join_broadcast_or_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized lookup table if it fits; otherwise use a salted join."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    return join_salted(df, lookup, key, salt_by, how)


def with_start_offset(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    """Add ``start``, the running sum of ``size`` over preceding rows. Scales to any row count."""
    keyed = df.withColumn("everything", lit(True))
    summed = Groups.measure(keyed, "everything").with_running_sums(
        keyed, order_by, start=size
    )
    return summed.withColumn("start", col("start") - size).drop("everything")
