"""Manually maintained driver lookup tables, stored as one CSV sheet per attribute."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from lapcast.errors import DuplicateKeyError
from lapcast.functions.numbers import finite_or_null
from lapcast.session import checkpoint

# Maps each sheet name (also its column name in the merged table) to its value type.
SHEET_VALUE_TYPES = {
    "team": "string",
    "wet_factor": "double",
    "season_points": "int",
    "season_avg_s": "double",
    "clean_air_s": "double",
    "position_change": "double",
}

# RFC 4180 with a header. Preserves surrounding whitespace and line breaks in quoted fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sheet(spark: SparkSession, sheets_dir: str, name: str) -> DataFrame:
    """The records ``race_id,driver,value`` of ``<folder>/<name>.csv``, a file or a folder of files.

    A record that doesn't fit the sheet's type fails the job. Blank text is an empty string.
    """
    reader = spark.read.schema(
        f"race_id bigint, driver string, value {SHEET_VALUE_TYPES[name]}"
    )
    reader = reader.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema="false")
    return (
        reader.csv(f"{sheets_dir}/{name}.csv")
        .fillna("")
        .withColumnRenamed("value", name)
    )


def merge_sheets(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Merge all sheets into one typed row per race and driver, using a single shuffle."""
    sheets = [
        read_sheet(spark, sheets_dir, name).withColumn("sheet", lit(name))
        for name in SHEET_VALUE_TYPES
    ]
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sheets)
    duplicate_checks = [
        when(count_if(col("sheet") == name) > 1, name) for name in SHEET_VALUE_TYPES
    ]
    value_exprs = [
        F.max(finite_or_null(name) if dtype == "double" else name).alias(name)
        for name, dtype in SHEET_VALUE_TYPES.items()
    ]
    by_key = records.groupBy("race_id", "driver")
    merged = checkpoint(
        by_key.agg(*value_exprs, coalesce(*duplicate_checks).alias("repeated_in"))
    )

    duplicate = merged.where(col("repeated_in").isNotNull()).first()
    if duplicate:
        raise DuplicateKeyError(
            f"Sheet {duplicate.repeated_in!r} lists driver {duplicate.driver!r} "
            f"more than once for race {duplicate.race_id}."
        )
    return merged.drop("repeated_in")


def import_sheets(spark: SparkSession, sheets_dir: str, output_dir: str) -> DataFrame:
    """Merge the six sheets and write the ``driver_attrs`` table for downstream jobs."""
    path = f"{output_dir}/driver_attrs.parquet"
    merged = merge_sheets(spark, sheets_dir)
    merged.sortWithinPartitions("race_id").write.parquet(path, mode="overwrite")
    return spark.read.schema(merged.schema).parquet(path)
