"""Test that salted joins distribute a hot key and that files from retried tasks never collide."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from lapcast.llm.staging import (
    Workspace,
    fits_broadcast,
    join_salted,
    with_start_offset,
)
from lapcast.llm.task_files import TaskFileWriter, resolve_empty_folder
from lapcast.session import MAX_GROUP_ROWS_KEY, get_checkpoint_dir
from tests.llm.support import NO_BROADCAST_CONF, collect_tuples


def test_salted_join_spreads_hot_key_across_partitions(spark, with_settings):
    skewed_df = spark.range(4000).selectExpr("id", "IF(id < 3600, 0, id) AS key")
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS key", "-id AS value")
    with with_settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = join_salted(skewed_df, lookup_df, "key", "id", "left")
        actual = collect_tuples(joined_df.withColumn("task", spark_partition_id()))
    assert Counter(row[:3] for row in actual) == Counter(
        collect_tuples(skewed_df.join(lookup_df, "key", "left"))
    )
    assert max(Counter(row[3] for row in actual).values()) < 2000


def test_staged_tables_use_checkpoint_dir_and_are_sized_in_bytes(spark):
    wide_df = spark.range(3).selectExpr("id", "repeat('x', 3000000) AS text")
    staged_df = Workspace(spark).keep("wide", wide_df)
    assert all(get_checkpoint_dir(spark) in file for file in staged_df.inputFiles())
    assert fits_broadcast(staged_df.select("id")) and not fits_broadcast(staged_df)


def test_start_offsets_when_input_exceeds_max_group_rows(spark, with_settings):
    with with_settings({MAX_GROUP_ROWS_KEY: "10"}):
        offsets = sorted(
            collect_tuples(with_start_offset(spark.range(50), ["id"], col("id")))
        )
    assert offsets == [(n, sum(range(n))) for n in range(50)]


def test_task_retry_does_not_modify_published_file(spark, tmp_path):
    uri = resolve_empty_folder(spark, f"{tmp_path}/two words")

    def run_attempt(content: bytes) -> str:
        def write_partition(_):
            writer = TaskFileWriter(uri)
            writer.append(content)
            yield pa.record_batch({"name": [writer.publish(0, "bin")]})

        return (
            spark.range(1, numPartitions=1)
            .mapInArrow(write_partition, "name string")
            .collect()[0]
            .name
        )

    first_name, retry_name, reordered_name = map(
        run_attempt, [b"rows", b"rows", b"rows in another order"]
    )
    assert first_name == retry_name != reordered_name
    written = {
        file.name: file.read_bytes() for file in (tmp_path / "two words").iterdir()
    }
    assert written == {first_name: b"rows", reordered_name: b"rows in another order"}
