"""Tests for how a stored topic's files are split across Spark tasks."""

from pyspark.sql.functions import spark_partition_id

from riskloom.session import session_settings
from riskloom.sources.topics import TopicWriter, read_topic


def test_single_topic_file_is_split_across_tasks(spark, folder):
    # Use synthetic hashes as payloads because they compress poorly.
    messages_df = spark.range(100_000, numPartitions=1).selectExpr(
        "localtimestamp() AS broker_time",
        "string(id) AS msg_key",
        "sha2(string(id), 512) AS payload",
    )
    TopicWriter(folder / "topic", "payments").append(messages_df)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        rows_per_task = dict(
            read_topic(folder / "topic").groupBy(spark_partition_id()).count().collect()
        )

    assert (
        sum(rows_per_task.values()) == 100_000 and max(rows_per_task.values()) < 60_000
    )
