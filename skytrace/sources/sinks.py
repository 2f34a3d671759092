"""Writers and readers of the stored layers, which are Parquet partitioned by ``batch_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: A setting and its value: tasks that list the folders of a table.
LISTING = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "32")


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: bool = True) -> None:
    """Write ``df`` partitioned by batch.

    A batch is a few seconds of traffic, so each goes to one task and one file, and all
    tasks of a shuffle take part. With ``replace`` only the batches present in ``df`` are
    overwritten and the others stay, which makes a replayed batch replace its own rows.
    Without it the whole folder is written anew.
    """
    partition_by = partition_by or ["batch_id"]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(tasks, *partition_by).sortWithinPartitions(*partition_by).write.mode("overwrite")
    if replace:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str | list[str], schema: StructType, base: str | None = None) -> DataFrame:
    """Open a partitioned table, or some folders below ``base``, with the types it was written with.

    Given the schema, Spark neither guesses the partition column's type nor opens a file;
    the folders are listed by a few tasks instead of one for each batch.
    """
    key, value = LISTING
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        reader = spark.read.schema(schema)
        if base:
            reader = reader.option("basePath", base)
        return reader.parquet(*([path] if isinstance(path, str) else path)).select(schema.names)
    finally:
        spark.conf.set(key, before)


def publish_messages(messages: DataFrame, target: str, topic: str = "flight_stream",
                     kafka_options: dict[str, str] | None = None) -> None:
    """Publish keyed messages to a Kafka topic, or land them as Parquet in a folder.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and producer settings) the
    rows go to the broker; otherwise ``target`` is a folder and the rows are appended.
    """
    if kafka_options:
        (messages.select("key", "value").write.format("kafka")
            .options(**kafka_options).option("topic", topic).save())
    else:
        messages.write.mode("append").parquet(target)
