"""The post topic: a Kafka topic, or a folder of topic files when no broker is given.

Both read as a stream (or a batch) with the same columns: topic, partition,
offset, broker_ts, key, value.  A topic folder holds Parquet files with those
columns, which keeps message bytes exactly as sent.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.schemas import TOPIC_MESSAGE
from postmood.sources.tables import path_exists


class Topic:
    def read_stream(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def publish(self, messages: DataFrame) -> None:
        """Send each message's ``value`` unchanged and without a key."""
        raise NotImplementedError

    def publish_batch(self, messages: DataFrame, batch_id: int, query_id: str) -> None:
        """Send a stream's micro-batch; one that is run again may be sent again."""
        self.publish(messages)


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("broker_ts"),
        "key",
        "value",
    )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic; needs the Spark Kafka connector on the classpath."""

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    options: dict = field(default_factory=dict)

    def _reader(self, reader):
        r = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", self.starting_offsets)
        )
        for k, v in self.options.items():
            r = r.option(k, v)
        return r

    def read_stream(self, spark: SparkSession) -> DataFrame:
        r = self._reader(spark.readStream)
        if self.max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", self.max_offsets_per_trigger)
        return _kafka_columns(r.load())

    def read(self, spark: SparkSession) -> DataFrame:
        return _kafka_columns(self._reader(spark.read).load())

    def publish(self, messages: DataFrame) -> None:
        out = messages.select(F.lit(None).cast("binary").alias("key"), "value")
        w = out.write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        for k, v in self.options.items():
            w = w.option(k, v)
        w.option("topic", self.topic).save()


@dataclass(frozen=True)
class FileTopic(Topic):
    """A folder of topic files, each a Parquet file of messages, also in subfolders."""

    path: str
    name: str = "posts"
    max_files_per_trigger: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        r = spark.readStream.schema(TOPIC_MESSAGE).option("recursiveFileLookup", True)
        if self.max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return r.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_MESSAGE).option("recursiveFileLookup", True).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages under this topic's name with a NULL key.

        The source position is kept as the message's position in the folder."""
        self._messages(messages).write.mode("append").parquet(self.path)

    def publish_batch(self, messages: DataFrame, batch_id: int, query_id: str) -> None:
        """Append a micro-batch in a folder of its own, unless it is there already."""
        folder = f"{self.path.rstrip('/')}/{query_id}/{batch_id}"
        if not path_exists(messages.sparkSession, f"{folder}/_SUCCESS"):
            self._messages(messages).write.mode("overwrite").parquet(folder)

    def _messages(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            F.lit(self.name).alias("topic"),
            "partition",
            "offset",
            F.coalesce(F.col("broker_ts"), F.current_timestamp()).alias("broker_ts"),
            F.lit(None).cast("binary").alias("key"),
            "value",
        )
