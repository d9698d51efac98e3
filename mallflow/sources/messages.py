"""Message topics: a Kafka topic, or a folder of Parquet files with the same schema.

Both transports go through one code path: a :class:`Topic` knows how to read
itself as a table or a stream and how to write keyed messages. Kafka needs the
``spark-sql-kafka-0-10`` package on the classpath; the folder transport needs
nothing and gives exactly-once appends through Spark's file-sink log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mallflow.schemas import MESSAGE_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` pass through to the connector (e.g. minPartitions).

    Client settings (``kafka.*``, such as those for a login) go to reads, writes and
    sinks alike; all others concern streams that read the topic.
    """

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def client_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | {k: v for k, v in self.options.items() if k.startswith("kafka.")}

    def read_options(self) -> dict[str, str]:
        return self.client_options() | {"subscribe": self.topic, "startingOffsets": "earliest"}

    def stream_options(self, starting: str, fail_on_data_loss: bool) -> dict[str, str]:
        return self.read_options() | {"startingOffsets": starting, "failOnDataLoss": str(fail_on_data_loss).lower()} | self.options

    def write_options(self, acks: str | None = None) -> dict[str, str]:
        return ({"kafka.acks": acks} if acks else {}) | self.client_options() | {"topic": self.topic}

    def read_stream(self, spark: SparkSession, starting: str = "earliest", fail_on_data_loss: bool = False) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.stream_options(starting, fail_on_data_loss)).load()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("kafka").options(**self.read_options()).load()

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("kafka").options(**self.write_options())

    def write(self, df: DataFrame, acks: str = "1") -> None:
        df.write.format("kafka").options(**self.write_options(acks)).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as Parquet files in a folder (new files are new records)."""

    path: str
    schema: object = MESSAGE_SCHEMA
    max_files_per_trigger: int | None = None

    def read_stream(self, spark: SparkSession, starting: str = "earliest", fail_on_data_loss: bool = False) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        # Files that vanish before they are read are skipped, like lost offsets.
        reader = reader.option("ignoreMissingFiles", str(not fail_on_data_loss).lower())
        return reader.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.path)

    def write(self, df: DataFrame, acks: str = "1") -> None:
        # A file commit returns only after the files are durable: the folder's
        # counterpart of a leader acknowledgement.
        df.write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def publish(messages: DataFrame, topic: Topic, acks: str = "1") -> None:
    """Append string key/value messages to ``topic``.

    For Kafka ``acks="1"`` waits for the partition leader; pass ``"all"`` to
    wait for every in-sync replica. The write is a distributed job: each task
    sends its own partition of the table.
    """
    keyed = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    if isinstance(topic, FolderTopic):
        keyed = keyed.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    topic.write(keyed, acks)
