"""Reading and writing tables kept as Parquet in one folder.

Each table ``name`` lives at ``<folder>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallflow.schemas import PROFILE_SCHEMA
from mallflow.session import work_dir

MESSAGES = "person_info"
PROFILES = "customer_info"
CHANGES = "profile_changes"
READINGS = "tracker_readings"

# Whether Spark deletes the shuffle files of a query when it ends, instead of when its driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The position topic as stored: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, folder, MESSAGES)


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Customer profiles under the declared five-column all-text schema, as stored."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(table_path(folder, PROFILES))


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile change feed (after-images)."""
    return read_table(spark, folder, CHANGES)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker network readings."""
    return read_table(spark, folder, READINGS)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it.

    Nobody needs the shuffle files behind a stored table, so they don't stay on the disks of a job with many steps.
    """
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


class StepTables:
    """Tables that one run of a job stores for its own later steps, in a fresh folder.

    A job with many steps would fill the disk with them, so it drops each one that no later step reads. Only tables
    stored by the same object can be dropped.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._stored = spark, work_dir(spark, job), set()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new table ``name`` and return the table read back."""
        table = write_parquet(df, f"{self._folder}/{name}")
        self._stored.add(name)
        return table

    def drop(self, *names: str) -> None:
        """Delete tables stored here. What was read from them must be stored by now."""
        for name in names:
            self._stored.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
