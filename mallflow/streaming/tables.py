"""Idempotent, write-once table sinks for ``foreachBatch``.

A micro-batch may run again after a restart. Every attempt writes a new
folder ``<root>/batch=<id>/run=<run id>`` (the run id is fresh for every start
of a query) and nothing is ever overwritten or deleted. When an attempt has
written all its rows it adds a row to ``<root>_done``. Readers keep, for each
batch, only the first run listed there, so a replayed batch counts once and one
that broke off half-way never counts.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


DONE_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("run", T.StringType())])


def new_run() -> str:
    """Id of one start of a streaming query; sorts after earlier ids of the same job."""
    return f"{uuid.uuid1().time:020d}-{uuid.uuid4().hex[:8]}"


def _read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class BatchLog:
    """Rows written per micro-batch under ``<root>/batch=<id>/run=<run>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, run: str) -> None:
        """Write the rows of one run, then list the run as complete."""
        df.write.mode("errorifexists").parquet(f"{self.root}/batch={batch_id}/run={run}")
        done = df.sparkSession.createDataFrame([(batch_id, run)], DONE_SCHEMA).coalesce(1)
        done.write.mode("append").parquet(f"{self.root}_done")

    def read_all(self, spark: SparkSession, schema: T.StructType) -> DataFrame | None:
        """Every kept row with its ``batch`` column, or None before the first write."""
        fields = [f for f in schema.fields if f.name not in ("batch", "run")]
        done = _read_if_there(spark, f"{self.root}_done", DONE_SCHEMA)
        rows = _read_if_there(spark, self.root, T.StructType(fields + DONE_SCHEMA.fields))
        if done is None or rows is None:
            return None
        return rows.join(done.groupBy("batch").agg(F.min("run").alias("run")), ["batch", "run"], "left_semi").drop("run")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        rows = self.read_all(spark, schema)
        if rows is None:
            return spark.createDataFrame([], schema)
        return rows.drop("batch")

    def read_last_batch(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Rows of the highest batch (for sinks that write a whole result per batch)."""
        rows = self.read_all(spark, schema)
        if rows is None:
            return spark.createDataFrame([], schema)
        last = rows.agg(F.max("batch")).first()[0]
        return rows.where(F.col("batch") == F.lit(last)).drop("batch")
