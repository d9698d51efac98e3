"""Archives that are rewritten as a whole, and read as they were or as they are, never in between.

Every rewrite goes to a folder of its own. Its name is listed once all rows are there, and readers take the last listed one.
Nothing is deleted here: once no reader needs them, remove the folders that ``former_versions`` names, above all
where rows had to be erased.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_version(rows: DataFrame, archive: str) -> str:
    """Write ``rows`` as the new version of the archive; returns its folder. ``rows`` may come from the version before."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{archive}/versions/{version}")
    rows.sparkSession.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{archive}/published")
    return f"{archive}/versions/{version}"


def _published(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema("version string").parquet(f"{archive}/published")


def read_version(spark: SparkSession, archive: str) -> DataFrame:
    """The archive as it was last published."""
    newest = _published(spark, archive).agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{archive}/versions/{newest}")


def former_versions(spark: SparkSession, archive: str) -> list[str]:
    """Folders of published versions that newer ones have replaced."""
    return [f"{archive}/versions/{r[0]}" for r in _published(spark, archive).orderBy("version").collect()[:-1]]
