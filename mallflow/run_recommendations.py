"""The recommendation job as a program, which ``run_recommendations.py`` beside this package starts.

It reads positions from a topic and publishes recommendations to another until it is stopped. A topic is
``kafka://<servers>/<name>`` or a folder of Parquet files. Started again with the same checkpoint, it goes on where it ended.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from mallflow.schemas import KEYED_MESSAGE_SCHEMA, MESSAGE_SCHEMA, PROFILE_SCHEMA
from mallflow.session import JOB_CONF
from mallflow.sources.messages import FolderTopic, KafkaTopic, Topic
from mallflow.sources.profiles_csv import read_profiles_csv
from mallflow.streaming.jobs import run_to_end, start_recommendations


def topic(address: str, options: dict[str, str], schema=MESSAGE_SCHEMA) -> Topic:
    """The topic at a Kafka address or in a folder; ``options`` are for Kafka."""
    if address.startswith("kafka://"):
        servers, name = address.removeprefix("kafka://").rsplit("/", 1)
        return KafkaTopic(servers, name, options)
    return FolderTopic(address, schema)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profiles from a CSV export or a Parquet table."""
    return read_profiles_csv(spark, path) if path.endswith(".csv") else spark.read.schema(PROFILE_SCHEMA).parquet(path)


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source", help="topic of positions")
    parser.add_argument("sink", help="topic for recommendations")
    parser.add_argument("--profiles", required=True, help="customer profiles, as .csv or Parquet")
    parser.add_argument("--checkpoint", required=True, help="shared folder for the state of this job")
    parser.add_argument("--every", default="10 seconds", help="time between batches")
    parser.add_argument("--once", action="store_true", help="handle what is there, then stop")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="Kafka setting, such as kafka.security.protocol=SSL")
    args = parser.parse_args(arguments)

    builder = SparkSession.builder.appName("recommendations")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    options = dict(pair.split("=", 1) for pair in args.option)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    sink = topic(args.sink, options, KEYED_MESSAGE_SCHEMA)
    run_to_end(start_recommendations(spark, topic(args.source, options), read_profiles(spark, args.profiles), sink, args.checkpoint, trigger))
