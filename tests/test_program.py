"""The submitted program, and result tables in folders that the caller names."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mallflow.plans.quality import split_messages
from mallflow.plans.recommendations import batch_recommendations, encode_json_messages, recommend, recommendations_partitioned_export, to_messages
from mallflow.plans.reports import offset_gaps
from mallflow.run_recommendations import main, topic
from mallflow.schemas import KEYED_MESSAGE_SCHEMA, PROFILE_SCHEMA
from mallflow.sources import tables
from mallflow.sources.messages import KafkaTopic
from tests.conftest import rows_of


def test_program_publishes_to_the_named_folder(spark, sf0001, scratch):
    tables.messages(spark, sf0001).write.parquet(f"{scratch}/positions")
    main([f"{scratch}/positions", f"{scratch}/out", "--profiles", tables.table_path(sf0001, "customer_info"), "--checkpoint", f"{scratch}/ck", "--once"])
    assert rows_of(spark.read.schema(KEYED_MESSAGE_SCHEMA).parquet(f"{scratch}/out")) == rows_of(encode_json_messages(spark, sf0001))


def test_program_starts_as_its_own_process(spark, sf0001, scratch):
    """Started from another folder, with a CSV export whose lines end in LF."""
    tables.messages(spark, sf0001).write.parquet(f"{scratch}/positions")
    profiles = tables.profiles(spark, sf0001).dropna().where(~F.concat_ws("", "*").rlike('[,"\r\n]') & ~F.concat_ws("", "*").startswith("\ufeff"))
    rows = [",".join(r) for r in profiles.collect() if all(r)]
    with open(f"{scratch}/customers.csv", "w", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(["Customer,Sex,Age,Income,Score", *rows]) + "\n")
    program = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "run_recommendations.py")
    submit = [sys.executable, "-m", "pyspark.find_spark_home"]
    home = subprocess.run(submit, capture_output=True, text=True, check=True).stdout.strip()
    command = [f"{home}/bin/spark-submit", "--master", "local[2]", "--conf", "spark.ui.enabled=false", program]
    options = [f"{scratch}/positions", f"{scratch}/out", "--profiles", f"{scratch}/customers.csv", "--checkpoint", f"{scratch}/ck", "--once"]
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYSPARK_PYTHON": sys.executable, "PYSPARK_DRIVER_PYTHON": sys.executable}
    subprocess.run(command + options, cwd=scratch, env=clean, check=True, timeout=300)
    given = spark.createDataFrame([r.split(",") for r in rows], PROFILE_SCHEMA)
    want = to_messages(recommend(tables.messages(spark, sf0001), given))
    assert rows_of(spark.read.schema(KEYED_MESSAGE_SCHEMA).parquet(f"{scratch}/out")) == rows_of(want)


def test_kafka_addresses():
    assert topic("kafka://a:9092,b:9092/positions", {"kafka.x": "1"}) == KafkaTopic("a:9092,b:9092", "positions", {"kafka.x": "1"})


def test_results_are_where_the_caller_wants_them(spark, sf0001, scratch):
    written = batch_recommendations(spark, sf0001, f"{scratch}/all")
    assert rows_of(spark.read.parquet(f"{scratch}/all")) == rows_of(written)
    recommendations_partitioned_export(spark, sf0001, f"{scratch}/export")
    assert spark.read.parquet(f"{scratch}/export").count() == written.count()


def test_messages_are_split_without_loss(spark, odd, scratch):
    messages = tables.messages(spark, odd)
    usable, quarantine = split_messages(messages, f"{scratch}/split")
    assert usable.count() + quarantine.count() == messages.count() and quarantine.count() > 0
    assert usable.where("reason != 'ok'").count() == 0 == quarantine.where("reason = 'ok'").count()


def test_offset_gaps_across_blocks(spark):
    present = [(0, 1), (0, 2), (0, 2), (0, 5), (0, 16383), (0, 16384), (0, 50000), (1, 16380), (1, 16390), (None, 3), (2, None), (3, 7)]
    rows = spark.createDataFrame(present, "partition int, offset long")
    got = sorted(tuple(r) for r in offset_gaps(rows).collect())
    assert got == [(0, 3, 4, 2), (0, 6, 16382, 16377), (0, 16385, 49999, 33615), (1, 16381, 16389, 9)]


def test_stored_table_leaves_no_shuffle_files(spark, scratch):
    def shuffle_files() -> set[str]:
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f.name for folder in manager.localDirs() for f in Path(str(folder)).rglob("shuffle_*")}

    before, setting = shuffle_files(), spark.conf.get(tables.SHUFFLE_CLEANUP, None)
    stored = tables.write_parquet(spark.range(1000).repartition(3, "id"), f"{scratch}/table")
    assert shuffle_files() <= before
    assert spark.conf.get(tables.SHUFFLE_CLEANUP, None) == setting
    assert stored.count() == 1000


def test_only_tables_of_the_same_run_are_dropped(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/given")
    steps = tables.StepTables(spark, "steps")
    first = steps.store("first", spark.range(5))
    second = steps.store("second", first.where("id > 2"))
    folder = Path(second.inputFiles()[0].removeprefix("file://")).parents[1]
    steps.drop("first")
    assert [p.name for p in folder.iterdir()] == ["second"] and second.count() == 2
    with pytest.raises(KeyError):
        steps.drop(f"{scratch}/given")
    assert spark.read.parquet(f"{scratch}/given").count() == 3
