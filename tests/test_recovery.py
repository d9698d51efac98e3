"""Nothing is lost or changed by broken runs, odd clocks, late changes or odd values (all rows made up)."""

import os
import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mallflow.functions.numbers import DIGITS_ONLY
from mallflow.functions.rules import product_category
from mallflow.functions.time import parse_client_time
from mallflow.operators.changes import versions_in_force
from mallflow.operators.kmeans import kmeans
from mallflow.plans import reports
from mallflow.plans.recommendations import backfill, read_backfilled
from mallflow.schemas import CHANGE_SCHEMA, MESSAGE_SCHEMA, PROFILE_SCHEMA
from mallflow.sources.messages import FolderTopic, KafkaTopic
from mallflow.streaming import jobs
from mallflow.streaming.tables import BatchLog


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def messages(spark, *rows):
    """Position messages from (key, value, send time)."""
    full = [(bytearray(k.encode()), bytearray(v.encode()), "person_info", 0, i, instant(t), 0) for i, (k, v, t) in enumerate(rows)]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def test_a_run_that_broke_off_does_not_count(spark, scratch):
    log, rows = BatchLog(f"{scratch}/log"), spark.createDataFrame([(1,), (2,)], "n long")
    rows.limit(1).write.parquet(f"{scratch}/log/batch=0/run=a")  # rows, but no note that they are all
    assert log.read(spark, rows.schema).count() == 0
    log.write(rows, 0, "b")
    log.write(rows, 0, "c")
    assert sorted(r.n for r in log.read(spark, rows.schema).collect()) == [1, 2]


def test_backfill_replaces_whole_days_of_its_range_only(spark, scratch):
    profiles = spark.createDataFrame([("1", "Male", "20", "40", "10")], PROFILE_SCHEMA)
    sent = messages(spark, *[("k", "1,100,100", f"2026-03-0{day}T03:00:00") for day in (1, 2, 3)])
    days = lambda: sorted(str(r.send_date) for r in read_backfilled(spark, scratch).collect())
    backfill(sent, profiles, scratch, "2026-03-01T00:00:00Z", "2026-03-04T00:00:00Z")
    backfill(sent, profiles, scratch, "2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z")
    assert days() == ["2026-03-01", "2026-03-02", "2026-03-03"]
    backfill(sent.where("false"), profiles, scratch, "2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z")
    assert days() == ["2026-03-01", "2026-03-03"]
    with pytest.raises(ValueError):
        backfill(sent, profiles, scratch, "2026-03-02T06:00:00Z", "2026-03-03T00:00:00Z")


def test_changes_that_arrive_between_days_are_applied(spark, scratch):
    profiles = spark.createDataFrame([("1", "Male", "20", "40", "10")], PROFILE_SCHEMA)
    change = lambda n, age, at: spark.createDataFrame([(n, "1", "update", "Male", age, "40", "10", instant(at))], CHANGE_SCHEMA)
    change(1, "30", "2026-03-01T12:00:00").coalesce(1).write.parquet(f"{scratch}/feed")
    change(2, "40", "2026-03-02T12:00:00").coalesce(1).write.parquet(f"{scratch}/later")
    history = jobs.ProfileHistory(lambda: (profiles, spark.read.schema(CHANGE_SCHEMA).parquet(f"{scratch}/feed")))
    age = lambda midnight: versions_in_force(history.through(instant(midnight[:-1])).withColumn("at", F.lit(midnight).cast("timestamp")), "at").first().age
    assert age("2026-03-02T00:00:00Z") == "30"
    part = next(f for f in os.listdir(f"{scratch}/later") if f.endswith(".parquet"))
    shutil.copy(f"{scratch}/later/{part}", f"{scratch}/feed/{part}")
    assert age("2026-03-03T00:00:00Z") == "40"


def test_a_clock_far_ahead_costs_no_other_reading(spark, scratch):
    topic, sink = FolderTopic(f"{scratch}/in"), FolderTopic(f"{scratch}/out")
    batches = [("9999-01-01T00:00:00.000Z", "2026-03-02T10:00:00"), ("2026-03-02T10:06:00.000Z", "2026-03-02T10:06:00"), ("2026-03-02T12:00:00.000Z", "2026-03-02T12:00:00")]
    for key, sent in batches:
        messages(spark, (key, "1,100,100", sent)).write.mode("append").parquet(topic.path)
        jobs.start_windowed_footfall(spark, topic, sink, f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.events for r in spark.read.parquet(sink.path).collect()) == [1, 1]


def test_values_at_the_edge(spark, scratch):
    odd = spark.createDataFrame([("7\n", "2026-03-05T09:36:08.946Z\n", "99999999999999999999", "10")], "id string, at string, income string, score string")
    row = odd.select(F.col("id").rlike(DIGITS_ONLY).alias("id"), parse_client_time("at").alias("at"), product_category("id", "id", "income", "score").alias("category")).first()
    assert (row.id, row.at, row.category) == (False, None, "Women Handbags and Jewellery")
    messages(spark, ("k", "1,1e30,5", "2026-03-02T10:00:00"), ("k", "1,100,130", "2026-03-02T10:00:00")).write.parquet(f"{scratch}/person_info.parquet")
    assert sorted((r.cell_x or -1, r.cell_y, r.positions) for r in reports.heatmap_grid(spark, scratch).collect())[-1] == (100, 130, 1)
    assert {r.radius: (r.inside, r.persons) for r in reports.geofence_radius_sweep(spark, scratch).collect()} == {25: (0, 0), 50: (1, 1), 75: (1, 1), 100: (1, 1), 125: (1, 1)}


def test_every_centre_is_the_mean_of_its_points(spark):
    points = spark.createDataFrame([(float(x * x % 37), float(x * 7 % 41)) for x in range(80)], "x double, y double")
    assigned, centres = kmeans(points, 5, "x", "y")
    means = {r.segment: (r.mx, r.my) for r in assigned.groupBy("segment").agg(F.avg("x").alias("mx"), F.avg("y").alias("my")).collect()}
    assert means == {i: pytest.approx(c) for i, c in enumerate(centres)} and len(means) == 5


def test_kafka_client_settings_go_everywhere():
    topic = KafkaTopic("broker:9092", "t", {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "10"})
    for options in (topic.stream_options("latest", False), topic.read_options(), topic.write_options("all")):
        assert options["kafka.security.protocol"] == "SSL" and options["kafka.bootstrap.servers"] == "broker:9092"
    assert "maxOffsetsPerTrigger" in topic.stream_options("latest", False) and "maxOffsetsPerTrigger" not in topic.write_options()
