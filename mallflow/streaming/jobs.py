"""Streaming jobs. Each ``start_*`` function starts one query and returns it.

Sources are :mod:`mallflow.sources.messages` topics (Kafka or a folder). Every
query has a checkpoint, so a restart continues from the last committed batch.
``trigger`` defaults to processing everything available and stopping (useful for
scheduled runs); pass e.g. ``{"processingTime": "10 seconds"}`` to run for ever.

The transforms are the batch ones (:mod:`mallflow.plans.recommendations`), so
a stream and a batch over the same messages give the same rows however the
input is split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mallflow.functions.messages import utf8
from mallflow.functions.time import parse_client_time, utc_date, utc_hour, utc_midnight
from mallflow.operators.changes import apply_changes, latest_changes, profile_versions
from mallflow.operators.latest import pick_per_key
from mallflow.operators.positions import coordinates, fence_events, inside, parse_positions
from mallflow.operators.profiles import MAX_BROADCAST_ROWS, profile_ids, size_checked_join
from mallflow.operators.quality import validate_messages
from mallflow.plans.recommendations import ENVELOPE, recommend, recommend_as_of_midnight, recommend_at, to_messages
from mallflow.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA, MESSAGE_SCHEMA, POSITION_COLUMNS, RECOMMENDATION_COLUMNS
from mallflow.sources.messages import FolderTopic, Topic
from mallflow.streaming.tables import BatchLog, new_run

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (availableNow) query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------ pass-through ---


def start_copy(spark: SparkSession, source: Topic, sink: FolderTopic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver every record of the topic, from the earliest, columns unchanged.

    Lost offsets (Kafka) or vanished files (folder) are skipped, not fatal.
    """
    stream = source.read_stream(spark, starting="earliest", fail_on_data_loss=False)
    return _start(sink.sink(stream.select(*MESSAGE_SCHEMA.fieldNames()).writeStream.outputMode("append")), checkpoint, trigger)


def start_envelope_text(spark: SparkSession, source: Topic, sink: Topic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append key and value of every message, decoded as UTF-8 text, to ``sink``."""
    stream = source.read_stream(spark).select(utf8("key").alias("key"), utf8("value").alias("value"))
    return _start(sink.sink(stream.writeStream.outputMode("append")), checkpoint, trigger)


# --------------------------------------------------------- recommendations ---


def start_recommendations(
    spark: SparkSession,
    source: Topic,
    profiles: DataFrame,
    sink: Topic,
    checkpoint: str,
    trigger: dict | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> StreamingQuery:
    """The whole job: positions in, keyed JSON recommendations out.

    ``profiles`` is static and loaded once; when it is small it is broadcast,
    so each micro-batch is a scan, a filter and a hash lookup with no shuffle.
    A larger profile table is joined salted, since adaptive skew splitting
    does not run inside micro-batches.
    """
    stream = source.read_stream(spark, starting="earliest", fail_on_data_loss=False)
    out = to_messages(recommend(stream, profiles, max_broadcast_rows=max_broadcast_rows))
    return _start(sink.sink(out.writeStream.outputMode("append")), checkpoint, trigger)


class ProfileHistory:
    """Every profile version with the time for which it was in force, read again for each new day.

    ``read`` returns the profile table and its change feed as they are now. It is called when a midnight is asked for
    that is later than all before, so changes that arrived meanwhile count from then on.
    """

    def __init__(self, read: Callable[[], tuple[DataFrame, DataFrame]]):
        self.read = read
        self.midnight: datetime | None = None
        self.versions: DataFrame | None = None

    def through(self, midnight: datetime) -> DataFrame:
        """The versions, with all changes before ``midnight`` that are known by now."""
        if self.midnight is None or midnight > self.midnight:
            if self.versions is not None:
                self.versions.unpersist()
            self.midnight, self.versions = midnight, profile_versions(*self.read()).persist()
        return self.versions


def start_refresh_recommendations(
    spark: SparkSession,
    source: Topic,
    history: ProfileHistory,
    out: BatchLog,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Recommendations where each message joins the profiles of its send day's midnight.

    Messages already published are never revised: a batch only ever writes its own rows. However many days a batch spans,
    it is joined once, to the versions that were in force at each message's midnight.
    """

    run = new_run()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        midnight = batch.agg(F.max(utc_midnight("timestamp"))).first()[0]
        if midnight is None:
            result = batch.sparkSession.createDataFrame([], "key string, value string")
        else:
            result = to_messages(recommend_as_of_midnight(batch, history.through(midnight)))
        out.write(result, batch_id, run)

    stream = source.read_stream(spark)
    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger)


ENTRY_ORDER = ["sent", "topic", "partition", "offset"]
ENTRY_STATE = "customerId array<string>, sent array<long>, topic array<string>, partition array<int>, offset array<long>, inside array<boolean>"
# People are dealt over so many groups: one Python call handles a whole group. A checkpoint keeps the number it began with.
ENTRY_GROUPS = 256


def _entries(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Positions of a group of people at which they walk in; the state is each one's last position."""
    columns = ["customerId", *ENTRY_ORDER, "inside"]
    rows = pd.concat(frames, ignore_index=True).drop_duplicates(["customerId", *ENTRY_ORDER]).assign(known=False)
    if state.exists:
        last = pd.DataFrame(dict(zip(columns, state.get))).assign(known=True)
        rows = pd.concat([rows, last], ignore_index=True)
    # A known position follows its own copies. What isn't later than it is a copy, or came too late to matter.
    rows = rows.sort_values(["customerId", *ENTRY_ORDER, "known"], ignore_index=True)
    passed = rows["known"][::-1].groupby(rows["customerId"]).cummax()[::-1]
    rows = rows[rows["known"] | ~passed]
    same_person = rows["customerId"].eq(rows["customerId"].shift())
    was_inside = rows["inside"].shift(fill_value=False) & same_person
    newest = rows.drop_duplicates("customerId", keep="last")
    state.update(tuple(newest[c].tolist() for c in columns))
    yield rows.loc[rows["inside"] & ~was_inside & ~rows["known"], POSITION_COLUMNS]


def start_entry_recommendations(
    spark: SparkSession,
    source: Topic,
    profiles: DataFrame,
    sink: Topic,
    checkpoint: str,
    trigger: dict | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> StreamingQuery:
    """Recommendations at the moment a customer walks into the mall, instead of at every position inside it.

    A position is an entry if it is inside and the person's position before it was not, or there is none. Positions
    without an id or with unreadable coordinates don't count. Each person's last position is kept in the checkpointed
    state store, so neither restarts nor copies of a record give a second entry. The store has a row for each of
    ``ENTRY_GROUPS`` groups of people. Messages are expected in the order of
    their send times, with ties in one batch; one that comes after a later position of the same person is passed over. A group's
    positions of one batch are sorted in memory, so limit what a busy topic reads at once (``maxOffsetsPerTrigger``).
    """
    positions = parse_positions(source.read_stream(spark), ("timestamp", "topic", "partition", "offset"))
    x, y = coordinates(positions)
    paths = positions.where(F.col("customerId").isNotNull() & x.isNotNull() & y.isNotNull())
    paths = paths.select(*POSITION_COLUMNS, F.unix_micros("timestamp").alias("sent"), *ENTRY_ORDER[1:], inside(x, y).alias("inside"))
    schema = ", ".join(f"{c} string" for c in POSITION_COLUMNS)
    paths = paths.withColumn("people", F.pmod(F.xxhash64("customerId"), F.lit(ENTRY_GROUPS)))
    entries = paths.groupBy("people").applyInPandasWithState(_entries, schema, ENTRY_STATE, "append", GroupStateTimeout.NoTimeout)
    out = to_messages(recommend_at(entries, profiles, max_broadcast_rows=max_broadcast_rows))
    return _start(sink.sink(out.writeStream.outputMode("append")), checkpoint, trigger)


# -------------------------------------------------------------- aggregates ---

CATEGORY_COUNT_SCHEMA = T.StructType([T.StructField("productCategory", T.StringType()), T.StructField("recommendations", T.LongType())])


def start_category_counts(
    spark: SparkSession, source: Topic, profiles: DataFrame, log: BatchLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running recommendations per category; each batch writes the complete table (at most seven rows).

    The counts live in the checkpointed state store of a streaming
    aggregation, so a restart resumes them. Read the current counts with
    ``log.read_last_batch``.
    """
    recs = recommend(source.read_stream(spark), profiles)
    counts = recs.groupBy("productCategory").agg(F.count(F.lit(1)).alias("recommendations"))
    run = new_run()
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, bid: log.write(df, bid, run))
    return _start(writer, checkpoint, trigger)


FOOTFALL_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("has_profile", T.BooleanType()),
        T.StructField("events", T.LongType()),
    ]
)


def start_hourly_footfall(
    spark: SparkSession, source: Topic, profiles: DataFrame, log: BatchLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Hourly footfall kept up to date from running per-(hour, person) counts.

    The state store holds one running count per (hour, person); each batch
    appends only the counts it changed to ``log`` (its own ``batch=N``
    folder). The table is merge-on-read: :func:`read_hourly_footfall` takes
    each pair's newest count, so a batch costs its own size, not the table's.
    """
    ids = profile_ids(profiles).withColumn("has_profile", F.lit(True))
    fence = size_checked_join(fence_events(source.read_stream(spark), keep=("timestamp",)), ids, "left")
    pairs = fence.groupBy(utc_hour("timestamp").alias("hour"), "customerId").agg(
        F.coalesce(F.max("has_profile"), F.lit(False)).alias("has_profile"), F.count(F.lit(1)).alias("events")
    )
    run = new_run()
    writer = pairs.writeStream.outputMode("update").foreachBatch(
        lambda updates, bid: log.write(updates.select(*FOOTFALL_PAIR_SCHEMA.fieldNames()), bid, run)
    )
    return _start(writer, checkpoint, trigger)


def read_hourly_footfall(spark: SparkSession, log: BatchLog) -> DataFrame:
    """events, persons and customers per UTC hour: each (hour, person)'s newest running count."""
    updates = log.read_all(spark, FOOTFALL_PAIR_SCHEMA)
    if updates is None:
        updates = spark.createDataFrame([], FOOTFALL_PAIR_SCHEMA).withColumn("batch", F.lit(0).cast("bigint"))
    current = pick_per_key(updates, ["hour", "customerId"], ["batch"], ["has_profile", "events"], largest=True)
    return current.groupBy("hour").agg(
        F.sum("events").alias("events"),
        F.count("customerId").alias("persons"),
        F.count(F.when(F.col("has_profile"), F.col("customerId"))).alias("customers"),
    )


POSITION_STATE_SCHEMA = T.StructType(
    [
        T.StructField("customerId", T.StringType()),
        T.StructField("sent_ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("xCoordinate", T.StringType()),
        T.StructField("yCoordinate", T.StringType()),
        T.StructField("clientTimestamp", T.StringType()),
    ]
)
_POSITION_ORDER = ["sent_ts", "partition", "offset"]
_POSITION_PAYLOAD = ["xCoordinate", "yCoordinate", "clientTimestamp"]


def start_latest_position(spark: SparkSession, source: Topic, log: BatchLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each person's latest in-fence position, upserted per batch (merge-on-read).

    A batch reduces its rows to one per person (struct max, skew-safe) and
    appends them as its own ``batch=N`` folder; :func:`read_latest_positions`
    keeps the newest per person across batches. A replayed batch rewrites
    only its own folder.
    """

    run = new_run()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fence = fence_events(batch, keep=ENVELOPE).withColumnRenamed("timestamp", "sent_ts").where(F.col("customerId").isNotNull())
        latest = pick_per_key(fence, ["customerId"], _POSITION_ORDER, _POSITION_PAYLOAD, largest=True)
        log.write(latest.select(*POSITION_STATE_SCHEMA.fieldNames()), batch_id, run)

    return _start(source.read_stream(spark).writeStream.foreachBatch(per_batch), checkpoint, trigger)


def read_latest_positions(spark: SparkSession, log: BatchLog) -> DataFrame:
    """customerId, sent_ts and the position text of each person's latest in-fence message."""
    rows = log.read(spark, POSITION_STATE_SCHEMA)
    latest = pick_per_key(rows, ["customerId"], _POSITION_ORDER, _POSITION_PAYLOAD, largest=True)
    return latest.select("customerId", "sent_ts", "xCoordinate", "yCoordinate", "clientTimestamp")


# --------------------------------------------------------------- quarantine ---


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_quarantine(
    spark: SparkSession, source: Topic, usable: BatchLog, quarantine: BatchLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Split each batch into usable rows and a quarantine; each row lands in exactly one."""

    run = new_run()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_messages(batch).persist()
        usable.write(checked.where(F.col("reason") == "ok"), batch_id, run)
        quarantine.write(checked.where(F.col("reason") != "ok"), batch_id, run)
        checked.unpersist()

    return _start(source.read_stream(spark).writeStream.foreachBatch(per_batch), checkpoint, trigger)


# --------------------------------------------------------- profile changes ---

def start_upsert_profiles(spark: SparkSession, changes: FolderTopic, log: BatchLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge the change feed into the profile table, whatever the arrival order.

    Merge-on-read: each batch appends its winning change per id (largest
    changed_at, then change_id; deletes included) as its own ``batch=N``
    folder, so a batch costs its own size and a replay rewrites only its
    folder. :func:`read_profiles` applies the logged changes to the initial
    table, so a late change with an older changed_at loses to what was
    applied before, and a repeated change row is a no-op.
    """

    run = new_run()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(latest_changes(batch).select(*CHANGE_COLUMNS), batch_id, run)

    return _start(changes.read_stream(spark).writeStream.foreachBatch(per_batch), checkpoint, trigger)


def read_profiles(spark: SparkSession, initial: DataFrame, log: BatchLog) -> DataFrame:
    """Current profile rows: ``initial`` with every logged change applied."""
    return apply_changes(initial, log.read(spark, CHANGE_SCHEMA))


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("late", T.BooleanType()),
    ]
)
AUDIT_STATE = T.StructType([T.StructField("max_changed_at", T.TimestampType())])


def start_change_audit(spark: SparkSession, changes: FolderTopic, sink: FolderTopic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream the change feed, each change once, and flag those older than an earlier change of the customer.

    Earlier means handled in an earlier batch, or in the same one with a smaller change_id. Changes that arrive out of
    order are kept, and judged by the same rule. State: all change_ids, and per customer the largest changed_at.
    """

    def flag(key, frames, state):
        rows = pd.concat(list(frames), ignore_index=True).sort_values("change_id")
        running = rows["changed_at"].cummax()
        prior = running.shift(1)
        newest = running.max()
        if state.exists and state.get[0] is not None:
            before = pd.Timestamp(state.get[0])
            prior = prior.where(prior > before, before)
            newest = before if pd.isna(newest) else max(newest, before)
        state.update((None if pd.isna(newest) else newest.to_pydatetime(),))
        yield rows[["change_id", "customerId", "op", "changed_at"]].assign(late=(prior > rows["changed_at"]).astype(bool))

    once = changes.read_stream(spark).dropDuplicates(["change_id"])
    flagged = once.groupBy("customerId").applyInPandasWithState(flag, AUDIT_SCHEMA, AUDIT_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(sink.sink(flagged.writeStream.outputMode("append")), checkpoint, trigger)


# ----------------------------------------------------- first-of-a-kind rows ---


def _start_firsts(
    rows: DataFrame, keys: list[str], order: list[str], payload: list[str], out: BatchLog, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    """Write each key's first row once: the one with the smallest ``order`` in the first batch that has the key.

    The keys live in the checkpointed state store of a streaming aggregation, with the time of the batch that
    brought them. A key is new when that time is also its latest; the time belongs to the batch, so a replay decides
    alike. Rows are reduced per key on every mapper, and no batch reads what earlier ones wrote.
    """
    cols = [c for c in [*order, *payload] if c not in keys]
    stamped = rows.withColumn("_batch_time", F.current_timestamp())
    firsts = stamped.groupBy(*keys).agg(F.min(F.struct("_batch_time", *cols)).alias("_first"), F.max("_batch_time").alias("_latest"))
    run = new_run()

    def per_batch(updates: DataFrame, batch_id: int) -> None:
        new = updates.where("_first._batch_time = _latest")
        out.write(new.select(*keys, *[F.col("_first")[c].alias(c) for c in cols]), batch_id, run)

    return _start(firsts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, trigger)


FIRST_VISIT_SCHEMA = T.StructType(
    [
        T.StructField("customerId", T.StringType()),
        T.StructField("first_sent", T.TimestampType()),
        T.StructField("first_partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
    ]
)


def start_first_visit(spark: SparkSession, source: Topic, out: BatchLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit each person's first in-fence appearance exactly once, across batches and restarts.

    Input arrives in send order, so the batch where a person first appears
    holds their earliest event; within it the smallest (send time,
    partition, offset) wins.
    """
    fence = fence_events(source.read_stream(spark), keep=ENVELOPE).where(F.col("customerId").isNotNull())
    visits = fence.select(
        "customerId", F.col("timestamp").alias("first_sent"), F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset")
    )
    return _start_firsts(visits, ["customerId"], ["first_sent", "first_partition", "first_offset"], [], out, checkpoint, trigger)


DAILY_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType())] + [T.StructField(c, T.StringType()) for c in RECOMMENDATION_COLUMNS]
)
_DAILY_ORDER = ["sent_ts", "partition", "offset", "gender", "age", "income", "spendingScore", "productCategory"]


def start_daily_suppression(
    spark: SparkSession, source: Topic, profiles: DataFrame, out: BatchLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish at most one recommendation per customer and UTC day: the first sent."""
    recs = recommend(source.read_stream(spark), profiles, keep=ENVELOPE).withColumnRenamed("timestamp", "sent_ts")
    recs = recs.withColumn("day", utc_date("sent_ts"))
    return _start_firsts(recs, ["customerId", "day"], _DAILY_ORDER, ["xCoordinate", "yCoordinate", "clientTimestamp"], out, checkpoint, trigger)


def read_daily(spark: SparkSession, out: BatchLog) -> DataFrame:
    return out.read(spark, DAILY_SCHEMA).select(*DAILY_SCHEMA.fieldNames())


def start_dedupe(spark: SparkSession, source: Topic, out: BatchLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Drop repeated (key, value) messages, keeping the earliest copy, however late the others arrive."""
    messages = source.read_stream(spark).select(*MESSAGE_SCHEMA.fieldNames())
    return _start_firsts(messages, ["key", "value"], ["timestamp", "partition", "offset"], ["topic", "timestampType"], out, checkpoint, trigger)


# ------------------------------------------------------- event-time windows ---


def start_windowed_footfall(
    spark: SparkSession, source: Topic, sink: FolderTopic, checkpoint: str, watermark: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Five-minute footfall windows by client reading time; readings later than the watermark are dropped.

    A clock that is ahead counts as the send time, so it can't move the watermark past other readings.

    Each window is written once, when the watermark passes its end: events and
    an approximate distinct count of people (exact distinct counts are not
    available in streaming aggregation).
    """
    fence = fence_events(source.read_stream(spark), keep=("timestamp",)).withColumn("client_ts", parse_client_time("clientTimestamp"))
    fence = fence.where(F.col("client_ts").isNotNull()).withColumn("client_ts", F.least("client_ts", "timestamp")).withWatermark("client_ts", watermark)
    windows = fence.groupBy(F.window("client_ts", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("customerId").alias("persons")
    )
    out = windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", "persons")
    return _start(sink.sink(out.writeStream.outputMode("append")), checkpoint, trigger)


def start_sessions(
    spark: SparkSession, source: Topic, sink: FolderTopic, checkpoint: str, watermark: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Visits per person by client time, closed by a gap of more than thirty minutes, emitted once closed.

    Spark's session window ends ``gap`` after a session's last event, end
    exclusive; a gap of thirty minutes and one microsecond therefore joins
    events exactly thirty minutes apart, as the batch visits do. Readings
    behind the watermark are dropped. A clock that is ahead counts as the send time.
    """
    fence = fence_events(source.read_stream(spark), keep=("timestamp",)).withColumn("client_ts", parse_client_time("clientTimestamp"))
    fence = fence.where(F.col("client_ts").isNotNull() & F.col("customerId").isNotNull()).withColumn("client_ts", F.least("client_ts", "timestamp")).withWatermark("client_ts", watermark)
    sessions = fence.groupBy("customerId", F.session_window("client_ts", "30 minutes 1 microsecond").alias("s")).agg(
        F.min("client_ts").alias("visit_start"), F.max("client_ts").alias("visit_end"), F.count(F.lit(1)).alias("events")
    )
    out = sessions.select("customerId", "visit_start", "visit_end", "events")
    return _start(sink.sink(out.writeStream.outputMode("append")), checkpoint, trigger)
