"""Structured Streaming forms of the jobs.

Every stream job takes a streaming DataFrame, a checkpoint folder and its
output location, and returns the started query. Restarting with the same
checkpoint resumes from the saved offsets and state: files already read are
not read again, aggregation state carries on, and ``foreachBatch`` sinks
skip or overwrite a replayed batch by its id.

Spark advances the watermark between micro-batches rather than after
every row, so the stream forms accept somewhat more late rows than the
row-exact batch forms in :mod:`laneshift.plans`; on a single micro-batch
they agree.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneshift.functions.numeric import exact_sum, half_up_mean
from laneshift.functions.text import words
from laneshift.plans import orders
from laneshift.plans.dimensions import refreshed_lookup
from laneshift.sinks import tables, topic
from laneshift.sources import queue
from laneshift.sources.tables import SCHEMAS
from laneshift.streaming.progress import watermark_across_batches

# Stateful stream functions run on executors; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Input that one micro-batch takes. A batch has a fixed cost, so batches are cut
# by what they hold: small files go together, and the checkpoint still advances
# at regular intervals.
BATCH_BYTES = 128 << 20


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stored table read as a stream of its Parquet files. ``folder/name``
    may be a directory of files or a single ``name.parquet`` file. A
    micro-batch takes all new files unless one of the limits is given."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # A glob keeps a single-file table readable by the file stream source.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input.

    Waits as long as it takes. With ``timeout_s``, a query that is not done by
    then is stopped and TimeoutError raised, since its output is partial; a
    new start from the same checkpoint carries on."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream was not done after {timeout_s} s")
    return query


def word_counts(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def resumable_word_count(
    lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running word counts kept in a keyed table. Aggregation state lives in
    the checkpoint (RocksDB), each micro-batch upserts the words it
    changed, and a restart carries on from the saved totals."""
    counts = word_counts(lines)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: tables.upsert(batch, batch_id, table_path, ["word"]))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def watch_text_folder(
    spark: SparkSession, folder: str, out_path: str, checkpoint: str, bytes_per_trigger: int = BATCH_BYTES
) -> StreamingQuery:
    """Read every new text file appearing in ``folder`` (one row per
    line) into a Parquet table; the checkpoint remembers files already
    read, so a restart never reads one twice. A micro-batch takes new files
    of ``bytes_per_trigger`` together, at least one."""
    lines = (
        spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger)
        .option("lineSep", "\n")
        .text(folder)
    )
    return (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .trigger(availableNow=True)
        .start()
    )


def monitor_avg_speed_stream(
    passes: DataFrame,
    out_path: str,
    checkpoint: str,
    size: str = "5 minutes",
    slide: str = "1 minute",
    delay: str = "5 seconds",
) -> StreamingQuery:
    """Per-gate sliding mean speed with an event-time watermark, appended
    to a Parquet table as windows close; redeliveries are dropped within
    the watermark."""
    timed = passes.where(F.col("action_time").isNotNull()).withColumn(
        "event_ts", F.timestamp_millis("action_time")
    )
    rows = (
        timed.withWatermark("event_ts", delay)
        .dropDuplicatesWithinWatermark(["seq"])
        .where(F.col("monitor_id").isNotNull() & F.col("speed").isNotNull())
    )
    agg = rows.groupBy(F.window("event_ts", size, slide).alias("w"), "monitor_id").agg(
        exact_sum(F.col("speed")).alias("_sum"), F.count(F.lit(1)).alias("car_cnt")
    )
    out = agg.select(
        F.unix_millis("w.start").alias("window_start"),
        F.unix_millis("w.end").alias("window_end"),
        "monitor_id",
        half_up_mean(F.col("_sum"), F.col("car_cnt")).alias("avg_speed"),
        "car_cnt",
    )
    return (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def gate_count_upsert(passes: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Distinct deliveries per gate kept in a keyed table.

    Copies are told by gate and ``seq``, in whatever order files and rows
    arrive, so the state holds every delivery seen and grows with them (in
    RocksDB, on disk). Each micro-batch upserts the gates it changed; a
    replayed batch id is skipped."""
    counts = (
        passes.where(F.col("monitor_id").isNotNull())
        .select("monitor_id", "seq")
        .dropDuplicates(["monitor_id", "seq"])
        .groupBy("monitor_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: tables.upsert(batch, batch_id, table_path, ["monitor_id"]))
        .trigger(availableNow=True)
        .start()
    )


def new_records(records: DataFrame) -> DataFrame:
    """Drop redelivered queue records from a stream, told by topic, partition
    and offset, in any order of arrival. The state holds every offset seen."""
    return records.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


def traffic_feed_ingest_stream(
    records: DataFrame, good_path: str, reject_path: str, checkpoint: str
) -> StreamingQuery:
    """Decode traffic records as they arrive: redeliveries are dropped with
    constant state per queue partition (:func:`new_records`), good rows go
    to a typed table and everything else to a quarantine table. Both
    writes are keyed by batch id, so a replayed batch overwrites itself."""
    distinct = new_records(records.where(F.col("topic") == queue.TRAFFIC_TOPIC))

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = queue.decode_traffic(batch).persist()
        good, rejects = queue.split_by_status(decoded)
        tables.append_once(good, batch_id, good_path)
        tables.append_once(rejects, batch_id, reject_path)
        decoded.unpersist()

    return (
        distinct.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def word_count_to_topic(
    lines: DataFrame,
    topic_name: str,
    checkpoint: str,
    servers: str | None = None,
    log_folder: str | None = None,
) -> StreamingQuery:
    """Publish each word's running count (key word, value count) after
    every micro-batch that changed it."""
    counts = word_counts(lines)
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda batch, batch_id: topic.publish(
                batch, "word", "cnt", topic_name, batch_id, servers, log_folder
            )
        )
        .trigger(availableNow=True)
        .start()
    )


def refreshed_lookup_stream(
    passes: DataFrame, read_areas, out_path: str, checkpoint: str, every: str = "2 seconds"
) -> StreamingQuery:
    """Area names for streamed passes from a dimension re-read before every
    micro-batch (``read_areas()`` returns the current dimension)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.append_once(refreshed_lookup(batch, read_areas()), batch_id, out_path)

    return (
        passes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(processingTime=every)
        .start()
    )


CLONED_PLATE_OUTPUT = (
    "seq long, car_no string, first_monitor string, first_monitor_time long, "
    "second_monitor string, second_monitor_time long, msg string, action_time long"
)
CLONED_PLATE_STATE = "best_time long, best_seq long, best_monitor string, last_seq long"


def _cloned_plate_step(gap_ms: int, msg: str):
    import pandas as pd

    def step(key, batches, state):
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq")
        if state.exists:
            best_t, best_seq, best_m, last_seq = state.get
        else:
            best_t = best_seq = best_m = last_seq = None
        out = []
        for r in rows.itertuples(index=False):
            seq, t, m = int(r.seq), int(r.action_time), r.monitor_id
            if last_seq is not None and seq <= last_seq:
                continue  # a redelivered copy of a row already processed
            last_seq = seq
            if best_t is not None and abs(t - best_t) < gap_ms:
                current_first = t <= best_t
                first = (m, t) if current_first else (best_m, best_t)
                second = (best_m, best_t) if current_first else (m, t)
                out.append((seq, key[0], first[0], first[1], second[0], second[1], msg, t))
            if best_t is None or (t, -seq) > (best_t, -best_seq):
                best_t, best_seq, best_m = t, seq, m
        state.update((best_t, best_seq, best_m, last_seq))
        yield pd.DataFrame(
            out,
            columns=["seq", "car_no", "first_monitor", "first_monitor_time", "second_monitor",
                     "second_monitor_time", "msg", "action_time"],
        )

    return step


def cloned_plate_stream(
    passes: DataFrame, out_path: str, checkpoint: str, gap_ms: int = 10_000
) -> StreamingQuery:
    """Cloned-plate warnings from a pass stream arriving in ``seq`` order.
    Per plate the state keeps only the pass with the greatest event time
    and the last arrival position, so it stays constant in size and also
    drops redelivered copies; warnings are appended to a Parquet table."""
    from laneshift.plans.traffic import CLONED_PLATE_MSG

    rows = passes.where(F.col("car_no").isNotNull() & F.col("action_time").isNotNull()).select(
        "seq", "car_no", "monitor_id", "action_time"
    )
    warnings = rows.groupBy("car_no").applyInPandasWithState(
        _cloned_plate_step(gap_ms, CLONED_PLATE_MSG),
        CLONED_PLATE_OUTPUT,
        CLONED_PLATE_STATE,
        "append",
        "NoTimeout",
    )
    return (
        warnings.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def poll_dimension(
    spark: SparkSession,
    read,
    out_path: str,
    checkpoint: str,
    every: str = "5 seconds",
) -> StreamingQuery:
    """Re-run a dimension read (``read()`` returns a DataFrame, e.g.
    :func:`laneshift.sources.jdbc.read_query`) on a fixed schedule and
    emit every row of each poll under its batch id. A one-row-per-second
    rate source paces the micro-batches; its rows are discarded."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def write(_: DataFrame, batch_id: int) -> None:
        tables.append_once(read(), batch_id, out_path)

    return (
        ticks.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(processingTime=every)
        .start()
    )


def rolling_text_stream(
    counts: DataFrame, out_path: str, checkpoint: str, line, max_rows_per_file: int = 1_000_000
) -> StreamingQuery:
    """Write a stream's rows as text lines into hourly folders of
    processing time, rolling files by row count. Each batch is written with
    Spark's file commit protocol, so a restart never exposes a partial
    file; a replayed batch writes its lines again (readers take the
    largest running count)."""
    from laneshift.sinks.files import write_rolling_text

    def write(batch: DataFrame, batch_id: int) -> None:
        write_rolling_text(batch, out_path, line, F.current_timestamp(), max_rows_per_file)

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def order_timeout_stream(
    order_events: DataFrame,
    paid_path: str,
    timeout_path: str,
    open_path: str,
    checkpoint: str,
    timeout_s: int = 900,
) -> StreamingQuery:
    """:func:`laneshift.plans.orders.order_timeout_state` on a stream of order
    events that arrive in the order of ``seq``. Paid orders and timeouts go to
    separate tables, each written once per batch id, wherever batches begin.

    Between batches only open creates are kept, in ``open_path``; those of the
    last batch are the orders still open (:func:`open_orders`). Events delivered
    again are dropped however late they come, so the state holds every position seen."""

    def write(batch: DataFrame, batch_id: int) -> None:
        events = watermark_across_batches(batch, batch_id, f"{open_path}/progress", "action_time", 0)
        if batch_id:
            events = events.unionByName(
                open_orders(batch.sparkSession, open_path, batch_id - 1).select(
                    "oid", F.col("create_seq").alias("seq"), F.lit("create").alias("status"),
                    F.col("create_time").alias("action_time"), F.lit(None).cast("long").alias("watermark"),
                )
            )
        matched = orders.match_orders(events, timeout_s).persist()
        matched.where("msg is null").write.mode("overwrite").parquet(f"{open_path}/orders/batch_id={batch_id}")
        tables.append_once(matched.where(F.col("msg") == orders.PAID), batch_id, paid_path)
        tables.append_once(matched.where(F.col("msg") == orders.UNPAID), batch_id, timeout_path)
        matched.unpersist()

    return (
        orders.timed_order_events(order_events)
        .dropDuplicates(["seq"])
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def open_orders(spark: SparkSession, open_path: str, batch_id: int) -> DataFrame:
    """The orders still open after a batch of :func:`order_timeout_stream`."""
    return spark.read.schema(orders.MATCHED).parquet(f"{open_path}/orders/batch_id={batch_id}")


RUN_STATE = "times array<long>, orders array<long>, items array<string>, released_until long"
RUN_OUTPUT = "key string, items array<string>, first_time long, last_time long"


def _runs_step(within_ms: int, min_len: int):
    import pandas as pd

    def step(key, batches, state):
        if state.exists:
            times, orders, items, released_until = state.get
            events = list(zip(times, orders, items))
        else:
            events, released_until = [], None
        for batch in batches:
            events.extend(zip(batch["t"].tolist(), batch["o"].tolist(), batch["item"].tolist()))
        events = sorted(set(events))  # copies delivered again count once
        watermark = state.getCurrentWatermarkMs()
        # Events before the watermark are final: nothing can arrive ahead of
        # them any more. Each newly final event ends the runs reported now.
        final = [e for e in events if e[0] < watermark]
        out = []
        for i, (t, _, _) in enumerate(final):
            if released_until is not None and t < released_until:
                continue
            start = i
            while start > 0 and t - final[start - 1][0] < within_ms:
                start -= 1
            for first in range(start, i - min_len + 2):
                run = final[first : i + 1]
                out.append((key[0], [e[2] for e in run], run[0][0], t))
        # Keep what a later event could still use as the start of a run.
        keep = [e for e in events if e[0] > watermark - within_ms]
        if keep:
            state.update(([e[0] for e in keep], [e[1] for e in keep], [e[2] for e in keep], watermark))
            pending = [e[0] for e in keep if e[0] >= watermark]
            if pending:
                state.setTimeoutTimestamp(min(pending))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(out, columns=["key", "items", "first_time", "last_time"])

    return step


def runs_within_stream(events: DataFrame, within_ms: int, min_len: int) -> DataFrame:
    """Every run of ``min_len`` or more consecutive events of a key (in
    ``(t, o)`` order) spanning under ``within_ms``, from a stream with an
    event-time watermark on ``event_ts``. ``events`` has ``key`` (string),
    ``t`` and ``o`` (longs) and ``item`` (text reported per event, e.g.
    ``to_json`` of a struct).
    Events are buffered per key until the watermark passes them, and only
    those within ``within_ms`` of the watermark are kept, so state stays
    bounded by the span. Events behind the watermark are dropped."""
    return events.groupBy("key").applyInPandasWithState(
        _runs_step(within_ms, min_len), RUN_OUTPUT, RUN_STATE, "append", "EventTimeTimeout"
    )


def repeated_failures_stream(
    logins: DataFrame, out_path: str, checkpoint: str, within_ms: int = 10_000, delay: str = "0 seconds"
) -> StreamingQuery:
    """Every run of three or more failed logins of a user within
    ``within_ms``, emitted once the watermark has passed the run's last
    attempt, appended to a Parquet table."""
    from laneshift.plans.logins import is_failure

    fails = logins.where(
        F.col("username").isNotNull() & F.col("login_time").isNotNull() & is_failure(F.col("login_type"))
    ).select(
        F.col("username").alias("key"),
        F.col("login_time").alias("t"),
        F.col("seq").alias("o"),
        F.col("id").cast("string").alias("item"),
        F.timestamp_millis("login_time").alias("event_ts"),
    )
    runs = runs_within_stream(fails.withWatermark("event_ts", delay), within_ms, 3)
    ids = F.transform("items", lambda i: i.cast("long"))
    out = runs.select(
        F.col("key").alias("username"),
        ids[0].alias("first_id"),
        F.element_at(ids, -1).alias("last_id"),
        F.size("items").alias("fail_cnt"),
        ids.alias("ids"),
        "first_time",
        "last_time",
    )
    return (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def window_join_stream(
    passes: DataFrame, owners: DataFrame, out_path: str, checkpoint: str, size: str = "10 seconds", delay: str = "25 hours"
) -> StreamingQuery:
    """:func:`laneshift.plans.dimensions.window_join` on two streams.

    A row waits for its match on the other stream until the event times of both
    are ``delay`` past its window; then its state is released. Passes delivered
    again within that time are counted once."""
    left = (
        passes.where(F.col("car_no").isNotNull() & F.col("action_time").isNotNull())
        .select(F.col("seq").alias("pass_seq"), "car_no", F.timestamp_millis("action_time").alias("passed_at"))
        .withWatermark("passed_at", delay)
        .dropDuplicatesWithinWatermark(["pass_seq"])
        .select("pass_seq", "car_no", F.window("passed_at", size).alias("window"))
    )
    right = (
        owners.where(F.col("car_no").isNotNull())
        .select(F.col("seq").alias("owner_seq"), "car_no", "owner_name", F.timestamp_millis("changed_at").alias("owned_at"))
        .withWatermark("owned_at", delay)
        .select("owner_seq", "car_no", "owner_name", F.window("owned_at", size).alias("window"))
    )
    start = F.unix_millis("window.start").alias("window_start")
    joined = left.join(right, ["car_no", "window"]).select("pass_seq", "owner_seq", "car_no", start, "owner_name")
    return (
        joined.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
