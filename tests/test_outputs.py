"""Output jobs: file layouts, sinks read back, and stream restarts."""

from __future__ import annotations

import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from laneshift.plans import outputs, text
from laneshift.session import work_dir
from laneshift.sinks import files, tables
from laneshift.sources.tables import SCHEMAS, read_table
from laneshift.streaming import jobs as streams
from tests.oracle import assert_same_rows, duckdb_frame, reference_sql


def _passes_keys(path):
    return duckdb.sql(f"SELECT seq, monitor_id FROM '{path}/passes.parquet'").df()


@pytest.mark.parametrize("job", ["write_balanced_job", "write_clustered_job", "write_compacted_job"])
def test_layout_keeps_every_row(spark, small_dir, job):
    got = getattr(outputs, job)(spark, small_dir)
    assert_same_rows(got, _passes_keys(small_dir))


def test_balanced_files_are_even(spark, small_dir):
    path = work_dir(spark, "balanced-check")
    files.write_balanced(read_table(spark, small_dir, "passes").select("seq", "monitor_id"), path, 8)
    counts = [r.rows for r in files.file_row_counts(spark, path).collect()]
    assert len(counts) == 8
    assert max(counts) <= 2 * (sum(counts) / len(counts))


def test_clustered_gate_in_one_file(spark, small_dir):
    path = work_dir(spark, "clustered-check")
    files.write_clustered(read_table(spark, small_dir, "passes").select("seq", "monitor_id"), path, "monitor_id", 8)
    per_gate = (
        spark.read.parquet(path)
        .select(F.coalesce("monitor_id", F.lit("<null>")).alias("g"), F.input_file_name().alias("f"))
        .distinct()
        .groupBy("g")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    assert per_gate.where(F.col("files") != 1).count() == 0


def test_compacted_at_most_n_files(spark, small_dir):
    path = work_dir(spark, "compacted-check")
    files.write_compacted(read_table(spark, small_dir, "passes").select("seq", "monitor_id"), path, 2)
    assert files.file_row_counts(spark, path).count() <= 2


WORD_SINKS = {
    "kafka_sink": lambda df: df.select(F.col("key").alias("word"), F.col("value").cast("long").alias("cnt")),
    "kv_hash_sink": lambda df: df,
    "resumable_count": lambda df: df,
    "partition_writer": lambda df: df.select(
        "word", F.regexp_extract("line", r" - ([0-9]+)$", 1).cast("long").alias("cnt")
    ),
}


@pytest.mark.parametrize("name", sorted(WORD_SINKS))
def test_word_sinks_hold_total_counts(spark, small_dir, name):
    got = WORD_SINKS[name](getattr(outputs, f"{name}_job")(spark, small_dir))
    want = duckdb_frame(small_dir, reference_sql("keyed_reduce"))
    assert_same_rows(got.select("word", "cnt"), want)


def test_write_through_returns_every_word(spark, small_dir):
    got = outputs.kv_write_through_job(spark, small_dir)
    want = read_table(spark, small_dir, "text_lines").select(
        "seq", F.posexplode(F.split(F.trim(F.col("line")), r"\s+")).alias("pos", "word")
    ).where(F.length("word") > 0)
    assert got.count() == want.count()


def test_rolling_file_sink_counts_distinct_records(spark, small_dir):
    got = outputs.rolling_file_sink_job(spark, small_dir)
    want = duckdb_frame(small_dir, """
        SELECT replace(split_part(decode(msg_value), ',', 1), '''', '') AS monitor_id, count(*) AS count
        FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM traffic_feed
              WHERE topic = 'car_flow_export' AND msg_value IS NOT NULL)
        WHERE replace(split_part(decode(msg_value), ',', 1), '''', '') <> ''
        GROUP BY 1""")
    assert_same_rows(got, want)


def test_rolling_file_sink_keeps_odd_gate_names(spark):
    """Gate names made up for the test, with line breaks and escapes."""
    names = ["a\rb", "a\nb", "%0A", "%25", "\u2028", "plain"]
    at = datetime.datetime(2026, 3, 2)
    rows = [("car_flow_export", 0, i, None, f"'{n}','x'".encode(), at) for i, n in enumerate([*names, "plain"])]
    folder = work_dir(spark, "odd-gates")
    spark.createDataFrame(rows, SCHEMAS["traffic_feed"]).write.parquet(f"{folder}/traffic_feed.parquet")
    got = {r["monitor_id"]: r["count"] for r in outputs.rolling_file_sink_job(spark, folder).collect()}
    assert got == {n: 1 + (n == "plain") for n in names}


def test_monitor_count_upsert_counts_distinct_deliveries(spark, small_dir):
    got = outputs.monitor_count_upsert_job(spark, small_dir)
    want = duckdb_frame(small_dir, "SELECT monitor_id, count(DISTINCT seq) AS count FROM passes "
                                   "WHERE monitor_id IS NOT NULL GROUP BY 1")
    assert_same_rows(got, want)


def _line_files(spark, folder, chunks):
    lines = read_table(spark, folder, "text_lines").select("seq", "line")
    lo, hi = lines.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // chunks + 1
    return lines.withColumn("_chunk", ((F.col("seq") - lo) / width).cast("int"))


def test_word_count_resumes_mid_stream(spark, small_dir):
    """Stop after part of the input has arrived, add the rest, restart on
    the same checkpoint: the totals equal an uninterrupted count."""
    base = work_dir(spark, "resume-test")
    source, table, checkpoint = f"{base}/in", f"{base}/table", f"{base}/_checkpoint"
    chunks = _line_files(spark, small_dir, 4)
    schema = "seq long, line string"
    for round_ in (range(0, 2), range(2, 4)):
        for c in round_:
            chunks.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        streams.run_to_end(streams.resumable_word_count(stream, table, checkpoint))
    got = tables.read_latest(spark, table)
    assert_same_rows(got, text.keyed_reduce(read_table(spark, small_dir, "text_lines")).toPandas())


def _batches(query):
    return sum(p["numInputRows"] > 0 for p in query.recentProgress)


def test_watched_folder_reads_small_files_together(spark, tmp_path):
    watched = tmp_path / "watched"
    watched.mkdir()
    for i in range(5):
        (watched / f"{i}.txt").write_text(f"first {i}\nsecond {i}\n")
    want = sorted(f"{word} {i}" for i in range(5) for word in ("first", "second"))
    for name, options, batches in (("together", {}, 1), ("apart", {"bytes_per_trigger": 1}, 5)):
        out, checkpoint = f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint"
        query = streams.run_to_end(streams.watch_text_folder(spark, str(watched), out, checkpoint, **options))
        assert _batches(query) == batches
        assert sorted(r.value for r in spark.read.parquet(out).collect()) == want


@pytest.mark.parametrize(
    ("job", "table"), [(outputs.resumable_count_job, "text_lines"), (outputs.monitor_count_upsert_job, "passes")]
)
def test_counting_streams_read_small_files_together(spark, small_dir, tmp_path, monkeypatch, job, table):
    read_table(spark, small_dir, table).repartition(4).write.parquet(f"{tmp_path}/{table}.parquet")
    queries, run = [], streams.run_to_end
    monkeypatch.setattr(streams, "run_to_end", lambda query: queries.append(run(query)))
    got = job(spark, str(tmp_path))
    assert [_batches(q) for q in queries] == [1, 0]
    assert_same_rows(got, job(spark, small_dir).toPandas())


def test_upsert_skips_replayed_batch(spark):
    path = work_dir(spark, "upsert-test")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    second = spark.createDataFrame([("a", 5)], "k string, v long")
    assert tables.upsert(first, 0, path, ["k"])
    assert tables.upsert(second, 1, path, ["k"])
    assert not tables.upsert(second.withColumn("v", F.lit(99)), 1, path, ["k"])
    assert sorted(tuple(r) for r in tables.read_latest(spark, path).collect()) == [("a", 5), ("b", 2)]


def test_monitor_avg_speed_stream_matches_batch_on_one_batch(spark, small_dir):
    """On a single micro-batch the watermark never moves, so the stream
    form equals the batch form run without lateness."""
    from laneshift.plans import traffic

    base = work_dir(spark, "avg-stream")
    passes = streams.stream_table(spark, small_dir, "passes")
    streams.run_to_end(streams.monitor_avg_speed_stream(passes, f"{base}/out", f"{base}/_ck"))
    got = spark.read.parquet(f"{base}/out")
    # End of input does not fire the last windows of a stream: only windows
    # that closed under the final watermark are present, each complete.
    want = traffic.monitor_avg_speed(read_table(spark, small_dir, "passes"), delay_ms=10**15)
    joined = got.join(want, ["window_start", "monitor_id"], "left")
    assert joined.where(
        (got["car_cnt"] != want["car_cnt"]) | (got["avg_speed"] != want["avg_speed"])
    ).count() == 0
    assert got.count() > 0


def test_feed_ingest_stream_quarantines_rejects(spark, small_dir):
    from laneshift.plans import feed

    base = work_dir(spark, "ingest-stream")
    records = streams.stream_table(spark, small_dir, "traffic_feed")
    good, bad = f"{base}/good", f"{base}/rejects"
    streams.run_to_end(streams.traffic_feed_ingest_stream(records, good, bad, f"{base}/_ck"))
    want = feed.traffic_feed_ingest_job(spark, small_dir)
    assert spark.read.parquet(good).count() == want.where("status = 'good'").count()
    assert spark.read.parquet(bad).count() == want.where("status = 'reject'").count()


def test_cloned_plate_stream_matches_batch(spark, small_dir):
    """Passes arriving over four micro-batches, with a batch replayed on
    restart, give the same warnings as the batch job."""
    from laneshift.plans import traffic

    base = work_dir(spark, "cloned-stream")
    source, out, checkpoint = f"{base}/in", f"{base}/out", f"{base}/_ck"
    passes = read_table(spark, small_dir, "passes")
    lo, hi = passes.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // 4 + 1
    chunked = passes.withColumn("_chunk", ((F.col("seq") - lo) / width).cast("int"))
    from laneshift.sources.tables import SCHEMAS

    for round_ in (range(0, 2), range(2, 4)):
        for c in round_:
            chunked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMAS["passes"]).option("maxFilesPerTrigger", 1).parquet(source)
        streams.run_to_end(streams.cloned_plate_stream(stream, out, checkpoint))
    got = spark.read.parquet(out)
    want = traffic.cloned_plate(passes).toPandas()
    assert_same_rows(got.select(*want.columns), want)


def test_side_output_branches_go_to_their_own_sinks(spark):
    from laneshift.plans import keyed

    path = work_dir(spark, "branches")
    tagged = keyed.side_output(spark.range(9).withColumnRenamed("id", "seq"))
    assert_same_rows(files.write_split(tagged, F.col("branch"), path), tagged.toPandas())
    for name, odd in (("main", 1), ("side", 0)):
        assert {r["seq"] for r in spark.read.parquet(f"{path}/output={name}").collect()} == set(range(odd, 9, 2))


def test_poll_dimension_emits_every_row_per_poll(spark, small_dir):
    from laneshift.plans import dimensions

    base = work_dir(spark, "poll")
    def read():
        return dimensions.jdbc_dimension(read_table(spark, small_dir, "monitors"))

    query = streams.poll_dimension(spark, read, f"{base}/out", f"{base}/_ck", every="1 second")
    try:
        query.awaitTermination(6)
    finally:
        query.stop()
    polls = spark.read.parquet(f"{base}/out")
    per_poll = polls.groupBy("batch_id").count().collect()
    assert per_poll and all(r["count"] == read().count() for r in per_poll)


def test_rolling_text_stream_writes_running_counts(spark, small_dir):
    base = work_dir(spark, "rolling-stream")
    lines = streams.stream_table(spark, small_dir, "text_lines")
    counts = streams.word_counts(lines)
    line = F.concat_ws(",", F.col("word"), F.col("cnt").cast("string"))
    streams.run_to_end(streams.rolling_text_stream(counts, f"{base}/out", f"{base}/_ck", line))
    back = files.read_text_lines(spark, f"{base}/out")
    assert back.count() == text.keyed_reduce(read_table(spark, small_dir, "text_lines")).count()
    assert all(r.hour for r in back.select("hour").distinct().collect())


def test_repeated_failures_stream_matches_batch_before_the_watermark(spark, small_dir):
    """Logins in time order over four micro-batches: every run the stream
    has released (its last attempt behind the final watermark) is one the
    batch job reports, and the batch runs ending before that point are all
    released."""
    from laneshift.plans import logins

    base = work_dir(spark, "failures-stream")
    source, out, checkpoint = f"{base}/in", f"{base}/out", f"{base}/_ck"
    rows = read_table(spark, small_dir, "logins").where(F.col("login_time").isNotNull())
    lo, hi = rows.agg(F.min("login_time"), F.max("login_time")).first()
    width = (hi - lo) // 4 + 1
    chunked = rows.withColumn("_chunk", ((F.col("login_time") - lo) / width).cast("int"))
    schema = "id long, seq long, username string, login_type string, login_time long"
    for c in range(4):
        chunked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    streams.run_to_end(streams.repeated_failures_stream(stream, out, checkpoint))
    got = spark.read.parquet(out).toPandas()
    assert len(got) > 0
    cutoff = int(got["last_time"].max())
    want = logins.repeated_failures(rows).where(F.col("last_time") <= cutoff).toPandas()
    assert_same_rows(spark.read.parquet(out).select(*want.columns), want)
