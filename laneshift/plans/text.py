"""Jobs over the text-line stream: watermarks and late data, time windows
over words, keyed reductions and tokenisation.

Lines arrive in ``seq`` order with an arrival time ``ingest_ts`` and an
event time ``event_ms`` (null on a few rows, which then carry no time and
are skipped by event-time jobs).
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from laneshift.functions.text import line_splitter_tokens, space_tokens, words
from laneshift.functions.time import window_start
from laneshift.operators.ordered import BUCKET, prefix_max
from laneshift.operators.watermarks import (
    accepted_windows,
    arrival_buckets,
    lateness_class,
    watermark_before,
)
from laneshift.sources.tables import read_table

# Python functions of this module run on executors; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Seed of the per-word fold ("result:" with a full-width colon).
FOLD_SEED = "结果："
MARKER_WORD = "spark"
MAP_SUFFIX = "_suffix"
# Source whose rows propose a watermark behind their running maximum.
PUNCTUATING_SOURCE = "001"


def _timed(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("event_ms").isNotNull())


def bounded_watermark(lines: DataFrame, delay_ms: int = 3_000) -> DataFrame:
    """Per line, the watermark in force on arrival (largest earlier event
    time minus ``delay_ms``) and whether the line is behind it."""
    rows = watermark_before(_timed(lines).select("seq", "event_ms"), "event_ms", delay_ms)
    return rows.select(
        "seq", "event_ms", "watermark",
        F.coalesce(F.col("event_ms") <= F.col("watermark"), F.lit(False)).alias("is_late"),
    )


def punctuated_watermark(
    lines: DataFrame, size_ms: int = 5_000, punctuation_delay_ms: int = 3_000
) -> DataFrame:
    """Word count per tumbling event window where every row proposes a
    watermark: its running maximum event time, minus the delay for the
    punctuating source. Rows whose window has already fired are dropped."""
    rows = arrival_buckets(_timed(lines).select("seq", "event_ms", "source_id", "line"))
    rows = prefix_max(rows, "seq", "event_ms", "_run_max", inclusive=True)
    rows = rows.withColumn(
        "_proposal",
        F.col("_run_max")
        - F.when(F.col("source_id") == PUNCTUATING_SOURCE, F.lit(punctuation_delay_ms)).otherwise(0),
    )
    rows = prefix_max(rows, "seq", "_proposal", "watermark").drop(BUCKET)
    kept = accepted_windows(rows, "event_ms", size_ms)
    tokens = kept.select("window_start", F.explode(space_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))


def _classified(lines: DataFrame, size_ms: int, lateness_ms: int) -> DataFrame:
    rows = watermark_before(
        _timed(lines).select("seq", "event_ms", "source_id"), "event_ms", 0
    )
    start = window_start(F.col("event_ms"), size_ms)
    return rows.withColumn("window_start", start).withColumn(
        "_class", lateness_class(start + F.lit(size_ms), F.col("watermark"), lateness_ms)
    )


def allowed_lateness(lines: DataFrame, size_ms: int = 5_000, lateness_ms: int = 3_000) -> DataFrame:
    """Firings of per-source tumbling windows kept ``lateness_ms`` past
    their end: firing 0 with the on-time count (when there is one), then one
    firing per accepted late row with the running count.

    On-time rows of a window always arrive before its late rows (the
    watermark only grows), so one window pass per (source, window) numbers
    the late rows and counts the on-time ones."""
    rows = _classified(lines, size_ms, lateness_ms).where(F.col("_class") != "too_late")
    window = Window.partitionBy("source_id", "window_start")
    on_time = (F.col("_class") == "on_time").cast("long")
    late = (F.col("_class") == "late").cast("long")
    numbered = (
        rows.withColumn("_n0", F.sum(on_time).over(window))
        .withColumn("_k", F.sum(late).over(window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_first_on_time", F.min(F.when(on_time == 1, F.col("seq"))).over(window))
    )
    fired = numbered.where((late == 1) | (F.col("seq") == F.col("_first_on_time")))
    is_late = F.col("_class") == "late"
    return fired.select(
        "source_id",
        "window_start",
        F.when(is_late, F.col("_k")).otherwise(F.lit(0)).cast("int").alias("firing"),
        F.when(is_late, F.col("_n0") + F.col("_k")).otherwise(F.col("_n0")).alias("cnt"),
    )


def late_side_output(lines: DataFrame, size_ms: int = 5_000, lateness_ms: int = 3_000) -> DataFrame:
    """The rows too late for their window even with the allowed lateness."""
    rows = _classified(lines, size_ms, lateness_ms)
    return rows.where(F.col("_class") == "too_late").select(
        "seq", "event_ms", "source_id", "window_start"
    )


def _word_rows(lines: DataFrame, *cols: str) -> DataFrame:
    return lines.select(*cols, F.explode(words(F.col("line"))).alias("word"))


def tumbling_ingest_count(lines: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Word count per tumbling window of arrival time."""
    rows = _word_rows(lines, "ingest_ts")
    agg = rows.groupBy(F.window("ingest_ts", size).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"
    )


def tumbling_global_count(lines: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Number of words per tumbling window of arrival time, with no key."""
    rows = lines.select("ingest_ts", F.size(words(F.col("line"))).alias("_n"))
    agg = rows.groupBy(F.window("ingest_ts", size).alias("w")).agg(F.sum("_n").alias("cnt"))
    return agg.where(F.col("cnt") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("cnt").cast("long"),
    )


def event_word_count(
    lines: DataFrame, size_ms: int, slide_ms: int | None, delay_ms: int
) -> DataFrame:
    """Word count per event-time window of rows accepted under a
    bounded-disorder watermark; each (row, window) pair is judged alone."""
    rows = watermark_before(
        _timed(lines).select("seq", "event_ms", "line"), "event_ms", delay_ms
    )
    kept = accepted_windows(rows, "event_ms", size_ms, slide_ms)
    tokens = kept.select(
        "window_start", "window_end", F.explode(words(F.col("line"))).alias("word")
    )
    return tokens.groupBy("window_start", "window_end", "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def tumbling_event_count(lines: DataFrame) -> DataFrame:
    return event_word_count(lines, 5_000, None, 3_000)


def sliding_event_count(lines: DataFrame) -> DataFrame:
    return event_word_count(lines, 5_000, 2_000, 2_000)


def marker_trigger(lines: DataFrame, size_ms: int = 5_000, marker: str = MARKER_WORD) -> DataFrame:
    """Per word and tumbling event window, occurrences accumulate and each
    occurrence of ``marker`` fires the accumulated count (itself included)
    and empties the window. Keyed by word, so only the marker's own key
    ever fires."""
    rows = _timed(lines).select(
        "seq", "event_ms", F.posexplode(space_tokens(F.col("line"))).alias("pos", "word")
    )
    rows = rows.withColumn("window_start", window_start(F.col("event_ms"), size_ms))
    key = ["word", "window_start"]
    is_marker = (F.col("word") == marker).cast("int")
    order = Window.partitionBy(*key).orderBy("seq", "pos")
    # A segment is the run of occurrences ended by one firing.
    seg = rows.withColumn(
        "_segment",
        F.coalesce(F.sum(is_marker).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    counted = seg.withColumn(
        "cnt", F.count(F.lit(1)).over(Window.partitionBy(*key, "_segment"))
    )
    return counted.where(F.col("word") == marker).select(
        "seq", F.col("pos").cast("int"), "word", "window_start", "cnt"
    )


def keyed_fold(lines: DataFrame, seed: str = FOLD_SEED) -> DataFrame:
    """Final value of the per-word fold ``acc + word + ','`` from ``seed``.

    Every step appends the same text, so the final value follows from the
    occurrence count alone and no per-word list is ever gathered."""
    counts = keyed_reduce(lines)
    return counts.select(
        "word",
        F.concat(F.lit(seed), F.repeat(F.concat(F.col("word"), F.lit(",")), F.col("cnt").cast("int"))).alias("acc"),
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token of the classic line splitter (see
    :func:`laneshift.functions.text.line_splitter_tokens`)."""
    rows = lines.where(F.col("line").isNotNull())
    return rows.select(
        "seq", F.posexplode(line_splitter_tokens(F.col("line"))).alias("pos", "token")
    ).select("seq", F.col("pos").cast("int"), "token")


def keyed_reduce(lines: DataFrame) -> DataFrame:
    """Word count over the whole stream."""
    return _word_rows(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def union_streams(lines: DataFrame, source: str = PUNCTUATING_SOURCE) -> DataFrame:
    """Two streams merged with duplicates kept, then counted by
    single-space tokens."""
    a = lines.where(F.col("source_id") == source)
    b = lines.where(~(F.col("source_id") == source) | F.col("source_id").isNull())
    merged = a.unionByName(b)
    tokens = merged.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def first_seen(lines: DataFrame) -> DataFrame:
    """Each word once, with the arrival position of its first line."""
    return _word_rows(lines, "seq").groupBy("word").agg(F.min("seq").alias("first_seq"))


def group_keys(lines: DataFrame) -> DataFrame:
    """The vocabulary."""
    return _word_rows(lines).select("word").distinct()


def map_rows(lines: DataFrame, suffix: str = MAP_SUFFIX) -> DataFrame:
    """Each line with a fixed suffix appended; null stays null."""
    return lines.select("seq", F.concat(F.col("line"), F.lit(suffix)).alias("out"))


@udtf(returnType="pos: int, word: string, one: int")
class SplitWords:
    """Table function yielding ``(position, word, 1)`` per single-space
    token of a line, empty tokens skipped."""

    def eval(self, line: str | None):
        if line is None:
            return
        pos = 0
        for token in line.split(" "):
            if token:
                yield pos, token, 1
                pos += 1


LATERAL_WORDS_SQL = """
SELECT t.seq, w.pos, w.word, w.one
FROM text_stream t, LATERAL split_words(t.line) w
"""


def lateral_udtf(lines: DataFrame) -> DataFrame:
    """Lines joined laterally to the registered word table function."""
    spark = lines.sparkSession
    spark.udtf.register("split_words", SplitWords)
    lines.where(F.col("line").isNotNull()).select("seq", "line").createOrReplaceTempView("text_stream")
    return spark.sql(LATERAL_WORDS_SQL)


# Jobs over stored tables -------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def bounded_watermark_job(spark: SparkSession, folder: str) -> DataFrame:
    return bounded_watermark(_lines(spark, folder))


def punctuated_watermark_job(spark: SparkSession, folder: str) -> DataFrame:
    return punctuated_watermark(_lines(spark, folder))


def allowed_lateness_job(spark: SparkSession, folder: str) -> DataFrame:
    return allowed_lateness(_lines(spark, folder))


def late_side_output_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_side_output(_lines(spark, folder))


def tumbling_ingest_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return tumbling_ingest_count(_lines(spark, folder))


def tumbling_global_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return tumbling_global_count(_lines(spark, folder))


def tumbling_event_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return tumbling_event_count(_lines(spark, folder))


def sliding_event_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return sliding_event_count(_lines(spark, folder))


def marker_trigger_job(spark: SparkSession, folder: str) -> DataFrame:
    return marker_trigger(_lines(spark, folder))


def keyed_fold_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_fold(_lines(spark, folder))


def tokenize_job(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize(_lines(spark, folder))


def keyed_reduce_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_reduce(_lines(spark, folder))


def union_streams_job(spark: SparkSession, folder: str) -> DataFrame:
    return union_streams(_lines(spark, folder))


def first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_seen(_lines(spark, folder))


def group_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_keys(_lines(spark, folder))


def map_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return map_rows(_lines(spark, folder))


def lateral_udtf_job(spark: SparkSession, folder: str) -> DataFrame:
    return lateral_udtf(_lines(spark, folder))
