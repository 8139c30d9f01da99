"""Column helpers on small hand-made rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from laneshift.functions.numeric import exact_sum, half_up_mean, sum_to_double
from laneshift.functions.text import space_tokens, words
from laneshift.functions.time import local_text_to_millis, window_starts
from laneshift.plans.dimensions import integer_key


def test_integer_key(spark):
    rows = [(x,) for x in ("007", " 7\t", "+7", "7.0", "x7", "", None, "-3", "01" + "0" * 30)]
    got = [r.k for r in spark.createDataFrame(rows, "v string").select(integer_key(F.col("v")).alias("k")).collect()]
    assert got == ["7", "7", "7", None, None, None, None, "-3", "1" + "0" * 30]


def test_local_text_to_millis(spark):
    rows = [("2026-03-02 08:00:00",), ("2026-03-02 08:00:00 ",), ("abc",), (None,)]
    got = [r.ms for r in spark.createDataFrame(rows, "v string").select(
        local_text_to_millis(F.col("v"), "+08:00").alias("ms")).collect()]
    assert got == [1772409600000, None, None, None]


def test_half_up_mean_is_exact(spark):
    # 10.005 averaged from two readings rounds up; 10.004999... down.
    readings = {
        1: [10.0, 10.01],
        2: [10.0, 10.009999],
        3: [10.0049999],
        4: [10.004999999999999, 10.005],
        5: [-10.005],
        6: [123456789.125, 0.125],
        7: [99999999999999999999.0, 1.0],
        8: [0.1, 0.2],
        9: [None],
    }
    rows = [(g, v) for g, vs in readings.items() for v in vs]
    got = (
        spark.createDataFrame(rows, "g int, v double")
        .groupBy("g")
        .agg(exact_sum(F.col("v")).alias("s"), F.count(F.lit(1)).alias("n"))
        .select("g", half_up_mean(F.col("s"), F.col("n")).alias("m"), sum_to_double(F.col("s")).alias("s"))
        .collect()
    )
    assert {r.g: r.m for r in got} == {
        1: 10.01, 2: 10.0, 3: 10.0, 4: 10.0, 5: -10.01, 6: 61728394.63, 7: 5e19, 8: 0.15, 9: None
    }
    assert {r.g: r.s for r in got if r.g in (6, 7, 8, 9)} == {6: 123456789.25, 7: 1e20, 8: 0.3, 9: None}


def test_word_splitters(spark):
    rows = [("a  b\tc",), ("\u3000x\u3000y ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "line string")
    got_words = [r.w for r in df.select(words(F.col("line")).alias("w")).collect()]
    got_spaces = [r.w for r in df.select(space_tokens(F.col("line")).alias("w")).collect()]
    assert got_words == [["a", "b", "c"], ["x", "y"], [], []]
    assert got_spaces == [["a", "b\tc"], ["\u3000x\u3000y"], [], []]


def test_sliding_window_starts(spark):
    df = spark.createDataFrame([(10_000,), (11_000,), (-1,)], "t long")
    got = [list(r.s) for r in df.select(window_starts(F.col("t"), 5_000, 2_000).alias("s")).collect()]
    assert got == [[6_000, 8_000, 10_000], [8_000, 10_000], [-4_000, -2_000]]
