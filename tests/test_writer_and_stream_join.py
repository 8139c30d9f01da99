"""The line writer when tasks fail, and the window join on two streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from laneshift.plans import dimensions, outputs
from laneshift.session import work_dir
from laneshift.sinks.lines import LineFiles
from laneshift.sources.tables import SCHEMAS, read_table
from laneshift.streaming.jobs import run_to_end, window_join_stream
from tests.oracle import assert_same_rows


def test_a_failed_write_leaves_no_visible_lines(spark):
    path = work_dir(spark, "lines-test")
    spark.dataSource.register(LineFiles)
    good = spark.range(0, 100, 1, 4).select(F.concat(F.lit("línea "), "id").alias("line"))
    good.write.format("line_files").mode("append").save(path)
    fails = F.when(F.col("id") == 99, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id").cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        spark.range(0, 100, 1, 4).select(fails.alias("line")).write.format("line_files").mode("append").save(path)
    assert_same_rows(spark.read.text(path).toDF("line"), good.toPandas())


@pytest.mark.parametrize("hot_rows", [2, 1_000_000])
def test_running_counts_rise_by_one(spark, hot_rows):
    lines = spark.createDataFrame([(1, "a b  a"), (2, None), (3, "a - b"), (9, "a")], "seq long, line string")
    got = [r.line for r in outputs.running_word_counts(lines, hot_rows).collect()]
    assert sorted(got) == ["- - 1", "a - 1", "a - 2", "a - 3", "a - 4", "b - 1", "b - 2"]


def test_window_join_on_streams(spark, tiny_dir):
    """Made-up owner changes meet the passes; both streams come in four parts, some passes twice."""
    base = work_dir(spark, "stream-join-test")
    passes = read_table(spark, tiny_dir, "passes").where("action_time IS NOT NULL AND car_no IS NOT NULL").distinct()
    owners = passes.where("seq % 5 = 0").select(
        "seq", (F.col("action_time") + F.col("seq") % 7000).alias("changed_at"), "car_no", F.lit("someone").alias("owner_name")
    )
    for name, rows, time in (("passes", passes, "action_time"), ("owners", owners, "changed_at")):
        first, last = rows.agg(F.min(time), F.max(time)).first()
        quarter = F.floor((F.col(time) - first) * 4 / (last - first + 1))
        for i in range(4):
            part = rows.where(quarter == i)
            part = part.unionByName(part.where("seq % 3 = 0")) if name == "passes" else part
            part.coalesce(1).write.mode("append").parquet(f"{base}/{name}")
    stream = {
        name: spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{base}/{name}")
        for name in ("passes", "owners")
    }
    query = run_to_end(window_join_stream(stream["passes"], stream["owners"], f"{base}/out", f"{base}/checkpoint", delay="1 minute"))
    want = dimensions.window_join(passes, owners).toPandas()
    assert len(want) > 50
    assert_same_rows(spark.read.parquet(f"{base}/out"), want)
    removed = sum(op.numRowsRemoved for p in query.recentProgress for op in p.stateOperators)
    assert removed > 0
