"""Login-failure alerts.

A failure is an attempt whose ``login_type`` equals ``fail`` ignoring case
but not surrounding spaces. The three jobs differ in what a "repeat" is:
runs within a time span, directly adjacent attempts, or every third
failure with no limit at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.operators import patterns
from laneshift.operators.ordered import (
    DEFAULT_HOT_ROWS,
    previous_rows,
    running_count,
    segment_hot_keys,
)
from laneshift.sources.tables import read_table


def is_failure(login_type: Column) -> Column:
    return F.coalesce(F.lower(login_type) == F.lit("fail"), F.lit(False))


def repeated_failures(logins: DataFrame, within_ms: int = 10_000, min_len: int = 3) -> DataFrame:
    """Every run of ``min_len`` or more consecutive failures of one user, in
    ``(login_time, seq)`` order, spanning under ``within_ms``; successes in
    between neither break nor join a run."""
    fails = logins.where(
        F.col("username").isNotNull() & F.col("login_time").isNotNull() & is_failure(F.col("login_type"))
    )
    runs = patterns.runs_within(
        fails, ["username"], "login_time", within_ms, min_len, {"id": F.col("id")}
    )
    return runs.select(
        "username",
        F.col("run")[0]["id"].alias("first_id"),
        F.element_at("run", -1)["id"].alias("last_id"),
        F.size("run").alias("fail_cnt"),
        F.transform("run", lambda e: e["id"]).alias("ids"),
        F.col("run")[0]["t"].alias("first_time"),
        F.element_at("run", -1)["t"].alias("last_time"),
    )


def consecutive_failures(logins: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every three directly adjacent attempts of a user, in ``(login_time,
    seq)`` order, that all failed; four in a row give two triples."""
    rows = logins.where(F.col("username").isNotNull() & F.col("login_time").isNotNull())
    seg = segment_hot_keys(rows, ["username"], "login_time", hot_rows)
    item = F.struct(
        F.col("id").alias("id"), is_failure(F.col("login_type")).alias("fail")
    )
    with_prev = previous_rows(seg, ["login_time", "seq"], item, 2, "_prev")
    triples = with_prev.where(
        is_failure(F.col("login_type"))
        & (F.size("_prev") == 2)
        & F.get(F.col("_prev"), 0)["fail"]
        & F.get(F.col("_prev"), 1)["fail"]
    )
    return triples.select(
        "username",
        F.get(F.col("_prev"), 0)["id"].alias("first_id"),
        F.array(F.get(F.col("_prev"), 0)["id"], F.get(F.col("_prev"), 1)["id"], F.col("id")).alias("ids"),
        F.col("login_time").alias("last_time"),
    )


def every_third_failure(logins: DataFrame, every: int = 3, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """An alert at each user's ``every``-th, ``2*every``-th, ... failure in
    arrival order; successes do not reset the count."""
    fails = logins.where(F.col("username").isNotNull() & is_failure(F.col("login_type")))
    seg = segment_hot_keys(fails.select("username", "id", "seq"), ["username"], "seq", hot_rows)
    numbered = running_count(seg, "seq", "fail_no")
    return numbered.where(F.col("fail_no") % every == 0).select(
        "username", "id", "seq", F.col("fail_no").cast("long")
    )


def repeated_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_failures(read_table(spark, folder, "logins"))


def consecutive_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return consecutive_failures(read_table(spark, folder, "logins"))


def every_third_failure_job(spark: SparkSession, folder: str) -> DataFrame:
    return every_third_failure(read_table(spark, folder, "logins"))
