"""Typed parsing of delimited text lines, with rejects instead of errors.

A line is split at a separator (empty fields kept); each field is trimmed
of white space and checked against its declared type: whole numbers for
integral types, finite decimals for floating types, non-empty text for
strings. A line with the wrong number of fields or any failing field is
a reject, and its typed columns are null. Everything is a Column
expression, so a malformed line never fails a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD = "good"
REJECT = "reject"
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
FINITE_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGRAL = {"tinyint", "smallint", "int", "bigint"}
FLOATING = {"float", "double"}

# Field layouts of the line formats the jobs read.
TRAFFIC_LINE = [
    ("action_time", "bigint"), ("monitor_id", "string"), ("camera_id", "string"),
    ("car_no", "string"), ("speed", "double"), ("road_id", "string"), ("area_id", "string"),
]
CALL_LINE = [
    ("sid", "string"), ("call_out", "string"), ("call_id", "string"),
    ("call_type", "string"), ("call_time", "bigint"), ("duration", "bigint"),
]
ORDER_LINE = [("oid", "string"), ("status", "string"), ("pay_id", "string"), ("action_time", "bigint")]


def strip(text: Column) -> Column:
    """Remove leading and trailing white space (including CR and tabs)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _valid(value: Column, kind: str) -> Column:
    if kind in INTEGRAL:
        return value.rlike(WHOLE_NUMBER) & value.try_cast(kind).isNotNull()
    if kind in FLOATING:
        return value.rlike(FINITE_DECIMAL) & (F.abs(value.try_cast(kind)) < float("inf"))
    return F.length(value) > 0


def parse_delimited(
    df: DataFrame,
    text: Column,
    fields: list[tuple[str, str]],
    sep: str = ",",
    keep: tuple[str, ...] = (),
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """``keep`` columns, ``status``, the typed ``fields`` and ``raw`` (the
    line). Fields named in ``optional`` may be empty (they become null)."""
    staged = df.select(*keep, text.alias("raw")).withColumn(
        "_f", F.transform(F.split(F.col("raw"), sep, -1), strip)
    )
    good = F.col("raw").isNotNull() & (F.size("_f") == len(fields))
    for i, (name, kind) in enumerate(fields):
        value = F.get("_f", F.lit(i))
        ok = _valid(value, kind)
        if name in optional:
            ok = ok | (F.length(value) == 0)
        good = good & ok
    checked = staged.withColumn("_good", F.coalesce(good, F.lit(False)))

    def typed(i: int, name: str, kind: str) -> Column:
        value = F.get(F.col("_f"), i)
        value = F.when(F.length(value) > 0, value)
        value = value if kind == "string" else value.try_cast(kind)
        return F.when(F.col("_good"), value).alias(name)

    return checked.select(
        *keep,
        F.when(F.col("_good"), F.lit(GOOD)).otherwise(F.lit(REJECT)).alias("status"),
        *[typed(i, name, kind) for i, (name, kind) in enumerate(fields)],
        "raw",
    )


def split_by_status(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejects) for separate sinks."""
    return parsed.where(F.col("status") == GOOD), parsed.where(F.col("status") == REJECT)
