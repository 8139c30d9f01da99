"""Sources: delimited-line parsing round trips and the sequence source."""

from __future__ import annotations

from pyspark.sql import functions as F

from laneshift.sources.delimited import CALL_LINE, ORDER_LINE, parse_delimited
from laneshift.sources.ranges import sequence
from laneshift.sources.tables import read_table


def test_call_lines_round_trip(spark, small_dir):
    calls = read_table(spark, small_dir, "calls")
    clean = calls.dropna()
    for c in ("sid", "call_out", "call_id", "call_type"):
        clean = clean.where(~F.col(c).contains(",") & (F.trim(F.col(c)) == F.col(c)) & (F.length(c) > 0))
    lines = clean.select(F.concat_ws(",", *[F.col(c).cast("string") for c in calls.columns]).alias("line"))
    parsed = parse_delimited(lines, F.col("line"), CALL_LINE)
    assert parsed.where("status = 'reject'").count() == 0
    back = parsed.select(*[name for name, _ in CALL_LINE])
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_order_lines_with_optional_field_and_rejects(spark):
    # Lines made up for the test: good ones, an empty optional field, and
    # malformed ones (field count, text time, empty required field).
    lines = spark.createDataFrame(
        [(" O1 ,create,, 1772410034 \r",), ("O2,pay,P9,1772410100",), ("O3,pay,P9",),
         ("O4,create,,17724x",), (",create,,5",), (None,)],
        "line string",
    )
    parsed = parse_delimited(lines, F.col("line"), ORDER_LINE, optional=("pay_id",))
    got = sorted((r.status, r.oid, r.pay_id, r.action_time) for r in parsed.collect())
    assert got == [
        ("good", "O1", None, 1772410034),
        ("good", "O2", "P9", 1772410100),
        ("reject", None, None, None),
        ("reject", None, None, None),
        ("reject", None, None, None),
        ("reject", None, None, None),
    ]


def test_sequence_includes_both_ends(spark):
    values = [r.value for r in sequence(spark, 1, 10, partitions=3).collect()]
    assert sorted(values) == list(range(1, 11))
