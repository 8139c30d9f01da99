"""Text-stream jobs against reference SQL and small hand-made cases."""

from __future__ import annotations

import pytest

from laneshift.plans import text

CASES = {
    "bounded_watermark": text.bounded_watermark_job,
    "punctuated_watermark": text.punctuated_watermark_job,
    "allowed_lateness": text.allowed_lateness_job,
    "late_side_output": text.late_side_output_job,
    "tumbling_ingest_count": text.tumbling_ingest_count_job,
    "tumbling_global_count": text.tumbling_global_count_job,
    "tumbling_event_count": text.tumbling_event_count_job,
    "sliding_event_count": text.sliding_event_count_job,
    "marker_trigger": text.marker_trigger_job,
    "keyed_fold": text.keyed_fold_job,
    "tokenize": text.tokenize_job,
    "keyed_reduce": text.keyed_reduce_job,
    "union_streams": text.union_streams_job,
    "first_seen": text.first_seen_job,
    "group_keys": text.group_keys_job,
    "map_rows": text.map_rows_job,
    "lateral_udtf": text.lateral_udtf_job,
}


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "seq bigint, ingest_ts timestamp, event_ms bigint, source_id string, line string"
    )


def test_tokenize_edge_cases(spark):
    rows = [(1, None, 0, "001", ""), (2, None, 0, "001", " \t "), (3, None, 0, "001", " a  b\t"),
            (4, None, 0, "001", None)]
    got = sorted(tuple(r) for r in text.tokenize(_lines(spark, rows)).collect())
    assert got == [(1, 0, ""), (3, 0, ""), (3, 1, "a"), (3, 2, ""), (3, 3, "b")]


def test_lateness_classes(spark):
    # Times 1000, 7000, 2000, 10000, 3000 in one 5 s window of one source:
    # 2000 arrives behind the watermark but within lateness, 3000 too late.
    times = [1000, 7000, 2000, 10000, 3000]
    rows = [(i, None, t, "001", "w") for i, t in enumerate(times)]
    df = _lines(spark, rows)
    late = {r.event_ms for r in text.late_side_output(df).collect()}
    assert late == {3000}
    firings = sorted(
        (r.window_start, r.firing, r.cnt)
        for r in text.allowed_lateness(df).collect()
        if r.window_start == 0
    )
    assert firings == [(0, 0, 1), (0, 1, 2)]
