"""Core operators against brute-force Python on random small inputs.

Bucket counts and hot-key thresholds are set tiny so the split paths
(carry-ins between buckets and segments, halo copies between time
buckets, interval cuts) run on every example.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laneshift.operators.lookups import asof_join
from laneshift.operators.ordered import (
    add_scan_buckets,
    prefix_max,
    previous_rows,
    prefix_max_by_key,
    running_count,
    segment_hot_keys,
)
from laneshift.operators.patterns import runs_within

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows):
    data = [(i * 3 + 1, k, t, v) for i, (k, t, v) in enumerate(rows)]
    return data, spark.createDataFrame(data, "seq long, k string, t long, v long")


@SETTINGS
@given(rows=rows_strategy, buckets=st.integers(1, 7))
def test_prefix_max_over_arrival_order(spark, rows, buckets):
    data, df = _frame(spark, rows)
    got = {
        r.seq: r.m
        for r in prefix_max(add_scan_buckets(df, "seq", buckets), "seq", "t", "m").collect()
    }
    best, want = None, {}
    for seq, _, t, _ in data:
        want[seq] = best
        best = t if best is None else max(best, t)
    assert got == want


@SETTINGS
@given(rows=rows_strategy, hot=st.integers(1, 6))
def test_segmented_scans(spark, rows, hot):
    data, df = _frame(spark, rows)
    seg = segment_hot_keys(df, ["k"], "seq", hot)
    counts = {r.seq: r.n for r in running_count(seg, "seq", "n").collect()}
    prev = {r.seq: list(r.p) for r in previous_rows(seg, "seq", F.col("v"), 2, "p").collect()}
    best = {r.seq: r.b for r in prefix_max_by_key(seg, "seq", F.col("t"), "b").collect()}
    seen: dict[str, list] = {}
    for seq, k, t, v in data:
        history = seen.setdefault(k, [])
        assert counts[seq] == len(history) + 1
        assert prev[seq] == [h[1] for h in history[-2:]]
        assert best[seq] == (max(h[0] for h in history) if history else None)
        history.append((t, v))


@SETTINGS
@given(rows=rows_strategy, within=st.integers(2, 15), bucket=st.integers(15, 40))
def test_runs_within_span(spark, rows, within, bucket):
    data, df = _frame(spark, rows)
    got = sorted(
        (r.k, tuple(e.o for e in r.run))
        for r in runs_within(df, ["k"], "t", within, 3, {}, bucket_ms=bucket).collect()
    )
    want = []
    for k in {d[1] for d in data}:
        ordered = sorted((t, seq) for seq, kk, t, _ in data if kk == k)
        for i in range(len(ordered)):
            for j in range(i + 2, len(ordered)):
                if ordered[j][0] - ordered[i][0] < within:
                    want.append((k, tuple(s for _, s in ordered[i : j + 1])))
    assert got == sorted(want)


@SETTINGS
@given(
    changes=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 50), st.integers(0, 99)), max_size=12),
    facts=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 60))), min_size=1, max_size=15),
    width=st.integers(1, 20),
    hot=st.sampled_from([0, 2, 1000]),
)
def test_asof_join_latest_change(spark, changes, facts, width, hot):
    cdata = [(k, at, i, val) for i, (k, at, val) in enumerate(changes)]
    fdata = [(i, k, t) for i, (k, t) in enumerate(facts)]
    cdf = spark.createDataFrame(cdata, "key string, at long, ord long, val long")
    fdf = spark.createDataFrame(fdata, "id long, key string, t long")
    got = {r.id: r.x for r in asof_join(fdf, cdf, ["key"], "t", "at", ["ord"], {"x": cdf["val"]}, bucket_ms=width, hot_rows=hot).collect()}
    want = {}
    for i, k, t in fdata:
        match = [c for c in cdata if k is not None and t is not None and c[0] == k and c[1] <= t]
        want[i] = max(match, key=lambda c: (c[1], c[2]))[3] if match else None
    assert got == want


line_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 30_000)), st.sampled_from(["001", "002"])),
    min_size=1,
    max_size=40,
)


def _lateness_model(rows, size=5_000, lateness=3_000):
    """Row-by-row model: the watermark before a row is the largest earlier
    event time; classes and firings follow from it."""
    watermark, classes = None, []
    for seq, t, src in rows:
        if t is None:
            continue
        start = t - t % size
        fire_at = start + size - 1
        if watermark is None or watermark < fire_at:
            cls = "on_time"
        elif watermark < fire_at + lateness:
            cls = "late"
        else:
            cls = "too_late"
        classes.append((seq, t, src, start, cls))
        watermark = t if watermark is None else max(watermark, t)
    firings, counts = set(), {}
    for seq, t, src, start, cls in classes:
        n0, k = counts.get((src, start), (0, 0))
        if cls == "on_time":
            counts[(src, start)] = (n0 + 1, k)
        elif cls == "late":
            counts[(src, start)] = (n0, k + 1)
            firings.add((src, start, k + 1, n0 + k + 1))
    for (src, start), (n0, _) in counts.items():
        if n0:
            firings.add((src, start, 0, n0))
    too_late = {(seq, t, src, start) for seq, t, src, start, cls in classes if cls == "too_late"}
    return firings, too_late


@SETTINGS
@given(rows=line_rows)
def test_lateness_rules_match_row_model(spark, rows):
    from laneshift.plans import text

    data = [(i + 1, t, src) for i, (t, src) in enumerate(rows)]
    df = spark.createDataFrame(
        [(seq, None, t, src, "w") for seq, t, src in data],
        "seq long, ingest_ts timestamp, event_ms long, source_id string, line string",
    )
    firings, too_late = _lateness_model(data)
    got_firings = {(r.source_id, r.window_start, r.firing, r.cnt) for r in text.allowed_lateness(df).collect()}
    got_late = {(r.seq, r.event_ms, r.source_id, r.window_start) for r in text.late_side_output(df).collect()}
    assert got_firings == firings
    assert got_late == too_late
