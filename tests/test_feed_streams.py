"""Streams from raw records, cut into batches in several ways, against plain models of their results."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from laneshift.plans import feed
from laneshift.session import work_dir
from laneshift.sources.tables import SCHEMAS, read_table
from laneshift.streaming import feeds
from laneshift.streaming.jobs import run_to_end
from tests.oracle import assert_same_rows
from tests.test_feed import ingest_model

KEYS = ["kafka_partition", "kafka_offset"]


def _good(path) -> pd.DataFrame:
    """Well-formed records in the order the broker took them."""
    decoded = ingest_model(path)
    times = pd.read_parquet(f"{path}/traffic_feed.parquet").query("topic == 'traffic_pass'").drop_duplicates(KEYS)
    good = decoded[decoded.status == "good"].merge(times[[*KEYS, "broker_ts"]], on=KEYS)
    return good.sort_values(["broker_ts", *KEYS])


def top_speeds_model(path) -> tuple[pd.DataFrame, int]:
    """The two highest speeds per window, and how many records came too late for all windows."""
    latest, windows, late = None, defaultdict(dict), 0
    for r in _good(path).itertuples():
        t = int(r.action_time)
        starts = [s for s in range(t // 2000 * 2000 - 4000, t + 1, 2000) if s <= t < s + 5000]
        accepted = [s for s in starts if latest is None or s + 5000 - 1 + 2000 > latest - 2000]
        late += not accepted
        for s in accepted:
            windows[s, r.monitor_id].setdefault(r.speed, r)
        latest = t if latest is None else max(latest, t)
    out = [
        (s, s + 5000, gate, rank, speed, r.car_no, r.kafka_partition, r.kafka_offset, r.action_time)
        for (s, gate), firsts in windows.items()
        for rank, (speed, r) in enumerate(sorted(firsts.items(), reverse=True)[:2], 1)
    ]
    columns = ["window_start", "window_end", "monitor_id", "rank", "speed", "car_no", *KEYS, "action_time"]
    return pd.DataFrame(out, columns=columns), late


def alerts_model(path) -> pd.DataFrame:
    monitors = pd.read_parquet(f"{path}/monitors.parquet").dropna(subset=["monitor_id", "limit_speed"])
    limits = dict(zip(monitors.monitor_id, monitors.limit_speed.astype(int), strict=True))
    good = _good(path)
    limit = good.monitor_id.map(limits)
    fast = good[(limit > 0) & (good.speed > limit * 1.1)]
    columns = [*KEYS, "car_no", "area_id", "road_id", "monitor_id", "speed", "action_time"]
    return fast[columns].assign(limit_speed=limit[fast.index].astype(int))


def _portions(spark, path, base, cuts):
    """Put the next part of the records, some of them delivered before, where the stream looks for new ones."""
    records = pd.read_parquet(f"{path}/traffic_feed.parquet")
    records = records.sort_values(["broker_ts", *KEYS], kind="stable")
    at = [0, *(int(c * len(records)) for c in cuts), len(records)]
    for a, b in zip(at, at[1:], strict=False):
        part = pd.concat([records[a:b], records[: a // 3]]).sample(frac=1, random_state=a)
        spark.createDataFrame(part, SCHEMAS["traffic_feed"]).coalesce(1).write.mode("append").parquet(f"{base}/in")
        yield spark.readStream.schema(SCHEMAS["traffic_feed"]).parquet(f"{base}/in")


@pytest.mark.parametrize("cuts", [[], [0.3, 0.31, 0.8]])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_top_speeds_wherever_batches_begin(spark, request, folder, cuts):
    path = request.getfixturevalue(folder)
    base = work_dir(spark, "top-speeds-test")
    for records in _portions(spark, path, base, cuts):
        run_to_end(
            feeds.top_speeds_from_feed(records, f"{base}/out", f"{base}/late", f"{base}/rejects", f"{base}/checkpoint")
        )
    want, late = top_speeds_model(path)
    assert_same_rows(feeds.read_top_speeds(spark, f"{base}/out"), want)
    assert late and spark.read.parquet(f"{base}/late").count() == late
    rejects = ingest_model(path).query("status == 'reject'")
    assert_same_rows(spark.read.parquet(f"{base}/rejects").select(*KEYS, "raw"), rejects)


def test_mean_speeds_wherever_batches_begin(spark, tiny_dir):
    base = work_dir(spark, "avg-speed-test")
    for records in _portions(spark, tiny_dir, base, [0.2, 0.6]):
        run_to_end(feeds.avg_speed_from_feed(records, f"{base}/out", f"{base}/rejects", f"{base}/checkpoint"))
    assert_same_rows(feeds.read_avg_speed(spark, f"{base}/out"), feed.feed_to_avg_speed_job(spark, tiny_dir).toPandas())


def test_alerts_wherever_batches_begin(spark, odd_dir):
    base = work_dir(spark, "alerts-test")
    monitors = read_table(spark, odd_dir, "monitors")
    for records in _portions(spark, odd_dir, base, [0.5]):
        run_to_end(
            feeds.speeding_alerts_from_feed(records, monitors, f"{base}/out", f"{base}/rejects", f"{base}/checkpoint")
        )
    assert_same_rows(feeds.read_speeding_alerts(spark, f"{base}/out"), alerts_model(odd_dir))


def test_a_batch_worked_on_again_changes_nothing(spark, tiny_dir, monkeypatch):
    """The stream dies while the second batch's results are written, and is started again."""
    base = work_dir(spark, "again-test")
    monitors = read_table(spark, tiny_dir, "monitors")
    append_once = feeds.append_once

    def start(records):
        return feeds.speeding_alerts_from_feed(records, monitors, f"{base}/out", f"{base}/rejects", f"{base}/checkpoint")

    def dies(batch, batch_id, path):
        append_once(batch, batch_id, path)
        if batch_id == 1 and path.endswith("out"):
            raise RuntimeError("made up for the test")

    for i, records in enumerate(_portions(spark, tiny_dir, base, [0.4])):
        if i == 1:
            with monkeypatch.context() as broken:
                broken.setattr(feeds, "append_once", dies)
                with pytest.raises(Exception, match="made up for the test"):
                    run_to_end(start(records))
        run_to_end(start(records))
    assert_same_rows(feeds.read_speeding_alerts(spark, f"{base}/out"), alerts_model(tiny_dir))
