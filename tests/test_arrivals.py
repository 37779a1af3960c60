"""Jobs that take the logs in by arrival day: any order, repeated days, stops and late rows."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from feedlens.operators import anomaly
from feedlens.plans import jobs
from feedlens.sources.arrivals import arrival_periods
from feedlens.sources.tables import load_tables
from feedlens.streaming.late import late_data_report
from feedlens.streaming.replay import replay_bucket_metrics
from tests.conftest import dataset


def test_user_days_do_not_depend_on_order_or_repeats(spark, scratch):
    t, path = load_tables(spark, dataset("sf0.001")), f"{scratch}/user-days"
    periods = arrival_periods(t.feed, t.messages, daily_from="2026-03-29")
    assert periods[0][0] < periods[0][1] and all(a == b for a, b in periods[1:])
    for first, last in reversed(periods):
        jobs.update_user_days(t.feed, t.messages, path, first, last)
    want = sorted(map(str, jobs.read_user_days(spark, path).collect()))
    files = set(glob.glob(f"{path}/day=*/*/*.parquet"))
    day = periods[1][0]
    jobs.update_user_days(t.feed, t.messages, path, day)
    assert sorted(map(str, jobs.read_user_days(spark, path).collect())) == want
    gone = files - set(glob.glob(f"{path}/day=*/*/*.parquet"))
    assert gone and all(f"arrival_day={day}" in f for f in gone)


def test_replay_drops_late_rows_and_resumes(spark, scratch):
    t = load_tables(spark, dataset("sf0.01"))
    feed, messages = (log.where("received_at >= '2026-03-24' and received_at < '2026-03-28'") for log in (t.feed, t.messages))
    places = f"{scratch}/replay/buckets", f"{scratch}/replay/checkpoint"
    stopped = [log.where("received_at < '2026-03-26'") for log in (feed, messages)]
    first = replay_bucket_metrics(*stopped, *places).collect()
    buckets = replay_bucket_metrics(feed, messages, *places)
    assert set(first) < set(buckets.collect())
    assert buckets.count() == buckets.select("ts", "os").distinct().count() > 0
    report = late_data_report(buckets, anomaly.history_bucket_metrics(feed, messages))
    assert report.where("missed_views < 0 or missed_likes < 0 or missed_messages < 0").count() == 0
    assert report.where("emitted and missed_views + missed_likes + missed_messages > 0").count() > 0


def test_replay_drops_exactly_what_comes_after_a_bucket_closed(spark, scratch):
    t = load_tables(spark, dataset("sf0.01"))
    feed, messages = (log.where("received_at >= '2026-03-24' and received_at < '2026-03-28'") for log in (t.feed, t.messages))
    replayed = replay_bucket_metrics(feed, messages, f"{scratch}/exact/buckets", f"{scratch}/exact/checkpoint")
    logs = [log.withColumn("day", F.to_date("received_at")) for log in (feed.where("lower(trim(action)) in ('view', 'like')"), messages)]
    latest = [{r.day: r.t for r in log.groupBy("day").agg(F.max(F.unix_seconds("ts")).alias("t")).collect()} for log in logs]
    closed = {d: min(max((t for day, t in log.items() if day < d), default=0) for log in latest) - 120 for d in latest[0]}
    end = "900 * (floor(unix_seconds(ts) / 900) + 1)"
    in_time = F.expr(" or ".join(f"day = '{d}' and {end} > {t}" for d, t in closed.items()))
    want = anomaly.history_bucket_metrics(*(log.where(in_time).drop("day") for log in logs))
    last = min(max(log.values()) for log in latest) - 120
    assert sorted(map(str, replayed.collect())) == sorted(map(str, want.where(f"unix_seconds(ts) + 900 <= {last}").select(*replayed.columns).collect()))
