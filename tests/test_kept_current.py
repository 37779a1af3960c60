"""Tables kept current as rows arrive: any order of arrival, repeated intake, and what reads them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import dataset
from feedlens.operators import anomaly, audience, calendar, cohorts, summary
from feedlens.plans import jobs
from feedlens.sources.tables import load_tables
from feedlens.sources.versions import read_version, replace_version

PERIODS = [("2026-03-10", "2026-04-05"), ("2026-02-01", "2026-02-20"), ("2026-03-12", "2026-03-12"), ("2026-02-15", "2026-03-11")]


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def logs(spark):
    t = load_tables(spark, dataset("sf0.01"))
    return t.feed, t.messages


@pytest.fixture(scope="module")
def days(spark, scratch, logs):
    for first, last in PERIODS:
        jobs.update_activity_calendar(*logs, f"{scratch}/calendar", first, last)
    return jobs.read_activity_calendar(spark, f"{scratch}/calendar").cache()


def test_calendar_taken_in_by_overlapping_periods(days, logs):
    assert _rows(days) == _rows(calendar.activity_calendar(*logs))
    feed = logs[0].where("lower(trim(action)) in ('view', 'like')")
    want = (feed.select(F.lit("feed").alias("service"), "user_id", "source", "ts")
            .unionByName(logs[1].select(F.lit("message").alias("service"), "user_id", "source", "ts"))
            .groupBy("service", "user_id", "source").agg(F.array_sort(F.collect_set(F.to_date("ts"))).alias("days")))
    assert _rows(calendar.active_dates(days)) == _rows(want)


def test_retention_from_the_calendar_equals_that_from_the_logs(days, logs):
    feed, messages = logs
    for n in (0, 1, 10, 30):
        assert _rows(calendar.day_n_retention(days, n)) == _rows(cohorts.day_n_retention(feed, n))
    for n in (0, 1, 3):
        assert _rows(calendar.week_n_retention(days, n)) == _rows(cohorts.week_n_retention(feed, n))
    period = "2026-02-03", "2026-03-29"
    assert _rows(calendar.next_day_retention(days, *period)) == _rows(cohorts.next_day_retention_by_source(feed, messages, *period))
    seen, sent = (calendar.as_log(days, service) for service in ("feed", "message"))
    assert _rows(cohorts.retention_matrix(seen)) == _rows(cohorts.retention_matrix(feed))
    assert _rows(cohorts.weekly_lifecycle(seen, "2026-03-30")) == _rows(cohorts.weekly_lifecycle(feed, "2026-03-30"))
    assert _rows(cohorts.stickiness_by_source(seen, sent, "2026-03-23", "2026-03-29")) == _rows(
        cohorts.stickiness_by_source(feed, messages, "2026-03-23", "2026-03-29"))


def test_profiles_taken_in_by_overlapping_periods(spark, scratch, logs):
    for first, last in PERIODS:
        jobs.update_user_profiles(*logs, f"{scratch}/profiles", first, last)
    stored = jobs.read_user_profiles(spark, f"{scratch}/profiles")
    want = {}
    for r in summary.user_profiles(*logs).collect():
        triple = tuple((v is not None, v if v is not None else 0) for v in (r.age, r.gender, r.os))
        want[r.user_id] = min(want.get(r.user_id, triple), triple)
    assert {r.user_id: tuple((v is not None, v if v is not None else 0) for v in r.nulls_first) for r in stored.collect()} == want
    day_feed, day_messages = (log.where("to_date(ts) = '2026-03-29'") for log in logs)
    assert _rows(summary.daily_summary(day_feed, day_messages, "2026-03-29", profiles=stored)) == _rows(
        summary.daily_summary(*logs, "2026-03-29"))


def test_smallest_profile_takes_values_of_one_row(spark):
    schema = "user_id long, age int, gender int, os string"
    rows = spark.createDataFrame([(1, 20, 0, "iOS"), (1, None, 1, "iOS"), (1, None, 1, "Android")], schema)
    found = summary.smallest_profiles(rows).first()
    assert tuple(found.nulls_first) == (None, 1, "Android") and tuple(found.nulls_last) == (20, 0, "iOS")


def test_a_stopped_write_leaves_the_current_version(spark, scratch):
    path, schema = f"{scratch}/turns", "x long"
    for x in range(3):
        replace_version(spark.range(x, x + 1).toDF("x"), path)
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("x"))
    with pytest.raises(Exception, match="stopped"):
        replace_version(failing, path)
    assert [r.x for r in read_version(spark, path, spark.range(1).toDF("x").schema).collect()] == [2]


def test_bucket_history_by_arrival_and_the_alerts_on_it(spark, scratch, logs):
    path = f"{scratch}/buckets-kept"
    for first, last in PERIODS:
        jobs.update_bucket_history(*logs, path, first, last)
    history = jobs.read_bucket_history(spark, path)
    both = history.where("dau_feed > 0 and dau_mess > 0")
    assert _rows(both) == _rows(anomaly.history_bucket_metrics(*logs).select(*both.columns))
    for job in (jobs.anomaly_alert_job, jobs.outage_alert_job):
        stored, direct = (job(*logs, "2026-03-24T13:32:00", f"{scratch}/{job.__name__}-{kind}", history=h)
                          for kind, h in (("stored", history), ("direct", None)))
        rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in direct.dtypes]
        assert direct.count() > 0 and _rows(stored.select(rounded)) == _rows(direct.select(rounded))


def test_post_index_by_arrival(spark, scratch, logs):
    for first, last in PERIODS:
        jobs.update_post_index(logs[0], f"{scratch}/posts", first, last)
    posts = jobs.read_post_index(spark, f"{scratch}/posts")
    assert _rows(posts) == _rows(audience.all_posts(audience.post_index(logs[0])).select(*posts.columns))
    totals = {str(r.day): (r.new_posts, r.total_posts) for r in audience.post_totals(posts).collect()}
    growth = audience.post_growth(logs[0], "2026-03-30", lookback_days=400).first()
    assert totals["2026-03-29"] == (growth.new_posts, growth.total_posts)
