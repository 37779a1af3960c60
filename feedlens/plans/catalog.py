"""The standard runs of every report, job and check over one dataset folder.

Each function takes a Spark session and the folder holding ``feed_actions``,
``message_actions`` and ``experiment_arms`` (Parquet) and returns a DataFrame. The
parameters are those of the standard morning run over the eight-week log window
(2026-02-02 to 2026-03-29): the report runs at 2026-03-30 00:00 UTC, so "yesterday"
is 2026-03-29 and the report week is 2026-03-23 to 2026-03-29.

Jobs that write (ingestion, the summary table, report and alert tables) keep their
tables below the session's warehouse folder, in a sub-folder named after the dataset,
and their stream checkpoints and lineage cuts below ``spark.checkpoint.dir``. No two runs of
different names write to the same table, so they can go on at the same time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedlens import schemas
from feedlens.operators import activity, anomaly, audience, calendar, checks, cohorts, experiments, quality, rolling, sensitivity, summary
from feedlens.plans import jobs, reports
from feedlens.session import new_folder, output_location, stream_checkpoint_location
from feedlens.sources.arrivals import arrival_periods, by_arrival_day
from feedlens.sources.tables import load_tables

AS_OF = "2026-03-30"
YESTERDAY = "2026-03-29"
WEEK_START, WEEK_END = "2026-03-23", "2026-03-29"
INTRADAY_AS_OF = "2026-03-29T18:00:00"
ALERT_AS_OF = "2026-03-26T20:15:00"
OUTAGE_AS_OF = "2026-03-24T13:32:00"
DROP_DAYS = ("2026-03-19", "2026-03-20")
CAMPAIGN_DAY = "2026-03-09"
REPAIR_CUTOFF = "2026-03-26T00:00:00"
AB_EXPERIMENT, AA_EXPERIMENT, LINEARIZED_EXPERIMENT = 9102, 9101, 9103
SEED = 1


def _tables(spark: SparkSession, root: str):
    t = load_tables(spark, root)
    return t.feed, t.messages, t.arms


# ---------------------------------------------------------------- audience

def feed_kpis(spark, root):
    f, _, _ = _tables(spark, root)
    return audience.feed_kpis(f, AS_OF)


def daily_feed_kpis(spark, root):
    f, _, _ = _tables(spark, root)
    return audience.daily_feed_kpis(f, WEEK_START, WEEK_END)


def active_users(spark, root):
    f, _, _ = _tables(spark, root)
    return audience.active_users(f, "week", ["source"])


def active_users_by_os(spark, root):
    f, _, _ = _tables(spark, root)
    return audience.active_users(f, "day", ["os"])


def active_users_by_country(spark, root):
    f, _, _ = _tables(spark, root)
    return audience.active_users(f, "day", ["country"])


def intraday_kpis(spark, root):
    f, _, _ = _tables(spark, root)
    return audience.intraday_kpis(f, INTRADAY_AS_OF)


def service_dau(spark, root):
    f, m, _ = _tables(spark, root)
    return audience.service_dau(f, m, WEEK_START, WEEK_END)


def audience_overlap(spark, root):
    f, m, _ = _tables(spark, root)
    return audience.audience_overlap(f, m, WEEK_START, WEEK_END)


def feed_only_users(spark, root):
    f, m, _ = _tables(spark, root)
    return audience.feed_only_users(f, m, WEEK_START, WEEK_END)


def user_growth(spark, root):
    f, m, _ = _tables(spark, root)
    return audience.user_growth(f, m, AS_OF)


def post_growth(spark, root):
    f, _, _ = _tables(spark, root)
    return audience.post_growth(f, AS_OF)


def content_metrics(spark, root):
    f, _, _ = _tables(spark, root)
    return audience.content_metrics(f, WEEK_START, WEEK_END)


def new_posts(spark, root):
    f, _, _ = _tables(spark, root)
    return audience.new_posts(f, WEEK_START, WEEK_END, lookback_days=1)


def actions_per_user(spark, root):
    f, m, _ = _tables(spark, root)
    return audience.actions_per_user(f, m, WEEK_START, WEEK_END)


def daily_digest(spark, root):
    f, m, _ = _tables(spark, root)
    return reports.daily_digest(f, m, AS_OF)


# ---------------------------------------------------------------- cohorts

def first_seen(spark, root):
    f, _, _ = _tables(spark, root)
    return activity.first_seen(f)


def day_n_retention(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.day_n_retention(f, 10)


def week_n_retention(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.week_n_retention(f, 1)


def retention_matrix(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.retention_matrix(f)


def weekly_retention_matrix(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.retention_matrix(f, grain="week")


def cohort_quality_report(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.cohort_quality_report(f, AS_OF)


def next_day_retention_by_source(spark, root):
    f, m, _ = _tables(spark, root)
    return cohorts.next_day_retention_by_source(f, m, WEEK_START, WEEK_END)


def next_day_retention(spark, root):
    f, m, _ = _tables(spark, root)
    return cohorts.next_day_retention(f, m, WEEK_START, WEEK_END)


def cohort_activity(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.cohort_activity(f, CAMPAIGN_DAY)


def weekly_lifecycle(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.weekly_lifecycle(f, AS_OF)


def weekly_lifecycle_resurrected(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.weekly_lifecycle(f, AS_OF, split_resurrected=True)


def weekly_lifecycle_approx(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.weekly_lifecycle_approx(f, AS_OF)


def stickiness_by_source(spark, root):
    f, m, _ = _tables(spark, root)
    return cohorts.stickiness_by_source(f, m, WEEK_START, WEEK_END)


def stickiness(spark, root):
    f, m, _ = _tables(spark, root)
    return cohorts.stickiness(f, m, WEEK_START, WEEK_END)


def audience_drop(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.audience_drop(f, *DROP_DAYS)


def top_audience_drops(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.top_audience_drops(f, *DROP_DAYS, k=10)


def drop_investigation(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.drop_investigation(f, *DROP_DAYS)


def explain_drop(spark, root):
    f, _, _ = _tables(spark, root)
    return cohorts.explain_drop(f, *DROP_DAYS)


def rolling_audience(spark, root):
    f, m, _ = _tables(spark, root)
    path = output_location(spark, root, "audience_sketches")
    for first, last in arrival_periods(f, m, daily_from=WEEK_END):
        jobs.update_audience_sketches(f, m, path, first, last)
    return rolling.rolling_audience(jobs.read_audience_sketches(spark, path))


def stickiness_envelope(spark, root):
    f, m, _ = _tables(spark, root)
    return cohorts.stickiness_envelope(f, m, WEEK_START, WEEK_END)


def segment_envelope(spark, root):
    f, m, _ = _tables(spark, root)
    values = cohorts.next_day_retention_by_source(f, m, WEEK_START, WEEK_END)
    return cohorts.segment_envelope(values, ["day"], {"feed": "feed_retention", "message": "message_retention"})


# ---------------------------------------------------------------- daily summary

def user_feed_facts(spark, root):
    f, _, _ = _tables(spark, root)
    return summary.user_feed_facts(f, YESTERDAY).drop("event_date")


def user_message_facts(spark, root):
    _, m, _ = _tables(spark, root)
    return summary.user_message_facts(m, YESTERDAY).drop("event_date")


def user_profiles(spark, root):
    f, m, _ = _tables(spark, root)
    return summary.user_profiles(f, m)


def user_daily_facts(spark, root):
    f, m, _ = _tables(spark, root)
    return summary.user_daily_facts(f, m, YESTERDAY).drop("event_date")


def dimension_rollup(spark, root):
    f, m, _ = _tables(spark, root)
    return summary.daily_summary(f, m, YESTERDAY)


def daily_summary_job(spark, root):
    f, m, _ = _tables(spark, root)
    return jobs.daily_summary_job(f, m, YESTERDAY, output_location(spark, root, "daily_summary"),
                                  _profiles(spark, root, "daily_summary_"))


def write_daily_summary(spark, root):
    f, m, _ = _tables(spark, root)
    path = output_location(spark, root, "written_daily_summary")
    jobs.write_daily_summary(summary.daily_summary(f, m, YESTERDAY), path)
    return jobs.read_daily_summary(spark, path, YESTERDAY, YESTERDAY)


def export_daily_summary_csv(spark, root):
    f, m, _ = _tables(spark, root)
    return jobs.export_daily_summary_csv(f, m, YESTERDAY, output_location(spark, root, "exported_daily_summary"),
                                         output_location(spark, root, f"daily_summary_csv/{YESTERDAY}"))


def _landed(spark, root):
    """Both logs in partitions by day of arrival, as a landing area has them, in folders of this run."""
    f, m, _ = _tables(spark, root)
    return by_arrival_day(f, new_folder(spark, "landed-feed")), by_arrival_day(m, new_folder(spark, "landed-messages"))


def update_user_days(spark, root):
    f, m, _ = _tables(spark, root)
    path = output_location(spark, root, "user_days")
    periods = arrival_periods(f, m)
    f, m = _landed(spark, root)
    for day, _ in periods:
        jobs.update_user_days(f, m, path, day)
    return jobs.read_user_days(spark, path)


def update_activity_calendar(spark, root):
    return calendar.active_dates(_calendar(spark, root))


def _calendar(spark, root):
    f, m, _ = _tables(spark, root)
    path = output_location(spark, root, "activity_calendar")
    for first, last in arrival_periods(f, m, daily_from=WEEK_END):
        jobs.update_activity_calendar(f, m, path, first, last)
    return jobs.read_activity_calendar(spark, path)


def update_user_profiles(spark, root):
    return _profiles(spark, root).select("user_id", "nulls_first.*")


def _profiles(spark, root, tag=""):
    f, m, _ = _tables(spark, root)
    path = output_location(spark, root, f"{tag}user_profiles")
    for first, last in arrival_periods(f, m, daily_from=WEEK_END):
        jobs.update_user_profiles(f, m, path, first, last)
    return jobs.read_user_profiles(spark, path)


def update_post_index(spark, root):
    f, _, _ = _tables(spark, root)
    path = output_location(spark, root, "post_index")
    for first, last in arrival_periods(f, daily_from=WEEK_END):
        jobs.update_post_index(f, path, first, last)
    return jobs.read_post_index(spark, path)


def feed_report_job(spark, root):
    f, _, _ = _tables(spark, root)
    return jobs.feed_report_job(f, AS_OF, output_location(spark, root, "feed_report"))


# ---------------------------------------------------------------- ingestion and quality

def ingest_feed_actions(spark, root):
    f, _, _ = _tables(spark, root)
    return jobs.ingest_feed_actions(f, output_location(spark, root, "feed_ingest"))


def ingest_message_actions(spark, root):
    _, m, _ = _tables(spark, root)
    return jobs.ingest_message_actions(m, output_location(spark, root, "message_ingest"))


def ingest_quality_report(spark, root):
    f, _, _ = _tables(spark, root)
    return quality.ingest_quality_report(f)


def profile_conflicts(spark, root):
    f, m, _ = _tables(spark, root)
    return quality.profile_conflicts(f, m)


def late_arrival_repair(spark, root):
    f, m, _ = _tables(spark, root)
    return jobs.late_arrival_repair(f, m, REPAIR_CUTOFF, output_location(spark, root, "bucket_history"))


# ---------------------------------------------------------------- experiments

def _units(spark, root, experiment_id):
    f, _, arms = _tables(spark, root)
    design = experiments.experiment_design(arms, experiment_id)
    return design, experiments.experiment_units(f, design)


def user_ctr(spark, root):
    _, units = _units(spark, root, AB_EXPERIMENT)
    return units


def group_summary(spark, root):
    _, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.group_summary(units)


def student_t_test(spark, root):
    d, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.student_t_test(units, d.group_of("control", "a"), d.group_of("treatment", "b"))


def welch_t_test(spark, root):
    d, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.welch_t_test(units, d.group_of("control", "a"), d.group_of("treatment", "b"))


def mann_whitney_u(spark, root):
    d, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.mann_whitney_u(units, d.group_of("control", "a"), d.group_of("treatment", "b"))


def smoothed_ctr(spark, root):
    _, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.smoothed_ctr(units, 5.0)


def poisson_bootstrap(spark, root):
    d, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.poisson_bootstrap(units, 2000, SEED, [d.group_of("control"), d.group_of("treatment")])


def bootstrap_difference(spark, root):
    d, units = _units(spark, root, AB_EXPERIMENT)
    c, t = d.group_of("control"), d.group_of("treatment")
    return experiments.bootstrap_difference(experiments.poisson_bootstrap(units, 2000, SEED, [c, t]), c, t)


def hash_bucket(spark, root):
    d, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.user_buckets(units, d.bucket_salt, 50)


def bucketed_ctr(spark, root):
    d, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.bucketed_ctr(units, d.bucket_salt, 50)


def linearized_likes(spark, root):
    d, units = _units(spark, root, LINEARIZED_EXPERIMENT)
    return experiments.linearized_likes(units, d.group_of("control"), d.group_of("treatment"))


def _aa(spark, root):
    d, units = _units(spark, root, AA_EXPERIMENT)
    a, b = d.group_of("a", "control"), d.group_of("b", "treatment")
    return d, units, a, b


def aa_test(spark, root):
    _, units, a, b = _aa(spark, root)
    return experiments.aa_test(units, a, b, iterations=10000, seed=SEED)


def rejection_rate(spark, root):
    _, units, a, b = _aa(spark, root)
    return experiments.rejection_rate(experiments.aa_test(units, a, b, iterations=10000, seed=SEED), 0.05)


def aa_same_group(spark, root):
    _, units, a, _ = _aa(spark, root)
    return experiments.aa_same_group(units, a, iterations=10000, seed=SEED)


def aa_uniform_control(spark, root):
    _, units, a, _ = _aa(spark, root)
    return experiments.aa_uniform_control(units, a, 8500, iterations=10000, seed=SEED)


def extreme_resamples(spark, root):
    _, units, a, b = _aa(spark, root)
    samples = experiments.aa_samples(units, a, b, iterations=10000, seed=SEED)
    tests = experiments.aa_test(units, a, b, samples=samples)
    return experiments.extreme_resamples(tests, samples, 0.001)


def test_sensitivity(spark, root):
    """How often each way of testing CTR finds lifts of 0, 10% and 20% in resampled A/A groups."""
    _, units, a, b = _aa(spark, root)
    return sensitivity.test_sensitivity(units, a, b, (0.0, 0.1, 0.2), iterations=10000, seed=SEED)


def metric_histogram(spark, root):
    _, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.metric_histogram(units, "ctr", 50)


def experiment_report(spark, root):
    d, units = _units(spark, root, AB_EXPERIMENT)
    return experiments.experiment_report(units, d.group_of("control"), d.group_of("treatment"), d.bucket_salt)


def history_adjusted_test(spark, root):
    f, _, arms = _tables(spark, root)
    return experiments.history_adjusted_test(f, arms)


def split_check(spark, root):
    f, _, arms = _tables(spark, root)
    return experiments.split_check(f, arms)


def experiment_catalog_report(spark, root):
    f, _, arms = _tables(spark, root)
    return experiments.experiment_catalog_report(f, arms)


# ---------------------------------------------------------------- anomaly detection

def bucket_metrics(spark, root):
    f, m, _ = _tables(spark, root)
    return anomaly.bucket_metrics(f, m, ALERT_AS_OF)


def outage_bucket_metrics(spark, root):
    f, m, _ = _tables(spark, root)
    return anomaly.bucket_metrics(f, m, ALERT_AS_OF, fill_gaps=True)


def metric_series(spark, root):
    return anomaly.metric_series(bucket_metrics(spark, root))


def _band(fn):
    def run(spark, root):
        return fn(metric_series(spark, root))
    run.__doc__ = fn.__doc__
    return run


seasonal_iqr_band = _band(anomaly.seasonal_iqr_band)
seasonal_sigma_band = _band(anomaly.seasonal_sigma_band)
previous_day_iqr_band = _band(anomaly.previous_day_iqr_band)
previous_day_sigma_band = _band(anomaly.previous_day_sigma_band)
trailing_iqr_band = _band(anomaly.trailing_iqr_band)
trailing_sigma_band = _band(anomaly.trailing_sigma_band)


def ensemble_band(spark, root):
    return anomaly.ensemble_band(metric_series(spark, root), up=0.6, low=1.5)


def detect_anomalies(spark, root):
    return anomaly.detect_anomalies(ensemble_band(spark, root))


def anomaly_alerts(spark, root):
    return anomaly.anomaly_alerts(detect_anomalies(spark, root))


def update_bucket_history(spark, root, tag=""):
    f, m, _ = _tables(spark, root)
    path = output_location(spark, root, f"{tag}bucket_metrics")
    for first, last in arrival_periods(f, m, daily_from=WEEK_END):
        jobs.update_bucket_history(f, m, path, first, last)
    return jobs.read_bucket_history(spark, path)


def anomaly_alert_job(spark, root):
    f, m, _ = _tables(spark, root)
    return jobs.anomaly_alert_job(f, m, ALERT_AS_OF, output_location(spark, root, "alerts"),
                                  history=update_bucket_history(spark, root, "alerts_"))


def outage_alert_job(spark, root):
    f, m, _ = _tables(spark, root)
    return jobs.outage_alert_job(f, m, OUTAGE_AS_OF, output_location(spark, root, "outage_alerts"))


def alert_backtest(spark, root):
    f, m, _ = _tables(spark, root)
    return checks.alert_backtest(anomaly.metric_series(anomaly.history_bucket_metrics(f, m)))


# ---------------------------------------------------------------- streaming

def _log_streams(spark, root):
    """Both raw logs as streams over their Parquet files as they stand: one file or a folder of them each."""
    root = root.rstrip("/")
    # A stream takes a single file only where its address is a pattern.
    return (spark.readStream.schema(schemas.FEED_ACTIONS).parquet(f"{root}/feed_actions.[p]arquet"),
            spark.readStream.schema(schemas.MESSAGE_ACTIONS).parquet(f"{root}/message_actions.[p]arquet"))


# The stream runs take the two log streams (by default the raw files as they stand) and
# a ``tag`` that keeps the tables and checkpoints of different runs apart.

def stream_bucket_metrics(spark, root, streams=None, tag=""):
    from feedlens.streaming.buckets import run_to_table, stream_bucket_metrics as build

    feed, msgs = streams if streams is not None else _log_streams(spark, root)
    out = output_location(spark, root, f"{tag}stream_buckets")
    run_to_table(build(feed, msgs), out, stream_checkpoint_location(spark, root, f"{tag}stream_buckets"))
    return spark.read.schema(schemas.BUCKET_METRICS).parquet(out)


def stream_daily_summary(spark, root, streams=None, tag=""):
    from feedlens.streaming.summary import stream_daily_summary as run

    feed, msgs = streams if streams is not None else _log_streams(spark, root)
    f, m, _ = _tables(spark, root)
    table = output_location(spark, root, f"{tag}stream_daily_summary")
    run(feed, msgs, f, m, table, stream_checkpoint_location(spark, root, f"{tag}stream_daily_summary"))
    return jobs.read_daily_summary(spark, table)


def stream_anomaly_alerts(spark, root, streams=None, tag=""):
    from feedlens.streaming.alerts import read_alerts, stream_anomaly_alerts as run

    tag = f"{tag}alerts_"
    stream_bucket_metrics(spark, root, streams, tag)
    bucket_stream = (spark.readStream.schema(schemas.BUCKET_METRICS)
                     .parquet(output_location(spark, root, f"{tag}stream_buckets")))
    alerts = output_location(spark, root, f"{tag}stream_alerts")
    run(bucket_stream, output_location(spark, root, f"{tag}stream_bucket_history"), alerts,
        stream_checkpoint_location(spark, root, f"{tag}stream_alerts"))
    return read_alerts(spark, alerts)


def stream_bucket_metrics_replay(spark, root, tag=""):
    from feedlens.streaming.replay import replay_bucket_metrics

    return replay_bucket_metrics(*_landed(spark, root), output_location(spark, root, f"{tag}replayed_buckets"),
                                 stream_checkpoint_location(spark, root, f"{tag}replayed_buckets"))


def stream_late_data(spark, root):
    from feedlens.streaming.late import late_data_report

    f, m, _ = _tables(spark, root)
    return late_data_report(stream_bucket_metrics_replay(spark, root, "late_data_"), anomaly.history_bucket_metrics(f, m))
