"""Anomaly bands and alerts on 15-minute metric series.

A series is one metric for one os slice, ordered by bucket time. Everything is
expressed with windows partitioned by (metric, os), so all series are banded in one
plan and the work spreads over as many tasks as there are series.

For each series the *evaluation set* is its last day of rows (96 rows of 15 minutes)
and the *history* every earlier row. Six bands are built:

* seasonal -- the history rows with the same HH:mm (IQR and sigma), smoothed over 7 rows;
* previous day -- five rows centred on each row, moved one day forward by timestamp
  (IQR and sigma), smoothed over 5 rows;
* trailing -- the five rows just before each row (IQR and sigma), not smoothed.

Statistics are taken on the whole series, then cut to the evaluation set, then
smoothed, then blended: that order matters. Quantiles interpolate linearly (Spark's
exact ``percentile``); standard deviations are sample deviations. A band is missing
where its sample is incomplete, smoothing skips missing values, and a blend with one
missing input is missing and never alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    bucket_start,
    hour_minute,
    normalized_action,
    percent,
    to_date,
    to_utc_datetime,
    ts_lit,
)
from feedlens.operators.activity import counted_feed, sent_messages

METRICS = ["dau_feed", "views", "likes", "ctr", "dau_mess", "messages"]
BAND_COLUMNS = ["metric", "os", "ts", "value", "lower", "upper"]


# ---------------------------------------------------------------- metrics per bucket

def _bucket_aggregates(feed: DataFrame, messages: DataFrame, bucket_minutes: int, by: list[str]):
    bucket = bucket_start("ts", bucket_minutes).alias("ts")
    f = (counted_feed(feed, columns=by, needed={"ts": bucket, "action": normalized_action("action")}).groupBy(bucket, *by)
         .agg(F.count_distinct("user_id").alias("dau_feed"),
              F.count_if(F.col("action") == "view").cast("long").alias("views"),
              F.count_if(F.col("action") == "like").cast("long").alias("likes")))
    m = (sent_messages(messages, columns=by, needed={"ts": bucket}).groupBy(bucket, *by)
         .agg(F.count_distinct("user_id").alias("dau_mess"), F.count("*").alias("messages")))
    return f, m


def _join_buckets(f: DataFrame, m: DataFrame, by: list[str], fill_gaps: bool) -> DataFrame:
    cond = f.ts == m.ts
    for b in by:
        cond = cond & f[b].eqNullSafe(m[b])
    how = "full" if fill_gaps else "inner"
    j = f.join(m, cond, how)
    ts = F.coalesce(f.ts, m.ts) if fill_gaps else f.ts
    keys = [(F.coalesce(f[b], m[b]) if fill_gaps else f[b]).alias(b) for b in by]
    zero = F.lit(0).cast("long")
    pick = (lambda c: F.coalesce(c, zero)) if fill_gaps else (lambda c: c)
    return j.select(ts.alias("ts"), *keys, pick(f.dau_feed).alias("dau_feed"), pick(f.views).alias("views"),
                    pick(f.likes).alias("likes"), pick(m.dau_mess).alias("dau_mess"),
                    pick(m.messages).alias("messages"))


def bucket_metrics(feed: DataFrame, messages: DataFrame, as_of, bucket_minutes: int = 15,
                   history_days: int = 7, by: list[str] | None = None, fill_gaps: bool = False) -> DataFrame:
    """Per closed bucket and ``by`` slice: feed users, views, likes, CTR %, senders, messages.

    Rows count from midnight ``history_days`` before ``as_of``'s date up to the start of
    the bucket holding ``as_of`` (the open bucket is excluded). A bucket silent in either
    log is absent unless ``fill_gaps``: then every bucket of the span is kept for every
    slice seen in it, with zero counts where a log is silent (CTR stays NULL without
    views), so that an outage of one or both services is still checked.
    """
    by = list(by if by is not None else ["os"])
    lo, hi = _closed_period(as_of, bucket_minutes, history_days)
    window = (F.col("ts") >= ts_lit(lo)) & (F.col("ts") < ts_lit(hi))
    f, m = _bucket_aggregates(feed.where(window), messages.where(window), bucket_minutes, by)
    return _closed_buckets(_join_buckets(f, m, by, fill_gaps), lo, hi, bucket_minutes, by, fill_gaps)


def stored_bucket_metrics(history: DataFrame, as_of, bucket_minutes: int = 15, history_days: int = 7,
                          fill_gaps: bool = False) -> DataFrame:
    """The rows of :func:`bucket_metrics` per os, from stored totals of all buckets instead of the logs."""
    lo, hi = _closed_period(as_of, bucket_minutes, history_days)
    buckets = history.where((F.col("ts") >= ts_lit(lo)) & (F.col("ts") < ts_lit(hi)))
    if not fill_gaps:
        buckets = buckets.where((F.col("dau_feed") > 0) & (F.col("dau_mess") > 0))
    return _closed_buckets(buckets, lo, hi, bucket_minutes, ["os"], fill_gaps)


def _closed_period(as_of, bucket_minutes: int, history_days: int) -> tuple[dt.date, dt.datetime]:
    moment = to_utc_datetime(as_of)
    step = bucket_minutes * 60
    since_midnight = moment.hour * 3600 + moment.minute * 60 + moment.second
    return to_date(moment) - dt.timedelta(days=history_days), dt.datetime.combine(
        to_date(moment), dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(seconds=since_midnight - since_midnight % step)


def _closed_buckets(buckets: DataFrame, lo, hi, bucket_minutes: int, by: list[str], fill_gaps: bool) -> DataFrame:
    if fill_gaps:
        buckets = _fill_time_spine(buckets, lo, hi, bucket_minutes, by)
    return buckets.select("ts", hour_minute("ts").alias("hm"), *by, "dau_feed", "views", "likes",
                          percent("likes", "views").alias("ctr"), "dau_mess", "messages")


def _fill_time_spine(buckets: DataFrame, lo, hi, bucket_minutes: int, by: list[str]) -> DataFrame:
    """Every bucket start in ``[lo, hi)`` for every slice present, counts zero where absent.

    The spine is each slice's row exploded into its bucket starts (a day holds 96 of 15
    minutes), so its size is slices x buckets, independent of the data volume.
    """
    zero = F.lit(0).cast("long")
    slices = buckets.select(*by).distinct()
    step = F.expr(f"INTERVAL {int(bucket_minutes)} MINUTES")
    last = ts_lit(hi) - step
    spine = slices.select(*by, F.explode(F.sequence(ts_lit(lo), last, step)).alias("ts")).alias("spine")
    cond = F.col("spine.ts") == F.col("got.ts")
    for b in by:
        cond = cond & F.col(f"spine.{b}").eqNullSafe(F.col(f"got.{b}"))
    counts = ["dau_feed", "views", "likes", "dau_mess", "messages"]
    return (spine.join(buckets.alias("got"), cond, "left")
            .select(F.col("spine.ts").alias("ts"), *[F.col(f"spine.{b}").alias(b) for b in by],
                    *[F.coalesce(F.col(f"got.{c}"), zero).alias(c) for c in counts]))


def history_bucket_metrics(feed: DataFrame, messages: DataFrame, start=None, end=None,
                           bucket_minutes: int = 15, by: list[str] | None = None) -> DataFrame:
    """Bucket metrics of every bucket with rows in both logs, over event times in ``[start, end)``.

    Either bound may be left open. This is the batch view of history that streamed
    buckets are compared with and repaired from.
    """
    by = list(by if by is not None else ["os"])
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ts") >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col("ts") < ts_lit(end))
    f, m = _bucket_aggregates(feed.where(cond), messages.where(cond), bucket_minutes, by)
    j = _join_buckets(f, m, by, fill_gaps=False)
    return j.select("ts", *by, "dau_feed", "views", "likes", percent("likes", "views").alias("ctr"),
                    "dau_mess", "messages")


def metric_series(buckets: DataFrame, metrics: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """One long series per metric and slice: ``(metric, os, ts, value)`` with value as a double."""
    by = list(by if by is not None else ["os"])
    metrics = list(metrics or METRICS)
    wide = buckets.select("ts", *by, *[F.col(c).cast("double").alias(c) for c in metrics])
    long = wide.unpivot(["ts", *by], metrics, "metric", "value")
    return long.select("metric", *by, "ts", "value")


# ---------------------------------------------------------------- bands

MICROS_PER_DAY = 86_400 * 1_000_000

# The six bands: how each takes its sample, and the half-width of its smoothing window.
BAND_SAMPLES = {
    "seasonal_iqr": ("seasonal", "iqr", 3),
    "seasonal_sigma": ("seasonal", "sigma", 3),
    "previous_day_iqr": ("previous_day", "iqr", 2),
    "previous_day_sigma": ("previous_day", "sigma", 2),
    "trailing_iqr": ("trailing", "iqr", None),
    "trailing_sigma": ("trailing", "sigma", None),
}


def series_keys(series: DataFrame) -> list[str]:
    """The columns naming a series: every column but ``ts`` and ``value`` (by default metric and os)."""
    return [c for c in series.columns if c not in ("ts", "value")]


def _rows_per_day(bucket_minutes: int) -> int:
    return (24 * 60) // bucket_minutes


def _positioned(series: DataFrame, keys: list[str], rows_per_day: int) -> DataFrame:
    """Mark each series' last ``rows_per_day`` rows as the evaluation set; keep HH:mm for the seasonal slot."""
    w = Window.partitionBy(*keys)
    from_end = F.count("*").over(w) - F.row_number().over(w.orderBy("ts")) + 1
    return (series.withColumn("_evaluated", from_end <= rows_per_day)
            .withColumn("_hm", hour_minute("ts")))


def _bounds(kind: str, a: float, value: Column, w: Window) -> tuple[Column, Column]:
    """Lower and upper bound of ``value`` over the window ``w``: IQR or sigma band."""
    if kind == "iqr":
        q25, q75 = F.percentile(value, 0.25).over(w), F.percentile(value, 0.75).over(w)
        iqr = q75 - q25
        return q25 - F.lit(float(a)) * iqr, q75 + F.lit(float(a)) * iqr
    mean, sd = F.avg(value).over(w), F.stddev_samp(value).over(w)
    return mean - F.lit(float(a)) * sd, mean + F.lit(float(a)) * sd


def _raw_band(df: DataFrame, keys: list[str], name: str, a: float) -> DataFrame:
    """Add ``_lo_<name>`` and ``_hi_<name>``: the band of every row before any cut or smoothing.

    * seasonal -- all history rows (outside the evaluation set) of the series with the
      same HH:mm: one window partitioned by (series, slot), over history values only;
    * previous day -- five rows centred on the row exactly one day earlier: a rows frame
      of -2..2, then a range frame of exactly -1 day over the bucket time (no join, and
      correct when the series has gaps);
    * trailing -- the five rows before the row.

    Rolling samples need all five values, else the bounds are missing.
    """
    sample, kind, _ = BAND_SAMPLES[name]
    by_time = Window.partitionBy(*keys).orderBy("ts")
    v = F.col("value")
    if sample == "seasonal":
        lo, hi = _bounds(kind, a, F.when(~F.col("_evaluated"), v), Window.partitionBy(*keys, "_hm"))
        return df.withColumn(f"_lo_{name}", lo).withColumn(f"_hi_{name}", hi)
    frame = by_time.rowsBetween(-2, 2) if sample == "previous_day" else by_time.rowsBetween(-5, -1)
    full = F.count(v).over(frame) == 5
    lo, hi = _bounds(kind, a, v, frame)
    df = df.withColumn(f"_lo_{name}", F.when(full, lo)).withColumn(f"_hi_{name}", F.when(full, hi))
    if sample == "previous_day":
        day_before = (Window.partitionBy(*keys).orderBy(F.unix_micros("ts"))
                      .rangeBetween(-MICROS_PER_DAY, -MICROS_PER_DAY))
        df = (df.withColumn(f"_lo_{name}", F.first(f"_lo_{name}").over(day_before))
              .withColumn(f"_hi_{name}", F.first(f"_hi_{name}").over(day_before)))
    return df


def _smoothed(df: DataFrame, keys: list[str], name: str) -> tuple[Column, Column]:
    """Centred mean of a band's bounds within the evaluation set, skipping missing values."""
    half = BAND_SAMPLES[name][2]
    lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
    if half is None:
        return lo, hi
    w = Window.partitionBy(*keys).orderBy("ts").rowsBetween(-half, half)
    return F.avg(lo).over(w), F.avg(hi).over(w)


def bands(series: DataFrame, names: list[str], a: float = 3.0, bucket_minutes: int = 15) -> DataFrame:
    """The named bands of every evaluation row side by side: ``lower_<band>``, ``upper_<band>``.

    Statistics are taken on the whole series, then cut to the evaluation set, then
    smoothed. Every step is a window over the series (partitioned by its keys), so all
    series are banded in one linear plan that shuffles the series once more only for
    the seasonal slots.
    """
    keys = series_keys(series)
    df = _positioned(series, keys, _rows_per_day(bucket_minutes))
    for name in names:
        df = _raw_band(df, keys, name, a)
    df = df.where(F.col("_evaluated"))
    out = []
    for name in names:
        lo, hi = _smoothed(df, keys, name)
        out += [lo.alias(f"lower_{name}"), hi.alias(f"upper_{name}")]
    return df.select(*keys, "ts", "value", *out)


def _single(series: DataFrame, name: str, a: float, bucket_minutes: int) -> DataFrame:
    keys = series_keys(series)
    return bands(series, [name], a, bucket_minutes).select(
        *keys, "ts", "value", F.col(f"lower_{name}").alias("lower"), F.col(f"upper_{name}").alias("upper"))


def seasonal_iqr_band(series: DataFrame, a: float = 3.0, bucket_minutes: int = 15) -> DataFrame:
    """IQR band of each evaluation row from the history rows at the same time of day."""
    return _single(series, "seasonal_iqr", a, bucket_minutes)


def seasonal_sigma_band(series: DataFrame, a: float = 3.0, bucket_minutes: int = 15) -> DataFrame:
    """Sigma band of each evaluation row from the history rows at the same time of day."""
    return _single(series, "seasonal_sigma", a, bucket_minutes)


def previous_day_iqr_band(series: DataFrame, a: float = 3.0, bucket_minutes: int = 15) -> DataFrame:
    """IQR band from five rows centred on the same time one day earlier."""
    return _single(series, "previous_day_iqr", a, bucket_minutes)


def previous_day_sigma_band(series: DataFrame, a: float = 3.0, bucket_minutes: int = 15) -> DataFrame:
    """Sigma band from five rows centred on the same time one day earlier."""
    return _single(series, "previous_day_sigma", a, bucket_minutes)


def trailing_iqr_band(series: DataFrame, a: float = 3.0, bucket_minutes: int = 15) -> DataFrame:
    """IQR band from the five rows just before each row."""
    return _single(series, "trailing_iqr", a, bucket_minutes)


def trailing_sigma_band(series: DataFrame, a: float = 3.0, bucket_minutes: int = 15) -> DataFrame:
    """Sigma band from the five rows just before each row."""
    return _single(series, "trailing_sigma", a, bucket_minutes)


def blend(bounds: list[Column], strength: float | Column, upper: bool) -> Column:
    """``sum(w * x) / sum(w)`` with ``w = exp(-s * x / max)`` (upper) or ``exp(s * x / min)`` (lower).

    The largest exponent is subtracted before ``exp`` so no weight overflows; the weights'
    ratios are unchanged. A divisor within 1e-9 of zero or any missing bound gives NULL.
    """
    scale = F.greatest(*bounds) if upper else F.least(*bounds)
    sign = -1.0 if upper else 1.0
    exps = [F.try_divide(F.lit(sign) * F.lit(strength) * b, scale) for b in bounds]
    top = F.greatest(*exps)
    weights = [F.exp(e - top) for e in exps]
    num = sum((w * b for w, b in zip(weights, bounds)), F.lit(0.0))
    den = sum(weights, F.lit(0.0))
    complete = None
    for b in bounds:
        term = b.isNotNull()
        complete = term if complete is None else complete & term
    complete = complete & scale.isNotNull() & (F.abs(scale) > 1e-9) & top.isNotNull()
    return F.when(complete, F.try_divide(num, den))


def all_bands(series: DataFrame, a: float = 3.0, bucket_minutes: int = 15) -> DataFrame:
    """The six bands of every evaluation row side by side: ``lower_<band>``, ``upper_<band>``."""
    return bands(series, list(BAND_SAMPLES), a, bucket_minutes)


def ensemble_band(series: DataFrame, a: float = 3.0, up: float = 1.0, low: float = 1.0,
                  bucket_minutes: int = 15) -> DataFrame:
    """Exponentially weighted blend of the six bands into one band per evaluation row.

    ``up`` below 1 widens the upper bound and above 1 narrows it; ``low`` likewise for the
    lower bound. The scheduled job uses ``up=0.6, low=1.5``.
    """
    return blended(all_bands(series, a, bucket_minutes), up, low)


def blended(wide: DataFrame, up: float = 1.0, low: float = 1.0) -> DataFrame:
    """The blend of the six bands that each row of ``wide`` has side by side."""
    keys = [c for c in wide.columns if c not in ("ts", "value") and not c.startswith(("lower_", "upper_"))]
    lowers = [F.col(f"lower_{n}") for n in BAND_SAMPLES]
    uppers = [F.col(f"upper_{n}") for n in BAND_SAMPLES]
    return wide.select(*keys, "ts", "value",
                       blend(lowers, low, upper=False).alias("lower"),
                       blend(uppers, up, upper=True).alias("upper"))


def outside(value: str, lower: Column | None = None, upper: Column | None = None) -> Column:
    """Whether ``value`` lies beyond a bound by more than rounding errors (1e-9 of the bound)."""
    below = F.lit(False) if lower is None else lower - F.col(value) > F.abs(lower) * 1e-9
    above = F.lit(False) if upper is None else F.col(value) - upper > F.abs(upper) * 1e-9
    return F.coalesce(below, F.lit(False)) | F.coalesce(above, F.lit(False))


def detect_anomalies(bands: DataFrame, latest_only: bool = True) -> DataFrame:
    """Flag rows whose value lies strictly outside the band; by default only each series' latest row."""
    keys = [c for c in bands.columns if c not in ("ts", "value", "lower", "upper")]
    flagged = bands.withColumn(
        "is_anomaly", F.coalesce((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")), F.lit(False)))
    if latest_only:
        last = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("ts")))
        flagged = flagged.withColumn("_last", last).where(F.col("_last") == 1).drop("_last")
    return flagged


def with_alert_text(flags: DataFrame) -> DataFrame:
    """Add the relative ``deviation`` from the nearer bound, ``min(|1 - x / lower|, |1 - x / upper|)``,
    and a readable ``message`` to flagged rows (both NULL on rows that are not anomalies)."""
    x = F.col("value")
    dev = F.least(F.abs(F.lit(1.0) - F.try_divide(x, F.col("lower"))),
                  F.abs(F.lit(1.0) - F.try_divide(x, F.col("upper"))))
    slice_name = F.coalesce(F.col("os"), F.lit("unknown"))
    msg = F.format_string("Metric %s in slice %s: current value %s, %.2f%% outside the allowed band [%s, %s]",
                          F.col("metric"), slice_name, F.format_number(x, 2), dev * 100,
                          F.format_number(F.col("lower"), 2), F.format_number(F.col("upper"), 2))
    flagged = F.col("is_anomaly")
    return flags.withColumn("deviation", F.when(flagged, dev)).withColumn("message", F.when(flagged, msg))


def anomaly_alerts(flags: DataFrame) -> DataFrame:
    """Alert rows for flagged series with a readable message and the relative deviation
    ``min(|1 - x / lower|, |1 - x / upper|)`` from the nearer bound."""
    keys = [c for c in flags.columns if c not in ("ts", "value", "lower", "upper", "is_anomaly")]
    return (with_alert_text(flags.where("is_anomaly"))
            .select(*keys, "ts", "value", "lower", "upper", "message", "deviation"))
