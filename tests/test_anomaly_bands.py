"""The six anomaly bands, their blend and the alert flags against an independent pandas model.

Series are hourly (24 rows a day) over four days, one complete and one with gaps both in
the history and in the evaluation day, so the shift by timestamp, the incomplete rolling
samples and the NULL-skipping smoothing are all exercised.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from feedlens.operators import anomaly

A, UP, LOW, BUCKET_MINUTES, PER_DAY = 3.0, 0.6, 1.5, 60, 24
START = dt.datetime(2026, 3, 1)


def make_series() -> pd.DataFrame:
    """Two hourly view series made up for this test: a daily wave with noise, one spike, and gaps."""
    rng = np.random.default_rng(11)
    rows = []
    for os_name, gaps in (("iOS", set()), ("Android", {5, 30, 31, 50, 70, 71, 88})):
        for i in range(4 * PER_DAY):
            if i in gaps:
                continue
            base = 100 + 40 * math.sin(2 * math.pi * (i % PER_DAY) / PER_DAY)
            value = float(round(base + rng.normal(0, 6), 3))
            if os_name == "iOS" and i == 4 * PER_DAY - 1:
                value = 400.0
            rows.append(("views", os_name, START + dt.timedelta(hours=i), value))
    return pd.DataFrame(rows, columns=["metric", "os", "ts", "value"])


def _band(kind, sample):
    if kind == "iqr":
        q25, q75 = sample.quantile(0.25), sample.quantile(0.75)
        return q25 - A * (q75 - q25), q75 + A * (q75 - q25)
    return sample.mean() - A * sample.std(), sample.mean() + A * sample.std()


def model_bands(s: pd.DataFrame) -> pd.DataFrame:
    s = s.sort_values("ts").reset_index(drop=True)
    hist, ev = s.iloc[:-PER_DAY], s.iloc[-PER_DAY:].copy()
    hm = s["ts"].dt.strftime("%H:%M")
    out = {}
    for kind in ("iqr", "sigma"):
        # seasonal: history rows at the same time of day, then a centred 7-row mean
        lo, hi = [], []
        for _, r in ev.iterrows():
            sample = hist["value"][hm.iloc[:-PER_DAY] == r["ts"].strftime("%H:%M")]
            low, high = _band(kind, sample) if len(sample) else (np.nan, np.nan)
            lo.append(low)
            hi.append(high)
        out[f"seasonal_{kind}"] = (pd.Series(lo).rolling(7, center=True, min_periods=1).mean().values,
                                   pd.Series(hi).rolling(7, center=True, min_periods=1).mean().values)
        # previous day: centred five rows, moved forward one day by timestamp
        roll = s["value"].rolling(5, center=True)
        if kind == "iqr":
            q25, q75 = roll.quantile(0.25), roll.quantile(0.75)
            raw_lo, raw_hi = q25 - A * (q75 - q25), q75 + A * (q75 - q25)
        else:
            raw_lo, raw_hi = roll.mean() - A * roll.std(), roll.mean() + A * roll.std()
        by_ts_lo = dict(zip(s["ts"], raw_lo))
        by_ts_hi = dict(zip(s["ts"], raw_hi))
        day = dt.timedelta(days=1)
        lo = pd.Series([by_ts_lo.get(t - day, np.nan) for t in ev["ts"]])
        hi = pd.Series([by_ts_hi.get(t - day, np.nan) for t in ev["ts"]])
        out[f"previous_day_{kind}"] = (lo.rolling(5, center=True, min_periods=1).mean().values,
                                       hi.rolling(5, center=True, min_periods=1).mean().values)
        # trailing: the five rows before, no smoothing
        roll = s["value"].rolling(5, closed="left")
        if kind == "iqr":
            q25, q75 = roll.quantile(0.25), roll.quantile(0.75)
            t_lo, t_hi = q25 - A * (q75 - q25), q75 + A * (q75 - q25)
        else:
            t_lo, t_hi = roll.mean() - A * roll.std(), roll.mean() + A * roll.std()
        out[f"trailing_{kind}"] = (t_lo.iloc[-PER_DAY:].values, t_hi.iloc[-PER_DAY:].values)
    res = ev[["metric", "os", "ts", "value"]].reset_index(drop=True)
    for name, (lo, hi) in out.items():
        res[f"lower_{name}"] = lo
        res[f"upper_{name}"] = hi
    return res


def blend(xs, strength, upper):
    if any(np.isnan(x) for x in xs):
        return np.nan
    scale = max(xs) if upper else min(xs)
    if scale == 0:
        return np.nan
    w = [math.exp((-strength if upper else strength) * x / scale) for x in xs]
    return sum(a * b for a, b in zip(w, xs)) / sum(w)


def _spark_series(spark, pdf):
    return spark.createDataFrame(pdf).selectExpr("metric", "os", "CAST(ts AS TIMESTAMP) AS ts", "value")


@pytest.fixture(scope="module")
def series(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield make_series()
    spark.conf.set("spark.sql.session.timeZone", prev)


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or math.isnan(b)
    return b is not None and not math.isnan(b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_six_bands_match_model(spark, series):
    want = pd.concat([model_bands(g) for _, g in series.groupby("os")])
    got = anomaly.bands(_spark_series(spark, series), list(anomaly.BAND_SAMPLES), A, BUCKET_MINUTES).toPandas()
    got["ts"] = pd.to_datetime(got["ts"]).dt.tz_localize(None)
    merged = want.merge(got, on=["metric", "os", "ts"], suffixes=("_want", "_got"))
    assert len(merged) == len(want) == len(got) == 2 * PER_DAY
    for name in anomaly.BAND_SAMPLES:
        for side in ("lower", "upper"):
            for w, g in zip(merged[f"{side}_{name}_want"], merged[f"{side}_{name}_got"]):
                assert _close(w, g), (name, side, w, g)


def test_blend_and_flags_match_model(spark, series):
    want = pd.concat([model_bands(g) for _, g in series.groupby("os")])
    names = list(anomaly.BAND_SAMPLES)
    want["lower"] = [blend([r[f"lower_{n}"] for n in names], LOW, False) for _, r in want.iterrows()]
    want["upper"] = [blend([r[f"upper_{n}"] for n in names], UP, True) for _, r in want.iterrows()]
    bands = anomaly.ensemble_band(_spark_series(spark, series), A, UP, LOW, BUCKET_MINUTES)
    got = bands.toPandas()
    got["ts"] = pd.to_datetime(got["ts"]).dt.tz_localize(None)
    merged = want.merge(got, on=["metric", "os", "ts"], suffixes=("_want", "_got"))
    for side in ("lower", "upper"):
        for w, g in zip(merged[f"{side}_want"], merged[f"{side}_got"]):
            assert _close(w, g), (side, w, g)
    flags = {r.os: r for r in anomaly.detect_anomalies(bands).collect()}
    assert set(flags) == {"iOS", "Android"}
    last = want.sort_values("ts").groupby("os").tail(1).set_index("os")
    for os_name, r in flags.items():
        m = last.loc[os_name]
        expected = bool((m["value"] < m["lower"]) or (m["value"] > m["upper"]))
        assert r.is_anomaly == expected
    assert flags["iOS"].is_anomaly
    alerts = anomaly.anomaly_alerts(anomaly.detect_anomalies(bands)).collect()
    assert [a.os for a in alerts] == ["iOS"]
    a = alerts[0]
    assert a.deviation == pytest.approx(min(abs(1 - a.value / a.lower), abs(1 - a.value / a.upper)))
    assert "views" in a.message and "iOS" in a.message


def test_missing_band_never_alerts(spark):
    """A series too short for any history has no band; its latest row is not flagged."""
    pdf = pd.DataFrame([("views", "iOS", START + dt.timedelta(hours=i), float(i)) for i in range(6)],
                       columns=["metric", "os", "ts", "value"])
    flags = anomaly.detect_anomalies(anomaly.ensemble_band(_spark_series(spark, pdf), bucket_minutes=60)).collect()
    assert len(flags) == 1 and flags[0].upper is None and flags[0].is_anomaly is False
