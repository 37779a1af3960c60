"""Stream runs over logs that are stored as folders of several files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.plans import catalog
from feedlens.sources.tables import load_tables
from tests.conftest import dataset


@pytest.fixture(scope="module")
def two_forms(spark, scratch):
    """The same logs with one file for each and as folders of four files."""
    files, folders = dataset("sf0.01"), f"{scratch}/as-folders"
    t = load_tables(spark, files)
    for name, log in (("feed_actions", t.feed), ("message_actions", t.messages), ("experiment_arms", t.arms)):
        log.repartition(4).write.parquet(f"{folders}/{name}.parquet")
    return files, folders


def _rows(df):
    return sorted(map(str, df.select([F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]).collect()))


def test_streamed_alert_checks_of_folders_equal_those_of_files(spark, two_forms):
    files, folders = (_rows(catalog.stream_anomaly_alerts(spark, root)) for root in two_forms)
    assert files and folders == files


def test_streamed_daily_summary_of_folders_equals_that_of_files(spark, two_forms):
    files, folders = (_rows(catalog.stream_daily_summary(spark, root)) for root in two_forms)
    assert files and folders == files
