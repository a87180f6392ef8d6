"""Results do not depend on ANSI mode, case sensitivity or the session time zone."""

import pytest

from compare import assert_same_rows
from tickflow import jobs

JOBS = [
    "enrich_topic",
    "trade_time_render_zone",
    "late_record_profile",
    "median_sell_price",
    "value_share_by_direction",
    "busiest_seconds",
    "avg_value_histogram",
    "trade_metrics",
    "index_preview",
    "trade_count_by_date",
]

SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.caseSensitive": "true",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="module")
def baseline(spark, tables_dir):
    return {name: getattr(jobs, name)(spark, tables_dir).collect() for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_same_result_under_other_settings(spark, tables_dir, baseline, name):
    old = {k: spark.conf.get(k) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        got = getattr(jobs, name)(spark, tables_dir).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert_same_rows(got, baseline[name], name)
