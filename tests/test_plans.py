"""Physical plans have the intended shape: no Python, no needless shuffles."""

import re

from tickflow import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_is_one_narrow_stage(spark, tables_dir):
    plan = plan_text(jobs.enrich_topic(spark, tables_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, tables_dir):
    from tickflow.plans.dashboard import sell_price_counts

    plan = plan_text(sell_price_counts(jobs.serving_trades(spark, tables_dir)))
    assert "ReadSchema: struct<price:double,market_status:boolean>" in plan
    assert "EqualNullSafe(market_status,true)" in plan


def test_top_n_keeps_n_rows_per_task(spark, tables_dir):
    plan = plan_text(jobs.busiest_seconds(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


def test_no_python_in_panels(spark, tables_dir):
    for name in ("value_share_by_direction", "avg_value_histogram", "activity_by_direction", "trade_metrics"):
        assert "Python" not in plan_text(getattr(jobs, name)(spark, tables_dir)), name


def test_no_task_gets_all_trades_of_a_symbol(spark, tables_dir):
    plan = plan_text(jobs.price_after_trade(spark, tables_dir))
    assert not re.search(r"hashpartitioning\(symbol#\d+, \d+\)", plan)
    # trades once, then spans of time, then sums
    assert plan.count("Exchange hashpartitioning") == 3 and "second" not in "".join(re.findall(r"hashpartitioning\((.*?)\)", plan))


def test_differences_read_both_tables_once(spark, tables_dir):
    plan = plan_text(jobs.reprocess_cutover_diff(spark, tables_dir))
    assert plan.count("FileScan") == 2 and plan.count("Exchange") == 2 and "Join" not in plan
