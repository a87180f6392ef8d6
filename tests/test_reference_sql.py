"""Jobs over the stored tables agree with independent DuckDB SQL."""

import os

import duckdb
import pytest

from compare import assert_same_rows
from tickflow import jobs
from tickflow.plans.reference_sql import reference_sql, reference_sql_names

TABLES = ("trade_index", "trade_topic", "feed_lines")


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, tables_dir, odd_dir, name, which):
    folder = tables_dir if which == "sf0.01" else odd_dir
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(folder, reference_sql(name)), f"{name}@{which}")
