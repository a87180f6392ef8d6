"""Messages with broken bytes, escaped keys and very long numbers; micro-batches of very many dates."""

import pytest
from pyspark.sql import functions as F

from tickflow.functions import payload_text
from tickflow.plans.enrichment import parse_trades
from tickflow.plans.sequences import trade_id_gaps
from tickflow.streaming.pipeline import of_same_dates

# bytes made up for the test, with the text that stands for them
BROKEN = {
    b"\xe2\x82a": "��a",
    b"\xe2\x82": "��",
    b"a\xff\xc0\xafb": "a���b",
    b"\xed\xa0\x80": "���",
    b"\xf0\x9f\x98\x80\xf0\x9f\x98": "😀���",
    b"\xf4\x90\x80\x80": "����",
    "gültig €".encode(): "gültig €",
    b"\x80" + b"x" * 100000 + b"\xe2\x82\xac\xe2" + "é".encode() * 20000: "�" + "x" * 100000 + "€�" + "é" * 20000,
    b"": "",
}


def test_each_broken_byte_is_replaced(spark):
    rows = spark.createDataFrame([(i, k) for i, k in enumerate([*BROKEN, None])], "id int, value binary")
    got = {r.id: r.text for r in rows.select("id", payload_text(F.col("value")).alias("text")).collect()}
    assert [got[i] for i in range(len(got))] == [*BROKEN.values(), None]


@pytest.mark.parametrize(
    "text, price, symbol",
    [
        (r'{"p": 1.50, "s": "A"}', "1.50", "A"),
        ('{"s":"A","p":-' + "12345" * 300 + "}", "-" + "12345" * 300, "A"),
        ('{"s":"A","p":"2.0","t":' + "7" * 1200 + "}", "2.0", "A"),
        ('{"s":"A","p":' + "7" * 1200, None, None),
    ],
)
def test_numbers_keep_their_text(spark, text, price, symbol):
    row = parse_trades(spark.createDataFrame([(text,)], "value string")).first()
    assert (row.price_text, row.symbol, row.trade_timestamp) == (price, symbol, None)


def test_gaps_at_the_ends_of_the_number_range(spark):
    ids = [-(2**63), -(2**63) + 2, 2**63 - 1]
    got = trade_id_gaps(spark.createDataFrame([("A", i) for i in ids], "symbol string, trade_timestamp long")).collect()
    assert sorted(tuple(r) for r in got) == [("A", ids[0] + 1, ids[0] + 1), ("A", ids[1] + 1, ids[2] - 1)]


def test_many_dates_prune_stored_partitions(spark, scratch):
    # dates made up for the test
    stored = spark.range(40).selectExpr("id", "if(id % 4 = 3, null, concat('2025-06-0', id % 4 + 1)) trade_date")
    stored.write.partitionBy("trade_date").parquet(scratch + "/stored")
    stored = spark.read.schema("id long, trade_date string").parquet(scratch + "/stored")
    batch = spark.range(100000).selectExpr("cast(date_add(date'2025-06-02', cast(id as int)) as string) trade_date")
    got = of_same_dates(stored, batch)
    assert sorted(r.id for r in got.collect()) == [i for i in range(40) if i % 4 in (1, 2)]
    assert "dynamicpruning" in got._jdf.queryExecution().executedPlan().toString()
    with_null = batch.union(spark.sql("select cast(null as string)"))
    assert sorted(r.id for r in of_same_dates(stored, with_null).collect()) == [i for i in range(40) if i % 4]
