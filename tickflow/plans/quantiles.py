"""Price quantiles for any range of trade dates, from one stored sketch per symbol and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import is_finite

#: Size of a sketch: its ranks, merged or not, are off by about 0.3% at most.
SKETCH_SIZE = 1000
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def store_price_sketches(trades: DataFrame, target: str) -> None:
    """Write a new table with a sketch of the finite prices of every symbol and trade date."""
    priced = trades.where(F.col("symbol").isNotNull() & F.col("trade_time").isNotNull() & is_finite(F.col("price")))
    sketch = F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("prices")
    days = priced.groupBy("symbol", F.substring("trade_time", 1, 10).alias("trade_date")).agg(sketch)
    days.hint("rebalance", "trade_date").write.mode("errorifexists").partitionBy("trade_date").parquet(target)


def price_quantiles(spark: SparkSession, sketches: str, first: str, last: str, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Price quantiles per symbol over the trade dates from ``first`` to ``last``, both included.

    Only the sketches of these dates are read. Every price returned is that of a trade.
    """
    stored = spark.read.schema("symbol string, prices binary, trade_date string").parquet(sketches)
    days = stored.where(F.col("trade_date").between(first, last))
    merged = days.groupBy("symbol").agg(F.kll_merge_agg_double("prices", F.lit(SKETCH_SIZE)).alias("prices"))
    wanted = F.lit([float(q) for q in quantiles])
    found = F.arrays_zip(wanted.alias("quantile"), F.kll_sketch_get_quantile_double("prices", wanted).alias("price"))
    rows = merged.select("symbol", F.kll_sketch_get_n_double("prices").alias("trade_count"), F.explode(found).alias("q"))
    return rows.select("symbol", "q.quantile", "trade_count", "q.price")
