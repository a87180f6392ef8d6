"""Prices that lie far from the median of the symbol's latest trades.

The median and the median deviation of a sliding window need the window's rows, not a
sketch. A symbol's trades are numbered in order and cut into chunks, each of which also
gets the trades of one window before it. So every chunk is a task's work of its own,
however large a part of all trades one symbol has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.plans.sequences import BLOCK_BITS, priced_trades

WINDOW = 1000
LEAST = 20
DEVIATIONS = 5.0
#: Trades that a chunk judges, besides those that it only looks back at.
CHUNK = 16384
# windows that are sorted in one go
_ROWS = 512


def numbered(trades: DataFrame, group: str, order: str) -> DataFrame:
    """Adds ``place``: how many rows come before by the unique ``order`` inside ``group``.

    Blocks of the order are counted first, then each block numbers its own rows.
    """
    rows = trades.withColumn("_block", F.shiftright(order, BLOCK_BITS))
    counts = rows.groupBy(group, "_block").agg(F.count("*").alias("_held"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "_block", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order)) - 1
    rows = rows.withColumn("_inside", inside).join(counts, [group, "_block"])
    return rows.withColumn("place", F.col("_before") + F.col("_inside")).drop("_block", "_before", "_inside")


def _middle(windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Medians of the smallest ``counts`` values of each row."""
    windows = np.sort(windows, axis=1)
    rows = np.arange(len(windows))
    return (windows[rows, (counts - 1) // 2] + windows[rows, counts // 2]) / 2


def rolling_outliers(stored: DataFrame, window: int = WINDOW, least: int = LEAST, deviations: float = DEVIATIONS, chunk: int = CHUNK) -> DataFrame:
    """Trades whose price differs from the median of the ``window`` trades before by more than ``deviations`` median deviations.

    Trades of a symbol follow each other by trade id. The first ``least`` trades of a
    symbol are never outliers; up to ``window`` trades, all earlier ones count.
    """

    def judge(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        place, price = table["place"].to_numpy(), table["price"].to_numpy()
        own = np.flatnonzero((place // chunk == key[1].as_py()) & (place >= least))
        # places before the symbol's first trade hold no price and sort last
        padded = np.concatenate([np.full(window, np.inf), price])
        before = np.lib.stride_tricks.sliding_window_view(padded, window)
        medians, spreads = np.empty(len(own)), np.empty(len(own))
        for first in range(0, len(own), _ROWS):
            part = own[first : first + _ROWS]
            counts = np.minimum(place[part], window)
            middle = _middle(before[part], counts)
            medians[first : first + _ROWS] = middle
            spreads[first : first + _ROWS] = _middle(np.abs(before[part] - middle[:, None]), counts)
        far = np.abs(price[own] - medians) > deviations * spreads
        found = table.select(["symbol", "trade_timestamp", "price"]).take(pa.array(own[far]))
        return found.append_column("median_price", pa.array(medians[far])).append_column("median_deviation", pa.array(spreads[far]))

    trades = numbered(priced_trades(stored), "symbol", "trade_timestamp")
    chunks = F.sequence(F.expr(f"place div {chunk}"), F.expr(f"(place + {window}) div {chunk}"))
    chunked = trades.withColumn("chunk", F.explode(chunks))
    out = "symbol string, trade_timestamp long, price double, median_price double, median_deviation double"
    return chunked.groupBy("symbol", "chunk").applyInArrow(judge, out)
