"""Derived trade columns: direction, value and the price-anomaly flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schema import ANOMALY_THRESHOLD


def trade_direction(market_status: Column) -> Column:
    """``Sell`` when the side flag is true, else ``Buy`` (null falls to ``Buy``)."""
    return F.when(market_status, F.lit("Sell")).otherwise(F.lit("Buy"))


def trade_value(price: Column, quantity: Column) -> Column:
    """Price times quantity; null when either is null."""
    return price * quantity


def is_anomaly(price: Column, threshold: float | Column = ANOMALY_THRESHOLD) -> Column:
    """Price strictly above the threshold, or NaN; false when price is null.

    Spark orders NaN above every number, so ``NaN > threshold`` is true.
    """
    limit = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce(price > limit, F.lit(False))
