"""Trade enrichment: payloads to typed trade rows.

The same functions serve batch and streaming DataFrames. Each is a single
projection of built-in expressions, so enrichment never shuffles and Spark
plans it as one narrow stage after the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions import (
    is_anomaly,
    number_from_text,
    payload_text,
    render_epoch_ms,
    trade_direction,
    trade_value,
    typed_wire_fields,
    wire_keys_present,
    wire_struct,
)
from tickflow.schema import ANOMALY_THRESHOLD, PARSED_COLUMNS, TRADE_COLUMNS


def _text(df: DataFrame, payload: str) -> Column:
    col = F.col(payload)
    if isinstance(df.schema[payload].dataType, T.BinaryType):
        return payload_text(col)
    return col


def decode(df: DataFrame, payload: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Keep the payload as UTF-8 text (``value_text``) and drop other metadata."""
    return df.select(*keep, _text(df, payload).alias("value_text"))


def parse_trades(
    df: DataFrame,
    payload: str = "value",
    keep: Sequence[str] = (),
    keys_present: bool = False,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parse each payload against the nine-field wire schema.

    ``payload`` may be binary (decoded as UTF-8, bad bytes becoming U+FFFD)
    or text. Columns in ``keep`` are carried through in front. Bad messages
    give a row of nulls rather than being dropped. With ``keys_present`` a
    ``keys_present`` column tells whether any wire key was present at all.
    ``fields`` limits the output to some of the parsed columns, and only their
    wire keys are parsed.
    """
    indices = None
    if fields is not None:
        indices = [PARSED_COLUMNS.index(f) for f in fields]
        if keys_present:
            raise ValueError("keys_present needs all nine wire keys")
    text = df.select(*keep, _text(df, payload).alias("_text"))
    # The struct comes out of a one-element generator: filters on parsed fields
    # cannot be pushed below a generator, so they never copy the JSON parse into
    # the filter; filters on the input columns still reach the scan.
    staged = text.select(*keep, "_text", F.explode(F.array(wire_struct(F.col("_text"), indices, keys_present))).alias("_wire"))
    wire = F.col("_wire")
    extra = [wire_keys_present(wire).alias("keys_present")] if keys_present else []
    return staged.select(*keep, *typed_wire_fields(wire, F.col("_text"), indices, keys_present), *extra)


def fence(df: DataFrame) -> DataFrame:
    """The same rows behind a one-element generator.

    Catalyst pushes a filter on derived columns below the projections that
    derive them, and then evaluates those expressions once in the filter and
    again in the projection. A filter above this fence is evaluated on the
    computed columns instead. Use it only where such a filter follows: the
    fence also stops column pruning below it.
    """
    cols = df.columns
    packed = df.select(F.explode(F.array(F.struct(*[F.col(c) for c in cols]))).alias("_row"))
    return packed.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def enrich_parsed(
    parsed: DataFrame,
    threshold: float | Column = ANOMALY_THRESHOLD,
    tz: str = "UTC",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the typed and derived trade columns to parsed wire fields."""
    price = number_from_text(F.col("price_text"))
    quantity = number_from_text(F.col("quantity_text"))
    typed = parsed.select(
        *keep,
        "event_type",
        "event_timestamp",
        "symbol",
        "trade_timestamp",
        price.alias("price"),
        quantity.alias("quantity"),
        render_epoch_ms(F.col("trade_time_ms"), tz).alias("trade_time"),
        "market_status",
        "market_condition",
    )
    return derive_again(typed, threshold, keep)


def enrich_trades(
    df: DataFrame,
    threshold: float | Column = ANOMALY_THRESHOLD,
    tz: str = "UTC",
    payload: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn every payload into one twelve-column trade row.

    One output row per input row, whatever the payload holds: unparseable
    messages become a ``Buy`` row of nulls that is not an anomaly.
    ``trade_time`` is rendered in ``tz`` (UTC by default), independent of the
    session time zone; ``threshold`` may be a number or a column.
    """
    parsed = parse_trades(df, payload=payload, keep=keep)
    return enrich_parsed(parsed, threshold=threshold, tz=tz, keep=keep)


def derive_again(
    trades: DataFrame, threshold: float | Column = ANOMALY_THRESHOLD, keep: Sequence[str] = ()
) -> DataFrame:
    """Trade rows with the derived columns computed from the other nine, as for a new ``threshold``."""
    return trades.select(
        *keep,
        *TRADE_COLUMNS[:9],
        trade_direction(F.col("market_status")).alias("trade_direction"),
        trade_value(F.col("price"), F.col("quantity")).alias("trade_value"),
        is_anomaly(F.col("price"), threshold).alias("is_anomaly"),
    )


def trade_keys(df: DataFrame, payload: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Only the trade identity of each payload: ``symbol`` and ``trade_timestamp``.

    Catalyst prunes the unused wire fields, so this parses less than a full
    enrichment.
    """
    return parse_trades(df, payload=payload, keep=keep, fields=["symbol", "trade_timestamp"])


__all__ = [
    "PARSED_COLUMNS",
    "decode",
    "derive_again",
    "enrich_parsed",
    "enrich_trades",
    "parse_trades",
    "trade_keys",
]
