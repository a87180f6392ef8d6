"""Bounded samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_remainder(column: str, divisor: int):
    """CRC-32 of an id written as text, modulo ``divisor``: a fold that never changes."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """The ``size`` rows whose keys have the smallest hashes: the same ones on every run.

    Only hashes are ranked, so the other columns are read for the chosen rows alone.
    """
    draw = F.xxhash64(F.col(key), F.lit("sample"))
    last = rows.select(draw.alias("draw")).orderBy("draw").limit(size).agg(F.max("draw")).first()[0]
    return rows.filter(draw <= F.lit(last)) if last is not None else rows.limit(0)
