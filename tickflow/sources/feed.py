"""Captured feed files: one text line per received message.

Files are read as plain text split only at ``\\n``, so a line keeps any other
control characters, leading blanks stay and blank lines become empty strings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: File age limit under which a stream still reads every file.
ANY_AGE = "36500d"

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _plain_path(path: Column) -> Column:
    """A file URI as a plain path: scheme and authority dropped, %XX decoded."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, _SCHEME, "")


def _root_prefix(root: str) -> str:
    plain = re.sub(_SCHEME, "", root).rstrip("/")
    return plain + "/"


def _with_relative_path(df: DataFrame, root: str) -> DataFrame:
    prefix = _root_prefix(root)
    full = _plain_path(F.col("_metadata.file_path"))
    pos = F.locate(prefix, full)
    relative = F.when(pos > 0, F.substr(full, pos + F.lit(len(prefix)))).otherwise(full)
    return df.select(relative.alias("capture_file"), F.col("value"))


def read_feed(spark: SparkSession, root: str, streaming: bool = False, options: dict | None = None) -> DataFrame:
    """Every line of every capture file under ``root``, with the file it came from.

    ``capture_file`` is the path relative to ``root``; ``value`` is the line
    text without its terminator. As a stream, each new file is read once and
    the query's checkpoint records which files are done.
    """
    opts = {"lineSep": "\n", "recursiveFileLookup": "true", "wholetext": "false"}
    if streaming:
        # by default a stream passes over files much older than the newest one
        opts["maxFileAge"] = ANY_AGE
    opts.update(options or {})
    reader = spark.readStream if streaming else spark.read
    df = reader.options(**opts).format("text").load(root)
    return _with_relative_path(df.select("value", "_metadata"), root)
