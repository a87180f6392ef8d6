"""Small storage helpers: work folders under the session's checkpoint folder,
and existence checks through the Hadoop file system of a path."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "streaming jobs need a shared folder for checkpoints and sinks: set spark.checkpoint.dir"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run, under the checkpoint folder; never reused."""
    return f"{checkpoint_root(spark)}/tickflow/{name}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding at least one entry."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the sub-folders of ``path``."""
    fs, p = _fs_path(spark, path)
    return [str(st.getPath()) for st in fs.listStatus(p) if st.isDirectory()]


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def has_rows(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> bool:
    """True when the table at ``path`` holds at least one row."""
    if not path_exists(spark, path):
        return False
    try:
        return spark.read.schema(schema).format(fmt).load(path).limit(1).count() > 0
    except AnalysisException:
        return False


def checkpoint_is_new(spark: SparkSession, checkpoint: str) -> bool:
    """True when no micro-batch has been planned under ``checkpoint`` yet."""
    return not has_entries(spark, f"{checkpoint.rstrip('/')}/offsets")


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and reader options under which a stream reads the table at ``path``.

    A table is a folder of files or a single file. Streams read folders only, so a single
    file is picked by its name from the folder around it.
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return str(p.getParent()), {"pathGlobFilter": p.getName()}
    return path, {}


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller wrote in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
