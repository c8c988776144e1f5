"""Session settings the jobs rely on, and lineage cutting.

The jobs assume ANSI mode (Spark's default), a UTC session zone (market
zones are explicit parameters) and adaptive execution, which re-plans joins
from runtime sizes and splits skewed shuffle partitions.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "walkforward", **conf: str) -> SparkSession:
    """A session with the settings above plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder all executors share, as ``spark.checkpoint.dir`` names it.

    A local session without the setting gets a temporary folder.  On a
    cluster a missing setting is an error: executors could not see each
    other's files.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="walkforward-"))
    return spark.sparkContext.getCheckpointDir()


#: Folders of intermediate tables and files made by this process and not yet removed.
_written: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """Make a folder among the files that all executors share.

    It is removed with its content by ``drop_written`` or when the Spark
    application ends.
    """
    path = f"{checkpoint_dir(spark)}/walkforward-{uuid.uuid4().hex}"
    files, folder = _hadoop(spark, path)
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    _written.add(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Long plans are cut here, so that a lost executor recomputes from the
    written table and a frame that several branches use is computed once.  A
    written table costs one job, is compressed, and is read back with column
    pruning and filter pushdown.  The table is removed by ``drop_written`` or
    when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_written(spark: SparkSession) -> None:
    """Remove the intermediate tables and files written so far; frames still built on them can no longer be read."""
    while _written:
        files, folder = _hadoop(spark, _written.pop())
        files.delete(folder, True)


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder
