"""Intermediate tables written once per session and input, then read by many reports.

The validated facts and the daily level rollups feed dozens of reports. Each
is written once into the session's shared work folder and read back by every
later job of the same session over the same, unchanged inputs: reports then
scan a compact Parquet table instead of re-merging the raw deliveries, and a
lost executor recomputes from the stored table, not from the raw input.

Inputs are identified by path, size and modification time, so a changed input
folder is prepared again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from themetide.session import fresh_folder
from themetide.sources.tables import table_path, write_table

_WRITTEN: dict[tuple, str] = {}


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as a path of its file system, and that file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_signature(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> tuple:
    """(path, bytes, modification time) of each input table; missing tables give None."""
    sig = []
    for name in tables:
        p, fs = hadoop_path(spark, table_path(folder, name))
        if not fs.exists(p):
            sig.append((name, None))
            continue
        sig.append((name, fs.getContentSummary(p).getLength(),
                    fs.getFileStatus(p).getModificationTime()))
    return tuple(sig)


def stored(spark: SparkSession, folder: str, label: str, tables: tuple[str, ...],
           build: Callable[[], DataFrame], write: bool = True) -> DataFrame:
    """The table ``build()`` computes, written on first use for these inputs, then reused.

    With ``write=False`` a table that isn't stored yet is only planned, for jobs
    that write it to a place of their own.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), label,
           input_signature(spark, folder, tables))
    path = _WRITTEN.get(key)
    if path is not None:
        p, fs = hadoop_path(spark, path)
        if not fs.exists(p):
            path = None
    if path is None and not write:
        return build()
    if path is None:
        path = write_table(build(), fresh_folder(spark, label))
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def forget() -> None:
    """Make later jobs of this process build their stored tables anew."""
    _WRITTEN.clear()


def concurrently(tasks: list[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark jobs from a few driver threads and return their results.

    Small jobs (reports, per-level writes) each use a handful of tasks; submitting
    them together lets the scheduler fill the cluster instead of running them
    one after another. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
