"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss.

A materialized result also has a known size, which lets Spark broadcast it only when it is small.
"""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybook.folders import UniqueFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "DAYBOOK_SCRATCH"

_temp_folders: ContextVar[list[UniqueFolder]] = ContextVar("temporary")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    Only a local session may leave it unset, in which case it falls back to DAYBOOK_SCRATCH and then to
    a subfolder of the Spark SQL warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return (
        os.environ.get(LOCAL_FOLDER_VARIABLE)
        or spark.conf.get("spark.sql.warehouse.dir") + "/scratch"
    )


def create_scratch_folder(spark: SparkSession) -> UniqueFolder:
    return UniqueFolder(spark, f"{shared_folder(spark).rstrip('/')}/daybook")


@dataclass(frozen=True)
class StagedResult:
    """A DataFrame backed by scratch storage, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: UniqueFolder


def stage(rows: DataFrame, **metrics: Column) -> StagedResult:
    """Write `rows` to scratch storage, computing the aggregates in `metrics` in the same pass."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    try:
        rows.observe(
            observation, F.count("*").alias("_rows"), *metric_cols
        ).write.parquet(folder.location)
    except BaseException:
        folder.remove()
        raise
    _temp_folders.get([]).append(folder)
    observed_metrics = dict(observation.get)
    staged_df = spark.read.schema(rows.schema).parquet(folder.location)
    return StagedResult(
        staged_df, observed_metrics.pop("_rows"), observed_metrics, folder
    )


@contextmanager
def staged(rows: DataFrame, **metrics: Column) -> Iterator[StagedResult]:
    """Stage `rows` for the duration of the block and delete the files on exit, even after an error."""
    result = stage(rows, **metrics)
    try:
        yield result
    finally:
        result.folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows`. Outside `temporary_scratch`, the files are kept because lazy results need them."""
    return stage(rows).rows


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete everything this thread staged in the block. Lazy results must not be used afterwards."""
    folders: list[UniqueFolder] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def stage_result(build_df: Callable[[], DataFrame]) -> StagedResult:
    """Stage the DataFrame returned by `build_df` and delete any intermediate results it staged."""
    outer_folders = _temp_folders.get([])
    with temporary_scratch():
        result = stage(build_df())
        outer_folders.append(_temp_folders.get().pop())
    return result
