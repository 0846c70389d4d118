"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wardflow.session import is_local
from wardflow.sources.files import TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_materialized: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_step_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_by_step")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the path of the folder shared by all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def unique_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_working_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder, to be deleted on application exit."""
    return TemporaryFolder(spark, unique_run_path(spark, "work")).path


def materialize(rows: DataFrame, partition_columns: Sequence[str] = ()) -> DataFrame:
    """Compute `rows` once and truncate its lineage by writing it to a temporary folder.

    Unlike `DataFrame.checkpoint`, this gives Spark accurate size statistics for broadcast
    decisions and allows column pruning downstream. The output is partitioned by
    `partition_columns`, which come last in the result.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, unique_run_path(spark, "work"))
    _step_temp_folders.get([]).append(folder)
    rows.write.partitionBy(*partition_columns).parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _materialized[materialized_df] = folder
    return materialized_df


def materialize_result(step: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize `step(*args)`, then delete the intermediate tables that `step` materialized."""
    temp_folders: list[TemporaryFolder] = []
    token = _step_temp_folders.set(temp_folders)
    try:
        result_df = step(*args)
    finally:
        _step_temp_folders.reset(token)
    materialized_df = materialize(result_df)
    for folder in temp_folders:
        folder.remove()
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`.

    Call this only once nothing will read them again. Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _materialized.pop(df, None):
            folder.remove()


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and evaluate the aggregate `metric` in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and compute the row count in the same pass."""
    return materialize_and_measure(rows, count("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the `with` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
