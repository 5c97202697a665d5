"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. It also enables column pruning
downstream and gives Spark accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from listpanel.errors import ListPanelError
from listpanel.session import settings
from listpanel.sources.paths import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Limit on concurrent partition writers per task. On reaching it, the task falls back to sorting.
_MAX_OPEN_PARTS = 8

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ListPanelError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listpanel-"))
    return sc.getCheckpointDir()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    return TemporaryFolder(spark, f"{parent}/listpanel-{uuid.uuid4().hex}").qualified()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing scope, if any, or on exit."""
    parent = _scope_folder.get() or _get_session_folder(spark, shared_folder(spark))
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the block when it exits. Save results first."""
    with closing(TemporaryFolder(spark, new_scratch_path(spark, "scope"))) as folder:
        token = _scope_folder.set(folder.qualified())
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by a low-cardinality column to allow pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_PARTS)}
    ):
        rows.write.partitionBy(partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, metric_expr: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric_expr.alias("measure"))
    )
    return materialized_df, observation.get["measure"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return materialize_with_metric(rows, count("*"))
