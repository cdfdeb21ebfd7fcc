"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from perkmill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def allocate_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path, accessible to all executors, under the application's scratch folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_root()
    folder = f"{root.rstrip('/')}/perkmill-{sc.applicationId}/{uuid.uuid4().hex}"
    if (allocated_folders := _scoped_folders.get()) is not None:
        allocated_folders.append(folder)
    return folder


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="perkmill-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders allocated within this context.

    DataFrames built in the context may read from them, so write their results before it exits.
    """
    allocated_folders: list[str] = []
    token = _scoped_folders.set(allocated_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in allocated_folders:
            fs, hadoop_path = files.get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate sizes.
    """
    folder = allocate_scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_and_measure(df: DataFrame, aggregate: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and compute a numeric aggregate (0 if empty) in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.zeroifnull(aggregate).alias("value"))
    )
    return materialized_df, observation.get["value"]
