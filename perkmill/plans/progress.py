"""Input and output row counts for each pipeline stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.operators.rows import union_by_name


def compute_stage_counts(**stages: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Return ``stage, n_in, n_out, percent_out`` from each stage's input and successful output."""
    count_dfs = (
        df.agg(F.count("*").alias(count_column)).withColumn("stage", F.lit(stage))
        for stage, stage_dfs in stages.items()
        for df, count_column in zip(stage_dfs, ("n_in", "n_out"))
    )
    return (
        union_by_name(*count_dfs)
        .groupBy("stage")
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
        .withColumn("percent_out", F.expr("try_divide(100 * n_out, n_in)"))
    )
