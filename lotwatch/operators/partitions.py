"""Task layout for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Rows spread over at least as many tasks as the session has cores.

    Parsing a page costs far more than reading it, so a small table stored as one file
    (one split, one task) is repartitioned round-robin before such work. Inputs that
    already arrive in enough splits, as large tables do, are returned untouched, so
    their rows are never shuffled. Streams are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
