"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.session import materialize, run_dir

# Dimension tables (keywords, stop words, model classes) are broadcast only
# when they are proven to hold at most this many rows; a larger one is joined
# by a shuffle and left to adaptive execution.
DIMENSION_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.  Use it on a persisted or small input: it
    runs one job.
    """
    if df.isStreaming:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_within(df: DataFrame, row_bound: int, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``row_bound``, a bound on its rows known before
    running anything (e.g. models x classes), is at most ``max_rows``.

    Unlike ``bounded_broadcast`` it runs no job, so it suits sides that are
    expensive to compute but small by construction.
    """
    return F.broadcast(df) if row_bound <= max_rows else df


def global_row_number(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add a 1-based position over the whole table in ``order``, distributed.

    A window without partitioning would pull every row into one task.  Here
    the table is range-partitioned and sorted, each partition numbers its own
    rows, and each partition's offset comes from a table of per-partition
    counts (one row per partition).
    """
    # Rows and offsets come from one written table: sorting twice could cut the partitions
    # in different places.
    ordered = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()),
                          f"{run_dir(df.sparkSession, 'row_number')}/ordered")
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
