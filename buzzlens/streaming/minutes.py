"""Rows of the minutes that a stream can still add to.

A live job works on whole minutes, but a minute's rows may come in several micro-batches.  Until a
minute is closed its rows are kept in one of two folders that take turns: each micro-batch reads what the one
before it left, adds its own rows, drops the minutes closed by then and writes the rest to the other
folder.  So storage stays level however long the job runs, and a micro-batch replayed after
a failure finds what it found the first time.

A minute is closed once the job has read a row of a minute ``keep_minutes`` later.  Rows that come after that are
late: they are told apart, not lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.session import materialize
from buzzlens.sources.sinks import read_if_exists

_NEVER = -(1 << 62)


@dataclass(frozen=True)
class Minutes:
    """What a micro-batch found: rows of minutes after ``closed``, its own marked by ``is_new``."""

    rows: DataFrame
    late: DataFrame
    closed: int
    is_new: Column

    def closing(self, keep_minutes: int) -> DataFrame:
        """Rows of the minutes that this micro-batch closes."""
        return self.rows.where(F.col("batch_id") <= _closed(self.rows, keep_minutes))

    def touched(self) -> DataFrame:
        """All rows of the minutes that this micro-batch added to."""
        if self.closed == _NEVER:
            return self.rows
        minutes = self.rows.where(self.is_new).select("batch_id").distinct()
        return self.rows.join(minutes, "batch_id", "left_semi")


def _closed(rows: DataFrame | None, keep_minutes: int) -> int:
    """The last minute that is closed once ``rows`` have been read."""
    latest = None if rows is None else rows.agg(F.max("clock")).first()[0]
    return _NEVER if latest is None else latest - keep_minutes


class OpenMinutes:
    """The two folders under ``path``.

    Rows have the minute they belong to in ``batch_id`` and the minute that the job's clock shows when it reads
    them in ``clock``; most jobs use the same for both.
    """

    def __init__(self, spark: SparkSession, path: str, keep_minutes: int) -> None:
        self.spark, self.path, self.keep_minutes = spark, path, keep_minutes

    def add(self, batch: DataFrame, epoch_id: int) -> Minutes:
        """Add a micro-batch's rows.  Rows without a minute count as late."""
        before = read_if_exists(self.spark, f"{self.path}/{(epoch_id + 1) % 2}")
        closed = _closed(before, self.keep_minutes)
        is_open = F.coalesce(F.col("batch_id") > closed, F.lit(False))
        rows = batch.withColumn("added", F.lit(epoch_id).cast("long"))
        if before is not None:
            rows = rows.unionByName(before.where(is_open).drop("saved"))
        rows = materialize(rows.withColumn("saved", F.lit(epoch_id).cast("long")),
                           f"{self.path}/{epoch_id % 2}")
        return Minutes(rows.where(is_open), rows.where(~is_open).select(*batch.columns), closed,
                       F.col("added") == epoch_id)

    def pending(self) -> DataFrame | None:
        """Rows of the minutes not closed yet, as the last micro-batch left them."""
        found = [rows for k in (0, 1)
                 if (rows := read_if_exists(self.spark, f"{self.path}/{k}")) is not None]
        saved = [rows.agg(F.max("saved")).first()[0] for rows in found]
        if not any(k is not None for k in saved):
            return None
        last = found[max(range(len(found)), key=lambda k: (saved[k] is not None, saved[k] or 0))]
        return last.where(F.col("batch_id") > _closed(last, self.keep_minutes))
