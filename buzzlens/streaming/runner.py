"""Running streaming jobs over folders of parquet files.

Each job reads its input with ``spark.readStream`` and an explicit schema and
keeps its progress in a checkpoint folder.  ``foreachBatch`` writers in this
package are idempotent per epoch: a micro-batch replayed after a failure
either finds its output complete and writes nothing, or replaces exactly the
partitions it owns, so a restart from the checkpoint neither loses nor
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from buzzlens.sources.tables import path_exists

# Live jobs cut the stream into one micro-batch per minute of arrival time.
LIVE_INTERVAL = "60 seconds"


def start(stream: DataFrame, checkpoint: str, name: str, *, foreach_batch=None,
          output_mode: str = "append", sink_path: str | None = None,
          available_now: bool = True, processing_time: str = LIVE_INTERVAL) -> StreamingQuery:
    """Start a streaming query.

    ``available_now`` processes everything present and stops (backfills,
    catch-up runs, tests); otherwise the query runs on a ``processing_time``
    trigger (one micro-batch per minute by default) until stopped.
    """
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def epoch_writer(path: str):
    """Write each micro-batch once, into its own ``_epoch=N`` partition.

    A micro-batch replayed after a failure finds its partition complete
    (the write's success marker is there) and writes nothing again, so a
    downstream stream reading this folder never sees an epoch's rows twice.
    A partition left without the marker by an interrupted write is
    rewritten.
    """
    def write(df: DataFrame, epoch_id: int) -> None:
        target = f"{path}/_epoch={epoch_id}"
        if not path_exists(df.sparkSession, f"{target}/_SUCCESS"):
            df.write.mode("overwrite").parquet(target)
    return write
