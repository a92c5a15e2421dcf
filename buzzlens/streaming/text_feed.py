"""A plain-text message feed: lines without ids, authors or times.

Analyses need an id per message, and the same one on every run.  So each line gets its id when it is first
read and is stored with it; analyses read the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzlens.session import materialize
from buzzlens.streaming.runner import epoch_writer, start

# Ids count up within a micro-batch, which has the bits above to itself: 2^40 lines in each of 2^23.
LINE_BITS = 40


def number_lines(lines: DataFrame, epoch_id: int, stage: str) -> DataFrame:
    """``message_id`` and ``text`` of a micro-batch's lines, in the order in which tasks read them.

    The lines are first written to ``stage`` with the task and place that they had there, as counting them again
    from the source could deal them to other tasks.
    """
    place = F.monotonically_increasing_id()  # the task's number above 33 bits of places
    placed = materialize(lines.select(F.col("value").alias("text"), place.alias("place")), stage)
    placed = placed.withColumn("task", F.shiftright("place", 33))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("task").count().select(
        "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(starts, "task").select(
        (number + F.lit(epoch_id << LINE_BITS)).alias("message_id"), "text")


def text_feed_job(spark: SparkSession, source: str, out_dir: str, *, available_now: bool = True,
                  max_files_per_trigger: int | None = None):
    """Store every line of the text files in ``source`` once, with its id, in ``out_dir/messages``.

    A line ends at CR LF, a lone CR or a lone LF; its text is kept as it is, and so are empty lines.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    to_messages = epoch_writer(f"{out_dir}/messages")

    def each_batch(lines: DataFrame, epoch_id: int) -> None:
        to_messages(number_lines(lines, epoch_id, f"{out_dir}/_lines"), epoch_id)

    return start(reader.text(source), f"{out_dir}/_checkpoints/text_feed", "text_feed",
                 foreach_batch=each_batch, available_now=available_now)
