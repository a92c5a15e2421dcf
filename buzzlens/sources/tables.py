"""Explicit schemas and readers for the tables buzzlens works on.

Every table is read with a fixed schema, so nothing is inferred from the data
and a streaming read of the same folder sees the same columns.  A table lives
at ``{tables_dir}/{name}.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Decoded messages, one row per delivery; redeliveries repeat a message_id.
    "messages": _schema(("message_id", _L), ("ts", _TS), ("received_at", _TS),
                        ("lang", _S), ("user_name", _S), ("text", _S)),
    # Raw stream payloads, one JSON document per row.
    "payloads": _schema(("payload_id", _L), ("received_at", _TS), ("value", _S)),
    # Sentiment tallies as posted to the store, fields as submitted (text).
    "tally_posts": _schema(("post_id", _L), ("posted_at", _TS), ("keyword", _S),
                           ("pos_cnt", _S), ("neg_cnt", _S), ("datetime", _S)),
    # Related-word snapshots as posted, the word counts as dictionary text.
    "cloud_posts": _schema(("post_id", _L), ("posted_at", _TS), ("keyword", _S),
                           ("related_keywords", _S), ("datetime", _S)),
    # Texts with a sentiment label (1.0 positive, 0.0 negative).
    "labelled_texts": _schema(("text_id", _L), ("text", _S), ("label", _D), ("lang", _S)),
    # Keywords to track, with the language each is tracked in.
    "watchlist": _schema(("keyword", _S), ("lang", _S), ("added_at", _TS)),
    # "Set the active keyword" requests; the latest accepted one is in force.
    "keyword_posts": _schema(("post_id", _L), ("posted_at", _TS), ("keyword", _S)),
    # Stop-word lists, one JSON array of words per language.
    "stop_lists": _schema(("lang", _S), ("body", _S)),
}


# The session setting that picks the storage format of the input tables:
# "parquet" (the default) or "json" (JSON lines carrying the same fields).
# Both batch and streaming reads honour it and apply the same schemas.
SOURCE_FORMAT_CONF = "buzzlens.source.format"
FORMATS = ("parquet", "json")


def source_format(spark: SparkSession) -> str:
    fmt = spark.conf.get(SOURCE_FORMAT_CONF, "parquet")
    if fmt not in FORMATS:
        raise ValueError(f"{SOURCE_FORMAT_CONF}={fmt!r}; expected one of {FORMATS}")
    return fmt


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def source_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``tables_dir`` in the session's format."""
    return table_path(tables_dir, name, source_format(spark))


# Tables that grow with the data.  Their per-row work (tokenising, parsing
# JSON) is the bulk of every job, so it must be spread over all cores.
GROWING = {"messages", "payloads", "tally_posts", "cloud_posts", "labelled_texts"}


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Batch read of one table with its explicit schema.

    A growing table stored in fewer splits than the session's parallelism
    (one large row group cannot be split) is spread round-robin over all
    cores before any per-row work; a large input already has enough splits
    and is read as is, with no extra shuffle.  ``spread=False`` suits jobs that
    shuffle the rows by a key before they work on them.
    """
    fmt = source_format(spark)
    df = spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(tables_dir, name, fmt))
    if spread and name in GROWING:
        parallelism = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < parallelism:
            df = df.repartition(parallelism)
    return df


def _status(spark: SparkSession, path: str):
    """The Hadoop file status of ``path`` (any file system), or None."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def _is_file(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` from a folder of files in the
    session's source format.

    New files dropped into the folder become new micro-batches; the source
    offsets live in the query's checkpoint, so a restart resumes where it left.
    A single file is streamed through its folder, filtered to its name.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format(source_format(spark))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).load(folder or ".")
    return reader.load(path)
