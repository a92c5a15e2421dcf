"""Writers whose reruns add nothing.

* ``replace_table`` overwrites a whole table (small state tables, reports).
* ``replace_partitions`` overwrites only the partitions present in the new
  rows (dynamic partition overwrite), so rerunning a batch replaces its rows.
* ``merge_into`` upserts rows by key into a table split into parts by its key:
  only the parts that the new rows touch are read, merged and rewritten.

Writes go through Spark's committer, so a task lost with its executor is
re-run without leaving partial files behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.session import shared_dir

MERGE_BUCKETS = 64
# Files that a partition of results is split into, by keyword or key.
RESULT_FILES = 4


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       by_keyword: bool = False) -> None:
    """Overwrite the partitions present in ``df``, leaving the others.

    ``by_keyword`` first deals each partition value's rows to a few tasks by
    their keyword, so a partition gets a few files instead of one per writing
    task, and no task writes all of it.
    """
    if by_keyword:
        df = df.repartition(*partition_by, F.pmod(F.xxhash64("keyword"), F.lit(RESULT_FILES)))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_result(rows: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``rows``, which were written to it.

    Empty when there were none: such a write leaves no file to take a schema from.
    """
    found = read_if_exists(rows.sparkSession, path, rows.schema)
    return rows.limit(0) if found is None else found.select(*rows.columns)


def merge_into(spark: SparkSession, incoming: DataFrame, path: str, key_cols: list[str],
               prefer: list | None = None, part: Column | None = None) -> None:
    """Upsert ``incoming`` into the table at ``path`` by ``key_cols``.

    Among rows sharing a key (old and new), the first in ``prefer`` order
    (ascending columns) is kept; by default a new row replaces the stored
    one.  ``part`` numbers the part of the table that a row belongs to.  It
    may use key columns only, so that all versions of a row share a part.  By
    default rows are dealt by a hash of the key; a number that rises with
    time lets an import of recent rows leave the older history alone.  The
    merged parts are checkpointed to the shared folder before they overwrite
    the table, which cuts the read of the old files out of the plan.
    """
    data_cols = incoming.columns
    if part is None:
        part = F.pmod(F.xxhash64(*key_cols), F.lit(MERGE_BUCKETS))
    new = incoming.withColumn("_part", part.cast("long")).withColumn("_src", F.lit(0))
    existing = read_if_exists(spark, path)
    if existing is None:
        combined = new
    else:
        # As plain numbers, the touched parts are the only folders that the scan lists and reads.
        touched = [row["_part"] for row in new.select("_part").distinct().collect()]
        old = (existing.where(F.col("_part").isin(touched))
               .select(*data_cols, "_part").withColumn("_src", F.lit(1)))
        combined = new.unionByName(old)
    # The first row per key in (prefer..., new before old) order, as one
    # aggregate: it combines map-side, so a key repeated by a third of all
    # rows still reaches the shuffle as one row per task.
    order = [c.alias(f"_p{i}") for i, c in enumerate(prefer or [])] + [F.col("_src")]
    values = [c for c in data_cols + ["_part"] if c not in key_cols]
    first = F.min_by(F.struct(*[F.col(c) for c in values]), F.struct(*order)).alias("_first")
    merged = (combined.groupBy(*key_cols).agg(first)
              .select(*key_cols, *[F.col(f"_first.{c}").alias(c) for c in values])
              .repartition("_part", F.pmod(F.xxhash64(*key_cols), F.lit(RESULT_FILES))))
    if existing is not None:
        shared_dir(spark)
        merged = merged.checkpoint(eager=True)
    replace_partitions(merged, path, ["_part"])
