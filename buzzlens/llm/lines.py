"""Removal of lines that several documents share: menus, footers, notices.

Lines are compared by their key: white space at both ends stripped, A to Z in lower case.  A key of at
least ``min_length`` characters that ``min_documents`` documents hold is boilerplate.  All its lines go
except, with ``keep_first``, those of the document with the smallest id.

Only 128 bits of hash, the id and the line's position travel between tasks; each document meets the
positions that it loses once, at the end, and is put together from the others.  A line that a third of
all documents hold is counted before the shuffle, and Spark splits it where lines meet their counts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.session import materialize, run_dir

SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    bare = F.btrim(line, F.lit(SPACE))
    # lower() also changes letters beyond A to Z, but is much faster where there are none
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, ascii_uppercase, ascii_lowercase))


def remove_repeated_lines(docs: DataFrame, text: str = "text", id: str = "doc_id", *,
                          min_documents: int = 2, min_length: int = 10,
                          keep_first: bool = True) -> DataFrame:
    """``id``, ``text`` without the repeated lines, ``n_lines`` before and ``n_dropped``.

    A null or empty text is one empty line.  Rows that repeat an id count as one document.  Rows without
    an id do not count, but lose the lines that others repeat.
    """
    folder = run_dir(docs.sparkSession, "lines")
    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    lines = materialize(
        rows.select("id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("id", "version", "at", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_length)
        .select("id", "version", "at", F.xxhash64("key").alias("a"),
                F.xxhash64(F.lit(1), "key").alias("b")), f"{folder}/lines")
    # written, so that Spark sees its size and can split a line that very many documents hold
    repeated = materialize(lines.groupBy("a", "b").agg(
        F.count_distinct("id").alias("n"), F.min("id").alias("first")).where(
        F.col("n") >= min_documents).drop("n"), f"{folder}/repeated")
    gone = lines.join(repeated, ["a", "b"])
    if keep_first:
        gone = gone.where(~F.col("id").eqNullSafe(F.col("first")))
    gone = gone.groupBy(F.col("id").alias("of"), F.col("version").alias("of_version")).agg(
        F.collect_set("at").alias("gone"))
    count = F.size(F.split("text", "\n"))
    # passed on as an array's one element, so that a text is split once and not for each line
    kept = F.transform(F.array(F.split("text", "\n")), lambda ls: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), "gone"), lambda at: ls[at]), "\n"))[0]
    return (rows.join(gone, F.col("id").eqNullSafe(F.col("of"))
                      & (F.col("version") == F.col("of_version")), "left")
            .select(F.col("id").alias(id),
                    F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias(text),
                    count.cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")))
