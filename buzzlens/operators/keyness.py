"""Words characteristic of some messages compared with others, by log-likelihood.

The score asks how unlikely a word's counts are if it were equally common in both sets of messages.
Words common everywhere score low however often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def log_likelihood(a: Column, b: Column, m: Column, r: Column) -> Column:
    """Score of a word in ``a`` of ``m`` messages and in ``b`` of the ``r`` others."""
    def part(n: Column, size: Column) -> Column:
        return F.when(n == 0, F.lit(0.0)).otherwise(n * F.log(n / (size * (a + b) / (m + r))))

    return 2 * (part(a, m) + part(b, r))


def top_characteristic(counts: DataFrame, group: str, k: int = 20) -> DataFrame:
    """The ``k`` best words of each group that are more common in it than outside.

    ``counts`` has ``word``, ``a``, ``b``, ``m`` and ``r``.  Adds ``score`` and ``rank``; scores that agree to six
    decimals are ties, which go to the word that sorts first.
    """
    expected = F.col("m") * (F.col("a") + F.col("b")) / (F.col("m") + F.col("r"))
    best = Window.partitionBy(group).orderBy(F.desc(F.round("score", 6)), "word")
    return (counts.where(F.col("a") > expected)
            .withColumn("score", log_likelihood(*map(F.col, ("a", "b", "m", "r"))))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
