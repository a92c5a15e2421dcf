"""Selecting the messages that mention tracked keywords.

A message matches keyword k when its language equals k's and k is one of the
maximal runs of Unicode letters, digits and underscores in the lower-cased
text.  Matching explodes each message's distinct tokens and equi-joins them to
the keyword table, which is broadcast after a size check: the scan, the split
and the join run in one pipelined stage with no shuffle of the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.functions.text import keyword_tokens
from buzzlens.operators.util import bounded_broadcast

# Characters that a keyword is filed under when it may stand anywhere in a text.
PIECE = 3


def tracked_keywords(watchlist: DataFrame) -> DataFrame:
    """Distinct (keyword, lang): keywords lower-cased and trimmed."""
    return (watchlist
            .select(F.lower(F.trim("keyword")).alias("keyword"), F.col("lang").alias("kw_lang"))
            .where((F.col("keyword") != "") & F.col("kw_lang").isNotNull())
            .distinct())


def match_keywords(messages: DataFrame, keywords: DataFrame) -> DataFrame:
    """One row per message row and matching keyword (repeats kept).

    A message mentioning k twice still gives one row for k; a redelivered
    message gives one row per delivery.  Adds column ``keyword``.
    """
    kws = bounded_broadcast(keywords)
    tokens = (messages
              .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
              .withColumn("_token", F.explode(keyword_tokens(F.col("text")))))
    joined = tokens.join(kws, (tokens["_token"] == kws["keyword"]) & (tokens["lang"] == kws["kw_lang"]))
    return joined.drop("_token", "kw_lang")


def _pieces(text: Column, size: int) -> Column:
    """The distinct runs of ``size`` characters of a text."""
    def runs(chars: Column) -> Column:
        return F.transform(F.slice(chars, 1, F.greatest(F.size(chars) - size + 1, F.lit(0))),
                           lambda c, i: F.concat(c, *(F.get(chars, i + k) for k in range(1, size))))

    # passed on as an array's one element, so that a text is taken apart once and not for each run
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.array_distinct(F.transform(F.array(chars), runs)[0])


def match_substrings(messages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Messages whose lower-cased text contains the keyword anywhere.

    This also serves phrases and parts of longer words.  Each keyword is filed under its first characters
    (``PIECE`` of them, or all of a shorter one), and a message meets only the keywords filed under a run of
    characters that it has.  So the work does not grow with keywords that the text cannot hold.
    """
    head = F.substring("keyword", 1, PIECE)
    kws = bounded_broadcast(keywords.select("keyword", "kw_lang", head.alias("head")))
    sizes = [row[0] for row in keywords.select(F.length(head)).distinct().collect()]  # at most PIECE
    msgs = messages.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    lowered = F.lower("text")
    runs = F.flatten(F.array(*(_pieces(lowered, n) for n in sorted(sizes)), F.array().cast("array<string>")))
    found = msgs.withColumn("_piece", F.explode(runs)).join(
        kws, (F.col("_piece") == F.col("head")) & (F.col("lang") == F.col("kw_lang"))
        & lowered.contains(F.col("keyword")))
    return found.drop("_piece", "head", "kw_lang")


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Collapse redeliveries: one row per (message_id, keyword).

    Copies of a message are identical rows, so grouping on all the columns
    gives one row per pair, as a keys-only hash aggregate that combines
    copies map-side.  Every column is shuffled, so select those needed first.
    """
    return matches.distinct()


def pair_overlap(matches: DataFrame) -> DataFrame:
    """Distinct messages mentioning both keywords of each keyword pair.

    Each message's distinct keywords are collected (one shuffle by message;
    copies of a message collapse map-side) and its pairs are generated from
    the sorted set, so keyword_a < keyword_b.  A message yields at most
    k(k-1)/2 pairs for the k tracked keywords it mentions, a bound set by the
    watchlist, not by the data.
    """
    kws = F.col("_kws")
    per_message = matches.groupBy("message_id").agg(F.array_sort(F.collect_set("keyword")).alias("_kws"))
    pairs = F.flatten(F.transform(kws, lambda a, i: F.transform(
        F.slice(kws, i + 2, F.size(kws)),
        lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")))))
    return (per_message.select(F.explode(pairs).alias("p"))
            .groupBy("p.keyword_a", "p.keyword_b")
            .agg(F.count("*").alias("message_cnt")))
