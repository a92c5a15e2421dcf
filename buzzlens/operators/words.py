"""Related words: tokenising, normalising, counting and ranking.

The tracker cuts text at line breaks and single spaces, applies an ordered
list of deletions and lower-cases each token, turns stop words into the empty
word (which is still counted), counts words per keyword and batch, keeps the
top 22 and only then drops the empty word and the keyword itself.

Counting is a hash aggregate with a map-side partial step, which absorbs the
heavy skew on the empty word and on common words before the shuffle.  Ranking
uses a row_number window whose limit Spark applies on both sides of the
shuffle, so each task sends at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.functions.text import normalize_word, word_tokens
from buzzlens.operators.payloads import allow_repeated_fields, whole_json
from buzzlens.operators.util import bounded_broadcast

# Words kept per keyword and batch before the empty word and the keyword are
# removed; a snapshot therefore holds 20 to 22 words when enough are seen.
BATCH_TOP_K = 22


def stop_word_set(stop_lists: DataFrame, lang: str = "en") -> DataFrame:
    """The distinct words of one language's stop list (exact text).

    The body must be a JSON array of strings; anything else gives no words.
    """
    allow_repeated_fields(stop_lists)
    lists = stop_lists.where(F.col("lang") == lang).select(whole_json("body").alias("list"))
    items = F.expr("try_variant_get(list, '$', 'array<variant>')")
    strings = F.forall(items, lambda x: F.call_function("schema_of_variant", x) == "STRING")
    words = F.when(strings, F.expr("try_variant_get(list, '$', 'array<string>')"))
    return lists.select(F.explode(words).alias("word")).distinct()


def word_rows(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per token of ``text_col``: adds ``pos`` (0-based) and ``word``.

    Empty tokens are kept (two spaces give one), and every token is
    normalised.  The text column itself is dropped.
    """
    exploded = df.select(*[c for c in df.columns if c != text_col],
                         F.posexplode(word_tokens(F.col(text_col))).alias("pos", "_token"))
    return exploded.withColumn("word", normalize_word(F.col("_token"))).drop("_token")


def blank_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace each stop word by '' and keep the row."""
    stops = bounded_broadcast(stop_words.select(F.col("word").alias("_stop")).distinct())
    joined = words.join(stops, words["word"] == stops["_stop"], "left")
    return (joined.withColumn("word", F.when(F.col("_stop").isNotNull(), F.lit("")).otherwise(F.col("word")))
            .drop("_stop"))


def drop_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words (exact match) with a broadcast anti-join."""
    stops = bounded_broadcast(stop_words.select(F.col("word").alias("_stop")).distinct())
    return words.join(stops, words["word"] == stops["_stop"], "left_anti")


def count_words(words: DataFrame, group_cols: list[str]) -> DataFrame:
    """cnt = occurrences of each word per group, '' included."""
    return words.groupBy(*group_cols, "word").agg(F.count("*").alias("cnt"))


def rank_words(counts: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Keep ranks 1..k per group: count descending, then word ascending."""
    order = Window.partitionBy(*group_cols).orderBy(F.desc("cnt"), F.asc("word"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_batch_words(words: DataFrame, group_cols: list[str] | None = None,
                    k: int = BATCH_TOP_K) -> DataFrame:
    """Per keyword and batch: the top k words, '' and the keyword included.

    ``words`` holds keyword, batch_id, batch_ts and word (stop words already
    blanked).  Every batch with a message keeps at least one row here, since
    any text yields at least one (possibly empty) word.
    """
    group_cols = group_cols or ["keyword", "batch_id", "batch_ts"]
    return rank_words(count_words(words, group_cols), group_cols, k)


def _survives() -> Column:
    """The cut words that stay: not '' and not the keyword (exact test)."""
    return (F.col("word") != "") & (F.col("word") != F.col("keyword"))


def surviving_words(top: DataFrame) -> DataFrame:
    """Drop '' and the keyword from the cut top words."""
    return top.where(_survives())


def batch_snapshots(words: DataFrame, group_cols: list[str] | None = None,
                    k: int = BATCH_TOP_K) -> DataFrame:
    """Per keyword and batch: top k words, then drop '' and the keyword.

    The keyword test is exact, so it removes only the lower-cased keyword
    form the words share.
    """
    return surviving_words(top_batch_words(words, group_cols, k))


def pack_top_words(top: DataFrame, group_cols: list[str] | None = None,
                   with_ranks: bool = False) -> DataFrame:
    """Fold each batch's surviving words into one map, in rank order.

    ``top`` is the unfiltered cut (``top_batch_words``), so every batch that
    had messages is present; a batch whose words were all removed gets an
    empty map.  Each group holds at most k rows.  ``with_ranks`` adds ``words``,
    the same entries with their ranks in the cut.
    """
    group_cols = group_cols or ["keyword", "batch_id", "batch_ts"]
    kept = F.array_sort(F.collect_list(F.when(_survives(), F.struct("rank", "word", "cnt"))))
    related = F.map_from_entries(F.transform("words", lambda e: F.struct(
        e["word"].alias("k"), e["cnt"].alias("v")))).cast("map<string,bigint>").alias("related_keywords")
    return top.groupBy(*group_cols).agg(kept.alias("words")).select(
        *group_cols, related, *(["words"] if with_ranks else []))
