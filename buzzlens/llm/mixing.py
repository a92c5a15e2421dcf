"""Mix sources towards target weights.

Every source's documents are laid end to end and cut into blocks of a fixed number of words.  A source
gets as many slots of the mix as its target asks for, each slot draws the output shard it goes to, so a
shard's source counts are a multinomial draw, and a permutation of the source's block numbers says
which block fills which slot.  A source that needs more slots than it has blocks goes through all of
them before it repeats any, so no block is used more often than the limit allows.

Only DataFrame expressions are used.  Null and empty texts have size 0 and are never taken.  Draws
depend on ids and the seed alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.llm.text import WORD_PATTERN
from buzzlens.session import materialize, run_dir

CHUNK_ROWS = 4096
SLOT_CHUNK = 1 << 16


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """``source``, ``number``, ``source_size`` and ``target`` for each source of ``sizes``.

    Sources take the weights in turn, in code point order with null last.  Together they get
    ``share`` times all words, none more than ``most`` times its own; what a source cannot take
    goes to the others by weight.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.asc_nulls_last("source"))
    by_need = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.element_at(F.array(*map(F.lit, weights)),
                        (F.pmod(F.col("number"), F.lit(len(weights))) + 1).cast("int"))

    def left(total: str, used: str):
        return F.col(total) - F.coalesce(F.sum(used).over(by_need), F.lit(0))

    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("weight", turn).withColumn("most", most * F.col("source_size"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("all", share * F.sum("source_size").over(every))
            .withColumn("weights", F.sum("weight").over(every))
            # by rising need, a source is full if an even share of what is left would fill it
            .withColumn("full", left("all", "most") >= F.col("full_at") * left("weights", "weight"))
            .withColumn("level", (F.col("all") - F.sum(F.when(F.col("full"), F.col("most"))
                                                       .otherwise(0)).over(every))
                        / F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every))
            .select("source", "number", "source_size", F.when(F.col("full"), F.col("most"))
                    .otherwise(F.col("level") * F.col("weight")).cast("double").alias("target")))


def plan_mix(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source", *,
             weights: list[int], share: float = 1.5, most: float = 2.0, block_words: int = 64,
             shard_blocks: int = 65536, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in their source, and the mix's blocks.

    Documents have ``id``, ``number`` and ``start`` (source and first word's place in it), ``size``,
    ``source_size`` and ``target``.  The mix has a row for each slot: ``number``, ``block``, ``round``
    (0 the first time the block is used) and ``shard``.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    sizes = materialize(docs.select(
        F.col(id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")),
        f"{folder}/sizes")
    sources = materialize(source_targets(sizes, weights, share, most), f"{folder}/sources")
    # running totals in two steps, so that no task sorts all of a large source
    earlier = (Window.unboundedPreceding, -1)
    in_chunk = Window.partitionBy("number", "chunk").orderBy("id", "size").rowsBetween(*earlier)
    chunks = Window.partitionBy("number").orderBy("chunk").rowsBetween(*earlier)
    rows = (sizes.join(sources.withColumnRenamed("source", "name"),
                       F.col("source").eqNullSafe(F.col("name")))
            .withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(sizes.count() // CHUNK_ROWS + 1))))
    starts = rows.groupBy("number", "chunk").agg(F.sum("size").alias("total")).select(
        "number", "chunk", F.coalesce(F.sum("total").over(chunks), F.lit(0)).alias("chunk_start"))
    placed = rows.join(starts, ["number", "chunk"]).select(
        "id", "number", "size", "source_size", "target",
        (F.col("chunk_start") + F.coalesce(F.sum("size").over(in_chunk), F.lit(0))).alias("start"))

    shards = F.ceil(F.lit(share) * _total(sources) / (block_words * shard_blocks))
    return materialize(placed, f"{folder}/placed"), _slots(sources, block_words, seed).select(
        "number", "block", "round",
        F.pmod(F.xxhash64("number", "round", "slot", F.lit(seed)), shards).alias("shard"))


def _slots(sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """``number``, ``round``, ``slot`` and ``block``: which block of its source fills each slot of a round.

    Every round puts a source's blocks in a new order, that of their hashes, and takes as many as the source
    still needs.  The order is made in ranges of hashes, so that no task sorts a whole source.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    needed = F.round(blocks * F.col("target") / F.col("source_size")).cast("long")
    block = F.explode(F.sequence("first", F.least("blocks", F.col("first") + SLOT_CHUNK) - 1))
    order = F.xxhash64("number", "round", "block", F.lit(seed))
    drawn = (sources.where("source_size > 0")
             .select("number", blocks.alias("blocks"), needed.alias("needed")).where("needed > 0")
             .withColumn("round", F.explode(F.sequence(
                 F.lit(0), F.ceil(F.col("needed") / F.col("blocks")).cast("int") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1,
                                                       F.lit(SLOT_CHUNK).cast("long"))))
             .repartition("number", "round", "first")
             .select("number", "round", "blocks", "needed", block.alias("block"))
             .withColumn("order", order)
             .withColumn("range", F.shiftright(
                 F.shiftrightunsigned("order", 33) * F.ceil(F.col("blocks") / SLOT_CHUNK), 31)))
    turn = ["number", "round"]
    before = Window.partitionBy(*turn).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy(*turn, "range").count().select(
        *turn, "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*turn, "range").orderBy("order", "block"))
    return drawn.withColumn("place", within).join(starts, [*turn, "range"]).withColumn(
        "slot", F.col("start") + F.col("place") - 1).where(
        F.col("round") * F.col("blocks") + F.col("slot") < F.col("needed")).select(
        *turn, "slot", "block")


def _total(sources: DataFrame) -> int:
    return sources.agg(F.sum("source_size")).first()[0] or 1


def taken_spans(placed: DataFrame, mix: DataFrame, block_words: int = 64) -> DataFrame:
    """The documents' parts in the mix: ``id``, ``number``, ``start``, ``round``, ``shard``, and
    ``first`` and ``n_words``, the part's place in the document."""
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    block_start = F.col("block") * block_words
    first = F.greatest(block_start - F.col("start"), F.lit(0))
    end = F.least(block_start + block_words - F.col("start"), F.col("size"))
    parts = placed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
    # the slots come from a small table, so Spark takes them for few and would broadcast them
    return parts.join(mix.hint("merge"), ["number", "block"]).select(
        "id", "number", "start", "round", "shard", first.alias("first"),
        (end - first).alias("n_words"))


def mix_counts(docs: DataFrame, id: str = "doc_id", *, weights: list[int], **options) -> DataFrame:
    """``id``, ``size``, ``source_size``, ``target`` (its source's) and ``taken``, the words of the
    document that the mix holds, repeats counted."""
    placed, mix = plan_mix(docs, id=id, weights=weights, **options)
    taken = taken_spans(placed, mix).groupBy("id", "number", "start").agg(
        F.sum("n_words").alias("taken"))
    return placed.join(taken, ["id", "number", "start"], "left").select(
        F.col("id").alias(id), "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
        .alias("taken"))


def mixed_texts(docs: DataFrame, text: str = "text", id: str = "doc_id", *, weights: list[int],
                **options) -> DataFrame:
    """``docs`` as the mix holds them: a row for each document and round, its text cut to the blocks
    taken in that round.  ``id`` must be unique."""
    placed, mix = plan_mix(docs, text, id, weights=weights, **options)
    spans = taken_spans(placed, mix).groupBy(F.col("id").alias("span_id"), "round").agg(
        F.sum("n_words").alias("span_words"),
        F.array_sort(F.collect_list(F.struct("first", "n_words"))).alias("spans"))
    pieces = F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN}[\\x20\\x09-\\x0D]*)"), 1)
    # passed on as an array's one element, so that a text is split once and not for each span
    cut = F.transform(F.array(pieces), lambda words: F.array_join(F.transform(
        "spans", lambda s: F.array_join(
            F.slice(words, s["first"].cast("int") + 1, s["n_words"].cast("int")), "")), ""))[0]
    whole = F.col("span_words") == F.regexp_count(text, F.lit(WORD_PATTERN))
    return (docs.join(spans, F.col(id) == F.col("span_id"))
            .withColumn(text, F.when(whole, F.col(text)).otherwise(cut)).select(*docs.columns))
