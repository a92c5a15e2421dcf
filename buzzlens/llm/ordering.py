"""Token sequences in training order, as binary shards.

Documents become tokens, joined end to end and cut into sequences of one length.  A keyed Feistel
network permutes the sequence numbers; where it leaves their range it is applied again until it
returns (cycle walking), so it assigns each sequence its own slot.  Slots fill the shards in order.

A shard is one file of records of fixed length: the tokens as little-endian unsigned 16-bit
numbers, then a line feed.  Slot ``s`` starts at ``(s % shard_rows) * stride`` of shard
``s // shard_rows``, so a reader streams a shard, or goes on where it stopped.

Null and empty texts add only the end token.  The last sequence of each input partition is filled up
with end tokens.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.session import materialize

ROUNDS = 4


def permuted(numbers: np.ndarray, size: int, key: bytes) -> np.ndarray:
    """The place of each number below ``size`` in the order that ``key`` sets."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = [np.uint64(int.from_bytes(hashlib.blake2b(key, digest_size=8, salt=bytes([r])).digest(),
                                     "little")) for r in range(ROUNDS)]
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            x = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((x >> np.uint64(40)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def slot_of(number: Column, size: int, key: bytes) -> Column:
    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(np.int64), size, key))

    return slot(number)


def sequences(docs: DataFrame, tokenizer, text: str, id: str, length: int) -> DataFrame:
    """``part``, ``number`` within it, ``doc_ids`` and ``tokens`` (binary) of each sequence.

    ``tokenizer()`` returns a function from a text to its ids, and the end token's id.
    """
    def pack(batches):
        encode, end = tokenizer()
        tokens, ids, number = np.zeros(0, np.uint16), np.zeros(0, np.int64), 0
        for batch in batches:
            for lo in range(0, len(batch), 256):
                rows = batch.iloc[lo:lo + 256]
                found = [np.array([*encode(t), end] if t else [end], np.uint16)
                         for t in rows["text"]]
                tokens = np.concatenate([tokens, *found])
                ids = np.concatenate([ids, np.repeat(rows["id"].to_numpy(np.int64),
                                                     [len(x) for x in found])])
                full = len(tokens) // length
                if full:
                    yield cut(tokens[:full * length], ids[:full * length], number, batch["part"][0])
                    tokens, ids, number = tokens[full * length:], ids[full * length:], number + full
        if len(tokens):
            fill = length - len(tokens)
            yield cut(np.pad(tokens, (0, fill), constant_values=end),
                      np.pad(ids, (0, fill), mode="edge"), number, batch["part"][0])

    def cut(tokens: np.ndarray, ids: np.ndarray, number: int, part: int) -> pd.DataFrame:
        rows = tokens.astype("<u2").reshape(-1, length)
        return pd.DataFrame({"part": part, "number": np.arange(len(rows)) + number,
                             "doc_ids": [list(dict.fromkeys(x.tolist()))
                                         for x in ids.reshape(-1, length)],
                             "tokens": [x.tobytes() for x in rows]})

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"),
                       F.spark_partition_id().alias("part")).mapInPandas(
        pack, "part int, number long, doc_ids array<long>, tokens binary")


def write_training_order(docs: DataFrame, tokenizer, folder: str, *, key: bytes,
                         text: str = "text", id: str = "doc_id", length: int = 1024,
                         shard_rows: int = 16384) -> DataFrame:
    """Write the shards to ``folder`` and return ``slot``, ``shard``, ``place`` (first byte) and
    ``doc_ids`` of each sequence.

    The sequences are kept by the executors between counting and writing; a lost executor's
    part is made again from the documents, whose partitions must not change meanwhile, as is
    the case for a table that is read from files.
    """
    made = sequences(docs, tokenizer, text, id, length).persist(StorageLevel.MEMORY_AND_DISK)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(made.groupBy("part").agg(F.count("*").alias("n")), f"{folder}/parts")
    size = parts.agg(F.sum("n")).first()[0] or 0
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    slots = made.join(F.broadcast(starts), "part").withColumn(
        "slot", slot_of(F.col("start") + F.col("number"), size, key)).withColumn(
        "shard", F.floor(F.col("slot") / shard_rows))
    (slots.select("shard", "slot", F.col("tokens").cast("string").alias("value"))
     .repartitionByRange(max(1, -(-size // shard_rows)), "shard")
     .sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").mode("overwrite").text(f"{folder}/shards"))
    order = materialize(slots.select(
        "slot", "shard", (F.col("slot") % shard_rows * (2 * length + 1)).alias("place"),
        "doc_ids"), f"{folder}/order")
    made.unpersist()
    return order
