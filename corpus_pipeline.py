"""From raw documents to piece ids: filter, deduplicate, mix and encode, one stage at a time.

Every stage takes the documents that the one before kept, decides over all of them and returns
documents with the same columns; the last returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.llm import queries
from buzzlens.llm.mixing import mixed_texts
from buzzlens.llm.repeats import remove_repeats
from buzzlens.llm.simhash import near_duplicates
from buzzlens.llm.toxicity import toxicity_score
from buzzlens.session import materialize, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below 0.7."""
    model = queries.toxicity_model(docs.select("doc_id", "text"),
                                   queries.table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text"))["score"] < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group, and documents without an id.

    Rows that repeat an id go only if all of them are copies of other documents.
    """
    copies = near_duplicates(docs, shingle=3, max_bits=2).groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copied")).where("copied")
    return docs.join(copies, "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that occur earlier; texts left without words go.

    Rows with the same id and text get the same result, that of the first.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeats(docs, length=20, others=others, copies_alike=True)
    return cut.where("n_removed < n_words or n_words = 0").withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that a mix of the sources takes; a document taken twice has two rows."""
    mixed = mixed_texts(docs, weights=queries.SOURCE_WEIGHTS)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each text."""
    return queries.encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("piece_ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
