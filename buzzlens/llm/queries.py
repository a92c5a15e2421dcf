"""Corpus jobs over the tables ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import base64
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.llm.lexical import rank_documents
from buzzlens.llm.lines import remove_repeated_lines
from buzzlens.llm.merkle import folded, leaf_digest, proof_digests, prove
from buzzlens.llm.mixing import mix_counts
from buzzlens.llm.ordering import write_training_order
from buzzlens.llm.pieces import PieceModel, encode_texts
from buzzlens.llm.quality import fit_quality, quality_score
from buzzlens.llm.repeats import remove_repeats
from buzzlens.llm.simhash import near_duplicates
from buzzlens.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from buzzlens.llm.vector_dedup import near_duplicate_vectors
from buzzlens.llm.vector_search import nearest_vectors
from buzzlens.session import run_dir

SOURCE_WEIGHTS = [5, 2, 1]
# How byte-pair tokenizers of this family split a text before merging.
TOKEN_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int,
             each_class: bool = False) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``most`` rows to learn from, or of each class.

    The rows are drawn from the labels alone, so they are few enough to broadcast and the
    texts need no shuffle.
    """
    rows = labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull()).select(
        F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    chosen = [part.orderBy(F.xxhash64("labelled_id")).limit(most) for part in (
        [rows.where(F.col("label") == y) for y in (0, 1)] if each_class else [rows])]
    return docs.join(F.broadcast(reduce(DataFrame.unionAll, chosen)),
                     F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from labels of the documents not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(labelled(docs, table(spark, tables_dir, "labels"), "quality", 4000))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the documents not held out, expecting as many toxic ones as their labels show."""
    share = labels.where(~held_out(F.col("doc_id"))).agg(F.avg("toxic")).first()[0]
    return fit_toxicity(docs, labelled(docs, labels, "toxic", 1500, each_class=True),
                        toxic_share=min(max(share or 0.1, 0.001), 0.999))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples that it rests on."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity_score(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int")
        .alias("predicted"), "found.examples", "found.cosines")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors of one label: links, group and the one kept."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def training_order(spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Write all documents' tokens as shuffled binary shards; one row for each sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}

    def tokenizer():
        import tiktoken

        model = tiktoken.Encoding("documents", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
        return model.encode_ordinary, len(ranks)

    docs = table(spark, tables_dir, "documents")
    return write_training_order(docs, tokenizer, out_dir or run_dir(spark, "training_order"),
                                key=b"documents")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def document_pieces(spark: SparkSession, tables_dir: str, *,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back the text."""
    return encoded_documents(table(spark, tables_dir, "documents"), tokenizer_dir)


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    model = PieceModel.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"],
                                         "piece_bpe_32k.model"))
    return encode_texts(docs, model).withColumn("n_ids", F.size("ids"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at 5 : 2 : 1 takes."""
    return mix_counts(table(spark, tables_dir, "documents"), weights=SOURCE_WEIGHTS)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of the words kept."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(table(spark, tables_dir, "documents"), length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to find leaked test questions."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"),
                          k=20)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document as boilerplate, and a digest of the lines kept."""
    return remove_repeated_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check a copy of the documents against a manifest; half of the copy has lost its line breaks."""
    def leaf(text: Column) -> Column:
        return leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copied = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = prove(table(spark, tables_dir, "documents"), leaf(F.col("text")), current=leaf(copied))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_digests(F.col("proof")), 256)
        .alias("proof_sha256"), folded(F.col("current"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
