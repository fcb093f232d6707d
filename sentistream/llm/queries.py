"""The operators applied to the whole tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.llm import (
    language,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    repeated_bytes,
    token_alignment,
    toxicity,
    url_filter,
    vector_dedup,
)


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many lines it has, how many of them ten documents or more share, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per piece of a document: its tokens' digest and its place in a sequence of 2048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    return packing.pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its number of five-word shingles and the group of documents that are at least 75 percent alike."""
    return ngram_join.similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per embedding: how many others are at least 0.95 alike by cosine, and the group they form."""
    return vector_dedup.link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: host, path, the deciding rule and whether it is allowed or blocked."""
    return url_filter.judge(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reading plan of all documents: which is read in which epoch, at what place and with what weight of its source."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mixing.mix(docs).select("doc_id", "source", "mix_weight", "mix_epoch", "mix_block", "mix_place")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the probabilities of low quality and of toxicity, and whether it is toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return toxicity.classify(docs, toxicity_chain(docs, sf_dir)).drop("text")


def toxicity_chain(docs: DataFrame, sf_dir: str) -> toxicity.Chain:
    """The chain from low quality to toxicity, fitted on the labels of the folder."""
    labels = docs.sparkSession.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.train(docs, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), ["low_quality", "toxic"])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its predicted language; a quarter of the documents, by their id, is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many bytes strings of 400 bytes found elsewhere cover, and a digest of the others."""
    kept = repeated_bytes.remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how the tokens of two tokenizers lie over each other, and how common its linked pairs are in all documents."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    index = token_alignment.write_index(spark.read.parquet(f"{sf_dir}/documents.parquet"), byte_level, pieces)
    return token_alignment.document_scores(index, token_alignment.pair_counts(index))
