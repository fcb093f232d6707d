"""Shared front ends: from a captured line table or the corpus to feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.functions.text import clean_text
from sentistream.operators.envelopes import valid_records
from sentistream.operators.features import FeatureSpec, featurize, with_record_id
from sentistream.sources.corpus import training_rows
from sentistream.sources.lines import read_corpus, read_lines

RECORD_KEYS = ["line_id", "batch_no", "piece_no", "rec_key"]
LINE_KEEP = RECORD_KEYS + ["label", "received_at"]
CORPUS_KEEP = ["tweet_id", "label", "posted_at"]


def line_records(spark: SparkSession, path: str) -> DataFrame:
    """Valid, cleaned records of a captured line table, each with a record id."""
    return with_record_id(valid_records(read_lines(spark, path)))


def line_features(spark: SparkSession, path: str, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Feature vectors of every valid record of a captured line table."""
    return featurize(line_records(spark, path), LINE_KEEP, spec)


def records_features(records: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Feature vectors of decoded line records that already carry a record id."""
    return featurize(records, LINE_KEEP, spec)


def corpus_records(spark: SparkSession, path: str) -> DataFrame:
    """Training rows of the corpus with cleaned ``text`` and a record id."""
    rows = training_rows(read_corpus(spark, path))
    return with_record_id(rows.select(*CORPUS_KEEP, clean_text(F.col("text")).alias("text")))


def archive_features(spark: SparkSession, path: str, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Feature vectors of every corpus message with text, whatever its label."""
    rows = read_corpus(spark, path).where(F.col("text").isNotNull())
    return featurize(with_record_id(rows.select(*CORPUS_KEEP, clean_text(F.col("text")).alias("text"))), CORPUS_KEEP, spec)


def corpus_features(spark: SparkSession, path: str, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Feature vectors of the corpus training rows."""
    return featurize(corpus_records(spark, path), CORPUS_KEEP, spec)
