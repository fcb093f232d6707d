"""Readers for captured line streams and the flat labelled corpus.

Schemas are declared, never inferred: a capture is read the same way whether
it is a finished table or a folder that a stream keeps growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("batch_no", LongType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])
"""A captured line: producer sequence number, 5-second arrival interval, arrival time, raw text."""

CORPUS_SCHEMA = StructType([
    StructField("tweet_id", LongType()),
    StructField("label", LongType()),
    StructField("user_name", StringType()),
    StructField("posted_at", TimestampType()),
    StructField("text", StringType()),
])
"""A flat labelled message."""

CAPTURE_START = "2026-03-02 09:00:00"
"""Start of the capture's first 5-second interval (UTC)."""


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than the cluster has cores.

    A capture written as one file with one row group is read by one task;
    decoding and cleaning are CPU-heavy, so such a scan is spread first.  A
    large table already has at least that many splits and is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A captured line table."""
    return spread(spark.read.schema(LINE_SCHEMA).parquet(path), ["line_id", "batch_no"])


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of capture files as an unbounded stream, files taken in arrival order."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, seconds: int = 5) -> DataFrame:
    """A folder of plain text files as an unbounded stream of lines, in the columns of a capture.

    Bare lines carry no id and no time.  A line arrives when its file does, so its time is the file's, which a restart or a
    repeated micro-batch finds again; the interval follows from it.  The id is a hash of the file's name and the line.  It
    only settles the order of lines that arrive together: equal lines of a file share it, and each of them counts.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrived = F.col("_metadata.file_modification_time")
    return reader.load(folder).select(F.xxhash64("_metadata.file_name", "value").alias("line_id"), interval_of(arrived, seconds).alias("batch_no"),
                                      arrived.alias("received_at"), "value")


def whole_intervals(lines: DataFrame, late: str = "60 seconds", seconds: int = 5, parts: int = 64) -> DataFrame:
    """A stream of lines that may come late and out of order, as one that gives each interval's lines at once.

    An interval is complete when a line has arrived that is ``late`` younger than the interval's end; lines that come even
    later are dropped.  Until then the lines are kept in the stream's own state, which survives a restart.  An interval's
    lines are kept in ``parts`` groups, so that a busy interval doesn't fill one task.  A stream that ends releases its last
    intervals when a blank line with a later time follows.
    """
    part = F.pmod(F.xxhash64("line_id", "value"), F.lit(parts))
    line = F.struct(*[f.name for f in LINE_SCHEMA])
    return (lines.withWatermark("received_at", late).groupBy(F.window("received_at", f"{seconds} seconds"), part.alias("part"))
            .agg(F.collect_list(line).alias("lines")).select(F.inline("lines")))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The flat labelled corpus."""
    return spread(spark.read.schema(CORPUS_SCHEMA).parquet(path), ["tweet_id"])


def interval_of(received_at: F.Column, seconds: int) -> F.Column:
    """The 1-based processing-time interval of length ``seconds`` an arrival falls in."""
    start = F.lit(CAPTURE_START).cast("timestamp")
    micros = F.unix_micros(received_at) - F.unix_micros(start)
    return (F.floor(micros / F.lit(seconds * 1_000_000)) + 1).cast("bigint")
