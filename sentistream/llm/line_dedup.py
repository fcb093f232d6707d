"""Removal of lines that many documents share.

``LineRuns`` remembers how many documents hold each line.  It works like a log-structured store: every batch of documents adds one
run of (line hash, documents), sorted by hash; when a level holds ``FAN_IN`` runs they are merged into one run of the next
level.  A new batch is first anti-joined with the lines that have already reached the limit, so a line that is everywhere
costs nothing once it is settled.

``drop_shared_lines`` feeds a whole table through such runs, batch by batch, and then takes every line that reached the
limit out of every document.  All of it is DataFrame operations; line texts are never shuffled for counting, only two
64-bit hashes of each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.session import scratch_path

FAN_IN = 3
BATCHES = 4
MIN_DOCS = 10
SPACES = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; texts that are all ASCII take the quick built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def line_keys(text: Column) -> Column:
    """Per line of ``text`` the pair of hashes of its key, or null where nothing but space is left of it."""
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACES))
        return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b")))
    return F.transform(F.split(lower_ascii(text), "\n", -1), key)


class LineRuns:
    """How many documents hold each line, kept as levelled sorted runs in the shared folder."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, fan_in: int = FAN_IN):
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.folder = scratch_path(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run={self.written}"
        counts.sortWithinPartitions("a", "b").write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.schema("a long, b long, n long").parquet(p) for p in paths]
        return reduce(DataFrame.unionAll, runs).groupBy("a", "b").agg(F.sum("n").alias("n"))

    def shared(self) -> DataFrame | None:
        """The lines (a, b) that have reached ``min_docs`` documents so far; None before the first batch."""
        paths = [p for level in self.levels for p in level]
        return self._merged(paths).where(F.col("n") >= self.min_docs).select("a", "b") if paths else None

    def add(self, lines: DataFrame) -> None:
        """Count a batch: one row (a, b) for each document and different line in it."""
        settled = self.shared()
        fresh = lines if settled is None else lines.join(settled, ["a", "b"], "left_anti")
        self._write(fresh.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), 0)
        for level, paths in enumerate(self.levels):
            if len(paths) >= self.fan_in:
                self.levels[level] = []
                self._write(self._merged(paths), level + 1)


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, text: str = "text", key: str = "doc_id",
                      batches: int = BATCHES) -> DataFrame:
    """``docs`` with shared lines cut from ``text``, plus n_lines (before) and n_dropped.

    Lines are split at newline characters and compared without outer white space and with A-Z lower-cased.  Lines found in
    at least ``min_docs`` rows go from every row, blank lines always stay.  A null or empty text is one blank line and
    comes back as the empty text.  Every row counts as a document of its own, repeated rows and null keys included.
    """
    spark, given = docs.sparkSession, docs.columns
    docs = docs.toDF(*[f"c{i}" for i in range(len(given))])  # so that no column clashes with those made here
    text, key = (f"c{given.index(name)}" for name in (text, key))
    folder = scratch_path(spark, "line-hashes")
    body = F.coalesce(F.col(text), F.lit(""))
    row = [F.col(key).alias("_id"), F.xxhash64(body).alias("_hash")]
    (docs.select(*row, line_keys(body).alias("lines"), F.pmod(F.xxhash64(key, body), F.lit(batches)).cast("int").alias("batch"))
     .write.partitionBy("batch").parquet(folder))
    hashed = spark.read.schema(
        f"_id {docs.schema[key].dataType.simpleString()}, _hash long, lines array<struct<a:long,b:long>>, batch int").parquet(folder)

    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        found = hashed.where(F.col("batch") == batch).select(F.explode(F.array_distinct("lines")).alias("line"))
        runs.add(found.where("line IS NOT NULL").select("line.*"))

    places = hashed.select("_id", "_hash", F.posexplode("lines").alias("at", "line")).where("line IS NOT NULL")
    dropped = (places.select("_id", "_hash", "at", "line.*").join(runs.shared(), ["a", "b"])
               .groupBy("_id", "_hash").agg(F.collect_set("at").alias("_drop")))
    here = docs.withColumn(text, body).withColumn("_text_hash", F.xxhash64(text))
    joined = here.join(dropped, here[key].eqNullSafe(dropped["_id"]) & (here["_text_hash"] == dropped["_hash"]), "left")
    split = joined.withColumn("_lines", F.split(text, "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drop"))
    kept = F.when(F.col("_drop").isNull(), F.col(text)).otherwise(
        F.array_join(F.transform(stay, lambda i: F.col("_lines")[i]), "\n"))
    return split.select(*[(kept if c == text else here[c]).alias(name) for c, name in zip(docs.columns, given, strict=True)],
                        F.size("_lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"))
