"""A keyed state table updated by merges, with a log of merged batch ids.

Each merge adds a set of per-key sums: an existing key gains the sum, a new
key is inserted.  Batches whose id is already in the log are skipped, so a
batch delivered twice is merged once.  Every merge writes a new state
version next to the log entries it covers, and a commit row last; readers
only ever see committed versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.streaming.store import read_or_none


class KeyedState:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], value: str):
        self.spark, self.root, self.keys, self.value = spark, root.rstrip("/"), keys, value

    def _latest(self) -> int | None:
        commits = read_or_none(self.spark, f"{self.root}/commits")
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def read(self) -> DataFrame:
        """The newest committed state (empty before the first merge)."""
        v = self._latest()
        if v is None:
            return self.spark.createDataFrame([], ", ".join(f"{k} bigint" for k in self.keys) + f", {self.value} double")
        return self.spark.read.parquet(f"{self.root}/state/version={v}")

    def merged_ids(self) -> DataFrame | None:
        v = self._latest()
        log = read_or_none(self.spark, f"{self.root}/log")
        if v is None or log is None:
            return None
        return log.where(F.col("version") <= v).drop("version")

    def merge(self, sums: DataFrame, batch_col: str) -> int:
        """Merge the sums of batches not merged before; returns the new version (or the old one)."""
        v = self._latest() or 0
        seen = self.merged_ids()
        fresh = sums if seen is None else sums.join(seen, batch_col, "left_anti")
        fresh = fresh.persist()
        ids = fresh.select(batch_col).distinct()
        if ids.limit(1).count() == 0:
            fresh.unpersist()
            return v
        delta = fresh.groupBy(*self.keys).agg(F.sum(self.value).alias("_add"))
        state = self.read()
        new = (state.join(delta, self.keys, "full_outer")
               .select(*self.keys, (F.coalesce(F.col(self.value), F.lit(0.0)) + F.coalesce("_add", F.lit(0.0)))
                       .alias(self.value)))
        nv = v + 1
        new.write.mode("overwrite").parquet(f"{self.root}/state/version={nv}")
        ids.write.mode("overwrite").parquet(f"{self.root}/log/version={nv}")
        self.spark.createDataFrame([(nv,)], "version bigint").write.mode("append").parquet(f"{self.root}/commits")
        fresh.unpersist()
        return nv
