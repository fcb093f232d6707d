"""Document fingerprints by MinHash.

A text's signature is the least value of each of ``PERMUTATIONS`` universal hash
permutations over the hashes of its word shingles.  The share of equal places
in two signatures estimates the Jaccard likeness of the shingle sets.

``fingerprint`` adds printable signatures to a table.  ``near_duplicates`` cuts
the signatures into bands, compares texts that agree in a band with one text of
that band's bucket, and verifies each such pair by its true Jaccard likeness.
Further rounds take other texts of the bucket, and the last one compares all that
are still in different groups, so no similar pair of a bucket stays apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentistream.llm.shingles import Shingler
from sentistream.llm.similar import components, verified
from sentistream.session import cut_lineage

PERMUTATIONS = 128
BAND_ROWS = 4
PIVOT_ROUNDS = 2
_ROWS = 512  # shingles permuted at once, so that the products stay in the processor's cache


class MinHasher:
    """Signatures of Arrow arrays of texts; make one in each task."""

    def __init__(self, permutations: int = PERMUTATIONS):
        rng = np.random.default_rng(7)
        self.shingler = Shingler()
        self.factor = rng.integers(0, 2**32, permutations, dtype=np.uint32) | np.uint32(1)
        self.shift = rng.integers(0, 2**32, permutations, dtype=np.uint32)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """One row of 32-bit minima per text; a text without words has the highest value in every place."""
        out = np.full((len(texts), len(self.factor)), 2**32 - 1, np.uint32)
        for start, hashes, offsets in self.shingler.hashed(texts):
            keys = (hashes >> np.uint64(32)).astype(np.uint32)
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), start):
                for k in range(a, b, _ROWS):
                    permuted = np.multiply.outer(keys[k : min(k + _ROWS, b)], self.factor)
                    permuted += self.shift
                    np.minimum(out[i], permuted.min(axis=0), out=out[i])
        return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard likeness of the texts behind two arrays of signatures, row by row."""
    return (left == right).mean(axis=-1)


def printable(signatures: np.ndarray) -> list[str]:
    """The signatures as strings: the low 16 bits of every minimum in hexadecimal."""
    low = signatures.astype(">u2")
    return [row.tobytes().hex() for row in low]


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the printable signature of column ``text`` as column ``name``.

    Equal texts get equal fingerprints.  Null, empty and white-space texts share one.
    """
    schema = docs.drop(name).select("*", F.lit("").alias(name)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher()
        for batch in batches:
            prints = printable(hasher.signatures(batch.column(text)))
            kept = {c: batch.column(c) for c in batch.schema.names if c != name}
            yield pa.RecordBatch.from_pydict({**kept, name: pa.array(prints, pa.string())})

    return docs.mapInArrow(add, schema)


def near_duplicates(docs: DataFrame, threshold: float = 0.75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs (left_id, right_id, jaccard) of texts whose shingle sets are at least ``threshold`` alike.

    The pairs link all similar texts that share a bucket into groups, directly or
    through others.  Texts that are already in one group are not compared again,
    so a group of copies doesn't give all its pairs.
    Texts without words and rows without a key pair with nothing.  Repeated rows
    count once.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    rows = rows.groupBy("id").agg(F.min("text").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher()
        for batch in batches:
            signatures = hasher.signatures(batch.column("text"))
            some = np.flatnonzero((signatures != 2**32 - 1).any(axis=1))
            bands = signatures[some].reshape(len(some), -1, BAND_ROWS)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(np.repeat(batch.column("id").to_numpy()[some], bands.shape[1])),
                "band": pa.array(np.tile(np.arange(bands.shape[1], dtype=np.int32), len(some))),
                "bucket": pa.array([b.tobytes() for row in bands for b in row], pa.binary()),
            })

    bands = rows.mapInArrow(cut, "id long, band int, bucket binary")
    bucket = Window.partitionBy("band", "bucket")
    shared = cut_lineage(bands.withColumn("n", F.count(F.lit(1)).over(bucket)).where("n > 1").drop("n"))
    links: list[DataFrame] = []
    here = shared.withColumn("component", F.col("id"))
    for turn in range(PIVOT_ROUNDS + 1):
        if links:
            groups = components(reduce(DataFrame.unionAll, links))
            here = cut_lineage(shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
                               .withColumn("several", F.min("component").over(bucket) != F.max("component").over(bucket))
                               .where("several").drop("several"))
            if here.isEmpty():
                break
        if turn < PIVOT_ROUNDS:
            rank = F.xxhash64(F.lit(turn), "id") if turn else F.col("id")  # one order for all buckets
            met = here.withColumn("other", F.min(F.struct(rank.alias("rank"), "id", "component")).over(bucket))
        else:
            met = here.join(here.select("band", "bucket", F.struct("id", "component").alias("other")), ["band", "bucket"])
        pairs = cut_lineage(met.where(F.col("component") != F.col("other.component")).select(
            F.least("id", "other.id").alias("left_id"), F.greatest("id", "other.id").alias("right_id")).distinct())
        links.append(cut_lineage(verified(pairs, rows, 0).where(F.col("jaccard") >= threshold)))
    return reduce(DataFrame.unionAll, links)
