"""MurmurHash3 (x86, 32-bit) of a string's UTF-8 bytes.

Spark's own ``hash`` is Murmur3 too, but with seed 42 and a different
treatment of the trailing bytes, so it cannot place terms in the buckets a
standard hashing vectorizer uses.

It is meant for a vocabulary, one evaluation per distinct term.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Constants of MurmurHash3_x86_32.
C1 = 0xCC9E2D51
C2 = 0x1B873593
MIX_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35
MASK32 = 0xFFFFFFFF


def _rotl32(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK32


def murmur3(data: bytes, seed: int = 0) -> int:
    """The signed 32-bit hash of ``data``."""
    h, whole = seed, len(data) // 4 * 4
    for (k,) in struct.iter_unpack("<I", data[:whole]):
        h ^= _rotl32(k * C1 & MASK32, 15) * C2 & MASK32
        h = (_rotl32(h, 13) * 5 + MIX_ADD) & MASK32
    h ^= _rotl32(int.from_bytes(data[whole:], "little") * C1 & MASK32, 15) * C2 & MASK32
    h ^= len(data)
    h = (h ^ h >> 16) * FMIX1 & MASK32
    h = (h ^ h >> 13) * FMIX2 & MASK32
    h ^= h >> 16
    return h - (1 << 32) if h >> 31 else h


def murmur3_signed(df: DataFrame, text_col: str, out_col: str, seed: int = 0) -> DataFrame:
    """Add ``out_col``: the signed 32-bit MurmurHash3 of ``text_col``'s UTF-8 bytes."""
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else murmur3(t.encode(), seed) for t in texts.to_pylist()], "int64")

    return df.select("*", F.arrow_udf(hashes, "bigint")(F.col(text_col)).alias(out_col))


def add_bucket(df: DataFrame, term_col: str, out_col: str, n_features: int) -> DataFrame:
    """Add ``out_col`` = |murmur3(term)| mod ``n_features`` (absolute value in 64 bits)."""
    hashed = murmur3_signed(df, term_col, "_h")
    return hashed.select(*[F.col(c) for c in df.columns],
                         (F.abs(F.col("_h")) % F.lit(n_features)).cast("int").alias(out_col))
