"""MurmurHash3 buckets and Porter stems."""

import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from sentistream.functions.murmur import add_bucket, murmur3_signed
from sentistream.functions.porter import stem_words


def murmur3_reference(data: bytes, seed: int = 0) -> int:
    """Plain MurmurHash3_x86_32, as published, for comparison."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[:4 * n]):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_bucket_goldens(spark):
    df = spark.createDataFrame([(t,) for t in ["foo", "love", "good", "bad", "sunshin"]], "t string")
    got = {r.t: r.idx for r in add_bucket(df, "t", "idx", 1 << 20).collect()}
    assert got == {"foo": 670688, "love": 672777, "good": 98369, "bad": 697347, "sunshin": 38667}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=30))
def test_murmur_matches_reference(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = [r.h for r in murmur3_signed(df, "t", "h").collect()]
    assert got == [murmur3_reference(w.encode("utf-8")) for w in words]


STEMS = {
    "caresses": "caress", "ponies": "poni", "motoring": "motor", "hopping": "hop", "happy": "happi",
    "relational": "relat", "generalizations": "gener", "loving": "love", "sunshine": "sunshin",
    "ties": "tie", "dying": "die", "skies": "sky", "news": "news", "today": "today", "is": "is",
    "agreed": "agre", "feed": "feed", "plastered": "plaster", "bled": "bled", "sized": "size",
    "hoping": "hope", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "rationally": "ration", "triplicate": "triplic", "formative": "form",
    "electrical": "electr", "hopeful": "hope", "goodness": "good", "adjustment": "adjust",
    "adoption": "adopt", "controll": "control", "roll": "roll", "archaeology": "archaeolog",
    "innings": "inning", "cried": "cri", "bus": "bu", "a": "a", "syzygy": "syzygi",
}


def test_stem_goldens(spark):
    df = spark.createDataFrame([(w,) for w in STEMS], "token string")
    got = {r.token: r.stem for r in stem_words(df).collect()}
    assert got == STEMS


def test_plans_stay_small(spark):
    words = spark.createDataFrame([("loving",)], "token string")
    plan = add_bucket(stem_words(words), "stem", "idx", 1 << 20)._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 2000  # every query over text holds this plan, and the driver keeps it in memory
