"""Cleaning and tokenizing, on inputs written for the test."""

import pytest
from pyspark.sql import functions as F

from sentistream.functions import text as T

CLEAN_CASES = [
    ("RT @bob_1: Loving the #sunshine http://t.co/x1 today!!", "Loving the sunshine today"),
    ("I can't wait, it's 10:30pm on the 2nd", "can wait it on the"),
    ("PARTY at SMART mart", "PAY SMA mart"),
    ("meet at 5 am ah ad Ph rd AT", "meet rd"),
    ("mail me a@b.com or www.site.com", "mail me com or www site com"),
    ("café naïve 你好", "caf na ve"),
    ("snake_case _ __ x_1", "snake_case _ __ x_"),
    ("http https://a.b HTTP://A.B", "http HTTP"),
    ("R#T R1T gr8 b4", "gr"),
    ("&quot;so&quot; good &amp; fun :)", "quot so quot good amp fun"),
    ("line1\nline2\tend", "line line end"),
    ("http://a\u000bkeep me", "keep me"),
    ("@only http://x.y 123", ""),
    ("", ""),
    (None, None),
    (" \t  padded  ", "padded"),
    ("emoji \U0001F600 here", "emoji here"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_clean_text_goldens(spark):
    got = _apply(spark, T.clean_text, [c[0] for c in CLEAN_CASES])
    assert got == [c[1] for c in CLEAN_CASES]


@pytest.mark.parametrize("fn,inp,out", [
    (T.remove_retweet_marks, "PARTY RRTT rt Rt", "PAY RT rt Rt"),
    (T.remove_mentions, "a@b.com @ @x_1!", "a.com @ !"),
    (T.remove_urls, "http x http://a.b HTTP://c httpx", "http x  HTTP://c "),
    (T.remove_hash_marks, "#a ## b#", "a  b"),
    (T.replace_colons, "a:b::", "a b  "),
    (T.replace_non_word, "a-b\tc\U0001F600é_1", "a b c  _1"),
    (T.remove_digits, "a1b2 ٣", "ab ٣"),
    (T.remove_single_letters, "a bb x1 _x é a", " bb x1 _x é "),
    (T.remove_time_suffixes, "am pm at ah ad th nd st AT PM RD rd on x,m", " " * 11 + "rd on x"),
    (T.collapse_spaces, "a   b\t\tc ", "a b\t\tc "),
    (T.trim_text, " \t\x0ba b \r\n", "a b"),
    (T.strip_text, "\x1c\u0085 a\tb 　", "a\tb"),
])
def test_single_steps(spark, fn, inp, out):
    assert _apply(spark, fn, [inp]) == [out]


def test_cleaned_alphabet(spark):
    values = [c[0] for c in CLEAN_CASES if c[0] is not None] + ["  ~~ Über 12:00 ¡olé! \r\n"]
    for out in _apply(spark, T.clean_text, values):
        assert all(ch.isascii() and (ch.isalpha() or ch in "_ ") for ch in out)
        assert out == out.strip() and "  " not in out


def test_cleaning_ignores_outer_space(spark):
    base = ["Loving the #sunshine", "RT @x: ok"]
    padded = ["\t " + v + " \n" for v in base]
    assert _apply(spark, T.clean_text, base) == _apply(spark, T.clean_text, padded)


def test_tokenize(spark):
    got = _apply(spark, T.tokenize, ["cannot go Gonna", "", "wanna GIMME lemme gotta", "cannotx", None])
    assert got == [["can", "not", "go", "Gon", "na"], [], ["wan", "na", "GIM", "ME", "lem", "me", "got", "ta"],
                   ["cannotx"], None]


def test_tokenizing_searches_each_text_once(spark):
    df = spark.createDataFrame([("I cannot",)], "t string").select(T.tokenize("t").alias("tokens"))
    assert df._jdf.queryExecution().analyzed().toString().count("regexp_replace") == 1
