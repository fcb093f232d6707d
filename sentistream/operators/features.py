"""From cleaned text to L2-normalized hashed term vectors.

Stemming and hashing depend only on the word, so both run once per distinct
lower-case token (the *vocabulary*), never per occurrence:

    records --tokenize--> one row of tokens per record, written once
    tokens --distinct--> vocabulary --Porter stem, keep terms, MurmurHash3 bucket--> (token, stem, idx)
    tokens LOOK UP vocabulary --regroup once--> sparse vector per record

A vocabulary under a row limit is broadcast.  Of a larger one, only the tokens
that hold at least a limit-th of all occurrences each are; there can be no
more of them than the limit.  The others are joined by a shuffle, in which no
token is frequent enough to fill a task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentistream import N_FEATURES
from sentistream.functions.murmur import add_bucket
from sentistream.functions.porter import stem_words
from sentistream.functions.text import tokenize
from sentistream.session import store

STOP_TERMS = ("english",)
"""The stop list the hashing step uses: a set holding the one word "english"."""

FEATURE_TYPE = "array<struct<idx:int,value:double>>"
RID = "_rid"


@dataclass(frozen=True)
class FeatureSpec:
    """Settings of the term-hashing feature space."""

    n_features: int = N_FEATURES
    stop_terms: tuple[str, ...] = STOP_TERMS
    broadcast_vocab_rows: int = 2_000_000


def with_record_id(records: DataFrame) -> DataFrame:
    """Give every row a unique id.  Call it on a deterministic input (a scan or a
    written table), before any shuffle, so that a recomputed partition gets the
    same ids again."""
    return records.withColumn(RID, F.monotonically_increasing_id())


def record_tokens(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record with its lower-case ``tokens`` in text order, written to the shared folder.

    The vocabulary and the vectors both read the written rows, so the text is decoded and cleaned once.
    """
    return store(records.select(RID, *keep, tokenize(F.lower("text")).alias("tokens")), "tokens")


def vocabulary(tokens: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Distinct lower-case tokens with their count, stem, term and bucket, written to the shared folder.

    ``term`` is the stem when it has two or more word characters and is not a
    stop term; ``idx`` is its bucket, null when there is no term.
    """
    counted = tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    stemmed = stem_words(counted, "token", "stem")
    term = F.when(F.col("stem").rlike(r"^\w\w+$") & ~F.col("stem").isin(*spec.stop_terms), F.col("stem"))
    with_term = stemmed.withColumn("term", term)
    return store(add_bucket(with_term, "term", "idx", spec.n_features), "vocabulary")


def look_up(tokens: DataFrame, vocab: DataFrame, column: str, keep: list[str], spec: FeatureSpec = FeatureSpec(),
            places: bool = False) -> DataFrame:
    """Per record its ``keep`` columns and ``found``: the vocabulary ``column`` of its tokens, unordered, nulls left out.

    With ``places`` each is a struct of the token's position and the ``value``, which takes about twice as long to regroup.
    """
    # Place 0 stands for the record itself: it alone carries the record's columns, and is there without any token.
    own = F.when(F.col("pos") == 0, F.struct(*keep, F.lit(0).alias("_place")))
    spots = (tokens.select(RID, *keep, F.posexplode(F.concat(F.array(F.lit(None).cast("string")), "tokens")).alias("pos", "token"))
             .select(RID, "pos", "token", own.alias("_own")))
    size = vocab.agg(F.count(F.lit(1)).alias("tokens"), F.sum("n").alias("places")).first()
    side, limit = vocab.select("token", F.col(column).alias("_value"), "n"), spec.broadcast_vocab_rows
    if size["tokens"] <= limit:
        joined = spots.join(F.broadcast(side.drop("n")), "token", "left")
    else:
        frequent = F.col("n") * limit >= size["places"]
        marked = spots.join(F.broadcast(side.where(frequent)), "token", "left")
        done = F.col("n").isNotNull() | F.col("token").isNull()
        others = marked.where(~done).drop("_value", "n").join(side.where(~frequent), "token", "left")
        joined = marked.where(done).unionByName(others)
    value = F.when(F.col("_value").isNotNull(), F.struct("pos", F.col("_value").alias("value"))) if places else F.col("_value")
    per_record = joined.groupBy(RID).agg(F.first("_own", ignorenulls=True).alias("_own"), F.collect_list(value).alias("found"))
    return per_record.select(RID, *[F.col("_own")[c].alias(c) for c in keep], "found")


def bucket_counts(tokens: DataFrame, vocab: DataFrame, keep: list[str], spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Per record, ``counts``: the number of its terms in each bucket that has any, sorted by ``idx``."""
    buckets = look_up(tokens, vocab, "idx", keep, spec).withColumn("_idx", F.sort_array("found"))
    # Equal buckets stand together; each run's length is the distance to the next run's start.  Most short texts have no
    # equal buckets, and need no runs.
    single = F.size(F.array_distinct("_idx")) == F.size("_idx")
    start = F.transform("_idx", lambda x, i: F.when((i == 0) | (F.get("_idx", i - 1) != x), i))
    runs = buckets.withColumn("_starts", F.when(~single, F.array_compact(start)))
    ones = F.transform("_idx", lambda x: F.struct(x.alias("idx"), F.lit(1).cast("bigint").alias("n")))
    counts = F.when(F.col("_starts").isNull(), ones).otherwise(F.transform("_starts", lambda s, k: F.struct(
        F.get("_idx", s).alias("idx"), (F.coalesce(F.get("_starts", k + 1), F.size("_idx")) - s).cast("bigint").alias("n"))))
    return runs.select(RID, *keep, _once(counts).alias("counts"))


def _once(value: F.Column) -> F.Column:
    """``value`` behind a generator, which the optimizer doesn't merge with later steps; a filter there would compute it again."""
    return F.explode(F.array(value))


def normalize(counts: F.Column) -> F.Column:
    """Scale an ``array<struct<idx, n>>`` to unit Euclidean length (empty stays empty)."""
    norm = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x["n"] * x["n"]))
    # The norm enters the lambda as the only element of an array, so it is computed once a record.
    return F.flatten(F.transform(F.array(norm), lambda length: F.transform(
        counts, lambda x: F.struct(x["idx"].cast("int").alias("idx"), (x["n"] / length).cast("double").alias("value")))))


def featurize(records: DataFrame, keep: list[str], spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Cleaned records (column ``text``) to ``keep`` columns plus ``features``.

    Every input row gives one output row, including rows whose text has no
    terms (empty ``features``).  ``records`` must already carry ``_rid``
    (see ``with_record_id``); the output keeps it.
    """
    tokens = record_tokens(records, keep)
    return vectors(tokens, vocabulary(tokens, spec), keep, spec)


def vectors(tokens: DataFrame, vocab: DataFrame, keep: list[str], spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """The normalized ``features`` of tokenized records, sorted by ``idx``."""
    return bucket_counts(tokens, vocab, keep, spec).select(RID, *keep, _once(normalize(F.col("counts"))).alias("features"))


def stems_by_record(records: DataFrame, keep: list[str], spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Each record's tokens, lower-cased and stemmed, joined by spaces in token order."""
    tokens = record_tokens(records, keep)
    stems = look_up(tokens, vocabulary(tokens, spec), "stem", keep, spec, places=True)
    return stems.select(RID, *keep, F.array_join(F.sort_array("found")["value"], " ").alias("stem"))


def extract_terms(stem_text: F.Column) -> F.Column:
    """Lower-case and keep every run of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(stem_text), F.lit(r"\w\w+"), 0)


def remove_stop_terms(terms: F.Column, stop_terms: tuple[str, ...] = STOP_TERMS) -> F.Column:
    """Drop stop terms, keeping the order and repeats of the others."""
    stops = F.array(*[F.lit(t) for t in stop_terms])
    return F.filter(terms, lambda t: ~F.array_contains(stops, t))
