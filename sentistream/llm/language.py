"""Language identification by words first and character n-grams for the rest.

A known word speaks for each language by the logarithm of its frequency there.  An unknown one is judged by its longest
character n-grams that are known, from five letters down to single ones.  The language with the largest sum wins.

Every labelled language is learned, however rare it is: documents, words and n-grams are chosen for each language by itself.
Frequencies are shares of a language's own text, and what a language lacks counts alike for all of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 6_000  # documents of each language that the tables are counted on
WORDS = 10_000  # most frequent words of each language
GRAMS = 15_000  # most frequent n-grams of each language
LONGEST = 5
LEAST = 1e-6  # share of a word or n-gram that a language lacks
_MEMORY = 200_000
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """Runs of letters, lower-cased; signs like ½ or Ⅷ, which the pattern takes too, part them."""
    found = _WORD.findall(text.lower())
    if "".join(found).isalpha():
        return found
    return "".join([c if c.isalpha() else " " for c in " ".join(found)]).split()


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


@dataclass
class Table:
    """What words or n-grams say for the languages that have them: entries ``start[i]`` up to ``start[i + 1]`` belong to part i."""

    place: dict[str, int]
    start: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def total(self, at: list[int], times: list[float], languages: int) -> np.ndarray:
        """The sum over parts ``at``, each counted ``times``, for each language."""
        part = np.array(at, np.int64)
        first = self.start[part]
        size = self.start[part + 1] - first
        entries = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.language[entries], self.gain[entries] * np.repeat(times, size), languages)


@dataclass
class LanguageModel:
    """Tables of words and n-grams over ``languages``."""

    languages: list[str]
    words: Table
    grams: Table
    unknown: dict[str, list[int]] = field(default_factory=dict)

    def _unknown(self, word: str) -> list[int]:
        """The places of the longest n-grams of ``word`` that are known."""
        found = self.unknown.get(word)
        if found is None:
            place = self.grams.place
            for n in range(LONGEST, 0, -1):
                found = [place[g] for g in grams(word, n) if g in place]
                if found:
                    break
            if len(self.unknown) >= _MEMORY:
                self.unknown.clear()
            self.unknown[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        counts = Counter(_words(text or ""))
        if not counts or not self.languages:
            return "und", 0.0
        words, word_times, parts, part_times = [], [], [], []
        for word, n in counts.items():
            place = self.words.place.get(word)
            if place is not None:
                words.append(place)
                word_times.append(n)
            elif found := self._unknown(word):
                parts += found
                part_times += [n / len(found)] * len(found)
        total = self.words.total(words, word_times, len(self.languages)) + self.grams.total(parts, part_times, len(self.languages))
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _draw(column: str) -> Column:
    """A number from 0 up to 1 that depends on the value of ``column`` only."""
    return F.pmod(F.xxhash64(F.lit("draw"), column), F.lit(1 << 40)) / float(1 << 40)


def _most_frequent(table: DataFrame, most: int) -> DataFrame:
    """The rows (part, by) of ``table`` that are among the ``most`` frequent ones of any language.

    Of parts that are equally frequent at the end of a language's list, as many are drawn as should still fit.
    """
    steps: dict[str, list[tuple[int, int]]] = {}
    for one, times, n in (table.select(F.explode("by").alias("b")).groupBy("b.lang", "b.times").agg(F.count(F.lit(1)))
                          .orderBy("lang", F.desc("times")).collect()):
        steps.setdefault(one, []).append((times, n))
    least = []
    for one, counts in steps.items():
        room = most
        for times, n in counts:
            if n >= room:
                break
            room -= n
        else:
            room = n  # all fit
        least += [F.lit(one), F.struct(F.lit(times).alias("times"), F.lit(room / n).alias("share"))]
    if not least:
        return table.select("part", "by")
    last = F.create_map(*least)
    return table.where(F.exists("by", lambda b: (b["times"] > last[b["lang"]]["times"]) | (
        (b["times"] == last[b["lang"]]["times"]) & (_draw("part") < last[b["lang"]]["share"])))).select("part", "by")


def _table(rows: DataFrame, languages: list[str]) -> Table:
    found = rows.select("part", F.col("by.lang").alias("lang"), F.col("by.times").alias("times")).toArrow()
    lists = found.column("lang").combine_chunks()
    language = pc.index_in(lists.flatten(), pa.array(languages, pa.string())).to_numpy().astype(np.int32)
    times = found.column("times").combine_chunks().flatten().to_numpy().astype(float)
    share = times / np.bincount(language, times, len(languages))[language]
    start = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy()))).astype(np.int64)
    return Table({part: i for i, part in enumerate(found.column("part").to_pylist())}, start, language, np.log1p(share / LEAST))


def train(docs: DataFrame, sample: int = SAMPLE, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Count words and n-grams over the rows of ``docs`` that have a text and a language.

    Of a language with more than ``sample`` rows about so many are drawn; of any other all are counted.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), _draw(key).alias("draw"))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("n") < sample).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}
        for batch in batches:
            for one, value in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                seen.setdefault(one, Counter()).update(_words(value or ""))
        rows = []
        for one, counts in seen.items():
            parts: Counter = Counter()
            for word, times in counts.items():
                for n in range(1, LONGEST + 1):
                    for g in grams(word, n):
                        parts[g] += times
            rows += [(one, True, w, t) for w, t in counts.items()] + [(one, False, g, t) for g, t in parts.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.bool_(), pa.string(), pa.int64()))],
            ["lang", "whole", "part", "times"])

    table = (chosen.mapInArrow(count, "lang string, whole boolean, part string, times long")
             .groupBy("whole", "part", "lang").agg(F.sum("times").alias("times"))
             .groupBy("whole", "part").agg(F.collect_list(F.struct("lang", "times")).alias("by")))
    table = table.cache()
    languages = sorted(r[0] for r in table.select(F.explode("by.lang")).distinct().collect())
    tables = [_table(_most_frequent(table.where(F.col("whole") == whole), most), languages)
              for whole, most in ((True, WORDS), (False, GRAMS))]
    table.unpersist()
    return LanguageModel(languages, *tables)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with lang_pred and score (the probability of that language)."""
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*kept, "lang_pred", "score"])

    return docs.mapInArrow(add, schema)
