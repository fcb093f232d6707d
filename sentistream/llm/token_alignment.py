"""How the tokens of two tokenizers lie over each other, in each text and in the whole corpus.

Every text is encoded by a byte-level tokenizer (A) and a piece tokenizer (B).  Two tokens are *linked* where their bytes
overlap.  Places where tokens of both end cut a text into *groups*.  The corpus then tells how well a link is supported: by
how many links hold the same pair of ids, and whether no other pair of its B id has more.

**Inverted bitmaps.**  ``write_index`` encodes each text once and writes, for every pair of ids and every block of up to
65,536 documents, which documents hold the pair.  Multiplicity planes say how often: plane k is the bitmap of the documents
whose number of links has bit k set.  A pair's documents are the OR of its planes; its links are the planes' set bits times
2^k, added up over the blocks.  A bitmap is stored as plain bits or as a list of places, whichever is shorter.
``pair_counts`` adds up the blocks; ``document_scores`` sends the counts back along the postings to the documents.

**Bounds.**  A block ends with ``ENTRIES`` postings, so no task holds more than a block and one document, and a pair in all
documents has only one row per block.  Each Python worker remembers words that it has aligned, up to ``MEMORY`` characters;
forgetting rare ones costs time but changes nothing.

**Odd rows.**  A text is preceded by a space in both tokenizers.  Texts that are null, empty, or that a tokenizer does not
give back byte by byte have no tokens.  Rows with equal or null doc_id are documents of their own.  Names of special tokens
inside a text are plain text.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import types
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sentistream.llm.tokens import _byte_letters
from sentistream.session import scratch_path

BLOCK_DOCS = 65_536
ENTRIES = 2_000_000
MEMORY = 12_000_000

DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
            ("groups_sha256", pa.string())]
PAIR = [("a_id", pa.int32()), ("b_id", pa.int32()), ("documents", pa.int64()), ("links", pa.int64()),
        ("planes", pa.list_(pa.struct([("plane", pa.int32()), ("bits", pa.binary())])))]
_INDEX = pa.schema([("block", pa.int64()), ("place", pa.int32()), *DOCUMENT, *PAIR])
INDEX = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "a_id int, b_id int, documents long, links long, planes array<struct<plane: int, bits: binary>>")
_SCORES = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("n_best", pa.int64()), ("count_sum", pa.int64())])
SCORES = "block long, place int, n_best long, count_sum long"

_CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# How byte-level tokenizers cut a text before they merge bytes.
_BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LATIN = re.compile("[\n -~\xa1-\u024f]*")  # letters and signs on which all versions of Unicode agree
_OTHER_SPACE = re.compile("[^\\S \n]|[\x1c-\x1f]")


def align(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> tuple[list[tuple[int, int]], list[str]]:
    """Linked ids and groups (``a1,a2|b1``) of two cuts of the same bytes; ``a_sizes`` and ``b_sizes`` give each id's bytes."""
    links, groups, i, j = [], [], 0, 0
    a_end, b_end, left, right = a_sizes[a[0]], b_sizes[b[0]], str(a[0]), str(b[0])
    while True:
        links.append((a[i], b[j]))
        if a_end < b_end:
            i += 1
            a_end += a_sizes[a[i]]
            left += f",{a[i]}"
        elif b_end < a_end:
            j += 1
            b_end += b_sizes[b[j]]
            right += f",{b[j]}"
        else:
            groups.append(f"{left}|{right}")
            i += 1
            j += 1
            if i == len(a):
                return links, groups
            a_end += a_sizes[a[i]]
            b_end += b_sizes[b[j]]
            left, right = str(a[i]), str(b[j])


class Aligner:
    """Both tokenizers and the aligned words that this worker remembers.

    No token of either reaches over the end of a word into the white space behind it, so the tokens of a text are those of
    its words in turn.  Texts with white space other than spaces and line feeds are aligned as one word.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        letters = {letter: byte for byte, letter in _byte_letters().items()}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            if all(c in letters for c in token):
                self.a_bytes[i] = bytes(letters[c] for c in token)
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.fast_a = self._merges_by_rank(json.loads(byte_level))
        self.a_sizes, self.b_sizes = [*map(len, self.a_bytes)], [*map(len, self.b_bytes)]
        self.by_word = not any(re.search("[^▁]▁|\n", p) for p in names)
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: does not give its bytes back
        self.sizes, self.starts, self.pairs = array("q"), array("q", [0]), array("q")
        self.uses, self.held = array("q"), 0

    def _links_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of the words at ``places``, one word after the other, and how many each has."""
        starts = np.frombuffer(self.starts, np.int64)
        first, n = starts[places], starts[places + 1] - starts[places]
        return np.frombuffer(self.pairs, np.int64)[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())], n

    def _forget(self) -> None:
        """Keep the words that more texts held than the median word, at most half of all."""
        uses = np.array(self.uses)
        words = [(word, p) for (word, p), often in zip(self.known.items(), (uses > np.median(uses)).tolist(), strict=True) if often]
        places = np.array([p for _, p in words], np.int64)
        pairs, n = self._links_of(places)
        sizes = np.frombuffer(self.sizes, np.int64).reshape(-1, 4)[places]
        self.known = {word: i for i, (word, _) in enumerate(words)}
        self.groups = [self.groups[p] for _, p in words]
        self.sizes, self.starts, self.pairs = (array("q", x.tobytes()) for x in (sizes, np.cumsum([0, *n]), pairs))
        self.uses, self.held = array("q", bytes(8 * len(words))), sum(len(w) + 30 for w in self.known)

    def _merges_by_rank(self, file: dict) -> tiktoken.Encoding | None:
        """The byte-level tokenizer in a faster form, if it has the usual parts and its merges are in the order of their ids."""
        made = [file["model"]["vocab"].get("".join(m.split(" ") if isinstance(m, str) else m)) for m in file["model"]["merges"]]
        usual = file["normalizer"] is None and file["pre_tokenizer"] == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        if not usual or made != [*range(256, 256 + len(made))]:
            return None
        ranks = {token: i for i, token in enumerate(self.a_bytes[: 256 + len(made)])}
        return tiktoken.Encoding("merges by rank", pat_str=_BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})

    def _encode_a(self, word: str) -> list[int]:
        if self.fast_a and _LATIN.fullmatch(word):
            return self.fast_a.encode_ordinary(word)
        return self.a.encode(word, add_special_tokens=False).ids

    def _encode_b(self, words: list[str]) -> list[list[int]]:
        """Pieces of words with their white space.  The tokenizer adds a space itself, but not to nothing; before a line feed
        the space is too much."""
        found = self.b.encode([w.removeprefix(" ") for w in words], num_threads=1)
        return [(ids or [self.b.piece_to_id("▁")]) if w[0] == " " else ids[1:] for w, ids in zip(words, found, strict=True)]

    def _learn(self, words: list[str]) -> None:
        for word, a, b in zip(words, map(self._encode_a, words), self._encode_b(words), strict=True):
            self.known[word] = len(self.groups)
            self.held += len(word) + 30
            if b"".join([self.a_bytes[i] for i in a]) == word.encode() == b"".join([self.b_bytes[i] for i in b]):
                links, groups = align(a, b, self.a_sizes, self.b_sizes)
                self.groups.append(";".join(groups))
                self.sizes.extend((len(a), len(b), len(groups), len(links)))
                self.pairs.extend([i << 16 | j for i, j in links])
            else:
                self.groups.append(None)
                self.sizes.extend((0, 0, 0, 0))
            self.starts.append(len(self.pairs))
            self.uses.append(0)

    def text(self, text: str | None) -> tuple[tuple, np.ndarray, np.ndarray]:
        """A text's row (n_a, n_b, n_groups, n_links, groups_sha256) and its linked pairs with their numbers, pairs may repeat."""
        none = (0, 0, 0, 0, ""), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return none
        if self.held > MEMORY:
            self._forget()
        words = _CHUNK.findall(" " + text) if self.by_word and not _OTHER_SPACE.search(text) else [" " + text]
        places = [*map(self.known.get, words)]
        if None in places:
            self._learn([*{w for w, p in zip(words, places, strict=True) if p is None}])
            places = [*map(self.known.get, words)]
        shown = [*map(self.groups.__getitem__, places)]
        if None in shown:
            return none
        used, times = np.unique(np.array(places), return_counts=True)
        np.frombuffer(self.uses, np.int64)[used] += 1
        pairs, n = self._links_of(used)
        sizes = times @ np.frombuffer(self.sizes, np.int64).reshape(-1, 4)[used]
        return (*sizes.tolist(), hashlib.sha256(";".join(shown).encode()).hexdigest()), pairs, np.repeat(times, n)


def _worker_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """This Python worker's aligner, kept from task to task."""
    kept = sys.modules.setdefault("_worker_aligners", types.ModuleType("_worker_aligners")).__dict__
    name = f"of {hash(byte_level)} {hash(pieces)}"
    if name not in kept:
        kept[name] = Aligner(byte_level, pieces)
    return kept[name]


def _summed(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their numbers."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(numbers[order], first) if len(first) else numbers


def _bitmap(places: bytes, docs: int) -> bytes:
    """Set places (16-bit numbers) as ``L`` and the list, or ``B`` and plain bits if that is shorter."""
    if 8 * len(places) <= docs:
        return b"L" + places
    bits = np.zeros(docs, bool)
    bits[np.frombuffer(places, np.uint16)] = True
    return b"B" + np.packbits(bits).tobytes()


def _places(bitmap: bytes) -> np.ndarray:
    if bitmap[:1] == b"L":
        return np.frombuffer(bitmap, np.uint16, offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8, offset=1))).astype(np.uint16)


class _Block:
    """Documents and postings until they are written."""

    def __init__(self, number: int):
        self.number, self.rows, self.keys, self.times, self.entries = number, [], [], [], 0

    def add(self, doc_id: int | None, row: tuple, pairs: np.ndarray, times: np.ndarray) -> None:
        keys, times = _summed(pairs, times)
        self.keys.append(keys << 16 | len(self.rows))
        self.times.append(times)
        self.rows.append((doc_id, *row))
        self.entries += len(keys)

    def full(self) -> bool:
        return self.entries >= ENTRIES or len(self.rows) == BLOCK_DOCS

    def _batch(self, columns: dict, n: int) -> pa.RecordBatch:
        columns["block"] = pa.array(np.full(n, self.number))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in _INDEX], schema=_INDEX)

    def batches(self) -> Iterator[pa.RecordBatch]:
        if not self.rows:
            return
        columns = {name: pa.array(c, t) for (name, t), c in zip(DOCUMENT, zip(*self.rows, strict=True), strict=True)}
        yield self._batch(columns | {"place": pa.array(np.arange(len(self.rows), dtype=np.int32))}, len(self.rows))
        keys, times = np.concatenate(self.keys), np.concatenate(self.times)
        if not len(keys):
            return
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        pairs = keys >> 16
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        number = np.repeat(np.arange(len(first)), np.diff(first, append=len(pairs)))
        # one entry per set bit, by pair, plane and document
        planes = [np.flatnonzero(times >> k & 1) for k in range(int(times.max()).bit_length())]
        entry, plane = np.concatenate(planes), np.repeat(np.arange(len(planes)), [*map(len, planes)])
        order = np.argsort(number[entry] << 6 | plane, kind="stable")
        entry, plane = entry[order], plane[order]
        starts = np.flatnonzero(np.diff(number[entry] << 6 | plane, prepend=-1))
        places = (keys[entry] & 0xFFFF).astype(np.uint16).tobytes()
        bits = [_bitmap(places[2 * s : 2 * e], len(self.rows)) for s, e in zip(starts.tolist(), [*starts[1:].tolist(), len(entry)], strict=True)]
        offsets = np.searchsorted(number[entry][starts], np.arange(len(first) + 1)).astype(np.int32)
        made = pa.StructArray.from_arrays([pa.array(plane[starts], pa.int32()), pa.array(bits, pa.binary())], ["plane", "bits"])
        yield self._batch({
            "a_id": pa.array(pairs[first] >> 16, pa.int32()), "b_id": pa.array(pairs[first] & 0xFFFF, pa.int32()),
            "documents": pa.array(np.diff(first, append=len(pairs))), "links": pa.array(np.add.reduceat(times, first)),
            "planes": pa.ListArray.from_arrays(pa.array(offsets), made)}, len(first))


def write_index(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Align all texts (doc_id, text) and return the written index: a row per document and a row per pair and block.

    ``byte_level`` is the content of a tokenizer's JSON file, ``pieces`` that of a SentencePiece model with byte fallback;
    both have at most 65,536 ids.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(byte_level, pieces)
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                block.add(doc_id, *aligner.text(text.as_py()))
                if block.full():
                    yield from block.batches()
                    block = _Block(block.number + 1)
        yield from block.batches()

    folder = scratch_path(docs.sparkSession, "alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX).write.parquet(folder)
    return docs.sparkSession.read.schema(INDEX).parquet(folder)


def pair_counts(index: DataFrame) -> DataFrame:
    """Per pair of ids: ``documents`` that hold it linked, ``links`` in all of them, and whether it is its B id's ``best``."""
    counts = index.where("a_id IS NOT NULL").groupBy("a_id", "b_id").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b_id")))


def _score(block: pa.Table) -> pa.Table:
    """Add up what a block's postings bring to its documents."""
    totals = np.zeros((2, BLOCK_DOCS), np.int64)
    for batch in block.to_batches():
        planes = batch.column(batch.schema.get_field_index("planes"))
        owner = np.repeat(np.arange(len(batch)), planes.value_lengths().to_numpy())
        found = [_places(b) for b in planes.flatten().field("bits").to_pylist()]
        times = np.repeat(1 << planes.flatten().field("plane").to_numpy().astype(np.int64), [*map(len, found)])
        owner = np.repeat(owner, [*map(len, found)])
        places = np.concatenate(found)
        best = batch.column(batch.schema.get_field_index("best")).to_numpy(zero_copy_only=False)
        np.add.at(totals[0], places, times * best[owner])
        np.add.at(totals[1], places, times * batch.column(batch.schema.get_field_index("count")).to_numpy()[owner])
    places = np.flatnonzero(totals[1]).astype(np.int32)
    return pa.table([np.full(len(places), block.column("block")[0].as_py()), places, totals[0, places], totals[1, places]], schema=_SCORES)


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document: its numbers of tokens, groups and links, ``n_best`` links whose pair is its B id's most frequent, and
    ``count_sum``, the corpus-wide links of each of its links' pairs added up."""
    postings = index.where("a_id IS NOT NULL").select("block", "a_id", "b_id", "planes")
    known = counts.select("a_id", "b_id", "best", F.col("links").alias("count"))
    scores = (postings.join(known, ["a_id", "b_id"]).select("block", "planes", "best", "count")
              .groupBy("block").applyInArrow(_score, SCORES))
    docs = index.where("a_id IS NULL").select("block", "place", *[name for name, _ in DOCUMENT])
    return docs.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
