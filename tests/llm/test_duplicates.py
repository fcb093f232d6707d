"""Duplicate removal against brute-force versions, on small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sentistream.llm import line_dedup, minhash, ngram_join, repeated_bytes, vector_dedup
from sentistream.llm.suffix_array import repeated_starts, suffix_array

DOCS = "doc_id long, text string, hash string"  # hash: an extra column whose name the operators use themselves


def _texts(seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(25)]
    texts = [None, "", "  \n ", "one", "One", "a b c d", "É é É é É é", "x " * 3000]
    for text in base:
        texts += [text, text]
        for edits in (1, 4, 12):
            parts = text.split()
            for _ in range(edits):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
    return texts


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _smallest_reachable(ids, linked):
    top = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def test_similar_groups(spark):
    rows = [(i * 3, t, "h") for i, t in enumerate(_texts())]
    sets = {i: _shingles(t) for i, t, _ in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _smallest_reachable(sets, linked)
    found = ngram_join.similar_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_minhash_pairs_are_true(spark):
    rows = [(i, t, "h") for i, t in enumerate(_texts(2))]
    sets = {i: _shingles(t) for i, t, _ in rows}
    found = minhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    for r in found:
        a, b = sets[r.left_id], sets[r.right_id]
        assert abs(r.jaccard - len(a & b) / len(a | b)) < 1e-12 and r.jaccard >= 0.75
    same = {r.doc_id: r.fingerprint for r in minhash.fingerprint(spark.createDataFrame(rows, DOCS)).collect()}
    assert same[0] == same[1] and same[8] == same[9] and same[8] != same[13]


def test_minhash_links_texts_behind_a_common_template(spark):
    rng = random.Random(6)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    base = fresh(100)
    texts = [base + fresh(40) for _ in range(60)] + [base, base[:97] + fresh(3)]
    rows = [(i, " ".join(t), "h") for i, t in enumerate(texts)]
    sets = [_shingles(t) for _, t, _ in rows]
    linked = [(a, b) for b in range(len(sets)) for a in range(b) if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])]
    found = [(r.left_id, r.right_id) for r in minhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()]
    assert (60, 61) in linked and set(found) <= set(linked)
    assert _smallest_reachable(range(len(sets)), found) == _smallest_reachable(range(len(sets)), linked)


def test_shared_lines(spark):
    texts = [None, "", "Keep\n\n  both "] + [f"own {i}\nSHARED line\t\nshared LINE\nÉ{i % 2}" for i in range(12)] + ["é0\nshared line"] * 2
    rows = [(i, t, "h") for i, t in enumerate(texts)]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    held = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    expected = {i: "\n".join(x for x in (t or "").split("\n") if not key(x) or held[key(x)] < 10) for i, t, _ in rows}
    found = line_dedup.drop_shared_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert {r.doc_id: r.n_lines for r in found} == {i: len((t or "").split("\n")) for i, t, _ in rows}


def _without_repeats(data):
    """(number of removed stretches, remaining bytes) of each text, window by window."""
    seen = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    for b in data:
        gone = np.zeros(len(b) + 1, bool)
        for at in range(len(b) - 399):
            if seen[b[at : at + 400]] > 1:
                gone[at : at + 400] = True
        yield int((gone[:-1] & ~gone[1:]).sum()), bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])


@pytest.mark.parametrize("shard", [repeated_bytes.SHARD, 2])
def test_repeated_bytes(spark, shard):
    """Small shards leave the common passages to be counted window by window."""
    rng = random.Random(3)
    piece = "".join(rng.choices("abcdéf gh", k=500))
    texts = [None, "", "short", piece, "x" + piece[3:] + "yy", "z" * 900, "ab" * 700, piece[:380] + "?" + piece[:400]]
    texts += ["".join(rng.choices("abc ", k=700)) + piece[50:480] + "".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(12)]
    long = "".join(rng.choices("abcdefgh", k=3000))
    for _ in range(12):
        start = rng.randrange(2000)
        texts.append(long[start : start + rng.randrange(380, 900)] + rng.choice("xyz") + long[start // 2 : start // 2 + rng.randrange(395, 450)])
    data = [(t or "").encode() for t in texts]
    rows = [(i, t, "h") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in repeated_bytes.remove_repeated(spark.createDataFrame(rows, DOCS), shard=shard).collect()}
    for i, (spans, kept) in enumerate(_without_repeats(data)):
        assert bytes(found[i].kept) == kept
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(data[i]), len(data[i]) - len(kept), spans)


def test_repeated_bytes_of_a_very_long_text(spark):
    rows = [(0, "a" * 1_000_000 + "b", "h"), (1, "c" * 400, "h")]
    found = {r.doc_id: r for r in repeated_bytes.remove_repeated(spark.createDataFrame(rows, DOCS)).collect()}
    assert (bytes(found[0].kept), found[0].n_removed, found[0].n_spans) == (b"b", 1_000_000, 1)
    assert found[1].n_removed == 0


def test_suffix_array():
    rng = np.random.default_rng(2)
    for n in range(60):
        text = rng.integers(0, 1 + n % 4, n)
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == order
        windows = Counter(tuple(text[i : i + 3]) for i in range(n - 2))
        assert repeated_starts(text, 3).tolist() == [i < n - 2 and windows[tuple(text[i : i + 3])] > 1 for i in range(n)]


def test_vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.1, base[:3], base[:1]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, 0) for i, v in enumerate(x + odd)]
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.95
    np.fill_diagonal(alike, False)
    top = _smallest_reachable(range(len(rows)), [(int(a), int(b)) for a, b in zip(*np.nonzero(alike), strict=True)])
    found = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")).collect()}
    links = {i: int(alike[i].sum()) if i < len(x) else 0 for i in range(len(rows))}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (links[i], top[i], top[i] == i) for i in links}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert ngram_join.similar_groups(none).count() == 0
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert repeated_bytes.remove_repeated(none).count() == 0
    assert minhash.near_duplicates(none).count() == 0
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
