"""Alignment of two tokenizers against whole-text encoding and plain counting, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sentistream.llm import token_alignment
from sentistream.llm.tokens import _byte_letters

BYTE_LEVEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _texts():
    rng = random.Random(6)
    bits = ["the ", "thing", " ", "  ", "\n", "\n\n", "don't", " été", "naïve ", "12,345", "😀", "ΣΑΣ ", "中文", "()", ";\r\n", "\t", "\x1c", "\xa0",
            " ", "<|endoftext|>", "<s>", "<0x41>", "'s", "\x00", "ing ", "tion\n", "▁"]
    texts = ["".join(rng.choices(bits[: 15 if i % 3 else None], k=rng.randint(1, 25))) for i in range(500)]
    return [None, "", " ", "\n", " a", "a ", *texts, *texts[:5], "word " * 3000]


def _expected(texts):
    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    letters = {c: n for n, c in _byte_letters().items()}
    rows, links, counts = [], [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        a_parts = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        owners, ends = defaultdict(set), []
        for side, parts in enumerate((a_parts, b_parts)):
            at, found = 0, set()
            for i, part in enumerate(parts):
                for k in range(at, at + len(part)):
                    owners[k].add((side, i))
                at += len(part)
                found.add(at)
            ends.append(found)
        pairs = {(i, j) for both in owners.values() for s, i in both for t, j in both if (s, t) == (0, 1)}
        links.append([(a_ids[i], b_ids[j]) for i, j in pairs])
        counts.update(links[-1])
        cuts, groups = sorted(ends[0] & ends[1]), []
        for start, end in zip([0, *cuts], cuts):
            inside = [sorted({i for k in range(start, end) for s, i in owners[k] if s == side}) for side in (0, 1)]
            groups.append(",".join(str(a_ids[i]) for i in inside[0]) + "|" + ",".join(str(b_ids[i]) for i in inside[1]))
        rows.append((len(a_ids), len(b_ids), len(groups), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(*row[:4], sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), row[4])
            for row, found in zip(rows, links, strict=True)], counts, links


@pytest.mark.parametrize("entries", [token_alignment.ENTRIES, 300])
def test_alignment_matches_whole_texts(spark, monkeypatch, entries):
    texts = _texts()
    expected, counts, links = _expected(texts)
    with open(BYTE_LEVEL, encoding="utf-8") as file, open(PIECES, "rb") as model:
        byte_level, pieces = file.read(), model.read()
    monkeypatch.setattr(token_alignment, "ENTRIES", entries)
    monkeypatch.setattr(token_alignment, "MEMORY", 10 * entries)
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], "doc_id long, text string, place int, block string")
    index = token_alignment.write_index(docs.repartition(3), byte_level, pieces)
    pairs = token_alignment.pair_counts(index)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.document_scores(index, pairs).collect()}
    assert found == dict(enumerate(expected))
    held = Counter(p for one in links for p in set(one))
    assert {(r.a_id, r.b_id): (r.links, r.documents) for r in pairs.collect()} == {p: (n, held[p]) for p, n in counts.items()}
    empty = token_alignment.write_index(docs.limit(0), byte_level, pieces)
    assert token_alignment.document_scores(empty, token_alignment.pair_counts(empty)).count() == 0
