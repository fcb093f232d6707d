"""Packing, mixing, classifiers and address rules on small tables made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sentistream.llm import language, mixing, packing, toxicity, url_filter

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_packing_keeps_every_token(spark):
    rng = random.Random(5)
    texts = [None, "", "It's <|endoftext|> été\x1cΣΑΣ 10:30pm?!  naïve", "word " * 5000]
    texts += [" ".join(rng.choices(["alpha", "Beta,", "gamma!", "δ", "42"], k=rng.randint(1, 900))) for _ in range(60)]
    with open(VOCABULARY, encoding="utf-8") as file:
        found = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file.read()).collect()
    tokenizer, expected = Tokenizer.from_file(VOCABULARY), {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            part = np.array(ids[k : k + 2048], "<u4")
            expected[i, k // 2048] = (k, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) <= 1.05 * sum(r.length for r in found) / 2048 + 1


def test_mixing_meets_weights(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 4 else "small") for i in range(4000)] + [(5000, None, None), (5001, "", "none")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=1.5).collect()
    tokens, seen = defaultdict(int), set()
    for r in found:
        tokens[r.source] += len((r.text or "").split())
        seen.add(r.doc_id)
    total = sum(tokens.values())
    weight = {r.source: r.mix_weight for r in found}
    assert seen == {r[0] for r in rows}
    assert all(abs(tokens[s] / total - weight[s]) < 0.01 for s in ("big", "small"))
    plain = sum(len(t.split()) for _, t, s in rows if s == "small")
    assert 1.4 < tokens["small"] / plain <= 1.51


def test_toxicity_and_language_on_held_out_texts(spark):
    rng = random.Random(8)
    words = {"xx": ["tora", "mino", "kela", "suri"], "yy": ["blest", "drunk", "fromp", "glisk"]}
    rows, labels = [], []
    for i in range(600):
        lang = rng.choice(["xx", "yy"])
        toxic = int(rng.random() < 0.3)
        text = rng.choices(words[lang], k=20) + ["vileword"] * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text), lang))
        labels.append((i, toxic, toxic))
    rows += [(600, None, None), (601, "123 !", "xx"), (602, "toramino kelasuri", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    chain = toxicity.train(docs, spark.createDataFrame(labels[:400], "doc_id long, rude int, toxic int"), ["rude", "toxic"])
    judged = {r.doc_id: r.is_toxic for r in toxicity.classify(docs, chain).collect()}
    assert all(judged[i] == bool(t) for i, _, t in labels[400:]) and not judged[600]
    again = toxicity.train(docs.repartition(5, "text"), spark.createDataFrame(labels[:400], "doc_id long, rude int, toxic int"), ["rude", "toxic"])
    assert again.limits == chain.limits and all((a == b).all() for a, b in zip(again.weights, chain.weights, strict=True))
    model = language.train(docs.where("doc_id < 400"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows[400:600])
    assert found[600] == found[601] == "und" and found[602] == "xx"


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "WORDS", 30)
    monkeypatch.setattr(language, "GRAMS", 60)
    rng = random.Random(4)
    letters = {"xx": "abcdef", "yy": "ghijkl", "zz": "mnopqr"}
    words = {one: ["".join(rng.choices(some, k=5)) for _ in range(40)] for one, some in letters.items()}
    rows = [(i, " ".join(rng.choices(words[one], k=30)), one) for i, one in enumerate(["xx", "yy"] * 1000 + ["zz"] * 2)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=50)
    assert model.languages == ["xx", "yy", "zz"]
    assert len(model.words.place) <= 3 * 40
    for one, some in words.items():
        assert [model.predict(" ".join(rng.choices(some, k=4)))[0] for _ in range(20)] == [one] * 20


def test_address_rules_and_links(spark):
    link = '<a href="https://bad.example.org/x">'
    rows = [(1, "http://WWW.Example.com/en/1?q", ""), (2, "https://a.example.com/en/", ""), (3, "x://b.com/de", None),
            (4, None, None), (5, "no address", ""), (6, "http://c.net/fr/1", ""), (7, "http://c.net", ""), (8, "http://d.org/a#b", link)]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[2] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert found[3] == ("b.com", "/de", "com/", "allow")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6] == ("c.net", "/fr/1", "net/fr/", "block") and found[7] == ("c.net", "", None, "block")
    assert found[8] == ("d.org", "/a", None, "allow")


def test_all_hosts_around_a_blocked_one_are_blocked(spark):
    def link(*hosts):
        return " ".join(f'<a href="http://{h}/">' for h in hosts)

    rows = [(0, "http://bad.net/fr/", ""), (1, "http://good.com/", link("known.org")), (2, "http://known.org/", link("else.org"))]
    rows += [(3, "http://visitor.org/", link("known.org")), (4, "http://sub.bad.net/", "")]
    rows += [(10 + i, f"http://farm{i}.org/", link("bad.net", f"farm{(i + 1) % 40}.org")) for i in range(40)]
    found = {r.page_id: r.verdict for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i for i, verdict in found.items() if verdict == "block"} == {0, 4, *range(10, 50)}
