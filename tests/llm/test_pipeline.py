"""All stages from raw documents to packed sequences, over documents and labels made up for the test."""

import random
import tempfile

import corpus_pipeline
from sentistream.session import cut_lineage

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quarry ridge shore tarn".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark):
    rng, folder = random.Random(12), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {i: rng.choices(WORDS, k=40) + ["vileword"] * (i % 5 == 0) for i in range(300)}
    texts = {i: " ".join(words) + ("\nShared line " if i % 10 == 1 else "") for i, words in texts.items()}
    texts |= {300: None, 301: "", 302: " ", 303: texts[2], 304: texts[2] + " more", 305: "tarn", 306: "long ridge " * 4000}
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else "big" if i % 3 else "small", None) for i, t in texts.items()]
    rows.append((None, "a document that has no number but has a text of its own", None, None, None))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 != 0), int(i % 5 == 0)) for i in range(0, 240)] + [(900, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
        kept.append(docs)
    clean = {i for i in texts if i >= 300 or i % 5} | {None}
    assert all(df.columns == ["doc_id", "text", "lang", "source", "n_chars"] for df in kept[:4])
    assert sorted(map(str, (r.doc_id for r in kept[0].collect()))) == sorted(map(str, clean))
    lines = {r.doc_id: r for r in kept[1].collect()}
    assert set(lines) == clean and not any("Shared" in (r.text or "") for r in lines.values())
    assert lines[11].text == texts[11].split("\n")[0] and lines[11].n_chars == len(lines[11].text)
    alone = clean - {303, 304}
    assert sorted(map(str, (r.doc_id for r in kept[2].collect()))) == sorted(map(str, alone))
    assert {r.doc_id for r in kept[3].collect()} == alone
    packed = kept[4].collect()
    assert {r.doc_id for r in packed} == alone
    assert {(r.sequence_id, r.offset) for r in packed if r.piece == 0 and r.doc_id == 306}
    assert max(r.offset + r.length for r in packed) <= 2048


def test_stages_of_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, "").count() == 0, name
