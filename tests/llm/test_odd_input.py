"""Input whose columns or signs could be mistaken for the operators' own, made up for the tests."""

from sentistream.llm import language, line_dedup, mixing


def test_extra_columns_keep_their_values(spark):
    rows = [(i, f"same line\nown {i}", "a", i, i, i, i, i, i) for i in range(12)]
    mixed = mixing.mix(spark.createDataFrame(
        rows, "doc_id long, text string, source string, weight int, total int, repeats int, _source int, _block int, share int"))
    assert {(r.doc_id, r.weight, r.total, r.repeats, r._source, r._block, r.share) for r in mixed.collect()} == {(i,) * 7 for i in range(12)}
    kept = line_dedup.drop_shared_lines(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, _drop int, _lines int, _id int, _hash int, _text_hash int, n int"))
    assert {(r.doc_id, r.text, r._drop, r._lines, r._id, r._hash, r._text_hash) for r in kept.collect()} == {
        (i, f"own {i}", i, i, i, i, i) for i in range(12)}


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "one word and more", "en"), (2, "½ ² Ⅷ", "en"), (3, "word½and", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert found == {1: "en", 2: "und", 3: "en"}
