"""Decoding envelopes and setting bad input aside.  All lines are made up for the test."""

from pyspark.sql import functions as F

from sentistream.operators import envelopes as E
from tests.helpers import envelope, lines_df

GOOD = envelope({"0": (4, "RT @bob: Loving it"), "1": (0, "not good")})
ROWS = [
    (1, 1, GOOD),
    (2, 1, '{"7": {"text": "fields swapped", "label": "4"}, "8": {"label": 4.0, "text": "fraction"}}'),
    (3, 2, '{oops'),
    (4, 2, '[1, 2]'),
    (5, 2, 'null'),
    (6, 2, '"bare"'),
    (7, 2, '{"0": }'),
    (8, 2, '{}'),
    (9, 2, ''),
    (10, 3, GOOD + "\r\n" + '{"a": {"label": 2, "text": "neutral"}, "b": "bare", "c": {"label": 4}, "d": {"label": null, "text": "x"}}'),
    (11, 3, '{"0": {"label": 0, "text": "\\u00e9t\\u00e9 caf\\u00e9", "lang": "fr"}, "1": {"label": 4, "text": "   "}}'),
    (12, 3, '{"0": {"label": 4, "text": "a"}} trailing'),
    (13, 4, '{"0": {"label": 0, "text": 123}, "1": {"label": -4, "text": "neg"}}'),
    (1, 1, GOOD),
]


def test_split_law(spark):
    df = lines_df(spark, ROWS)
    split = E.split_lines(df)
    rejoined = (split.groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("piece_no", "piece"))).alias("p"))
                .select("line_id", F.array_join(F.transform("p", lambda x: x["piece"]), "\n").alias("v")))
    by_id = {r.line_id: r.v for r in rejoined.collect()}
    assert by_id[10].split("\n")[0] == GOOD + "\r"
    assert split.where("line_id = 9").count() == 1
    assert split.where("line_id = 1").count() == 2  # the repeated row is kept
    originals = {lid: v for lid, _, v in ROWS if lid != 1}
    assert {k: v for k, v in by_id.items() if k != 1} == originals


def test_parse(spark):
    parsed = {(r.line_id, r.piece_no): (r.is_envelope, r.n_members)
              for r in E.parse_envelopes(E.split_lines(lines_df(spark, ROWS))).collect()}
    assert parsed[(1, 0)] == (True, 2)
    assert parsed[(3, 0)] == (False, None)
    assert parsed[(4, 0)] == (False, None)
    assert parsed[(5, 0)] == (False, None)
    assert parsed[(6, 0)] == (False, None)
    assert parsed[(7, 0)] == (False, None)
    assert parsed[(8, 0)] == (True, 0)
    assert (9, 0) not in parsed  # blank piece
    assert parsed[(10, 0)] == (True, 2) and parsed[(10, 1)] == (True, 4)
    assert parsed[(12, 0)] == (False, None)


def test_flatten_and_validity(spark):
    recs = {(r.line_id, r.piece_no, r.rec_key): (r.label, r.text)
            for r in E.decode_lines(lines_df(spark, ROWS)).collect()}
    assert recs[(2, 0, "7")] == (4, "fields swapped")
    assert recs[(2, 0, "8")] == (None, "fraction")
    assert recs[(10, 1, "a")] == (2, "neutral")
    assert recs[(10, 1, "b")] == (None, None)
    assert recs[(10, 1, "c")] == (4, None)
    assert recs[(11, 0, "0")] == (0, "été café")
    assert recs[(13, 0, "0")] == (0, None)
    assert recs[(13, 0, "1")] == (-4, "neg")
    valid = E.valid_records(lines_df(spark, ROWS))
    keys = sorted((r.line_id, r.rec_key) for r in valid.collect())
    assert keys == [(1, "0"), (1, "0"), (1, "1"), (1, "1"), (2, "7"), (10, "0"), (10, "1"), (11, "0"), (11, "1")]
    whitespace = valid.where("line_id = 11 and rec_key = '1'").first()
    assert whitespace.text == "" and whitespace.raw_text == "   "


def test_rejects_law(spark):
    df = lines_df(spark, ROWS)
    rej = E.rejects(df)
    counts = {r.reason: r.n for r in rej.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert counts == {"malformed_line": 6, "not_record": 1, "no_text": 2, "no_label": 2, "bad_label": 2}
    members = E.decode_lines(df).count()
    member_rejects = rej.where("reason <> 'malformed_line'").count()
    assert E.valid_records(df).count() + member_rejects == members


def test_only_strict_json_objects_are_envelopes(spark):
    good = '{"a":{"label":4,"text":"x"}}'
    cases = {good: 1, good + "\r": 1, "{}": 0, '{"a":{"label":4,"text":"x","text":"y"}}': 1, '{"a":1,"a":2}': 2,
             f"{good} {good}": None, good.replace('"', "'"): None, good + "}": None, good + ',"mark":1}': None, good + "/**/": None,
             '{"a":{"label":NaN,"text":"x"}}': None, '{"a":1,}': None, '{"a":01}': None, "[1]": None, "null": None}
    rows = [(i, 1, value) for i, value in enumerate(cases)]
    found = {r.line_id: r.n_members for r in E.parse_envelopes(E.split_lines(lines_df(spark, rows))).collect()}
    assert [found[i] for i in range(len(cases))] == [*cases.values()]


def test_rejects_keep_their_source(spark):
    rows = [(1, 1, '{"a":{"label":4},"b":[1,{"c":2}],"c":{"label":2,"text":"x"}}'), (2, 1, "{oops")]
    found = {(r.reason, r.source) for r in E.rejects(lines_df(spark, rows)).collect()}
    assert found == {("no_text", '{"label":4}'), ("not_record", '[1,{"c":2}]'), ("bad_label", '{"label":2,"text":"x"}'), ("malformed_line", "{oops")}


def test_each_piece_is_read_once(spark):
    plan = E.valid_records(lines_df(spark, [(1, 1, "{}")]).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
