"""Decode captured lines into labelled records, and set bad input aside.

A captured value holds one or more newline-separated pieces; each piece
should be a JSON object (an *envelope*) whose every member is a record
``{"label": .., "text": ..}``.  Decoding uses Spark's JSON reader into a
``map<string, variant>``: member keys may be anything and differ between
lines, duplicate keys are kept, and the variant type of each field tells a
JSON integer from a fraction or a string.  Nothing here is deduplicated:
replayed and repeated lines give their records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentistream import CLASSES
from sentistream.functions.text import clean_text, strip_text

LINE_COLUMNS = ("line_id", "batch_no", "received_at", "value")
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Rejection reasons, in the order they are tested for a member.
MALFORMED_LINE = "malformed_line"
NOT_RECORD = "not_record"
NO_TEXT = "no_text"
NO_LABEL = "no_label"
BAD_LABEL = "bad_label"


def split_lines(lines: DataFrame) -> DataFrame:
    """One row per line-feed separated piece of each value, with its 0-based position.

    Nothing is trimmed: a trailing carriage return stays with its piece.
    """
    others = [c for c in lines.columns if c != "value"]
    return lines.select(*others, F.posexplode(F.split(F.col("value"), "\n", -1)).alias("piece_no", "piece"))


def parse_envelopes(pieces: DataFrame) -> DataFrame:
    """Mark each non-blank piece as an envelope or not and count its members.

    Adds ``is_envelope``, ``n_members`` (null unless an envelope) and ``members``
    (``map<string, variant>``); blank pieces are dropped.
    """
    trimmed = strip_text(F.col("piece"))
    # The reader stops behind the first value.  What follows the piece must be this mark, so the piece is that value, no more.
    mark = F.xxhash64(trimmed)
    whole = F.concat(F.lit('{"piece":'), trimmed, F.lit(',"mark":'), mark.cast("string"), F.lit("}"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
    read = F.from_json(whole, "piece map<string, variant>, mark bigint", strict)
    others = [c for c in pieces.columns if c != "piece"]
    # A generator is never merged with the steps around it, so each piece is read once.
    parsed = pieces.where(trimmed != "").select(*others, "piece", F.explode(F.array(F.struct(mark.alias("mark"), read.alias("read")))).alias("_p"))
    is_env = F.coalesce((F.col("_p.read.mark") == F.col("_p.mark")) & F.col("_p.read.piece").isNotNull(), F.lit(False))
    return (parsed.select(*others, "piece", is_env.alias("is_envelope"), F.when(is_env, F.col("_p.read.piece")).alias("members"))
            .withColumn("n_members", F.when(F.col("is_envelope"), F.size("members")).cast("int")))


def _label_expr(member: str) -> F.Column:
    kind = F.expr(f"schema_of_variant(variant_get({member}, '$.label'))")
    as_string = F.expr(f"try_variant_get({member}, '$.label', 'string')")
    return (F.when(kind.isin(*_INT_TYPES), F.expr(f"try_variant_get({member}, '$.label', 'bigint')"))
            .when((kind == "STRING") & as_string.rlike(r"\A-?[0-9]+\z"), as_string.try_cast("bigint"))
            .otherwise(F.lit(None).cast("bigint")))


def flatten_records(envelopes: DataFrame, keep_source: bool = False) -> DataFrame:
    """One row per envelope member: ``rec_key``, decoded ``label`` and ``text``, and ``is_record``.

    ``label`` is the member's integer label (a JSON integer, or a string of
    digits with an optional minus sign), else null; ``text`` is its JSON
    string text with escapes decoded, else null.  A member that is not an
    object has ``is_record`` false and null label and text.  ``keep_source``
    adds ``source``, the member as JSON.
    """
    others = [c for c in envelopes.columns if c not in ("piece", "is_envelope", "members", "n_members")]
    exploded = (envelopes.where("is_envelope")
                .select(*others, F.explode("members").alias("rec_key", "member")))
    is_record = F.expr("schema_of_variant(member)").startswith("OBJECT")
    text_kind = F.expr("schema_of_variant(variant_get(member, '$.text'))")
    decoded = F.struct(
        F.coalesce(is_record, F.lit(False)).alias("is_record"),
        F.when(is_record, _label_expr("member")).alias("label"),
        F.when(is_record & (text_kind == "STRING"),
               F.expr("try_variant_get(member, '$.text', 'string')")).alias("text"))
    source = [F.to_json("member").alias("source")] if keep_source else []
    # Behind a generator, so that filters on the label and the text don't read the member again.
    return exploded.select(*others, "rec_key", *source, F.inline(F.array(decoded)))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Lines to member records, with ``piece_no`` and ``rec_key``; see ``flatten_records``."""
    return flatten_records(parse_envelopes(split_lines(lines)))


def is_valid(label: str = "label", text: str = "text") -> F.Column:
    """A record is valid when its label is one of the classes and its text is a string."""
    return F.col(label).isin(*CLASSES) & F.col(text).isNotNull()


def project_labeled_text(records: DataFrame) -> DataFrame:
    """Keep valid records; ``text`` becomes the cleaned text and ``raw_text`` keeps the decoded one."""
    others = [c for c in records.columns if c not in ("is_record", "label", "text")]
    return (records.where(is_valid())
            .select(*others, "label", clean_text(F.col("text")).alias("text"), F.col("text").alias("raw_text")))


def valid_records(lines: DataFrame) -> DataFrame:
    """Lines to valid, cleaned, labelled records (the input of every learner)."""
    return project_labeled_text(decode_lines(lines))


def rejects(lines: DataFrame) -> DataFrame:
    """Every rejected piece or member, with its ``source`` (the piece, or the member as JSON) and ``reason``.

    Blank pieces and empty envelopes are not rejects.  A member with several
    faults takes the first of no_text, no_label, bad_label.
    """
    keys = [c for c in lines.columns if c != "value"]
    parsed = parse_envelopes(split_lines(lines))
    bad_pieces = (parsed.where(~F.col("is_envelope"))
                  .select(*keys, "piece_no", F.lit(None).cast("string").alias("rec_key"),
                          F.col("piece").alias("source"), F.lit(MALFORMED_LINE).alias("reason")))
    members = flatten_records(parsed, keep_source=True)
    reason = (F.when(~F.col("is_record"), F.lit(NOT_RECORD))
              .when(F.col("text").isNull(), F.lit(NO_TEXT))
              .when(F.col("label").isNull(), F.lit(NO_LABEL))
              .when(~F.col("label").isin(*CLASSES), F.lit(BAD_LABEL)))
    bad_members = (members.select(*keys, "piece_no", "rec_key", "source",
                                  reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))
    return bad_pieces.unionByName(bad_members)


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Rejects counted per ``batch_no`` and ``reason``."""
    return rejected.groupBy("batch_no", "reason").agg(F.count(F.lit(1)).alias("n"))
