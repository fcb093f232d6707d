"""Column expressions that clean and tokenize message text.

All of them are built-in string functions, so the whole cleaning
chain compiles into a single generated projection and never leaves the JVM.
Regexes are Java's: ``\\w``, ``\\d`` and ``\\s`` match ASCII characters only.
Java 17's ``\\b`` counts accented letters as word characters, so word
boundaries are spelled out with ASCII look-arounds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word boundary in the ASCII sense: a word character on exactly one side,
# the edge of the text counting as a non-word character.
_B = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"

# Characters Python's str.strip() removes: Unicode white space.
UNICODE_SPACES = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                   0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
ASCII_SPACES = " \t\n\x0b\f\r"

# The cleaning patterns, in the order they are applied, with what each match
# is replaced by.  The letter classes of the time-suffix pattern hold a comma,
# which counts as one of the letters.  Edges of words are looked for behind the
# letters, so that most places fail by their first character.
URL_PATTERN = r"http\S+"
MENTION_PATTERN = r"@\w+"
HASH_MARK = "#"
RETWEET = "RT"
COLON = ":"
NON_WORD_PATTERN = r"[^\w ]"
DIGIT_PATTERN = r"[\d]"
SINGLE_LETTER_PATTERN = r"[a-zA-Z](?!\w)(?<!\w\w)"
TIME_SUFFIX_PATTERN = r"[a,ptAPTRSsnN][m,MHhtTDd]" + _B + "(?<=" + _B + "..)"
SPACE_RUN_PATTERN = " +"

# Informal fused words that tokenizing splits in two, as (first, second) halves.
FUSED_WORDS = (("can", "not"), ("gim", "me"), ("gon", "na"),
               ("got", "ta"), ("lem", "me"), ("wan", "na"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def remove_urls(c: Column | str) -> Column:
    """Delete lower-case ``http`` and the non-space run right after it."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def remove_mentions(c: Column | str) -> Column:
    """Delete ``@`` followed by word characters."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def remove_hash_marks(c: Column | str) -> Column:
    """Delete every ``#``, keeping the tag word."""
    return F.replace(_col(c), F.lit(HASH_MARK), F.lit(""))


def remove_retweet_marks(c: Column | str) -> Column:
    """Delete every upper-case ``RT``, also inside words."""
    return F.replace(_col(c), F.lit(RETWEET), F.lit(""))


def replace_colons(c: Column | str) -> Column:
    """Turn each colon into a space."""
    return F.replace(_col(c), F.lit(COLON), F.lit(" "))


def replace_non_word(c: Column | str) -> Column:
    """Turn each character other than an ASCII word character or a space into a space."""
    return F.regexp_replace(_col(c), NON_WORD_PATTERN, " ")


def remove_digits(c: Column | str) -> Column:
    """Delete ASCII digits."""
    return F.regexp_replace(_col(c), DIGIT_PATTERN, "")


def remove_single_letters(c: Column | str) -> Column:
    """Delete one-letter words."""
    return F.regexp_replace(_col(c), SINGLE_LETTER_PATTERN, "")


def remove_time_suffixes(c: Column | str) -> Column:
    """Delete two-character words such as am, pm, th, nd and st."""
    return F.regexp_replace(_col(c), TIME_SUFFIX_PATTERN, "")


def collapse_spaces(c: Column | str) -> Column:
    """Squeeze runs of spaces into one space."""
    return F.regexp_replace(_col(c), SPACE_RUN_PATTERN, " ")


def trim_text(c: Column | str) -> Column:
    """Trim ASCII white space at both ends."""
    return F.btrim(_col(c), F.lit(ASCII_SPACES))


CLEANING_STEPS = (strip_text, remove_urls, remove_mentions, remove_hash_marks,
                  remove_retweet_marks, replace_colons, replace_non_word, remove_digits,
                  remove_single_letters, remove_time_suffixes, collapse_spaces, trim_text)
"""The cleaning chain, in order.  Removing digits a second time, as a copy of the
chain once did, changes nothing and is left out."""


def clean_text(c: Column | str) -> Column:
    """Apply the whole cleaning chain; the result holds ASCII letters, underscore
    and single inner spaces only.  Null stays null."""
    out = _col(c)
    for step in CLEANING_STEPS:
        out = step(out)
    return out


def split_fused_words(c: Column | str) -> Column:
    """Insert a space inside each whole word equal, ignoring case, to a fused word."""
    halves = "|".join(rf"{first}(?<!\w{first})(?={second}(?!\w))" for first, second in FUSED_WORDS)
    initials = "".join(sorted({first[0] for first, _ in FUSED_WORDS}))  # most places fail by their first character
    return F.regexp_replace(_col(c), rf"(?i)(?=[{initials}])({halves})", "$1 ")


def tokenize(c: Column | str) -> Column:
    """Cleaned text to its array of word tokens; an empty text gives an empty array."""
    return F.when(_col(c) == "", F.array().cast("array<string>")).otherwise(F.split(split_fused_words(c), " "))
