"""Porter's (1980) stemmer for a DataFrame of distinct lower-case words.

Each word of a corpus vocabulary is stemmed once, however often it occurs, in
tasks that Spark deals out; the query plan holds one function call, so it stays
small.  The stemmer follows the common "extended" reading of the algorithm:

* words of one or two letters are left alone, and a few irregular forms map
  to fixed stems;
* step 1a turns a four-letter ``-ies`` into ``-ie``; step 1b turns ``-ied`` into
  ``-ie`` (four letters) or ``-i``;
* step 1c turns a final ``y`` into ``i`` only after a consonant that is not the
  first letter;
* step 2 first tries ``alli -> al`` and then runs again, uses ``bli -> ble``
  instead of ``abli -> able``, and adds ``fulli -> ful`` and ``logi -> log``;
* a two-letter vowel-consonant stem also counts as ending consonant-vowel-consonant.

Every step needs the word's consonant/vowel pattern (``cv``), e.g. ``cvcvc``
for "gener".  The pattern of a prefix is the prefix of the pattern.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Irregular forms and their fixed stems.
IRREGULAR_FORMS = {
    "sky": "sky", "skies": "sky",
    "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news",
    "inning": "inning", "innings": "inning",
    "outing": "outing", "outings": "outing",
    "canning": "canning", "cannings": "canning",
    "howe": "howe", "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}

# Suffixes with what replaces them; the first that fits a word counts, if the rest of the word is long enough.
_STEP1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_STEP2 = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "bli": "ble", "alli": "al", "entli": "ent",
    "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al", "iveness": "ive", "fulness": "ful",
    "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble", "fulli": "ful", "logi": "log",
}
_STEP3 = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
_STEP4 = dict.fromkeys(("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism", "ate", "iti",
                        "ous", "ive", "ize"), "")


def _pattern(w: str) -> str:
    """``v`` for a, e, i, o, u and for a y after a consonant, else ``c``."""
    cv = ""
    for ch in w:
        cv += "v" if ch in "aeiou" or (ch == "y" and cv[-1:] == "c") else "c"
    return cv


def _ends_cvc(w: str, cv: str) -> bool:
    return cv == "vc" or (cv[-3:] == "cvc" and w[-1] not in "wxy")


def _replace(w: str, rules: dict[str, str], measure: int) -> str:
    """Apply the first rule whose suffix fits, if the stem before it has ``measure`` vowel-consonant sequences."""
    for suffix, other in rules.items():
        if w.endswith(suffix):
            # the l of -logi stays with the stem when measuring
            n = len(w) - len(suffix)
            enough = _pattern(w[:n + (suffix == "logi")]).count("vc") >= measure
            return w[:n] + other if enough and (suffix != "ion" or w[n - 1] in "st") else w
    return w


def _past_and_ing(w: str) -> str:
    """Step 1b: ``-ied``, ``-eed``, ``-ed`` and ``-ing``."""
    if w.endswith("ied"):
        return w[:-3] + ("ie" if len(w) == 4 else "i")
    if w.endswith("eed"):
        return w[:-1] if "vc" in _pattern(w[:-3]) else w
    for suffix in ("ed", "ing"):
        s = w.removesuffix(suffix)
        cv = _pattern(s)
        if s != w and "v" in cv:
            if s.endswith(("at", "bl", "iz")):
                return s + "e"
            if s[-2:-1] == s[-1] and cv[-1] == "c":
                return s if s[-1] in "lsz" else s[:-1]
            return s + "e" if cv.count("vc") == 1 and _ends_cvc(s, cv) else s
    return w


def stem(word: str) -> str:
    """The stem of one lower-case word."""
    if word in IRREGULAR_FORMS or len(word) <= 2:
        return IRREGULAR_FORMS.get(word, word)
    w = word[0] + "ie" if len(word) == 4 and word.endswith("ies") else _replace(word, _STEP1A, 0)
    w = _past_and_ing(w)
    if w.endswith("y") and len(w) > 2 and _pattern(w)[-2] == "c":
        w = w[:-1] + "i"
    w = _replace(w, {"alli": "al"}, 1)
    for rules, measure in ((_STEP2, 1), (_STEP3, 1), (_STEP4, 2)):
        w = _replace(w, rules, measure)
    if w.endswith("e"):
        cv = _pattern(w[:-1])
        if cv.count("vc") > 1 or (cv.count("vc") == 1 and not _ends_cvc(w[:-1], cv)):
            w = w[:-1]
    return w[:-1] if w.endswith("ll") and _pattern(w[:-1]).count("vc") > 1 else w


def _stems(words: pa.Array) -> pa.Array:
    return pa.array([None if w is None else stem(w) for w in words.to_pylist()], "string")


def stem_words(df: DataFrame, word_col: str = "token", out_col: str = "stem") -> DataFrame:
    """Add ``out_col``, the Porter stem of lower-case ``word_col``, to every row.

    Meant for a DataFrame of distinct words.
    """
    return df.select("*", F.arrow_udf(_stems, "string")(F.col(word_col)).alias(out_col))
