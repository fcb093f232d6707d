"""Fast tokenization of whole texts with a word-level byte-pair vocabulary.

The tokenizer lower-cases, drops white space and never merges across it, so the ids of a text are the ids of its
words in turn.  Words repeat: each Python worker remembers the ids of those it has met, across tasks.  The memory is
emptied when it is full, which costs time but changes nothing.
"""

from __future__ import annotations

import re
import sys
import types

from tokenizers import Tokenizer

MEMORY = 400_000  # remembered words and word parts, each
# Lower-case Latin-1 words, single digits and runs of ASCII signs but for the apostrophe: what the tokenizer cuts alike.
_PART = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")
_PLAIN = re.compile(rf"(?:{_PART.pattern})+")
_UNUSUAL_SPACE = re.compile("[\x1c-\x1f]")  # spaces to Python, not to the tokenizer


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers in one bytes object."""

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_str(vocabulary)
        self.model = self.whole.model
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids = self.whole.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            shown = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            found = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(shown)])
            if len(self.parts) >= MEMORY:
                self.parts.clear()
            self.parts[part] = found
        return found

    def _word(self, word: str) -> bytes:
        low = word.lower()
        if _PLAIN.fullmatch(low) and "<|" not in word:
            found = b"".join([self._part(p) for p in _PART.findall(low)])
        else:
            found = self._encode(word)
        if len(self.words) >= MEMORY:
            self.words.clear()
        if len(word) < 64:
            self.words[word] = found
        return found

    def ids(self, text: str) -> bytes:
        if _UNUSUAL_SPACE.search(text):
            return self._encode(text)
        known, new = self.words.get, self._word
        return b"".join([known(w) or new(w) for w in text.split()])


def worker_tokenizer(vocabulary: str) -> WordTokenizer:
    """This Python worker's tokenizer, kept from task to task."""
    kept = sys.modules.setdefault("_worker_tokenizers", types.ModuleType("_worker_tokenizers")).__dict__
    name = f"of {hash(vocabulary)}"
    if name not in kept:
        kept[name] = WordTokenizer(vocabulary)
    return kept[name]
