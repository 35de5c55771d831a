"""Token ids of whole texts, with a cache of parts that repeat."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

# A single space between two other characters starts a new token in every tokenizer used here.
_CUT = re.compile(r"(?<=\S) (?=\S)")

# So does white space after other characters, and a token never holds both letters and marks. The parts of a text
# can therefore be encoded apart. Parts repeat, and a lookup is far cheaper than encoding. They are Latin words,
# marks, line breaks before either, and whatever else stands between white space. Apostrophes and "<" are no
# marks here, as they can start a contraction or a special token. Tokenizers take U+001C to U+001F for marks, and
# Python for white space. All of these letters are still among them when lower-cased.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſȘ-ț"
_MARKS = r".,!?;:*#$%&|()\[\]{}\"/=+>@~^_\-"
_SPACE = r"[^\S\x1c-\x1f]"
_PARTS = re.compile(
    rf" ?[{_LETTERS}]++(?![^{_MARKS} \n])| ?[{_MARKS}]++(?![^{_LETTERS} \n])|\n(?=[{_LETTERS}{_MARKS}])"
    rf"|{_SPACE}*+[\S\x1c-\x1f]++|{_SPACE}++"
)
_WORD = re.compile(rf" ?[{_LETTERS}]+")

# Byte-level vocabularies name each byte by a character: itself if it prints, else the next from U+0100 on.
_UNNAMED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_NAMES = {b: 256 + k for k, b in enumerate(_UNNAMED)}

# Characters of a text that are cut into parts at a time.
SEGMENT = 1 << 20


class Encoder(dict):
    """Encodes texts with a `tokenizers` file; ids come as little-endian unsigned 32-bit integers.

    As a dictionary it holds the ids of the parts met so far, and works out those of others when they are looked
    up. `max_cached` bounds its memory: it is emptied when full.
    """

    def __init__(self, path: str, max_cached: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.max_cached = max_cached
        self.lowers = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]

    def __missing__(self, part: str) -> bytes:
        if _WORD.fullmatch(part):
            ids = self._word(part)
        else:
            encoded = self.tokenizer.encode_batch_fast([part], add_special_tokens=False)
            ids = array("I", encoded[0].ids).tobytes()
        self[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """The ids of Latin letters after at most one space, straight from the vocabulary."""
        usual = word.lower() if self.lowers else word
        if not self.space and usual[0] != " ":
            usual = " " + usual
        if usual != word:
            return self[usual]
        letters = word.removeprefix(" ")
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_NAMES)
        named = self.space + letters if word[0] == " " else letters
        return array("I", [t.id for t in self.tokenizer.model.tokenize(named)]).tobytes()

    def _segments(self, text: str) -> Iterator[str]:
        """Parts of a long text that end where a token ends, so that memory stays bounded."""
        start = 0
        while len(text) - start > SEGMENT:
            cut = next((m.start() for m in _CUT.finditer(text, start + SEGMENT)), len(text))
            yield text[start:cut]
            start = cut
        yield text[start:]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as bytes; none for NULL and empty texts."""
        out = []
        for segment in self._segments(text or ""):
            if len(self) > self.max_cached:
                self.clear()
            out.append(b"".join(map(self.__getitem__, _PARTS.findall(segment))))
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, so that its cache serves all tasks that the process runs."""
    return Encoder(path)
