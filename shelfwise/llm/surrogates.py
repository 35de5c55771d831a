"""Replacement of personal data by surrogates of the same type and format.

A keyed permutation maps the values of each format onto themselves. So equal values get equal surrogates in all
documents, different values get different ones, and tasks need no table in common. The permutation is walked on
past the value itself and past values that its type does not allow.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.names import FAMILY_NAMES, GIVEN_NAMES, OTHER_WORDS, SPANISH_NAMES

# A given name is replaced by another one of its own list.
_NAME_LISTS: dict[str, list[str]] = {}
for _names_of_kind in GIVEN_NAMES.values():
    _own = sorted(set(_names_of_kind.split()) - set(_NAME_LISTS))
    _NAME_LISTS |= dict.fromkeys(_own, _own)
# A listed family name is replaced by another one of its script; Russian ones have a form for women, in -а.
_FAMILY_LISTS: dict[str, list[str]] = {}
for _kind in (lambda x: x < "Ѐ", lambda x: x > "Ѐ" and x.endswith("а"), lambda x: x > "Ѐ" and not x.endswith("а")):
    _own = sorted(filter(_kind, FAMILY_NAMES - set(_NAME_LISTS)))
    _FAMILY_LISTS |= dict.fromkeys(_own, _own)
_LETTERS = (
    "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïñòóôõöøùúûüýœ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "0123456789",
)

# A number may begin at one of these characters; the kinds are tried there in this order.
_NUMBER_START = re.compile(r"[\d+(]")
_SPACE = r" (?!\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))"  # not before an IP address
_BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NUMBERS = {
    "ip": rf"(?<![\w.])(?:{_BYTE}\.){{3}}{_BYTE}(?!\w|\.\d)",
    "card": r"(?<![\w.])[3-6]\d{3}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": "|".join((
        # With a country code: those of fixed length, then any groups of digits.
        r"(?<![\w+])(?:\+|00)(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|3[34][ .-]?(?:\(0\)[ .-]?)?\d(?:[ .-]?\d){8})(?!\w)",
        r"(?<![\w+])(?:\+|00(?=[1-9]\d?\d?[ .(/-]))\d(?:[ ./-]?(?:\(\d{1,5}\)|\d)){4,6}"
        rf"(?:(?:{_SPACE}|[./-])?\d){{0,10}}(?!\w|\.\d)",
        # With an area code in brackets.
        r"(?<![\w+])\(\d{2,5}\)[ /]?\d{1,8}(?:[ .-]?\d{2,4}){1,4}(?!\w|\.\d)",
        # As written within North America, France, Germany and Britain, and Spain.
        r"(?<![\w.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",
        r"(?<![\w.,-])0[1-9](?:[ .-]?\d\d){4}(?![\w-]|[.,]\d)",
        rf"(?<![\w.,-])0[1-9]\d{{1,3}}(?: ?[/-] ?| )\d(?:(?:{_SPACE}|-)?\d){{4,8}}(?![\w-]|[.,]\d)",
        r"(?<![\w.,-])(?:[6-9]\d\d(?:(?: (?!000)\d{3}){2}|(?:[ .-]\d\d){3})|9\d \d{3} \d\d \d\d)"
        r"(?![\w-]|[.,]\d| \d{3}(?!\w|\.\d))",
    )),
}
_NUMBER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBERS.items()))
# Characters that are exchanged together. No listed name is as long.
PIECE = 64

# Country codes of one and two digits; all others have three.
_COUNTRY = re.compile(
    r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:\D?\(0\))?|0|"
)
_USER = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")

_CAPITALS = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
_WORD = rf"[{_CAPITALS}](?:['’]?[^\W\d_])+(?:-[{_CAPITALS}][^\W\d_]+)*"
_GAP = r"(?:[ \xa0]|\r?\n)"
# What may stand between two parts of a name: initials and words as in "van der" and "de la".
_LINK = rf"(?:{_GAP}[{_CAPITALS}]\.)*" + (
    rf"(?:{_GAP}(?:af|da|de|del|den|der|di|dos|du|el|la|las|le|los|ten|van|von|y|zu|zum|zur))*"
)
_CAPITALIZED = re.compile(rf"\b{_WORD}(?:{_LINK}{_GAP}{_WORD})+")
_PART = re.compile(_WORD)
_INTRODUCED = re.compile(
    r"\b(?:(?:Mr|Mrs|Ms|Mx|Dr|Prof|Sr|Sra|Srta|Mme|Mlle)\b\.?|M\.|Miss|Professor|Herrn?|Frau|Monsieur|Madame"
    r"|Mademoiselle|Señora?|Señorita|Don|Doña|[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]on nom est"
    r"|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут|(?:[Nn]ame|[Nn]om|[Nn]ombre|[Aa]uthor|[Aa]uteur|[Aa]utora?|Autorin):)"
    rf"{_GAP}(?:(?:Dr|Prof)\.?{_GAP})*({_WORD}(?:{_LINK} {_WORD}){{0,2}})"
)


def permute(values: list[int], sizes: list[int], key: bytes, use: str) -> list[int]:
    """A keyed permutation of digit lists whose k-th digit is below sizes[k], by a Feistel network of both halves."""
    half = len(sizes) // 2
    halves = sizes[:half], sizes[half:]

    def number(digits: list[int], sizes: list[int]) -> int:
        total = 0
        for digit, size in zip(digits, sizes, strict=True):
            total = total * size + digit
        return total

    sides = [number(values[:half], halves[0]), number(values[half:], halves[1])]
    for turn in range(8):
        to, by = turn % 2, 1 - turn % 2
        drawn = hmac.digest(key, f"{use}/{sizes}/{turn}/{sides[by]}".encode(), "sha256")
        sides[to] = (sides[to] + int.from_bytes(drawn, "big")) % prod(halves[to])
    out = []
    for total, own in zip(sides, halves, strict=True):
        digits = []
        for size in reversed(own):
            total, digit = divmod(total, size)
            digits.append(digit)
        out += reversed(digits)
    return out


def _walk(values: list[int], sizes: list[int], key: bytes, use: str, allowed: Callable[[list[int]], bool]) -> list[int]:
    """The next allowed value on the permutation's cycle; the value itself only if there is no other."""
    found = permute(values, sizes, key, use)
    while found != values and not allowed(found):
        found = permute(found, sizes, key, use)
    return found


def _characters(text: str, key: bytes, use: str, allowed: Callable[[str], bool] = lambda _: True) -> str:
    """Letters and digits exchanged within their alphabet; case, other characters and length stay.

    Long texts change piece by piece, so that each piece's number of possible values stays far below the drawn numbers.
    """
    if len(text) > PIECE:
        return "".join(_characters(text[k : k + PIECE], key, f"{use}/{k}") for k in range(0, len(text), PIECE))
    places, values, sizes = [], [], []
    for k, char in enumerate(text):
        alphabet = next((a for a in _LETTERS if char.lower() in a), None)
        if alphabet:
            places.append((k, alphabet, char.isupper()))
            values.append(alphabet.index(char.lower()))
            sizes.append(len(alphabet))

    def spelled(values: list[int]) -> str:
        out = list(text)
        for (k, alphabet, upper), value in zip(places, values, strict=True):
            out[k] = alphabet[value].upper() if upper else alphabet[value]
        return "".join(out)

    return spelled(_walk(values, sizes, key, use, lambda v: allowed(spelled(v))))


def _check_digit(digits: str) -> int:
    """The digit that makes a card number valid."""
    doubled = (int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits)))
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _digits_in(shape: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _email(value: str, key: bytes) -> str:
    user, _, domain = value.lower().partition("@")
    name, _, top = domain.rpartition(".")
    return f"{_characters(user, key, 'user')}@{_characters(name, key, 'domain')}.{top}"


def _ip(value: str, key: bytes) -> str:
    first, *rest = map(int, value.split("."))
    low, high = (1, 224) if 0 < first < 224 else (0, 256)
    sizes = [high - low, 256, 256, 256]
    first, *rest = _walk([first - low, *rest], sizes, key, f"ip{low}", lambda _: True)
    return ".".join(map(str, (first + low, *rest)))


def _card(value: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", value)
    off = int(digits[-1]) - _check_digit(digits[:-1])  # 0 for a valid number, and kept for others
    body = digits[0] + _characters(digits[1:-1], key, f"card{digits[0]}")
    return _digits_in(value, f"{body}{(_check_digit(body) + off) % 10}")


def _phone(value: str, key: bytes) -> str:
    # The country code, or the 0 that stands for it within a country, stays.
    country = _COUNTRY.match(value)[0]
    digits = re.sub(r"\D", "", value[len(country) :])
    return country + _digits_in(value[len(country) :], _characters(digits, key, "phone"))


def _name(value: str, key: bytes) -> str:
    if "-" in value:
        return "-".join(_name(part, key) for part in value.split("-"))
    names = _NAME_LISTS.get(value) or _FAMILY_LISTS.get(value)
    if not names:  # other names change their letters, but never into a listed name, as that stands for another one
        return _characters(value, key, "family", lambda other: other not in _NAME_LISTS and other not in _FAMILY_LISTS)
    (other,) = _walk([names.index(value)], [len(names)], key, names[0], lambda _: True)
    return names[other]


_SURROGATES = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "name": _name,
    "ssn": lambda value, key: _characters(value, key, "ssn"),
}


@lru_cache(maxsize=1 << 16)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of a value, the same wherever the value occurs."""
    return _SURROGATES[kind](value, key)


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        reach = 64  # as far as the user name goes; mail allows 64 characters, but texts hold longer ones
        while (user := _USER.search(text, max(0, at - reach), at)) and 0 < user.start() == at - reach:
            reach *= 2
        if domain and user:
            yield "email", user.start(), domain.end()
        at = text.find("@", at + 1)


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    start = _NUMBER_START.search(text)
    while start:
        found = _NUMBER.match(text, start.start())
        if found:
            yield next(kind for kind in _NUMBERS if found[kind] is not None), *found.span()
        start = _NUMBER_START.search(text, (found or start).end())


def _full_name(words: list[str]) -> Iterator[str]:
    """The words of a capitalized phrase that belong to full names.

    A name begins with a known given name, or ends with a known family name after any word that may be a name.
    """
    for k, word in enumerate(words[:-1]):
        first, after = word.partition("-")[0], words[k + 1 :]
        if word in OTHER_WORDS or after[0] in OTHER_WORDS:
            continue
        if first in _NAME_LISTS:
            yield from (word, after[0])
            if len(after) > 1 and after[1] not in OTHER_WORDS and (first in SPANISH_NAMES or after[1] in FAMILY_NAMES):
                yield after[1]
        elif after[0].partition("-")[0] in FAMILY_NAMES:
            yield from (word, after[0])


def _names(text: str) -> Iterator[tuple[str, int, int]]:
    """Full names, names after a title or an introduction, and the other places where a part of one stands."""
    parts = set()
    for phrase in _CAPITALIZED.finditer(text):
        parts.update(_full_name(_PART.findall(phrase[0])))
    for name in _INTRODUCED.finditer(text):
        for word in _PART.findall(name[1]):
            if word in OTHER_WORDS:
                break
            parts.add(word)
    if parts:
        longest_first = sorted(parts, key=lambda part: (-len(part), part))
        for found in re.finditer(rf"\b(?:{'|'.join(map(re.escape, longest_first))})\b", text):
            yield "name", *found.span()


def replace_in_text(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int, str]]]:
    """The text with surrogates, and what was replaced: kind, start and end in the old text, and surrogate."""
    out, done, found = [], 0, []
    for kind, start, end in sorted([*_emails(text), *_numbers(text), *_names(text)], key=lambda x: (x[1], -x[2])):
        if start >= done:
            new = surrogate(kind, text[start:end], key)
            found.append((kind, start, end, new))
            out += text[done:start], new
            done = end
    return "".join([*out, text[done:]]), found


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents (doc_id, text) with surrogates for e-mail and IP addresses, card, phone and social security
    numbers and full names: doc_id, text and replaced, an array of (kind, start, end, surrogate).

    Positions are code points of the old text, the end exclusive. NULL texts stay NULL; repeated rows get equal
    results.
    """

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("surrogate", pa.string())]
        for batch in batches:
            texts, found = [], []
            for text in batch.column(1):
                new, replaced = (None, []) if text.as_py() is None else replace_in_text(text.as_py(), key)
                texts.append(new)
                found.append([dict(zip(("kind", "start", "end", "surrogate"), x, strict=True)) for x in replaced])
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(found, pa.list_(pa.struct(kinds)))]
            yield pa.record_batch(columns, ["doc_id", "text", "replaced"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "struct<kind: string, start: bigint, end: bigint, surrogate: string>"
    schema = f"doc_id {kind}, text string, replaced array<{span}>"
    return docs.select("doc_id", "text").mapInArrow(replace, schema)


def collisions(docs: DataFrame, replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several values of a kind: kind, surrogate, values. Empty unless something is wrong.

    Values count as equal if they differ in the case of an e-mail address or in a number's punctuation.
    """
    spans = replaced.select("doc_id", F.explode("replaced").alias("r"))
    value = F.substring("text", F.col("r.start") + 1, F.col("r.end") - F.col("r.start"))
    pairs = docs.select("doc_id", "text").join(spans, "doc_id")
    pairs = pairs.select("r.kind", "r.surrogate", F.lower(value).alias("v"))
    return pairs.groupBy("kind", "surrogate").agg(F.countDistinct("v").alias("values")).where("values > 1")
