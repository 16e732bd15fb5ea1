"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format, so a value has the same pseudonym in every document, two values
never share one, and whoever has the key can restore the text. Check digits are computed anew, so a valid number stays
valid. Nothing is stored or exchanged between tasks.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from datetime import date
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

_ROUNDS = 8
_FOUND = re.compile(r"""
    (?P<iso>(?<![\w.-])\d{4}-\d\d-\d\d(?:(?![\w-])|(?=T\d)))
  | (?P<day>(?<![\w./-])\d\d?[./]\d\d?[./]\d{4}(?![\w/]))
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
  | (?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)
      | (?<![\w.+/-])[2-9]\d\d[2-9]\d{6}(?![\w-]|\.\d|[ ]\d))
  | (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<abroad>(?<![\w+])(?:\+[1-9]\d{0,2}|00[1-9]\d{0,2}[ ./-])(?:[ ]?\(\d{1,4}\))?(?:[ ./-]?\d){6,12}(?!\w)
      | (?<![\w.+/-])(?=\(?0[1-9](?:[ ()./-]{0,2}\d){7,9}(?![ ./-]?\w))(?:\(0\d{1,4}\)[ ]?|0\d{1,4}[ ./-])\d{2,8}(?:[ .-]\d{2,5}){0,3}(?!\w))
  | (?P<iban>(?<!\w)[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
  | (?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])|(?<![\w.-])\d{4}(?:\.\d{4}){3}(?![\w-]|\.\d))
""", re.VERBOSE | re.ASCII)
# How card numbers are usually written. Digits next to one, such as its expiry date, aren't part of it.
_CARD = re.compile(r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5})(?!\d)", re.ASCII)
_EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]+)(?=@[\w-]+(?:\.[\w-]+)+)", re.ASCII)


_AMERICAN = re.compile(r"[2-9]\d\d[2-9]\d{6}", re.ASCII)


class Pseudonymizer:
    """Keyed permutations of each format; `restore` makes them run backwards. `replaced` counts the values replaced."""

    def __init__(self, key: str, restore: bool = False):
        self.key, self.restore, self.replaced = hashlib.blake2b(key.encode()).digest(), restore, 0

    def permute(self, value: int, size: int, kind: str) -> int:
        """Another number below `size`. Values that leave the range are permuted again until they are back in it."""
        side = isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, side)
            for step in reversed(range(_ROUNDS)) if self.restore else range(_ROUNDS):
                if self.restore:
                    left, right = (right - self._mix(left, step, size, kind)) % side, left
                else:
                    left, right = right, (left + self._mix(right, step, size, kind)) % side
            value = left * side + right
            if value < size:
                return value

    def _mix(self, half: int, step: int, size: int, kind: str) -> int:
        return int.from_bytes(hashlib.blake2b(f"{kind} {size} {step} {half}".encode(), key=self.key, digest_size=64).digest())

    def characters(self, text: str, kind: str) -> str:
        """Permute the ASCII letters and digits of a text; each stays a letter of its case or a digit."""
        sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), c) for c in text]
        value, size = 0, 1
        for c, own in zip(text, sets, strict=True):
            value, size = value * len(own) + own.index(c), size * len(own)
        value, out = self.permute(value, size, kind), []
        for own in reversed(sets):
            value, i = divmod(value, len(own))
            out.append(own[i])
        return "".join(reversed(out))

    def replace(self, found: re.Match) -> str:
        """The pseudonym of a match, or the match itself if it isn't a valid value of its format."""
        kind, text, rest = found.lastgroup, found[0], ""
        if kind == "iban":  # what follows may be other words and numbers
            end = _iban_end(text) or len(text.split(" ")[0])
            text, rest = text[:end], text[end:]
        new = self._iban(text, rest) if kind == "iban" else getattr(self, f"_{kind}")(text)
        self.replaced += new != text
        return new + _FOUND.sub(self.replace, rest)

    def email(self, found: re.Match) -> str:
        new = self.characters(found[0], "email")
        self.replaced += new != found[0]
        return new

    def _date(self, text: str, order: str) -> str:
        """The pseudonym of a date whose parts stand in the given order. It is the same in every spelling."""
        parts = {c: int(v) for c, v in zip(order, re.findall(r"\d+", text), strict=True)}
        try:
            day = date(parts["y"], parts["m"], parts["d"])
        except ValueError:
            return text
        days = _dates()[_spelling(day)]
        at = bisect_left(days, day)
        if at == len(days) or days[at] != day:
            return text
        new = days[self.permute(at, len(days), f"date {_spelling(day)}")]
        parts = iter([{"y": new.year, "m": new.month, "d": new.day}[c] for c in order])
        return re.sub(r"\d+", lambda old: str(next(parts)).zfill(len(old[0])), text)

    def _iso(self, text: str) -> str:
        return self._date(text, "ymd")

    def _day(self, text: str) -> str:
        """Day before month, or after it if only that is possible."""
        return self._date(text, "mdy" if int(re.findall(r"\d+", text)[1]) > 12 else "dmy")

    def _ip(self, text: str) -> str:
        parts = text.split(".")
        if any(int(p) > 255 or str(int(p)) != p for p in parts):
            return text
        new = self.permute(int.from_bytes(bytes(map(int, parts))), 2**32, "ip")
        return ".".join(map(str, new.to_bytes(4)))

    def _phone(self, text: str) -> str:
        """North American numbers have the same pseudonym in every spelling."""
        new = digits = "".join(re.findall(r"\d", text))[-10:]
        while True:
            new = self.characters(new, "phone")
            if bool(_AMERICAN.fullmatch(new)) == bool(_AMERICAN.fullmatch(digits)):
                return _digits_into(text, new)

    def _abroad(self, text: str) -> str:
        digits = "".join(re.findall(r"\d", text))
        if re.fullmatch(r"(00)?1\d{10}", digits) and text[0] in "+0":
            return self._phone(text)
        return _digits_into(text, self.characters(digits[3:], "phone"))

    def _ssn(self, text: str) -> str:
        area, group, serial = map(int, text.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return text
        value = self.permute(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, "ssn")
        value, serial = divmod(value, 9999)
        area, group = divmod(value, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def _card(self, text: str) -> str:
        place = _card_place(text)
        if place is None:
            return text
        start, end = place
        while True:  # until the number is found at the same place again
            body = self.characters("".join(re.findall(r"\d", text[start:end]))[:-1], "card")
            text = text[:start] + _digits_into(text[start:end], body + str(-_luhn(body + "0") % 10)) + text[end:]
            if _card_place(text) == place:
                return text

    def _iban(self, text: str, rest: str = "") -> str:
        plain = text.replace(" ", "")
        if _mod97(plain) != 1:
            return text
        while True:  # until the number ends at the same place again
            body = self.characters(plain[4:], "iban")
            plain = f"{plain[:2]}{98 - _mod97(f'{plain[:2]}00{body}'):02d}{body}"
            new = iter(plain)
            spaced = "".join(c if c == " " else next(new) for c in text)
            if _iban_end(spaced + rest) == len(text):
                return spaced


def pseudonymize(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text", restore: bool = False) -> DataFrame:
    """Replace dates, IPv4 addresses, phone, card, bank account and US social security numbers, and the names in e-mail
    addresses.

    Returns, for each input row: id, text and replaced (how many values were). Numbers with a wrong check digit and
    impossible dates aren't values of their format and stay, as does all other text; a null text stays null. With
    `restore`, the same key turns pseudonyms back. Other columns of `docs` are ignored."""
    texts = docs.selectExpr(f"`{id_column}` as id", f"`{text_column}` as text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonymizer(key, restore)
        for batch in batches:
            out, counts = [], []
            for text in batch["text"].to_pylist():
                names.replaced = 0
                if text:
                    text = _FOUND.sub(names.replace, text)
                    text = _EMAIL.sub(names.email, text) if "@" in text else text
                out.append(text)
                counts.append(names.replaced)
            yield pa.record_batch({"id": batch["id"], "text": pa.array(out, pa.string()), "replaced": pa.array(counts, pa.int64())})

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, text string, replaced long")


def _spelling(day: date) -> tuple[bool, int]:
    """What decides how a date can be written and read: one digit or two, and whether the day could be a month."""
    return day.month > 9, (day.day > 9) + (day.day > 12)


@cache
def _dates() -> dict[tuple[bool, int], list[date]]:
    """The days from 1900 to 2099 by how they can be written. A date's pseudonym is another of the same kind."""
    kinds: dict[tuple[bool, int], list[date]] = {}
    for ordinal in range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal()):
        day = date.fromordinal(ordinal)
        kinds.setdefault(_spelling(day), []).append(day)
    return kinds


def _iban_end(text: str) -> int:
    """Where the longest valid account number at the start of a run of letters and digits ends; 0 if there is none."""
    ends = [len(text), *(i for i in range(len(text) - 1, 14, -1) if text[i] == " ")]
    return next((end for end in ends if _mod97(text[:end].replace(" ", "")) == 1), 0)


def _digits_into(text: str, digits: str) -> str:
    """Put new digits in the place of a text's last ones."""
    out = list(text)
    places = [i for i, c in enumerate(text) if c.isdigit()][-len(digits) :]
    for i, digit in zip(places, digits, strict=True):
        out[i] = digit
    return "".join(out)


def _card_place(text: str) -> tuple[int, int] | None:
    """Where a valid card number stands in a run of digits: one written as usual, or else the whole run."""
    starts = [m.start() for m in re.finditer(r"(?<!\d)\d", text)]
    places = [m.span() for m in (_CARD.match(text, start) for start in starts) if m] + [(0, len(text))]
    return next((p for p in places if not _luhn("".join(re.findall(r"\d", text[slice(*p)])))), None)


def _luhn(digits: str) -> int:
    """Remainder that is 0 for a valid card number."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _mod97(plain: str) -> int:
    """Remainder that is 1 for a valid IBAN."""
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97
