"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

The functions here run inside Spark tasks on one Arrow batch. A word is a maximal run of word bytes; both word
classes below consist of whole UTF-8 characters, so splitting bytes equals splitting characters. Words become 64-bit
hashes; a sequence of words becomes one hash by `gram_hashes`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: A-Z in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Letters, digits and everything outside ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Everything but white space.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[32, 9, 10, 11, 12, 13]] = False

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LONG_WORD = 64
_BLOCK_BYTES = 4 << 20


@dataclass
class Words:
    """Words of a block of texts. `first[i]:first[i + 1]` are the words of text i; `starts` and `ends` are byte
    positions in `data`, and `offsets[i]` is where text i begins there. `raw` is `data` before lower-casing."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    raw: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _B
    h = (h ^ (h >> np.uint64(29))) * _A
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = VISIBLE) -> Words:
    """Words of the texts in `data`, with A-Z in lower case."""
    raw, data, inside = data, LOWER[data], word_bytes[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]])[: len(data)] | inside & begins[:-1])
    ends = np.flatnonzero(inside & np.concatenate([~inside[1:], [True]])[-len(data) or 1 :] | inside & begins[1:]) + 1
    return Words(_hash_words(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data, offsets, raw)


def word_blocks(column: pa.Array, word_bytes: np.ndarray = VISIBLE, block_bytes: int = _BLOCK_BYTES) -> Iterator[tuple[int, Words]]:
    """Blocks of texts of `block_bytes` at most each (or one longer text), as the index of the first text and its words."""
    data, offsets = text_bytes(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield at, find_words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], word_bytes)
        at = to


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    h = lengths.astype(np.uint64) * _A
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))  # the eight bytes from each position on
    left, which = lengths, slice(None)
    for at in range(0, _LONG_WORD, 8):
        if at:
            which = np.flatnonzero((lengths > at) & (lengths <= _LONG_WORD))
            if not len(which):
                break
            left = lengths[which] - at
        spare = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
        v = (h[which] ^ (eights[starts[which] + at] << spare)) * _B
        h[which] = v ^ (v >> np.uint64(31))
    for i in np.flatnonzero(lengths > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        h[i] = int.from_bytes(digest, "little")
    return mix(h)


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each `k` consecutive words, by where they start. Grams that run past a text's end are the caller's to
    leave out (see `whole_grams`)."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    # H(a + b words) = H(first a) * A**b + H(next b), built up by doubling
    have, power, done, total = hashes, _A, 1, None
    rest, used, factor = k, 0, None
    while rest:
        if rest & 1:
            part = have[used : used + len(hashes) - k + 1]
            total = part.copy() if total is None else total * power + part
            used += done
        rest >>= 1
        if rest:
            have = have[: len(have) - done] * power + have[done:]
            done, power = done * 2, np.uint64(int(power) ** 2 % 2**64)
    return mix(total ^ np.uint64(k))


def whole_grams(words: Words, k: int) -> np.ndarray:
    """Which grams of `k` words lie within one text."""
    if len(words.hashes) < k:
        return np.zeros(0, bool)
    last = np.repeat(words.first[1:], words.counts)
    at = np.arange(len(words.hashes) - k + 1)
    return at + k <= last[: len(at)]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def winnow(words: Words, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected grams of `k` words, as their first word and hash: each gram that is least in some window of `window`
    consecutive grams. Texts that share `k + window - 1` words share a selected gram there; ties are all selected.
    A text with too few grams for one window is a single, shorter window."""
    grams, whole = gram_hashes(words.hashes, k), whole_grams(words, k)
    top = np.uint64(2**64 - 1)
    if not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if window == 1:
        at = np.flatnonzero(whole)
        return at, grams[at]
    least = sliding_least(np.concatenate([np.where(whole, grams, top), np.full(window - 1, top)]), window)
    fits = np.concatenate([whole[window - 1 :], np.zeros(window - 1, bool)])[: len(whole)]
    least = np.where(whole & fits & _same_text(words, window - 1, len(whole)), least, np.uint64(0))
    # A gram is never less than the least of a window around it, so it is least in one if it equals the largest such.
    most = ~sliding_least(~np.concatenate([np.zeros(window - 1, np.uint64), least]), window)
    chosen = grams == most
    have = words.counts - k + 1
    for text in np.flatnonzero((have > 0) & (have < window)):
        own = slice(words.first[text], words.first[text] + have[text])
        chosen[own] = grams[own] == grams[own].min()
    at = np.flatnonzero(whole & chosen)
    return at, grams[at]


def _same_text(words: Words, ahead: int, n: int) -> np.ndarray:
    """Whether the word `ahead` places on is of the same text."""
    last = np.repeat(words.first[1:], words.counts)[:n]
    return np.arange(n) + ahead < last


def around(words: Words, at: np.ndarray, size: int | np.ndarray, reach: int, outside: int | np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The `reach` words before the spans of `size` words that start `at`, and those after them, nearest first, as lists
    of hashes. `outside`, one value or one a span, stands where the text has no more words."""
    text = np.searchsorted(words.first, at, "right") - 1
    low, high = words.first[text][:, None], words.first[text + 1][:, None]
    size, steps = np.broadcast_to(size, at.shape)[:, None], np.arange(reach)
    sides = []
    for place in (at[:, None] - 1 - steps, at[:, None] + size + steps):
        inside = (place >= low) & (place < high)
        near = np.broadcast_to(np.asarray(outside, np.uint64).reshape(-1, 1), inside.shape).copy()
        near[inside] = words.hashes[place[inside]]
        sides.append(pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * reach, pa.int32()), pa.array(near.ravel().view(np.int64))))
    return sides[0], sides[1]
