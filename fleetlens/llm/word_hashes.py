"""Hashes of all words of many texts at once, with numpy."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Characters that are hashed at once; a longer text comes in several parts, cut between words.
BLOCK = 1 << 20

#: What a character is to words. An accent or vowel sign belongs to the letter before it. A letter of
#: a script written without blanks is a word, with its signs. What is unseen, as a soft hyphen, is not there.
GAP, LETTER, SIGN, ALONE, SIGN_ALONE, UNSEEN = range(6)
#: Scripts written without blanks: Thai and Lao, Myanmar, Khmer, Tai Le and New Tai Lue, Tai Tham, Balinese,
#: Chinese and Japanese with Bopomofo, Yi, Javanese and more of Myanmar, Tai Viet, and rarer characters of these.
WITHOUT_BLANKS = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF),
    (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF), (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFF),
]

_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of ``BASE`` and of its inverse; kept and lengthened at need."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64).repeat(n, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread what differs between numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """What each character is to words."""
    of_category = {"L": LETTER, "N": LETTER, "M": SIGN}
    kinds = np.fromiter((of_category.get(unicodedata.category(chr(i))[0], GAP) for i in range(0x110000)), np.uint8, 0x110000)
    for first, last in WITHOUT_BLANKS:
        own = kinds[first : last + 1]
        own[own != GAP] += ALONE - LETTER
    unseen = [i for i in range(0x110000) if unicodedata.category(chr(i)) == "Cf" and i != 0x200B]  # that one is a blank
    kinds[[*unseen, *range(0xFE00, 0xFE10), *range(0xE0100, 0xE01F0)]] = UNSEEN
    return kinds


def _parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > BLOCK:
        end = next((i for i in range(at + BLOCK, len(text)) if _kinds()[ord(text[i])] in (GAP, ALONE)), None)
        if end is None:
            break
        yield text[at:end]
        at = end
    yield text[at:] if at else text


def hash_words(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts in order: hashes of all words, and the number of words of each part.

    A long text is a block of its own, so that ``sum`` of a block's word counts may be one text's.
    Words are made of letters and digits, and upper and lower case are the same.
    """
    held: list[str] = []
    size = 0
    for text in texts:
        parts = [p.casefold() for p in _parts(text)]
        if len(parts) > 1 or size + len(parts[0]) > BLOCK:
            if held:
                yield _hash(held)
            held, size = [], 0
        if len(parts) > 1:
            hashes = np.concatenate([_hash([p])[0] for p in parts])
            yield hashes, np.array([len(hashes)])
        else:
            held += parts
            size += len(parts[0]) + 1
    if held:
        yield _hash(held)


def _hash(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), "<u4")
    kinds = _kinds()[data]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    unseen = kinds == UNSEEN
    if unseen.any():
        text_ends -= np.cumsum(unseen)[text_ends - 1]
        data, kinds = data[~unseen], kinds[~unseen]
    before = np.append(np.uint8(GAP), kinds[:-1])
    starting = (kinds == ALONE) | (kinds != GAP) & (before == GAP) | (kinds == LETTER) & (before >= ALONE)
    bounds = np.flatnonzero(starting | (kinds == GAP))
    first = np.flatnonzero(starting[bounds])
    starts, ends = bounds[first], bounds[first + 1]
    powers = _powers_to(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[0, : len(data)]))
    hashes = mixed((sums[ends] - sums[starts]) * powers[1, starts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each ``n`` words in a row."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + hashes[i : i + size]
    return mixed(total)


def string_hashes(data: bytes, n: int) -> np.ndarray:
    """Hashes of each ``n`` bytes in a row."""
    if len(data) < n:
        return np.zeros(0, np.uint64)
    powers = _powers_to(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum((np.frombuffer(data, "u1") + np.uint64(1)) * powers[0, : len(data)]))
    return mixed((sums[n:] - sums[:-n]) * powers[1, : len(data) - n + 1])


def range_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from begins and ends to hashes of the stretches of ``values`` between them."""
    powers = _powers_to(len(values) + 1)
    sums = np.append(np.uint64(0), np.cumsum((values + np.uint64(1)) * powers[0, : len(values)]))
    return lambda begins, ends: mixed((sums[ends] - sums[begins]) * powers[1, begins])


def spaced_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each stretch of bytes without ASCII white space."""
    own = np.frombuffer(data, "u1")
    blank = np.ones(len(own) + 2, bool)
    blank[1:-1] = (own == 32) | (own - 9 < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values
