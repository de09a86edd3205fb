"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Texts are read as UTF-8 bytes straight from the Arrow buffers, some documents
at a time, so memory stays near the size of the longest text. Separators are
ASCII bytes, which never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(n, _ODD, np.uint64))


_POWERS = _powers(SLICE_BYTES + 1)


class Alphabet:
    """Which bytes form words; A-Z count as a-z, unless ``cased``."""

    def __init__(self, separators: bytes, cased: bool = False):
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        if not cased:
            codes[65:91] = codes[97:123]
        codes[list(separators)] = 0
        self.codes = codes
        self.inside = codes != 0


#: Words between white space.
SPACED = Alphabet(b" \t\n\v\f\r")
#: The same, with capitals told apart.
CASED = Alphabet(b" \t\n\v\f\r", cased=True)
#: Words of ASCII letters, digits and non-ASCII characters.
LETTERED = Alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Words of some consecutive documents of a batch."""

    first: int  # the first document's row in the batch
    hashes: np.ndarray  # one per word, all documents in a row
    bounds: np.ndarray  # document i has the words bounds[i]:bounds[i + 1]
    starts: np.ndarray  # byte where each word starts, in ``data``
    data: np.ndarray  # the documents' bytes
    ends: np.ndarray  # document i has the bytes ends[i]:ends[i + 1]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and bytes of a string column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return ends, np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def hashed_words(column: pa.Array, alphabet: Alphabet) -> Iterator[Words]:
    """Hash every word of every text, a slice of whole documents at a time."""
    if not len(column):
        return
    offsets, data = text_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        ends = offsets[first : last + 1] - offsets[first]
        yield _slice_words(first, ends, data[offsets[first] : offsets[last]], alphabet)
        first = last


def _slice_words(first: int, ends: np.ndarray, data: np.ndarray, alphabet: Alphabet) -> Words:
    inside = alphabet.inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    begins[heads] = inside[heads]  # a word never runs on into the next document
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(first, np.empty(0, np.uint64), np.zeros(len(ends), np.int64), starts, data, ends)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    sums = np.add.reduceat(alphabet.codes[data[starts[0] :]] * powers[place], starts - starts[0])
    return Words(first, mix(sums), np.searchsorted(starts, ends), starts, data, ends)


def prefixes(words: Words, alphabet: Alphabet, size: int) -> np.ndarray:
    """A hash of each word's first ``size`` bytes, or of the whole word if it is shorter."""
    last = np.repeat(words.ends[1:], np.diff(words.bounds))
    total = np.full(len(words.starts), size, np.uint64)
    inside = np.ones(len(words.starts), bool)
    for k in range(size):
        inside &= words.starts + k < last
        codes = alphabet.codes[words.data[np.where(inside, words.starts + k, words.starts)]]
        inside &= codes != 0
        total += np.where(inside, codes * _POWERS[k], 0)
    return mix(total)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and each document's bounds among them.

    A document of fewer words, but not none, has its whole sequence as one.
    """
    counts = np.diff(words.bounds)
    n = len(words.hashes)
    ends = np.repeat(words.bounds[1:], counts)
    here = np.arange(n)
    total = words.hashes.copy()
    for k in range(1, size):
        follows = here[: max(n - k, 0)] + k < ends[: max(n - k, 0)]
        total[: max(n - k, 0)] += np.where(follows, words.hashes[k:] * _POWERS[k], 0)
    whole = here + size <= ends
    heads = words.bounds[:-1][counts > 0]
    whole[heads] = True
    kept = np.flatnonzero(whole)
    return mix(total[kept]), np.searchsorted(kept, words.bounds)
