"""Words of many texts at once, as numpy arrays, and hashes of word runs by prefix polynomials.

Hashes only choose what is looked at closer: whoever needs equal words compares their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """At least n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def run_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs values[first:end], from the polynomial hashes of all prefixes."""
    power, inverse = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[first]) * inverse[first] + (end - first).astype(np.uint64))


# Another number for each byte.
_OTHER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

@dataclass
class Words:
    """Words of one part of the texts: where they begin and end in `data`, their hashes, the text
    that each belongs to, its number there, and its piece (breaks and new texts begin a piece).
    The first `seen` words were part of the chunk before."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    mark: np.ndarray
    text: np.ndarray
    number: np.ndarray
    piece: np.ndarray
    seen: int

    def checks(self) -> np.ndarray:
        """Hashes of the words that have nothing in common with `mark`."""
        if not len(self.start):
            return self.mark
        first = int(self.start[0])
        part = np.frombuffer(self.data, np.uint8, int(self.end[-1]) - first, first)
        return run_hashes(_OTHER[part], self.start - first, self.end - first)


def words(texts: list[bytes], overlap: int, breaks: bytes = b"") -> Iterator[Words]:
    """The texts' words (what blanks and `breaks` separate) in chunks of about a megabyte. Each
    chunk repeats the last `overlap` words of the one before, so long texts need no more memory."""
    kind = np.zeros(256, np.uint8)
    kind[[*b" \t\n\v\f\r"]] = 1
    kind[[*breaks]] = 2
    data = b"\n".join(texts)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    first_word = np.full(len(texts), -1)
    at = fresh = index = 0
    while at < len(data):
        stop = _BLANK.search(data, max(at + CHUNK_BYTES, fresh + 1))
        stop = stop.start() if stop else len(data)
        part = np.frombuffer(data, np.uint8, stop - at, at)
        kinds = kind[part]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        text = np.searchsorted(begins, start + at, "right") - 1
        own = index + np.arange(len(start))
        new = np.flatnonzero(first_word[text] < 0)[::-1]
        first_word[text[new]] = own[new]
        piece = text + np.searchsorted(np.flatnonzero(kinds == 2), start)
        yield Words(data, start + at, end + at, run_hashes(part, start, end), text, own - first_word[text], piece,
                    int(np.searchsorted(start, fresh - at)))
        if stop == len(data):
            return
        again = max(len(start) - overlap, 0)
        index += again
        at, fresh = at + int(start[again]) if again < len(start) else stop, stop
