"""Hash the words of many texts at once with numpy.

Texts are UTF-8 bytes. A word's hash depends on its bytes alone, so equal words
have equal hashes in every task, and n-grams are mixed from the hashes of their
words. Work arrays hold one block of a quarter of a megabyte at a time, however long a
single text is.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
#: Everything in ASCII but letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BLOCK = 1 << 18
_STEP = 0x5851F42D4C957F2D
_WORD_SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                        0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _WORD_SALTS[0])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Splits texts at the given separator bytes, lower-cases A-Z and hashes the words."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self._is_word = np.ones(256, dtype=bool)
        self._is_word[list(separators)] = False
        self._glue = separators[:1]
        self._values = _BYTE_VALUES.copy()
        self._values[65:91] = self._values[97:123]
        self._grow(2 * _BLOCK)

    def _grow(self, n: int) -> None:
        self._up = _powers(_STEP, n)
        self._down = _powers(pow(_STEP, -1, 1 << 64), n)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (one entry more than texts)."""
        data = np.frombuffer(self._glue.join(texts) + self._glue, dtype=np.uint8)
        begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
        hashes, places, at = [], [], 0
        while at < len(data):
            end = min(at + _BLOCK, len(data))
            while end < len(data):  # never cut a word
                gaps = np.flatnonzero(~self._is_word[data[at:end]])
                if len(gaps):
                    end = at + int(gaps[-1]) + 1
                    break
                end = min(end + _BLOCK, len(data))
            block = data[at:end]
            inside = self._is_word[block]
            edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
            starts, ends = edges[::2], edges[1::2]
            if len(block) >= len(self._up):
                self._grow(2 * len(block))
            sums = np.zeros(len(block) + 1, dtype=np.uint64)
            np.cumsum(self._values[block] * self._up[:len(block)], out=sums[1:])
            hashes.append(mix((sums[ends] - sums[starts]) * self._down[starts]))
            places.append(starts + at)
            at = end
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        places = np.concatenate(places) if places else np.zeros(0, np.int64)
        return hashes, np.searchsorted(places, begins)


def ngrams(words: np.ndarray, n: int = 5) -> np.ndarray:
    """Hashes of all runs of ``n`` words; shorter input counts as one run, empty input as none."""
    size = min(n, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * _WORD_SALTS[k]
    return mix(total)


def as_bytes(column) -> list[bytes]:
    """The values of an Arrow binary column; null becomes the empty text."""
    return [x or b"" for x in column.to_pylist()]
