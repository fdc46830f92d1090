"""Words and their hashes, shared by the operators that compare word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers that give each place in a word sequence its own weight.
_PLACES = np.random.default_rng(20).integers(1 << 62, size=64, dtype=np.uint64) | np.uint64(1)

#: Masks that leave the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space, tab, newline, VT, FF and CR, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_begins(line: bytes) -> np.ndarray:
    """Where each word begins in a line whose words one space parts, and where a next one would."""
    return np.concatenate([[0], np.flatnonzero(np.frombuffer(line, np.uint8) == 32) + 1, [len(line) + 1]])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising step of a multiplicative hash)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHashes(dict):
    """64-bit hash of each word, remembered for at most ``limit`` distinct words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    def of_line(self, line: bytes, begins: np.ndarray) -> np.ndarray:
        """Hashes of the words of a line, made for all at once; they are others than those of ``of``.

        Only words of more than 64 bytes are looked up one by one.
        """
        eights = np.ndarray(len(line) + 1, "<u8", line + bytes(8), strides=(1,))  # the eight bytes from each place on
        sizes = np.diff(begins) - 1
        hashes = mix(sizes.astype(np.uint64) * _PLACES[0] + (eights[begins[:-1]] & _FIRST_BYTES[np.minimum(sizes, 8)]))
        for done in range(8, 64, 8):
            rest = np.flatnonzero(sizes > done)
            if not len(rest):
                return hashes
            hashes[rest] = mix(hashes[rest] + (eights[begins[rest] + done] & _FIRST_BYTES[np.minimum(sizes[rest] - done, 8)]))
        rest = np.flatnonzero(sizes > 64)
        hashes[rest] = self.of([line[a : a + n] for a, n in zip(begins[rest].tolist(), sizes[rest].tolist(), strict=True)])
        return hashes


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += hashes[i : i + n] * _PLACES[i]
    return mix(total)
