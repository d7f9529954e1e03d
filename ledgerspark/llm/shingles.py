"""Word shingle sets of whole texts, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

MAX_WORDS = 150_000
# ASCII punctuation and symbols.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs without ASCII white space, A-Z in lower case."""
    return text.lower().split() if text else []


def shingle_sets(texts: list[bytes | None], width: int, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """(values, sizes): the sorted distinct shingles of every text, one text
    after the other, and the number each has. A text with fewer words than
    ``width`` has its whole word sequence as one shingle; one without words
    has none."""
    split = [words(t) for t in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    total = int(lengths.sum())
    flat = np.fromiter((hashes[w] for ws in split for w in ws), np.uint64, total)
    owner = np.repeat(np.arange(len(split)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(total)  # words from here to the text's end
    first = np.repeat(lengths, lengths) == left
    value = mixed(flat)
    for i in range(1, width):
        inside = left > i
        following = np.zeros(total, np.uint64)
        following[:-i or None] = flat[i:]
        value = np.where(inside, mixed(value * np.uint64(31) + following + np.uint64(i)), value)
    keep = (left >= width) | first
    value, owner = value[keep], owner[keep]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(split))
