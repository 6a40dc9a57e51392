"""Runs of words as numbers, many texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import xxhash

#: Words of a text taken together, unless a caller says otherwise.
WINDOW = 5
#: Words that are worked on at a time, which bounds the memory of a task. A longer text goes alone.
CHUNK_WORDS = 500_000


class WordCodes(dict):
    """A 64-bit code for each word, worked out once. It starts anew when it holds ``most`` words."""

    def __init__(self, code: Callable[[str], int] = xxhash.xxh3_64_intdigest, most: int = 500_000) -> None:
        self.code, self.most = code, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = code = self.code(word)
        return code


def chunks(texts: list[str | None], codes: WordCodes, most: int = CHUNK_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in chunks: the first text's place, the codes of all words, and where each text's words end."""
    first, found, ends, held = 0, [], [], 0
    for place, text in enumerate(texts):
        words = (text or "").split()
        found.append(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)))
        ends.append(len(words))
        held += len(words)
        if held >= most or place == len(texts) - 1:
            yield first, np.concatenate(found), np.cumsum(ends)
            first, found, ends, held = place + 1, [], [], 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number scattered over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` successive numbers from ``starts[i]``, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def windows(codes: np.ndarray, ends: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code for every run of ``size`` words, the text it is in, and its first word's place among all words.

    A text of fewer words has one run of all its words; one without words has none.
    """
    lengths = np.diff(ends, prepend=0)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    places = spread(ends - lengths, counts)
    stop = np.repeat(ends, counts)
    padded = np.append(codes, np.zeros(size, np.uint64))
    total = np.zeros(len(places), np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(places + i < stop, padded[places + i], np.uint64(0))
    return mixed(total), np.repeat(np.arange(len(ends)), counts), places
