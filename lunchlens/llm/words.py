"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space. Texts are handled as UTF-8 in
slices of bounded size, so memory follows the slice and not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

SPACE_BYTES = np.zeros(256, dtype=bool)
SPACE_BYTES[list(b" \t\n\r\x0b\x0c")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as bytes, up to ``limit`` bytes (or one text) at a time.

    Yields the position of the slice's first text too. A missing text is an empty one.
    """
    first, size, part = 0, 0, []
    for text in texts.cast(pa.binary()).to_pylist():
        if part and size + len(text or b"") > limit:
            yield first, part
            first, size, part = first + len(part), 0, []
        part.append(text or b"")
        size += len(part[-1]) + 1
    if part:
        yield first, part


@dataclass
class Words:
    """The words of a slice of texts, in order, and the bytes they lie in."""

    buffer: np.ndarray  # all bytes; a space follows each text
    text_at: np.ndarray  # where each text starts in the buffer, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words

    @classmethod
    def of(cls, texts: list[bytes], lower: bool = False) -> Words:
        """``lower`` turns A-Z into a-z and leaves every other letter alone."""
        joined = b" ".join(texts) + b" "
        buffer = np.frombuffer((joined.lower() if lower else joined) + b"\0" * 8, dtype=np.uint8)
        text_at = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        edges = np.flatnonzero(np.diff(SPACE_BYTES[buffer[: len(joined)]], prepend=True))
        start, end = edges[::2], edges[1::2]
        return cls(buffer, text_at, start, end, np.searchsorted(start, text_at))

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every slice and process."""
        eight = np.ndarray((len(self.buffer) - 7,), dtype="<u8", buffer=self.buffer, strides=(1,))
        length = self.end - self.start
        value = mix(length.astype(np.uint64) + np.uint64(1))
        todo, at = np.arange(len(length)), self.start
        while len(todo):
            left = self.end[todo] - at
            block = eight[at]
            short = left < 8
            block[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
            value[todo] = mix(value[todo] ^ block)
            more = left > 8
            todo, at = todo[more], at[more] + 8
        return value

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate(([0], np.cumsum(flags[: self.text_at[-1]])))
        return np.diff(total[self.text_at])


@dataclass
class Shingles:
    """Runs of consecutive words of each text, as hashes."""

    value: np.ndarray
    word: np.ndarray  # index of each shingle's first word
    text: np.ndarray  # text of each shingle

    @classmethod
    def of(cls, words: Words, width: int, short: bool) -> Shingles:
        """With ``short``, a text of fewer than ``width`` words has one shingle of all its words."""
        n, hashes = words.counts, words.hashes()
        count = np.where(n >= width, n - width + 1, np.minimum(n, 1) if short else 0)
        text = np.repeat(np.arange(len(n)), count)
        before = np.cumsum(count) - count
        word = np.arange(len(text)) - np.repeat(before - words.first[:-1], count)
        value = np.zeros(len(text), dtype=np.uint64)
        past = words.first[1:][text]
        for k in range(width):
            there = word + k < past
            value = mix(value + np.where(there, hashes[np.where(there, word + k, 0)], np.uint64(k + 1)))
        return cls(value, word, text)

    def by_text_and_value(self) -> np.ndarray:
        """Order that brings equal shingles of a text together."""
        bits = np.uint64(max(1, int(self.text[-1]).bit_length()) if len(self.text) else 1)
        return np.argsort((self.text.astype(np.uint64) << (np.uint64(64) - bits)) | (self.value >> bits))

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """That order, and for each place in it whether the shingle before is the same."""
        order = self.by_text_and_value()
        same = np.zeros(len(order), dtype=bool)
        same[1:] = (self.value[order[1:]] == self.value[order[:-1]]) & (self.text[order[1:]] == self.text[order[:-1]])
        return order, same
