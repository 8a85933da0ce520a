"""Arrow helpers shared by the text operators.

Spark hands text to Python in Arrow batches bounded by
``spark.sql.execution.arrow.maxBytesPerBatch``.  The helpers below view such a
column as one byte array, so that numpy works on a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space of byte-wise word and line rules: space and U+0009 to U+000D.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and where each begins (one entry more
    than texts).  A null text is empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    starts = starts[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about ``max_bytes`` each (one text at least)."""
    first = 0
    while first < len(starts) - 1:
        last = int(np.searchsorted(starts, starts[first] + max_bytes, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def in_slices(batches: Iterator[pa.RecordBatch], column: int = 1, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, which bounds what a task holds besides."""
    for batch in batches:
        _, starts = text_bytes(batch.column(column))
        for first, last in slices(starts, max_bytes):
            yield batch.slice(first, last - first)


@dataclass(frozen=True)
class WordRule:
    """Which bytes make up words, and the number that stands for each byte: 0 outside words."""

    inside: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, inside: np.ndarray) -> WordRule:
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
        return cls(inside, np.where(inside, codes, 0).astype(np.uint64))

    def words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end of every word, and how many words precede each text
        (one entry more than texts).  No word crosses into the next text."""
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.take(self.inside, data, out=inside[1:-1])
        change = inside[1:] != inside[:-1]
        first, after = change & inside[1:], change & inside[:-1]
        cuts = starts[(starts > 0) & (starts < len(data))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        first[cuts] = after[cuts] = True
        begins = np.flatnonzero(first)
        return begins, np.flatnonzero(after), np.searchsorted(begins, starts)

    def hashes(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word with A-Z as a-z: the sum of its bytes'
        numbers times a power of their place in the word, modulo 2**64."""
        if not len(begins):
            return np.empty(0, np.uint64)
        # Pieces bound the memory; a piece that goes on with a word counts its place in that word.
        cuts = np.union1d(begins, np.arange(begins[0], len(data), _PIECE))
        powers = np.full(_PIECE, _STEP, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        sums = np.empty(len(cuts), np.uint64)
        for first, last in slices(np.append(cuts, len(data)), _PIECE):
            begin, end = cuts[first], cuts[last] if last < len(cuts) else len(data)
            place = np.arange(begin, end) - np.repeat(cuts[first:last], np.diff(cuts[first:last], append=end))
            sums[first:last] = np.add.reduceat(self.codes[data[begin:end]] * powers[place], cuts[first:last] - begin)
        owner = np.searchsorted(begins, cuts, side="right") - 1
        later = np.flatnonzero(cuts != begins[owner])
        sums[later] *= np.array([pow(int(_STEP), int(place), 2 ** 64) for place in cuts[later] - begins[owner[later]]], np.uint64)
        return mix(np.add.reduceat(sums, np.searchsorted(cuts, begins)))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:k + count]
    return mix(total)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.zeros(256, bool)
    for first, last in ranges:
        inside[first:last + 1] = True
    return inside


_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at once.
_PIECE = 1 << 18
#: Words are runs of anything but white space.
SPACED = WordRule.of(~np.isin(np.arange(256), list(WHITE_SPACE)))
#: Words are runs of letters and digits; all characters beyond ASCII count as letters.
LETTERED = WordRule.of(_bytes_in((48, 57), (65, 90), (97, 122), (128, 255)))
#: "Words" are whole lines.
LINED = WordRule.of(np.arange(256) != ord("\n"))
