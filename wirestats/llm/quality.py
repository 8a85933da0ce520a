"""Text quality, learned from labelled documents by boosted trees.

The trees see statistics of the whole text alone: which characters it is made
of, how long its words and lines are, and how much of it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats.llm.boosting import BoostedTrees, boost
from wirestats.llm.texts import LINED, SPACED, in_slices, ngram_hashes, text_bytes

#: Labelled documents that the trees learn from, at most.
SAMPLE = 20_000
#: Numbers that ``statistics`` gives for each text.
FEATURES = ["characters", "words", "word_length", "longest_word", "line_length", "letters", "capitals", "digits", "marks", "symbols",
            "beyond_ascii", "lines_per_word", "different_words", "repeated_neighbours", "different_phrases", "different_lines"]


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """Trees that tell documents with label 1 from those with label 0.

    ``labels`` has doc_id and quality; null labels say nothing.  Of more than
    ``sample`` labels, the first by a hash of their ids are used.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = texts.mapInArrow(_labelled, "label int, features array<double>").toArrow()
    features = rows.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    order = np.lexsort(features.T)  # the same trees whatever order the tasks end in
    return boost(features[order], rows.column("label").to_numpy()[order])


def score(documents: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``doc_id, score`` of every document, from 0 to 1: how likely its label is 1.

    A null text counts as empty, and an empty one is scored like any other.
    Repeated rows stay, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(statistics(batch.column(1))))],
                                             names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    data, starts = text_bytes(column)
    size = np.diff(starts)
    letters, capitals, digits, marks, symbols, beyond = (_count(kind[data], starts) for kind in _KINDS)
    lines, _, different_lines, _, _ = _repetition(LINED, data, starts)
    words, longest, different, neighbours, phrases = _repetition(SPACED, data, starts)
    solid = letters + digits + marks + symbols + beyond
    return np.stack([np.log1p(size), np.log1p(words), _share(solid, words), np.log1p(longest), np.log1p(_share(size, lines)),
                     _share(letters + beyond, solid), _share(capitals, letters), _share(digits, solid), _share(marks, solid),
                     _share(symbols, solid), _share(beyond, solid), _share(lines, words), _share(different, words),
                     _share(neighbours, words), _share(phrases, np.maximum(words - 2, 0)), _share(different_lines, lines)], axis=1)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        features = statistics(batch.column(1))
        ends = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel()))],
                                         names=["label", "features"])


def _repetition(rule, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each text: its words, the longest one's bytes, its different words,
    words that equal the one before, and different runs of three words."""
    begins, ends, before = rule.words(data, starts)
    texts, words = len(starts) - 1, np.diff(before)
    hashes, owner = rule.hashes(data, begins), np.repeat(np.arange(texts), words)
    longest = np.zeros(texts, np.int64)
    filled = np.flatnonzero(words)
    if len(filled):
        longest[filled] = np.maximum.reduceat(ends - begins, before[filled])
    neighbours = owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])]
    phrases, whole = ngram_hashes(hashes, 3), owner[2:] == owner[:-2]
    return (words, longest, _different(hashes, owner, texts), np.bincount(neighbours, minlength=texts),
            _different(phrases[whole], owner[2:][whole], texts))


def _different(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many different hashes each text owns."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=texts)


def _count(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    counts = np.add.reduceat(np.append(found, False), starts[:-1], dtype=np.int64) if len(starts) > 1 else np.zeros(0, np.int64)
    return np.where(np.diff(starts) > 0, counts, 0)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _marked(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS, _MARKS = b"0123456789", b".,;:!?'\"()-"
#: Letters, capitals, digits, punctuation, other symbols, and first bytes of characters beyond ASCII.
_KINDS = [_marked(_LETTERS), _marked(_LETTERS[26:]), _marked(_DIGITS), _marked(_MARKS),
          _marked(bytes(set(range(33, 127)) - set(_LETTERS + _DIGITS + _MARKS))), np.arange(256) >= 192]
