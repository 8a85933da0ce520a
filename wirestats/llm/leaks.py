"""Passages of training documents that repeat benchmark items, edited ones included.

Each benchmark item is known by its rarest pairs of neighbouring words, the
seeds: counts over all documents say which, and the least score says how many,
so that every passage that reaches it holds one.  A seed found in a document
joins the two at the place where the item would lie, and a Smith-Waterman
alignment of the words there scores how much of the item the passage repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats.llm.texts import LETTERED, ngram_hashes, slices, text_bytes

SEED_WORDS = 2
#: Shorter items match nothing.
MIN_WORDS = 3
#: The least alignment score: matching less differing words, as a share of the item's.
MIN_SCORE = 0.5
#: So many matching words, less differing ones, a passage has at least; of
#: shorter items only whole copies count, for ordinary text shares parts of them.
LEAST_WORDS = 8
#: Items are sent to all tasks in parts of this many words at most; each part takes passes over the documents.
PART_WORDS = 2_000_000
SLICE_BYTES = 4 << 20
ALIGNED_CELLS = 1 << 18


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score, begin, end`` for each document and the benchmark
    items that it repeats, at the best passage: bytes ``begin`` to ``end`` of the text.

    ``score`` is 1 for a whole copy.  Each differing, missing or added word
    takes away one matching word, and ``LEAST_WORDS`` must be left; an item with
    fewer words is found in whole copies only.  Case and punctuation don't
    count.  Null texts match nothing, nor do items of fewer than 3 words; equal
    items are all reported.  Extra columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(words / 2 / PART_WORDS))
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        known = Items.of([(row.item_id, row.text) for row in rows])
        shared = spark.sparkContext.broadcast(known)
        counts = (texts.mapInArrow(lambda batches, shared=shared: _count(batches, shared.value), "gram int, documents long")
                  .groupBy("gram").agg(F.sum("documents").alias("documents")).collect())
        seeded = spark.sparkContext.broadcast(known.with_seeds(counts, min_score))
        found.append(texts.mapInArrow(
            lambda batches, seeded=seeded: _match(batches, seeded.value, min_score),
            "doc_id long, item_id long, score double, begin long, end long"))
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    return result


@dataclass
class Items:
    """Benchmark items as word hashes, joined, and where each of their n-grams occurs.

    ``grams`` is sorted; those of ``grams[k]`` are at ``places[first[k]:first[k + 1]]``,
    as indexes into ``words``.
    """

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Items:
        data, at = text_bytes(pa.array([text for _, text in rows], pa.string()))
        begins, _, starts = LETTERED.words(data, at)
        words = LETTERED.hashes(data, begins)
        places = _whole_grams(starts)
        places = places[np.repeat(np.diff(starts), np.diff(starts))[places] >= MIN_WORDS]
        return cls(np.array([item for item, _ in rows], np.int64), words, starts, *_index(words, places))

    def with_seeds(self, counts: list, min_score: float) -> Items:
        """Only the seeds stay: of each item's n-grams, those that fewest documents hold.

        An alignment of m matching words in r runs has r - 1 differences at
        least, so its score is at most m - r + 1, and m - r of the item's
        n-grams lie in its runs.  To score s, a passage thus holds s - 1 of
        them, and lacks too few to lack all of the seeds.
        """
        documents = np.zeros(len(self.grams), np.int64)
        for row in counts:
            documents[row.gram] = row.documents
        gram = np.repeat(np.arange(len(self.grams)), np.diff(self.first))
        item = np.searchsorted(self.starts, self.places, side="right") - 1
        order = np.lexsort((self.places, documents[gram], item))
        size = np.bincount(item, minlength=len(self.ids))
        nth = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
        rarest = order[nth <= _most_edits(np.diff(self.starts), min_score)[item[order]]]
        return Items(self.ids, self.words, self.starts, *_index(self.words, np.sort(self.places[rarest])))

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``grams`` are known, and their indexes in ``self.grams``."""
        likely = np.flatnonzero(self.present[(grams >> np.uint64(44)).astype(np.int64)])
        if not len(self.grams) or not len(likely):
            return likely[:0], likely[:0]
        index = np.minimum(np.searchsorted(self.grams, grams[likely]), len(self.grams) - 1)
        same = self.grams[index] == grams[likely]
        return likely[same], index[same]


def _most_edits(size: np.ndarray, min_score: float) -> np.ndarray:
    """How many differences a passage may have that counts as a copy of an item of ``size`` words."""
    return size - np.maximum(np.ceil(min_score * size).astype(np.int64), np.minimum(size, LEAST_WORDS))


def _whole_grams(starts: np.ndarray) -> np.ndarray:
    """First words of the n-grams that lie within one text."""
    inside = np.ones(max(0, int(starts[-1]) - SEED_WORDS + 1), bool)
    for back in range(1, SEED_WORDS):
        cut = starts[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return np.flatnonzero(inside)


def _index(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    hashes = ngram_hashes(words, SEED_WORDS)[places]
    order = np.argsort(hashes, kind="stable")
    grams, first = np.unique(hashes[order], return_index=True)
    present = np.zeros(1 << 20, bool)
    present[(grams >> np.uint64(44)).astype(np.int64)] = True
    return grams, np.append(first, len(places)), places[order], present


def _count(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """In how many documents of the partition each n-gram occurs."""
    documents = np.zeros(len(items.grams), np.int64)
    for batch in batches:
        for slice_ in _hits(batch, items):
            held = np.unique(np.searchsorted(slice_.starts, slice_.place, side="right") * len(documents) + slice_.gram)
            documents += np.bincount(held % max(1, len(documents)), minlength=len(documents))
    held = np.flatnonzero(documents)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(documents[held])], names=["gram", "documents"])


@dataclass
class Hits:
    """Known n-grams in a slice of texts: ``gram[k]`` begins at word ``place[k]``."""

    first_text: int
    offsets: np.ndarray
    words: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    starts: np.ndarray
    place: np.ndarray
    gram: np.ndarray


def _hits(batch: pa.RecordBatch, items: Items) -> Iterator[Hits]:
    data, at = text_bytes(batch.column(1))
    for first, last in slices(at, SLICE_BYTES):
        offsets = at[first:last + 1] - at[first]
        part = data[at[first]:at[last]]
        begins, ends, starts = LETTERED.words(part, offsets)
        words = LETTERED.hashes(part, begins)
        places = _whole_grams(starts)
        known, gram = items.find(ngram_hashes(words, SEED_WORDS)[places])
        yield Hits(first, offsets, words, begins, ends, starts, places[known], gram)


def _match(batches: Iterator[pa.RecordBatch], items: Items, min_score: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for hits in _hits(batch, items):
            text, item, low, size = _candidates(hits, items)
            edits = _most_edits(size, min_score)
            high = np.minimum(hits.starts[text + 1], low + 2 * size + edits)
            low = np.maximum(hits.starts[text], low - edits)
            score, last = _align(items.words, items.starts[item], size, hits.words, low, high - low)
            end_word = low + last
            good = np.flatnonzero(score >= size - edits)
            # Of each document and item the best passage stays, the first of equals.
            good = good[np.lexsort((low[good], -score[good], item[good], text[good]))]
            pair = text[good] * len(items.ids) + item[good]
            good = good[np.flatnonzero(np.diff(pair, prepend=-1))]
            text, item, size, end_word = text[good], item[good], size[good], end_word[good]
            # Aligned backwards from its end, the passage shows where it begins.
            reach = np.minimum(end_word - hits.starts[text] + 1, 2 * size)
            _, back = _align(items.words, items.starts[item] + size - 1, size, hits.words, end_word, reach, step=-1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hits.first_text + text]), pa.array(items.ids[item]), pa.array(score[good] / size),
                 pa.array(hits.begins[end_word - back] - hits.offsets[text]), pa.array(hits.ends[end_word] - hits.offsets[text])],
                names=["doc_id", "item_id", "score", "begin", "end"])


def _candidates(hits: Hits, items: Items) -> tuple[np.ndarray, ...]:
    """Text, item, first beginning and item size of each place to align.

    A seed says where its item would begin in the text.  All beginnings within
    one item length are aligned together.
    """
    times = items.first[hits.gram + 1] - items.first[hits.gram]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    place, spot = np.repeat(hits.place, times), items.places[np.repeat(items.first[hits.gram], times) + nth]
    item = np.searchsorted(items.starts, spot, side="right") - 1
    size = items.starts[item + 1] - items.starts[item]
    text = np.searchsorted(hits.starts, place, side="right") - 1
    step = (place - hits.starts[text] - (spot - items.starts[item])) // size
    text, item, step = np.unique(np.stack([text, item, step]), axis=1)
    size = items.starts[item + 1] - items.starts[item]
    return text, item, hits.starts[text] + step * size, size


def _align(items: np.ndarray, item_at: np.ndarray, item_size: np.ndarray, words: np.ndarray, at: np.ndarray,
           reach: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each item with ``reach`` words from ``at``,
    and how many words after ``at`` it ends; ``step`` -1 reads both backwards.

    A matching word counts 1; a differing, missing or added one takes 1 away.
    """
    score, last = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    order = np.argsort(reach, kind="stable")
    first = 0
    while first < len(order):
        # Pairs of like size are aligned in step, in blocks of bounded size.
        block = order[first:first + 512]
        block = block[:max(1, ALIGNED_CELLS // max(1, int(reach[block[-1]])))]
        first += len(block)
        width = np.arange(int(reach[block[-1]]))
        window = words[np.clip(at[block, None] + step * width, 0, len(words) - 1)]
        inside = width < reach[block, None]
        above = np.zeros((len(block), len(width) + 1), np.int32)
        best, best_at = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
        for row in range(int(item_size[block].max())):
            word = items[np.clip(item_at[block] + step * row, 0, len(items) - 1)]
            same = (window == word[:, None]) & inside & (row < item_size[block])[:, None]
            here = np.maximum(above[:, :-1] + np.where(same, 1, -1), above[:, 1:] - 1)
            # Words added in the text: each cell may also go on from any before it.
            above[:, 1:] = np.maximum(np.maximum.accumulate(np.maximum(here, 0) + width, axis=1) - width, 0)
            top = above[:, 1:].argmax(axis=1)
            value = above[np.arange(len(block)), top + 1]
            better = value > best
            best[better], best_at[better] = value[better], top[better]
        score[block], last[block] = best, best_at
    return score, last
